"""Current stock, aggregated into the buckets that determine availability for sale."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from millrace.functions.choices import any_of, case_when
from millrace.functions.exact import Fraction
from millrace.functions.numbers import added, total
from millrace.operators.joins import hint_sort_merge
from millrace.operators.units import domestic_unit_volume
from millrace.settings import Bucket, Places, Settings

PLACE_KEY = ["matnr", "werks", "lgort"]


def is_in_locations(places: Iterable[Places]) -> Column:
    """Return whether a row's plant and storage location match any of `places`."""
    return any_of(map(_matches_locations, places))


def is_in_buckets(buckets: Iterable[Bucket]) -> Column:
    """Return whether a row's plant and storage location belong to any of `buckets`."""
    return is_in_locations(
        locations for bucket in buckets for locations in bucket.places
    )


def units_in_buckets(buckets: Iterable[Bucket]) -> Column:
    """Sum the base-unit columns from `aggregate_bucket_units` across `buckets`, treating nulls as 0."""
    return added(f"un_{bucket.name}" for bucket in buckets)


def volume_in_buckets(buckets: Iterable[Bucket]) -> Column:
    """Sum the cubic-metre columns from `aggregate_bucket_volumes` across `buckets`."""
    return added(f"m3_{bucket.name}" for bucket in buckets)


def aggregate_bucket_units(mard: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per stocked material, with the base units in each bucket as `un_<bucket>`."""
    return mard.groupBy(col("matnr").alias("material")).agg(
        *(
            total(when(is_in_locations(bucket.places), col("labst"))).alias(
                f"un_{bucket.name}"
            )
            for bucket in settings.factory_buckets + settings.logistics_buckets
        )
    )


def aggregate_bucket_volumes(
    mard: DataFrame, mara: DataFrame, settings: Settings
) -> DataFrame:
    """Return the result of `aggregate_bucket_units` with each bucket's volume added."""
    master_data = mara.select(col("matnr").alias("material"), "volum", "voleh")
    return with_bucket_volumes(
        aggregate_bucket_units(mard, settings).join(
            hint_sort_merge(master_data), "material", "left"
        ),
        settings,
    )


def with_bucket_volumes(materials: DataFrame, settings: Settings) -> DataFrame:
    """Replace `volum` and `voleh` with each bucket's domestic volume and the sum of the rounded logistics volumes."""
    unit_volume = Fraction.stored_in("_unit_volume")
    volumes = {
        f"m3_{bucket.name}": (
            Fraction.of(col(f"un_{bucket.name}")) * unit_volume
        ).rounded()
        for bucket in settings.factory_buckets + settings.logistics_buckets
    }
    return (
        materials.withColumn("_unit_volume", domestic_unit_volume(settings).stored())
        .withColumns(volumes)
        .withColumn(
            "m3_disponible_logistica", volume_in_buckets(settings.logistics_buckets)
        )
        .drop("volum", "voleh", "_unit_volume")
    )


def with_availability(df: DataFrame, settings: Settings) -> DataFrame:
    """Add strict availability (warehouse stock) and broad availability (warehouse plus factory stock)."""
    return df.withColumns(
        {
            "disponible_estricto": units_in_buckets(settings.logistics_buckets),
            "disponible_amplio": units_in_buckets(
                settings.factory_buckets + settings.logistics_buckets
            ),
        }
    )


def filter_sellable_stock(mard: DataFrame, settings: Settings) -> DataFrame:
    """Return the sellable stock per material and storage location, labelled with its stock class."""
    is_sellable = ~col("werks").isin(*settings.unsellable_plants)
    stock_class = case_when(
        (is_in_locations(settings.transfer_bucket.places), "TRASPASO"),
        (is_in_locations(settings.operations_bucket.places), "OPERACIONES"),
        (is_in_buckets(settings.logistics_buckets), "LOGISTICA"),
    )
    return (
        mard.where(is_sellable & (col("labst") > 0))
        .select(*PLACE_KEY, stock_class.alias("clase"), col("labst").alias("stock"))
        .where(isnotnull("clase"))
    )


def _matches_locations(places: Places) -> Column:
    location = col("lgort")
    condition = col("werks").isin(*places.plants) & location.startswith(places.prefix)
    if places.only:
        condition &= location.isin(*places.only)
    if places.excluding:
        condition &= ~location.isin(*places.excluding)
    return condition
