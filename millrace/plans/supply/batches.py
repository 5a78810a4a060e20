"""Batch stock reports and the impairment provision for damaged and obsolete batches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    make_ym_interval,
    sequence,
    struct,
    when,
)

from millrace.functions.choices import case_when, holds
from millrace.functions.dates import day, days_between, month_start
from millrace.functions.numbers import MONEY_TYPE, total
from millrace.operators.batches import (
    BATCH_KEY,
    get_batches_with_age,
    aggregate_batch_quantities,
    is_obsolete,
    read_batch_tables,
    with_batch_date,
)
from millrace.operators.joins import attach, union_by_name
from millrace.operators.materials import with_catalog
from millrace.operators.movements import build_stock_deltas, build_stock_intervals
from millrace.operators.stock import is_in_locations
from millrace.operators.units import NO_CONVERSION, with_export_volume
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import publish
from millrace.sources.tables import TableSource, Tables

DAMAGED, OBSOLETE = "DANO", "OBSOLETO"


def batch_age(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every batch in stock with its creation date, the source of that date, and its age."""
    tables = read_batch_tables(spark, source, "mard", "mara", "mseg")
    return get_batches_with_age(aggregate_batch_quantities(tables), tables, settings)


def damaged_batch_monitor(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the batches stored in damaged-goods locations, with their volume and age."""
    tables = read_batch_tables(spark, source, "mard", "mara", "mseg")
    batches = get_batches_with_age(
        aggregate_batch_quantities(tables).where(
            is_in_locations(settings.damage_places)
        ),
        tables,
        settings,
    )
    report = _select_monitor_columns(
        attach(batches, _select_material_details(tables["mara"], settings), "matnr")
    )
    return publish(report, output, "damaged_batch_monitor", run_date=settings.run_date)


def obsolete_batch_monitor(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the batches of discontinued finished products, with their volume and age."""
    tables = read_batch_tables(spark, source, "mard", "mara", "mseg")
    obsolete_materials = _select_material_details(
        tables["mara"].where(is_obsolete(settings)), settings
    )
    batches = attach(
        aggregate_batch_quantities(tables), obsolete_materials, "matnr", how="inner"
    )
    report = _select_monitor_columns(get_batches_with_age(batches, tables, settings))
    return publish(report, output, "obsolete_batch_monitor", run_date=settings.run_date)


def inventory_provision_valuation(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the required and booked provisions for damaged and obsolete stock, per month and plant.

    Requires two accounting tables in addition to the replica: `ledger_costs` and `booked_provision`. Stock is
    measured at month end (the run date for the current month) and valued at the latest cost as of that date.
    Damaged goods are fully written off, even if also obsolete; the rate for obsolete goods rises with batch age.
    Batches without a cost add no value and are counted in `lotes_sin_costo`. If movements are missing, the
    reconstructed history can show a batch before its creation date; it is then counted only in `lotes_posteriores`.
    """
    tables = read_batch_tables(
        spark, source, "mard", "mara", "mseg", "ledger_costs", "booked_provision"
    )
    batches = with_batch_date(_get_impaired_batches_by_month(tables, settings), tables)
    age = when(col("motivo") == OBSOLETE, days_between("fecha_lote", "cierre"))
    rate_tiers = (
        (age <= step.up_to_days, step.rate) for step in settings.obsolescence_steps
    )
    rate = case_when(*rate_tiers, otherwise=Decimal(1))
    value = (col("cantidad") * col("costo_unitario")).cast(MONEY_TYPE)
    is_created_after_close = holds(col("fecha_lote") > col("cierre"))
    measures = {
        "charg": col("charg"),
        "cantidad": col("cantidad"),
        "valor": value,
        "requerida": value * rate,
    }
    valued_batches = attach(
        batches,
        _forward_fill_monthly_costs(tables["ledger_costs"], settings),
        "matnr",
        "periodo",
    ).withColumns(
        {"made_later": is_created_after_close}
        | {
            name: when(~is_created_after_close, measure)
            for name, measure in measures.items()
        }
    )
    booked_provisions = tables["booked_provision"].select(
        month_start("periodo").alias("periodo"), "werks", "motivo", "importe"
    )
    in_period = col("periodo").between(
        month_start(day(settings.first_day)), day(settings.run_date)
    )
    required_total = total("requerida", MONEY_TYPE)
    booked_total = total("importe", MONEY_TYPE)
    return (
        union_by_name([valued_batches, booked_provisions.where(in_period)])
        .groupBy("periodo", "werks", "motivo")
        .agg(
            count("charg").alias("lotes"),
            (count("charg") - count("valor")).alias("lotes_sin_costo"),
            count_if("made_later").alias("lotes_posteriores"),
            total("cantidad").alias("cantidad"),
            total("valor", MONEY_TYPE).alias("valor_costo"),
            required_total.alias("provision_requerida"),
            booked_total.alias("provision_contabilizada"),
            (required_total - booked_total).cast(MONEY_TYPE).alias("diferencia"),
        )
    )


def _select_material_details(mara: DataFrame, settings: Settings) -> DataFrame:
    return with_export_volume(with_catalog(mara, settings)).select(
        "matnr", "descripcion_material", "m3_por_unidad", "metodo_conversion_m3"
    )


def _select_monitor_columns(batches: DataFrame) -> DataFrame:
    return batches.select(
        *BATCH_KEY,
        "descripcion_material",
        "cantidad",
        (col("cantidad") * col("m3_por_unidad")).alias("m3"),
        coalesce("metodo_conversion_m3", lit(NO_CONVERSION)).alias(
            "metodo_conversion_m3"
        ),
        "fecha_lote",
        "antiguedad_dias",
    )


def _get_impaired_batches_by_month(tables: Tables, settings: Settings) -> DataFrame:
    """Return the impaired batches in stock at each monthly close (`cierre`), including those no longer in stock."""
    obsolete_materials = (
        tables["mara"]
        .where(is_obsolete(settings))
        .select("matnr", lit(True).alias("obsolete"))
    )
    reason = case_when(
        (is_in_locations(settings.damage_places), DAMAGED), (col("obsolete"), OBSOLETE)
    )
    current_stock = aggregate_batch_quantities(tables).withColumnRenamed(
        "cantidad", "labst"
    )
    keys = [*BATCH_KEY, "motivo"]

    def filter_impaired(df: DataFrame) -> DataFrame:
        return (
            attach(df, obsolete_materials, "matnr")
            .withColumn("motivo", reason)
            .where(isnotnull("motivo"))
        )

    daily_deltas = (
        build_stock_deltas(
            filter_impaired(current_stock),
            filter_impaired(tables["mseg"].where(col("charg") != "")),
            keys,
            settings,
        )
        .groupBy(*keys, "hasta")
        .agg(F.sum("cantidad").alias("cantidad"))
    )
    months = sequence(
        month_start("desde"), month_start("hasta"), make_ym_interval(months=lit(1))
    )
    return (
        build_stock_intervals(daily_deltas, keys, settings)
        .where(col("stock") > 0)
        .withColumn("periodo", explode(months))
        .withColumn("cierre", least(last_day("periodo"), day(settings.run_date)))
        .where(col("cierre") <= col("hasta"))
        .select(*keys, "periodo", "cierre", col("stock").alias("cantidad"))
    )


def _forward_fill_monthly_costs(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return a unit cost per material and month of the period, forward-filling gaps in the ledger."""
    first_month = month_start(day(settings.first_day))
    last_month = month_start(day(settings.run_date))
    next_cost_month = lead("since").over(Window.partitionBy("matnr").orderBy("since"))
    months = sequence(
        greatest("since", first_month), "until", make_ym_interval(months=lit(1))
    )
    return (
        ledger.where(
            isnotnull("costo_unitario") & (col("periodo") <= day(settings.run_date))
        )
        .groupBy("matnr", month_start("periodo").alias("since"))
        .agg(
            F.max(struct("periodo", "costo_unitario"))["costo_unitario"].alias(
                "costo_unitario"
            )
        )
        .withColumn("until", coalesce(add_months(next_cost_month, -1), last_month))
        .where(col("until") >= first_month)
        .select("matnr", explode(months).alias("periodo"), "costo_unitario")
    )
