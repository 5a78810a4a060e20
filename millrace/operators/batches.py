"""Quantity, age and impairment status of inventory batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    struct,
)

from millrace.functions.choices import case_when
from millrace.functions.dates import day, days_between
from millrace.functions.lists import deduplicate_by_key
from millrace.functions.numbers import added
from millrace.functions.text import trim_whitespace
from millrace.operators.joins import attach, semi_join, union_by_name
from millrace.operators.materials import OBSOLETE, stock_policy
from millrace.operators.stock import PLACE_KEY
from millrace.settings import Settings
from millrace.sources.schemas import BATCH_TABLES
from millrace.sources.scratch import materialize
from millrace.sources.tables import (
    TableSource,
    Tables,
    list_available_tables,
    read_tables,
)

BATCH_KEY = [*PLACE_KEY, "charg"]

# Unrestricted, in-transfer, inspection, restricted, blocked and returned stock.
_STOCK_KINDS = ("clabs", "cumlm", "cinsm", "ceinm", "cspem", "cretm")


def read_batch_tables(
    spark: SparkSession, source: TableSource, *table_names: str
) -> dict[str, DataFrame]:
    """Read the named tables plus any flat batch tables in the source. Both nested and flat batch data are used."""
    return read_tables(
        spark,
        source,
        *table_names,
        *list_available_tables(spark, source, *BATCH_TABLES),
    )


def aggregate_batch_quantities(tables: Tables) -> DataFrame:
    """Return total (`cantidad`) and unrestricted (`free`) stock per location and non-empty batch number.

    Duplicate batches are resolved by keeping the first entry in the nested array, or the minimum in the flat table.
    """
    batches_df = tables["mard"].select(
        *PLACE_KEY, explode(deduplicate_by_key("mchb", "charg")).alias("batch")
    )
    if "mchb" in tables:
        min_entry = F.min(struct("charg", *_STOCK_KINDS)).alias("batch")
        batches_df = union_by_name(
            [
                batches_df,
                tables["mchb"].groupBy(*BATCH_KEY).agg(min_entry).drop("charg"),
            ]
        )
    valid_df = batches_df.select(*PLACE_KEY, "batch.*").where(col("charg") != "")
    return valid_df.select(
        *BATCH_KEY, added(_STOCK_KINDS).alias("cantidad"), col("clabs").alias("free")
    )


def with_batch_date(batches_df: DataFrame, tables: Tables) -> DataFrame:
    """Add each batch's date from the plant batch record, falling back to the company record, then the first posting.

    The movements table is by far the largest, so it is aggregated only for batches with no date in either record.
    """

    def get_creation_dates(table_name: str, *keys: str) -> DataFrame:
        records_df = union_by_name(
            [
                tables["mara"].select("matnr", inline(table_name)),
                *([tables[table_name]] if table_name in tables else []),
            ]
        )
        return records_df.groupBy(*keys).agg(F.min("ersda").alias(table_name.upper()))

    batch_keys = ("matnr", "charg")
    plant_keys = ("matnr", "werks", "charg")
    joined_df = materialize(
        attach(
            attach(batches_df, get_creation_dates("mcha", *plant_keys), *plant_keys),
            get_creation_dates("mch1", *batch_keys),
            *batch_keys,
        )
    )
    undated_df = materialize(
        joined_df.where(isnull("MCHA") & isnull("MCH1")).select(*batch_keys).distinct()
    )
    postings_df = (
        semi_join(tables["mseg"], undated_df, *batch_keys)
        .groupBy(*batch_keys)
        .agg(F.min("budat").alias("MSEG"))
    )
    date_cols = ("MCHA", "MCH1", "MSEG")
    date_source = case_when(
        *((isnotnull(name), name) for name in date_cols), otherwise="SIN_FECHA"
    )
    new_cols = {"fecha_lote": coalesce(*date_cols), "fuente": date_source}
    return (
        attach(joined_df, postings_df, *batch_keys)
        .withColumns(new_cols)
        .drop(*date_cols)
    )


def get_batches_with_age(
    batches_df: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Filter `aggregate_batch_quantities` rows to batches in stock, adding their date and age as of the run date."""
    in_stock_df = batches_df.where(col("cantidad") > 0).drop("free")
    age_days = days_between("fecha_lote", day(settings.run_date))
    return with_batch_date(in_stock_df, tables).withColumn("antiguedad_dias", age_days)


def is_obsolete(settings: Settings) -> Column:
    """Return whether a `mara` row is a discontinued finished product."""
    return col("mtart").isin(*settings.finished_types) & (
        trim_whitespace(stock_policy(settings)) == OBSOLETE
    )
