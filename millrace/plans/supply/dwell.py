"""Stock dwell time from goods receipt to goods issue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from millrace.functions.choices import case_when
from millrace.functions.dates import day, days_between
from millrace.functions.numbers import QUANTITY_TYPE
from millrace.operators.joins import union_by_name
from millrace.operators.matching import match_fifo
from millrace.operators.movements import MOVEMENT_KEY, signed_quantity
from millrace.operators.stock import PLACE_KEY
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import publish
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_tables

_MOVEMENT_COLUMN_ALIASES = {"mblnr": "mblnr", "zeile": "zeile", "budat": "fecha"}


def stock_dwell_fifo(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the dwell time of issued stock and the age of remaining stock, using FIFO matching.

    For each material and location, there is one row per matched receipt-issue pair (`CONSUMIDO`), remaining receipt
    quantity (`EN_STOCK`) and unmatched issue quantity (`SIN_ENTRADA`). The opening balance, which has no document or
    date, is matched first. `dias` is negative when goods were issued before their receipt was posted.
    """
    tables = read_tables(spark, source, "mseg", "mard")
    in_stock = isnull("demand")
    end_date = when(in_stock, day(settings.run_date)).otherwise(col("demand.budat"))
    dwell_times = match_fifo(
        _build_fifo_lots(tables["mseg"], tables["mard"], settings)
    ).select(
        "queue.*",
        case_when(
            (in_stock, "EN_STOCK"),
            (isnull("supply"), "SIN_ENTRADA"),
            otherwise="CONSUMIDO",
        ).alias("estado"),
        *(
            col("supply")[field].alias(f"{name}_entrada")
            for field, name in _MOVEMENT_COLUMN_ALIASES.items()
        ),
        *(
            col("demand")[field].alias(f"{name}_salida")
            for field, name in _MOVEMENT_COLUMN_ALIASES.items()
        ),
        col("quantity").alias("cantidad"),
        days_between("supply.budat", end_date).alias("dias"),
    )
    return publish(dwell_times, output, "stock_dwell_fifo", run_date=settings.run_date)


def _build_fifo_lots(mseg: DataFrame, mard: DataFrame, settings: Settings) -> DataFrame:
    """Return each location's receipts and issues up to the run date, plus an opening balance derived from current stock."""
    sort_cols = ["budat", "entered_at", *MOVEMENT_KEY]
    change = col("change")
    movements = materialize(
        mseg.where(
            isnotnull("matnr")
            & (col("menge") > 0)
            & (col("budat") <= day(settings.run_date))
        )
        .select(*PLACE_KEY, *sort_cols, signed_quantity().alias("change"))
        .distinct()
    )
    stock_and_reversals = mard.select(*PLACE_KEY, col("labst").alias("change")).union(
        movements.select(*PLACE_KEY, -change)
    )
    opening_balances = stock_and_reversals.groupBy(*PLACE_KEY).agg(
        F.sum(change).alias("change")
    )
    return (
        union_by_name([movements, opening_balances])
        .where(change != 0)
        .select(
            struct(*PLACE_KEY).alias("queue"),
            (change > 0).alias("is_supply"),
            struct(*sort_cols).alias("lot"),
            F.abs(change).cast(QUANTITY_TYPE).alias("quantity"),
        )
    )
