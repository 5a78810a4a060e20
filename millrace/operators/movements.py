"""Stock movements and the stock history reconstructed from them.

The ERP stores only current stock. An earlier day's closing stock is the current stock minus everything posted since.
Snapshot rows and movements both become *deltas*: quantities that apply to every day up to their `hasta`. Closing
stock is then a running sum in descending date order, over at most one row per key and day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from millrace.functions.choices import decode
from millrace.functions.dates import day, days_between, to_utc_date
from millrace.functions.numbers import QUANTITY_TYPE, or_zero
from millrace.settings import Settings

MOVEMENT_KEY = ["mblnr", "zeile"]
RECEIPT, ISSUE = "S", "H"
_CUSTOMER_ISSUE_MOVEMENT_TYPE = "601"


def signed_quantity() -> Column:
    """Return the movement's net effect on stock, or null if its direction or quantity is unknown."""
    return decode(col("shkzg"), {RECEIPT: col("menge"), ISSUE: -col("menge")})


def is_backdated() -> Column:
    """Check if the movement was entered after its posting date."""
    return to_utc_date("entered_at") > col("budat")


def filter_customer_issues(mseg: DataFrame) -> DataFrame:
    """Filter movements to goods issues to customers."""
    return mseg.where(
        (col("bwart") == _CUSTOMER_ISSUE_MOVEMENT_TYPE) & (col("shkzg") == ISSUE)
    )


def deduplicate_movements(mseg: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` once per movement, removing duplicate rows in the replica.

    Duplicates are identical, so `distinct` removes them with a hash aggregate; `dropDuplicates` would sort.
    """
    return mseg.select(*MOVEMENT_KEY, *columns).distinct().drop(*MOVEMENT_KEY)


def build_stock_deltas(
    snapshot: DataFrame,
    mseg: DataFrame,
    keys: Sequence[Column | str],
    settings: Settings,
) -> DataFrame:
    """Convert the snapshot's `labst` and the movements to deltas with columns `keys`, `hasta` and `cantidad`.

    A movement outside the period does not affect its balances, but still shows that its key exists. The
    movement key and quantity of such rows are set to null so that they are deduplicated before the shuffle.
    """
    run_date = day(settings.run_date)
    posting_date = col("budat")
    in_period = (posting_date > day(settings.first_day)) & (posting_date <= run_date)
    movements = deduplicate_movements(
        mseg.withColumns(
            {name: when(in_period, col(name)) for name in (*MOVEMENT_KEY, "menge")}
        ),
        *keys,
        when(in_period, date_sub(posting_date, 1)).otherwise(run_date).alias("hasta"),
        (-signed_quantity()).alias("cantidad"),
    )
    return movements.unionByName(
        snapshot.select(*keys, run_date.alias("hasta"), col("labst").alias("cantidad"))
    )


def with_closing_stock(
    daily_deltas: DataFrame, keys: Sequence[str], balance_cols: Mapping[str, str]
) -> DataFrame:
    """Add closing stock on `hasta` to deltas summed per key and day. `balance_cols` maps output to input columns."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc("hasta"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_deltas.withColumns(
        {
            name: or_zero(F.sum(delta_col).over(window)).cast(QUANTITY_TYPE)
            for name, delta_col in balance_cols.items()
        }
    )


def build_stock_intervals(
    daily_deltas: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Split the period into intervals `desde`..`hasta` of constant `stock`, given `cantidad` per key and day.

    Any other column of `daily_deltas` is passed through to the interval that ends on its date.
    """
    desc_window = Window.partitionBy(*keys).orderBy(desc("hasta"))
    run_date = day(settings.run_date)
    intervals = with_closing_stock(
        daily_deltas, keys, {"stock": "cantidad"}
    ).withColumns(
        {
            "desde": coalesce(
                date_add(lead("hasta").over(desc_window), 1), day(settings.first_day)
            ),
            "_ends_early": lag("hasta").over(desc_window).isNull()
            & (col("hasta") < run_date),
        }
    )
    # A key missing from the snapshot has had zero stock since its last movement.
    extra_cols = [
        name
        for name in daily_deltas.columns
        if name not in (*keys, "hasta", "cantidad")
    ]
    row = struct("desde", "hasta", "stock", *extra_cols)
    zero_row = struct(
        date_add("hasta", 1).alias("desde"),
        run_date.alias("hasta"),
        lit(0).cast(QUANTITY_TYPE).alias("stock"),
        *(lit(None).alias(name) for name in extra_cols),
    )
    return intervals.select(
        *keys,
        inline(when(col("_ends_early"), array(zero_row, row)).otherwise(array(row))),
    )


def merge_stockout_intervals(
    intervals: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Merge consecutive out-of-stock intervals (gaps and islands), computing `aggs` over each merged group."""
    desc_window = Window.partitionBy(*keys).orderBy(desc("hasta"))
    in_stock = col("stock") > 0
    start, end = F.min("desde"), F.max("hasta")
    return (
        intervals.withColumn("_spell", count_if(in_stock).over(desc_window))
        .where(~in_stock)
        .groupBy(*keys, "_spell")
        .agg(
            start.alias("desde"),
            end.alias("hasta"),
            (days_between(start, end) + 1).alias("dias"),
            *aggs,
        )
        .drop("_spell")
    )
