"""Tests for FIFO matching of goods issues to receipts and the resulting stock dwell times."""

from __future__ import annotations

from collections import Counter, deque
from datetime import timedelta
from random import Random

from millrace.operators.matching import match_fifo
from millrace.plans.supply.dwell import stock_dwell_fifo
from millrace.sources.published import PublishedTable
from tests.cases import TODAY, march_date, movement, place
from tests.support import collect_rows, write_tables, written_frames


def test_match_fifo_equals_reference_queue_and_splits_skewed_key_into_ranges(
    spark, uncoalesced
):
    rng = Random(0)
    queues = rng.choices(["hot", "a", "b", None], [20, 1, 1, 1], k=1_500)
    lots = [
        (queue, rng.random() < 0.5, lot, rng.randint(1, 4))
        for lot, queue in enumerate(queues)
    ]
    lots += [("hot", True, -1, 700), ("only in", True, 0, 2), ("only out", False, 0, 2)]
    lots += [("even", True, 0, 2), ("even", False, 0, 2)]

    expected = Counter()
    for queue_key in {queue for queue, *_ in lots}:
        units = {True: deque(), False: deque()}
        for _, is_supply, lot, quantity in sorted(
            (row for row in lots if row[0] == queue_key), key=lambda row: row[2]
        ):
            units[is_supply] += [lot] * quantity
        while any(units.values()):
            expected[
                queue_key,
                *(side.popleft() if side else None for side in units.values()),
            ] += 1

    df = spark.createDataFrame(
        lots, "queue string, is_supply boolean, lot int, quantity long"
    )
    with written_frames() as writes:
        matches = collect_rows(match_fifo(df))
    assert Counter(matches) == {
        (*key, quantity): 1 for key, quantity in expected.items()
    }
    for _, ranged_df in writes:
        assert max(Counter(collect_rows(ranged_df, "_range")).values()) < len(lots) / 4


def test_computes_dwell_per_storage_location(spark, tmp_path):
    receipt = movement(1, march_date(2), 10)
    issue = movement(2, march_date(5), -8)
    ignored = [
        movement(3, TODAY + timedelta(1), 5),
        movement(4, march_date(3), 5, shkzg="s"),
        movement(5, march_date(3), 0),
    ]
    issue_before_receipt = [
        movement(6, march_date(1), -4, lgort=None),
        movement(7, march_date(9), 3, lgort=None),
    ]
    replica = write_tables(
        tmp_path / "replica",
        mseg=[
            receipt,
            receipt,
            issue,
            *ignored,
            *issue_before_receipt,
            movement(8, march_date(1), 1, matnr=None),
        ],
        mard=[
            place("M", 5),
            place("M", -1, lgort=None),
            place("OWED", -2),
            place("EMPTY", 0),
        ],
    )
    dwell_df = stock_dwell_fifo(spark, replica, output=str(tmp_path))
    assert Counter(
        collect_rows(
            dwell_df,
            "matnr",
            "lgort",
            "estado",
            "mblnr_entrada",
            "mblnr_salida",
            "cantidad",
            "dias",
        )
    ) == {
        # The three units of opening stock predate the first movement, so they are consumed first.
        ("M", "V001", "CONSUMIDO", None, "2", 3, None): 1,
        ("M", "V001", "CONSUMIDO", "1", "2", 5, 3): 1,
        ("M", "V001", "EN_STOCK", "1", None, 5, (TODAY - march_date(2)).days): 1,
        ("M", None, "CONSUMIDO", "7", "6", 3, -8): 1,
        ("M", None, "SIN_ENTRADA", None, "6", 1, None): 1,
        ("OWED", "V001", "SIN_ENTRADA", None, None, 2, None): 1,
    }
    assert PublishedTable(spark, f"{tmp_path}/stock_dwell_fifo").read().count() == 6


def test_rerun_overwrites_published_table(spark, empty, tmp_path):
    stock_dwell_fifo(
        spark,
        write_tables(tmp_path / "replica", mard=[place("M", 5)]),
        output=str(tmp_path),
    )
    stock_dwell_fifo(spark, empty, output=str(tmp_path))
    assert PublishedTable(spark, f"{tmp_path}/stock_dwell_fifo").read().collect() == []
