"""Tests for column functions, comparing results with plain Python on edge-case inputs."""

from __future__ import annotations

import fractions
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sort_array, transform

from millrace.functions.dates import parse_day, seconds_between, to_utc_date
from millrace.functions.exact import (
    Fraction,
    ratio_at_least,
    rounded_sum,
    share,
    fraction_sum_term,
)
from millrace.functions.lists import (
    deduplicate_by_key,
    lookup_first,
    bucket_by_key,
    lookup_bucketed,
)
from millrace.functions.numbers import (
    QUANTITY_TYPE,
    parse_decimal,
    parse_double,
    round_half_even,
)
from millrace.functions.text import (
    column_as_string,
    clean_text,
    document_key,
    material_key,
    pack_pair,
    unpack_pair,
)
from tests.support import collect_rows


def apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.select("value", function(F.col("value")))))


def round_half_away_from_zero(value: fractions.Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + fractions.Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def test_clean_text_trims_only_unicode_whitespace(spark):
    cases = {
        "\t a b\xa0　": "a b",
        "\n\x85": None,
        "​x": "​x",
        "\x1fx": "\x1fx",
        None: None,
    }
    assert apply_to_values(spark, clean_text, cases) == cases


def test_keys_are_padded_truncated_and_stripped(spark):
    documents = {"123": "0000000123", "123456789012": "1234567890", None: None}
    materials = {" 000102\xa0": "102", "000": "", "0A0": "A0"}
    assert apply_to_values(spark, document_key, documents) == documents
    assert apply_to_values(spark, material_key, materials) == materials


def test_numeric_keys_are_cast_to_digit_strings(spark):
    df = spark.createDataFrame(
        [(1234567890.0, Decimal(30))], "a double, b decimal(38,9)"
    )
    assert collect_rows(
        df.select(column_as_string(df, "a"), column_as_string(df, "B"))
    ) == [("1234567890", "30")]


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid = {
        "\xa012.5\t": 12.5,
        "+7.": 7.0,
        "-.5": -0.5,
        "1.5E2": 150.0,
        "1.7e308": 1.7e308,
    }
    invalid = dict.fromkeys(
        ["", ".", "1,5", "nan", "Infinity", "1e999", "12f", "0x1p3", "1 2", "١٢", None]
    )
    assert apply_to_values(spark, parse_double, valid | invalid) == valid | invalid


def test_parse_decimal_rounds_from_string_representation(spark):
    strings = {
        "2.0005": Decimal("2.001"),
        "-2.0005": Decimal("-2.001"),
        "2.00049999999999999999": Decimal(2),
        "x": None,
    }
    doubles = {1.0005: Decimal("1.001"), 1e-7: Decimal(0), float("inf"): None}
    assert (
        apply_to_values(spark, lambda col: parse_decimal(col, QUANTITY_TYPE), strings)
        == strings
    )
    assert (
        apply_to_values(
            spark, lambda col: parse_decimal(col, QUANTITY_TYPE), doubles, "double"
        )
        == doubles
    )


def test_round_half_even_rounds_ties_to_even(spark):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01}
    assert (
        apply_to_values(spark, lambda col: round_half_even(col, 2), cases, "double")
        == cases
    )


def test_parse_day_accepts_only_strict_iso_and_compact_formats(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "20260906": date(2026, 9, 6),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = dict.fromkeys(
        [
            "2026-02-29",
            "2026-0906",
            "2026-9-6",
            "2026",
            "00000101",
            "2026-09-06 ",
            "20260906\n",
            None,
        ]
    )
    assert apply_to_values(spark, parse_day, valid | invalid) == valid | invalid


def test_utc_dates_and_elapsed_seconds_round_down(spark):
    start = datetime(1969, 12, 31, 23, 59, 59, 900_000, UTC)
    end = datetime(1970, 1, 1, 0, 0, 1, 800_000, UTC)
    df = spark.createDataFrame([(start, end)], "start timestamp, end timestamp")
    assert collect_rows(
        df.select(
            to_utc_date("start"), to_utc_date("end"), seconds_between("start", "end")
        )
    ) == [(date(1969, 12, 31), date(1970, 1, 1), 1)]


def test_lookup_first_returns_first_match_even_when_value_is_null(spark):
    arrays = [
        [None, ("a", "x", None), ("a", "x", 1)],
        [("a", "y", 2), ("a", "x", 3)],
        [(None, "x", 4)],
        [],
        None,
    ]
    df = spark.createDataFrame(
        [(entries,) for entries in arrays],
        "entries array<struct<k:string,j:string,v:int>>",
    )
    result_df = df.select(
        lookup_first("entries", "v", k="a").alias("one"),
        lookup_first("entries", "v", k="a", j="x"),
    )
    assert collect_rows(result_df) == [
        (None, None),
        (2, 3),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_bucketed_lookup_and_deduplication_keep_first_entry_per_key(spark):
    rng = Random(2)
    arrays = [
        [(rng.choice([None, *map(str, range(400))]), index) for index in range(size)]
        for size in (0, 3, 70, 1500)
    ]
    df = spark.createDataFrame(
        [(entries,) for entries in [*arrays, None]],
        "entries array<struct<k:string,v:int>>",
    )
    lookup_keys = lit([str(key) for key in range(400)])
    result_df = df.withColumn("pages", bucket_by_key("entries", "k")).select(
        transform(
            lookup_keys, lambda key: lookup_bucketed("pages", "v", "k", key)
        ).alias("values"),
        sort_array(deduplicate_by_key("entries", "k")["v"]).alias("firsts"),
    )
    first_value_maps = [dict(reversed(entries)) for entries in arrays]
    expected = [
        ([by_key.get(str(key)) for key in range(400)], sorted(by_key.values()))
        for by_key in first_value_maps
    ]
    assert collect_rows(result_df) == [*expected, ([None] * 400, None)]


def test_fraction_products_avoid_double_rounding(spark):
    rng = Random(3)

    def random_decimal() -> Decimal:
        return Decimal(
            rng.choice([1, 5, 25, -5, rng.randint(1, 10 ** rng.randint(1, 9))])
        ).scaleb(-rng.randint(0, 3))

    rows = [(random_decimal(), random_decimal(), random_decimal()) for _ in range(3000)]
    # Edge cases: a value just below a tie that would round up if first rounded to six places, and one beyond double precision.
    rows += [(Decimal("0.001"), Decimal("499999999.999"), Decimal(10**9))]
    rows += [(Decimal("999999999999.999"), Decimal("999999.5"), Decimal(1))]
    df = spark.createDataFrame(
        rows, "a decimal(15,3), b decimal(15,3), c decimal(15,3)"
    )
    a, b, c = map(F.col, "abc")
    results = collect_rows(
        df.select(
            (Fraction.of(a) * Fraction.of(b, c)).rounded().alias("product"), share(b, c)
        )
    )
    exact_rows = [map(fractions.Fraction, row) for row in rows]
    assert results == [
        (round_half_away_from_zero(a * b / c, 3), round_half_away_from_zero(b / c, 4))
        for a, b, c in exact_rows
    ]


def test_fraction_is_null_for_null_operand_or_zero_denominator(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (1, 0)], "a int, b int")
    assert (
        collect_rows(df.select(Fraction.of(F.col("a"), F.col("b")).rounded()))
        == [(None,)] * 3
    )


def test_rounded_sum_handles_ties_across_different_denominators(spark):
    rows = [
        ("half", 1, 3000),
        ("half", 2, 6000),
        ("half", 10, 12000),
        ("below", 499_999_999_999, 10**15),
    ]
    df = spark.createDataFrame(rows, "name string, num long, den long")
    num, den = (F.col(name).cast("decimal(38,0)") for name in ("num", "den"))
    assert dict(
        collect_rows(df.groupBy("name").agg(rounded_sum(fraction_sum_term(num, den))))
    ) == {
        "half": Decimal("0.002"),
        "below": Decimal(0),
    }


def test_rounded_sum_avoids_double_rounding_near_ties(spark):
    rng, terms_by_case = Random(2), {}
    for case in range(300):
        den, sign = 6_000 * rng.randrange(1, 10**22), rng.choice([1, -1])
        num = (2 * rng.randrange(10**6) + 1) * den // 2_000 + rng.choice([-1, 0, 1])
        first_num = rng.randrange(-num, 2 * num)
        terms_by_case[case] = [(sign * first_num, den), (sign * (num - first_num), den)]
    rows = [
        (case, Decimal(num), Decimal(den))
        for case, terms in terms_by_case.items()
        for num, den in terms
    ]
    df = spark.createDataFrame(rows, "name int, num decimal(38,0), den decimal(38,0)")
    assert dict(
        collect_rows(
            df.groupBy("name").agg(
                rounded_sum(fraction_sum_term(F.col("num"), F.col("den")))
            )
        )
    ) == {
        case: round_half_away_from_zero(
            sum(fractions.Fraction(*term) for term in terms), 3
        )
        for case, terms in terms_by_case.items()
    }


def test_ratio_at_least_threshold_is_inclusive(spark):
    cases = {
        (3, 10): True,
        (2, 10): False,
        (-3, -10): True,
        (3, -10): False,
        (3, 0): False,
    }
    df = spark.createDataFrame(list(cases), "a long, b long")
    results = collect_rows(
        df.select(ratio_at_least(F.col("a"), F.col("b"), Decimal("0.3")))
    )
    assert [result for (result,) in results] == list(cases.values())


def test_packed_pairs_are_collision_free_and_round_trip(spark):
    strings = [None, "", " ", "1", "11", ":", "1:1", ":1:1", "ñ🌲"]
    pairs = [(first, second) for first in strings for second in strings]
    packed_df = spark.createDataFrame(pairs, "a string, b string").select(
        pack_pair("a", "b").alias("key")
    )
    assert packed_df.distinct().count() == len(pairs)
    assert collect_rows(packed_df.select(unpack_pair("key", "a", "b"))) == pairs
