"""Tests for similarity join completeness and scalability, and for the jobs that use fuzzy name matching."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from millrace.operators.similarity import find_best_matches, find_similar_pairs
from millrace.plans.customs.market import customs_similar_exporter_names
from millrace.plans.supply.hierarchy import material_hierarchy_completion
from millrace.sources.published import PublishedTable
from tests.cases import make_records
from tests.support import (
    find_broadcast_tables,
    collect_by_key,
    most_rows_in_a_step,
    collect_rows,
    write_tables,
)


def make_token_sets_df(spark, token_sets: list[list[str]]):
    return spark.createDataFrame(
        [(tokens,) for tokens in token_sets], "tokens array<string>"
    )


def generate_random_sets(seed: int) -> list[list[str]]:
    rng = Random(seed)
    sizes = rng.choices(range(13), k=150)
    return [
        sorted(set(rng.choices("abcdefghijklmn", range(14, 0, -1), k=size)))
        for size in sizes
    ]


@pytest.mark.parametrize("least", ["0.1", "0.5", "0.7", "1"])
def test_similarity_joins_match_brute_force(spark, least):
    def brute_force_join(probes: list, references: list) -> list[tuple]:
        pairs = {
            (tuple(left), tuple(right))
            for left in probes
            for right in references
            if left and right
        }
        scored = (
            (left, right, Fraction(len({*left} & {*right}), len({*left, *right})))
            for left, right in pairs
        )
        return sorted(
            ([*left], [*right], float(score))
            for left, right, score in scored
            if score >= Fraction(least)
        )

    probes = generate_random_sets(1)
    references = generate_random_sets(2)
    assert sorted(
        collect_rows(
            find_similar_pairs(make_token_sets_df(spark, probes), Decimal(least))
        )
    ) == brute_force_join(probes, probes)

    pairs = brute_force_join(probes, references)
    max_scores = {
        tuple(probe): score
        for probe, _, score in sorted(pairs, key=lambda pair: pair[2])
    }
    best_df = find_best_matches(
        make_token_sets_df(spark, [*probes, None]),
        make_token_sets_df(spark, references),
        Decimal(least),
    )
    assert (
        sorted(collect_rows(best_df))
        == [pair for pair in pairs if pair[2] == max_scores[tuple(pair[0])]]
        != []
    )


def test_duplicate_sets_and_common_tokens_do_not_cause_join_explosion(spark):
    token_sets = [sorted(["board", f"a{i}", f"b{i}"]) for i in range(500)] + [
        ["board", "copy", "same"]
    ] * 500
    assert (
        most_rows_in_a_step(
            find_similar_pairs(make_token_sets_df(spark, token_sets), Decimal("0.5"))
        )
        <= 2 * 501
    )


def test_small_vocabulary_avoids_broadcast_and_all_pairs_comparison(spark):
    # The company names are fictional. Even the rarer trigrams of each name are shared with many other names.
    rng = Random(3)
    syllables = "BAL CUR DEX FEN GOL HUI JAR KEL LOM MIR NAV OXI".split()
    names = {
        f" MADERAS {''.join(rng.choices(syllables, k=rng.randint(3, 5)))} SPA "
        for _ in range(400)
    }
    trigram_sets = {
        frozenset(name[i : i + 3] for i in range(len(name) - 2)) for name in names
    }
    expected = sorted(
        (sorted(a), sorted(b))
        for a in trigram_sets
        for b in trigram_sets
        if 5 * len(a & b) >= 3 * len(a | b)
    )

    pairs_df = find_similar_pairs(
        make_token_sets_df(spark, [sorted(tokens) for tokens in trigram_sets]),
        Decimal("0.6"),
    )
    assert find_broadcast_tables(pairs_df) == set()
    assert most_rows_in_a_step(pairs_df) <= len(trigram_sets) ** 2 / 10
    assert sorted(collect_rows(pairs_df, "probe", "match")) == expected


def test_hierarchy_completion_uses_sources_in_priority_order(spark, tmp_path):
    names = {
        **{
            "001": "oak board white 18",
            "2": "Oak board white 18",
            "3": "oak board black 18",
            "4": "oak trim",
        },
        **{
            "ATTRIBUTED": "oak board white 18",
            "MAJORITY": "OAK\xa0board  red 18",
            "BEST": "oak board black",
        },
        **{
            "HALF": "oak",
            "FAR": "oak panel",
            "ACCENTED": "óak",
            "BLANK": " ",
            "NAMELESS": None,
        },
    }
    mara = [
        {"matnr": matnr, "makt": [{"spras": "S", "maktx": name}]}
        for matnr, name in names.items()
    ]
    mara[4]["ausp"] = [{"atinn": "9", "klart": "001", "atwrt": " PB "}]
    replica = write_tables(
        tmp_path / "replica",
        mara=mara,
        zrc=make_records(
            "matnr n2 n3",
            ("1", "MDF", "Z"),
            ("2", "MDF", "Z"),
            ("3", "MDF", "A"),
            ("4", "TRIM", None),
        )
        + make_records("matnr n2 n3", ("FAR", " ", "only a subfamily")),
        masters=[{"tabla": "cabn", "codigo": "9", "name1": "RG_FAMILIA"}],
    )
    material_hierarchy_completion(spark, replica, output=str(tmp_path))
    hierarchy_df = PublishedTable(
        spark, f"{tmp_path}/material_hierarchy_completion"
    ).read()
    assert collect_by_key(
        hierarchy_df, "material", "nivel_2", "nivel_3", "fuente", "similitud", "vecinos"
    ) == {
        **dict.fromkeys(["001", "2"], ("MDF", "Z", "ZRC", None, None)),
        "3": ("MDF", "A", "ZRC", None, None),
        "4": ("TRIM", None, "ZRC", None, None),
        "ATTRIBUTED": ("PB", None, "ATRIBUTO", None, None),
        "MAJORITY": ("MDF", "Z", "NOMBRE", 0.6, 3),
        "BEST": ("MDF", "A", "NOMBRE", 0.75, 1),
        "HALF": ("TRIM", None, "NOMBRE", 0.5, 1),
        **dict.fromkeys(
            ["FAR", "ACCENTED", "BLANK", "NAMELESS"],
            (None, None, "SIN_CLASIFICAR", None, None),
        ),
    }


def test_exporter_name_variants_map_to_most_frequent_spelling(spark, tmp_path):
    # The company names are fictional.
    names = [
        "Zorvanel S.A.",
        " ZORVANEL S.A.",
        "ZORVANEL S A",
        "QUILBREX",
        "QUILBREXX",
        "OTROS",
        "OTROSS",
        "-",
        None,
    ]
    replica = write_tables(tmp_path, customs=[{"importador": name} for name in names])
    assert sorted(collect_rows(customs_similar_exporter_names(spark, replica))) == [
        ("-", 1, None, None),
        ("OTROSS", 1, None, None),
        ("QUILBREX", 1, None, None),
        ("QUILBREXX", 1, "QUILBREX", 7 / 10),
        ("ZORVANEL S A", 1, "ZORVANEL S.A.", 1.0),
        ("ZORVANEL S.A.", 2, None, None),
    ]


@pytest.mark.parametrize(
    "job", [material_hierarchy_completion, customs_similar_exporter_names]
)
def test_empty_sources_return_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
