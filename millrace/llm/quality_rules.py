"""Weakly supervised quality filtering using built-in Spark functions.

Each rule checks one text metric and votes good, votes bad or abstains. Rule reliability is not configured:
expectation-maximisation estimates it from rule agreement across the corpus (Dawid and Skene, 1979). Each document
is then scored by its posterior probability of being good, so a single unreliable rule cannot reject it.

The texts are scanned once. The model is fitted only on document counts per vote pattern, and n rules produce at
most 3^n patterns regardless of corpus size.

Null text has zero words. A rule abstains when its metric is undefined. Duplicate rows get the same score and each
contributes to the fit. Empty input yields the prior model and no rows. Long texts are not truncated and take roughly
linear time and memory. `filter_by_quality` preserves all other columns, regardless of their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from millrace.llm.text import WORD_PATTERN, document_key, sanitize_text
from millrace.operators.joins import semi_join
from millrace.sources.scratch import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1

# The most common function words in English, German, Spanish and French.
STOP_WORDS = (
    "the of and to a in is that it for was on with as "
    "der die und den von zu das mit sich des ist "
    "de la que el en y los se del las por "
    "le et les un du une est"
).split()

# Pseudocounts added to every rule in each class. They encode a prior that rules are better than chance, and keep the
# estimate stable when the corpus is tiny or has no documents of one class.
_PRIOR_RIGHT = 4.0
_PRIOR_ABSTAINING = 4.0
_PRIOR_WRONG = 2.0


@dataclass(frozen=True)
class Rule:
    """A labelling rule: two SQL predicates over the `with_measures` columns. It abstains if neither matches."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
        "word_chars < 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "stop_words", "n_stop_words < 0.03 * n_words", "n_stop_words > 0.12 * n_words"
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"),
    Rule(
        "repeated_lines", "n_dup_lines > 0.4 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule("stuttering", "n_stutters > 0.1 * n_words", "n_stutters < 0.01 * n_words"),
    Rule(
        "line_endings", "n_ended_lines < 0.2 * n_lines", "n_ended_lines > 0.9 * n_lines"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's vote probabilities, conditional on a document being good or bad."""

    good_share: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        return [
            (p_good * on_good[GOOD] + p_bad * on_bad[BAD])
            / (1 - p_good * on_good[ABSTAIN] - p_bad * on_bad[ABSTAIN])
            for on_good, on_bad in zip(self.on_good, self.on_bad, strict=True)
        ]

    def weight(self, rule_index: int, vote: int) -> float:
        """Return a vote's contribution to the log odds of being good, clamped so it never opposes the vote's sign."""
        return vote * max(
            0.0,
            vote
            * math.log(self.on_good[rule_index][vote] / self.on_bad[rule_index][vote]),
        )

    def log_odds(self, votes: Sequence[int] = ()) -> float:
        """Return the log odds that a document with these votes is good."""
        prior = math.log(self.good_share / (1 - self.good_share))
        return prior + sum(
            self.weight(rule_index, vote) for rule_index, vote in enumerate(votes)
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability of being good, given an array column of votes."""
        log_odds = lit(self.log_odds())
        for rule_index in range(len(self.on_good)):
            weights = lit(
                [self.weight(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += weights[votes[rule_index] - BAD]
        return 1 / (1 + exp(-log_odds))


def score_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Return the text metrics, `votes`, `quality_probability` and `kept` flag for each (`doc_id`, `text`) row.

    Texts that are too short to score or mostly repetitive are flagged as `base_failed` and never kept.
    """
    metrics_df = with_measures(
        documents.select("doc_id", "text", document_key().alias("document_key"))
    )
    votes = [
        when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    votes_df = materialize(metrics_df.drop("text")).withColumn("votes", array(*votes))
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    n_words = col("n_words")
    return votes_df.withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * col("n_repeat_words") > max_repeated_percent * n_words),
            "quality_probability": model.probability(col("votes")),
        }
    ).withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` flags as `kept`, preserving all columns."""
    passing_keys = (
        score_quality(documents, rules, min_probability)
        .where("kept")
        .select("document_key")
        .distinct()
    )
    return semi_join(documents, passing_keys, document_key=document_key())


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_steps: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern.

    Posteriors are initialised so that each bad vote makes a document five times less likely to be good.
    """
    pattern_counts = dict(sorted(pattern_counts.items()))
    posteriors = {votes: 0.2 ** votes.count(BAD) for votes in pattern_counts}
    for _ in range(max_steps):
        good_counts = {
            votes: count * posteriors[votes] for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        model = LabelModel(
            good_share=(sum(good_counts.values()) + 1)
            / (sum(pattern_counts.values()) + 2),
            on_good=[
                _vote_probabilities(good_counts, rule_index, GOOD)
                for rule_index in range(n_rules)
            ],
            on_bad=[
                _vote_probabilities(bad_counts, rule_index, BAD)
                for rule_index in range(n_rules)
            ],
        )
        previous, posteriors = posteriors, {
            votes: (1 + math.tanh(model.log_odds(votes) / 2)) / 2
            for votes in pattern_counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < 1e-6 for votes in pattern_counts
        ):
            break
    return model


def _vote_probabilities(
    documents: Mapping[tuple[int, ...], float], rule_index: int, true_label: int
) -> dict[int, float]:
    counts = {
        true_label: _PRIOR_RIGHT,
        ABSTAIN: _PRIOR_ABSTAINING,
        -true_label: _PRIOR_WRONG,
    }
    for votes, count in documents.items():
        counts[votes[rule_index]] += count
    return {vote: count / sum(counts.values()) for vote, count in counts.items()}


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the metric columns used by the rules, computed over the full `text`. Lines without words are ignored."""
    text = col("_text")
    words = col("_words")
    lines = col("_lines")

    def count_chars_excluding(character_class: str) -> Column:
        return length(regexp_replace(text, f"{character_class}+", ""))

    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars_excluding("[^#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("_repeats")),
        "n_stutters": size(
            F.filter("_repeats", lambda start: words[start] == words[start + 1])
        ),
        "n_lines": size(lines),
        "n_ended_lines": size(
            F.filter(lines, lambda line: line.rlike(r"(?s)^.*[.!?\"”»。]\s*$"))
        ),
        "n_letters": length(text) - count_chars_excluding(r"\p{IsAlphabetic}"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
    }
    return (
        documents.withColumn("_text", sanitize_text("text"))
        .withColumn("_words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "_lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .transform(_with_repeated_trigrams)
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .drop("_text", "_words", "_lines", "_repeats")
    )


def _with_repeated_trigrams(documents: DataFrame) -> DataFrame:
    """Add `_repeats`, the start indices of the trigrams in `_words` that occur more than once.

    Sorting makes duplicate trigrams adjacent. All trigrams are first sorted as longs that pack a hash and a start
    index; only the few that share a hash are then sorted and compared as strings.
    """
    words = col("_words")
    hashed_trigrams = col("_hashed")
    text_trigrams = col("_spelt")

    def encode_trigram(third_word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(words[start], words[start + 1], third_word).cast("long"), 32
            )
            + start
        )

    def decode_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("window"), start.alias("start"))

    candidates = _filter_duplicate_entries(
        hashed_trigrams, lambda packed: shiftright(packed, 32)
    )
    return (
        documents.withColumn(
            "_hashed",
            sort_array(transform(F.slice(words, 3, size(words)), encode_trigram)),
        )
        .withColumn("_spelt", sort_array(transform(candidates, decode_trigram)))
        .withColumn(
            "_repeats",
            _filter_duplicate_entries(text_trigrams, lambda entry: entry["window"])[
                "start"
            ],
        )
        .drop("_hashed", "_spelt")
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries of a sorted array whose key occurs more than once."""
    return F.filter(
        entries,
        lambda entry, i: key(entry).isin(
            key(get(entries, i - 1)), key(get(entries, i + 1))
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )
