"""Pattern-based URL allow/block rules, implemented with built-in Spark functions.

Evaluating every rule's regex against every URL would cost O(rules * URLs). Instead, each rule is indexed by one
literal token that every matching URL must contain, choosing the least frequent among the URLs. An equi-join on tokens
then finds a few candidate rules per URL, and only their regexes are evaluated. Neither side needs to be small.

A rule is a row (`host`, `path`, `verdict`, `priority`). It matches its host and all subdomains when its path is a
prefix of the URL's path. In both patterns, `*` matches any characters and `^` matches a token boundary, where a token
is a run of ASCII letters and digits. Among matching rules, the highest priority wins, then the longest, then `block`.

A null URL, or one without `://`, has an empty host and path. A null host or path in a rule matches anything, a null
priority defaults to 0, and a rule without a verdict is ignored. Duplicate URLs and rules are evaluated only once.
Long URLs are not truncated, and their cost is proportional to their token count. Empty URL input yields no rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
)

from millrace.llm.text import ascii_lower, sanitize_text
from millrace.operators.joins import attach
from millrace.sources.scratch import materialize

# Hostname tokens that indicate adult content, gambling, drug spam, link spam or advertising.
BLOCKED_HOST_WORDS = (
    "adult porn xxx escort casino poker bets betting slots pills viagra spam warez ads adserver tracker"
).split()
# Path patterns for pages that contain forms, lists or code rather than prose.
BLOCKED_PATHS = (
    "*/wp-admin^",
    "*/wp-login^",
    "*/cgi-bin^",
    "*/login^",
    "*/checkout^",
    "*/cart^",
    "*.exe^",
)

Rule = tuple[str | None, str | None, str | None, int | None]

DEFAULT_BLOCK_RULES: tuple[Rule, ...] = (
    *((f"*^{word}^*", "", "block", 0) for word in BLOCKED_HOST_WORDS),
    *(("*", path, "block", 0) for path in BLOCKED_PATHS),
)


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Load large rule sets from files instead."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string, priority: int>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add or replace the `host` and `path` of each `url`, the winning `rule`, its `priority` and the `verdict`.

    If no rule matches, the rule and priority are null and the verdict is `default`.
    """
    address = concat(extract_host("url"), lit("#"), extract_path("url"))
    addresses_df = materialize(pages_df.select(address.alias("address")).distinct())
    tokens_df = addresses_df.select(
        "address", explode(_tokenize_address(col("address"))).alias("token")
    )
    candidates_df = attach(
        tokens_df,
        index_rules(rules_df, tokens_df.groupBy("token").count()),
        "token",
        how="inner",
    )
    decisions_df = (
        candidates_df.where(regexp_like("address", "expression"))
        .groupBy("address")
        .agg(F.max("decision").alias("decision"))
    )
    joined_df = attach(
        pages_df.select(struct("*").alias("row"), address.alias("address")),
        decisions_df,
        "address",
    )
    new_cols = {
        "host": extract_host("row.url"),
        "path": extract_path("row.url"),
        "rule": col("decision.rule"),
        "priority": col("decision.priority"),
        "verdict": coalesce("decision.verdict", lit(default)),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pages_df.columns
        if name.lower() not in new_cols
    ]
    return joined_df.select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first `://` to the next `/`, `?` or `#`, lowercasing ASCII letters."""
    return ascii_lower(regexp_extract(sanitize_text(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to `?` or `#`."""
    return regexp_extract(sanitize_text(url), "://[^/?#]*([^?#]*)", 1)


def index_rules(rules_df: DataFrame, token_counts_df: DataFrame) -> DataFrame:
    """Index each rule's `expression` and `decision` by its least frequent `token`, preferring longer tokens on ties.

    Frequencies come from the (`token`, `count`) rows of `token_counts_df`. Expressions are matched against an address:
    the host and path joined by `#`, which neither can contain. A rule with no complete token is indexed by the empty
    token, which every address has.
    """
    host = ascii_lower(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))
    name = concat(host, path)
    priority = coalesce("priority", lit(0))
    decision = struct(
        priority.alias("priority"),
        length(name).alias("length"),
        "verdict",
        name.alias("rule"),
    )
    # Skip tokens next to a `*` or at the end of the path prefix, since they may be only part of a URL token.
    complete_tokens = regexp_extract_all(
        ascii_lower(concat(host, lit("#"), path, lit("*"))),
        lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"),
        0,
    )
    rule_tokens_df = rules_df.where(col("verdict").isNotNull()).select(
        concat(
            lit(r"^(?:[^#]*\.)?"),
            _pattern_to_regex(host),
            lit("#"),
            _pattern_to_regex(path),
        ).alias("expression"),
        decision.alias("decision"),
        explode_outer(complete_tokens).alias("token"),
    )
    token_sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        attach(rule_tokens_df, token_counts_df, "token")
        .groupBy("expression", "decision")
        .agg(coalesce(F.min(token_sort_key)["token"], lit("")).alias("token"))
    )


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a rule pattern to a regular expression."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit("(?!(?<=[A-Za-z0-9])[A-Za-z0-9])"))
    return regexp_replace(with_boundaries, r"\*+", "[^#]*")


def _tokenize_address(address: Column) -> Column:
    return array_distinct(array_append(split(ascii_lower(address), "[^a-z0-9]+"), ""))
