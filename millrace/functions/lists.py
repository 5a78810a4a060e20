"""Lookups in child tables that the replica stores as arrays of structs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

_MAX_UNBUCKETED_SIZE = 64


def lookup_first(entries: str, field: str, **filters: Column | str) -> Column:
    """Return `field` of the first entry that matches `filters`, or null if there is no match.

    Unlike a lambda over whole structs, a positional lookup stays inside codegen and allows nested column
    pruning in Parquet.
    """
    if len(filters) == 1:
        ((name, value),) = filters.items()
        keys = col(f"{entries}.{name}")
        key = lit(value)
    else:
        keys = arrays_zip(*(col(f"{entries}.{name}").alias(name) for name in filters))
        key = struct(*(lit(value).alias(name) for name, value in filters.items()))
    return _lookup_by_position(col(f"{entries}.{field}"), keys, key)


def bucket_by_key(entries: str, key: str) -> Column:
    """Split an array into hash buckets on the `key` field, for use with `lookup_bucketed`.

    Scanning an array of n entries for each of an order's n lines is O(n^2). With about sqrt(n) buckets, building
    and searching are both O(n * sqrt(n)). Short arrays use a single bucket.
    """
    n_buckets = (sqrt(array_size(entries)) / 2).cast("int")
    buckets = transform(
        sequence(lit(0), n_buckets - 1),
        lambda bucket_id: F.filter(
            entries, lambda entry: pmod(F.hash(entry[key]), n_buckets) == bucket_id
        ),
    )
    return when(array_size(entries) > _MAX_UNBUCKETED_SIZE, buckets).otherwise(
        array(entries)
    )


def lookup_bucketed(buckets: str, field: str, key: str, lookup_key: Column) -> Column:
    """Like `lookup_first`, for an array that `bucket_by_key` has bucketed on `key`."""
    bucket = get(buckets, pmod(F.hash(lookup_key), array_size(buckets)))
    return _lookup_by_position(bucket[field], bucket[key], lookup_key)


def deduplicate_by_key(entries: Column | str, *key_fields: str) -> Column:
    """Keep the first entry for each distinct key, using null-safe equality."""

    def add_sort_key(entry: Column, index: Column) -> Column:
        return struct(
            struct(*(entry[name] for name in key_fields)).alias("key"),
            index,
            entry.alias("entry"),
        )

    def keep_first(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda x, i: ~x["key"].eqNullSafe(get(sorted_entries, i - 1)["key"]),
        )

    # A one-element array binds the sorted array to a lambda variable, so it is sorted once rather than per entry.
    return flatten(
        transform(array(sort_array(transform(entries, add_sort_key))), keep_first)
    )["entry"]


def filter_entries(entries: str, **filters: Column | str) -> Column:
    """Return the entries that match `filters`, preserving their order."""
    return F.filter(
        entries,
        lambda entry: reduce(
            operator.and_, (entry[name] == value for name, value in filters.items())
        ),
    )


def size_or_zero(entries: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(entries), lit(0)).cast("long")


def concat_distinct(value: Column) -> Column:
    """Aggregate: concatenate the distinct values in ascending order, comma-separated; null if there are none."""
    values = collect_set(value)
    return when(size(values) > 0, array_join(sort_array(values), ", "))


def _lookup_by_position(values: Column, keys: Column, lookup_key: Column) -> Column:
    return get(values, (array_position(keys, lookup_key) - 1).cast("int"))
