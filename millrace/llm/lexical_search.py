"""Exact top-k BM25 retrieval for a set of queries, using integer arithmetic.

One pass over the texts materializes each document's length and its frequencies of the query terms; corpus statistics
are aggregated from that table. The table is then read in shards of bounded size. Each shard is inverted into impact
lists and searched with the Best Position Algorithm, and the per-shard results are merged. The index is partitioned by
document rather than by term, so postings are never shuffled and neither frequent terms nor duplicates cause skew.

Queries are sent to the tasks in blocks of bounded size. Each block scans the corpus once.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or blank documents have no
terms and are excluded from the statistics; null or blank queries return no results. Ties are broken by ascending
`doc_id`, nulls last. Each row is a separate document or query, even if rows or ids are duplicated. Processing a text
takes roughly linear time and ten times its size in memory. Empty input returns no rows. Only the ids and `text` are
read, so other columns cannot cause name collisions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from millrace.llm.batches import map_chunks, pieces, to_utf8_buffer
from millrace.llm.best_position import ImpactLists
from millrace.llm.text import sanitize_text
from millrace.operators.joins import union_by_name
from millrace.operators.running import with_running_total
from millrace.sources.scratch import materialize

# Maps term bytes to their lowercase form and separator bytes to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# Bytes each query adds to a block in addition to its text.
_QUERY_OVERHEAD_BYTES = 16
# Each query's per-shard results are first merged in this many groups, so no task receives the results of all shards.
_MERGE_PARTITIONS = 64


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with k1 in tenths and b in hundredths. Integer scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    def term_weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_norm(self, length: int, n_documents: int, total_length: int) -> int:
        """Return a document's length normalisation factor, as a percentage of the mean length."""
        return (
            100 - self.b_percent + self.b_percent * length * n_documents // total_length
        )

    def impacts(
        self, weights: np.ndarray, counts: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score."""
        return weights * (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)
        )


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    query_block_bytes: int = 4 << 20,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the top-k documents (`doc_id`, `text`) with a positive score for each query (`query_id`, `text`).

    The output has `query_id`, a 1-based `rank`, `doc_id` and `score`. A block holds up to `query_block_bytes` of
    queries plus at most one more query, and a shard holds about `shard_bytes` of term counts. Both settings affect
    performance only, never the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    indexed_queries = _assign_query_blocks(queries, query_block_bytes)
    blocks = [
        block for (block,) in indexed_queries.select("block").distinct().collect()
    ] or [0]
    candidates = union_by_name(
        _top_k_per_shard(
            documents,
            indexed_queries.where(col("block") == block),
            k,
            scoring,
            shard_bytes,
        )
        for block in blocks
    )
    top_k = _top_k_per_group(
        _top_k_per_group(candidates, k, "query", col("task") % _MERGE_PARTITIONS),
        k,
        "query",
    )
    return top_k.join(indexed_queries, "query").select(
        "query_id", "rank", "doc_id", "score"
    )


def tokenize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts as one flat, ordered array, along with the index of each term's text."""
    data, offsets = to_utf8_buffer(texts)
    normalized = pa.py_buffer(data.translate(_TERM_TRANSLATION_TABLE))
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
    is_term = pc.not_equal(tokens.values, "")
    return (
        tokens.values.filter(is_term),
        pc.list_parent_indices(tokens).filter(is_term).to_numpy(),
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's `length` in terms, the ids of the vocabulary `terms` it contains, and their `counts`."""
    terms, text_indices = tokenize_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    lists = (
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (pairs & 0xFFFFFFFF, counts)
    )
    lengths = np.bincount(text_indices, minlength=len(texts))
    return pa.StructArray.from_arrays([lengths, *lists], ["length", "terms", "counts"])


@dataclass(frozen=True)
class _ShardSearch:
    """A block of queries and the corpus-wide statistics a task needs to run them against a shard."""

    queries: np.ndarray
    query_terms: pa.ListArray
    weights: np.ndarray
    n_documents: int
    total_length: int
    scoring: Bm25
    k: int

    def winners(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        index = self._inverted(shard)
        rankings = [
            index.top(terms.values.to_numpy().astype(np.int64), self.k)
            for terms in self.query_terms
        ]
        return pa.table(
            {
                "query": np.repeat(
                    self.queries, [len(ranking.scores) for ranking in rankings]
                ),
                "doc_id": shard["doc_id"].take(
                    np.concatenate([ranking.documents for ranking in rankings])
                ),
                "score": np.concatenate([ranking.scores for ranking in rankings]),
            }
        )

    def _inverted(self, shard: pa.Table) -> ImpactLists:
        terms, counts = (
            pc.list_flatten(shard[name]).to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        doc_indices = np.repeat(
            np.arange(len(shard)), pc.list_value_length(shard["terms"])
        )
        norms = [
            self.scoring.length_norm(n, self.n_documents, self.total_length)
            for n in shard["length"].to_pylist()
        ]
        impacts = self.scoring.impacts(
            self.weights[terms], counts, np.array(norms)[doc_indices]
        )
        return ImpactLists(terms, doc_indices, impacts, len(self.weights))


def _assign_query_blocks(queries: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each row a unique `query` id and a `block` number."""
    df = queries.select(
        "query_id",
        sanitize_text("text").alias("text"),
        monotonically_increasing_id().alias("query"),
    )
    sized = materialize(df).withColumns(
        {"size": octet_length("text") + _QUERY_OVERHEAD_BYTES, "block": lit(0)}
    )
    if (sized.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        return sized
    with_offsets = with_running_total(
        sized, "size", group=["block"], order=["query"], before="earlier"
    )
    return materialize(
        with_offsets.withColumn("block", expr(f"earlier div {block_bytes}"))
    )


def _top_k_per_shard(
    documents: DataFrame, block: DataFrame, k: int, scoring: Bm25, shard_bytes: int
) -> DataFrame:
    """Return each shard's top-k (`doc_id`, `score`) for each `query` in a block, with the partition id as `task`."""
    queries = block.select("query", "text").toArrow()
    texts = queries["text"].combine_chunks()
    vocabulary = tokenize_terms(texts)[0].unique()
    counter = partial(count_terms, vocabulary=vocabulary)
    term_stats = map_chunks(
        sanitize_text("text"),
        counter,
        "length bigint, terms array<int>, counts array<int>",
    )
    term_counts = materialize(
        documents.select("doc_id", term_stats.alias("held")).select("doc_id", "held.*")
    )

    n_documents, total_length = (
        term_counts.where(col("length") > 0).agg(count("*"), F.sum("length")).first()
    )
    weights = np.zeros(len(vocabulary), np.int64)
    for term, doc_freq in (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        weights[term] = scoring.term_weight(doc_freq, n_documents)
    searcher = _ShardSearch(
        queries["query"].to_numpy(),
        counter(texts).field("terms"),
        weights,
        n_documents,
        total_length,
        scoring,
        k,
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield from searcher.winners(shard).to_batches()

    schema = (
        StructType()
        .add("query", "long")
        .add("doc_id", term_counts.schema["doc_id"].dataType)
        .add("score", "long")
    )
    candidates = term_counts.where(F.size("terms") > 0).mapInArrow(
        search_shards, schema
    )
    return candidates.withColumn("task", spark_partition_id())


def _iter_shards(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a partition's rows as tables of at most `max_bytes`. An oversized row gets its own table."""
    buffer, size = [], 0
    for chunk in (chunk for batch in batches for chunk in pieces(batch, max_bytes)):
        if buffer and size + chunk.nbytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
        buffer.append(chunk)
        size += chunk.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _top_k_per_group(df: DataFrame, k: int, *group_cols: Column | str) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return df.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
