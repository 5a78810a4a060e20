"""Main-text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree, where a node groups the elements at the same DOM path. Template content is
uniform across pages, while authored content varies. Entropy measures this variation for a node's presentation (its
block sequences) and for its content (the block texts). Low-importance branches are then pruned from each page, as
described in `main_branch`.

Each page is parsed once and stored with neighbouring rows in a bounded-size chunk. A node id is a hash of the host and
path, so the tree is a plain aggregation over the stored pages and large hosts are distributed across all tasks. Tree
rows are then shuffled to the chunks that reference them. HTML and text are never shuffled, and nothing is collected.

Null or blank HTML yields empty text. Pages without a host belong to no tree and are evaluated individually. Pages with
the same article count once in the tree, so duplicates are not mistaken for template content; each still gets its text.
Branches tied on weight are both kept. Time and memory are linear for any page length or depth. Empty input yields no
rows. An existing `text` column is overwritten; no other column name can collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import get_type_hints

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expm1,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    log1p,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.batches import pieces
from millrace.llm.html_marks import ANYWHERE
from millrace.llm.html_tree import Element, parse_page, text_hash
from millrace.llm.main_branch import Node, select_content_elements
from millrace.llm.text import sanitize_text
from millrace.llm.url_rules import extract_host
from millrace.operators.joins import attach
from millrace.sources.scratch import materialize, materialize_bucketed

# Weight of content in a node's importance; the remainder goes to presentation.
CONTENT_WEIGHT = 0.9
# Text on this many pages counts as template regardless of host size; otherwise rotating ads would look like content.
TEMPLATE_PAGES = 8

_ARROW_TYPES = {int: pa.int64(), float: pa.float64(), bool: pa.bool_()}
_PARSED_PAGE_TYPE = pa.struct(
    {
        "chunk": pa.int64(),
        "article": pa.int64(),
        "elements": pa.list_(
            pa.struct(
                {
                    name: _ARROW_TYPES[py_type]
                    for name, py_type in get_type_hints(Element).items()
                }
            )
        ),
        "blocks": pa.list_(pa.struct({"element": pa.int32(), "text": pa.string()})),
    }
)


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.5,
    trust_markup: bool = True,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """Replace `html` with `text` in each (`url`, `html`) row: the retained blocks, in order, joined by blank lines.

    `min_importance` is relative to the page's highest-weighted text. If `trust_markup` is false, only the tree is used.
    `chunk_bytes` sets how much page data is stored per file and pruned together; it never affects the result.
    """
    parsed_df = materialize_bucketed(
        parse_pages(pages, trust_markup, chunk_bytes), "chunk"
    )
    node_keys = parsed_df.select(
        col("chunk").alias("asker"), explode("elements.node").alias("node")
    ).distinct()
    chunk_nodes = attach(
        node_keys, build_site_style_tree(parsed_df), "node", how="inner"
    )

    def prune_chunk(chunk: pa.Table, nodes: pa.Table) -> pa.Table:
        tree = {
            row["node"]: Node(*(row[name] for name in Node._fields))
            for row in nodes.to_pylist()
        }
        return pa.table(
            {
                "row": chunk["row"],
                "text": _extract_chunk_texts(chunk, tree, min_importance),
            }
        )

    schema = StructType([parsed_df.schema["row"]]).add("text", "string")
    return (
        parsed_df.groupBy("chunk")
        .cogroup(chunk_nodes.groupBy("asker"))
        .applyInArrow(prune_chunk, schema)
        .select("row.*", "text")
    )


def parse_pages(
    pages: DataFrame, trust_markup: bool = True, chunk_bytes: int = 8 << 20
) -> DataFrame:
    """Parse each page into `elements` and `blocks`, assign its `chunk`, and pack its other columns into `row`.

    `article` is a hash shared by duplicates of the same article, or null if the page has no host.
    """
    passthrough_cols = struct("*").dropFields("html", "text")
    input_df = pages.select(
        passthrough_cols.alias("row"),
        extract_host("url").alias("host"),
        sanitize_text("html").alias("html"),
    )
    parse = partial(
        _parse_in_chunks, trust_markup=trust_markup, chunk_bytes=chunk_bytes
    )
    return input_df.mapInArrow(
        parse, StructType([input_df.schema["row"], *from_arrow_type(_PARSED_PAGE_TYPE)])
    )


def build_site_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Return one row per `node` shared by two or more parsed pages, with the fields of `Node`.

    Importance ranges from 0 to 1. Presentation importance increases with the entropy of the node's styles; content
    importance decreases with the mean entropy of each text's distribution over pages. That entropy is normalised
    against the pages containing the node's parent, or against all of the host's pages if the node is too rare to rule
    out coincidence: a quotation in two articles out of hundreds is not template content. Typical lengths are geometric
    means, which are robust to a single long page and low for nodes that are empty on many pages.
    """
    pages_with_host = parsed_df.where(isnotnull("article"))
    nodes = materialize(
        _compute_presentation_stats(pages_with_host).where(col("n_pages") > 1)
    )
    n_pages = col("n_pages")
    page_counts = nodes.select("node", "n_pages")
    parent_log_base = TEMPLATE_PAGES * coalesce("n_parent_pages", n_pages) / n_pages
    log_base = when(n_pages < TEMPLATE_PAGES, col("n_host_pages") + 1).otherwise(
        parent_log_base
    )
    content_score = 1 - coalesce("text_entropy", lit(0.0)) / log(log_base)
    presentation_score = col("style_entropy") / log(n_pages + 1)
    return (
        nodes.join(_compute_text_entropy(pages_with_host), "node", "left")
        .transform(attach, page_counts.toDF("parent", "n_parent_pages"), "parent")
        .transform(attach, page_counts.toDF("root", "n_host_pages"), "root")
        .withColumn(
            "importance",
            F.round(
                CONTENT_WEIGHT * content_score
                + (1 - CONTENT_WEIGHT) * presentation_score,
                9,
            ),
        )
        .select("node", *Node._fields)
    )


def _compute_presentation_stats(parsed_df: DataFrame) -> DataFrame:
    """Compute `parent`, `root`, `n_pages`, `style_entropy` (nats) and geometric-mean `n_prose` and `bulk` per `node`."""
    length_cols = ("n_prose", "bulk")
    count = col("count")

    def with_parent_and_root(element: Column) -> Column:
        parent, root = (
            get("elements", index)["node"]
            for index in (element["parent"].cast("int"), 0)
        )
        return element.withField("parent", parent).withField("root", root)

    return (
        parsed_df.select("article", inline(transform("elements", with_parent_and_root)))
        .groupBy("node", "parent", "root", "article")
        .agg(*(F.min(name).alias(name) for name in ("style", *length_cols)))
        .groupBy("node", "parent", "root", "style")
        .agg(
            F.count("*").alias("count"),
            *(F.sum(log1p(name)).alias(name) for name in length_cols),
        )
        .groupBy("node", "parent", "root")
        .agg(
            F.sum(count).alias("n_pages"),
            (log(F.sum(count)) - F.sum(count * log(count)) / F.sum(count)).alias(
                "style_entropy"
            ),
            *(
                F.round(expm1(F.sum(name) / F.sum(count)), 6).alias(name)
                for name in length_cols
            ),
        )
    )


def _compute_text_entropy(parsed_df: DataFrame) -> DataFrame:
    """Compute `text_entropy` (nats) per `node`: the length-weighted mean entropy of its texts' distributions over pages."""

    def to_text_occurrence(block: Column) -> Column:
        node = get("elements", block["element"])["node"]
        text = block["text"]
        return struct(
            node.alias("node"),
            xxhash64(text).alias("text"),
            length(text).alias("n_chars"),
        )

    weight = col("count") * col("n_chars")
    entropy = log(least("count", lit(TEMPLATE_PAGES)))
    return (
        parsed_df.select("article", inline(transform("blocks", to_text_occurrence)))
        .distinct()
        .groupBy("node", "text", "n_chars")
        .count()
        .groupBy("node")
        .agg((F.sum(weight * entropy) / F.sum(weight)).alias("text_entropy"))
    )


def _parse_in_chunks(
    batches: Iterator[pa.RecordBatch], trust_markup: bool, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    n_bytes = 0
    for batch in batches:
        for sub_batch in pieces(batch, min(chunk_bytes, 1 << 20)):
            chunk_id = partition_id << 32 | n_bytes // chunk_bytes
            n_bytes += sub_batch.nbytes
            pages = zip(
                sub_batch["host"].to_pylist(),
                sub_batch["html"].to_pylist(),
                strict=True,
            )
            parsed = pa.array(
                [
                    (chunk_id, *_parse_page_record(host, html, trust_markup))
                    for host, html in pages
                ],
                _PARSED_PAGE_TYPE,
            )
            yield pa.RecordBatch.from_struct_array(parsed).add_column(
                0, "row", sub_batch["row"]
            )


def _parse_page_record(host: str, html: str, trust_markup: bool) -> tuple:
    page = parse_page(host, html, trust_markup)
    return _article_hash(*page) if host else None, *page


def _article_hash(elements: list[Element], blocks: list[tuple[int, str]]) -> int:
    """Hash the non-boilerplate text. If none is marked as an article, add the longest block, which may be the body."""
    boilerplate = set()
    for index, element in enumerate(elements):
        if element.is_furniture or element.parent in boilerplate:
            boilerplate.add(index)
    texts = [text for index, text in blocks if index not in boilerplate]
    if all(
        index in boilerplate or elements[index].scope == ANYWHERE for index, _ in blocks
    ):
        texts.append(max((text for _, text in blocks), key=len, default=""))
    return text_hash("\n".join(texts))


def _extract_chunk_texts(
    chunk: pa.Table, tree: dict[int, Node], min_importance: float
) -> pa.Array:
    """Return each page's main text. Only the elements are converted to Python objects; the blocks stay in Arrow."""
    elements = chunk["elements"].combine_chunks()
    blocks = chunk["blocks"].combine_chunks()
    page_masks = (
        select_content_elements(
            [Element(**row) for row in page.as_py()], tree, min_importance
        )
        for page in elements
    )
    element_mask = np.array(
        [is_content for page_mask in page_masks for is_content in page_mask], bool
    )
    page_indices = pc.list_parent_indices(blocks).to_numpy()
    flat_blocks = blocks.flatten()
    element_offsets = elements.offsets.to_numpy() - elements.offsets[0].as_py()
    block_mask = element_mask[
        element_offsets[page_indices] + flat_blocks.field("element").to_numpy()
    ]
    offsets = np.searchsorted(page_indices[block_mask], np.arange(len(chunk) + 1))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, flat_blocks.field("text").filter(block_mask)),
        "\n\n",
    )
