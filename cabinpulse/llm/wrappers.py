"""Main text extraction from web pages using wrapper induction.

Simple tree matching aligns every page of a host with the host's most typical layout (the pivot), whose
nodes are the wrapper's slots. Counting the texts in each slot across all pages identifies template text,
which is constant or drawn from a small pool. The slot with the most non-template text is the content.
All counting uses aggregations, so no task has to hold all of a host's pages in memory.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from cabinpulse.llm import article, dom
from cabinpulse.llm.tree_matching import UNMATCHED, align, extract_layout
from cabinpulse.llm.urls import extract_host
from cabinpulse.llm.words import slices_by_size
from cabinpulse.operators.joins import lookup_join
from cabinpulse.scratch import Stage, staged, staging
from cabinpulse.session import ship_package

_BLOCK = pa.struct(
    {
        "node": pa.int32(),
        "digest": pa.int64(),
        "container": pa.int32(),
        "weight": pa.float64(),
    }
)
_OUTLINE = pa.schema(
    {
        "host": pa.string(),
        "article": pa.int64(),
        "frame": pa.int64(),
        "layout": pa.string(),
        "blocks": pa.list_(_BLOCK),
    }
)

# Pages with the same element labels down to this depth are assumed to share a template.
_FRAME_DEPTH = 2


@dataclass(frozen=True)
class InductionParams:
    """Thresholds for classifying a text as template. Duplicates of an article count as one page."""

    min_pages: int = 3
    # A text is constant if at least this fraction of the host's pages has it in the same slot.
    constant_share: float = 0.8
    # A slot rotates through a pool of stock texts, such as ads, if its texts average at least this many occurrences.
    stock_repeats: float = 3.0
    # A stock text accounts for at least this fraction of its slot's occurrences. Both shares bound a wrapper's size.
    stock_share: float = 0.01


def induce_wrappers(
    pages: DataFrame, params: InductionParams = InductionParams()
) -> DataFrame:
    """Learn one ``wrapper`` per ``host`` from all pages. Wrappers can be stored and applied to later crawls.

    A wrapper is JSON: the ``pivot`` layout, the ``template`` texts by slot and hash, and the ``content`` slot.
    """
    spark = pages.sparkSession
    ship_package(spark)
    with_host = pages.select(extract_host(col("url")).alias("host"), "html").where(
        "host != '' AND html != ''"
    )
    with staging(spark) as stage:
        outlines = with_host.mapInArrow(_outlines, from_arrow_schema(_OUTLINE))
        outlines = outlines.groupBy("host", "article").agg(
            F.min(struct("frame", "layout", "blocks")).alias("page")
        )
        outlines = stage(outlines.select("host", "article", "page.*"))
        pivots = stage(_select_pivots(outlines))
        aligned = lookup_join(outlines, pivots, ["host"], "article").withColumn(
            "slots", _align("layout", "pivot")
        )
        texts = stage(_texts_by_slot(aligned))
        template = stage(_template_texts(texts, params, stage))
        non_template = texts.join(template, ["host", "slot", "digest"], "anti").where(
            col("container") != UNMATCHED
        )
        weights = non_template.groupBy("host", "container").agg(
            F.round(F.sum("weight")).alias("weight")
        )
        content_slots = weights.groupBy("host").agg(
            expr("max_by(container, (weight, -container)) AS content")
        )
        host_templates = template.groupBy("host").agg(
            sort_array(collect_list(array("slot", "digest"))).alias("template")
        )
        joined = pivots.join(host_templates, "host", "left").join(
            content_slots, "host", "left"
        )
        return staged(
            joined.select(
                "host", to_json(struct("pivot", "template", "content")).alias("wrapper")
            )
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and the article ``text``, one block per line.

    If ``wrappers`` is omitted, they are induced from ``pages``. Character references are decoded, and
    whitespace within a block is collapsed to a single space.

    Null or empty HTML and boilerplate-only pages yield empty text. Extraction falls back to markup alone
    if a page's URL is null, its host has no wrapper, or all of its text is template. Duplicate pages and
    null ids are preserved. If containers tie on weight, the first is chosen as the article. Other columns
    are ignored, pages are not truncated, and empty input returns an empty result.
    """
    ship_package(pages.sparkSession)
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    with_host = pages.select(
        "page_id",
        "url",
        "html",
        extract_host(col("url")).alias("host"),
        xxhash64("page_id", "url").alias("spread"),
    )
    joined = lookup_join(with_host, wrappers, ["host"], "spread").select(
        "page_id", "url", "html", "wrapper"
    )
    return joined.mapInArrow(
        _extract_batch_texts,
        with_host.select("page_id", "url", col("html").alias("text")).schema,
    )


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _decode_html(html: pa.Array) -> Iterator[str]:
    return (
        (page.as_py() or b"").decode(errors="replace")
        for page in html.cast(pa.binary())
    )


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(batch["html"]):
            pages = zip(
                batch["host"][row_slice].to_pylist(),
                _decode_html(batch["html"][row_slice]),
            )
            yield pa.RecordBatch.from_pylist(
                [{"host": host, **_outline(html)} for host, html in pages], _OUTLINE
            )


def _outline(html: str) -> dict[str, Any]:
    """Parse a page into its layout and blocks, replacing each text with its hash."""
    page = dom.parse(html)
    layout, node_by_element = extract_layout(page.elements)
    candidates = article.candidate_blocks(page)
    weighted = article.weight_blocks(candidates)
    # Count only the highest-weight container per layout node, or many short comments would outweigh an article.
    top_containers = {
        node_by_element[el]: el
        for el, _ in reversed(article.container_weights(weighted).most_common())
    }
    blocks = {
        (node_by_element[block.element], _digest(block.text)): (0, 0.0)
        for block in page.blocks
    }
    for block, container, weight in weighted:
        if top_containers[node_by_element[container]] is container:
            blocks[node_by_element[block.element], _digest(block.text)] = (
                node_by_element[container],
                weight,
            )
    return {
        "article": _digest("\n".join(block.text for block in candidates)),
        "frame": _digest(
            " ".join(
                sorted({el.label for el in page.elements if el.depth <= _FRAME_DEPTH})
            )
        ),
        "layout": layout,
        "blocks": [(*key, *value) for key, value in blocks.items()],
    }


def _select_pivots(outlines: DataFrame) -> DataFrame:
    """Return each host's ``n_pages`` and ``pivot``, the most common layout of its most common frame.

    Ties go to the shortest layout.
    """
    page_counts = outlines.groupBy("host", "frame", col("layout").alias("pivot")).agg(
        count("*").alias("n_pages")
    )
    best_pivot = max_by("pivot", struct("n_pages", -length("pivot"), "pivot")).alias(
        "pivot"
    )
    for keys in (["host", "frame"], ["host"]):
        page_counts = page_counts.groupBy(*keys).agg(
            best_pivot, F.sum("n_pages").alias("n_pages")
        )
    return page_counts


@arrow_udf(ArrayType(IntegerType()))
def _align(layouts: pa.Array, pivots: pa.Array) -> pa.Array:
    return pa.array(
        map(align, layouts.to_pylist(), pivots.to_pylist()), pa.list_(pa.int32())
    )


def _texts_by_slot(aligned: DataFrame) -> DataFrame:
    """Return each slot's distinct texts with their page count and the weight they add to their container's slot."""
    aligned_blocks = transform(
        "blocks",
        lambda block: block.withField("node", col("slots")[block["node"]]).withField(
            "container", col("slots")[block["container"]]
        ),
    )
    blocks = aligned.select("host", "n_pages", inline(aligned_blocks)).where(
        col("node") != UNMATCHED
    )
    return blocks.groupBy("host", "n_pages", col("node").alias("slot"), "digest").agg(
        count("*").alias("n_uses"),
        F.max("container").alias("container"),
        F.sum("weight").alias("weight"),
    )


def _template_texts(
    texts: DataFrame, params: InductionParams, stage: Stage
) -> DataFrame:
    n_uses = col("n_uses")
    slot_stats = texts.groupBy("host", "slot").agg(
        F.sum(n_uses).alias("slot_uses"), avg(n_uses).alias("repeats")
    )
    stock_slots = stage(slot_stats.where(col("repeats") >= params.stock_repeats))
    recurring = lookup_join(
        texts.where(n_uses >= params.min_pages), stock_slots, ["host", "slot"], "digest"
    )
    is_constant = n_uses >= params.constant_share * col("n_pages")
    is_stock = n_uses >= params.stock_share * col("slot_uses")
    return recurring.where(is_constant | is_stock).select("host", "slot", "digest")


class _Wrapper(NamedTuple):
    pivot: str
    template: frozenset[tuple[int, int]]
    content: int | None


@lru_cache(maxsize=256)
def _read_wrapper(stored: str) -> _Wrapper:
    fields = json.loads(stored)
    return _Wrapper(
        fields["pivot"],
        frozenset(map(tuple, fields.get("template", ()))),
        fields.get("content"),
    )


def _extract_batch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for row_slice in slices_by_size(input_batch["html"]):
            batch = input_batch[row_slice]
            texts = pa.array(
                map(
                    _extract_page_text,
                    _decode_html(batch["html"]),
                    batch["wrapper"].to_pylist(),
                ),
                pa.string(),
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)


def _extract_page_text(html: str, stored_wrapper: str | None) -> str:
    page = dom.parse(html)
    layout, node_by_element = extract_layout(page.elements)
    candidates = article.candidate_blocks(page)
    if not candidates:
        return ""
    wrapper = _read_wrapper(stored_wrapper) if stored_wrapper else None
    slots = align(layout, wrapper.pivot) if wrapper else None
    content_blocks = [
        block
        for block in candidates
        if not wrapper
        or (slots[node_by_element[block.element]], _digest(block.text))
        not in wrapper.template
    ] or candidates
    weights = article.container_weights(article.weight_blocks(content_blocks))
    text_elements = dict.fromkeys(
        el for block in content_blocks for el in block.element.lineage()
    )
    in_content_slot = [
        el
        for el in text_elements
        if wrapper and slots[node_by_element[el]] == wrapper.content
    ]
    container = max(in_content_slot or weights, key=weights.get)
    return "\n".join(
        block.text for block in article.article_blocks(content_blocks, container)
    )
