"""Main text extraction from web pages, using wrappers inferred from all pages of each host.

Wrapper inference never shuffles pages. Each task builds one wrapper per host from the pages it reads (:mod:`wrappers`),
and these partial wrappers are merged by tree aggregation, so even a host with a third of all pages causes no skew.
A second scan aligns each page with its host's wrapper and extracts the article's slots (:mod:`article`).
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    spark_partition_id,
)

from branchwork.llm.article import Template
from branchwork.llm.markup import label_of, tokenize
from branchwork.llm.tasks import (
    Columns,
    Lookup,
    map_batches,
    split,
    stored,
    stored_with,
)
from branchwork.llm.wrappers import (
    Node,
    format_wrapper,
    prune_rare_nodes,
    from_json,
    generalise,
    build_page_wrapper,
    to_json,
)
from branchwork.sources.folders import discard

# Fan-in of the tree aggregation: the number of partitions whose wrappers are merged at a time.
MERGED_AT_ONCE = 256

# Wrappers are emitted after this many bytes of HTML, which bounds task memory regardless of the number of hosts.
_PAGE_BYTES = 2**23

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]*)"
_CACHED_LABELS, _CACHED_WRAPPERS = 4096, 64


def infer_wrappers(pages: DataFrame, most_nodes: int = 2_000) -> DataFrame:
    """Return one row per ``host`` with its ``pages`` count and its ``wrapper``, as JSON and as a readable ``expression``.

    ``pages`` has ``url`` and ``html``. Every page with a host is used and matches its wrapper, unless the wrapper
    exceeded ``most_nodes`` and its rarest nodes were pruned. Pruning loses no text: those parts are classified per page.
    """
    host_pages = _with_host(pages).filter("host IS NOT NULL").select("host", "html")
    infer_batch = partial(_infer_batch_wrappers, most_nodes=most_nodes)
    wrappers = map_batches(
        host_pages, infer_batch, "host string, wrapper string", batch_bytes=_PAGE_BYTES
    )
    wrappers = stored(wrappers.withColumn("part", spark_partition_id()))
    while True:
        grouped = wrappers.selectExpr(
            "host", f"int(part div {MERGED_AT_ONCE}) AS part", "wrapper"
        )
        sorted_wrappers = grouped.repartition("host", "part").sortWithinPartitions(
            "host", "part", "wrapper"
        )
        schema = "host string, part int, pages long, wrapper string, expression string"
        previous_level = wrappers
        merged = sorted_wrappers.mapInArrow(
            partial(_merge_partition_wrappers, most_nodes=most_nodes), schema
        )
        wrappers, metrics = stored_with(merged, last_part=F.max("part"))
        discard(previous_level)
        if not metrics["last_part"]:
            return wrappers.drop("part")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id`` and ``url``, the extracted article ``text``, and its length as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. A ``<br>`` also ends a block. ``wrappers`` is the output of :func:`infer_wrappers`, run on ``pages`` by
    default.

    Null or empty HTML and pages without an article produce an empty string. If the URL is null or has no host, or the
    host has no wrapper, the page is classified on its own. Malformed markup is parsed as a browser would parse it, and
    there is no limit on page length or depth. If several elements tie as the article, the first is selected. Each input
    row produces one output row, including duplicate rows and null IDs. Extra columns are ignored, and empty input
    returns no rows.
    """
    wrapper_lookup = Lookup.of(
        (infer_wrappers(pages) if wrappers is None else wrappers).select(
            "host", "wrapper"
        )
    )
    joined = wrapper_lookup.join(
        _with_host(pages, "page_id"), "host", "left", may_be_hot=True
    )
    schema = f"{pages.select('page_id').schema.toNullable().toDDL()}, url string, text string"
    texts = map_batches(
        joined.select("page_id", "url", "html", "wrapper"),
        _extract_batch,
        schema,
        batch_bytes=_PAGE_BYTES,
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _with_host(pages: DataFrame, *extra_columns: str) -> DataFrame:
    url, html = (make_valid_utf8(col(name).cast("string")) for name in ("url", "html"))
    host = nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))
    return pages.select(
        *extra_columns,
        url.alias("url"),
        coalesce(html, lit("")).alias("html"),
        host.alias("host"),
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[Node, list[str]]]:
    get_label = lru_cache(_CACHED_LABELS)(label_of)
    return (
        build_page_wrapper(*tokenize(html.as_py(), get_label)) for html in batch["html"]
    )


def _infer_batch_wrappers(batch: pa.RecordBatch, most_nodes: int) -> Columns:
    batch, wrappers = batch.sort_by("host"), {}
    for host, pages in groupby(
        zip(batch["host"].to_pylist(), _parse_pages(batch)), itemgetter(0)
    ):
        wrappers[host] = to_json(
            _merge_wrappers((page for _, (page, _) in pages), most_nodes, trim_every=64)
        )
    return {"host": list(wrappers), "wrapper": list(wrappers.values())}


def _merge_partition_wrappers(
    batches: Iterator[pa.RecordBatch], most_nodes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for sub_batch in split(batch, _PAGE_BYTES)
        for row in sub_batch.to_pylist()
    )
    for (host, part), group in groupby(rows, itemgetter("host", "part")):
        wrapper = _merge_wrappers(
            (from_json(row["wrapper"]) for row in group), most_nodes, trim_every=1
        )
        wrapper_columns = {
            "pages": [wrapper.count],
            "wrapper": [to_json(wrapper)],
            "expression": [format_wrapper(wrapper)],
        }
        yield pa.record_batch(
            {"host": [host], "part": pa.array([part], pa.int32()), **wrapper_columns}
        )


def _merge_wrappers(wrappers: Iterator[Node], most_nodes: int, trim_every: int) -> Node:
    merged = next(wrappers)
    for merge_count, wrapper in enumerate(wrappers, 1):
        generalise(merged, wrapper)
        if merge_count % trim_every == 0:
            prune_rare_nodes(merged, most_nodes)
    prune_rare_nodes(merged, most_nodes)
    return merged


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    get_template = lru_cache(_CACHED_WRAPPERS)(
        lambda wrapper: Template(from_json(wrapper))
    )
    articles = []
    for wrapper, (page, texts) in zip(
        batch["wrapper"].to_pylist(), _parse_pages(batch)
    ):
        blocks = (
            Template(page) if wrapper is None else get_template(wrapper)
        ).article_blocks(page)
        articles.append("\n".join([texts[block] for block in blocks]))
    return {"page_id": batch["page_id"], "url": batch["url"], "text": articles}
