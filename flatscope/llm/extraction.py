"""Extract the main text of web pages using per-host wrapper induction.

Each page is aligned with other pages from the same host. Pages are split into small groups, each
with its own wrapper, so even a host with a billion pages is distributed across the cluster.
Parsing happens map-side, which keeps raw HTML out of the single shuffle of the pages. Duplicate
rows of a page count as one member of its group.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatscope.llm.batches import map_text_batches
from flatscope.llm.page_tree import Page, parse_page
from flatscope.llm.wrappers import induce_wrapper, extract_main_text
from flatscope.operators.joins import lookup_join
from flatscope.operators.sizing import shuffle_partitions
from flatscope.storage.scratch import materialize

# Hosts with more pages than this are salted so that they can be spread across tasks.
MAX_UNSPLIT_PAGES = 1024
PART_PAGES = 256

# Use more tasks than shuffle partitions if each task would otherwise get more pages than this.
MAX_TASK_PAGES = 16_384

# A page with more rows than this is a hot key ("crowded"): its text is extracted once and joined back.
MAX_INLINE_ROWS = 8

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


class _PageRecord(NamedTuple):
    """A parsed page as JSON, with the digest of its host and HTML and the passthrough columns of its rows."""

    host: str
    part: int
    digest: bytes
    crowded: bool
    page: str
    rows: list[pa.StructArray]


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or an empty string if the URL is null or has no host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))


def extract_articles(pages: DataFrame, group_pages: int = 32) -> DataFrame:
    """Add the article ``text`` to each row of ``pages`` (page_id, url, html) and drop ``html``.

    Any existing ``text`` column is replaced. The text contains the article's blocks in page order,
    one per line, with character references decoded and whitespace collapsed. It is empty if the page
    is null, empty or has no article.

    A page without a host gets its own wrapper, and rows with the same host and HTML get the same
    text. Groups contain ``group_pages`` to ``2 * group_pages`` distinct pages if the host has enough.
    Grouping is hash-based and independent of input partitioning and duplicate rows.
    """
    host = extract_host(F.col("url")).alias("host")
    html = F.col("html").cast("string").alias("html")
    digest = F.unhex(F.sha2(F.concat_ws(" ", host, html), 256)).alias("digest")
    keyed = pages.select(
        host, digest, html, F.struct("*").dropFields("html", "text").alias("row")
    )
    row_counts = materialize(
        keyed.groupBy("host", "digest").agg(F.count("*").alias("n_rows"))
    )
    hot_pages = materialize(
        row_counts.where(F.col("n_rows") > MAX_INLINE_ROWS).drop("host")
    )
    host_sizes = row_counts.groupBy("host").agg(F.count("*").alias("n_rows"))
    large_hosts = materialize(host_sizes.where(F.col("n_rows") > MAX_UNSPLIT_PAGES))
    n_partitions = max(
        shuffle_partitions(pages.sparkSession),
        math.ceil(pages.count() / MAX_TASK_PAGES),
    )

    def extract_inline_texts(partitioned: DataFrame) -> DataFrame:
        schema = StructType([keyed.schema["row"]]).add("text", "string")
        return partitioned.mapInArrow(
            partial(_extract_row_texts, group_pages), schema
        ).select("row.*", "text")

    if hot_pages.isEmpty():
        return extract_inline_texts(
            _partition_by_host(
                keyed.withColumn("crowded", F.lit(False)), large_hosts, n_partitions
            )
        )
    flagged = lookup_join(keyed, hot_pages, ["digest"], sizes=hot_pages).withColumn(
        "crowded", F.isnotnull("n_rows")
    )
    hot_rows = flagged.where("crowded")
    partitioned = _partition_by_host(
        flagged.where(~F.col("crowded")).unionByName(
            hot_rows.dropDuplicates(["digest"])
        ),
        large_hosts,
        n_partitions,
    )
    hot_texts = partitioned.mapInArrow(
        partial(_extract_hot_page_texts, group_pages), "digest binary, text string"
    )
    joined = lookup_join(
        hot_rows.select("digest", "row"), hot_texts, ["digest"], sizes=hot_pages
    )
    return extract_inline_texts(partitioned).union(joined.select("row.*", "text"))


def _partition_by_host(
    pages: DataFrame, large_hosts: DataFrame, n_partitions: int
) -> DataFrame:
    """Parse the pages, repartition by host and salt, and sort so that rows of the same page are adjacent."""
    parsed = pages.select(
        "host",
        "digest",
        "crowded",
        map_text_batches(F.col("html"), _parse_pages, "string").alias("page"),
        "row",
    )
    salt = F.zeroifnull(
        F.pmod(F.xxhash64("digest"), F.ceil(F.col("n_rows") / PART_PAGES))
    )
    return (
        lookup_join(parsed, large_hosts, ["host"], sizes=large_hosts)
        .withColumn("part", salt)
        .repartition(n_partitions, "host", "part")
        .sortWithinPartitions("host", "part", "digest")
    )


def _parse_pages(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [
            parse_page(html.decode(errors="replace")).to_json()
            for html in htmls.to_pylist()
        ],
        pa.string(),
    )


def _iter_page_records(batches: Iterator[pa.RecordBatch]) -> Iterator[_PageRecord]:
    def iter_rows() -> Iterator[tuple[tuple, pa.StructArray]]:
        for batch in batches:
            keys = zip(*(batch[name] for name in _PageRecord._fields[:-1]), strict=True)
            passthrough = batch["row"]
            for i, key in enumerate(keys):
                yield tuple(value.as_py() for value in key), passthrough.slice(i, 1)

    for page_key, page_rows in groupby(iter_rows(), lambda row: row[0]):
        yield _PageRecord(*page_key, [row for _, row in page_rows])


def _iter_host_groups(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[_PageRecord]]:
    for (host, _), records in groupby(
        _iter_page_records(batches), lambda record: (record.host, record.part)
    ):
        yield from _chunk_pages(records, size if host else 1)


def _chunk_pages(
    records: Iterable[_PageRecord], size: int
) -> Iterator[list[_PageRecord]]:
    """Yield chunks of ``size`` pages.

    The remainder is merged into the last chunk, since a few pages are not enough to infer the template.
    """
    buffer = []
    for record in records:
        buffer.append(record)
        if len(buffer) == 2 * size:
            yield buffer[:size]
            buffer = buffer[size:]
    yield buffer


def _extract_group_texts(
    group: list[_PageRecord], crowded: bool
) -> list[tuple[_PageRecord, str]]:
    """Induce a wrapper from the whole group and return (record, text) for pages whose flag matches ``crowded``."""
    indices = [i for i, record in enumerate(group) if record.crowded == crowded]
    if not indices:
        return []
    pages = [Page.from_json(record.page) for record in group]
    wrapper = induce_wrapper(pages)
    return [(group[i], extract_main_text(pages[i], wrapper)) for i in indices]


def _extract_row_texts(
    group_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in _iter_host_groups(batches, group_pages):
        if extracted := _extract_group_texts(group, crowded=False):
            rows, texts = zip(
                *((row, text) for record, text in extracted for row in record.rows),
                strict=True,
            )
            yield pa.record_batch(
                {"row": pa.concat_arrays(rows), "text": pa.array(texts, pa.string())}
            )


def _extract_hot_page_texts(
    group_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in _iter_host_groups(batches, group_pages):
        if extracted := _extract_group_texts(group, crowded=True):
            yield pa.RecordBatch.from_pylist(
                [{"digest": record.digest, "text": text} for record, text in extracted]
            )
