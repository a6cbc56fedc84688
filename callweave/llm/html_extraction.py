"""Extract the main text of web pages, treating text repeated across a host's pages as boilerplate.

Pages are parsed map-side, and only their blocks are shuffled, once, into shards of bounded size.
Small hosts share a shard, while large hosts are split across many. A suffix array finds repeats within a shard.
To find repeats across shards, each shard emits the hash prefixes of all its windows. Equal windows have equal
prefixes, so no repeat is missed. Windows with a shared prefix are then counted by full hash across all shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from callweave.llm.arrays import lookup_sorted, run_start_mask
from callweave.llm.columns import text_or_empty
from callweave.llm.host_repeats import TokenStream
from callweave.llm.html_article import select_article_blocks
from callweave.llm.html_blocks import MARKUP_PATTERN, parse_html
from callweave.llm.parsed_pages import ParsedPages, compress_page
from callweave.llm.shard_counts import (
    BATCH_SCHEMA,
    from_batches,
    sum_shared_key_counts,
    to_batches,
)
from callweave.operators.skew import Lookup
from callweave.sources.scratch import store

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "text": "string",
        "n_blocks": "int64",
        "n_repeated_blocks": "int64",
        "n_kept_blocks": "int64",
    }
)
_SHARD_KEYS = ["shard_group", "shard"]

_OVERHEAD_PER_PAGE = 256
_HOSTS_PER_BUNDLE = 8
# Hash prefix space per byte of a host's text. Affects only the collision rate of unique windows, not the results.
_PREFIXES_PER_BYTE = 4


def extract_main_text(
    pages: DataFrame, min_tokens: int = 6, shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return ``(page_id, url, text, n_blocks, n_repeated_blocks, n_kept_blocks)`` per ``(page_id, url, html)`` row.

    ``text`` contains the article's blocks in page order, joined by blank lines, with character references decoded and
    whitespace collapsed. A repeat is a run of at least ``min_tokens`` tokens found on two pages of a host, regardless
    of the host's size. Repeats are used to locate the article and are removed from it, along with anything marked up
    as a menu, ad, form or comment; see ``select_article_blocks``. A host with more than ``shard_bytes`` of text is
    split across several tasks, which does not affect the results.

    Null, empty and textless pages yield empty text. Malformed or very long pages are parsed in full. A page whose
    ``url`` is null or has no host is not compared with other pages. Duplicate rows are preserved, and other columns
    are not read.
    """
    host_name = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    html = make_valid_utf8(text_or_empty("html"))
    host_key = when(host_name.isNull(), xxhash64("page_id", html)).otherwise(
        xxhash64(host_name)
    )
    sharded_df = _with_shard(
        pages.select("page_id", "url", host_key.alias("host"), html.alias("html")),
        shard_bytes,
    )

    output_schema = StructType(
        [
            *sharded_df.select("page_id", "url").schema,
            *from_arrow_schema(_EXTRACTED_SCHEMA),
        ]
    )
    processor = _ShardProcessor(min_tokens, shard_bytes)
    parsed_df = sharded_df.mapInArrow(
        _parse_batches,
        StructType([*sharded_df.drop("html").schema]).add("page", "binary"),
    )

    def group_by_shard() -> GroupedData:
        return parsed_df.toDF(*parsed_df.columns).groupBy(*_SHARD_KEYS)

    def aggregate_counts(batches: DataFrame) -> GroupedData:
        return (
            sum_shared_key_counts(batches)
            .withColumnRenamed("host", "shard_group")
            .groupBy(*_SHARD_KEYS)
        )

    # Wrap bound methods in lambdas: Spark inspects the parameter count and would include ``self``.
    prefixes_df = group_by_shard().applyInArrow(
        lambda shard: processor.list_prefixes(shard), BATCH_SCHEMA
    )
    counts_df = (
        group_by_shard()
        .cogroup(aggregate_counts(prefixes_df))
        .applyInArrow(lambda a, b: processor.count(a, b), BATCH_SCHEMA)
    )
    return (
        group_by_shard()
        .cogroup(aggregate_counts(counts_df))
        .applyInArrow(lambda a, b: processor.extract(a, b), output_schema)
    )


def _with_shard(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Add each page's shard keys and its host's ``n_shards``, plus ``host_pages`` for large hosts."""
    page_bytes = (
        octet_length(regexp_replace("html", MARKUP_PATTERN, " ")) + _OVERHEAD_PER_PAGE
    )
    is_small = col("n_bytes") * _HOSTS_PER_BUNDLE <= shard_bytes
    sizes_df = pages.groupBy("host").agg(
        F.count("*").alias("host_pages"), F.sum(page_bytes).alias("n_bytes")
    )
    host_stats = store(sizes_df, small_bytes=F.sum(when(is_small, col("n_bytes"))))
    n_bundles = math.ceil(2 * (host_stats.metrics["small_bytes"] or 1) / shard_bytes)
    n_shards = ceil(col("n_bytes") / shard_bytes).alias("n_shards")
    large_hosts = Lookup.of(
        host_stats.rows.where(~is_small).select("host", "host_pages", n_shards)
    )
    host_stats.discard()

    is_large = col("n_shards").isNotNull()
    shard_id = pmod(xxhash64("page_id", "url", spark_partition_id()), col("n_shards"))
    return large_hosts.join(pages, "host", "left").withColumns(
        {
            "shard_group": when(is_large, col("host")).otherwise(
                pmod("host", lit(n_bundles))
            ),
            "shard": when(is_large, shard_id).otherwise(-1),
            "n_shards": coalesce("n_shards", lit(1)),
        }
    )


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        pages = [
            compress_page(*parse_html(html.as_py()), compressor)
            for html in batch["html"]
        ]
        yield batch.drop_columns(["html"]).append_column(
            "page", pa.array(pages, pa.binary())
        )


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard processing steps. Only multi-shard hosts need ``list_prefixes`` and ``count``."""

    min_tokens: int
    shard_bytes: int

    def list_prefixes(self, shard: pa.Table) -> pa.Table:
        """Return the distinct window hash prefixes in this shard of a multi-shard host."""
        prefixes = np.zeros(0, np.int64)
        if _first(shard, "n_shards") > 1:
            prefixes = self._prefixes(shard, self._unpack(shard)[1].distinct_windows())
            prefixes = prefixes[run_start_mask(prefixes)]
        return _to_count_batches(shard, prefixes, np.zeros_like(prefixes))

    def count(self, shard: pa.Table, shared_prefixes: pa.Table) -> pa.Table:
        """Count this shard's pages for each window whose prefix also occurs in another shard of the host."""
        window_hashes = counts = np.zeros(0, np.int64)
        if len(shared_prefixes):
            (_, stream), (prefixes, _) = self._unpack(shard), from_batches(
                shared_prefixes
            )
            window_hashes = stream.distinct_windows()
            window_hashes = window_hashes[
                lookup_sorted(prefixes, self._prefixes(shard, window_hashes))
                < len(prefixes)
            ]
            counts = stream.count_pages(window_hashes)
        return _to_count_batches(shard, window_hashes, counts)

    def extract(self, shard: pa.Table, window_counts: pa.Table) -> pa.Table:
        """Extract the article from each page in the shard."""
        shard = shard.sort_by("host")
        results = pa.array(
            self._articles(shard, window_counts) if len(shard) else [],
            pa.struct(_EXTRACTED_SCHEMA),
        )
        return pa.table(
            [shard["page_id"], shard["url"], *results.flatten()],
            ["page_id", "url", *_EXTRACTED_SCHEMA.names],
        )

    def _articles(
        self, shard: pa.Table, window_counts: pa.Table
    ) -> list[tuple[str, int, int, int]]:
        pages, stream = self._unpack(shard)
        counts = stream.pages_per_window()
        if _first(shard, "n_shards") > 1:
            window_hashes, totals = from_batches(window_counts)
            counts = np.maximum(
                counts, np.append(totals, 0)[stream.places_among(window_hashes)]
            )
            host_pages = shard["host_pages"].to_numpy()
        else:
            _, host_indices, host_sizes = np.unique(
                shard["host"].to_numpy(), return_inverse=True, return_counts=True
            )
            host_pages = host_sizes[host_indices]
        pages_per_block = stream.pages_per_block(counts).tolist()

        articles = []
        for (blocks, containers), start, n_host_pages in zip(
            pages, pages.offsets[:-1].tolist(), host_pages.tolist(), strict=True
        ):
            page_counts = pages_per_block[start : start + len(blocks)]
            block_texts = [
                blocks[i].text
                for i in select_article_blocks(
                    blocks, containers, page_counts, n_host_pages
                )
            ]
            articles.append(
                (
                    "\n\n".join(block_texts),
                    len(blocks),
                    len(blocks) - page_counts.count(1),
                    len(block_texts),
                )
            )
        return articles

    def _unpack(self, shard: pa.Table) -> tuple[ParsedPages, TokenStream]:
        pages = ParsedPages(shard["page"])
        return pages, TokenStream(pages, shard["host"].to_numpy(), self.min_tokens)

    def _prefixes(self, shard: pa.Table, window_hashes: np.ndarray) -> np.ndarray:
        n_prefixes = _PREFIXES_PER_BYTE * self.shard_bytes * _first(shard, "n_shards")
        dropped_bits = 64 - n_prefixes.bit_length()
        return window_hashes >> dropped_bits << dropped_bits


def _first(shard: pa.Table, column_name: str) -> int:
    return shard[column_name][0].as_py()


def _to_count_batches(
    shard: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    return to_batches(
        _first(shard, "host"),
        _first(shard, "shard"),
        _first(shard, "n_shards"),
        keys,
        counts,
    )
