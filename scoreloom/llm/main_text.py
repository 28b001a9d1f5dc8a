"""Extract the main text of web pages by removing content repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
shared by distinct pages. Not every repeat is boilerplate, since articles quote each other, so
coverage is computed per *slot*, a position in the site's template. Slots mostly covered by repeats
are removed and unique content is kept. Boilerplate that repeats cannot detect, such as reader
comments or the menus of a single-page host, is removed by markup heuristics.

Pages are parsed once and split on read into size-bounded shards, each with its own suffix array.
Token hashes are salted by host, so a shard can hold many small hosts or part of a large one. Counts
are aggregated across all shards before any page is classified, so the output does not depend on
the sharding. The steps run in multiple passes, each of which releases its shuffle files.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    map_zip_with,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    try_element_at,
    xxhash64,
)

from scoreloom.llm.arrays import (
    Ragged,
    HashedWords,
    to_binary_array,
    to_byte_buffers,
    group_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_words,
)
from scoreloom.llm.columns import text_digest, text_or_empty
from scoreloom.llm.html_blocks import Block, Element, parse_blocks
from scoreloom.llm.steps import (
    MEBIBYTE,
    rebatch_by_size,
    hint_shuffle_hash,
    map_groups,
    map_partitions,
    bitmap_filter,
    materialize_step,
    materialize_splits,
    union_tables,
)
from scoreloom.llm.suffix_array import (
    WINDOW_COUNT_DTYPE,
    count_sharing_streams,
    window_counts,
    window_hashes,
)
from scoreloom.operators.summaries import summarize
from scoreloom.storage.scratch import MaterializedTable

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_PLAIN_CONTENT = re.compile(r"(?:/(?:h\d|p|[uod]l|li|d[td]|blockquote|pre|t[a-z]+))+")
# Enough passes to keep the shuffle files smaller than the stored pages. Small inputs need fewer.
_MAX_PASSES = 6
_LEAST_PASS_BYTES = 32 * MEBIBYTE
# Each task aggregates the windows of roughly this many bytes of HTML.
_PART_BYTES = 16 * MEBIBYTE
# Windows are hashed into buckets, and each pass aggregates this many buckets.
_PASS_BUCKETS = 2**16
# A host is considered small if at least this many hosts of its size fit in one pass.
_SMALL_HOSTS_PER_PASS = 64


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for boilerplate detection.

    Attributes:
        min_repeat: Minimum repeat length in tokens. A block's tokens are its words and two tags.
        template_share: A slot is part of the template if repeats cover this fraction of its words.
        sitewide_share: A block repeated on this fraction of a host's pages, and on at least
            ``sitewide_pages`` pages, is removed even if it appears inside an article.
        max_link_share: Maximum link density. Blocks above it are treated as navigation.
        use_markup: Whether to use tags, class names and links in addition to repeats.
    """

    min_repeat: int = 5
    template_share: float = 0.6
    sitewide_share: float = 0.8
    sitewide_pages: int = 5
    max_link_share: float = 0.8
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame,
    config: ExtractionConfig = ExtractionConfig(),
    shard_bytes: int = 4 * MEBIBYTE,
    shard_pages: int = 256,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` (code points) for every row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order with two newlines. ``n_repeated_chars`` counts the characters
    in blocks flagged as boilerplate because they repeat across the host.

    A null or empty ``html`` yields an empty text, and pages are never truncated. Pages whose
    ``url`` is null or has no host are processed independently. Pages with identical blocks are
    counted once, so duplicates keep their text. Rows with null or duplicate ids each get a result.
    Other columns are ignored, and empty input yields empty output.
    """
    fallback_host = xxhash64("page_id", "html").cast("string")
    host = xxhash64(coalesce(extract_host(col("url")), fallback_host))
    keyed = pages.select(
        "page_id", "url", text_or_empty("html").alias("text"), host.alias("host")
    )
    size = keyed.agg(F.sum(octet_length("text"))).first()[0] or 0
    passes = min(size // _LEAST_PASS_BYTES + 1, _MAX_PASSES)
    parsed = _build_outlines(keyed, config, shard_bytes, shard_pages)
    outlines = materialize_splits(parsed, "shard", passes, "row")

    coverage = _compute_coverage_in_passes(outlines, config, size)
    arg_tables = materialize_splits(
        _compute_extraction_args(union_tables(coverage), config), "shard", passes
    )
    texts = []
    for table in coverage:
        table.discard()
    for table, arg_table in zip(outlines, arg_tables):
        texts.append(materialize_step(_texts(table.frame, arg_table.frame)))
        table.discard()
        arg_table.discard()
    n_chars = length("text").cast("long").alias("n_chars")
    return union_tables(texts).select(
        "page_id", "url", "text", n_chars, "n_repeated_chars"
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has none."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def extract_host_texts(
    htmls: Sequence[str], config: ExtractionConfig = ExtractionConfig()
) -> list[tuple[str, int]]:
    """Return the main text and repeated character count for each page of a single host."""
    pages = [_Page(*_parse_outline(html, config)) for html in htmls]
    # Duplicates may differ in markup, so sort to make deduplication independent of input order.
    distinct = {
        page.stream: page for page in sorted(pages, key=lambda page: page.prose_slots)
    }
    n_pages = np.full(len(distinct), len(distinct))
    streams = pa.array(list(distinct), pa.string())
    shard = pa.table(
        {"stream": streams, "host": np.zeros_like(n_pages), "n_pages": n_pages}
    )
    coverage_by_stream = {
        page.stream: _summarize_coverage(
            page.slots, page.prose_slots, block_coverage, config
        )
        for page, block_coverage in zip(
            distinct.values(), _compute_block_coverage(shard, config)
        )
    }

    # Skip near-duplicate pages: they are covered throughout, which says nothing about the template.
    words, covered = Counter(), Counter()
    for coverage in coverage_by_stream.values():
        if coverage.has_body:
            words.update(coverage.words)
            covered.update(coverage.covered)
    template = {
        slot for slot in words if covered[slot] >= config.template_share * words[slot]
    }
    with_coverage = ((page, coverage_by_stream[page.stream]) for page in pages)
    return [
        page.extract(template, coverage.own, coverage.sitewide)
        for page, coverage in with_coverage
    ]


def _build_outlines(
    pages: DataFrame, config: ExtractionConfig, shard_bytes: int, shard_pages: int
) -> DataFrame:
    """Parse each page with `_parse_outline` and add its ``row`` id, ``shard`` and stream ``digest``.

    ``bytes`` is the size of the stream. Within each shard, ``is_counted`` flags one page per
    distinct host and stream.
    """
    with_row_ids = pages.withColumn("row", monotonically_increasing_id())

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in rebatch_by_size(batches, shard_bytes):
            for start in range(0, len(batch), shard_pages):
                yield parse_shard(batch.slice(start, shard_pages))

    def parse_shard(shard: pa.RecordBatch) -> pa.Table:
        streams, layouts = zip(
            *(_parse_outline(html, config) for html in shard["text"].to_pylist())
        )
        keys = zip(shard["host"].to_pylist(), streams)
        first_seen = {}
        new_columns = {
            "stream": streams,
            "layout": layouts,
            "shard": pa.repeat(shard["row"][0], len(shard)),
            "is_counted": [
                first_seen.setdefault(key, i) == i for i, key in enumerate(keys)
            ],
        }
        passthrough = shard.drop_columns("text")
        return pa.table(
            dict(zip(passthrough.column_names, passthrough.columns)) | new_columns
        )

    new_fields = "stream string, layout string, shard long, is_counted boolean"
    schema = f"{with_row_ids.drop('text').schema.toDDL()}, {new_fields}"
    outlines = map_partitions(with_row_ids, parse_partition, schema)
    stream = col("stream")
    return outlines.withColumns(
        {"digest": text_digest(stream), "bytes": octet_length(stream)}
    )


def _compute_coverage_in_passes(
    outlines: list[MaterializedTable], config: ExtractionConfig, size: int
) -> list[MaterializedTable]:
    """Run `_compute_page_coverage` on each outline split. ``size`` is the total HTML bytes."""
    counted = union_tables(outlines).filter("is_counted")
    passes = len(outlines)
    stream_aggs = (
        count_if("is_counted").alias("shards"),
        count("*").alias("rows"),
        F.sum(col("bytes") * col("is_counted").cast("long")).alias("bytes"),
    )
    stream_stats = materialize_step(
        union_tables(outlines).groupBy("host", "digest").agg(*stream_aggs)
    )
    host_stats = stream_stats.frame.groupBy("host").agg(
        count("*").alias("n_pages"),
        F.sum("rows").alias("weight"),
        F.sum("bytes").alias("load"),
    )
    host_summary = summarize(host_stats, ["host"], load=F.sum("load"))
    bucket_columns = _assign_host_buckets(
        host_summary.frame, host_summary.metrics["load"] or 0, passes
    )
    corrections = materialize_step(
        _compute_overcount_corrections(counted, stream_stats.frame.filter("shards > 1"))
    )
    stream_stats.discard()

    cores = counted.sparkSession.sparkContext.defaultParallelism
    tasks = size // _PART_BYTES
    weighted = counted.select("host", "shard", "row", "stream", lit(1).alias("weight"))
    streams = (
        weighted.unionByName(corrections.frame)
        .withColumns(bucket_columns)
        .coalesce(max(cores, tasks))
    )
    n_partitions = max(cores, tasks // passes)
    totals = [
        _window_totals(streams, config, pass_id, passes, n_partitions)
        for pass_id in range(passes)
    ]
    corrections.discard()
    totals_by_split = materialize_splits(union_tables(totals), "shard", passes)
    coverage_tables = []
    for table in totals:
        table.discard()
    for table, split_totals in zip(outlines, totals_by_split):
        pages = host_summary.join_to(table.frame).withColumns(bucket_columns)
        coverage_tables.append(
            materialize_step(_compute_page_coverage(pages, split_totals.frame, config))
        )
        split_totals.discard()
    return coverage_tables


def _assign_host_buckets(
    hosts: DataFrame, total_load: int, passes: int
) -> dict[str, Column]:
    """Return columns for each ``host``'s bucket range: ``lots`` buckets starting at ``first_lot``.

    Windows are never shared across hosts, so a page is only needed in passes that overlap its
    host's buckets. A small host is hashed to a single bucket. Large hosts, whose number is bounded,
    split all buckets into contiguous ranges proportional to ``load``, which balances the passes.
    """
    is_large = col("load") > total_load // (passes * _SMALL_HOSTS_PER_PASS)
    large_hosts = sorted(hosts.filter(is_large).select("host", "load").collect())
    load_offsets = lengths_to_offsets([row.load for row in large_hosts])
    boundaries = (
        load_offsets / max(load_offsets[-1], 1) * (passes * _PASS_BUCKETS)
    ).astype(np.int64)

    def lookup_large_host(values: np.ndarray, default: Column) -> Column:
        entries = ", ".join(
            f"{row.host}L, {value}L" for row, value in zip(large_hosts, values)
        )
        host_value = try_element_at(
            expr(f"map({entries})").cast("map<long, long>"), "host"
        )
        return coalesce(host_value, default)

    return {
        "first_lot": lookup_large_host(
            boundaries[:-1], pmod("host", passes * _PASS_BUCKETS)
        ),
        "lots": lookup_large_host(np.diff(boundaries), lit(1)),
    }


def _assign_window_passes(
    windows: Ragged, pages: pa.Table | pa.RecordBatch
) -> np.ndarray:
    """Return the index of the pass that aggregates each window, based on `_assign_host_buckets`."""
    buckets = windows.values.view(np.int64) & 2**32 - 1
    buckets *= np.repeat(pages["lots"].to_numpy(), windows.lengths)
    buckets >>= 32
    buckets += np.repeat(pages["first_lot"].to_numpy(), windows.lengths)
    return (buckets // _PASS_BUCKETS).astype(np.int16)


def _compute_overcount_corrections(counted: DataFrame, copies: DataFrame) -> DataFrame:
    """Return streams counted in multiple ``shards``, with a ``weight`` that cancels the extras."""
    keys = ["host", "digest"]
    streams = bitmap_filter(
        counted.select(*keys, "row", "stream"), copies, "digest"
    ).dropDuplicates(keys)
    sentinel_shard = lit(-1).cast("long").alias("shard")
    weight = (1 - col("shards")).alias("weight")
    return streams.join(hint_shuffle_hash(copies), keys).select(
        "host", sentinel_shard, "row", "stream", weight
    )


def _window_totals(
    streams: DataFrame, config: ExtractionConfig, number: int, passes: int, parts: int
) -> MaterializedTable:
    """Compute, for each shard, host-wide ``counts`` of the windows it shares with other shards.

    Each pass handles one range of buckets. Window counts are packed by shard and partition for the
    shuffle, then summed in ``parts`` partitions. A shard may be read in chunks, each identified by
    its ``first`` and ``last`` row. The output omits the hashes: it holds one count for each of the
    chunk's hashes in this ``pass``, starting at ``lowest``. The count is 0 for unshared windows.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in rebatch_by_size(batches, _PART_BYTES // 4):
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy())):
                yield count_windows(batch.slice(start, end - start))

    def count_windows(shard: pa.RecordBatch) -> pa.Table:
        windows = window_hashes(
            _tokens(shard["text"], shard["host"]), config.min_repeat
        )
        in_pass = np.flatnonzero(_assign_window_passes(windows, shard) == number)
        windows = Ragged(
            windows.values[in_pass], np.searchsorted(in_pass, windows.offsets)
        )
        counts = window_counts(windows, shard["weight"].to_numpy())
        partition_ids = ((counts["hash"] >> 32) * parts >> 32).astype(np.int64)
        offsets = run_offsets(partition_ids)
        # Counts compress very well when stored separately from their hashes.
        packed = {
            name: to_binary_array(counts[name].copy(), offsets)
            for name in WINDOW_COUNT_DTYPE.names
        }
        chunk_key = {
            "shard": shard["shard"][0],
            "first": shard["row"][0],
            "last": shard["row"][-1],
        }
        keys = {
            name: pa.repeat(value, len(offsets) - 1)
            for name, value in chunk_key.items()
        }
        return pa.table({**keys, "part": partition_ids[offsets[:-1]], **packed})

    def sum_counts(partition: pa.Table) -> pa.Table:
        hashes, counts = (
            _unpack_ragged(partition[name], WINDOW_COUNT_DTYPE[name])
            for name in WINDOW_COUNT_DTYPE.names
        )
        # Hashes in a partition have similar high bits, so they group faster when byte-swapped.
        groups = group_hashes(hashes.values.byteswap())
        sums = np.diff(
            lengths_to_offsets(counts.values[groups.values])[groups.offsets]
        )[groups.inverse()]
        totals = np.where((sums > counts.values) & (counts.values > 0), sums, 0).astype(
            counts.values.dtype
        )
        rows = partition.select(["shard", "first", "last"])
        rows = rows.append_column("lowest", pa.array(hashes.firsts().view(np.int64)))
        rows = rows.append_column("counts", to_binary_array(totals, counts.offsets))
        return rows.filter(np.maximum.reduceat(totals, counts.offsets[:-1]) > 0)

    start = col("first_lot")
    end = col("first_lot") + col("lots")
    pass_streams = streams.filter(
        (start < (number + 1) * _PASS_BUCKETS) & (end > number * _PASS_BUCKETS)
    )
    texts = pass_streams.withColumnRenamed("stream", "text")
    key_fields = "shard long, first long, last long"
    partial_counts = map_partitions(
        texts, count_partition, f"{key_fields}, part long, hash binary, streams binary"
    )
    total_counts = map_groups(
        partial_counts,
        ["part"],
        sum_counts,
        f"{key_fields}, lowest long, counts binary",
    )
    return materialize_step(total_counts.withColumn("pass", lit(number)))


def _expand_window_totals(
    totals: pa.Table, windows: Ragged, pages: pa.Table
) -> np.ndarray:
    """Expand a shard's `_window_totals` into one count per window of its counted pages."""
    row_ids = np.repeat(pages["row"].to_numpy(), windows.lengths)
    window_passes = _assign_window_passes(windows, pages)
    result = np.zeros(len(row_ids), WINDOW_COUNT_DTYPE["streams"])
    pass_ids, first_rows, last_rows = (
        totals[name].to_numpy() for name in ("pass", "first", "last")
    )
    for pass_id, first, last in set(zip(pass_ids.tolist(), first_rows, last_rows)):
        chunk_totals = totals.filter(
            (pass_ids == pass_id) & (first_rows == first) & (last_rows == last)
        )
        indices = np.flatnonzero(window_passes == pass_id)
        indices = indices[(first <= row_ids[indices]) & (row_ids[indices] <= last)]
        groups = group_hashes(windows.values[indices])
        hashes = windows.values[indices[groups.firsts()]]
        counts = _unpack_ragged(chunk_totals["counts"], result.dtype)
        starts = np.searchsorted(
            hashes, chunk_totals["lowest"].to_numpy().view(np.uint64)
        )
        hash_counts = np.zeros(len(hashes), result.dtype)
        hash_counts[concat_ranges(starts, counts.lengths)] = counts.values
        result[indices] = hash_counts[groups.inverse()]
    return result


def _unpack_ragged(packed: pa.ChunkedArray, dtype: np.dtype) -> Ragged:
    data, offsets = to_byte_buffers(packed.combine_chunks())
    return Ragged(data.view(dtype), offsets // dtype.itemsize)


def _compute_page_coverage(
    outlines: DataFrame, totals: DataFrame, config: ExtractionConfig
) -> DataFrame:
    """Compute each page's `_PageCoverage` from the repeats across its entire host."""
    slot_map = pa.map_(pa.string(), pa.int64())
    int_list = pa.list_(pa.int64())
    types = dict(
        words=slot_map,
        covered=slot_map,
        own=int_list,
        sitewide=int_list,
        has_body="bool",
    )

    def compute_shard_coverage(shard: pa.Table, shard_totals: pa.Table) -> pa.Table:
        def iter_keys(rows: pa.Table) -> Iterator[tuple]:
            return zip(rows["host"].to_pylist(), rows["digest"].to_pylist())

        counted = shard.filter(shard["is_counted"])
        pages = _pages(shard["stream"], shard["layout"])
        block_coverage = dict(
            zip(
                iter_keys(counted),
                _compute_block_coverage(counted, config, shard_totals),
            )
        )
        page_coverage = [
            _summarize_coverage(
                page.slots, page.prose_slots, block_coverage[key], config
            )
            for page, key in zip(pages, iter_keys(shard))
        ]
        columns = {
            name: pa.array([getattr(c, name) for c in page_coverage], types[name])
            for name in types
        }
        columns["prose_slots"] = pa.array(
            [page.prose_slots for page in pages], pa.list_(pa.string())
        )
        return pa.table(
            {name: shard[name] for name in ("shard", "row", "host", "digest")} | columns
        )

    shards = outlines.drop("page_id", "url", "bytes", "load").groupBy("shard")
    return shards.cogroup(totals.groupBy("shard")).applyInArrow(
        compute_shard_coverage,
        "shard long, row long, host long, digest binary, words map<string, long>, "
        "covered map<string, long>, own array<long>, sitewide array<long>, has_body boolean, "
        "prose_slots array<string>",
    )


def _compute_extraction_args(
    coverage: DataFrame, config: ExtractionConfig
) -> DataFrame:
    """Compute the arguments to `_Page.extract` for each page."""
    keys, slot = ["host", "slot_key"], col("slot")
    slots = coverage.select("*", explode("words").alias("slot", "n_words"))
    slots = slots.withColumn("slot_key", xxhash64(slot))
    canonical = max_by(struct("words", "covered", "has_body"), "prose_slots").alias(
        "chosen"
    )
    distinct = (
        coverage.groupBy("host", "digest").agg(canonical).select("host", "chosen.*")
    )
    slot_counts = distinct.filter("has_body").select(
        "host", explode(map_zip_with("words", "covered", lambda _, a, b: array(a, b)))
    )
    words, covered = (F.sum(col("value")[i]) for i in range(2))
    template = (
        slot_counts.groupBy("host", xxhash64("key").alias("slot_key"))
        .agg((covered >= config.template_share * words).alias("is_template"))
        .filter("is_template")
    )
    slot_usage = slots.groupBy(*keys).agg(count("*").alias("weight"))
    summary = summarize(
        slot_usage.join(template.hint("merge"), keys, "left_semi"), keys
    )
    template_slots = summary.join_to(slots.select(*keys, "row", slot))
    page_templates = template_slots.groupBy("row").agg(
        collect_list(slot).alias("template")
    )
    page_stats = coverage.select("shard", "row", "own", "sitewide")
    extraction_args = page_stats.join(page_templates.hint("merge"), "row", "left")
    return extraction_args.withColumn("template", coalesce("template", array()))


def _texts(outlines: DataFrame, extraction_args: DataFrame) -> DataFrame:
    """Return the main ``text`` and ``n_repeated_chars`` for each page."""

    def extract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in rebatch_by_size(batches):
            args = (batch[name].to_pylist() for name in ("template", "own", "sitewide"))
            texts, n_repeated = zip(
                *map(_Page.extract, _pages(batch["text"], batch["layout"]), *args)
            )
            result = pa.table(batch.select(["page_id", "url"])).append_column(
                "text", pa.array(texts)
            )
            yield result.append_column("n_repeated_chars", pa.array(n_repeated))

    pages = outlines.select(
        "row", "page_id", "url", "layout", col("stream").alias("text")
    )
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string, n_repeated_chars long"
    return map_partitions(
        pages.join(hint_shuffle_hash(extraction_args), "row"), extract_partition, schema
    )


def _tokens(streams: pa.Array, hosts: pa.Array) -> HashedWords:
    """Tokenize each stream, salting the token hashes by host so they don't match across hosts."""
    tokens = split_words(streams)
    salts = np.repeat(hosts.to_numpy().view(np.uint64), tokens.lengths)
    return replace(tokens, values=tokens.values ^ salts)


def _compute_block_coverage(
    pages: pa.Table, config: ExtractionConfig, shard_totals: pa.Table | None = None
) -> list[list]:
    """Count the total, repeated and sitewide-repeated words in each block of each stream.

    Args:
        pages: Distinct ``host`` and ``stream`` pairs, with the host's total ``n_pages``.
        shard_totals: The shard's `_window_totals`, if ``pages`` is a shard. Each page then also
            needs ``row`` and the columns from `_assign_host_buckets`.
    """
    tokens = _tokens(pages["stream"].combine_chunks(), pages["host"].combine_chunks())
    totals = None
    if shard_totals is not None and len(shard_totals):
        totals = _expand_window_totals(
            shard_totals, window_hashes(tokens, config.min_repeat), pages
        )
    stream_counts = count_sharing_streams(tokens, config.min_repeat, totals)
    share_threshold = config.sitewide_share * pages["n_pages"].to_numpy()
    sitewide_threshold = np.repeat(
        np.maximum(config.sitewide_pages, share_threshold), tokens.lengths
    )
    block_offsets = np.flatnonzero(
        np.append(True, tokens.data[tokens.ends] == ord("\n"))
    )
    first_word = block_offsets[:-1] + 1
    closing_tag = block_offsets[1:] - 1
    prefix_sums = np.array(
        [
            lengths_to_offsets(stream_counts >= threshold)
            for threshold in (0, 2, sitewide_threshold)
        ]
    )
    first_blocks = np.searchsorted(block_offsets, tokens.offsets)
    block_counts = Ragged(
        (prefix_sums[:, closing_tag] - prefix_sums[:, first_word]).T, first_blocks
    )
    return [counts.tolist() for counts in block_counts.split()]


@dataclass(frozen=True)
class _PageCoverage:
    """Statistics on how much of a page is repeated across its host.

    Attributes:
        words: Word count per slot. ``covered`` counts only the words inside repeats.
        own: Non-repeated word count per slot, in page order; 0 if the slot is mostly repeated.
        sitewide: Indices of the blocks that are repeated sitewide.
        has_body: Whether any candidate body slot has a nonzero ``own`` count.
    """

    words: Counter
    covered: Counter
    own: list[int]
    sitewide: list[int]
    has_body: bool


def _summarize_coverage(
    slots: list[str],
    prose_slots: list[str],
    block_coverage: list[list[int]],
    config: ExtractionConfig,
) -> _PageCoverage:
    threshold = config.template_share
    words = Counter()
    covered = Counter()
    sitewide = []
    for i, (slot, (n_words, n_covered, n_sitewide)) in enumerate(
        zip(slots, block_coverage)
    ):
        words[slot] += n_words
        covered[slot] += n_covered
        if n_sitewide >= threshold * n_words:
            sitewide.append(i)
    uncovered = {
        slot: (n - covered[slot]) * (covered[slot] < threshold * n)
        for slot, n in words.items()
    }
    return _PageCoverage(
        words,
        covered,
        list(uncovered.values()),
        sitewide,
        any(map(uncovered.get, prose_slots)),
    )


def _parse_outline(html: str, config: ExtractionConfig) -> tuple[str, str]:
    """Parse a page's HTML into the token stream and layout used by downstream steps.

    The stream has one line per block: its words between two tokens that identify its slot. The
    layout is JSON with the indices of the candidate main text blocks, the indices of the headings
    and headlines among them, and the `_find_heading_scopes` result for each of those headings.
    """
    blocks = parse_blocks(html)
    block_indices = {block: i for i, block in enumerate(blocks)}
    eligible = _filter_by_markup(blocks, config) if config.use_markup else blocks
    headings = [block for block in eligible if block.is_heading]
    headlines = [block for block in headings if block.lineage[0].tag == "h1"]
    layout = [
        [block_indices[block] for block in subset]
        for subset in (eligible, headings, headlines)
    ]
    layout.append(
        [_find_heading_scopes(b.lineage) if config.use_markup else [] for b in headings]
    )
    return "".join(f"<{b.slot}> {b.text} <{b.slot}/>\n" for b in blocks), json.dumps(
        layout
    )


def _find_heading_scopes(lineage: list[Element]) -> list[tuple[int, int, bool]]:
    """Return the block range and article flag of each ancestor that a heading may apply to."""
    article_index = next(
        (i for i, e in enumerate(lineage) if e.role == "article"), None
    )
    return [
        (e.first, e.end, e.role == "article") for e in lineage[article_index or 1 :]
    ]


def _pages(streams: pa.Array, layouts: pa.Array) -> list["_Page"]:
    return list(map(_Page, streams.to_pylist(), layouts.to_pylist()))


class _Page:
    """A page's blocks, deserialized from `_parse_outline` output for main text extraction.

    Attributes:
        slots: The slot of each block. ``prose_slots`` lists the slots that may contain the body.
    """

    def __init__(self, stream: str, layout: str):
        lines = stream.split("\n")[:-1]
        self.stream = stream
        self.slots = [line[1 : line.index("> ")] for line in lines]
        self._texts = [line[line.index(" ") + 1 : line.rindex(" ")] for line in lines]
        self._eligible, headings, headlines, scopes = json.loads(layout)
        self._headings = dict(zip(headings, scopes))
        self._headlines = set(headlines)
        prose = (self.slots[i] for i in self._eligible if i not in self._headings)
        self.prose_slots = list(dict.fromkeys(prose))

    def extract(
        self, template: Iterable[str], own: list[int], sitewide: list[int]
    ) -> tuple[str, int]:
        get_uncovered_count = dict(zip(dict.fromkeys(self.slots), own)).get
        body_slot = max(
            filter(get_uncovered_count, self.prose_slots),
            key=get_uncovered_count,
            default=None,
        )
        boilerplate_slots = {
            s
            for s in set(self.slots).intersection(template)
            if not _is_body(s, body_slot)
        }
        repeated = {i for i, slot in enumerate(self.slots) if slot in boilerplate_slots}
        if body_slot:
            repeated.update(sitewide)
        main_blocks = [i for i in self._eligible if i not in repeated]
        if main_blocks:
            main_blocks = self._around_headline(main_blocks)
        return "\n\n".join(self._texts[i] for i in main_blocks), self._length(repeated)

    def _around_headline(self, blocks: list[int]) -> list[int]:
        """Filter blocks to the smallest element containing the headline and much of the text.

        This drops comments and teasers that lack descriptive class names. Blocks outside the
        element are kept if their slot also occurs inside it, as with an article's later sections.
        """
        headline = next((i for i in blocks if i in self._headlines), blocks[0])
        total_chars = self._length(blocks)
        for first, end, is_article in self._headings.get(headline, ()):
            in_scope = [i for i in blocks if first <= i < end]
            body_chars = self._length(i for i in in_scope if i not in self._headings)
            if is_article and body_chars:
                return in_scope
            if 4 * body_chars >= total_chars:
                slots = {self.slots[i] for i in in_scope}
                return [i for i in blocks if self.slots[i] in slots]
        return blocks

    def _length(self, blocks: Iterable[int]) -> int:
        return sum(len(self._texts[i]) for i in blocks)


def _is_body(slot: str, body_slot: str | None) -> bool:
    """Return whether a slot is the body slot or plain content in the same container.

    Plain headings, lists and tables next to the body are short enough to repeat by chance.
    """
    if not body_slot:
        return False
    container = body_slot.rpartition("/")[0]
    is_sibling = slot.startswith(container) and _PLAIN_CONTENT.fullmatch(
        slot, len(container)
    )
    return slot == body_slot or bool(is_sibling)


def _filter_by_markup(blocks: list[Block], config: ExtractionConfig) -> list[Block]:
    """Select candidate main text blocks by their markup, limited to the article if there is one."""
    prose_offsets = lengths_to_offsets(
        [len(b.text) * (b.link_share <= config.max_link_share) for b in blocks]
    )
    headline_offsets = lengths_to_offsets(
        [block.lineage[0].tag == "h1" for block in blocks]
    )

    def is_boilerplate(element: Element) -> bool:
        # Some sites wrap the whole page in a form, or in a container named after its sidebar.
        has_most_prose = (
            2 * (prose_offsets[element.end] - prose_offsets[element.first])
            > prose_offsets[-1]
        )
        has_headline = headline_offsets[element.end] > headline_offsets[element.first]
        return not (has_headline and (has_most_prose or element.tag == "article"))

    by_scope = {"article": [], "main": [], "": []}
    for block in blocks:
        is_headline = block.lineage[0].tag == "h1"
        roles = {
            e.role for e in block.lineage if e.role != "furniture" or is_boilerplate(e)
        }
        is_title = block.is_heading and bool(roles & {"article", "main"})
        is_link = block.link_share > config.max_link_share and not (
            is_title and is_headline
        )
        is_header = "header" in roles and not (is_title or is_headline)
        if not ("furniture" in roles or is_link or is_header):
            for scope, candidates in by_scope.items():
                if scope in roles or is_headline and is_title:
                    candidates.append(block)
    with_prose = (
        candidates
        for candidates in by_scope.values()
        if not all(b.is_heading for b in candidates)
    )
    return next(with_prose, by_scope[""])
