"""Cluster texts by computing the connected components of their verified similarity edges.

The result is the same as verifying every pair that shares an LSH band, but the pairs of a bucket
are never materialized, and bucket sizes are not capped:

1. Identical texts are deduplicated into one *node*. Each bucket has a *pivot*, and buckets with
   the same pivot form a *group*, so near-duplicates that share most bands are replicated only a
   few times.
2. Each node is verified against the pivots it has in several bands. This connects most
   near-duplicates in linear time, however many there are.
3. In groups that still contain several components, the nodes outside the largest one are compared
   with the rest, each pair in the group of its first shared band. Comparisons run in `tiles` of
   bounded size and are prefiltered on compact profiles. Texts are shuffled, compressed, only for
   the pairs that remain. Their tiles emit one edge per merge, and tiles with more than one task's
   share of the pairs are split first.

Large steps run in multiple passes to limit live shuffle files to a fraction of the corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from scoreloom.llm.arrays import Ragged, to_binary_array, chain
from scoreloom.llm.columns import text_digest
from scoreloom.llm.components import EDGES_SCHEMA, connected_components
from scoreloom.llm.similarity import Similarity
from scoreloom.llm.steps import (
    MEBIBYTE,
    rebatch_by_size,
    decompress_batches,
    rebatch_by_key,
    hint_shuffle_hash,
    map_partitions,
    split_by_key,
    bitmap_filter,
    broadcast_if_small,
    materialize_step,
    union_tables,
    with_compressed_texts,
)
from scoreloom.llm.tiles import (
    PASSTHROUGH_COLUMNS,
    HIGH_SIDE,
    LOW_SIDE,
    NO_SIDE,
    TileSearch,
    build_bitmaps,
)
from scoreloom.session import shuffle_partitions
from scoreloom.storage.scratch import MaterializedTable

TEXTS_PER_TILE = 256
_FEW_TEXTS = 32
# Number of profiles a tile can hold in place of one text.
_PROFILES_PER_TEXT = 16
_PROFILE_BITS = 2048
# A common phrase can make unrelated texts share one or two bands, but rarely more.
_CLOSE_BANDS = 3
# Approximate shuffle size of one band and one profile.
_BAND_BYTES, _PROFILE_BYTES = 20, 400
# On large inputs, each pass shuffles about this fraction of the distinct texts' total size.
_PASS_FRACTION = 1 / 3
_LEAST_PASS_BYTES = 128 * MEBIBYTE
_HASH_BUCKETS = 2**20


def cluster_by_similarity(
    rows: DataFrame, similarity: Similarity, tile_texts: int = TEXTS_PER_TILE
) -> DataFrame:
    """Return every row with its ``text``, which must be non-null, replaced by cluster columns.

    These are the text's ``digest``, ``component`` (identifies the cluster within this run),
    ``class_id`` (the cluster's smallest ``doc_id``) and ``class_size`` (its row count).
    """
    texts = rows.withColumn("digest", text_digest(col("text")))
    sketches = materialize_step(with_bands(texts, similarity, similarity.bands)).frame
    return cluster_sketches(sketches, texts, similarity, tile_texts)


def cluster_sketches(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    tile_texts: int = TEXTS_PER_TILE,
    extra_bands_fn: Callable[[Ragged], np.ndarray] | None = None,
    n_passes: int = 1,
) -> DataFrame:
    """Cluster rows like `cluster_by_similarity`, using precomputed sketches.

    Args:
        sketches: Materialized rows with a ``doc_id`` and the text's ``digest``, size in ``bytes``
            and ``bands``: 64-bit keys, each of which also encodes its position in the list.
        texts: The ``text`` for every ``digest``. May contain duplicates.
        extra_bands_fn: Computes additional bands from the symbols of the texts.
        n_passes: Minimum number of passes in which to shuffle the bands and the tiles' texts.
    """
    splits = (
        split_by_key(df, col("bytes").cast("long"), n_passes)
        for df in (sketches, texts)
    )
    node_tables = []
    for pass_index, inputs in enumerate(zip(*splits)):
        node = monotonically_increasing_id() * n_passes + pass_index
        pass_nodes = _deduplicate_texts(*inputs, similarity, extra_bands_fn).withColumn(
            "node", node
        )
        node_tables.append(
            materialize_step(
                pass_nodes, n_bands=F.max(size("bands")), bytes=F.sum("bytes")
            )
        )
    n_nodes = sum(table.rows for table in node_tables)
    n_bands = max(table.metrics["n_bands"] or 1 for table in node_tables)
    n_bytes = sum(table.metrics["bytes"] or 0 for table in node_tables)
    pass_bytes = max(_PASS_FRACTION * n_bytes, _LEAST_PASS_BYTES)
    text_bytes = min(pass_bytes, n_bytes / n_passes + 1) if n_passes > 1 else pass_bytes
    bands_per_pass = min(
        int(pass_bytes // (_BAND_BYTES * n_nodes + 1)) + 1,
        math.ceil(n_bands / n_passes),
    )
    memberships = _find_bucket_memberships(
        union_tables(node_tables), n_bands, bands_per_pass
    )
    nodes = materialize_step(union_tables(node_tables).drop("bands")).frame
    for table in node_tables:
        table.discard()

    search = TileSearch(similarity, min(_CLOSE_BANDS, n_bands))
    labels = _compute_pivot_components(memberships.frame, texts, search, pass_bytes)
    labels = _resolve_components(
        labels, memberships.frame, texts, search, tile_texts, pass_bytes, text_bytes
    )
    memberships.discard()

    by_component = nodes.join(broadcast_if_small(labels), "node").groupBy("component")
    clusters = materialize_step(
        by_component.agg(
            F.min("first_id").alias("least_id"), F.sum("copies").alias("size")
        )
    )
    assignments = (
        _labelled(nodes, labels)
        .join(broadcast_if_small(clusters), "component", "left")
        .select(
            "digest",
            "component",
            coalesce("least_id", "first_id").alias("class_id"),
            coalesce("size", "copies").alias("class_size"),
        )
    )
    return sketches.drop("bytes", "bands").join(
        hint_shuffle_hash(assignments), "digest"
    )


def with_bands(
    texts: DataFrame, similarity: Similarity, bands_fn: Callable[[Ragged], np.ndarray]
) -> DataFrame:
    """Replace each row's ``text`` with its size in ``bytes`` and its LSH ``bands``."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in rebatch_by_size(batches, similarity.batch_bytes):
            bands = bands_fn(similarity.symbols(batch["text"]))
            keys = chain(bands, np.arange(bands.shape[1])).view(np.int64)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * bands.shape[1]
            band_lists = pa.ListArray.from_arrays(offsets, keys.ravel())
            yield pa.table(
                batch.drop_columns("text").append_column("bands", band_lists)
            )

    with_size = texts.withColumn("bytes", octet_length("text"))
    return map_partitions(
        with_size,
        sketch_batches,
        f"{with_size.drop('text').schema.toDDL()}, bands array<long>",
    )


def _deduplicate_texts(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    extra_bands_fn: Callable[[Ragged], np.ndarray] | None,
) -> DataFrame:
    """Return one row per distinct text, with ``first_id``, ``copies`` and all its ``bands``."""
    distinct = sketches.groupBy("digest", "bytes", "bands").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    if extra_bands_fn is None:
        return distinct
    by_digest = with_bands(texts, similarity, extra_bands_fn).groupBy("digest")
    joined = by_digest.agg(first("bands").alias("more")).join(
        hint_shuffle_hash(distinct), "digest"
    )
    return joined.withColumn("bands", concat("bands", "more")).drop("more")


def _find_bucket_memberships(
    nodes: DataFrame, n_bands: int, bands_per_pass: int
) -> MaterializedTable:
    """Find the nodes in shared buckets, with their band indices (``places``) and ``pivots``."""
    pass_tables = []
    for start in range(0, n_bands, bands_per_pass):
        bands = posexplode(F.slice("bands", start + 1, bands_per_pass)).alias(
            "place", "band"
        )
        node_bands = nodes.select("node", "copies", bands)
        buckets = materialize_step(_find_shared_buckets(node_bands))
        matched = bitmap_filter(node_bands, buckets.frame, "band").join(
            buckets.frame.hint("merge"), "band"
        )
        pass_tables.append(
            materialize_step(
                matched.select("node", (col("place") + start).alias("place"), "pivot")
            )
        )
        buckets.discard()
    per_node = (
        union_tables(pass_tables)
        .groupBy("node")
        .agg(collect_list(struct("place", "pivot")))
    )
    node_pivots = per_node.toDF("node", "seat").select(
        "node", "seat.place", "seat.pivot"
    )
    node_metadata = hint_shuffle_hash(nodes.select("node", "digest", "bytes"))
    memberships = materialize_step(
        node_pivots.toDF("node", "places", "pivots").join(node_metadata, "node")
    )
    for table in pass_tables:
        table.discard()
    return memberships


def _find_shared_buckets(node_bands: DataFrame) -> DataFrame:
    # Pick the text with the most copies as the pivot: it is the likeliest source of the others.
    pivot = max_by("node", col("copies") - col("node") / 2.0**63).alias("pivot")
    buckets = node_bands.groupBy("band").agg(pivot, count("*").alias("nodes"))
    return buckets.filter("nodes > 1").drop("nodes")


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each row's ``digest`` with the corresponding compressed ``text``."""
    filtered = bitmap_filter(texts.select("digest", "text"), df, "digest")
    distinct = with_compressed_texts(filtered).dropDuplicates(["digest"])
    return distinct.join(hint_shuffle_hash(df), "digest").drop("digest")


def _compute_pivot_components(
    memberships: DataFrame, texts: DataFrame, search: TileSearch, pass_bytes: float
) -> MaterializedTable:
    """Compute the components of the verified edges between nodes and their close pivots."""

    def is_close(pivot: Column) -> Column:
        return (
            size("pivots") - size(array_remove("pivots", pivot)) >= search.close_bands
        )

    close_pivots = F.filter(array_distinct("pivots"), is_close).alias("pivots")
    candidate_nodes = memberships.select(
        "node", "digest", "bytes", close_pivots
    ).filter(size("pivots") > 0)
    candidates = materialize_step(
        _join_texts(candidate_nodes, texts),
        bytes=F.sum(col("bytes").cast("long") * size("pivots")),
    )
    splits = split_by_key(
        candidates.frame, "node", (candidates.metrics["bytes"] or 1) / pass_bytes
    )
    edge_tables = [
        materialize_step(
            _verify_pivot_edges(nodes, candidates.frame, search.similarity)
        )
        for nodes in splits
    ]
    candidates.discard()
    return connected_components(
        materialize_step(union_tables(edge_tables))
        if len(edge_tables) > 1
        else edge_tables[0]
    )


def _verify_pivot_edges(
    nodes: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for pairs in decompress_batches(batches, "text", "other_text"):
            sides = (
                similarity.symbols(pairs[name]).split()
                for name in ("text", "other_text")
            )
            is_similar = list(map(similarity.verifies, *sides))
            yield pa.table(pairs.select(["node", "other"]).filter(is_similar))

    pairs = nodes.select("node", "text", explode("pivots").alias("other")).filter(
        "node != other"
    )
    pivot_texts = bitmap_filter(
        candidates.select("node", "text").toDF("other", "other_text"), pairs, "other"
    )
    return map_partitions(
        pairs.join(pivot_texts.hint("merge"), "other"), verify_pairs, EDGES_SCHEMA
    )


def _labelled(nodes: DataFrame, labels: MaterializedTable) -> DataFrame:
    joined = nodes.join(broadcast_if_small(labels), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _resolve_components(
    labels: MaterializedTable,
    memberships: DataFrame,
    texts: DataFrame,
    search: TileSearch,
    tile_texts: int,
    pass_bytes: float,
    text_bytes: float,
) -> MaterializedTable:
    """Return the final components after checking all cross-component pairs that share a band."""
    groups = explode(array_distinct("pivots")).alias("group")
    members = _labelled(memberships, labels).select("node", "component", groups)
    unresolved = materialize_step(
        _find_unresolved_groups(members, tile_texts), rows_dealt=F.sum("rows_dealt")
    )
    if not unresolved.rows:
        return labels

    profiles = materialize_step(_build_profiles(memberships, texts, search.similarity))
    edge_tables = [labels]
    n_passes = unresolved.metrics["rows_dealt"] * _PROFILE_BYTES / pass_bytes
    for tiles in split_by_key(_assign_tiles(members, unresolved), "tile", n_passes):
        prefiltered = _prefilter_tiles(tiles, profiles.frame, search)
        candidates = materialize_step(
            prefiltered, bytes=F.sum("bytes"), pairs=F.sum("crowd")
        )
        pairs_per_task = (candidates.metrics["pairs"] or 0) // shuffle_partitions(
            texts.sparkSession
        )
        max_tile_rows = max(math.isqrt(pairs_per_task), math.ceil(tile_texts / 2))
        for pass_tiles, pass_texts in _split_tiles_by_length(
            candidates, texts, text_bytes
        ):
            balanced_tiles = _split_oversized_tiles(
                _join_texts(pass_tiles, pass_texts), max_tile_rows
            )
            edge_tables.append(materialize_step(_tile_links(balanced_tiles, search)))
        candidates.discard()
    profiles.discard()
    if not any(table.rows for table in edge_tables[1:]):
        return labels
    return connected_components(
        materialize_step(union_tables(edge_tables).toDF("node", "other"))
    )


def _find_unresolved_groups(members: DataFrame, tile_texts: int) -> DataFrame:
    """Find groups with several components, with their largest component and tiling parameters."""
    component_sizes = members.groupBy("group", "component").agg(
        count("*").alias("texts")
    )
    groups = component_sizes.groupBy("group").agg(
        max_by("component", "texts").alias("main_component"),
        F.max("texts").alias("mains"),
        (F.sum("texts") - F.max("texts")).alias("strays"),
    )
    n_minority = col("strays")
    n_main = col("mains")
    minority_chunks, main_chunks = (
        ceil(n / tile_texts / _PROFILES_PER_TEXT) for n in (n_minority, n_main)
    )
    # A few minority nodes are cheap to replicate, so the main component is split more finely.
    # With very many, larger blocks still yield enough tasks and replicate their texts less.
    max_block_size = least(
        greatest(n_minority / _FEW_TEXTS, lit(tile_texts)), lit(4 * tile_texts)
    )
    return groups.filter(n_minority > 0).select(
        "group",
        "main_component",
        minority_chunks.alias("stray_tiles"),
        main_chunks.alias("main_tiles"),
        least(greatest(n_minority, lit(_FEW_TEXTS)), max_block_size).alias("per_block"),
        (
            n_minority * (minority_chunks + main_chunks - 1) + n_main * minority_chunks
        ).alias("rows_dealt"),
    )


def _assign_tiles(members: DataFrame, unresolved: MaterializedTable) -> DataFrame:
    """Assign nodes to tiles so each cross-component pair in an unresolved group is compared once.

    Minority nodes, those outside the group's largest component, are hashed into the first chunks
    and main nodes into the rest. A node is replicated to one ``tile`` for each chunk it must be
    compared with. Pairs within a minority chunk are compared in its tile with the first main chunk.
    """
    minority_chunks = col("stray_tiles")
    main_chunks = col("main_tiles")
    node_hash = xxhash64("node")
    is_minority = col("component") != col("main_component")
    chunk = when(is_minority, pmod(node_hash, minority_chunks)).otherwise(
        minority_chunks + pmod(node_hash, main_chunks)
    )
    chunks_to_compare = sequence(
        lit(0),
        when(is_minority, minority_chunks + main_chunks).otherwise(minority_chunks) - 1,
    )
    other_chunk = col("met")
    compare_all = (other_chunk == minority_chunks) | (
        minority_chunks + main_chunks == 2
    ) & (col("rows_dealt") <= col("per_block"))
    side = (
        when(compare_all, NO_SIDE)
        .when(chunk < other_chunk, LOW_SIDE)
        .otherwise(HIGH_SIDE)
    )
    tile = xxhash64("group", least(chunk, other_chunk), greatest(chunk, other_chunk))
    return (
        members.join(broadcast_if_small(unresolved), "group")
        .withColumn("met", explode(chunks_to_compare))
        .filter(chunk != other_chunk)
        .select(
            "group",
            "node",
            "component",
            "per_block",
            tile.alias("tile"),
            side.alias("side"),
        )
    )


def _build_profiles(
    memberships: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add the ``size`` and ``bitmap`` of each node's features to its bucket membership row."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in rebatch_by_size(batches):
            sequences = similarity.symbols(batch["text"]).split()
            sizes, features = zip(
                *(similarity.profile(symbols, _PROFILE_BITS) for symbols in sequences)
            )
            words = build_bitmaps(features, _PROFILE_BITS)
            bitmaps = to_binary_array(
                words.ravel(), np.arange(len(batch) + 1) * words.shape[1]
            )
            yield pa.table(
                {"digest": batch["digest"], "size": sizes, "bitmap": bitmaps}
            )

    member_texts = bitmap_filter(texts.select("digest", "text"), memberships, "digest")
    profiles = map_partitions(
        member_texts, profile_batches, "digest binary, size long, bitmap binary"
    )
    return profiles.dropDuplicates(["digest"]).join(
        hint_shuffle_hash(memberships), "digest"
    )


def _prefilter_tiles(
    tiles: DataFrame, profiles: DataFrame, search: TileSearch
) -> DataFrame:
    def prefilter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        return map(search.screen, rebatch_by_key(batches, "tile"))

    rows = _repartition_by_tile(tiles.join(profiles.hint("merge"), "node"))
    schema = f"{rows.select(PASSTHROUGH_COLUMNS).schema.toDDL()}, tile long, side int, scale int, crowd long"
    return map_partitions(rows, prefilter, schema)


def _split_tiles_by_length(
    tiles: MaterializedTable, texts: DataFrame, pass_bytes: float
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split tiles into balanced passes by ``scale``, each with the texts in its length range.

    Only texts of similar length are compared, so each text is fetched in only a few passes,
    regardless of the total number of passes.
    """
    total_bytes = tiles.metrics["bytes"] or 0
    n_passes = math.ceil(total_bytes / pass_bytes)
    if n_passes < 2:
        yield from [(tiles.frame, texts)] * n_passes
        return

    # Safe to collect: scales are logarithmic, so there are fewer than 200.
    aggregates = F.sum("bytes"), F.min("bytes"), F.max("bytes")
    rows = sorted(tiles.frame.groupBy("scale").agg(*aggregates).collect())
    scales, scale_bytes, min_lengths, max_lengths = np.array(rows).T
    # Each pass boundary falls within a scale, whose tiles are split by hash.
    cumulative_bytes = np.cumsum(scale_bytes)
    byte_bounds = np.arange(1, n_passes) * (total_bytes / n_passes)
    indices = np.searchsorted(cumulative_bytes, byte_bounds)
    split_points = (
        scales[indices]
        + 1
        - (cumulative_bytes[indices] - byte_bounds) / scale_bytes[indices]
    )
    range_key = col("scale") + pmod("tile", _HASH_BUCKETS) / _HASH_BUCKETS
    for low, high in pairwise([0, *split_points.tolist(), math.inf]):
        in_range = (low < scales + 1) & (scales <= high)
        length_bounds = int(min_lengths[in_range].min()), int(
            max_lengths[in_range].max()
        )
        pass_texts = texts.filter(octet_length("text").between(*length_bounds))
        yield tiles.frame.filter((range_key >= low) & (range_key < high)), pass_texts


def _split_oversized_tiles(tiles: DataFrame, max_tile_rows: int) -> DataFrame:
    """Split tiles with more than ``max_tile_rows`` rows into tiles of roughly that size or less.

    Rows are hashed into chunks and each pair of chunks gets a tile, so every pair of rows is still
    compared once. A tile's cost is quadratic in its rows, which n chunks replicate only n times.
    """
    side = col("side")
    chunk = col("own")
    other_chunk = col("met")
    size_ratio = col("crowd") / max_tile_rows
    # A new tile takes one side from each of its two chunks, or both in full if there are no sides.
    n_chunks = ceil(
        when((side == NO_SIDE) & (size_ratio > 1), 2 * size_ratio).otherwise(size_ratio)
    )
    chunk_side = (
        when(chunk < other_chunk, LOW_SIDE)
        .when(chunk > other_chunk, HIGH_SIDE)
        .otherwise(NO_SIDE)
    )
    low_side_tile = xxhash64("tile", chunk, other_chunk)
    high_side_tile = xxhash64("tile", other_chunk, chunk)
    return (
        tiles.withColumn("own", pmod(xxhash64("tile", "node"), n_chunks))
        .withColumn("met", explode(sequence(lit(0), n_chunks - 1)))
        .withColumn("side", when(side == NO_SIDE, chunk_side).otherwise(side))
        .withColumn(
            "tile", when(side == HIGH_SIDE, high_side_tile).otherwise(low_side_tile)
        )
        .drop("own", "met", "crowd")
    )


def _tile_links(tiles: DataFrame, search: TileSearch) -> DataFrame:
    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        return map(
            search.links, rebatch_by_key(decompress_batches(batches, "text"), "tile")
        )

    return map_partitions(_repartition_by_tile(tiles), find_edges, EDGES_SCHEMA)


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    partitioned = rows.repartition(shuffle_partitions(rows.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "size")
