"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. An inverted
index from (position, byte) to fingerprints yields the pairs that share a byte. Pairs whose match
count reaches that minimum are candidates, and their exact distance is then verified.

A single index over the whole corpus would generate 1/32 of all pairs, so it is partitioned into
*cells*: buckets of fingerprints that match at a few byte positions, called the *route*. Every
near-duplicate pair lands in the cell of its first matching positions, so only the later positions
need to be counted there.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderlake.llm.arrays import run_start_mask, concat_ranges, runs
from orderlake.llm.rows import (
    add_computed_columns,
    row_key,
    temp_column_name,
    sanitise_text,
    rebatch_by_group,
)
from orderlake.operators.components import connected_components
from orderlake.sinks.scratch import Scratch

SEED = 42
FINGERPRINT_BYTES = 8
PAIRS_PER_BATCH = 500_000


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and near-duplicate group (Hamming distance <= 4)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    groups = near_duplicate_groups(
        docs, Scratch(spark), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from the full text. Null text is treated as empty."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return add_computed_columns(
        docs,
        sanitise_text(text_column).cast("binary"),
        {"fingerprint": "bigint"},
        compute_fingerprints,
    )


def near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``id_column``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty
    texts have fingerprint 0 and are matched like any other. Rows with a null or duplicate id are grouped
    by their own text, and ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input gives empty output. Fingerprints are deduplicated before pair generation.
    """
    grouped = _with_group_representative(
        docs, scratch, shingle_words, max_distance, id_column, text_column
    )
    return grouped.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``, with all its columns.

    Null ids sort last, and ties are broken by the smaller text hash. Rows with the same id and text
    are deduplicated to one.
    """
    grouped = _with_group_representative(
        docs, scratch, shingle_words, max_distance, id_column, text_column
    )
    key_column = temp_column_name()
    row_number_column = temp_column_name()
    # String keys need no implicit cast in the join, so the window reuses the join's shuffle.
    representative_keys = (
        grouped.filter(col("key") == col("first"))
        .select(col("key").cast("string").alias(key_column))
        .distinct()
    )
    representatives = docs.withColumn(
        key_column, row_key(id_column, text_column).cast("string")
    ).join(representative_keys, key_column, "left_semi")
    numbered = representatives.withColumn(
        row_number_column,
        row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    return numbered.filter(col(row_number_column) == 1).drop(
        key_column, row_number_column
    )


def _with_group_representative(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    texts = docs.select(
        row_key(id_column, text_column).alias("key"), col(text_column).alias("text")
    )
    fingerprints = scratch.keep(add_fingerprints(texts, shingle_words).drop("text"))
    with Scratch(docs.sparkSession) as temp_scratch:
        distinct_fingerprints = temp_scratch.keep(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
        )
        edges = spanning_links(
            distinct_fingerprints.select("fingerprint"), temp_scratch, max_distance
        )
        components = connected_components(edges, temp_scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct_fingerprints.join(
            components, "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint"))
        representatives = members.groupBy(col("component").alias("group")).agg(
            F.min("first").alias("first")
        )
        # A null-safe join gets its own shuffles, which lets AQE split a skewed component.
        assignments = members.drop("first").join(
            representatives, col("component").eqNullSafe(col("group")), "left"
        )
        assignments = scratch.keep(assignments.select("fingerprint", "first"))
    return fingerprints.join(assignments, "fingerprint", "left")


def spanning_links(
    fingerprints: DataFrame,
    scratch: Scratch,
    max_distance: int = 4,
    block_size: int = 512,
    max_blocks: int = 64,
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints that give the same components as all near-duplicate pairs.

    A route has two byte positions, or more if cells would otherwise average over ``block_size``
    fingerprints. A cell that is still larger, because a text has many near-duplicates, is split into
    blocks, and each pair of blocks forms a separate *tile*. No task holds more than a few tiles, and a
    tile emits fewer edges than it has fingerprints, however many of them match.

    The tile count is quadratic in cell size, so cells with more than ``max_blocks`` blocks are linked
    through midpoints instead. Neither limit affects the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be 0 to {FINGERPRINT_BYTES - 1}, or near fingerprints need not share a byte"
        )
    route_size = min(
        FINGERPRINT_BYTES - max_distance - 1,
        max(2, ((fingerprints.count() // block_size).bit_length() + 7) // 8),
    )
    routes = [
        struct(
            lit(sum(0xFF << 8 * position for position in route))
            .cast("bigint")
            .alias("route"),
            lit(max(route, default=-1) + 1).alias("rest"),
        )
        for route in combinations(range(max_distance + route_size), route_size)
    ]
    entries = fingerprints.select("fingerprint", inline(array(*routes))).withColumn(
        "cell", col("fingerprint").bitwiseAND(col("route"))
    )
    cells = entries.groupBy("route", "cell").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_cells = scratch.keep(cells.filter(col("blocks") > 1))
    with_block_counts = entries.join(skewed_cells, ["route", "cell"], "left")
    is_oversized = coalesce(col("blocks") > max_blocks, lit(False))

    tiles = (
        with_block_counts.filter(~is_oversized)
        .withColumn("own", pmod(xxhash64("fingerprint"), col("blocks")))
        .withColumn(
            "other",
            explode_outer(
                array_remove(sequence(lit(0), col("blocks") - 1), col("own"))
            ),
        )
        .withColumn(
            "tile",
            xxhash64("route", "cell", least("own", "other"), greatest("own", "other")),
        )
        .select("tile", "rest", "fingerprint")
    )
    build_edges = partial(
        _link_tiles,
        max_distance=max_distance,
        min_shared=FINGERPRINT_BYTES - max_distance - route_size,
    )
    edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )
    if skewed_cells.filter(is_oversized).isEmpty():
        return edges
    return edges.union(
        _link_through_midpoints(
            with_block_counts.filter(is_oversized).select("fingerprint"), max_distance
        )
    )


def _link_through_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build exact edges without pairwise comparison, at a fixed cost per fingerprint (2,081 rows at distance 4).

    Two fingerprints are within ``max_distance`` if and only if flipping up to half that many bits in each
    gives a common *midpoint*. Every fingerprint that reaches a midpoint can therefore be linked to a
    single one that is within ``max_distance // 2`` bits of that midpoint.
    """
    # The input is small until it is exploded, so fix the partition count to stop AQE from coalescing it.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    midpoints = (
        fingerprints.repartition(num_partitions, "fingerprint")
        .distinct()
        .withColumns({"midpoint": col("fingerprint"), "bit": lit(64)})
    )
    source = col("fingerprint")
    midpoint = col("midpoint")
    bit = col("bit")
    flipped = midpoint.bitwiseXOR(
        call_function("shiftleft", lit(1).cast("bigint"), bit)
    )
    for _ in range((max_distance + 1) // 2):
        # Each iteration flips a lower bit than the previous one; -1 means no further flips.
        lower_bits = sequence(lit(-1), greatest(bit - 1, lit(-1)))
        midpoints = midpoints.select(
            "fingerprint", "midpoint", explode(lower_bits).alias("bit")
        )
        midpoints = midpoints.withColumn(
            "midpoint", when(bit < 0, midpoint).otherwise(flipped)
        )
    anchor_candidate = when(
        bit_count(source.bitwiseXOR(midpoint)) <= max_distance // 2, source
    )
    edges = midpoints.select(
        source.alias("a"),
        F.min(anchor_candidate).over(Window.partitionBy("midpoint")).alias("b"),
    )
    return edges.filter(col("a") != col("b"))


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    def estimate_pairs_per_row(batch: pa.RecordBatch) -> np.ndarray:
        _, sizes = runs(batch["tile"].to_numpy())
        return np.repeat((sizes + 1) // 2, sizes)

    for batch in rebatch_by_group(
        batches, "tile", estimate_pairs_per_row, PAIRS_PER_BATCH
    ):
        fingerprints = batch["fingerprint"].to_numpy()
        left, right = count_filter(
            batch["tile"].to_numpy(), batch["rest"].to_numpy(), fingerprints, min_shared
        )
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = _roots(len(values), nodes[left[is_match]], nodes[right[is_match]])
        is_non_root = roots != np.arange(len(values))
        yield pa.record_batch(
            {"a": values[is_non_root], "b": values[roots[is_non_root]]}
        )


def count_filter(
    tiles: np.ndarray,
    start_positions: np.ndarray,
    fingerprints: np.ndarray,
    min_shared: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs within a tile that share at least ``min_shared`` bytes from ``start_positions`` on."""
    num_rows = len(fingerprints)
    row_indices, positions = (
        np.arange(FINGERPRINT_BYTES) >= start_positions[:, None]
    ).nonzero()
    terms = (
        np.cumsum(run_start_mask(tiles))[row_indices] * FINGERPRINT_BYTES + positions
    ) << 8 | fingerprints[row_indices] >> 8 * positions & 0xFF
    terms, postings = np.divmod(np.sort(terms * num_rows + row_indices), num_rows)
    starts, sizes = runs(terms)
    list_starts = np.repeat(starts, sizes)
    num_preceding = np.arange(len(postings)) - list_starts
    pairs = np.sort(
        postings[concat_ranges(list_starts, num_preceding)] * num_rows
        + np.repeat(postings, num_preceding)
    )
    starts, match_counts = runs(pairs)
    return np.divmod(pairs[starts[match_counts >= min_shared]], num_rows)


def _roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
