"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus.

A *window* is a substring of ``min_bytes`` bytes. The corpus is too large to index in one task, so
windows are partitioned into small shards such that identical windows are co-located:

1. Count the anchors (minimizers) of all windows without shuffling any text. Windows whose anchor
   occurs only once cannot be duplicates.
2. Route the windows of each remaining anchor to a shard derived from one of its locations. Copies of
   a page land in the same shard as long passages, the highly repetitive input a run-length index suits.
3. Index each shard and use its matching statistics to mark duplicate windows.

A *hot* anchor would skew its shard, so its passages are deduplicated and resharded using anchors
nearly as long as a window. Passages that are still hot are exploded into windows and aggregated.

All joins use null-safe equality. This retains documents with a null id and gives each join its own
shuffles, which lets adaptive query execution (AQE) split skewed keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from orderlake.llm.arrays import (
    GOLDEN_64,
    sizes_to_offsets,
    run_start_mask,
    flatten_bytes,
    mix64,
    owners,
    concat_ranges,
    runs,
)
from orderlake.llm.rows import (
    SLICE_BYTES,
    add_computed_columns,
    iter_slices,
    rebatch_by_group,
)
from orderlake.sinks.scratch import Scratch

INDEX_BYTES = 1 << 20

_DOCUMENT_KEY = ["doc", "variant"]
_LOCATION_SCHEMA = "doc bigint, variant bigint, start int"
_PASSAGE_SCHEMA = f"{_LOCATION_SCHEMA}, shard bigint, data binary"

# Status of a span of windows, in increasing precedence: later values override earlier ones.
_HOT, _FIRST_OF_ITS_COPIES, _REPEATED = range(3)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal statistics for substring deduplication with a 100-byte window."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    return deduplicate_substrings(docs_df, Scratch(spark), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicate_substrings(
    docs_df: DataFrame,
    scratch: Scratch,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    short_anchor_limit: int = 512,
    long_anchor_limit: int = 2048,
) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a ``min_bytes`` window that also occurs earlier.

    "Earlier" means a smaller id, or a smaller offset in the same document. Windows may overlap, never
    span documents, and are matched against the original input. Each input row produces one row with
    ``id_column``, ``n_bytes``, ``removed`` (maximal spans as ``start`` and exclusive ``stop``), ``kept``
    (the remaining bytes) and ``kept_text`` (those bytes decoded, with U+FFFD for split characters).

    Null text is treated as empty, empty input returns no rows, and other columns are ignored. Null ids
    sort last, and different texts with the same id are ordered by hash. Rows with identical id and text
    count as one document and get the same result. Text is never truncated.

    An anchor is hot if it occurs more often than ``short_anchor_limit`` (first pass) or
    ``long_anchor_limit`` (after resharding). These limits bound task memory and never affect the result.
    """
    if min_bytes < SHORTEST_ANCHOR:
        raise ValueError(f"min_bytes must be at least {SHORTEST_ANCHOR}")
    corpus_df = _prepare_corpus(docs_df, id_column, text_column)
    spans_df = scratch.keep(_assign_shards(corpus_df, min_bytes, short_anchor_limit))
    hot_df = spans_df.filter(col("shard").isNull())
    anchor_count = col("uses")
    resharded_df = _reshard_passages(
        _extract_passages(corpus_df, hot_df, min_bytes), min_bytes
    )
    within_limit_df = resharded_df.filter(anchor_count <= long_anchor_limit)
    still_hot_df = resharded_df.filter(anchor_count > long_anchor_limit)
    first_occurrences_df = within_limit_df.unionByName(
        _deduplicate_windows(still_hot_df, min_bytes), allowMissingColumns=True
    ).withColumn("stop", col("start") + F.length("data") - (min_bytes - 1))
    passages_df = _extract_passages(
        corpus_df, spans_df.filter(col("shard").isNotNull()), min_bytes
    )
    duplicates_df = _find_duplicate_windows(
        passages_df.unionByName(within_limit_df.filter(anchor_count > 1).drop("uses")),
        min_bytes,
    )

    mark_dfs = [
        df.select(*_DOCUMENT_KEY, array(lit(status), "start", "stop").alias("mark"))
        for status, df in (
            (_HOT, hot_df),
            (_FIRST_OF_ITS_COPIES, first_occurrences_df),
            (_REPEATED, duplicates_df),
        )
    ]
    marks_df = (
        reduce(DataFrame.unionByName, mark_dfs)
        .groupBy(col("doc").alias("marked_doc"), col("variant").alias("marked_variant"))
        .agg(collect_list("mark").alias("marks"))
    )
    marked_df = corpus_df.join(
        marks_df,
        [col(name).eqNullSafe(col(f"marked_{name}")) for name in _DOCUMENT_KEY],
        "left",
    )
    computed_schema = {
        "removed": "array<struct<start: int, stop: int>>",
        "kept": "binary",
    }
    return add_computed_columns(
        marked_df,
        struct("data", "marks"),
        computed_schema,
        partial(_remove_duplicate_spans, min_bytes=min_bytes),
    ).select(
        col("doc").alias(id_column),
        F.length("data").cast("bigint").alias("n_bytes"),
        "removed",
        "kept",
        make_valid_utf8(col("kept").cast("string")).alias("kept_text"),
    )


def _prepare_corpus(docs_df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Normalise documents to ``doc``, ``data`` and ``variant`` columns.

    ``variant`` distinguishes texts that share an id. If all ids are unique it is 0, to save shuffle space.
    """
    data = coalesce(col(text_column).cast("string"), lit("")).cast("binary")
    corpus_df = docs_df.select(
        col(id_column).cast("bigint").alias("doc"), data.alias("data")
    )
    ids_are_unique = corpus_df.groupBy("doc").count().filter(col("count") > 1).isEmpty()
    return corpus_df.withColumn(
        "variant", lit(0).cast("bigint") if ids_are_unique else xxhash64("data")
    )


def _assign_shards(
    corpus_df: DataFrame, min_bytes: int, anchor_limit: int
) -> DataFrame:
    """Return ``start``/``stop`` spans of candidate duplicate windows with their ``shard`` (null if hot)."""
    anchors_df = corpus_df.mapInArrow(
        partial(_anchor_batches, min_bytes=min_bytes),
        f"{_LOCATION_SCHEMA}, windows int, anchor bigint, uses int",
    )
    # Any of an anchor's locations can be its shard key, provided all tasks choose the same one.
    doc_id = coalesce("doc", lit(0))
    block = floor(col("start") / BLOCK_BYTES)
    location = (
        shiftleft(doc_id.bitwiseXOR(col("variant")), 21)
        .bitwiseXOR(shiftright(doc_id, 43))
        .bitwiseXOR(block)
    )
    shards_df = (
        anchors_df.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), F.min(location).alias("place"))
        .filter(col("uses") > 1)
        .select(
            col("anchor").alias("shared_anchor"),
            when(col("uses") <= anchor_limit, col("place")).alias("shard"),
        )
    )
    spans_df = anchors_df.drop("uses").join(
        shards_df, col("anchor").eqNullSafe(col("shared_anchor"))
    )
    # A merged passage can safely include windows from other shards, but hot spans must stay exact.
    return (
        spans_df.withColumn(
            "block", when(col("shard").isNull(), col("start")).otherwise(block)
        )
        .groupBy(*_DOCUMENT_KEY, "shard", "block")
        .agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("windows")).alias("stop"),
        )
        .drop("block")
    )


def _extract_passages(
    corpus_df: DataFrame, spans_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the passage covering each span of windows."""
    doc_spans_df = spans_df.groupBy(
        col("doc").alias("wanted_doc"), col("variant").alias("wanted_variant")
    ).agg(collect_list(struct("start", "stop", "shard")).alias("wanted"))
    return (
        corpus_df.join(
            doc_spans_df,
            [col(name).eqNullSafe(col(f"wanted_{name}")) for name in _DOCUMENT_KEY],
        )
        .select(*_DOCUMENT_KEY, "data", "wanted")
        .mapInArrow(
            partial(_extract_passage_batches, min_bytes=min_bytes), _PASSAGE_SCHEMA
        )
    )


def _reshard_passages(passages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Split and reshard passages by long anchor, deduplicate them, and attach each shard's total ``uses``."""
    reshard = partial(_reshard_batches, min_bytes=min_bytes)
    split_df = _deduplicate_passages(
        _deduplicate_passages(passages_df).mapInArrow(
            reshard, f"{_PASSAGE_SCHEMA}, uses int"
        ),
        "shard",
        "uses",
    )
    totals_df = split_df.groupBy(col("shard").alias("anchor")).agg(
        F.sum("uses").alias("uses")
    )
    return (
        split_df.drop("uses")
        .join(totals_df, col("shard").eqNullSafe(col("anchor")))
        .drop("anchor")
    )


def _deduplicate_windows(passages_df: DataFrame, min_bytes: int) -> DataFrame:
    offset = col("skipped")
    windows_df = passages_df.withColumn(
        "skipped", explode(sequence(lit(0), F.length("data") - min_bytes))
    ).withColumns(
        {
            "start": col("start") + offset,
            "data": substring("data", offset + 1, min_bytes),
        }
    )
    return _deduplicate_passages(windows_df)


def _deduplicate_passages(passages_df: DataFrame, *group_columns: str) -> DataFrame:
    """Deduplicate on ``data`` and ``group_columns``, keeping the earliest location."""
    location = struct(isnull("doc").alias("unnamed"), "doc", "variant", "start")
    earliest_df = passages_df.groupBy(*group_columns, "data").agg(
        F.min(location).alias("first")
    )
    return earliest_df.select(
        "first.doc", "first.variant", "first.start", *group_columns, "data"
    )


def _find_duplicate_windows(passages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``start``/``stop`` spans of windows that have an earlier occurrence in their shard."""
    partitioned_df = passages_df.repartition("shard").sortWithinPartitions("shard")
    return partitioned_df.mapInArrow(
        partial(_find_duplicates_in_batches, min_bytes=min_bytes),
        f"{_LOCATION_SCHEMA}, stop int",
    )


def _anchor_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for spans in iter_anchor_spans(
            batch["data"], min_bytes, max(SHORTEST_ANCHOR, min(32, min_bytes // 3))
        ):
            yield _rows(
                batch,
                spans.rows,
                spans.starts,
                windows=spans.windows,
                anchor=spans.anchors,
                uses=spans.uses,
            )


def _extract_passage_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        row_indices = chunk["wanted"].value_parent_indices().to_numpy()
        starts, stops, shards = chunk["wanted"].flatten().flatten()
        data = _substrings(
            chunk["data"],
            row_indices,
            starts.to_numpy(),
            stops.to_numpy() + min_bytes - 1,
        )
        yield _rows(chunk, row_indices, starts, shard=shards, data=data)


def _reshard_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = max(SHORTEST_ANCHOR, min_bytes * 4 // 5)
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        for (
            row_indices,
            starts,
            window_counts,
            anchors,
            anchor_counts,
        ) in iter_anchor_spans(chunk["data"], min_bytes, anchor_bytes):
            data = _substrings(
                chunk["data"],
                row_indices,
                starts,
                starts + window_counts + min_bytes - 1,
            )
            yield _rows(
                chunk,
                row_indices,
                chunk["start"].to_numpy()[row_indices] + starts,
                shard=anchors,
                data=data,
                uses=anchor_counts,
            )


def _find_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows, indexing a few shards at a time.

    Identical passages have identical matching statistics, so each distinct passage is indexed once.
    """
    for passages in rebatch_by_group(
        batches,
        "shard",
        lambda batch: np.diff(flatten_bytes(batch["data"])[1]),
        INDEX_BYTES,
    ):
        locations = _document_ranks(passages) << 32 | passages["start"].to_numpy()
        encoded = passages["data"].dictionary_encode()
        passage_ids = encoded.indices.to_numpy()
        first_locations = np.full(len(encoded.dictionary), locations.max())
        np.minimum.at(first_locations, passage_ids, locations)
        index = RunIndex(*flatten_bytes(encoded.dictionary))
        sizes = np.diff(index.bounds)
        earliest = earliest_occurrences(
            index.matching_statistics(min_bytes),
            concat_ranges(first_locations, sizes),
            min_bytes,
        )

        # One slot per window, plus a separator so that runs cannot span passages.
        slot_counts = sizes[passage_ids] - min_bytes + 1
        offsets = sizes_to_offsets(slot_counts)
        is_duplicate = earliest[
            concat_ranges(index.bounds[passage_ids], slot_counts)
        ] < concat_ranges(locations, slot_counts)
        is_duplicate[offsets[1:] - 1] = False
        starts, stops = _true_runs(is_duplicate)
        row_indices = owners(offsets, starts)
        shifts = passages["start"].to_numpy()[row_indices] - offsets[row_indices]
        yield _rows(
            passages,
            row_indices,
            np.int32(starts + shifts),
            stop=np.int32(stops + shifts),
        )


def _rows(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch from the selected rows' document keys, start offsets and extra columns."""
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in _DOCUMENT_KEY}
        | {"start": starts}
        | extra_columns
    )


def _substrings(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    values = texts.to_pylist()
    spans = zip(row_indices.tolist(), starts.tolist(), stops.tolist(), strict=True)
    return pa.array(
        [values[row][start:stop] for row, start, stop in spans], pa.binary()
    )


def _document_ranks(passages: pa.RecordBatch) -> np.ndarray:
    ids = passages["doc"]
    keys = [
        passages["variant"].to_numpy(),
        ids.fill_null(0).to_numpy(),
        ids.is_null().to_numpy(zero_copy_only=False),
    ]
    order = np.lexsort(keys)
    ranks = np.empty(len(passages), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(key[order] for key in keys)))
    return ranks


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate([[False], mask, [False]])
    boundaries = (padded[1:] != padded[:-1]).nonzero()[0]
    return boundaries[::2], boundaries[1::2]


def _remove_duplicate_spans(
    documents: pa.StructArray, min_bytes: int
) -> tuple[list, list]:
    removed_spans, retained_bytes = [], []
    for data, marks in zip(
        *(column.to_pylist() for column in documents.flatten()), strict=True
    ):
        spans = _removed_spans(len(data), marks, min_bytes) if marks else []
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        removed_spans.append(spans)
        retained_bytes.append(
            b"".join(
                data[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
        )
    return removed_spans, retained_bytes


def _removed_spans(
    size: int, marks: list[list[int]], min_bytes: int
) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by duplicate windows."""
    is_duplicate = np.zeros(size, bool)
    for status, start, stop in sorted(marks):
        is_duplicate[start:stop] = status != _FIRST_OF_ITS_COPIES
    spans = []
    for start, stop in zip(
        *(boundaries.tolist() for boundaries in _true_runs(is_duplicate)), strict=True
    ):
        merged_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
        spans.append((merged_start, stop + min_bytes - 1))
    return spans


# Anchor selection: each window is keyed by its *anchor*, its substring with the smallest hash.
#
# These are the minimizers of Schleimer, Wilkerson and Aiken, "Winnowing" (2003). Identical windows have
# the same anchor. Adjacent windows usually share one too, so they are grouped into a *span*.

SHORTEST_ANCHOR = 8
BLOCK_BYTES = 1024
_POSITION_BITS = 24


class AnchorSpans(NamedTuple):
    """Per-span arrays: source row index, first window offset, window count, anchor hash and anchor count."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    uses: np.ndarray


def iter_anchor_spans(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> Iterator[AnchorSpans]:
    """Yield anchor spans that cover every window exactly once, processing the texts in bounded slices."""
    data, text_offsets = flatten_bytes(texts)
    for offset in range(0, len(data) - window_bytes + 1, SLICE_BYTES):
        hashes = _substring_hashes(
            data[offset : offset + SLICE_BYTES + window_bytes - 1], anchor_bytes
        )
        yield _group_by_anchor(
            hashes,
            _sliding_argmin(hashes, window_bytes - anchor_bytes + 1),
            text_offsets - offset,
            window_bytes,
        )


def _doubling_steps(length: int, target: int) -> Iterator[int]:
    """Yield the increments that grow ``length`` to ``target``, at most doubling it each time."""
    while length < target:
        yield (step := min(length, target - length))
        length += step


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = mix64(
        np.ndarray(len(data) - SHORTEST_ANCHOR + 1, "<u8", data, strides=1).copy()
    )
    for step in _doubling_steps(SHORTEST_ANCHOR, length):
        hashes = hashes[:-step] * (GOLDEN_64 + 2 * step) + hashes[step:]
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window_size):
        minima = np.minimum(minima[:-step], minima[step:])
    return minima & (1 << _POSITION_BITS) - 1


def _group_by_anchor(
    hashes: np.ndarray,
    anchor_positions: np.ndarray,
    offsets: np.ndarray,
    window_bytes: int,
) -> AnchorSpans:
    is_start = run_start_mask(anchor_positions)
    boundaries = offsets[
        offsets.searchsorted(0) : offsets.searchsorted(
            len(anchor_positions) + window_bytes
        )
    ]
    boundaries = np.concatenate([boundaries, boundaries - window_bytes + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchor_positions))]] = (
        True
    )
    starts = is_start.nonzero()[0]
    sizes = np.diff(starts, append=len(anchor_positions))
    row_indices = owners(offsets, starts)
    in_bounds = starts + window_bytes <= offsets[row_indices + 1]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    row_indices = row_indices[in_bounds]
    anchors = hashes[anchor_positions[starts]].view(np.int64)
    starts = starts - offsets[row_indices]
    # Periodic text repeats the same anchor, so merge consecutive occurrences into one span per block.
    run_starts, anchor_counts = runs(row_indices, anchors, starts // BLOCK_BYTES)
    window_counts = np.diff(sizes_to_offsets(sizes)[sizes_to_offsets(anchor_counts)])
    return AnchorSpans(
        row_indices[run_starts],
        np.int32(starts[run_starts]),
        np.int32(window_counts),
        anchors[run_starts],
        np.int32(anchor_counts),
    )


# A task-local run-length Burrows-Wheeler transform (BWT) index over a small set of passages.
#
# Based on Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs
# bounded space" (2020), and Bannai, Gagie and I, "Refining the r-index" (2020). The BWT of repetitive
# text has long runs of the same symbol. The index stores a few values per run, including the text
# position of its last row, and does not need the suffix array after construction.

_END_MARKER = 0
_COMPARISON_BATCH_SIZE = 4


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. End markers are ordered by position.

    A suffix is excluded from further rounds once its rank is final, which happens at the latest when
    the compared prefix reaches the end of its passage.
    """
    size = len(symbols)
    order = np.arange(size, dtype=np.int32)
    rank = np.empty_like(order)
    unresolved_rows = order.copy()
    suffixes = order.copy()
    keys, prefix_length, has_end_marker = _prefix_keys(symbols, 63 - size.bit_length())
    while len(unresolved_rows):
        keys, suffixes = _sort_pairs(keys, suffixes, size.bit_length())
        is_group_start = run_start_mask(keys)
        if has_end_marker is not None:
            is_group_start = is_group_start | has_end_marker[suffixes]
            has_end_marker = None
        order[unresolved_rows] = suffixes
        rank[suffixes] = ranks = np.maximum.accumulate(unresolved_rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unresolved_rows = unresolved_rows[tied]
        suffixes = suffixes[tied]
        keys = ranks[tied].astype(np.int64) * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def _prefix_keys(
    symbols: np.ndarray, key_bits: int
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return each suffix's packed prefix, the prefix length, and a mask of prefixes containing an end marker."""
    symbol_codes = (np.cumsum(np.bincount(symbols) > 0) - 1).astype(np.uint16)
    symbol_bits = max(1, int(symbol_codes[-1]).bit_length())
    prefix_length = key_bits // symbol_bits
    codes = np.append(symbol_codes[symbols], np.zeros(prefix_length, np.uint16))
    keys = np.zeros(len(symbols), np.int64)
    is_active = np.ones(len(symbols), bool)
    for offset in range(prefix_length):
        code = codes[offset : offset + len(symbols)]
        is_active &= code != _END_MARKER
        keys <<= symbol_bits
        keys |= code * is_active
    return keys, prefix_length, ~is_active


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then value. Pairs that fit in one integer are packed, which is several times faster than argsort."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.lexsort([values, keys])
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1


@dataclass(frozen=True)
class MatchingStatistics:
    """The BWT row of each text position, and the position and length of its match with the preceding row's suffix.

    Of all lexicographically smaller suffixes, that one has the longest common prefix (LCP).
    """

    rows: np.ndarray
    pointers: np.ndarray
    lengths: np.ndarray


class RunIndex:
    """Run-length BWT index of the passages concatenated in ``data``. Positions include an end marker after each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.bounds = offsets + np.arange(len(offsets))
        self._symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], _END_MARKER)
        suffixes = suffix_array(self._symbols)
        bwt = self._symbols[suffixes - 1]
        self.run_starts, run_sizes = runs(bwt)
        self.run_symbols = bwt[self.run_starts]
        self.end_samples = suffixes[self.run_starts + run_sizes - 1]

        # Store run starts in a bit vector so that a row's run can be found with a popcount.
        is_start = np.append(run_start_mask(bwt), np.zeros(-len(bwt) % 64, bool))
        self._start_bits = np.packbits(is_start, bitorder="little").view("<i8")
        self._run_before_word = (
            sizes_to_offsets(np.bitwise_count(self._start_bits.view(np.uint64))) - 1
        )

        # LF mapping (one step back in the text) moves each run as a block, ordering runs by symbol.
        symbol_order = np.argsort(self.run_symbols, kind="stable")
        self._shifts, self._run_above = np.empty((2, len(symbol_order)), np.int32)
        self._shifts[symbol_order] = (
            sizes_to_offsets(run_sizes[symbol_order])[:-1]
            - self.run_starts[symbol_order]
        )
        self._run_above[symbol_order] = np.roll(symbol_order, 1)

    def matching_statistics(self, max_length: int) -> MatchingStatistics:
        """Compute matching statistics in one vectorised backward scan, capping lengths at ``max_length``.

        Within a run, the match with the preceding row extends by one byte. At the start of a run the
        match restarts from the end sample of the previous run of the same byte.
        """
        size = len(self._symbols)
        sizes = np.diff(self.bounds)
        rows = np.empty(size, np.int32)
        restart_runs = np.zeros(size, np.int32)
        # Row i holds the end marker of passage i. Sort longest first so that active passages form a prefix.
        row = np.argsort(-sizes, kind="stable")
        position = self.bounds[1:][row] - 1
        rows[position] = row
        for num_active in len(sizes) - np.cumsum(np.bincount(sizes))[1:-1]:
            row = row[:num_active]
            position = position[:num_active] - 1
            run, is_run_start = self._run_of(row)
            restart_runs[position] = np.where(is_run_start, run, -1)
            rows[position] = row = row + self._shifts[run]

        restarts = (restart_runs >= 0).nonzero()[0]
        match_positions = (
            self.end_samples[self._run_above[restart_runs[restarts]]] - 1
        ) % size
        # Matches also restart at end markers, which occupy the first rows in passage order.
        match_positions[rows[restarts] == len(sizes)] = size - 1
        match_positions[self._symbols[restarts] == _END_MARKER] = np.roll(
            self.bounds[1:] - 1, 1
        )
        restart_gaps = np.diff(restarts, prepend=-1)
        extensions = np.repeat(restarts, restart_gaps) - np.arange(size)
        lengths = (
            np.repeat(
                self._common_lengths(restarts, match_positions, max_length),
                restart_gaps,
            )
            + extensions
        )
        return MatchingStatistics(
            rows,
            np.repeat(match_positions, restart_gaps) - extensions,
            np.minimum(lengths, max_length),
        )

    def _run_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's run index and whether the row starts that run."""
        word_indices = rows >> 6
        bits = self._start_bits[word_indices] << (~rows & 63)
        return (
            self._run_before_word[word_indices]
            + np.bitwise_count(bits.view(np.uint64)),
            bits < 0,
        )

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of positions, capped at ``max_length``."""
        padded = np.append(self._symbols, np.zeros(_COMPARISON_BATCH_SIZE, np.uint16))
        packed = np.ndarray(len(self._symbols), "<u8", padded, strides=padded.strides)
        stops = np.repeat(self.bounds[1:] - 1, np.diff(self.bounds))
        length_limits = np.minimum(
            np.minimum(stops[left] - left, stops[right] - right), max_length
        )
        lengths = np.zeros(len(left), np.int64)
        active_pairs = np.arange(len(left))
        for offset in range(0, max_length, _COMPARISON_BATCH_SIZE):
            diff_bits = (
                packed[left[active_pairs] + offset]
                ^ packed[right[active_pairs] + offset]
            )
            lengths[active_pairs] += (
                np.bitwise_count((diff_bits - 1) & ~diff_bits) // 16
            )
            active_pairs = active_pairs[
                (diff_bits == 0)
                & (length_limits[active_pairs] > offset + _COMPARISON_BATCH_SIZE)
            ]
        return np.minimum(lengths, length_limits)


def earliest_occurrences(
    statistics: MatchingStatistics, locations: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum location among positions that start with the same ``length`` bytes.

    All occurrences of a substring occupy adjacent BWT rows, linked by matches of at least ``length``.
    """
    location_by_row = np.empty_like(locations)
    is_group_start = np.empty(len(locations), bool)
    location_by_row[statistics.rows], is_group_start[statistics.rows] = (
        locations,
        statistics.lengths < length,
    )
    starts = is_group_start.nonzero()[0]
    return np.repeat(
        np.minimum.reduceat(location_by_row, starts),
        np.diff(starts, append=len(locations)),
    )[statistics.rows]
