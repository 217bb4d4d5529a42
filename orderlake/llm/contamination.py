"""Detect benchmark contamination in training documents, tolerating a few token substitutions.

Uses spaced seeds from homology search (Ma, Tromp and Li, "PatternHunter", 2002). A mask such as
``1110100111`` is applied at every token position, and only the tokens at its ones are hashed, so
substitutions at its zeros do not change the hash. Documents and items are joined on these hashes,
and each hit is verified by comparing the surrounding tokens.

Many items may share text, such as an instruction, and comparing every hit with every such item would be
quadratic. For these hot (``crowded``) seeds, each window is instead hashed once per combination of positions
that may differ. Two windows match if and only if they share one of these *patterns*. Items that share a hot
pattern are grouped into a *class*, so a document joins once to the class instead of to each item.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_count,
    bit_xor,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    get,
    isnull,
    least,
    lit,
    reverse,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake.llm.arrays import GOLDEN_64, owners
from orderlake.llm.bloom import build_bloom_filter, probe_bloom_filter
from orderlake.llm.rows import (
    large_literal,
    row_key,
    iter_slices,
    temp_column_name,
    sanitise_text,
)
from orderlake.llm.words import token_hashes
from orderlake.sinks.scratch import Scratch

_WINDOW_COLUMNS = [
    "key",
    "item",
    "item_class",
    "item_tokens",
    "width",
    "first_start",
    "last_start",
    "item_start",
]


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a 13-token window (up to two substitutions) with benchmark items, and list the items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    flagged = flag_contaminated(docs, benchmark, Scratch(spark))
    return flagged.select(
        "doc_id",
        "contaminated",
        "item_ids",
        "coverage",
        "short_item_ids",
        "item_classes",
    )


@dataclass(frozen=True)
class OverlapConfig:
    """Matching settings. An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches.

    The masks must be lossless: for any set of substituted positions, some mask must fit in the window with
    zeros at all of them. An item shorter than the window must match in full, with the allowed substitutions
    scaled to its length and rounded down: by default one for 7 to 12 tokens and none for fewer.

    Items shorter than ``min_tokens`` match common phrases, so their overlaps are reported separately. A seed or
    pattern is hot if it occurs more than ``crowd`` times in the benchmark. Neither threshold drops any overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "110011111", "11101001011")
    short_masks: tuple[str, ...] = ("1110111", "111011", "11111", "11011")
    min_tokens: int = 5
    crowd: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 tokens, and more tokens than substitutions"
            )
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(f"no mask survives substitutions at positions {uncovered}")

    def masks_for(self, num_tokens: int) -> tuple[str, ...]:
        """Return lossless masks for an item of the given length, or no masks for an empty item."""
        if num_tokens >= self.window:
            return self.masks
        if not num_tokens:
            return ()
        max_subs = self.substitutions * num_tokens // self.window
        lossless = (
            mask
            for mask in self.short_masks
            if _find_uncovered_substitutions([mask], num_tokens, max_subs) is None
        )
        # Fall back to a contiguous mask: at least one of ``max_subs + 1`` equal segments is always unchanged.
        return (next(lossless, "1" * (num_tokens // (max_subs + 1))),)

    @property
    def lead(self) -> int:
        """Maximum offset, in tokens, of a seed from the start of a window that contains it."""
        return max(
            width - len(mask)
            for width in range(self.window + 1)
            for mask in self.masks_for(width)
        )


def _find_uncovered_substitutions(
    masks: Sequence[str], width: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions that no placement of any mask tolerates, or None if the masks are lossless."""
    placements = [
        {shift + offset for offset, digit in enumerate(mask) if digit == "1"}
        for mask in masks
        for shift in range(width - len(mask) + 1)
    ]
    for positions in combinations(range(width), substitutions):
        if not any(placement.isdisjoint(positions) for placement in placements):
            return positions
    return None


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per overlapping pair of document and ``benchmark`` item (``item_id``, ``text``).

    ``first_token`` and ``last_token`` are the zero-based bounds of the overlaps in the document, and ``coverage`` is
    the fraction of the item's tokens they cover. Text shared by many items produces a single row with an
    ``item_class`` instead of an item and coverage; ``item_classes`` lists the members. ``short`` marks items
    with fewer than ``overlap.min_tokens`` tokens.

    Matching ignores case, punctuation and whitespace, and texts are never truncated. Null and empty texts
    never match, null ids are preserved, and duplicate rows count once.
    """
    overlaps = _find_overlaps(docs, benchmark, scratch, overlap, id_column, text_column)
    columns = [
        "item_id",
        "first_token",
        "last_token",
        "coverage",
        "item_class",
        "short",
    ]
    return overlaps.select(col("key.id").alias(id_column), *columns)


def item_classes(
    benchmark: DataFrame, scratch: Scratch, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return (``item_class``, ``item_id``) pairs. A document that overlaps a class overlaps all of its items."""
    members = _item_patterns(_item_seeds(benchmark, scratch, overlap), overlap).dropna(
        subset="item_class"
    )
    return members.select("item_class", col("item.id").alias("item_id")).distinct()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add columns summarising each row's ``benchmark_overlaps``, replacing any with the same names.

    * ``contaminated`` is true if the row overlaps an item or class that is not short.
    * ``item_ids`` lists those items, sorted, and ``coverage`` is their maximum coverage.
    * ``short_item_ids`` and ``item_classes`` list the remaining matches, sorted, for the caller to review.

    Each input row produces one output row and is checked on its own full text, even if its id is null or
    duplicated. Null and empty texts are never flagged, and an empty benchmark flags nothing. Empty input produces
    empty output. An item with a null id flags a document but is not listed.
    """
    overlaps = _find_overlaps(docs, benchmark, scratch, overlap, id_column, text_column)
    join_key = temp_column_name()
    summary_column = temp_column_name()
    is_short = col("short")
    # Output column -> (aggregate expression, default for rows with no overlap).
    aggregations = {
        "contaminated": (bool_or(~is_short), lit(False)),
        "item_ids": (array_sort(collect_set(when(~is_short, col("item_id")))), array()),
        "coverage": (F.max(when(~is_short, col("coverage"))), lit(0.0)),
        "short_item_ids": (
            array_sort(collect_set(when(is_short, col("item_id")))),
            array(),
        ),
        "item_classes": (array_sort(collect_set("item_class")), array()),
    }
    summary = struct(*(expr.alias(name) for name, (expr, _) in aggregations.items()))
    return (
        docs.withColumn(join_key, row_key(id_column, text_column))
        .join(
            scratch.keep(
                overlaps.groupBy(col("key").alias(join_key)).agg(
                    summary.alias(summary_column)
                )
            ),
            join_key,
            "left",
        )
        .withColumns(
            {
                name: coalesce(col(summary_column)[name], default)
                for name, (_, default) in aggregations.items()
            }
        )
        .drop(join_key, summary_column)
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    overlap: OverlapConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    item_seeds = _item_seeds(benchmark, scratch, overlap)
    width = col("width")
    seed_groups = item_seeds.select("width", "crowded").distinct().collect()
    # Hash the corpus only with the masks that the benchmark items need.
    masks = sorted(
        {mask for group in seed_groups for mask in overlap.masks_for(group.width)}
    )
    hits = scratch.keep(
        _extract_seeds(
            docs,
            id_column,
            text_column,
            overlap,
            masks,
            build_bloom_filter(item_seeds.select("seed")),
        )
    )
    windows = _match_windows_by_tokens(
        hits, item_seeds.filter(~col("crowded")), overlap
    )
    if any(group.crowded for group in seed_groups):
        windows = windows.union(_match_windows_by_pattern(hits, item_seeds, overlap))

    spans = windows.groupBy("key", "item", "item_class", "item_tokens", "width").agg(
        F.min("first_start").alias("first_token"),
        (F.max("last_start") + width - 1).alias("last_token"),
        array_sort(collect_set("item_start")).alias("starts"),
    )
    newly_covered = transform(
        "starts", lambda start, i: least(width, start - get("starts", i - 1))
    )
    coverage = aggregate(newly_covered, lit(0), lambda acc, x: acc + x) / col(
        "item_tokens"
    )
    is_short = width < min(overlap.min_tokens, overlap.window)
    return spans.withColumns(
        {"item_id": col("item.id"), "coverage": coverage, "short": is_short}
    )


def _item_seeds(
    benchmark: DataFrame, scratch: Scratch, overlap: OverlapConfig
) -> DataFrame:
    """Run ``_extract_seeds`` on the benchmark, adding the item's window ``width`` and a ``crowded`` hot-seed flag."""
    masks = sorted(
        {
            mask
            for width in range(overlap.window + 1)
            for mask in overlap.masks_for(width)
        }
    )
    seeds = scratch.keep(
        _extract_seeds(
            benchmark.select("item_id", "text").distinct(),
            "item_id",
            "text",
            overlap,
            masks,
        )
    )
    hot_seeds = (
        seeds.groupBy(col("seed").alias("crowded_seed"))
        .count()
        .filter(col("count") > overlap.crowd)
    )
    new_columns = {
        "width": least("tokens", lit(overlap.window)),
        "crowded": col("count").isNotNull(),
    }
    # A null-safe join gets its own shuffles, which lets adaptive execution split partitions skewed by a hot seed.
    flagged = seeds.join(
        hot_seeds, col("seed").eqNullSafe(col("crowded_seed")), "left"
    ).withColumns(new_columns)
    return scratch.keep(flagged.drop(*hot_seeds.columns))


def _match_windows_by_tokens(
    hits: DataFrame, item_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Find matching windows around low-frequency seeds by comparing them token by token."""
    renames = {
        "key": "item",
        **{name: f"item_{name}" for name in ("position", "tokens", "around")},
    }
    position = col("position")
    item_position = col("item_position")
    item_tokens = col("item_tokens")
    width = col("width")
    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")

    # One bit per context token, set where the document and the item differ.
    mismatches = reverse(
        zip_with("around", "item_around", lambda a, b: when(a == b, 0).otherwise(1))
    )
    candidates = (
        hits.join(item_seeds.withColumnsRenamed(renames), "seed")
        .withColumn("allowed", floor(overlap.substitutions * width / overlap.window))
        .withColumn(
            "differing",
            aggregate(
                mismatches, zero, lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit)
            ),
        )
    )

    def is_overlap(offset: Column) -> Column:
        """Check that the window starting ``offset`` tokens before the hit fits both texts and the mismatch limit."""
        in_bounds = (position - offset + width <= col("tokens")) & (
            item_position - offset + width <= item_tokens
        )
        shifted_bits = call_function(
            "shiftright", col("differing"), overlap.lead - offset
        )
        window_bits = shifted_bits.bitwiseAND(
            call_function("shiftleft", one, width) - 1
        )
        return in_bounds & (bit_count(window_bits) <= col("allowed"))

    offsets = sequence(lit(0), least(lit(overlap.lead), position, item_position))
    offset = col("back")
    starts = {
        "first_start": position - offset,
        "last_start": position - offset,
        "item_start": item_position - offset,
    }
    windows = candidates.withColumn(
        "back", explode(F.filter(offsets, is_overlap))
    ).withColumns(starts)
    return windows.withColumn("item_class", lit(None).cast("bigint")).select(
        _WINDOW_COLUMNS
    )


def _match_windows_by_pattern(
    hits: DataFrame, item_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Find matching windows around hot seeds. Each document pattern joins to a few items or to a single class."""
    hot_seeds = item_seeds.filter(col("crowded")).select("seed", "width").distinct()
    doc_patterns = _window_patterns(hits.join(hot_seeds, "seed"), overlap).groupBy(
        "key", "pattern"
    )
    doc_patterns = doc_patterns.agg(
        F.min("start").alias("first_start"), F.max("start").alias("last_start")
    )
    item_columns = {
        name: when(isnull("item_class"), col(name))
        for name in ("item", "item_tokens", "starts")
    }
    item_patterns = (
        _item_patterns(item_seeds, overlap).withColumns(item_columns).distinct()
    )
    return (
        doc_patterns.join(item_patterns, "pattern")
        .withColumn("item_start", explode_outer("starts"))
        .select(_WINDOW_COLUMNS)
    )


def _item_patterns(item_seeds: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return window starts per ``item`` and ``pattern``. A hot pattern's ``item_class`` is a hash of all its items."""
    patterns = _window_patterns(item_seeds.filter(col("crowded")), overlap)
    by_item = patterns.groupBy(
        "pattern", "width", col("key").alias("item"), col("tokens").alias("item_tokens")
    )
    by_item = by_item.agg(collect_set("start").alias("starts"))
    class_hash = when(count("*") > overlap.crowd, bit_xor(xxhash64("item")))
    classes = by_item.groupBy(col("pattern").alias("shared")).agg(
        class_hash.alias("item_class")
    )
    return by_item.join(classes, col("pattern").eqNullSafe(col("shared"))).drop(
        "shared"
    )


def _window_patterns(seeds: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the ``start`` and each ``pattern`` of every window that contains one of the seeds."""
    position = col("position")
    width = col("width")
    offset = col("back")
    windows = (
        seeds.withColumn(
            "back", explode(sequence(lit(0), least(lit(overlap.lead), position)))
        )
        .filter(position - offset + width <= col("tokens"))
        .withColumns(
            {
                "start": position - offset,
                "window": F.slice("around", overlap.lead - offset + 1, width),
            }
        )
        .select("key", "tokens", "width", "start", "window")
        .distinct()
    )
    wildcards_by_width = [
        list(combinations(range(size), overlap.substitutions * size // overlap.window))
        for size in range(overlap.window + 1)
    ]
    # The window hash is the XOR of one term per token, so XORing a term again removes that token.
    window_hash = aggregate(
        "terms", lit(0).cast("bigint"), lambda acc, term: acc.bitwiseXOR(term)
    )
    pattern = aggregate(
        "ignored", "whole", lambda acc, i: acc.bitwiseXOR(col("terms")[i])
    )
    return (
        windows.withColumn(
            "terms", transform("window", lambda token, i: xxhash64(width, i, token))
        )
        .withColumn("whole", window_hash)
        .withColumn(
            "ignored",
            explode(
                large_literal(wildcards_by_width, "array<array<array<int>>>")[width]
            ),
        )
        .select("key", "tokens", "width", "start", pattern.alias("pattern"))
    )


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    text_column: str,
    overlap: OverlapConfig,
    masks: Sequence[str],
    wanted: Broadcast | None = None,
) -> DataFrame:
    """Return each ``seed`` with its ``position``, its text's token count (``tokens``) and context hashes (``around``).

    For documents, keep the seeds that pass the Bloom filter ``wanted``. For benchmark items (no filter), keep
    the seeds from the masks that apply to the item's length.
    """
    texts = df.select(
        row_key(id_column, text_column).alias("key"),
        sanitise_text(text_column).alias("text"),
    )
    schema = f"key {dict(texts.dtypes)['key']}, seed bigint, position int, tokens int, around array<int>"
    return texts.mapInArrow(
        partial(_seed_batches, overlap=overlap, masks=masks, wanted=wanted), schema
    )


def _seed_batches(
    batches: Iterator[pa.RecordBatch],
    overlap: OverlapConfig,
    masks: Sequence[str],
    wanted: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-overlap.lead, overlap.window)
    mask_applies = {
        mask: np.array(
            [mask in overlap.masks_for(n) for n in range(overlap.window + 1)]
        )
        for mask in masks
    }
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        tokens, bounds = token_hashes(chunk["text"].to_pylist())
        for mask in masks:
            seeds = spaced_hashes(tokens, mask)
            starts = (
                np.arange(len(seeds))
                if wanted is None
                else probe_bloom_filter(seeds, wanted.value)
            )
            row_indices = owners(bounds, starts)
            is_valid = starts + len(mask) <= bounds[row_indices + 1]
            if wanted is None:
                is_valid &= mask_applies[mask].take(
                    np.diff(bounds)[row_indices], mode="clip"
                )
            starts = starts[is_valid]
            row_indices = row_indices[is_valid]
            if len(starts):
                context = (
                    tokens.take(starts[:, None] + context_offsets, mode="clip")
                    .astype(np.int32)
                    .ravel()
                )
                yield pa.record_batch(
                    {
                        "key": chunk["key"].take(row_indices),
                        "seed": seeds[starts].view(np.int64),
                        "position": (starts - bounds[row_indices]).astype(np.int32),
                        "tokens": np.diff(bounds)[row_indices].astype(np.int32),
                        "around": pa.ListArray.from_arrays(
                            np.arange(len(starts) + 1) * len(context_offsets), context
                        ),
                    }
                )


def spaced_hashes(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Hash the mask together with the token hashes at its ones, for every position where the mask fits."""
    seeds = np.full(max(0, len(tokens) - len(mask) + 1), int(mask, 2), np.uint64)
    for offset in (offset for offset, digit in enumerate(mask) if digit == "1"):
        seeds *= GOLDEN_64
        seeds += tokens[offset : offset + len(seeds)]
    return seeds
