"""Align two tokenizations of the same text, to transfer labels or logits between tokenizers.

Tokenizer A is byte-level BPE and B is SentencePiece. The text is split into *groups* at every byte offset
where both have a token boundary, and each A token in a group is *linked* to each B token in that group.

Both tokenizers first encode the full text. An *anchor* is a byte offset where both start a token with a space.
Anchors split the ids into *windows*, usually one word each, and a window's groups depend only on its ids.
Windows are therefore deduplicated within a batch and aligned once, and duplicates reuse the result.
"""

import os
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftright,
    when,
)

from orderlake.llm.arrays import sizes_to_offsets, flatten_bytes, concat_ranges
from orderlake.llm.bpe import Vocabulary
from orderlake.llm.merging import ID_BITS, WORD_SLICES, PairMerger, cut, decode_ids
from orderlake.llm.pieces import PieceModel, load_default_model
from orderlake.llm.rows import (
    add_computed_columns,
    broadcast_model,
    temp_column_name,
    sanitise_text,
)
from orderlake.sinks.scratch import Scratch

# About 60 MB as a hash table.
MAX_BROADCAST_PAIRS = 1_000_000

_ID_MASK = (1 << ID_BITS) - 1

# Delimiters after an id in serialized groups: "," before an id of the same side, "|" before B, ";" between groups.
_SEPARATORS = ",|;"

_ALIGNMENT_SCHEMA = {
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "bigint"),
    "groups": "string",
    "pairs": "array<bigint>",
    "pair_links": "array<bigint>",
}


class Tokens(NamedTuple):
    """Token id sequences, stored as a flat array with offsets."""

    ids: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Tokens":
        sizes = np.diff(self.bounds)[indices]
        return Tokens(
            self.ids[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def emptied(self, mask: np.ndarray) -> "Tokens":
        sizes = np.diff(self.bounds)
        return (
            Tokens(self.ids[np.repeat(~mask, sizes)], sizes_to_offsets(sizes * ~mask))
            if mask.any()
            else self
        )

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class AlignedWindows(NamedTuple):
    """Per-window results: group count, serialized groups, and offsets into the id pairs and their link counts."""

    n_groups: np.ndarray
    written: pa.Array
    pair_bounds: np.ndarray
    pairs: np.ndarray
    pair_links: np.ndarray


class PlainVocabulary(Vocabulary):
    """A byte-level vocabulary that treats special token strings as ordinary text."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        special_ids: Mapping[str, int],
    ):
        super().__init__(ids, merges, {})
        self.spellings = self._spellings.cast(pa.large_binary())
        bytes_to_id = {
            token_bytes: token_id
            for token_id, token_bytes in enumerate(self.spellings.to_pylist())
        }
        self._byte_ids = np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merger = PairMerger(
            (ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)
        )

    def tokens(self, texts: Sequence[str]) -> Tokens:
        """Tokenize like ``encode``, but merge all words at once, which is faster for large batches."""
        non_bmp_flags = (
            len(text.encode("utf-16-le")) > 2 * len(text) for text in texts
        )
        patterns = (
            self._any_word if has_non_bmp else self._common_word
            for has_non_bmp in non_bmp_flags
        )
        words = [
            pa.array(pattern.findall(text), pa.string())
            for pattern, text in zip(patterns, texts, strict=True)
        ]
        ids, offsets = self._merger.encode(
            pa.concat_arrays(words), lambda data, ends: (self._byte_ids[data], ends)
        )
        return Tokens(ids, offsets[sizes_to_offsets(list(map(len, words)))])


class Aligner:
    """Aligns the output of two tokenizers. ``b`` must add a prefix space; one is prepended to the input of ``a``."""

    def __init__(self, a: PlainVocabulary, b: PieceModel):
        if not b.normaliser.adds_space:
            raise ValueError(
                "the SentencePiece model must add a space before each text"
            )
        self._a, self._b = a, b
        token_bytes = (a.spellings, b.spellings)
        self._sizes = [pc.binary_length(side).to_numpy() for side in token_bytes]
        self._space_marked = [
            pc.starts_with(side, " ").to_numpy(zero_copy_only=False)
            for side in token_bytes
        ]
        ids = range(max(map(len, token_bytes)))
        self._labels = pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS],
            pa.large_binary(),
        )

    def align(self, texts: pa.Array) -> list:
        """Compute the ``align_tokens`` output columns for one batch of texts."""
        a, b = self._tokenise(texts)
        a_windows, b_windows = self._split(a.ids, b.ids, only_before_spaces=True)
        # -1 is never a valid id, so its bytes are a safe delimiter between the A and B ids.
        window_keys = pc.binary_join_element_wise(
            cut(*a_windows), cut(*b_windows), pa.scalar(b"\xff" * 4, pa.large_binary())
        )
        encoded_keys = window_keys.dictionary_encode()
        window_ids = encoded_keys.indices.to_numpy()
        unique_indices = np.zeros(len(encoded_keys.dictionary), np.int64)
        unique_indices[window_ids] = np.arange(len(window_ids))
        alignments = self._align_windows(
            a_windows.take(unique_indices), b_windows.take(unique_indices)
        )

        windows_by_text = Tokens(window_ids, a_windows.bounds.searchsorted(a.bounds))
        pair_offsets, pairs, pair_links = _count_pairs_by_text(
            windows_by_text, alignments
        )
        return [
            np.diff(a.bounds),
            np.diff(b.bounds),
            np.diff(
                sizes_to_offsets(alignments.n_groups[window_ids])[
                    windows_by_text.bounds
                ]
            ),
            np.diff(sizes_to_offsets(pair_links)[pair_offsets]),
            pc.binary_slice(decode_ids(alignments.written, *windows_by_text), 0, -1)
            .cast(pa.binary())
            .view(pa.string()),
            pa.ListArray.from_arrays(pair_offsets, pairs),
            pa.ListArray.from_arrays(pair_offsets, pair_links),
        ]

    def _tokenise(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Run both tokenizers. A text gets no tokens if either fails to round-trip it, including the prefix space."""
        prefixed_texts = [text and f" {text}" for text in texts.to_pylist()]
        a = self._a.tokens(prefixed_texts)
        b = Tokens(
            *self._b.segment(self._b.normaliser.normalise(*flatten_bytes(texts)))
        )
        expected = pa.array(prefixed_texts, pa.large_binary())
        a_mismatch = pc.not_equal(decode_ids(self._a.spellings, *a), expected)
        b_mismatch = pc.not_equal(decode_ids(self._b.spellings, *b), expected)
        is_lossy = pc.or_(a_mismatch, b_mismatch).to_numpy(zero_copy_only=False)
        return a.emptied(is_lossy), b.emptied(is_lossy)

    def _split(
        self, a: np.ndarray, b: np.ndarray, only_before_spaces: bool
    ) -> tuple[Tokens, Tokens]:
        """Split two tokenizations of the same bytes at their shared token boundaries."""
        indices, offsets = [], []
        for ids, sizes, starts_with_space in zip(
            (a, b), self._sizes, self._space_marked, strict=True
        ):
            can_split = (
                starts_with_space[ids]
                if only_before_spaces
                else np.ones(len(ids), bool)
            )
            indices.append(np.flatnonzero(np.append(can_split, True)))
            offsets.append(sizes_to_offsets(sizes[ids])[indices[-1]])
        boundary_counts = np.zeros(offsets[0][-1] + 1, np.int8)
        for starts in offsets:
            boundary_counts[starts] += 1
        return Tokens(a, indices[0][boundary_counts[offsets[0]] == 2]), Tokens(
            b, indices[1][boundary_counts[offsets[1]] == 2]
        )

    def _align_windows(self, a_windows: Tokens, b_windows: Tokens) -> AlignedWindows:
        a, b = self._split(a_windows.ids, b_windows.ids, only_before_spaces=False)
        window_offsets = a.bounds.searchsorted(a_windows.bounds)
        a_groups, b_groups = a.owners(), b.owners()

        labels = np.empty(len(a.ids) + len(b.ids), np.int32)
        labels[np.arange(len(a.ids)) + b.bounds[a_groups]] = a.ids * len(_SEPARATORS)
        labels[np.arange(len(b.ids)) + a.bounds[b_groups + 1]] = b.ids * len(
            _SEPARATORS
        )
        labels[a.bounds[1:] + b.bounds[:-1] - 1] += _SEPARATORS.index("|")
        labels[a.bounds[1:] + b.bounds[1:] - 1] += _SEPARATORS.index(";")
        serialized = decode_ids(
            self._labels, labels, (a.bounds + b.bounds)[window_offsets]
        )

        # A long run can form one group with thousands of identical tokens, so aggregate ids before pairing them.
        a_keys, a_counts = _sum_by_key(a_groups << ID_BITS | a.ids, 1)
        b_keys, b_counts = _sum_by_key(b_groups << ID_BITS | b.ids, 1)
        b_offsets = sizes_to_offsets(np.bincount(b_keys >> ID_BITS))
        group_ids = a_keys >> ID_BITS
        fanout = np.diff(b_offsets)[group_ids]
        left = np.repeat(np.arange(len(a_keys)), fanout)
        right = concat_ranges(b_offsets[group_ids], fanout)
        pairs = (a_keys[left] & _ID_MASK) << ID_BITS | b_keys[right] & _ID_MASK
        pair_offsets = sizes_to_offsets(fanout)[group_ids.searchsorted(window_offsets)]
        return AlignedWindows(
            np.diff(window_offsets),
            serialized,
            pair_offsets,
            pairs,
            a_counts[left] * b_counts[right],
        )


def _count_pairs_by_text(
    windows: Tokens, alignments: AlignedWindows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count links per distinct id pair in each text. Return the per-text offsets, pairs and link counts."""
    keys, counts = np.unique(windows.owners() << 32 | windows.ids, return_counts=True)
    window_ids = keys & 0xFFFFFFFF
    sizes = np.diff(alignments.pair_bounds)[window_ids]
    indices = concat_ranges(alignments.pair_bounds[window_ids], sizes)
    text_ids = np.repeat(keys >> 32, sizes)
    keys, link_counts = _sum_by_key(
        text_ids << 2 * ID_BITS | alignments.pairs[indices],
        alignments.pair_links[indices] * np.repeat(counts, sizes),
    )
    text_ids, pairs = np.divmod(keys, 1 << 2 * ID_BITS)
    return text_ids.searchsorted(np.arange(len(windows.bounds))), pairs, link_counts


def _sum_by_key(
    keys: np.ndarray, weights: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first occurrence, and the sum of weights for each key."""
    codes, unique_keys = pd.factorize(keys)
    sums = np.zeros(len(unique_keys), np.int64)
    np.add.at(sums, codes, weights)
    return unique_keys, sums


def align_tokens(
    docs_df: DataFrame, aligner: Aligner, text_column: str = "text"
) -> DataFrame:
    """Add token alignment columns for each text, overwriting existing columns with the same names.

    * ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the token, group and link counts.
    * ``groups`` lists the ids in each group, formatted as ``a1,a2|b1;a3|b2,b3``.
    * ``pairs`` holds the distinct linked id pairs, packed as ``a << ID_BITS | b``, and ``pair_links`` their link counts.

    Null or empty texts, and texts that either tokenizer fails to round-trip, get zero counts and empty values.
    Texts of any length are aligned in full, using memory proportional to their length. There is no shuffle,
    so duplicate rows are preserved and empty input produces empty output.
    """
    aligner_bc = broadcast_model(docs_df.sparkSession, aligner)
    return add_computed_columns(
        docs_df,
        sanitise_text(text_column),
        _ALIGNMENT_SCHEMA,
        lambda texts: aligner_bc.value.align(texts),
        WORD_SLICES,
    )


def pair_counts(aligned_df: DataFrame) -> DataFrame:
    """Build the corpus translation table, with one row per linked ``pair`` of ``a_id`` and ``b_id``.

    ``documents`` counts the rows containing the pair, including duplicate rows. ``best`` flags the pairs with
    the highest count for their ``a_id``, including ties. B's vocabulary size bounds the number of pairs per id.
    """
    counts_df = (
        aligned_df.select(explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("documents"))
    )
    return counts_df.withColumns(
        {
            "a_id": shiftright("pair", ID_BITS).cast("int"),
            "b_id": col("pair").bitwiseAND(_ID_MASK).cast("int"),
        }
    ).withColumn(
        "best", col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    )


def score_links(
    aligned_df: DataFrame,
    scratch: Scratch,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with scores based on the corpus frequency of each text's links.

    ``n_best`` counts the links whose pair is ``best`` in ``pair_counts``, and ``count_sum`` sums ``documents``
    over all links. Both are 0 for texts with no links, and overwrite existing columns with the same names.
    All rows are preserved, regardless of their id.

    The ``max_broadcast_pairs`` most frequent pairs use a broadcast join. Only links for the remaining pairs
    are shuffled, which avoids skew from hot keys.
    """
    row_id_col = temp_column_name()
    indexed_df = scratch.keep(
        aligned_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    counts_df = scratch.keep(
        pair_counts(indexed_df).select("pair", "documents", "best")
    )
    links_df = indexed_df.select(
        row_id_col, "pair_links", posexplode("pairs").alias("place", "pair")
    ).select(row_id_col, "pair", col("pair_links")[col("place")].alias("links"))
    if counts_df.count() <= max_broadcast_pairs:
        joined_df = links_df.join(broadcast(counts_df), "pair")
    else:
        top_pairs_df = broadcast(
            scratch.keep(
                counts_df.orderBy(desc("documents"), "pair").limit(max_broadcast_pairs)
            )
        )
        rare_links_df = links_df.join(top_pairs_df, "pair", "left_anti").join(
            counts_df.hint("merge"), "pair"
        )
        joined_df = links_df.join(top_pairs_df, "pair").unionByName(rare_links_df)
    metrics = {
        "n_best": when(col("best"), col("links")),
        "count_sum": col("links") * col("documents"),
    }
    scores_df = joined_df.groupBy(row_id_col).agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    result_df = indexed_df.drop("pairs", "pair_links", *metrics).join(
        scores_df, row_id_col, "left"
    )
    return result_df.withColumns(
        {name: coalesce(name, lit(0)) for name in metrics}
    ).drop(row_id_col)


def load_default_aligner(tokenizer_folder: str | None = None) -> Aligner:
    """Load an aligner for the 50,000-merge BPE and 32,000-piece SentencePiece models, by default from ``TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return Aligner(
        PlainVocabulary.from_file(Path(folder, "byte_bpe_50k.json")),
        load_default_model(folder),
    )


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score the links by corpus frequency."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned_df = align_tokens(docs_df, load_default_aligner(tokenizer_folder))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    hashed_df = aligned_df.select(
        "doc_id", *count_cols, "pairs", "pair_links", digest.alias("groups_sha256")
    )
    return score_links(hashed_df, Scratch(spark)).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )
