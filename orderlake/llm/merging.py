"""Vectorised pair merging shared by byte-pair encoding (BPE) tokenizers.

Most words in a slice of texts are duplicates, so words are deduplicated before merging. They are then merged
together as the rows of a matrix, which takes a few NumPy calls per symbol of the longest word.
"""

from collections.abc import Callable, Iterable
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from orderlake.llm.arrays import sizes_to_offsets, flatten_bytes

# Gives slices of up to 2 MB, in which about 75% of words are duplicates.
WORD_SLICES = 16

# Maximum number of bits in a token id.
ID_BITS = 20

# Matrix merging is quadratic in word length, so words longer than this use a heap instead.
MAX_WIDTH = 64

_NO_MERGE_RANK = np.iinfo(np.int32).max
_NO_TOKEN_ID = (1 << ID_BITS) - 1

SymbolEncoder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps the bytes and offsets of a batch of words to the ids and offsets of their initial, unmerged symbols."""


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices between consecutive offsets as an Arrow binary array, without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array, which must not contain nulls."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def decode_ids(token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode each sequence of token ids by concatenating the bytes of its tokens."""
    data, byte_offsets = flatten_bytes(token_bytes.take(ids))
    return cut(data, byte_offsets[offsets])


class PairMerger:
    """Repeatedly merges the lowest-ranked adjacent pair, leftmost first, until no rule applies."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        """Index the merge rules, given as ``(left id, right id, rank, merged id)``. Ranks need not be unique."""
        left_ids, right_ids, ranks, merged_ids = (
            np.array(list(rules), np.int32).reshape(-1, 4).T
        )
        if (
            max(ids.max(initial=0) for ids in (left_ids, right_ids, merged_ids))
            >= _NO_TOKEN_ID
        ):
            raise ValueError(f"token ids must lie below {_NO_TOKEN_ID}")
        self._pairs = pd.Index(_pack_pair(left_ids, right_ids))
        # Looking up a pair with no rule returns index -1, which selects this sentinel rank.
        self._ranks = np.append(ranks, np.int32(_NO_MERGE_RANK))
        self._merged = merged_ids.copy()

    def encode(
        self, words: pa.Array, encode_symbols: SymbolEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the words and the per-word offsets."""
        dict_encoded = words.dictionary_encode()
        ids, offsets = self.merge(
            *encode_symbols(*flatten_bytes(dict_encoded.dictionary))
        )
        return flatten_lists(
            pa.ListArray.from_arrays(offsets, ids).take(dict_encoded.indices)
        )

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to each word and return the merged symbols and per-word offsets."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        result = np.full(len(symbols), _NO_TOKEN_ID, np.int32)
        is_long = sizes > MAX_WIDTH
        for start, size in zip(starts[is_long], sizes[is_long], strict=True):
            merged_ids = self._merge_long(symbols[start : start + size].tolist())
            result[start : start + len(merged_ids)] = merged_ids
        self._merge_short(symbols, starts[~is_long], sizes[~is_long], result)
        token_positions = np.flatnonzero(result != _NO_TOKEN_ID)
        return result[token_positions], token_positions.searchsorted(offsets)

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Merge short words as the rows of a matrix, writing their token ids to ``result``.

        Each iteration merges one pair per row, so the matrix narrows and shorter words can be appended.
        An extra sentinel column pads both ends of each row, since index -1 wraps around to it.
        """
        symbols = np.append(symbols, np.int32(_NO_TOKEN_ID))
        initial_ranks = self._ranks[self._rule(symbols, np.roll(symbols, -1))]
        max_size = sizes.max(initial=0)
        rows = ranks = np.zeros((0, max_size + 1), np.int32)
        row_starts = starts[:0]
        for width in range(max_size, 0, -1):
            new_starts = starts[sizes == width]
            positions = new_starts[:, None] + np.arange(width + 1)
            rows = np.concatenate([rows, symbols[positions]])
            ranks = np.concatenate([ranks, initial_ranks[positions]])
            rows[:, -1], ranks[:, -2:], row_starts = (
                _NO_TOKEN_ID,
                _NO_MERGE_RANK,
                np.concatenate([row_starts, new_starts]),
            )

            merge_idx = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(merge_idx)), merge_idx] == _NO_MERGE_RANK
            result[row_starts[is_done, None] + np.arange(width)] = rows[is_done, :width]
            keep_mask = np.ones(rows.shape, bool)
            keep_mask[is_done], keep_mask[np.arange(len(merge_idx)), merge_idx + 1] = (
                False,
                False,
            )
            active_idx = np.flatnonzero(~is_done)
            merge_idx = merge_idx[active_idx]
            row_starts = row_starts[active_idx]
            row_idx = np.arange(len(active_idx))
            merged_ids = self._merged[
                self._rule(rows[active_idx, merge_idx], rows[active_idx, merge_idx + 1])
            ]

            rows = rows[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            rows[row_idx, merge_idx] = merged_ids
            ranks[row_idx, merge_idx - 1] = self._ranks[
                self._rule(rows[row_idx, merge_idx - 1], merged_ids)
            ]
            ranks[row_idx, merge_idx] = self._ranks[
                self._rule(merged_ids, rows[row_idx, merge_idx + 1])
            ]

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge one word of any length in O(n log n), skipping stale heap entries whose symbols have changed."""
        rules = self._rules
        symbols = [*word, _NO_TOKEN_ID]
        heap = []
        prev_idx = list(range(-1, len(word)))
        next_idx = list(range(1, len(word) + 2))

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << ID_BITS | symbols[right]
            if pair in rules:
                heappush(heap, (rules[pair][0], left, right, pair))

        for left in range(len(word) - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair = heappop(heap)
            if pair == symbols[left] << ID_BITS | symbols[right]:
                symbols[left], symbols[right] = rules[pair][1], _NO_TOKEN_ID
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return [symbol for symbol in symbols if symbol != _NO_TOKEN_ID]

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pack_pair(left, right))

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        ranks_and_ids = zip(
            self._ranks[:-1].tolist(), self._merged.tolist(), strict=True
        )
        return dict(zip(self._pairs.tolist(), ranks_and_ids, strict=True))


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << ID_BITS | right
