"""SentencePiece text normalisation that tracks the source offset of each output byte.

Text is consumed in *units*: the longest prefix match in the model's compiled character map, or a single
character if there is none. The *origin* of each output byte is the source offset of its unit's first byte. The texts
in a slice are concatenated, so origins are non-decreasing and are enough to identify the text a byte belongs to.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import sizes_to_offsets, run_start_mask, owners, concat_ranges

SPACE = 0x20

# The vocabulary's symbol for a space. This module uses plain spaces throughout to keep texts short.
SPACE_MARK = "▁"


class NormalisedTexts(NamedTuple):
    """Concatenated texts with their offsets, each byte's origin, and each text's end offset in the source."""

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    stops: np.ndarray


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


class CharacterMap:
    """A compiled character map: the trie size, a double-array trie over bytes, and null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        # If there is no map, fall back to a single block of non-terminal nodes.
        nodes = (
            np.frombuffer(compiled[4 : 4 + trie_size], "<u4")
            if trie_size
            else np.zeros(256, np.uint32)
        )
        self._label = nodes & 0x800000FF
        self._children = np.arange(len(nodes)) ^ (nodes >> 10) << ((nodes & 0x200) >> 6)
        self._ends_key = nodes & 0x100 != 0
        self._value = nodes & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled[4 + trie_size :] + b"\0", np.uint8)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)
        self._opens_key = (
            self._label[self._children[0] ^ np.arange(256)] == np.arange(256)
        ) & (trie_size > 0)

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mapped bytes, their origins, and a mask of the source bytes whose unit maps to a single space."""
        origins = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * ~is_continuation_byte(data)
        )
        is_space = data == SPACE
        starts, lengths, values = self._longest_matches(data, offsets)
        if not len(starts):
            return data, origins, is_space
        sizes = (
            self._replacement_ends[self._replacement_ends.searchsorted(values)] - values
        )
        matched_positions = concat_ranges(starts, lengths)
        repeats = np.ones(len(data), np.int32)
        repeats[matched_positions], repeats[starts] = 0, sizes
        is_space[matched_positions] = np.repeat(
            (sizes == 1) & (self._replacements[values] == SPACE), lengths
        )
        mapped = np.repeat(data, repeats)
        mapped[concat_ranges(sizes_to_offsets(repeats)[starts], sizes)] = (
            self._replacements[concat_ranges(values, sizes)]
        )
        return mapped, np.repeat(origins, repeats), is_space

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start, length and replacement offset, traversing the trie from all positions at once."""
        starts = np.flatnonzero(self._opens_key.take(data))
        max_lengths = offsets[owners(offsets, starts) + 1] - starts
        lengths = np.zeros_like(starts)
        values = np.zeros_like(starts)
        active_idx = np.arange(len(starts))
        blocks = np.full(len(starts), self._children[0])
        depth = 0
        while len(active_idx):
            labels = data[starts[active_idx] + depth]
            depth = depth + 1
            nodes = blocks ^ labels
            is_match = self._label[nodes] == labels
            active_idx = active_idx[is_match]
            blocks = self._children[nodes[is_match]]
            is_terminal = self._ends_key[nodes[is_match]]
            lengths[active_idx[is_terminal]], values[active_idx[is_terminal]] = (
                depth,
                self._value[blocks[is_terminal]],
            )
            in_bounds = max_lengths[active_idx] > depth
            active_idx = active_idx[in_bounds]
            blocks = blocks[in_bounds]
        matches = np.flatnonzero(lengths)
        matches = matches[
            _select_leftmost_matches(
                starts[matches], starts[matches] + lengths[matches]
            )
        ]
        return starts[matches], lengths[matches], values[matches]


def _select_leftmost_matches(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of the leftmost non-overlapping matches. Only the few that overlap a later match need checking."""
    is_selected = np.ones(len(starts), bool)
    overlapping = np.flatnonzero(stops[:-1] > starts[1:])
    for match_idx, next_idx in zip(
        overlapping.tolist(),
        starts.searchsorted(stops[overlapping]).tolist(),
        strict=True,
    ):
        if is_selected[match_idx]:
            is_selected[match_idx + 1 : next_idx] = False
    return is_selected


@dataclass(frozen=True)
class Normaliser:
    """Applies the character map and, if ``adds_space`` is set, prepends a space to each text.

    If ``squeezes`` is set, leading and trailing spaces are stripped and repeated spaces are collapsed into one.
    """

    characters: CharacterMap
    adds_space: bool
    squeezes: bool

    def normalise(self, source: np.ndarray, offsets: np.ndarray) -> NormalisedTexts:
        offsets = offsets.astype(np.int32)
        data, origins, is_space = self.characters.apply(source, offsets)
        starts, stops = offsets[:-1], offsets[1:].copy()
        if self.squeezes:
            data, origins = _delete_positions(
                data, origins, _find_extra_spaces(data, origins, offsets)
            )
            non_space_positions = np.append(np.flatnonzero(~is_space), len(source))
            starts = non_space_positions[non_space_positions.searchsorted(starts)]
        if self.adds_space:
            starts = starts[starts < stops]
            insert_positions = origins.searchsorted(starts)
            data = np.insert(data, insert_positions, SPACE)
            origins = np.insert(origins, insert_positions, starts)
        data, origins = _replace_space_marks(data, origins)
        if self.squeezes:
            ends = origins.searchsorted(offsets)
            non_space_ends = np.append(0, np.flatnonzero(data != SPACE) + 1)
            trimmed_ends = np.maximum(
                non_space_ends[non_space_ends.searchsorted(ends[1:], "right") - 1],
                ends[:-1],
            )
            stops[trimmed_ends < ends[1:]] = origins[
                trimmed_ends[trimmed_ends < ends[1:]]
            ]
            data, origins = _delete_positions(
                data, origins, concat_ranges(trimmed_ends, ends[1:] - trimmed_ends)
            )
        return NormalisedTexts(data, origins.searchsorted(offsets), origins, stops)


def _find_extra_spaces(
    data: np.ndarray, origins: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the positions of leading spaces and of spaces that continue a run started in an earlier unit."""
    spaces = np.flatnonzero(data == SPACE)
    text_starts = origins.searchsorted(offsets)
    text_start = text_starts[owners(text_starts, spaces)]
    run_start = np.maximum.accumulate(
        spaces * run_start_mask(spaces - np.arange(len(spaces)), text_start)
    )
    return spaces[(origins[run_start] < origins[spaces]) | (run_start == text_start)]


def _replace_space_marks(
    data: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each literal ``SPACE_MARK`` with a space, since the vocabulary does not distinguish them."""
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    mark_starts = np.flatnonzero(data == first_byte)
    mark_starts = mark_starts[
        (data[mark_starts + 1] == second_byte) & (data[mark_starts + 2] == third_byte)
    ]
    if not len(mark_starts):
        return data, origins
    data = data.copy()
    data[mark_starts] = SPACE
    return _delete_positions(
        data, origins, np.concatenate([mark_starts + 1, mark_starts + 2])
    )


def _delete_positions(
    data: np.ndarray, origins: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(data, positions), np.delete(origins, positions)
