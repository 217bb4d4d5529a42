"""Tokenisation of texts as arrays of lowercase code points, with non-word characters mapped to 0."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from orderlake.llm.arrays import GOLDEN_64, sizes_to_offsets, mix64

# The first four Unicode planes cover the letters, marks and digits needed for tokenisation.
_CHARACTERS = "".join(map(chr, range(0x40000)))


def _build_char_mask(character_class: str) -> np.ndarray:
    mask = np.zeros(len(_CHARACTERS), bool)
    for match in regex.finditer(f"{character_class}+", _CHARACTERS):
        mask[match.start() : match.end()] = True
    return mask


def _build_char_table(character_class: str) -> np.ndarray:
    table = np.arange(len(_CHARACTERS), dtype=np.uint32)
    uppercase = np.flatnonzero(_build_char_mask(r"[\p{Lu}\p{Lt}]"))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table * _build_char_mask(character_class)


LETTERS = _build_char_table(r"[\p{L}\p{M}]")
LETTERS_AND_DIGITS = _build_char_table(r"[\p{L}\p{M}\p{N}]")
_CASE_PRESERVING_LETTERS = np.where(
    _build_char_mask(r"\p{L}"), np.arange(len(_CHARACTERS)), ord(" ")
).astype(np.uint32)
_IS_HAN_OR_KANA = _build_char_mask(r"[\p{Han}\p{Hiragana}\p{Katakana}]")


def fold(
    texts: Sequence[str], char_table: np.ndarray, padding: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Map the texts through ``char_table`` and return their concatenated code points and per-text offsets.

    Each text is preceded by one separator and followed by ``padding`` separators.
    """
    suffix = " " * padding
    joined = "".join(f" {text}{suffix}" for text in texts)
    code_points = char_table.take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
    )
    return code_points, sizes_to_offsets([len(text) + 1 + padding for text in texts])


def extract_cased_words(texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return every word (a run of letters, case preserved) and the index of the text that contains it."""
    code_points, offsets = fold(texts, _CASE_PRESERVING_LETTERS)
    decoded = str(code_points.data, "utf-32-le")
    word_lists = pc.ascii_split_whitespace(
        pa.array(
            [decoded[start:stop] for start, stop in pairwise(offsets)], pa.string()
        )
    )
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    return (
        words.filter(is_non_empty).dictionary_encode(),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def token_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every token, and the offsets of each text's tokens.

    A token is a case-insensitive run of letters and digits, or a single Chinese or Japanese character.
    """
    code_points, offsets = fold(texts, LETTERS_AND_DIGITS)
    is_word_char = code_points != 0
    is_han_or_kana = _IS_HAN_OR_KANA.take(code_points)
    starts = (
        np.flatnonzero(
            is_word_char[1:]
            & (~is_word_char[:-1] | is_han_or_kana[1:] | is_han_or_kana[:-1])
        )
        + 1
    )
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros_like(offsets)
    # Each token's segment includes its trailing zero separators, which do not affect the sum.
    positions = np.arange(starts[0], len(code_points)) - np.repeat(
        starts, np.diff(starts, append=len(code_points))
    )
    char_hashes = mix64(
        code_points[starts[0] :] * (positions.view(np.uint64) * GOLDEN_64 + 1)
    )
    return np.add.reduceat(char_hashes, starts - starts[0]), starts.searchsorted(
        offsets
    )
