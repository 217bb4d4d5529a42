"""Byte-level BPE encoding and decoding with a pretrained vocabulary."""

import json
import os
import re
from array import array
from collections.abc import Callable, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, sha2, size
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from orderlake.llm.arrays import sizes_to_offsets
from orderlake.llm.rows import add_computed_columns, broadcast_model, sanitise_text

# Byte-level pre-tokenization pattern that splits text into words. Merges never cross word boundaries.
WORD_PATTERN = r" ?[\p{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# Per-worker word cache limits: about 80 MB for typical words.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 32

_TOMBSTONE = -1


def _compile_word_pattern(code_point_limit: int) -> re.Pattern:
    """Compile ``WORD_PATTERN`` for characters below ``code_point_limit``, expanding its classes to explicit ranges.

    Letter classification varies by Unicode version, so the ranges come from the library that defines the file format.
    """
    characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, code_point_limit)))
    )
    pattern = WORD_PATTERN
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        matches = Split(
            Regex(f"{char_class}+"), "removed", invert=True
        ).pre_tokenize_str(characters)
        pattern = pattern.replace(
            char_class, "".join(f"{run[0]}-{run[-1]}" for run, _ in matches)
        )
    return re.compile(pattern)


def _bytes_by_character() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


class MergeRules:
    """Ranked BPE merge rules that map token pairs to merged tokens."""

    def __init__(self, ids: Mapping[str, int], merges: Sequence[Sequence[str]]):
        char_to_byte = _bytes_by_character()
        self._byte_ids = [
            ids[character] for character in sorted(char_to_byte, key=char_to_byte.get)
        ]
        # Merge ranks indexed by left symbol, then right symbol. The last dict is for ``_TOMBSTONE`` and stays empty.
        self._ranks = [{} for _ in range(max(ids.values()) + 2)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[ids[left]][ids[right]] = rank
        self._merged_ids = [ids[left + right] for left, right in merges]

    def merge(self, word: bytes) -> list[int]:
        """Apply the merges to one word and return its token ids, in O(n log n) for n bytes.

        The symbols form a doubly linked list, and a min-heap yields the lowest-ranked adjacent pair,
        leftmost first. The heap uses lazy deletion: entries invalidated by a merge are left in place
        and skipped when popped.
        """
        ranks = self._ranks
        # One sentinel covers both ends, since index -1 wraps to the last element.
        symbols = [*map(self._byte_ids.__getitem__, word), _TOMBSTONE]
        prev_indices = list(range(-1, len(word)))
        next_indices = list(range(1, len(word) + 2))
        pair_ranks = map(dict.get, map(ranks.__getitem__, symbols), symbols[1:])
        heap = [
            (rank, left) for left, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_indices[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged_id = symbols[left] = self._merged_ids[rank]
            symbols[right] = _TOMBSTONE
            prev_index = prev_indices[left]
            next_index = next_indices[right]
            next_indices[left], prev_indices[next_index] = next_index, left
            if (rank := ranks[symbols[prev_index]].get(merged_id)) is not None:
                heappush(heap, (rank, prev_index))
            if (rank := ranks[merged_id].get(symbols[next_index])) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class _WordCache(dict):
    """A bounded cache of packed token ids by word, cleared when full."""

    def __init__(self, merge_fn: Callable[[bytes], list[int]]):
        self._merge = merge_fn

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self._merge(word.encode())).tobytes()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class Vocabulary:
    """A byte-level BPE vocabulary: tokens, merge rules, and special tokens that are matched literally."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        special_ids: Mapping[str, int],
    ):
        char_to_byte = _bytes_by_character()
        self._specials = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in special_ids.items()
        }
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_bytes = {
            ids[token]: bytes(map(char_to_byte.get, token))
            for token in ids.keys() - special_ids.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        # The last entry is empty and is the fallback for unknown ids.
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        # The pattern is several times faster without the non-BMP ranges (above U+FFFF), which few texts need.
        self._common_word = _compile_word_pattern(0x10000)
        self._any_word = _compile_word_pattern(0x40000)
        self._words = _WordCache(MergeRules(ids, merges).merge)

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer JSON file. Raise ``ValueError`` if it requires anything beyond plain byte-level BPE."""
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token.get(option)
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed = [self._packed_ids(text) for text in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(buffer) // ids.itemsize for buffer in packed]), ids
        )

    def _packed_ids(self, text: str) -> bytes:
        pattern = (
            self._common_word
            if len(text.encode("utf-16-le")) == 2 * len(text)
            else self._any_word
        )
        return b"".join(
            self._specials.get(part)
            or b"".join(map(self._words.__getitem__, pattern.findall(part)))
            for part in self._special.split(text)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_offsets(id_lists.value_lengths().to_numpy()), token_bytes
            ),
            b"",
        )
        return [data.decode(errors="replace") for data in joined.to_pylist()]


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite ``token_ids`` with the encoded text, without extra tokens or truncation.

    Null or empty texts produce no tokens. Rows are encoded independently with no shuffle, so duplicate
    rows are preserved and empty input produces empty output.
    """
    vocab_bc = broadcast_model(docs_df.sparkSession, vocabulary)
    output_schema = {"token_ids": "array<int>"}
    return add_computed_columns(
        docs_df,
        sanitise_text(text_column),
        output_schema,
        lambda texts: [vocab_bc.value.encode(texts.to_pylist())],
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or overwrite ``decoded`` with the concatenated vocabulary strings for each row's token ids.

    A null array decodes to an empty string. Null and unknown ids are skipped. Invalid UTF-8, such as
    from an array truncated mid-character, is replaced with U+FFFD.
    """
    vocab_bc = broadcast_model(df.sparkSession, vocabulary)
    ids = coalesce(col(ids_column).cast("array<int>"), F.array())
    return add_computed_columns(
        df,
        ids,
        {"decoded": "string"},
        lambda id_lists: [vocab_bc.value.decode(id_lists)],
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    vocab_bc = broadcast_model(docs_df.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
        ids = vocab_bc.value.encode(texts.to_pylist())
        return ids, vocab_bc.value.decode(ids)

    return add_computed_columns(
        docs_df,
        sanitise_text(text_column),
        {"token_ids": "array<int>", "decoded": "string"},
        encode_and_decode,
    )


def load_default_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the 50,000-merge byte-level vocabulary from ``tokenizer_folder``, defaulting to ``TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def byte_pair_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Compute each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    return round_trip(docs_df, load_default_vocabulary(tokenizer_folder)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
