"""SentencePiece encoding and decoding, with token offsets into the original text.

Normalisation records the source offset of every byte (see ``normalising``). The pieces cover the normalised text
contiguously, so the offsets at their boundaries give their source spans, whatever was replaced, added or dropped.
This allows labels on the raw text, such as PII or quoted passages, to be aligned with tokens.
"""

import os
import re
import struct
from collections import defaultdict
from collections.abc import Sequence
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    element_at,
    posexplode,
    sha2,
    substring,
)

from orderlake.llm.arrays import sizes_to_offsets, flatten_bytes
from orderlake.llm.merging import (
    WORD_SLICES,
    PairMerger,
    cut,
    flatten_lists,
    decode_ids,
)
from orderlake.llm.normalising import (
    SPACE,
    SPACE_MARK,
    CharacterMap,
    NormalisedTexts,
    Normaliser,
    is_continuation_byte,
)
from orderlake.llm.rows import (
    add_computed_columns,
    broadcast_model,
    temp_column_name,
    sanitise_text,
)

_ENCODED_SCHEMA = {"token_ids": "array<int>", "token_offsets": "array<int>"}
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceKind(IntEnum):
    """Piece types, numbered as in the SentencePiece model format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


class PieceModel:
    """A BPE model with byte fallback: two adjacent pieces merge if they form another piece, highest score first."""

    def __init__(
        self, pieces: Sequence[Piece], normaliser: Normaliser, unknown_text: str
    ):
        piece_ids = {
            piece.text: token_id
            for token_id, piece in enumerate(pieces)
            if piece.kind == PieceKind.NORMAL
        }
        byte_ids = {
            piece.text: token_id
            for token_id, piece in enumerate(pieces)
            if piece.kind == PieceKind.BYTE
        }
        if len(byte_ids) != 256 or any(
            piece.kind in (PieceKind.USER_DEFINED, PieceKind.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "the model must have byte fallback, and no user-defined or unused pieces"
            )
        if any(
            " " in text.lstrip(" ") for text in piece_ids
        ) or not piece_ids.keys() >= {" ", *"".join(piece_ids)}:
            raise ValueError(
                "no piece may span two words, and each character of a piece must be a piece"
            )

        self.normaliser = normaliser
        self.spellings = pa.array(
            [_piece_to_bytes(piece, unknown_text) for piece in pieces],
            pa.large_binary(),
        )
        self._sizes = np.diff(flatten_bytes(self.spellings)[1])
        self._kinds = np.array([piece.kind for piece in pieces], np.int8)
        self._byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        char_ids = {
            ord(text): token_id
            for text, token_id in piece_ids.items()
            if len(text) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())
        ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)[1]
        self._merger = PairMerger(
            (
                piece_ids[text[:split]],
                piece_ids[text[split:]],
                ranks[token_id],
                token_id,
            )
            for text, token_id in piece_ids.items()
            for split in range(1, len(text))
            if text[:split] in piece_ids and text[split:] in piece_ids
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        """Load a ``.model`` file, raising ``ValueError`` if it requires unsupported features."""
        # Field numbers and defaults follow SentencePiece's published protobuf schema.
        model_fields = _fields(Path(path).read_bytes())
        trainer_spec, normaliser_spec, denormaliser_spec = (
            _merge_message_fields(model_fields[field]) for field in (2, 3, 5)
        )
        is_bpe = trainer_spec.get(3) == 2
        whitespace_as_suffix = trainer_spec.get(24)
        escapes_whitespace = normaliser_spec.get(5, True)
        if (
            not is_bpe
            or whitespace_as_suffix
            or not escapes_whitespace
            or denormaliser_spec.get(2)
        ):
            raise ValueError(
                f"{path} is not a BPE model that marks the space before each word"
            )
        pieces = [
            Piece(
                piece[1].decode().replace(SPACE_MARK, " "),
                piece.get(2, 0.0),
                PieceKind(piece.get(3, PieceKind.NORMAL)),
            )
            for piece in (
                _merge_message_fields([message]) for message in model_fields[1]
            )
        ]
        char_map = CharacterMap(normaliser_spec.get(2, b""))
        normaliser = Normaliser(
            char_map,
            adds_space=bool(normaliser_spec.get(3, True)),
            squeezes=bool(normaliser_spec.get(4, True)),
        )
        return cls(
            pieces,
            normaliser,
            unknown_text=trainer_spec.get(44, " ⁇ ".encode()).decode(),
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and source byte offsets: the start of each token, then the end of the last."""
        source, source_bounds = flatten_bytes(texts)
        normalised = self.normaliser.normalise(source, source_bounds)
        ids, bounds = self.segment(normalised)
        offsets = np.insert(
            normalised.origins[sizes_to_offsets(self._sizes[ids])[:-1]],
            bounds[1:],
            normalised.stops,
        )
        offsets -= np.repeat(source_bounds[:-1].astype(np.int32), np.diff(bounds) + 1)
        return pa.ListArray.from_arrays(bounds, ids), pa.ListArray.from_arrays(
            bounds + np.arange(len(bounds)), offsets
        )

    def segment(self, normalised: NormalisedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise normalised texts, returning the flat token ids and the bounds of each text's ids."""
        is_word_start = np.zeros(len(normalised.data) + 1, bool)
        is_space = normalised.data == SPACE
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[normalised.bounds] = True
        word_starts = np.flatnonzero(is_word_start)
        ids, word_bounds = self._merger.encode(
            cut(normalised.data, word_starts), self._symbols
        )
        return ids, word_bounds[word_starts.searchsorted(normalised.bounds)]

    def _symbols(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial BPE symbols and their bounds: one per in-vocabulary character, otherwise one per byte."""
        is_continuation = is_continuation_byte(data)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_ids = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(~is_continuation) - 1
        ]
        symbol_starts = np.flatnonzero(~is_continuation | (char_ids < 0))
        return np.where(char_ids < 0, self._byte_ids[data], char_ids)[
            symbol_starts
        ], symbol_starts.searchsorted(bounds)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of valid token ids to text."""
        ids, bounds = flatten_lists(id_lists)
        # A control piece decodes to nothing, but the bytes on either side must not combine into a character.
        run_bounds = np.union1d(
            bounds, np.flatnonzero(self._kinds[ids] == PieceKind.CONTROL)
        )
        runs = list(
            map(_decode_utf8, decode_ids(self.spellings, ids, run_bounds).to_pylist())
        )
        run_indices = run_bounds.searchsorted(bounds)
        return [
            "".join(runs[run_start:run_stop])[self._added_spaces(ids[start:stop]) :]
            for run_start, run_stop, start, stop in zip(
                run_indices[:-1], run_indices[1:], bounds[:-1], bounds[1:], strict=True
            )
        ]

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip: at most one, or one per piece until text starts if spaces are collapsed."""
        adds_space = self.normaliser.adds_space
        collapses_spaces = self.normaliser.squeezes
        count = 0
        for token_id in (
            token_id for token_id in ids if self._kinds[token_id] != PieceKind.CONTROL
        ):
            piece_bytes = (
                self.spellings[token_id].as_py()
                if self._kinds[token_id] == PieceKind.NORMAL
                else b""
            )
            count += (adds_space or collapses_spaces) and piece_bytes.startswith(b" ")
            if not collapses_spaces or piece_bytes != b" ":
                break
        return count


def _piece_to_bytes(piece: Piece, unknown_text: str) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes.fromhex(piece.text[3:5])
    return (
        {PieceKind.CONTROL: "", PieceKind.UNKNOWN: unknown_text}
        .get(piece.kind, piece.text)
        .encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number. Supports varints, bytes and 32-bit floats."""
    fields, position = defaultdict(list), 0

    def read_bytes(size: int) -> bytes:
        nonlocal position
        position += size
        if position > len(message):
            raise ValueError("the model file is cut off")
        return message[position - size : position]

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    readers = {
        0: read_varint,
        2: lambda: read_bytes(read_varint()),
        5: lambda: struct.unpack("<f", read_bytes(4))[0],
    }
    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("this is not a SentencePiece model file")
        fields[field].append(readers[wire_type]())
    return fields


def _merge_message_fields(parts: Sequence[bytes]) -> dict[int, int | float | bytes]:
    """Merge the parts of a protobuf message, keeping the last value of each field."""
    return {field: values[-1] for field, values in _fields(b"".join(parts)).items()}


def encode(
    docs_df: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, replacing columns of those names. No BOS or EOS token is added.

    Token ``i`` spans the text's UTF-8 bytes from ``token_offsets[i]`` up to ``token_offsets[i + 1]``. If a character
    yields several tokens, the last gets its span and the others get empty spans, as does a standalone prefix space.

    A null or empty text has no tokens and one offset. Texts are never truncated, and memory use is
    proportional to their length. Pairs with equal scores merge leftmost first. There is no shuffle,
    duplicate rows are preserved, and empty input gives empty output.
    """
    model_broadcast = broadcast_model(docs_df.sparkSession, model)
    return add_computed_columns(
        docs_df,
        sanitise_text(text_column),
        _ENCODED_SCHEMA,
        lambda texts: model_broadcast.value.encode(texts),
        WORD_SLICES,
    )


def decode(
    df: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids to normalised text in a ``decoded`` column, replacing any column of that name.

    A null or empty list gives an empty string. Null and out-of-vocabulary ids are skipped, control pieces
    produce no text, and each invalid UTF-8 byte becomes U+FFFD. There is no shuffle, duplicate rows are
    preserved, and empty input gives empty output.
    """
    model_broadcast = broadcast_model(df.sparkSession, model)
    vocab_size = len(model.spellings)
    valid_ids = F.filter(
        col(ids_column), lambda token_id: token_id.between(0, vocab_size - 1)
    ).cast("array<int>")
    ids = coalesce(valid_ids, array())
    return add_computed_columns(
        df,
        ids,
        {"decoded": "string"},
        lambda id_lists: [model_broadcast.value.decode(id_lists)],
        WORD_SLICES,
    )


def round_trip(
    docs_df: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    model_broadcast = broadcast_model(docs_df.sparkSession, model)

    def encode_and_decode(
        texts: pa.Array,
    ) -> tuple[pa.ListArray, pa.ListArray, list[str]]:
        ids, offsets = model_broadcast.value.encode(texts)
        return ids, offsets, model_broadcast.value.decode(ids)

    return add_computed_columns(
        docs_df,
        sanitise_text(text_column),
        _ENCODED_SCHEMA | {"decoded": "string"},
        encode_and_decode,
        WORD_SLICES,
    )


def piece_spans(
    encoded_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per token with its ``position``, ``token_id``, ``begin``, ``end`` and original ``surface`` text.

    Texts without tokens produce no rows.
    """
    source_column = temp_column_name()
    position = col("position")
    begin = col("token_offsets")[position]
    end = col("token_offsets")[position + 1]
    return (
        encoded_df.select(
            id_column,
            *_ENCODED_SCHEMA,
            sanitise_text(text_column).cast("binary").alias(source_column),
        )
        .select(
            id_column,
            source_column,
            "token_offsets",
            posexplode("token_ids").alias("position", "token_id"),
        )
        .withColumns(
            {
                "begin": begin,
                "end": end,
                "surface": substring(source_column, begin + 1, end - begin),
            }
        )
        .select(
            id_column,
            "position",
            "token_id",
            "begin",
            "end",
            col("surface").cast("string"),
        )
    )


def load_default_model(tokenizer_folder: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_folder``, or from ``$TOKENIZER_DIR`` by default."""
    return PieceModel.from_file(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def sentence_piece_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, hashes of its token ids and decoded text, and number of bytes spanned."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    return round_trip(docs_df, load_default_model(tokenizer_folder)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("token_offsets", -1) - element_at("token_offsets", 1))
        .cast("bigint")
        .alias("spanned_bytes"),
    )
