"""Test the tokenizer against the sentencepiece library. All texts are synthetic, and some are deliberately malformed."""

import os
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from orderlake.llm import pieces
from tests.llm.corpus import (
    collect_column,
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)

# Whitespace variants, characters that normalisation expands, composes or drops, and out-of-vocabulary characters.
TEXT_FRAGMENTS = [
    *"ab  AE1\n\t\0\x01▁ 　​̣́¨ﬁ㍿ﷺＡｶﾞ각é日😀\U0010ffff�",
    "<s>",
    "the",
    "    ",
]


def generate_fuzz_texts():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    return [
        "",
        " ",
        *texts,
        "",
        " " * 500,
        "a" * 999,
        generate_text(1, 400).replace(" ", ""),
        "",
    ]


@pytest.fixture(scope="module")
def model():
    return pieces.load_default_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def variant(library, model_dir, overrides):
    """Load the default model in both implementations, overriding settings by appending protobuf fields."""
    (path := model_dir / "variant.model").write_bytes(
        library.serialized_model_proto() + overrides
    )
    return pieces.PieceModel.from_file(path), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


@pytest.mark.parametrize(
    ("rules", "adds_space", "squeezes"),
    [*product([None, "nmt_nfkc"], [1, 0], [0, 1]), ("nfkc_cf", 1, 1)],
)
def test_ids_spans_and_decoding_match_sentencepiece(
    library, tmp_path, rules, adds_space, squeezes
):
    charsmap_path = (
        Path(sentencepiece.__file__).with_name("package_data") / f"{rules}.bin"
    )
    normaliser_spec = (
        field(2, charsmap_path.read_bytes() if rules else b"")
        + field(3, adds_space)
        + field(4, squeezes)
    )
    model, library = variant(library, tmp_path, field(3, normaliser_spec))
    texts = generate_fuzz_texts()
    ids, offsets = model.encode(pa.array(texts))
    for text, token_ids, token_offsets in zip(
        texts, ids.to_pylist(), offsets.to_pylist(), strict=True
    ):
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in library.encode_as_proto(text).pieces
        ]
        assert (
            list(zip(token_ids, token_offsets[:-1], token_offsets[1:], strict=True))
            == expected
        ), repr(text)

    rng = random.Random(1)
    edge_case_ids = library.piece_to_id(
        ["<unk>", "<s>", "▁", "▁▁", "▁the", "s", "<0x20>", "<0xE6>", "<0x97>", "<0xC3>"]
    )
    sequences = ids.to_pylist() + [
        rng.choices(edge_case_ids, k=rng.randint(1, 6)) for _ in range(2000)
    ]
    assert model.decode(pa.array(sequences, pa.list_(pa.int32()))) == [
        library.decode(ids) or "" for ids in sequences
    ]


@pytest.mark.parametrize(
    "settings",
    [
        field(2, field(3, 1)),
        field(2, field(24, 1)),
        field(1, field(1, b"<mine>") + field(3, 4)),
        b"\x0a\x7f",
    ],
    ids=["unigram", "space after the word", "user-defined piece", "cut off"],
)
def test_rejects_unsupported_or_truncated_models(library, tmp_path, settings):
    with pytest.raises(ValueError):
        variant(library, tmp_path, settings)


def test_span_of_multi_token_character_is_assigned_to_last_token(spark, model):
    spans_df = pieces.piece_spans(
        pieces.encode(create_docs_df(spark, ["the 𓀀 end", None]), model)
    ).orderBy("position")
    assert [(row.begin, row.end, row.surface) for row in spans_df.collect()] == [
        (0, 3, "the"),
        (3, 4, " "),
        *[(4, 4, "")] * 3,
        (4, 8, "𓀀"),
        (8, 12, " end"),
    ]


def test_round_trip_handles_null_empty_duplicate_and_long_texts(spark, model, library):
    texts = [None, "", "twice", "twice", generate_text(2, 400_000), "x" * 100_000]
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]),
        "token_ids",
        "token_offsets",
        "decoded",
    )
    result = (
        pieces.decode(pieces.encode(docs_df, model), model)
        .select("token_ids", "token_offsets", "decoded")
        .toArrow()
    )
    texts = [text or "" for text in texts]
    assert result["decoded"].to_pylist() == texts and result[
        "token_ids"
    ].to_pylist() == library.encode(texts)
    assert [offsets[-1].as_py() for offsets in result["token_offsets"]] == [
        len(text.encode()) for text in texts
    ]
    assert pieces.round_trip(create_docs_df(spark, []), model).collect() == []


def test_decode_skips_null_and_out_of_range_ids(spark, model, library):
    rows = [
        (0, None),
        (1, []),
        (2, [None, -1, 1 << 40, 32_000, *library.encode("kept")]),
    ]
    tokens_df = table(spark, rows, "doc_id int, token_ids array<bigint>")
    assert collect_column(pieces.decode(tokens_df, model), "decoded") == [
        "",
        "",
        "kept",
    ]


def test_query_matches_sentencepiece_on_sample(spark, sample, library):
    def build_expected_row(doc):
        ids = library.encode(doc.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        return doc.doc_id, len(ids), *digests, len(doc.text.encode())

    docs = spark.read.parquet(f"{sample}/documents.parquet").collect()
    assert sorted(
        map(tuple, pieces.sentence_piece_tokens(spark, sample).collect())
    ) == sorted(map(build_expected_row, docs))
