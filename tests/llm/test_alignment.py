"""Test alignment against the tokenizer libraries and pure Python. All texts are synthetic, some deliberately malformed."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import alignment
from orderlake.sinks.scratch import Scratch
from tests.llm.corpus import (
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
TEXT_FRAGMENTS = [
    *"ab   1\n\t\0'.é日😀 𓀀",
    "<|endoftext|>",
    "<s>",
    "the",
    "'ll",
    "2024",
    "    ",
]


@pytest.fixture(scope="module")
def aligner():
    return alignment.load_default_aligner()


def brute_force(texts):
    """Compute each text's ``COLUMNS`` values and serialized groups without anchors, windows or memoization."""
    tokenizer_a = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def split_at_boundaries(ids, ends, shared_ends):
        split_indices = [
            index for index, end in enumerate(ends, 1) if end in shared_ends
        ]
        return [
            ids[start:stop] for start, stop in zip([0, *split_indices], split_indices)
        ]

    def align_text(text):
        a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b = tokenizer_b.encode(text or "")
        decoded_pieces = list(map(piece_to_bytes, b))
        if not text or b"".join(decoded_pieces) != f" {text}".encode():
            return []
        # Each character of a byte-level token represents one byte.
        a_ends = list(accumulate(map(len, a.tokens)))
        b_ends = list(accumulate(map(len, decoded_pieces)))
        shared_ends = set(a_ends) & set(b_ends)
        return list(
            zip(
                split_at_boundaries(a.ids, a_ends, shared_ends),
                split_at_boundaries(b, b_ends, shared_ends),
                strict=True,
            )
        )

    groups = list(map(align_text, texts))
    links = [
        Counter(pair for group in doc_groups for pair in product(*group))
        for doc_groups in groups
    ]
    doc_counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = Counter()
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * doc_counts[pair] for pair, n in doc_links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in doc_groups
            ),
        )
        for doc_groups, doc_links in zip(groups, links, strict=True)
    ]


@pytest.mark.parametrize(
    "broadcast_pairs",
    [alignment.MAX_BROADCAST_PAIRS, 5],
    ids=["all pairs", "five pairs"],
)
def test_edge_cases_match_brute_force_regardless_of_broadcast_limit(
    spark, aligner, broadcast_pairs
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(400)
    ]
    texts += [
        None,
        "",
        " ",
        "not▁spelled back",
        "twice",
        "twice",
        generate_text(1, 20_000),
        "=" * 999,
        "ab" * 700,
        " " * 300,
    ]
    docs_df = table(
        spark,
        [(n % 3 or None, text, n) for n, text in enumerate(texts)],
        "doc_id int, text string, n int",
    )
    aligned_df = alignment.align_tokens(
        with_conflicting_columns(docs_df, "groups", "pair", "links", "n_best"), aligner
    ).drop("a.b c")
    scored_df = alignment.score_links(aligned_df, Scratch(spark), broadcast_pairs)
    assert [
        row[1:] for row in sorted(scored_df.select("n", *COLUMNS, "groups").collect())
    ] == brute_force(texts)


def test_each_distinct_window_is_aligned_once(aligner, monkeypatch):
    align_windows = aligner._align_windows
    window_counts = []

    def spy_align_windows(a, b):
        window_counts.append(len(a.bounds) - 1)
        return align_windows(a, b)

    monkeypatch.setitem(vars(aligner), "_align_windows", spy_align_windows)
    n_groups = aligner.align(pa.array(["the cat the cat", "cat the end"]))[2]
    assert (n_groups.tolist(), window_counts) == ([4, 3], [3])


def test_pairs_count_once_per_document_and_all_ties_are_marked_best(spark, aligner):
    aligned_df = alignment.align_tokens(
        create_docs_df(spark, ["12 12 12", "12"]), aligner
    )
    # " 12" is one byte-level token but three SentencePiece tokens: " ", "1" and "2".
    assert (
        alignment.pair_counts(aligned_df).select("documents", "best").collect()
        == [(2, True)] * 3
    )


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]], ids=["no rows", "no tokens"])
def test_handles_input_without_alignable_tokens(spark, tmp_path, texts):
    create_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = alignment.token_alignments(spark, str(tmp_path)).collect()
    assert [row[1:] for row in rows] == [(0, 0, 0, 0, 0, 0, "")] * len(texts)


def test_query_matches_brute_force_on_sample_data(spark, tiny):
    docs = sorted(spark.read.parquet(f"{tiny}/documents.parquet").collect())
    expected = [
        (doc.doc_id, *counts, sha256(groups.encode()).hexdigest())
        for doc, (*counts, groups) in zip(
            docs, brute_force([doc.text for doc in docs]), strict=True
        )
    ]
    result_df = alignment.token_alignments(spark, tiny)
    assert result_df.dtypes == [
        *((name, "bigint") for name in ["doc_id", *COLUMNS]),
        ("groups_sha256", "string"),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
