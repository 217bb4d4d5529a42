import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.arrays import flatten_bytes
from orderlake.llm.repeats import (
    RunIndex,
    earliest_occurrences,
    deduplicate_substrings,
    repeated_passages,
    suffix_array,
)
from orderlake.sinks.scratch import Scratch
from tests.llm.corpus import (
    collect_column,
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)

PASSAGES = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def build_run_index(passages):
    return RunIndex(*flatten_bytes(pa.array(passages, pa.binary())))


def brute_force_deduplicate(texts, min_bytes):
    """Return the removed spans and the remaining bytes for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                is_duplicate[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return results


def collect_removed_and_kept(docs_df, **options):
    rows = sorted(
        deduplicate_substrings(
            docs_df, Scratch(docs_df.sparkSession), **options
        ).collect()
    )
    return [([tuple(span) for span in row.removed], row.kept) for row in rows]


@settings(deadline=None, database=None, derandomize=True)
@given(PASSAGES, st.integers(1, 12))
def test_matching_statistics_agree_with_naive_suffix_sort(passages, limit):
    suffixes = [
        [*passage[start:], passage_index - len(passages)]
        for passage_index, passage in enumerate(passages)
        for start in range(len(passage) + 1)
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    statistics = build_run_index(passages).matching_statistics(limit)
    assert statistics.rows[order].tolist() == list(range(len(order)))
    for predecessor, position in zip(order, order[1:]):
        lcp_length = next(
            n
            for n, pair in enumerate(zip(suffixes[predecessor], suffixes[position]))
            if pair[0] != pair[1]
        )
        assert statistics.lengths[position] == min(lcp_length, limit)
        assert not lcp_length or statistics.pointers[position] == predecessor


def test_keeps_earliest_occurrence_regardless_of_index_order():
    statistics = build_run_index([b"abcx", b"abcy", b"abcz"]).matching_statistics(3)
    positions = np.concatenate([np.arange(5) + 20, np.arange(5), np.arange(5) + 10])
    assert np.flatnonzero(
        earliest_occurrences(statistics, positions, 3) < positions
    ).tolist() == [0, 10]


def test_duplicate_passages_add_no_runs_to_index():
    passage = generate_text(0, 100).encode()
    assert len(build_run_index([passage] * 50).end_samples) == len(
        build_run_index([passage]).end_samples
    )


def test_suffix_array_is_sorted_when_ranks_exceed_packed_key_width():
    random_symbols = np.random.default_rng(0).integers(
        1, 40, 1_100_000, dtype=np.uint16
    )
    symbols = np.concatenate(
        [random_symbols, random_symbols[::-1], [39] * 30, [0]]
    ).astype(np.uint16)
    text = symbols.astype(np.uint8).tobytes()
    order = suffix_array(symbols)
    prefixes = [text[start : start + 40] for start in order[-50_000:]]
    assert prefixes == sorted(prefixes) and np.array_equal(
        np.sort(order), np.arange(len(symbols))
    )


def test_default_minimum_match_length_is_100_bytes(spark):
    text = generate_text(1, 60, ["ab", "c", "def", "gh", "ij"])
    actual = collect_removed_and_kept(
        create_docs_df(
            spark,
            [text, f"<{text[7:106]}>", f"[{text[7:107]}]", text[:60], text[60:120]],
        )
    )
    assert [spans for spans, _ in actual] == [[], [], [(1, 101)], [], []]
    assert actual[2][1] == b"[]"


def test_periodic_text_is_deduplicated_to_one_period(spark):
    assert collect_removed_and_kept(
        create_docs_df(spark, ["x" * 100, "y" * 101, "abc" * 200_000])
    ) == [
        ([], b"x" * 100),
        ([(1, 101)], b"y"),
        ([(3, 600_000)], b"abc"),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"short_anchor_limit": 6, "long_anchor_limit": 3},
        {"short_anchor_limit": 1, "long_anchor_limit": 1},
        {"min_bytes": 13},
    ],
    ids=["defaults", "all three routes", "everything hot", "short strings"],
)
def test_all_deduplication_paths_match_brute_force(spark, options):
    rng = random.Random(2)
    shared_passages = [generate_text(("shared", n), 4 + 9 * n) for n in range(8)]
    texts = [generate_text("long", 30_000)]
    for n in range(120):
        parts = [
            generate_text(n, rng.randint(0, 30)),
            *rng.sample(shared_passages, 2),
            rng.choice(texts)[n : 3000 - n],
        ]
        texts.append(" ".join(rng.sample(parts, rng.randint(1, 4))))
    texts += [texts[0][:-5], texts[5], texts[5], "é€😀" * 50, None, ""]
    docs_df = create_docs_df(spark, texts).repartition(3)
    assert collect_removed_and_kept(docs_df, **options) == brute_force_deduplicate(
        texts, options.get("min_bytes", 100)
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    first = generate_text(3, 40)
    second = generate_text(4, 40)
    docs_df = table(
        spark,
        [(None, first), (7, first), (7, first), (7, second), (-1, None), (8, second)],
    )
    result = deduplicate_substrings(
        with_conflicting_columns(docs_df, "data", "doc", "kept", "marks"),
        Scratch(spark),
    )
    expected = [(None, ""), (7, first), (7, first), (7, second), (-1, ""), (8, "")]
    assert sorted(
        map(tuple, result.select("doc_id", "kept_text").collect()), key=str
    ) == sorted(expected, key=str)


def test_partial_utf8_character_is_preserved_in_bytes_and_replaced_in_text(spark):
    passage = generate_text(5, 40)
    result = deduplicate_substrings(
        create_docs_df(spark, [passage + "é", passage + "è"]), Scratch(spark)
    )
    assert (
        collect_column(result, "kept")[1],
        collect_column(result, "kept_text")[1],
    ) == (b"\xa8", "�")


def test_empty_input_returns_no_rows(spark):
    assert collect_removed_and_kept(create_docs_df(spark, [])) == []


def test_query_matches_brute_force_on_sample(spark, sample):
    texts = collect_column(spark.read.parquet(f"{sample}/documents.parquet"), "text")
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, brute_force_deduplicate(texts, 100))
    ]
    assert [
        row[1:] for row in sorted(repeated_passages(spark, sample).collect())
    ] == expected
