import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import search
from orderlake.llm.arrays import sizes_to_offsets
from orderlake.sinks.scratch import Scratch
from orderlake.statements import load_statement
from tests.comparison import assert_tables_equal, run_duckdb_query, rows_of
from tests.llm.corpus import generate_text, table, with_conflicting_columns


def brute_force_search(docs, queries, k, k1=12, b=25):
    """Return the top-k BM25 matches for each query by scoring it against every document."""

    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    num_docs = len(term_counts)
    total_length = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    rows = []

    def compute_score(query_terms, counts):
        length_norm = 100 - b + b * counts.total() * num_docs // total_length
        idf_weights = (
            (
                term,
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                ),
            )
            for term in query_terms
        )
        return sum(
            idf * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term, idf in idf_weights
        )

    for item_id, text in set(queries):
        scored = sorted(
            (-compute_score(tokenize(text), counts), doc_id is None, doc_id or 0)
            for doc_id, counts in term_counts
        )
        top_k = enumerate(scored[:k], 1)
        rows += [
            (item_id, rank, None if id_is_null else doc_id, -neg_score)
            for rank, (neg_score, id_is_null, doc_id) in top_k
            if neg_score
        ]
    return rows_of(rows)


def found(spark, docs, queries, **options):
    docs = with_conflicting_columns(
        table(spark, docs), "id", "terms", "length", "score", "item_id"
    )
    queries = with_conflicting_columns(
        table(spark, queries, "item_id bigint, text string"),
        "query",
        "query_id",
        "doc_id",
    )
    return rows_of(search.search(docs.coalesce(2), queries, Scratch(spark), **options))


def build_segment(impacts):
    """Build an index segment from an impact matrix with one row per document and one column per term."""
    documents, terms = np.nonzero(impacts)
    return search.Segment(
        terms,
        sizes_to_offsets((impacts > 0).sum(axis=1)),
        impacts[documents, terms],
        impacts.shape[1],
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 1 << 30), st.integers(1, 6), st.integers(1, 20))
def test_accumulator_pruning_preserves_top_k_including_ties(seed, k, min_score):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 3, (40, 6)) * (
        rng.random((40, 6)) < np.linspace(0.05, 0.9, 6)
    )
    weights = np.sort(rng.integers(0, 6, 6))[::-1]
    expected = sorted(
        (-score, doc_index)
        for doc_index, score in enumerate(impacts @ weights)
        if score >= min_score
    )[:k]
    documents, scores = build_segment(impacts).best(
        search.Query(np.arange(6), weights), k, min_score
    )
    assert list(zip(-scores, documents, strict=True)) == expected


def test_common_term_creates_no_accumulators_but_affects_candidate_ranking():
    impacts = np.tile([0, 1], (1000, 1))
    impacts[[7, 8, 9], 0], impacts[9, 1] = 5, 2
    segment = build_segment(impacts)
    documents, _, steps_taken = segment.open_accumulators(
        [(0, 10, 52), (1, 1, 2)], k=2, floor=1
    )
    assert (documents.tolist(), steps_taken) == ([7, 8, 9], 1)
    documents, scores = segment.best(search.Query(np.arange(2), np.array([10, 1])), k=2)
    assert (documents.tolist(), scores.tolist()) == ([9, 7], [52, 51])


@pytest.mark.parametrize(
    ("block_bytes", "k1", "b"), [(search.QUERY_BLOCK_BYTES, 12, 25), (1000, 20, 75)]
)
def test_rankings_match_brute_force_across_segments_and_query_blocks(
    spark, configure, block_bytes, k1, b
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    # A third of the documents have identical text, so their ties are broken by doc_id.
    docs = [
        (n, generate_text(n if n % 3 else 0, 5 + n % 40 if n % 3 else 9))
        for n in range(600)
    ]
    random.Random(0).shuffle(docs)
    queries = [(n, generate_text(n, 3 + n)) for n in range(12)]
    options = {"k": 7, "block_bytes": block_bytes, "scoring": search.Bm25(k1, b)}
    assert found(spark, docs, queries, **options) == brute_force_search(
        docs, queries, 7, k1, b
    )


def test_handles_edge_case_documents_and_queries(spark):
    docs = [
        (1, "Café_BAR x9"),
        (1, "Café_BAR x9"),
        (None, "café bar, x9"),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "CAFÉ"),
    ]
    docs += [(6, "filler " * 400_000 + "needle"), (7, "日本語 text")]
    queries = [
        (0, "café café bar"),
        (0, "café café bar"),
        (0, "needle"),
        (None, "cafÉ"),
        (1, None),
        (2, "absent text"),
    ]
    expected = brute_force_search(docs, queries, 20)
    assert found(spark, docs, queries) == expected
    assert [row[:3] for row in expected] == [
        (0, 1, 1),
        (0, 1, 6),
        (0, 2, 1),
        (0, 3, None),
        (None, 1, 5),
    ]


@pytest.mark.parametrize(
    ("docs", "queries"), [([], [(0, "a")]), ([(0, "a")], []), ([(0, None)], [(0, "")])]
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, queries):
    assert found(spark, docs, queries) == []


def test_query_matches_reference_sql_on_sample(spark, sample):
    assert_tables_equal(
        search.benchmark_rankings(spark, sample),
        run_duckdb_query(sample, load_statement("benchmark_rankings")),
    )
