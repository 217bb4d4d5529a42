import random
from itertools import combinations

import numpy as np
import pytest
import regex

from orderlake.llm import bloom, contamination
from orderlake.llm.contamination import OverlapConfig
from orderlake.sinks.scratch import Scratch
from tests.llm.corpus import (
    collect_column,
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def brute_force(texts, items):
    """Compare all items and texts at every offset, returning (document, item, first token, last token, coverage)."""

    def hash_tokens(text):
        return np.array(
            [hash(word) for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())]
        )

    overlaps, items = [], [hash_tokens(item) for item in items]
    for doc_id, doc_tokens in enumerate(map(hash_tokens, texts)):
        for item_id, item in enumerate(items if len(doc_tokens) >= 13 else []):
            match_matrix = (doc_tokens[:, None] == item).astype(np.int8)
            match_counts = sum(
                match_matrix[n : len(doc_tokens) - 12 + n, n : len(item) - 12 + n]
                for n in range(13)
            )
            doc_starts, item_starts = np.nonzero(match_counts >= 11)
            if len(doc_starts):
                covered_positions = {
                    start + n for start in item_starts for n in range(13)
                }
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        doc_starts.min(),
                        doc_starts.max() + 12,
                        len(covered_positions) / len(item),
                    )
                )
    return overlaps


def get_contamination_flags(spark, texts, items):
    result_df = contamination.flag_contaminated(
        create_docs_df(spark, texts), create_benchmark_df(spark, items), Scratch(spark)
    )
    return collect_column(result_df, "contaminated")


def collect_overlaps(docs_df, benchmark_df, **options):
    overlaps_df = contamination.benchmark_overlaps(
        docs_df, benchmark_df, Scratch(docs_df.sparkSession), OverlapConfig(**options)
    )
    return sorted(row[:5] for row in overlaps_df.collect())


def test_tolerates_two_substitutions_at_any_position_but_not_three(spark):
    item = [f"word{n}" for n in range(13)]
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            ["before", *("other" if n in edit else word for n, word in enumerate(item))]
        )
        for edit in edits
    ]
    assert get_contamination_flags(spark, texts, [(0, " ".join(item))]) == [
        len(edit) == 2 for edit in edits
    ]


@pytest.mark.parametrize(
    "filter_words", [1, bloom.MAX_FILTER_WORDS], ids=["overfull filter", "roomy filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, filter_words):
    monkeypatch.setattr(bloom, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(0)
    items = [generate_text(("item", n), 13 + 6 * n) for n in range(6)] + ["la " * 20]
    texts = []
    for n in range(150):
        copied_words = rng.choice(items).split()[
            rng.randint(0, 4) : rng.randint(10, 45)
        ]
        edited_words = [
            word if rng.random() < 0.85 else "changed" for word in copied_words
        ]
        texts.append(
            " ".join(
                [
                    generate_text(n, rng.choice([0, 9])),
                    *edited_words,
                    generate_text(-n, rng.choice([0, 9])),
                ]
            )
        )
    overlaps = collect_overlaps(
        create_docs_df(spark, texts), create_benchmark_df(spark, enumerate(items))
    )
    assert 40 < len(overlaps) < 140 and overlaps == brute_force(texts, items)


def test_expanding_item_classes_recovers_all_overlaps_with_shared_text(spark):
    rng = random.Random(1)
    prefixes = [generate_text("long line", 16), generate_text("short line", 9), ""]
    texts = []
    items = [f"{prefixes[n % 3]} {generate_text(n, 14)}" for n in range(12)] + [
        "la " * 30
    ]
    for n in range(120):
        copied_words = rng.choice(items).split()[
            rng.randint(0, 8) : rng.randint(12, 30)
        ]
        texts.append(
            " ".join(
                [
                    *(
                        word if rng.random() < 0.9 else "changed"
                        for word in copied_words
                    ),
                    generate_text(-n, 3),
                ]
            )
        )
    docs_df = create_docs_df(spark, texts)
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    overlaps = contamination.benchmark_overlaps(
        docs_df, benchmark_df, Scratch(spark), OverlapConfig(crowd=2)
    ).collect()
    class_members = contamination.item_classes(
        benchmark_df, Scratch(spark), OverlapConfig(crowd=2)
    ).collect()
    direct_matches = {
        (row.doc_id, row.item_id) for row in overlaps if row.item_class is None
    }
    class_matches = {
        (row.doc_id, item_id)
        for row in overlaps
        for item_class, item_id in class_members
        if item_class == row.item_class
    }
    expected = brute_force(texts, items)
    assert (
        class_matches - direct_matches
        and direct_matches - class_matches
        and direct_matches | class_matches == {overlap[:2] for overlap in expected}
    )
    # The repetitive item turns its own seeds into hot keys, but still gets exact positions and coverage.
    assert (
        sorted(row[:5] for row in overlaps if row.item_id == 12)
        == [row for row in expected if row[1] == 12]
        != []
    )


def test_prefix_shared_by_all_items_and_documents_yields_one_row_per_document(spark):
    prefix = generate_text("instruction", 20)
    items = [
        (n, f"{prefix} " + " ".join(f"item{n}word{position}" for position in range(6)))
        for n in range(1000)
    ]
    docs_df = create_docs_df(
        spark, [f"{prefix} {generate_text(n, 6)}" for n in range(1000)]
    )
    overlaps_df = contamination.benchmark_overlaps(
        docs_df, create_benchmark_df(spark, items), Scratch(spark)
    )
    rows = overlaps_df.collect()
    assert len(rows) == 1000 and len({row.item_class for row in rows} - {None}) == 1
    assert max_join_output_rows(overlaps_df) < 2000 * 13 * 78


def max_join_output_rows(df):
    """Return the largest output row count of any join in the most recently executed query."""
    status_store = df.sparkSession._jsparkSession.sharedState().statusStore()
    df.sparkSession.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    execution_id = status_store.executionsList().last().executionId()
    metrics = status_store.executionMetrics(execution_id)
    nodes = status_store.planGraph(execution_id).allNodes()
    max_rows = 0
    counts = dict(regex.findall(r"(\d+) -> ([\d,]+)\|", metrics.mkString("|") + "|"))
    for node in (nodes.apply(index) for index in range(nodes.size())):
        if "Join" in node.name():
            (metric_id,) = regex.findall(
                r"number of output rows,(\d+)", node.metrics().toString()
            )
            max_rows = max(max_rows, int(counts.get(metric_id, "0").replace(",", "")))
    assert max_rows
    return max_rows


def test_detects_item_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = generate_text(1, 20)
    chinese_item = "天地玄黃宇宙洪荒日月盈昃辰宿列張"
    texts = [
        f"{generate_text(2, 60_000)} {'!! '.join(item.upper().split())}",
        f"他說{chinese_item.replace('洪', '大')}",
        generate_text(3, 99),
    ]
    assert get_contamination_flags(spark, texts, [(0, item), (1, chinese_item)]) == [
        True,
        True,
        False,
    ]


def test_overlap_never_spans_two_documents(spark):
    words = generate_text(4, 20).split()
    docs_df = create_docs_df(
        spark, [" ".join(words[:10]), " ".join(words[10:])]
    ).coalesce(1)
    assert (
        collect_overlaps(docs_df, create_benchmark_df(spark, [(0, " ".join(words))]))
        == []
    )


def test_allowed_substitutions_scale_with_short_item_length(spark):
    items = {
        length: [f"item{length}word{n}" for n in range(length)]
        for length in range(1, 14)
    }
    texts = []
    expected = []
    for length, item in items.items():
        max_edits = 0 if length < 7 else 1 if length < 13 else 2
        for edit in (
            edit
            for num_edits in range(3)
            for edit in combinations(range(length), num_edits)
        ):
            prefix = ["before"] * (len(texts) % 3)
            if len(edit) <= max_edits:
                expected.append(
                    (len(texts), length, len(prefix), len(prefix) + length - 1, 1.0)
                )
            texts.append(
                " ".join(
                    prefix
                    + ["other" if n in edit else word for n, word in enumerate(item)]
                )
            )
    benchmark_df = create_benchmark_df(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    assert collect_overlaps(create_docs_df(spark, texts), benchmark_df) == expected


def test_short_items_require_full_length_match_and_very_short_items_are_reported_separately(
    spark,
):
    short_item = "one two three four five six seven eight nine"
    very_short_item = "what is the answer"
    texts = [
        f"so {short_item}.",
        short_item.replace("nine", "ten"),
        short_item.removesuffix(" nine"),
        f"{very_short_item}? Paris!",
        "what is",
    ]
    benchmark_df = create_benchmark_df(
        spark, [(0, short_item), (1, very_short_item), (2, None), (3, "paris")]
    )
    result_df = contamination.flag_contaminated(
        create_docs_df(spark, texts), benchmark_df, Scratch(spark)
    )
    assert collect_column(result_df, "contaminated") == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert collect_column(result_df, "short_item_ids") == [[], [], [], [1, 3], []]


def test_rows_with_duplicate_or_null_ids_are_flagged_independently(spark):
    item = generate_text(5, 20)
    null_id_item = generate_text(6, 20)
    docs_df = table(
        spark,
        [
            (1, item),
            (1, item),
            (1, "clean"),
            (None, item),
            (None, None),
            (2, ""),
            (3, null_id_item),
        ],
    )
    benchmark_df = create_benchmark_df(
        spark,
        [(7, item), (7, item), (4, item), (None, null_id_item), (8, None), (9, "")],
    )
    docs_df = with_conflicting_columns(docs_df, "key", "seed", "coverage")
    benchmark_df = with_conflicting_columns(benchmark_df, "doc_id", "key")
    result_df = contamination.flag_contaminated(docs_df, benchmark_df, Scratch(spark))
    actual = [
        tuple(row)
        for row in result_df.select(
            "doc_id", "contaminated", "item_ids", "coverage"
        ).collect()
    ]
    contaminated = (True, [4, 7], 1.0)
    clean = (False, [], 0.0)
    expected = (
        [(doc_id, *contaminated) for doc_id in (1, 1, None)]
        + [(doc_id, *clean) for doc_id in (1, None, 2)]
        + [(3, True, [], 1.0)]
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    assert get_contamination_flags(spark, [], [(0, generate_text(7, 20))]) == []
    assert get_contamination_flags(spark, [generate_text(7, 20)], []) == [False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapConfig(masks=("1111111",))


def test_query_matches_brute_force_on_sample_data(spark, sample):
    texts = collect_column(spark.read.parquet(f"{sample}/documents.parquet"), "text")
    items = [
        row.text
        for row in sorted(spark.read.parquet(f"{sample}/benchmark.parquet").collect())
    ]
    rows = contamination.benchmark_contamination(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    actual = sorted((row.doc_id, item_id) for row in rows for item_id in row.item_ids)
    assert actual == [overlap[:2] for overlap in brute_force(texts, items)]
