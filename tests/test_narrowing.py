import random
from uuid import UUID

import pytest
from pyspark.sql.functions import col, explode, lit, md5, nullif, printf

from orderlake.operators.narrowing import (
    MAX_GROUPS,
    build_key_predicate,
    prefilter_by_keys,
    apply_bloom_filter,
    split_by_keys,
)
from tests.comparison import rows_of

KEY_FORMATS = {
    "serial": "{:010}|null",
    "dated": "2024-{:07}",
    "prefixed": "Online|demoCatalog|S1-{:07}|shop|é",
}


@pytest.mark.parametrize(
    "max_groups", [MAX_GROUPS, 2000], ids=["key by key", "by prefixes"]
)
def test_key_predicate_is_selective_for_recent_keys_and_outliers_in_all_formats(
    spark, max_groups
):
    target_ids = [7, 4321, *range(19_000, 20_000)]
    keys = [
        (kind, template.format(key_id))
        for kind, template in KEY_FORMATS.items()
        for key_id in target_ids
    ]
    predicate, key_count = build_key_predicate(
        spark.createDataFrame([*keys, ("serial", None)], "kind string, key string"),
        max_groups,
    )
    patterns = lit(
        [
            template.replace("{:", "%").replace("}", "d")
            for template in KEY_FORMATS.values()
        ]
    )
    all_keys_df = (
        spark.range(20_000)
        .select("id", explode(patterns))
        .select(printf("col", "id").alias("key"))
    )
    matched_keys = {key for (key,) in all_keys_df.filter(predicate).collect()}
    assert (
        key_count == len(keys)
        and {key for _, key in keys} <= matched_keys
        and len(matched_keys) < 1.1 * len(keys)
    )


@pytest.mark.parametrize("size", [0, 1, 300, 3000])
def test_key_predicate_matches_all_random_and_edge_case_keys(spark, size):
    rng = random.Random(size)
    keys = [
        "",
        "\0",
        "￿",
        "😀",
        "a" * 100,
        "a" * 101,
        *(str(UUID(int=rng.getrandbits(128))) for _ in range(size)),
    ]
    keys = spark.createDataFrame([(key,) for key in keys[:size]], "key string")
    predicate, key_count = build_key_predicate(keys, max_groups=400)
    assert keys.filter(predicate).count() == key_count == size


@pytest.mark.parametrize(
    ("words", "at_most"), [(1 << 20, 1010), (256, 3000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives(spark, words, at_most):
    df = spark.range(100_000).select("id", nullif(col("id") % 3, lit(0)).alias("rest"))
    keys_df = df.filter(col("id") % 100 == 0)
    candidates = set(rows_of(apply_bloom_filter(df, keys_df)))
    assert set(rows_of(keys_df)) <= candidates and len(candidates) <= at_most


def test_prefilter_avoids_sort_merge_join_above_broadcast_limit(spark, capsys):
    df = spark.range(5000).select(md5(col("id").cast("string")).alias("key"))
    keys_df = df.filter(col("key").endswith("0"))
    filtered_df = prefilter_by_keys(df, keys_df, broadcast_keys=10)
    filtered_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out and rows_of(
        filtered_df
    ) == rows_of(keys_df)


def test_split_preserves_all_rows_and_keeps_equal_keys_together(spark):
    df = spark.range(3000).select("id", nullif(col("id") % 1000, lit(0)).alias("key"))
    candidates, unmatched = map(
        rows_of, split_by_keys(df, df.filter("id < 50").select("key"), words=4)
    )
    assert sorted(row_id for row_id, _ in candidates + unmatched) == list(range(3000))
    assert unmatched and {key for _, key in unmatched}.isdisjoint(
        {None, *range(50), *(key for _, key in candidates)}
    )
