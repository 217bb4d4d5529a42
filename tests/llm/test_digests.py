from itertools import combinations

import numpy as np
from pyspark.sql.functions import col

from orderlake.llm import digests
from tests.llm.corpus import (
    collect_column,
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_counts(data):
    padded, counts = bytes(4) + data, [0] * 256
    for end in range(4, len(padded)):
        for triplet_index, (first, second) in enumerate(
            combinations(padded[end - 4 : end], 2)
        ):
            hash_value = (
                int.from_bytes([triplet_index, first, second, padded[end]])
                * 0x9E3779B1
                % 2**32
            )
            counts[(hash_value ^ hash_value >> 15) * 0x9E3779B1 % 2**32 >> 24] += 1
    return counts


def decode_bucket_codes(digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[4:]
        for shift in (6, 4, 2, 0)
    ]


def reference_distance(digest_a, digest_b):
    header_diffs = [
        abs(a - b)
        for a, b in zip(bytes.fromhex(digest_a[:8]), bytes.fromhex(digest_b[:8]))
    ]
    bucket_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_bucket_codes(digest_a), decode_bucket_codes(digest_b))
    )
    return min(
        416,
        (header_diffs[0] > 0)
        + sum(1 + 12 * (diff - 1) for diff in header_diffs[1:] if diff)
        + bucket_distance,
    )


def compare_pairs(spark, pairs, metric_fn):
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, a string, b string",
    )
    return collect_column(
        pairs_df.withColumn("value", metric_fn(col("a"), col("b"))), "value"
    )


def test_counts_all_triplets_across_slice_boundaries(monkeypatch):
    monkeypatch.setattr(digests, "SLICE_BYTES", 100)
    for data in (b"", b"a", generate_text(0, 120).encode()):
        assert digests.bucket_counts(data).tolist() == reference_counts(data)


def test_buckets_are_encoded_by_quartile():
    data = generate_text(1, 2000).encode()
    counts = np.array(reference_counts(data))
    codes = np.array(decode_bucket_codes(digests.digests([data])[0]))
    assert all(60 <= (codes == code).sum() <= 68 for code in range(4))
    assert all(
        counts[codes == code].max() < counts[codes == code + 1].min()
        for code in range(3)
    )


def test_distance_matches_reference_and_is_bounded(spark):
    texts = [
        b"",
        b"a",
        b"a" * 999,
        *(generate_text(2, num_words).encode() for num_words in (40, 44, 60, 4000)),
    ]
    pairs = [(a, b) for a in digests.digests(texts) for b in digests.digests(texts)] + [
        ("00" * 68, "ff" * 68)
    ]
    assert compare_pairs(spark, pairs, digests.difference) == [
        reference_distance(*pair) for pair in pairs
    ]
    assert compare_pairs(
        spark, [pairs[0], pairs[-1], (None, "00" * 68)], digests.likeness
    ) == [1, 0, None]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(3, 400).encode()
    replacement = generate_text(4, 400).encode()
    original_digest, *edited_digests = digests.digests(
        [replacement[:size] + text[size:] for size in (0, 20, 300, 1200, len(text))]
    )
    scores = compare_pairs(
        spark,
        [(original_digest, digest) for digest in edited_digests],
        digests.likeness,
    )
    assert scores == sorted(set(scores), reverse=True) and 0.95 < scores[0] < 1


def test_digests_handle_edge_cases_and_do_not_truncate_long_text(spark):
    long_text = generate_text(5, 60_000)
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [None, "", "x", "x", long_text + "a" * 9999, long_text + "b" * 9999]
        ),
        "fingerprint",
    )
    actual = collect_column(
        digests.add_digests(docs_df, fingerprint="text"), "fingerprint"
    )
    assert actual[0] == actual[1] == "00" * 68 and actual[2] == actual[3] != actual[0]
    assert decode_bucket_codes(actual[4]) != decode_bucket_codes(actual[5])
    assert (
        digests.add_digests(create_docs_df(spark, []), fingerprint="text").collect()
        == []
    )
