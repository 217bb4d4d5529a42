"""Similarity digests: compact locality-sensitive fingerprints of texts.

Based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013). Triplets from a five-byte
sliding window are hashed into buckets, and the digest encodes the quartile of each bucket's count.
The hash and layout are specific to this library, so digests are not comparable with standard TLSH.

A digest is 68 hex-encoded bytes: a checksum, the log-scaled length, the ratios of the first two
quartiles to the third, and two bits for each of 256 buckets.
"""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    substring,
    when,
)

from orderlake.llm.arrays import GOLDEN_32
from orderlake.llm.rows import SLICE_BYTES, add_computed_columns, sanitise_text

NUM_BUCKETS = 256
WINDOW_BYTES = 5
LENGTH_STEP = 1.25
_HEADER_DIGITS = 8

# Expected total bucket distance between unrelated digests. Larger distances are capped at this value.
MAX_DIFFERENCE = NUM_BUCKETS * 13 // 8


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the similarity digest of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return add_digests(docs, fingerprint="text").select("doc_id", "fingerprint")


def bucket_counts(data: bytes) -> np.ndarray:
    """Count triplets per bucket. Each byte forms six triplets, one with each pair of the four preceding bytes."""
    padded = np.frombuffer(bytes(WINDOW_BYTES - 1) + data, np.uint8)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for offset in range(0, len(data), SLICE_BYTES):
        chunk = padded[offset : offset + SLICE_BYTES + WINDOW_BYTES - 1].astype(
            np.uint32
        )
        size = len(chunk) - WINDOW_BYTES + 1
        high = chunk << 16
        middle = chunk << 8
        triplets = np.empty((6, size), np.uint32)
        for pair_index, (first, second) in enumerate(
            combinations(range(WINDOW_BYTES - 1), 2)
        ):
            np.bitwise_or(
                high[first : first + size],
                middle[second : second + size],
                out=triplets[pair_index],
            )
        triplets |= chunk[WINDOW_BYTES - 1 :]
        triplets |= np.arange(6, dtype=np.uint32)[:, None] << 24
        triplets *= GOLDEN_32
        triplets ^= triplets >> 15
        triplets *= GOLDEN_32
        counts += np.bincount(triplets.ravel() >> 24, minlength=NUM_BUCKETS)
    return counts


def digests(texts: list[bytes]) -> list[str]:
    """Return the hex digest of each text."""
    counts = np.stack([bucket_counts(text) for text in texts])
    quartiles = np.sort(counts, axis=1)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    fields = np.column_stack(
        [
            [zlib.crc32(text) & 0xFF for text in texts],
            np.log1p([len(text) for text in texts]) // np.log(LENGTH_STEP),
            15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
            codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
        ]
    )
    return [row.tobytes().hex() for row in fields.astype(np.uint8)]


def add_digests(docs: DataFrame, /, **text_columns: str) -> DataFrame:
    """Add digest columns computed over each full text's UTF-8 bytes, e.g. ``add_digests(docs, fingerprint="text")``.

    Existing columns with the same names are replaced. There is no minimum text length, and null is treated as
    empty. No shuffle is needed: each input row, including duplicates, produces one output row, and identical
    texts have identical digests. Empty input produces empty output.
    """

    def compute_digests(rows: pa.StructArray) -> list[list[str]]:
        return [digests(texts.to_pylist()) for texts in rows.flatten()]

    source = struct(
        *(
            sanitise_text(column).cast("binary").alias(name)
            for name, column in text_columns.items()
        )
    )
    return add_computed_columns(
        docs, source, dict.fromkeys(text_columns, "string"), compute_digests
    )


def difference(first: Column, second: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DIFFERENCE``, or null if either is null.

    Each bucket adds the distance between its two quartile codes, or 6 if they are opposite extremes. The length
    and quartile ratios add 1 for the first step of difference and 12 per further step. A checksum mismatch adds 1.
    """

    def parse_hex(start: Column, num_digits: int) -> list[Column]:
        return [
            conv(substring(digest, start, num_digits), 16, 10).cast("bigint")
            for digest in (first, second)
        ]

    def field_diff(field: int) -> Column:
        a, b = parse_hex(lit(2 * field + 1), 2)
        return F.abs(a - b)

    def bucket_block_distance(start: Column) -> Column:
        bitmasks = [_quartile_bitmasks(codes) for codes in parse_hex(start, 8)]
        diff_bits = [a.bitwiseXOR(b) for a, b in zip(*bitmasks, strict=True)]
        return sum(map(bit_count, diff_bits)) + 3 * bit_count(
            diff_bits[0].bitwiseAND(diff_bits[2])
        )

    header_distance = least(field_diff(0), lit(1)) + sum(
        greatest(field_diff(i), 12 * field_diff(i) - 11) for i in (1, 2, 3)
    )
    block_starts = lit(
        list(range(_HEADER_DIGITS + 1, _HEADER_DIGITS + NUM_BUCKETS // 2, 8))
    )
    total = aggregate(
        block_starts,
        header_distance,
        lambda acc, start: acc + bucket_block_distance(start),
    )
    return when(
        first.isNotNull() & second.isNotNull(), least(total, lit(MAX_DIFFERENCE))
    )


def likeness(first: Column, second: Column) -> Column:
    """Return digest similarity, from 1 (identical) to 0 (no closer than chance), or null if either is null."""
    return 1 - difference(first, second) / MAX_DIFFERENCE


def _quartile_bitmasks(codes: Column) -> list[Column]:
    """Convert packed two-bit codes to bitmasks of the buckets above the first, second and third quartiles."""
    high = shiftright(codes, 1).bitwiseAND(0x55555555)
    low = codes.bitwiseAND(0x55555555)
    return [high.bitwiseOR(low), high, high.bitwiseAND(low)]
