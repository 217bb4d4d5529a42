"""A Bloom filter, built in Spark and probed in Python tasks, that prunes most of a corpus before an exact join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftrightunsigned

# At most 32 MB. A saturated filter passes more false positives to the join, but has no false negatives.
MAX_FILTER_WORDS = 1 << 22


def build_bloom_filter(hashes_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a materialized column of 64-bit hashes.

    The low bits of a hash select a word, and three groups of its high bits each set one bit in that word.
    """
    hashes_df = hashes_df.toDF("hash")
    n_words = min(MAX_FILTER_WORDS, 4 << hashes_df.count().bit_length())
    bit_positions = [
        shiftrightunsigned("hash", shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    mask1, mask2, mask3 = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    nonzero_words = (
        hashes_df.groupBy(col("hash").bitwiseAND(n_words - 1).alias("word"))
        .agg(bit_or(mask1.bitwiseOR(mask2).bitwiseOR(mask3)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def probe_bloom_filter(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that may be in the filter."""
    word = words.take((hashes & len(words) - 1).view(np.int64))
    return (
        word >> (hashes >> 46 & 63)
        & word >> (hashes >> 52 & 63)
        & word >> (hashes >> 58)
        & 1
    ).nonzero()[0]
