"""Prefilters that restrict a large table to a set of keys before it is shuffled or decoded.

Each may return false positives but never drops a matching row, so none can change a query's result.

* ``build_key_predicate`` reduces I/O through predicate pushdown to Parquet statistics and Bloom filters.
* ``narrow`` avoids the shuffle, for up to a million keys.
* ``apply_bloom_filter`` avoids most of the shuffle, for up to tens of millions of keys.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    concat_ws,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

# About 60 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000

# About 80 MB as a hash table. Exceeding its capacity only raises the false positive rate.
BLOOM_WORDS = 1 << 21

# With more comparisons than this, the scan's generated code gets too long for the JVM to compile.
MAX_RANGES = 32

# Up to this many keys also get an IN list, which Parquet's Bloom filters require.
MAX_IN_LIST_KEYS = 500

# Maximum number of key groups used to build ranges, regardless of the number of keys.
MAX_GROUPS = 50_000


class KeyGroup(NamedTuple):
    """The minimum key, maximum key and row count for keys that share a prefix."""

    first: str
    last: str
    rows: int


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prefilter ``rows``, using data skipping on files sorted by the last column of ``keys``.

    ``rows`` is never shuffled: if there are too many keys to broadcast, a Bloom filter is used instead.
    """
    predicate, count = build_key_predicate(keys)
    candidates = rows.filter(predicate)
    return (
        narrow(candidates, keys, broadcast_keys, count)
        if count <= broadcast_keys
        else apply_bloom_filter(candidates, keys)
    )


def build_key_predicate(
    keys: DataFrame, max_groups: int = MAX_GROUPS
) -> tuple[Column, int]:
    """Return a compact predicate matching all non-null values in the last column of ``keys``, and their count.

    The predicate is a union of string ranges, split at the widest gaps between keys. This works for any key
    format: recent serial numbers form a range per prefix, and an old outlier gets its own. An optional
    first column identifies a few key types, among which the ranges are divided evenly.
    """
    key = col(keys.columns[-1])
    groups_by_type = _group_keys(keys, max_groups)
    ranges = [
        bounds
        for groups in groups_by_type
        for bounds in _build_key_ranges(groups, MAX_RANGES // len(groups_by_type))
    ]
    predicate = reduce(
        or_, (key.between(lower, upper) for lower, upper in ranges), lit(False)
    )
    groups = [group for groups in groups_by_type for group in groups]
    if len(groups) <= MAX_IN_LIST_KEYS and all(
        group.first == group.last for group in groups
    ):
        predicate &= key.isin([group.first for group in groups])
    return predicate, sum(group.rows for group in groups)


def _group_keys(keys: DataFrame, max_groups: int) -> list[list[KeyGroup]]:
    """Return sorted groups per key type, starting from full keys and shortening prefixes to fit ``max_groups``."""
    *key_type, key = keys.columns
    keys = keys.filter(col(key).isNotNull()).select(
        concat_ws("", *key_type).alias("kind"), col(key).alias("key")
    )
    prefix = col("key")
    while True:
        stats = keys.groupBy("kind", prefix.alias("prefix")).agg(
            F.min("key"), F.max("key"), F.count("*")
        )
        stats = stats.drop("prefix").limit(max_groups + 1).toArrow()
        groups_by_type = defaultdict(list)
        for key_type, *group in sorted(zip(*stats.to_pydict().values(), strict=True)):
            groups_by_type[key_type].append(KeyGroup(*group))
        if len(stats) <= max_groups:
            return list(groups_by_type.values())
        for key_type, groups in groups_by_type.items():
            if len(groups) > (
                max_prefixes := max(1, max_groups // 50 // len(groups_by_type))
            ):
                shortened = substring(
                    "key",
                    1,
                    _find_prefix_length(
                        [group.first for group in groups], max_prefixes
                    ),
                )
                prefix = when(col("kind") == key_type, shortened).otherwise(prefix)


def _find_prefix_length(keys: Sequence[str], limit: int) -> int:
    """Return the longest prefix length that yields at most ``limit`` distinct prefixes."""
    lengths = range(1, max(map(len, keys)) + 1)
    return bisect_right(
        lengths, limit, key=lambda length: len({key[:length] for key in keys})
    )


def _build_key_ranges(groups: Sequence[KeyGroup], limit: int) -> list[tuple[str, str]]:
    def to_int(key: str) -> int:
        return int.from_bytes(key.encode()[:64].ljust(64, b"\0"))

    splits = nlargest(
        limit - 1,
        range(1, len(groups)),
        key=lambda i: to_int(groups[i].first) - to_int(groups[i - 1].last),
    )
    return [
        (groups[start].first, groups[stop - 1].last)
        for start, stop in pairwise([0, *sorted(splits), len(groups)])
    ]


def narrow(
    rows: DataFrame,
    keys: DataFrame,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
    count: int | None = None,
) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on a hash of the key columns. Collisions may cause rare false positives.

    Up to ``broadcast_keys`` key hashes are broadcast, and ``rows`` is filtered during the scan;
    above that, both sides are shuffled. Unless the caller provides ``count``,
    ``keys`` should be cheap to count.
    """
    key_hash = xxhash64(*keys.columns)
    hashed_keys = keys.select(key_hash.alias("wanted"))
    count = keys.count() if count is None else count
    hashed_keys = (
        broadcast(hashed_keys)
        if count <= broadcast_keys
        else hashed_keys.distinct().hint("merge")
    )
    return (
        rows.withColumn("fingerprint", key_hash)
        # A null-safe join gets dedicated shuffles, so AQE can split a skewed partition.
        .join(
            hashed_keys, col("fingerprint").eqNullSafe(col("wanted")), "left_semi"
        ).drop("fingerprint")
    )


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, words: int = BLOOM_WORDS
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter on the columns of ``keys``. Nulls match, and ``rows`` is not shuffled.

    The filter is built at query time as a table of at most ``words`` 64-bit words. The high bits
    of a key's hash select a word, and four groups of its low bits each set one bit in that word.
    """
    return split_by_keys(rows, keys, words)[0]


def split_by_keys(
    rows: DataFrame, keys: DataFrame, words: int = BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by Bloom filter into possible matches and definite non-matches. Equal keys stay together."""
    hash_col = col("fingerprint")
    hash_expr = xxhash64(*keys.columns)
    word_index = shiftrightunsigned(hash_col, 24) % words
    bit_positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = (
        keys.select(hash_expr.alias("fingerprint"))
        .groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
    )
    might_contain = (word_index == col("word")) & (
        bitwise_not("bits").bitwiseAND(mask) == 0
    )
    probes, bloom = rows.withColumn("fingerprint", hash_expr), broadcast(bloom)
    candidates, unmatched = (
        probes.join(bloom, might_contain, how).drop("fingerprint")
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched
