"""Extract personal names from a corpus.

Candidate names are detected by context (a title, a common given name) or by pattern alone (``Word Word``,
``Word, Given``). Corpus-wide statistics then resolve what a single text cannot: which candidates are common
words (often written in lower case), and the kind of each name. Known names are then matched in every text.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from orderlake.llm.arrays import run_start_mask
from orderlake.llm.bloom import build_bloom_filter, probe_bloom_filter
from orderlake.llm.names import (
    DETERMINERS,
    HAN_SURNAMES,
    HAN_TITLES,
    PLACE_WORDS,
    SCRIPTS,
    SURNAME_ENDING,
    TITLES,
)
from orderlake.llm.rows import add_computed_columns, iter_slices
from orderlake.llm.words import extract_cased_words
from orderlake.sinks.scratch import Scratch

# A word is common if at least this fraction of its occurrences, counted once per text, is in lower case.
COMMON_WORD_RATIO = 0.2

GENDERED_KINDS = ("female_name", "male_name")

# Count words in slices of up to 1 MB: large enough for most words to repeat, small enough to keep memory low.
_COUNTING_SLICES = 8
# A task flushes its partial counts once it holds this many values (about 50 MB).
_MAX_COUNTER_SIZE = 250_000
_SPARK_HASH_SEED = 42
_FULL_NAMES_SCHEMA = (
    "array<struct<parts: array<struct<value: string, kind: string>>, certain: boolean>>"
)

_GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind in GENDERED_KINDS
    for name in getattr(script, kind).split()
}
_KIND_BY_TITLE = {title: kind for kind, titles in TITLES.items() for title in titles}
_ANY_TITLE = "|".join(_KIND_BY_TITLE)
_ANY_HAN_TITLE = "|".join(HAN_TITLES)
_PARTICLE = "van|von|da|dos"
_NAME_WORD = (
    rf"(?!(?:{_ANY_TITLE})\b)" + r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?\b"
)
_NAME_PHRASE = regex.compile(
    rf"""\b (?:(?P<title>{_ANY_TITLE})\.?[ ]){{0,3}} (?P<part>{_NAME_WORD})
         (?: [ ] (?:\p{{Lu}}\.[ ])? (?:(?:{_PARTICLE})[ ])? (?P<part>{_NAME_WORD}) )*+
         (?: (?= ,[ ] (?P<after_comma>{_NAME_WORD}) (?![ ]\p{{Lu}}\p{{Ll}}) ) )?""",
    regex.VERBOSE,
)
_AFTER_DETERMINER = regex.compile(
    rf"(?<=\b(?i:{'|'.join(DETERMINERS)})[ ](?:\p{{Lu}}+[ ])?)"
)
_UPPERCASE_START = regex.compile(r"\p{Lu}[\w'-]*+")
_CAPITALISED = regex.compile(
    rf"\b(?:{_NAME_WORD}|(?:O')?\p{{Lu}}{{2,}}+(?:-\p{{Lu}}{{2,}}+)?\b)"
)
_HAN_TITLED = regex.compile(
    rf"(?P<name>[{HAN_SURNAMES}]\p{{Han}}{{0,2}}?)(?P<title>{_ANY_HAN_TITLE})"
)
_HAN_NAME = regex.compile(rf"[{HAN_SURNAMES}]\p{{Han}}{{1,2}}")
_STEM = regex.compile(f"(.{{2,}}?)(?:{SURNAME_ENDING})?")

# Cheap prefilter for Arrow's fast regex engine. It must match every text that contains a candidate full name.
_NAME_PREFILTER = rf"\p{{Lu}}\p{{Ll}}+,? (?:(?:{_PARTICLE}) )?\p{{Lu}}|(?:{_ANY_TITLE})\.? |{_ANY_HAN_TITLE}"


class FullName(NamedTuple):
    """The value and kind of each part of a name. ``certain`` is False if it was detected by pattern alone."""

    parts: list[tuple[str, str]]
    certain: bool


class NameOccurrence(NamedTuple):
    """A span that may match the known name ``value``. ``certain`` is True if context in the same text confirms it."""

    start: int
    stop: int
    value: str
    certain: bool


def extract_known_names(texts_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``value``, ``kind`` and ``everyday`` (common word) flag of each name in a non-null ``text`` column.

    A name detected by pattern alone is accepted only if none of its parts is a common word. Gendered kinds take
    precedence over positional ones, then the kind seen in the most distinct phrases, then the last alphabetically.
    """
    matches_df = add_computed_columns(
        texts_df,
        col("text"),
        {"found": _FULL_NAMES_SCHEMA},
        lambda texts: [find_full_names(texts)],
    )
    phrases_df = (
        matches_df.select(inline("found"))
        .distinct()
        .withColumn("phrase", xxhash64("parts", "certain"))
    )
    parts_df = scratch.keep(phrases_df.select("phrase", "certain", inline("parts")))
    if parts_df.isEmpty():
        return parts_df.select("value", "kind", lit(False).alias("everyday"))

    count_batches = partial(
        _count_case_batches,
        wanted=build_name_filter(parts_df.select("value").distinct()),
    )
    usage_df = (
        texts_df.mapInArrow(
            count_batches, "value string, lower_uses bigint, uses bigint"
        )
        .groupBy("value")
        .agg(
            (F.sum("lower_uses") >= COMMON_WORD_RATIO * F.sum("uses")).alias("everyday")
        )
        .withColumnRenamed("value", "counted")
    )
    # A null-safe join gets its own shuffles, so AQE can split partitions skewed by a very common name.
    parts_df = parts_df.join(usage_df, col("value").eqNullSafe(col("counted")), "left")
    parts_df = scratch.keep(parts_df.fillna({"everyday": False}))
    rejected_df = parts_df.filter(col("everyday") & ~col("certain")).select("phrase")
    kind_counts_df = (
        parts_df.join(rejected_df, "phrase", "left_anti")
        .groupBy("value", "everyday", "kind")
        .count()
    )
    rank_key = struct(col("kind").isin(*GENDERED_KINDS), "count", "kind")
    return scratch.keep(
        kind_counts_df.groupBy("value", "everyday").agg(
            F.max(rank_key)["kind"].alias("kind")
        )
    )


def build_name_filter(names_df: DataFrame) -> Broadcast:
    """Build a broadcast Bloom filter of the ``value`` column for ``find_name_occurrences``."""
    return build_bloom_filter(names_df.select(xxhash64("value")))


def _probe_name_filter(values: Sequence[str], wanted: np.ndarray) -> list[int]:
    hashes = np.array(
        [xxh64_intdigest(value.encode(), _SPARK_HASH_SEED) for value in values],
        np.uint64,
    )
    return probe_bloom_filter(hashes, wanted).tolist()


def _count_case_batches(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    text_slices = (
        text_slice
        for batch in batches
        for text_slice in iter_slices(batch["text"], _COUNTING_SLICES)
    )
    for lower_counts, total_counts in aggregate_case_counts(text_slices, wanted.value):
        columns = [
            list(total_counts),
            [lower_counts[value] for value in total_counts],
            list(total_counts.values()),
        ]
        yield pa.record_batch(columns, ["value", "lower_uses", "uses"])


def aggregate_case_counts(
    text_slices: Iterable[pa.Array],
    wanted: np.ndarray,
    max_values: int = _MAX_COUNTER_SIZE,
) -> Iterator[tuple[Counter[str], Counter[str]]]:
    """Yield each value's lower-case and total counts, aggregated over slices of a text column.

    Frequent words occur in every slice, so per-slice output would grow as slices times names. Partial counts
    are flushed early only on reaching ``max_values`` distinct values, and they sum to the same totals.
    """
    lower_counts, total_counts = Counter(), Counter()
    for text_slice in text_slices:
        for value, is_lower, doc_count in count_cases(text_slice, wanted):
            total_counts[value] += doc_count
            lower_counts[value] += doc_count if is_lower else 0
        if len(total_counts) >= max_values:
            yield lower_counts, total_counts
            lower_counts, total_counts = Counter(), Counter()
    if total_counts:
        yield lower_counts, total_counts


def count_cases(texts: pa.Array, wanted: np.ndarray) -> list[tuple[str, bool, int]]:
    """Return ``(value, is_lower, doc_count)`` for each spelling of a value that passes the Bloom filter ``wanted``."""
    words, row_indices = extract_cased_words(texts.to_pylist())
    vocab = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    word_ids = words.indices.to_numpy()
    matches = _filter_name_variants(vocab, wanted)
    row_word_keys = np.sort(
        (row_indices * len(vocab) + word_ids)[
            np.isin(word_ids, [word_id for word_id, _ in matches])
        ]
    )
    doc_counts = np.bincount(row_word_keys[run_start_mask(row_word_keys)] % len(vocab))
    return [
        (value, vocab[word_id][0].islower(), int(doc_counts[word_id]))
        for word_id, value in matches
    ]


def _filter_name_variants(
    words: Sequence[str], wanted: np.ndarray
) -> list[tuple[int, str]]:
    """Return (word index, variant) for each name variant that passes the filter. Only non-ASCII words are stemmed."""
    stems = [
        (index, stem)
        for index, word in enumerate(words)
        if not word.isascii()
        for stem in _name_variants(word)[1:]
    ]
    variants = [*map(str.lower, words), *(stem for _, stem in stems)]
    matched_indices = _probe_name_filter(variants, wanted)
    return [
        (index, variants[index]) if index < len(words) else stems[index - len(words)]
        for index in matched_indices
    ]


def find_full_names(texts: pa.Array) -> list[list[FullName]]:
    """Return the candidate full names in each text."""
    candidate_mask = pc.match_substring_regex(texts, _NAME_PREFILTER).to_pylist()
    return [
        list(_iter_full_names(text.as_py())) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask, strict=True)
    ]


def _iter_full_names(text: str) -> Iterator[FullName]:
    for phrase in _NAME_PHRASE.finditer(text):
        words, titles = [
            part.lower() for part in phrase.captures("part")
        ], phrase.captures("title")
        after_comma = (phrase["after_comma"] or "").lower()
        given_index = next(
            (index for index, word in enumerate(words[:-1]) if word in _GIVEN_NAMES),
            None,
        )
        if titles:
            yield FullName(
                _label_name_parts(words[:3], _KIND_BY_TITLE[titles[0]]), True
            )
        elif PLACE_WORDS.intersection(words):
            continue
        elif given_index is not None:
            yield FullName(
                _label_name_parts(words[given_index : given_index + 3]), True
            )
        elif words[0] in DETERMINERS or _AFTER_DETERMINER.match(text, phrase.start()):
            continue
        elif len(words) == 1 and after_comma in _GIVEN_NAMES:
            yield FullName(_label_name_parts([after_comma, *words]), False)
        # The first of three words may just start a sentence. More than three words are treated as a headline.
        elif len(set(words)) == len(words) and len(words) in (2, 3):
            yield from (
                FullName(_label_name_parts(words[start:]), False)
                for start in range(len(words) - 1)
            )
    for match in _HAN_TITLED.finditer(text):
        name = match["name"]
        yield FullName(
            [(name, HAN_TITLES[match["title"]] if len(name) > 1 else "surname")], True
        )


def _label_name_parts(
    words: Sequence[str], given_kind: str = "given_name"
) -> list[tuple[str, str]]:
    kinds = [
        *(_GIVEN_NAMES.get(word, given_kind) for word in words[:-1]),
        _GIVEN_NAMES.get(words[-1], "surname"),
    ]
    return [
        (_name_variants(word)[-1] if kind == "surname" else word, kind)
        for word, kind in zip(words, kinds, strict=True)
    ]


def _name_variants(word: str) -> tuple[str, ...]:
    """Return the lower-cased word, plus its stem if it ends like an inflected surname."""
    value = word.lower()
    stem = value if value.isascii() or len(value) < 3 else _STEM.fullmatch(value)[1]
    return (value,) if stem == value else (value, stem)


def find_name_occurrences(
    texts: pa.Array, wanted: np.ndarray
) -> list[list[NameOccurrence]]:
    """Return each text's capitalised words and Chinese names that pass the Bloom filter. Spans may overlap."""
    text_list = texts.to_pylist()
    occurrences = [[] for _ in text_list]
    row_indices = _find_candidate_texts(text_list, wanted)
    for row_index, full_names in zip(
        row_indices,
        find_full_names(texts.take(pa.array(row_indices, pa.int64()))),
        strict=True,
    ):
        confirmed_names = {
            value for parts, certain in full_names if certain for value, _ in parts
        }
        spans = list(_iter_candidate_spans(text_list[row_index]))
        matched_spans = (
            spans[index]
            for index in _probe_name_filter([value for *_, value in spans], wanted)
        )
        occurrences[row_index] = [
            NameOccurrence(start, stop, value, value in confirmed_names)
            for start, stop, value in matched_spans
        ]
    return occurrences


def _find_candidate_texts(texts: Sequence[str], wanted: np.ndarray) -> list[int]:
    """Return the indices of texts that may contain a known name, probing each distinct capitalised word only once."""
    capitalised_words = [set(_UPPERCASE_START.findall(text)) for text in texts]
    distinct_words = list(set().union(*capitalised_words))
    candidates = {
        distinct_words[index]
        for index, _ in _filter_name_variants(distinct_words, wanted)
    }
    # A name may be any part of a word with a hyphen or an apostrophe.
    candidates.update(word for word in distinct_words if "-" in word or "'" in word)
    return [
        row_index
        for row_index, text in enumerate(texts)
        if not candidates.isdisjoint(capitalised_words[row_index])
        or (not text.isascii() and _HAN_NAME.search(text))
    ]


def _iter_candidate_spans(text: str) -> Iterator[tuple[int, int, str]]:
    for word in _CAPITALISED.finditer(text):
        variants = _name_variants(word[0])
        yield from (
            (word.start(), word.end() - len(variants[0]) + len(variant), variant)
            for variant in variants
        )
    for name in _HAN_NAME.finditer(text, overlapped=True):
        lengths = [1] if name[0][1:] in HAN_TITLES else range(2, len(name[0]) + 1)
        yield from (
            (name.start(), name.start() + length, name[0][:length])
            for length in lengths
        )
