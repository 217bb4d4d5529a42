"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile ranks the most frequent
character n-grams of a text or language. Each text is assigned the language whose profile has the smallest
out-of-place distance to its own.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    crc32,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from orderlake.llm.arrays import runs
from orderlake.llm.rows import (
    add_computed_columns,
    iter_slices,
    temp_column_name,
    sanitise_text,
)
from orderlake.llm.words import LETTERS, fold

UNDETERMINED = "und"

# Four 16-bit characters are packed into one uint64. Shorter n-grams are padded with U+FFFF.
MAX_NGRAM_LENGTH = 4
_PADDING_MASKS = np.array(
    [[(1 << 16 * pad_length) - 1] for pad_length in reversed(range(MAX_NGRAM_LENGTH))],
    np.uint64,
)
_SPACE_UNIGRAM = _PADDING_MASKS[0, 0]
_PARTS_PER_LANGUAGE = 32
_LETTER = regex.compile(r"\p{L}")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles trained on a 75% split chosen by the id's checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    profiles = train_profiles(docs.filter(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def count_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character 1- to 4-grams and their counts, sorted by length, then alphabetically.

    Case is ignored, and each run of separators between words counts as one space. N-grams never span texts.
    """
    codes, bounds = fold(texts, LETTERS, padding=MAX_NGRAM_LENGTH)
    keep_mask = (codes[1:] | codes[:-1]) != 0
    keep_mask[bounds[1:, None] - np.arange(2, MAX_NGRAM_LENGTH + 1)] = True
    codes = codes[1:][keep_mask]
    padded = np.zeros(len(codes) + MAX_NGRAM_LENGTH, np.uint64)
    # The rare letters above U+FFFF share codes in the surrogate range, which never occurs in the text.
    padded[1 : len(codes) + 1] = np.where(codes > 0xFFFF, 0xD800 | codes & 0x7FF, codes)
    bigrams = padded[:-1] << 16 | padded[1:]
    fourgrams = np.sort((bigrams[:-2] << 32 | bigrams[2:])[bigrams[:-2] != 0])
    starts, counts = runs(fourgrams)
    # Sorting also makes equal prefixes contiguous, so one sort is enough to count every n-gram length.
    ngrams = (fourgrams[starts] | _PADDING_MASKS).ravel()
    starts, _ = runs(ngrams)
    ngrams = ngrams[starts]
    counts = np.add.reduceat(np.concatenate([counts] * MAX_NGRAM_LENGTH), starts)
    return ngrams[ngrams != _SPACE_UNIGRAM], counts[ngrams != _SPACE_UNIGRAM]


class LanguageProfiles:
    """Per-language profiles of up to ``size`` top n-grams, in descending order of frequency."""

    def __init__(self, ranked_ngrams: Mapping[str, np.ndarray], size: int):
        self.languages = sorted(ranked_ngrams)
        self.size = size
        # The maximum uint64 is a sentinel, never a valid n-gram. Its rank row is used for out-of-vocabulary n-grams.
        self._grams = np.unique(
            np.concatenate([*ranked_ngrams.values(), [np.iinfo(np.uint64).max]])
        )
        self._ranks = np.full(
            (len(self._grams), len(ranked_ngrams)), 2 * size, np.int32
        )
        for i, language in enumerate(self.languages):
            self._ranks[self._grams.searchsorted(ranked_ngrams[language]), i] = (
                np.arange(len(ranked_ngrams[language]))
            )

    def closest(self, text: str, max_ngrams: int) -> tuple[str, float]:
        """Return the best-matching language and its score."""
        scores, num_compared = self.scores(text, max_ngrams)
        return (
            (self.languages[scores.argmax()], float(scores.max()))
            if num_compared
            else (UNDETERMINED, 0.0)
        )

    def scores(self, text: str, max_ngrams: int) -> tuple[np.ndarray, int]:
        """Return per-language scores (1 - normalised out-of-place distance) and the number of n-grams compared."""
        if not self.languages or not _LETTER.search(text):
            return np.zeros(len(self.languages)), 0
        ngrams, counts = count_ngrams([text])
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: min(max_ngrams, self.size)]
        ]
        row_indices = self._grams.searchsorted(top_ngrams)
        row_indices[self._grams[row_indices] != top_ngrams] = -1
        rank_diffs = np.abs(
            self._ranks[row_indices]
            - np.arange(len(top_ngrams), dtype=np.int32)[:, None]
        )
        return 1 - np.minimum(rank_diffs, self.size).sum(axis=0) / (
            len(top_ngrams) * self.size
        ), len(top_ngrams)


@dataclass(frozen=True)
class RecognitionThresholds:
    """Thresholds for accepting a text as one of the trained languages.

    Random letters and base64 share unigrams and bigrams with any profile in the same script, so they score just
    below ``min_score``. A related language scores higher, but about equally for its top two candidates. Below
    ``sure_score``, the best language must therefore lead by ``margin``, scaled down for texts with few n-grams.

    Languages closely related to a trained one score near these thresholds. Training on diverse texts raises all
    scores, so tune ``sure_score`` on your own held-out data.
    """

    min_score: float = 0.3
    sure_score: float = 0.5
    margin: float = 0.075
    text_grams: int = 300

    def accepts(self, profiles: LanguageProfiles, text: str) -> bool:
        scores, num_compared = profiles.scores(text, self.text_grams)
        *_, runner_up, best = sorted([0.0, 0.0, *scores.tolist()])
        meets_margin = best - runner_up >= self.margin * num_compared / self.text_grams
        return best >= (self.min_score if meets_margin else self.sure_score)


def train_profiles(
    examples: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    size: int = 1000,
    max_languages: int = 250,
) -> LanguageProfiles:
    """Count the n-grams of all examples and keep the ``size`` most frequent per language.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time they occur.
    Counts are pre-aggregated within each task before the shuffle. Only the profiles are collected to the
    driver. Raises ``ValueError`` if there are more than ``max_languages`` of them.
    """
    labelled = examples.select(
        col(language_column).cast("string").alias("lang"),
        sanitise_text(text_column).alias("text"),
    )
    counts = labelled.dropna(subset="lang").mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    ranked = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Rank within salted partitions first, so the final task for a language only sees the top n-grams of each.
    salt = pmod(xxhash64("gram"), lit(_PARTS_PER_LANGUAGE))
    for window_spec in (Window.partitionBy("lang", salt), Window.partitionBy("lang")):
        rank = row_number().over(window_spec.orderBy(desc("n"), "gram"))
        ranked = ranked.withColumn("rank", rank).filter(col("rank") <= size)
    profiles = ranked.groupBy("lang").agg(
        array_sort(collect_list(struct("rank", "gram")))["gram"].alias("grams")
    )
    rows = profiles.orderBy("lang").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"{language_column} names more than {max_languages} languages")
    return LanguageProfiles(
        {row.lang: np.array(row.grams, np.int64).view(np.uint64) for row in rows}, size
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunk_counts = (
                count_ngrams(chunk.to_pylist()) for chunk in iter_slices(texts)
            )
            table = pa.concat_tables(
                pa.table({"gram": ngrams.view(np.int64), "n": n})
                for ngrams, n in chunk_counts
            )
            for totals in (
                table.group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
                .to_batches()
            ):
                columns = {
                    "lang": pa.repeat(language, len(totals)),
                    "gram": totals["gram"],
                    "n": totals["n_sum"],
                }
                yield pa.record_batch(columns)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    max_ngrams: int = 300,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any with the same names. Only the text column is read.

    N-grams are counted over the full text, and the ``max_ngrams`` most frequent are compared. Scores range
    from 0 (none are in the language's profile) to 1 (identical ranks). Ties are broken by language name.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    No shuffle is needed: each input row, including duplicates, produces one output row, and empty input
    produces empty output.
    """

    def predict(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(profiles.closest(text, max_ngrams) for text in texts.to_pylist()),
                strict=True,
            )
        )

    return add_computed_columns(
        docs,
        sanitise_text(text_column),
        {"lang_pred": "string", "score": "double"},
        predict,
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    thresholds: RecognitionThresholds = RecognitionThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose full text is recognised as one of the trained languages.

    Texts that are null or have no letters are always dropped. If ``profiles`` is empty there is nothing to compare
    against, so all other rows are kept. No shuffle is needed: duplicates are preserved, and empty input produces
    empty output.
    """
    if not profiles.languages:
        return docs.filter(sanitise_text(text_column).rlike(_LETTER.pattern))

    def check_languages(texts: pa.Array) -> list[list[bool]]:
        return [[thresholds.accepts(profiles, text) for text in texts.to_pylist()]]

    flag_column = temp_column_name()
    return (
        add_computed_columns(
            docs, sanitise_text(text_column), {flag_column: "boolean"}, check_languages
        )
        .filter(col(flag_column))
        .drop(flag_column)
    )
