"""Top-k lexical search with BM25, using integer arithmetic so that scores are exact.

Documents are never shuffled. The first pass counts query terms in each document, and Spark aggregates the
counts into corpus statistics. The second pass builds an inverted index for each *segment* of a few thousand
documents and evaluates every query against its posting lists. Only each segment's top hits are shuffled.

Queries are evaluated term-at-a-time, rarest term first, with a score *accumulator* per candidate document.
Once the remaining terms cannot raise a new document to the k-th best partial score, no more accumulators are
created. The long posting lists of common terms are then probed only for existing candidates, keeping scores exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderlake.llm.arrays import sizes_to_offsets, flatten_bytes
from orderlake.llm.merging import WORD_SLICES, cut, flatten_lists
from orderlake.llm.rows import add_computed_columns, broadcast_model, sanitise_text
from orderlake.sinks.scratch import Scratch

# Approximate size of each broadcast block of queries. Every block requires its own two passes.
QUERY_BLOCK_BYTES = 4 << 20

# Lowercases ASCII letters and maps term delimiters (non-alphanumeric ASCII bytes) to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 parameters: ``k1`` in tenths and ``b`` as a percentage."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 per cent"
            )

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency component for the given length norms, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )

    def norms(self, lengths: list[int], num_docs: int, terms: int) -> np.ndarray:
        """Return document length norms as percentages, using Python integers to avoid overflow.

        Lengths are normalised against the corpus average, ``terms / num_docs``.
        """
        b = self.b_percent
        return np.array(
            [100 - b + b * length * num_docs // terms for length in lengths], np.int64
        )


def idf_weight(doc_freq: int, num_docs: int) -> int:
    """Return the inverse document frequency (IDF) in thousandths."""
    return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))


class Query(NamedTuple):
    """A query's distinct term ids, rarest first, each weighted by IDF times query term frequency."""

    terms: np.ndarray
    weights: np.ndarray


class Segment:
    """Inverted index over a batch of documents. Posting lists are sorted by zero-based document index."""

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        impacts: np.ndarray,
        vocabulary_size: int,
    ):
        """Build the index from flattened arrays of each document's distinct ``terms`` and their ``impacts``."""
        order = (
            np.sort(terms.astype(np.int64) << 32 | np.arange(len(terms))) & 0xFFFFFFFF
        )
        self.size = len(offsets) - 1
        self._documents = np.repeat(np.arange(self.size), np.diff(offsets))[order]
        self._impacts = impacts[order]
        self._bounds = sizes_to_offsets(
            np.bincount(terms, minlength=vocabulary_size)
        ).tolist()
        self._ceilings = np.zeros(vocabulary_size, np.int64)
        np.maximum.at(self._ceilings, terms, impacts)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        start, stop = self._bounds[term : term + 2]
        return self._documents[start:stop], self._impacts[start:stop]

    def best(
        self, query: Query, k: int, floor: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents scoring at least ``floor`` and their scores, breaking ties by lowest index."""
        max_scores = query.weights * self._ceilings[query.terms]
        can_contribute = max_scores > 0
        # Upper bound on the combined score of each term and all subsequent terms.
        upper_bounds = np.cumsum(max_scores[can_contribute][::-1])[::-1]
        query_terms = list(
            zip(
                query.terms[can_contribute].tolist(),
                query.weights[can_contribute].tolist(),
                upper_bounds.tolist(),
                strict=True,
            )
        )
        candidates, scores, num_processed = self.open_accumulators(
            query_terms, k, floor
        )
        for term, weight, upper_bound in query_terms[num_processed:]:
            floor = max(floor, _kth_greatest(scores, k))
            is_competitive = scores + upper_bound >= floor
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            if not len(candidates):
                break
            posting_docs, impacts = self.postings(term)
            positions = np.minimum(
                posting_docs.searchsorted(candidates), len(posting_docs) - 1
            )
            scores += (
                weight * impacts[positions] * (posting_docs[positions] == candidates)
            )
        order = np.argsort(-scores, kind="stable")[:k]
        order = order[scores[order] >= floor]
        return candidates[order], scores[order]

    def open_accumulators(
        self, query_terms: list[tuple[int, int, int]], k: int, floor: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Scan full posting lists while an unseen document could still tie the k-th best score.

        Returns the candidate documents, their partial scores, and the number of terms processed.
        """
        scores = np.zeros(self.size, np.int64)
        num_processed = 0
        for term, weight, upper_bound in query_terms:
            if upper_bound < floor or np.count_nonzero(scores > upper_bound) >= k:
                break
            posting_docs, impacts = self.postings(term)
            scores[posting_docs] += weight * impacts
            num_processed += 1
        candidates = np.flatnonzero(scores)
        return candidates, scores[candidates], num_processed


def _kth_greatest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts, returning a flat array of terms and each text's offsets into it.

    A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """
    data, offsets = flatten_bytes(texts)
    case_folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    is_term_byte = case_folded != 0
    follows_term_byte = np.append(False, is_term_byte)
    follows_term_byte[offsets] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]
    terms = cut(
        case_folded[is_term_byte],
        np.flatnonzero(np.append(is_term_start[is_term_byte], True)),
    )
    return terms, np.flatnonzero(is_term_start).searchsorted(offsets)


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Return each text's length in terms, its distinct in-vocabulary term ids, and their frequencies."""
    terms, text_offsets = split_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    lengths = np.diff(text_offsets)
    doc_term_keys = np.repeat(np.arange(len(texts)) << 32, lengths) | term_ids
    keys, counts = np.unique(doc_term_keys[term_ids >= 0], return_counts=True)
    offsets = keys.searchsorted(np.arange(len(text_offsets)) << 32)
    return lengths, *(
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (keys, counts)
    )


@dataclass(frozen=True)
class _Ranker:
    """A block of queries and the corpus statistics a task needs to score them."""

    queries: list[Query]
    vocabulary_size: int
    documents: int
    terms: int
    scoring: Bm25
    k: int

    def rank(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each batch as a segment, pruning with each query's k-th best score so far in this task."""
        top_scores = [np.zeros(0, np.int64)] * len(self.queries)
        for batch in filter(len, batches):
            batch = batch.sort_by("id")
            terms, offsets = flatten_lists(batch["terms"])
            norms = self.scoring.norms(
                batch["length"].to_pylist(), self.documents, self.terms
            )
            impacts = self.scoring.impacts(
                flatten_lists(batch["counts"])[0], np.repeat(norms, np.diff(offsets))
            )
            segment = Segment(terms, offsets, impacts, self.vocabulary_size)
            hits = []
            for query_index, query in enumerate(self.queries):
                doc_indices, scores = segment.best(
                    query,
                    self.k,
                    max(1, _kth_greatest(top_scores[query_index], self.k)),
                )
                top_scores[query_index] = np.sort(
                    np.append(top_scores[query_index], scores)
                )[-self.k :]
                hits.append(
                    (np.full(len(scores), query_index, np.int32), doc_indices, scores)
                )
            query_indices, doc_indices, scores = map(
                np.concatenate, zip(*hits, strict=True)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "query": query_indices,
                    "score": scores,
                }
            )


def search(
    docs_df: DataFrame,
    queries_df: DataFrame,
    scratch: Scratch,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    id_column: str = "doc_id",
    query_id_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents with a positive BM25 score for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by
    ascending id, nulls last. Document rows are not deduplicated. Identical query rows are deduplicated, and
    different query texts with the same id are ranked separately.

    Null or empty text has no terms: such documents are excluded from all statistics, and such queries match
    nothing. Text is never truncated. If either input is empty, so is the result. No other columns are read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus_df = docs_df.select(
        col(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    query_texts_df = queries_df.select(
        col(query_id_column).alias("query_id"), sanitise_text(text_column).alias("text")
    )
    query_texts_df = scratch.keep(query_texts_df.distinct())
    # Add a fixed per-query overhead, since even short queries use memory.
    num_blocks = (
        query_texts_df.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64("query_id", "text"), lit(num_blocks))
    result_dfs = (
        _search_block(
            corpus_df, query_texts_df.filter(block_id == i), scratch, k, scoring
        )
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, result_dfs)


def _search_block(
    corpus_df: DataFrame, queries_df: DataFrame, scratch: Scratch, k: int, scoring: Bm25
) -> DataFrame:
    spark = corpus_df.sparkSession
    query_table = queries_df.toArrow()
    query_texts = query_table["text"].combine_chunks()
    vocabulary = split_terms(query_texts)[0].unique()
    vocabulary_bc = broadcast_model(spark, vocabulary)
    computed_schema = {
        "length": "bigint",
        "terms": "array<int>",
        "counts": "array<int>",
    }
    term_counts_df = add_computed_columns(
        corpus_df,
        col("text"),
        computed_schema,
        lambda texts: _count_terms(texts, vocabulary_bc.value),
        WORD_SLICES,
    )
    with Scratch(spark) as block_scratch:
        forward_index_df = block_scratch.keep(term_counts_df.drop("text"))
        num_docs, total_terms = forward_index_df.agg(
            count_if(col("length") > 0), F.sum("length")
        ).first()
        idf_weights = np.zeros(len(vocabulary), np.int64)
        for term, doc_freq in (
            forward_index_df.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .collect()
        ):
            idf_weights[term] = idf_weight(doc_freq, num_docs)

        weighted_queries = _weighted_queries(query_texts, vocabulary, idf_weights)
        ranker_bc = broadcast_model(
            spark,
            _Ranker(
                weighted_queries, len(vocabulary), num_docs, total_terms, scoring, k
            ),
        )
        schema = (
            StructType([forward_index_df.schema["id"]])
            .add("query", "integer")
            .add("score", "long")
        )
        hits_df = forward_index_df.filter(size("terms") > 0).mapInArrow(
            lambda batches: ranker_bc.value.rank(batches), schema
        )
        query_lookup = pa.table(
            {
                "query_id": query_table["query_id"],
                "query": np.arange(len(query_table), dtype=np.int32),
            }
        )
        query_lookup_df = spark.createDataFrame(
            query_lookup,
            StructType([queries_df.schema["query_id"]]).add("query", "integer"),
        )
        # Spark applies the rank limit before the shuffle, so each task emits at most k rows per query.
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), asc_nulls_last("id"))
        )
        ranked_df = (
            hits_df.withColumn("rank", rank)
            .filter(col("rank") <= k)
            .join(broadcast(query_lookup_df), "query")
        )
        return scratch.keep(
            ranked_df.select("query_id", "rank", col("id").alias("doc_id"), "score")
        )


def _weighted_queries(
    texts: pa.Array, vocabulary: pa.Array, idf_weights: np.ndarray
) -> list[Query]:
    queries = []
    for terms, counts in zip(*_count_terms(texts, vocabulary)[1:], strict=True):
        terms = terms.values.to_numpy()
        counts = counts.values.to_numpy()
        idf_order = np.argsort(-idf_weights[terms], kind="stable")
        queries.append(
            Query(terms[idf_order], (idf_weights[terms] * counts)[idf_order])
        )
    return queries


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents per benchmark item, for reviewing paraphrased benchmark contamination."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.read.parquet(f"{folder}/benchmark.parquet")
    return search(docs_df, benchmark_df, Scratch(spark)).withColumnRenamed(
        "query_id", "item_id"
    )
