"""A bag-of-subwords toxicity classifier.

Based on Joulin et al., "Bag of tricks for efficient text classification" (2017). A text is represented as
the bag of its words' character n-grams. Their embeddings are averaged and fed to a linear softmax layer, and
both are trained jointly. A misspelt word retains most of its n-grams, so the model is robust to misspellings.

In a long text, a few toxic terms are diluted by thousands of n-grams that a small training set would overfit.
The L2 norm of each embedding is therefore penalised (group lasso), which leaves most of them at zero. Weights
are constrained to be non-negative, so benign words cannot cancel out toxic ones.

Training uses a working-set method. Spark computes the gradient for all hash buckets. Those whose gradient
exceeds the penalty join the *working set*, whose embeddings are then fitted together with the output layer.
This repeats until no more buckets qualify.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, desc, lit, sqrt, xxhash64

from orderlake.llm.arrays import GOLDEN_32
from orderlake.llm.merging import flatten_lists
from orderlake.llm.rows import (
    add_computed_columns,
    broadcast_model,
    iter_slices,
    sanitise_text,
)
from orderlake.llm.words import LETTERS_AND_DIGITS, fold
from orderlake.sinks.scratch import Scratch

MAX_NGRAM_LENGTH = 7
BUCKET_BITS = 22

# Pad every bag with this many zero vectors so that a single word cannot dominate the score of a very short text.
PADDING = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The loss is the mean cross-entropy plus three regularisation terms.

    ``sparsity`` is the group lasso weight on the embedding norms. ``spread`` is the L2 weight on the embeddings,
    which distributes a toxic term's signal across all its n-grams. ``output_decay`` is the L2 weight on the output
    layer and its bias. Training runs for at most ``rounds`` rounds. Each adds up to ``newcomers`` buckets with the
    highest gain to the working set, then runs ``steps`` optimiser steps.
    """

    dimensions: int = 8
    sparsity: float = 1e-6
    spread: float = 1e-9
    output_decay: float = 1e-2
    rounds: int = 6
    newcomers: int = 4096
    steps: int = 200


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the documents, split by the CRC32 of the id, and score every document's toxicity."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    classifier = train_classifier(docs.where(~col("held_out")), labels)
    return score_toxicity(docs, classifier, threshold=0.7).select(
        "doc_id", "held_out", "score", "predicted"
    )


def hash_subwords(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start offsets and hash buckets for each n-gram length from 3 up. Word boundaries count as characters."""
    hashes = (code_points[:-1] + 1) * GOLDEN_32 + code_points[1:]
    starts = np.flatnonzero(code_points[1:])
    hashes = hashes[starts]
    for offset in range(2, MAX_NGRAM_LENGTH):
        next_chars = code_points[starts + offset]
        hashes = hashes * GOLDEN_32 + next_chars
        yield starts, (hashes ^ hashes >> 15) * GOLDEN_32 >> 32 - BUCKET_BITS
        extendable = next_chars.nonzero()[0]
        starts = starts[extendable]
        hashes = hashes[extendable]


def build_ngram_bags(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram, and the padded bag size of each text."""
    code_points, offsets = fold(texts, LETTERS_AND_DIGITS)
    starts, buckets = zip(*hash_subwords(code_points), strict=True)
    counts = np.array(
        [np.diff(positions.searchsorted(offsets)) for positions in starts]
    )
    text_indices = np.repeat(
        np.tile(np.arange(len(texts)), len(counts)), counts.ravel()
    )
    return text_indices, np.concatenate(buckets), counts.sum(axis=0) + PADDING


@dataclass(frozen=True)
class Classifier:
    """A sparse model: only ``buckets`` have ``embeddings``. ``output`` is the difference of the two softmax rows."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: float

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Per-bucket log-odds. Averaging and the output layer are linear, so each embedding reduces to a scalar."""
        log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
        log_odds[self.buckets] = self.embeddings @ self.output
        return log_odds

    def forward(
        self, text_indices: np.ndarray, buckets: np.ndarray, bag_sizes: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(
            np.bincount(text_indices, self._log_odds.take(buckets), len(bag_sizes))
            / bag_sizes
            + self.bias
        )

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic, rounded so that it does not depend on batching."""
        return self.forward(*build_ngram_bags(texts)).round(9)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5000,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Classifier:
    """Train on at most ``max_per_class`` distinct texts for each of the labels 0 and 1, sampled by hash.

    Duplicate texts count as one example, which is toxic if their labels conflict. Class weights are balanced.
    Other label values, null ids and labels without a document are ignored. Training needs at least one clean
    text and two toxic ones to find common toxic features; with fewer, the model scores every text 0.5.
    """
    output = np.random.default_rng(0).uniform(size=config.dimensions)
    initial_model = Classifier(
        np.zeros(0, np.int32), np.zeros((0, config.dimensions)), output, 0.0
    )
    texts = docs.select(
        col(id_column).alias("id"), sanitise_text(text_column).alias("text")
    ).withColumn("text_hash", xxhash64("text"))
    text_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
        )
        .where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id", "text_hash").distinct(), "id")
        .groupBy("text_hash")
        .agg(F.max("label").alias("label"), F.min("id").alias("id"))
    )
    with Scratch(docs.sparkSession) as scratch:
        text_labels = scratch.keep(text_labels)
        class_counts = dict(text_labels.groupBy("label").count().collect())
        if class_counts.get(0, 0) < 1 or class_counts.get(1, 0) < 2:
            return initial_model
        clean = (
            text_labels.where(col("label") == 0)
            .orderBy("text_hash")
            .limit(max_per_class)
        )
        toxic = (
            text_labels.where(col("label") == 1)
            .orderBy("text_hash")
            .limit(max_per_class)
        )
        class_weights = lit(
            [0.5 / min(class_counts[label], max_per_class) for label in (0, 1)]
        )
        examples = (
            texts.join(broadcast(clean.unionByName(toxic)), ["id", "text_hash"])
            .select(
                "text_hash",
                "label",
                class_weights[col("label")].alias("weight"),
                "text",
            )
            .repartition(docs.sparkSession.sparkContext.defaultParallelism, "text_hash")
            .dropDuplicates(["text_hash"])
        )
        return _fit(scratch.keep(examples), initial_model, config)


def score_toxicity(
    docs: DataFrame,
    classifier: Classifier,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full text, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Existing columns with those names are replaced. Null or empty text is scored as a bag of zero vectors. There
    is no shuffle: each input row, including duplicates, gives one output row, and empty input gives empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, classifier)
    score_schema = {"score": "double"}
    scored = add_computed_columns(
        docs,
        sanitise_text(text_column),
        score_schema,
        lambda texts: [model_broadcast.value.scores(texts.to_pylist())],
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit(examples: DataFrame, model: Classifier, config: TrainingConfig) -> Classifier:
    """Run the working-set training loop.

    Texts stay on the executors. The driver holds at most one value per example and working-set bucket.
    """
    targets = (
        examples.select("text_hash", "label", "weight").toArrow().sort_by("text_hash")
    )
    hashes, labels, weights = (column.to_numpy() for column in targets.columns)
    for _ in range(config.rounds):
        new_buckets = _select_candidate_buckets(examples, model, config)
        if not len(new_buckets):
            break
        buckets = np.concatenate([model.buckets, new_buckets])
        embeddings = np.pad(model.embeddings, [(0, len(new_buckets)), (0, 0)])
        feature_schema = {"places": "array<int>", "shares": "array<float>"}
        features = add_computed_columns(
            examples,
            col("text"),
            feature_schema,
            partial(working_bags, working=buckets),
        )
        features = (
            features.select("text_hash", *feature_schema)
            .toArrow()
            .sort_by("text_hash")
            .combine_chunks()
        )
        (bucket_indices, offsets), (frequencies, _) = (
            flatten_lists(features[name].chunk(0)) for name in feature_schema
        )
        sample = TrainingSample(
            np.repeat(np.arange(len(hashes)), np.diff(offsets)),
            bucket_indices,
            frequencies,
            labels,
            weights,
        )
        model = fit_proximal_gradient(
            sample, Classifier(buckets, embeddings, model.output, model.bias), config
        )
    return model


def _select_candidate_buckets(
    examples: DataFrame, model: Classifier, config: TrainingConfig
) -> np.ndarray:
    """Return buckets outside the working set whose gradient exceeds the penalty by a margin, highest gain first."""
    compute_gradients = partial(
        _compute_gradients, shared=broadcast_model(examples.sparkSession, model)
    )
    excess = (
        -F.sum("gradient") * float(np.linalg.norm(model.output)) - 1.1 * config.sparsity
    )
    candidates = (
        examples.mapInArrow(
            compute_gradients, "bucket int, gradient double, curvature double"
        )
        .groupBy("bucket")
        # Cast to single precision to mask rounding differences from nondeterministic summation order.
        .agg((excess / sqrt(F.sum("curvature"))).cast("float").alias("gain"))
        .where(col("gain") > 0)
    )
    return (
        candidates.orderBy(desc("gain"), "bucket")
        .limit(config.newcomers)
        .toArrow()["bucket"]
        .to_numpy()
    )


def _compute_gradients(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    gradient, curvature = np.zeros((2, 1 << BUCKET_BITS))
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        text_indices, buckets, bag_sizes = build_ngram_bags(chunk["text"].to_pylist())
        weights = chunk["weight"].to_numpy()
        errors = weights * (
            shared.value.forward(text_indices, buckets, bag_sizes)
            - chunk["label"].to_numpy()
        )
        np.add.at(gradient, buckets, (errors / bag_sizes)[text_indices])
        np.add.at(curvature, buckets, (weights / bag_sizes**2)[text_indices])
    curvature[shared.value.buckets] = 0
    candidates = np.flatnonzero(curvature).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": candidates,
            "gradient": gradient[candidates],
            "curvature": curvature[candidates],
        }
    )


def working_bags(
    texts: pa.Array, working: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the working-set indices of each text's buckets, and their frequencies relative to the full bag size."""
    text_indices, buckets, bag_sizes = build_ngram_bags(texts.to_pylist())
    bucket_indices = pd.Index(working.astype(buckets.dtype)).get_indexer(buckets)
    keys, counts = np.unique(
        (text_indices << 32 | bucket_indices)[bucket_indices >= 0], return_counts=True
    )
    offsets = keys.searchsorted(np.arange(len(bag_sizes) + 1) << 32)
    frequencies = (counts / bag_sizes[keys >> 32]).astype(np.float32)
    return pa.ListArray.from_arrays(
        offsets, keys.astype(np.int32)
    ), pa.ListArray.from_arrays(offsets, frequencies)


class TrainingSample(NamedTuple):
    """The examples' ``working_bags`` as a sparse COO matrix, with each example's label and weight.

    ``owners``, ``places`` and ``shares`` are the matrix's row indices, column indices and values.
    """

    owners: np.ndarray
    places: np.ndarray
    shares: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def by_example(self, bucket_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, self.shares * bucket_values.take(self.places), len(self.labels)
        )

    def by_bucket(self, example_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.places, self.shares * example_values.take(self.owners))


def fit_proximal_gradient(
    sample: TrainingSample, model: Classifier, config: TrainingConfig
) -> Classifier:
    """Jointly fit the embeddings and output layer by proximal gradient descent with momentum.

    Each step size is the inverse of a curvature bound, so there is no learning rate to tune. Buckets whose
    embedding ends up at zero are dropped.
    """
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    curvatures = (
        sample.by_bucket(sample.weights * sample.by_example(np.ones(len(embeddings))))[
            :, None
        ]
        / 2
    )
    lookahead, lookahead_bias = embeddings, bias
    for step in range(config.steps):
        log_odds = sample.by_example(lookahead @ output)
        errors = sample.weights * (_sigmoid(log_odds + lookahead_bias) - sample.labels)
        gradients = sample.by_bucket(errors)
        output_sq_norm = output @ output

        step_sizes = 1 / (curvatures * output_sq_norm + config.spread)
        new_embeddings = np.maximum(
            lookahead
            - step_sizes * (np.outer(gradients, output) + config.spread * lookahead),
            0,
        )
        norms = np.linalg.norm(new_embeddings, axis=1, keepdims=True)
        new_embeddings *= 1 - step_sizes * config.sparsity / np.maximum(
            norms, step_sizes * config.sparsity
        )
        new_bias = lookahead_bias - 2 * (
            errors.sum() + config.output_decay * lookahead_bias
        )
        output_step_size = 1 / (sample.weights @ log_odds**2 / output_sq_norm + 1)
        output = np.maximum(
            output
            - output_step_size * (gradients @ lookahead + config.output_decay * output),
            0,
        )

        momentum = step / (step + 3)
        lookahead = new_embeddings + momentum * (new_embeddings - embeddings)
        lookahead_bias = new_bias + momentum * (new_bias - bias)
        embeddings, bias = new_embeddings, new_bias
    is_nonzero = embeddings.any(axis=1)
    return Classifier(
        model.buckets[is_nonzero], embeddings[is_nonzero], output, float(bias)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from the logit difference, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
