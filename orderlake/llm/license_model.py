"""Train the licence scan's paragraph classifier on a small labelled dataset."""

import random
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import regex

from orderlake.llm.learning import minimize_adam, softmax

UNKNOWN = "unknown"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
MAX_NGRAM_LENGTH = 3

# N-grams made only of stop words carry no signal and would make every English paragraph a candidate.
_STOP_WORDS = frozenset(
    "a about all an and any are as at be by can for from has have i if in is it its may no not of on one or other "
    "that the this to was what which with you your".split()
)

LabelledTexts = Sequence[tuple[str, str]]
"""Pairs of a paragraph and its licence family."""


@dataclass(frozen=True)
class LicenseModel:
    """Multinomial logistic regression over binary word n-gram features. The first class is ``UNKNOWN``.

    ``weights`` has one row per entry in ``grams``. A family is predicted at or above probability ``threshold``.
    For each class, ``templates`` holds the ``shingles`` of each text that can confirm it, as indices into ``grams``.
    """

    classes: list[str]
    grams: list[str]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float
    templates: list[list[list[int]]]


def word_ngrams(paragraph: str) -> set[str]:
    words = [
        word for word in regex.split(WORD_SEPARATOR_PATTERN, paragraph.lower()) if word
    ]
    ngrams = (
        words[start : start + size]
        for size in range(1, MAX_NGRAM_LENGTH + 1)
        for start in range(len(words))
    )
    return {" ".join(ngram) for ngram in ngrams if not _STOP_WORDS.issuperset(ngram)}


def shingles(template: str) -> set[str]:
    """Return a template's longest n-grams, which only match paragraphs with the same words in the same order."""
    ngrams = word_ngrams(template)
    max_spaces = max((ngram.count(" ") for ngram in ngrams), default=0)
    return {ngram for ngram in ngrams if ngram.count(" ") == max_spaces}


def train_model(
    examples: LabelledTexts,
    templates: LabelledTexts,
    false_positive_rate: float = 0.01,
    max_examples: int = 50_000,
) -> LicenseModel:
    """Train the classifier on at most ``max_examples`` paragraphs, some of which must be labelled ``UNKNOWN``.

    An initial fit holds out every fifth example for calibration. The held-out set determines the temperature
    that minimises log loss, and the threshold that gives the target ``false_positive_rate`` on unknown paragraphs.
    """
    if not 5 <= len(examples) <= max_examples or all(
        family != UNKNOWN for _, family in examples[::5]
    ):
        raise ValueError(
            f"training takes 5 to {max_examples} paragraphs, with {UNKNOWN} ones spread among them"
        )
    classes = [UNKNOWN, *sorted({family for _, family in examples} - {UNKNOWN})]
    vocab = sorted(
        set().union(*(word_ngrams(text) for text, _ in [*examples, *templates]))
    )
    ngram_ids = {ngram: i for i, ngram in enumerate(vocab)}
    features = [sorted(map(ngram_ids.get, word_ngrams(text))) for text, _ in examples]
    labels = np.array([classes.index(family) for _, family in examples])
    train_indices = np.flatnonzero(np.arange(len(examples)) % 5)
    trial_weights = _fit(
        _SparseBinaryMatrix([features[i] for i in train_indices], len(vocab)),
        labels[train_indices],
        len(classes),
    )
    temperature, threshold = _calibrate(
        _SparseBinaryMatrix(features[::5], len(vocab)).times(trial_weights),
        labels[::5],
        false_positive_rate,
    )
    weights = (
        _fit(_SparseBinaryMatrix(features, len(vocab)), labels, len(classes))
        / temperature
    )
    encoded_templates = [
        (sorted(map(ngram_ids.get, shingles(text))), family)
        for text, family in templates
        if shingles(text)
    ]
    templates_by_class = [
        [template for template, family in encoded_templates if family == name]
        for name in classes
    ]
    return LicenseModel(
        classes,
        vocab,
        weights[:-1].round(3),
        weights[-1],
        threshold,
        templates_by_class,
    )


def load_default_examples() -> tuple[LabelledTexts, LabelledTexts]:
    """Build the labelled paragraphs and templates from ``license_texts.toml``."""
    corpus = tomllib.loads(
        Path(__file__).with_name("license_texts.toml").read_text("utf-8")
    )
    names, sentences = (
        [
            (text, family)
            for family, texts in corpus["families"].items()
            for text in texts[key]
        ]
        for key in ("names", "sentences")
    )
    notice_names = names + [(name, UNKNOWN) for name in corpus["other_names"]]
    examples = [
        (notice.format(name), family)
        for notice in corpus["notices"]
        for name, family in notice_names
    ]
    examples += [
        (mention.format(name), UNKNOWN)
        for mention in corpus["mentions"]
        for name, _ in names
    ]

    # Augment with word dropout, unrelated leading text and random-word negatives so the model learns to ignore noise.
    rng = random.Random(0)
    for text, family in 8 * (
        sentences + [(text, UNKNOWN) for text in corpus["unrelated"]]
    ):
        words = text.split()
        examples.append(
            (
                " ".join(
                    word for word in words if len(words) < 8 or rng.random() < 0.9
                ),
                family,
            )
        )
    examples += [
        (f"{rng.choice(corpus['unrelated'])} {text}", family)
        for text, family in examples[::4]
    ]
    words = {
        ngram for text, _ in examples for ngram in word_ngrams(text) if " " not in ngram
    }
    noise_words = sorted(words - {name.lower() for name, _ in names})
    examples += [
        (" ".join(rng.sample(noise_words, i % 8)), UNKNOWN) for i in range(400)
    ]
    rng.shuffle(examples)
    return examples, sentences + [
        (cue.format(name), family) for cue in corpus["cues"] for name, family in names
    ]


@cache
def standard_model() -> LicenseModel:
    """Return the default classifier for common software and content licences. Training takes a few seconds."""
    return train_model(*load_default_examples())


class _SparseBinaryMatrix:
    """A sparse binary matrix with a trailing column of ones for the bias term."""

    def __init__(self, rows: Sequence[list[int]], width: int):
        self.shape = len(rows), width + 1
        self._rows = np.repeat(np.arange(len(rows)), [len(row) + 1 for row in rows])
        self._columns = np.array([column for row in rows for column in (*row, width)])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(self._rows, col[self._columns], self.shape[0])
                for col in matrix.T
            ],
            axis=1,
        )

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(self._columns, col[self._rows], self.shape[1])
                for col in matrix.T
            ],
            axis=1,
        )


def _fit(
    features: _SparseBinaryMatrix,
    labels: np.ndarray,
    num_classes: int,
    weight_decay: float = 1e-4,
) -> np.ndarray:
    targets = np.eye(num_classes)[labels]
    decays = np.append(np.full(features.shape[1] - 1, weight_decay), 0)[:, None]

    def compute_gradients(weights: np.ndarray) -> list[np.ndarray]:
        errors = (softmax(features.times(weights)) - targets) / len(labels)
        return [features.transposed_times(errors) + decays * weights]

    return minimize_adam(
        compute_gradients,
        [np.zeros((features.shape[1], num_classes))],
        steps=150,
        rate=0.03,
    )[0]


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, false_positive_rate: float
) -> tuple[float, float]:
    def log_loss(temperature: float) -> float:
        return -np.log(
            softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    temperature = min(np.geomspace(0.25, 4, 33), key=log_loss)
    max_license_probs = softmax(logits[labels == 0] / temperature)[:, 1:].max(
        axis=1, initial=0
    )
    return float(temperature), float(
        np.quantile(max_license_probs, 1 - false_positive_rate, method="higher")
    )
