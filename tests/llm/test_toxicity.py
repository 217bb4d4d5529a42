import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderlake.llm import toxicity
from orderlake.llm.learning import softmax
from orderlake.llm.words import LETTERS_AND_DIGITS, fold
from tests.llm.corpus import (
    collect_column,
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)

# Placeholder insults injected into synthetic text.
INSULTS = ["blockhead", "nincompoop", "dunderwit"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def text(seed, insults=()):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(40, 200)).split()
    return " ".join(
        rng.choice(insults) if insults and n % 25 == 0 else word
        for n, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(n, text(n, INSULTS if n % 4 == 0 else ())) for n in range(120)]
    docs_df = table(
        spark, [*rows, rows[0], (None, "blockhead"), (200, None), (201, "")]
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 0),
        (999, 1),
    ]
    labels_df = with_conflicting_columns(
        table(spark, label_rows, LABEL_SCHEMA), "text", "label"
    )
    return toxicity.train_classifier(
        with_conflicting_columns(docs_df, "toxic", "id"), labels_df, max_per_class=50
    )


def test_subwords_are_character_ngrams_with_word_boundaries():
    codes, _ = fold(["A b4D, Idiotic idiot"], LETTERS_AND_DIGITS)
    buckets = np.concatenate([hashes for _, hashes in toxicity.hash_subwords(codes)])
    words = ["<a>", "<b4d>", "<idiotic>", "<idiot>"]
    ngrams = [
        word[start : start + n]
        for n in range(3, 8)
        for word in words
        for start in range(len(word) - n + 1)
    ]
    assert len(buckets) == len(ngrams) and len(set(buckets)) == len(set(ngrams)) == len(
        set(zip(buckets, ngrams))
    )


def test_classifies_unseen_texts_and_misspellings(spark, classifier):
    insult_groups = [(), INSULTS, ["BLOCKHEEAD", "nincompooop", "dunderw1t"]]
    texts = [text(1000 + n, insults) for insults in insult_groups for n in range(20)]
    assert (
        collect_column(
            toxicity.score_toxicity(create_docs_df(spark, texts), classifier),
            "predicted",
        )
        == [0] * 20 + [1] * 40
    )


def test_score_is_softmax_of_averaged_embeddings(spark, classifier):
    embeddings = dict(zip(classifier.buckets, classifier.embeddings))
    texts = [text(7), text(8, INSULTS), ""]
    expected = []
    for doc in texts:
        buckets = np.concatenate(
            [
                hashes
                for _, hashes in toxicity.hash_subwords(
                    fold([doc], LETTERS_AND_DIGITS)[0]
                )
            ]
        )
        average = sum(
            (embeddings.get(bucket, 0) for bucket in buckets), np.zeros(8)
        ) / (len(buckets) + toxicity.PADDING)
        expected.append(
            softmax(np.array([[0, average @ classifier.output + classifier.bias]]))[
                0, 1
            ]
        )
    scores = collect_column(
        toxicity.score_toxicity(create_docs_df(spark, texts), classifier), "score"
    )
    assert scores == pytest.approx(expected, abs=1e-6)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, classifier):
    long_text = generate_text(0, 60_000)
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark,
            [None, "", "!", long_text, long_text, long_text + " blockhead" * 3000],
        ),
        "score",
        "predicted",
    )
    scored_df = toxicity.score_toxicity(docs_df, classifier)
    scores = collect_column(scored_df, "score")
    assert collect_column(scored_df, "predicted") == [0, 0, 0, 0, 0, 1]
    assert 0 <= scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert (
        toxicity.score_toxicity(create_docs_df(spark, []), classifier).collect() == []
    )


def train_toxicity_classifier(spark, clean, toxic, **options):
    label_rows = enumerate([0] * len(clean) + [1] * len(toxic))
    return toxicity.train_classifier(
        create_docs_df(spark, clean + toxic),
        table(spark, label_rows, LABEL_SCHEMA),
        **options,
    )


def test_training_deduplicates_repeated_toxic_text(spark):
    clean = [text(n) for n in range(90)]
    toxic = [text(n, INSULTS) for n in range(90, 120)]
    duplicate_text = f"{generate_text('copied', 350, [a + b for a in 'fjqxz' for b in 'aeiouy'])} blockhead"
    baseline_model, model = (
        train_toxicity_classifier(
            spark, clean, toxic + [duplicate_text] * copies, max_per_class=50
        )
        for copies in (1, 60)
    )
    unseen = [text(1000 + n, insults) for insults in ((), INSULTS) for n in range(20)]
    assert (model.scores(unseen) >= 0.7).tolist() == [False] * 20 + [True] * 20
    assert model.scores(unseen).tolist() == baseline_model.scores(unseen).tolist()


def test_near_duplicates_do_not_dominate_training(spark):
    clean = [text(n) for n in range(200)]
    toxic = [text(n, INSULTS) for n in range(200, 230)]
    duplicate_text = f"{generate_text('copied', 350, [a + b for a in 'fjqxz' for b in 'aeiouy'])} blockhead"
    model = train_toxicity_classifier(
        spark, clean, toxic + [f"{duplicate_text} {n}" for n in range(150)]
    )
    unseen = [text(1000 + n, insults) for insults in ((), INSULTS) for n in range(20)]
    assert (model.scores(unseen) >= 0.7).tolist() == [False] * 20 + [True] * 20


def test_learns_every_insult_in_large_vocabulary(spark):
    # Synthetic insults made of random letters, with about 15,000 n-grams in total.
    rng = random.Random(0)
    insults = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(300)]
    toxic = [text(n, [insult]) for n, insult in enumerate(insults * 2)]
    model = train_toxicity_classifier(spark, [text(n) for n in range(600, 1200)], toxic)
    assert (
        model.scores(
            [text(2000 + n, [insult]) for n, insult in enumerate(insults)]
        ).min()
        >= 0.7
    )
    assert model.scores([text(2000 + n) for n in range(300)]).max() < 0.7


@pytest.mark.parametrize(
    "marks",
    [[], [(0, 1)], [(0, 1), (1, 0)]],
    ids=["no labels", "one class", "nothing telling"],
)
def test_scores_are_neutral_without_training_signal(spark, marks):
    docs_df = create_docs_df(spark, ["one", "two"])
    model = toxicity.train_classifier(docs_df, table(spark, marks, LABEL_SCHEMA))
    assert collect_column(toxicity.score_toxicity(docs_df, model), "score") == [
        0.5,
        0.5,
    ]


def test_held_out_recall_and_precision_on_large_sample(spark, large):
    labels_df = spark.read.parquet(f"{large}/labels.parquet")
    rows = (
        toxicity.toxicity_scores(spark, large)
        .filter(col("held_out"))
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives > 0.95 * sum(row.predicted for row in rows)
