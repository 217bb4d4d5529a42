from collections import Counter
from zlib import crc32

import pytest
import regex

from orderlake.llm import language
from tests.llm.corpus import (
    collect_column,
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)

# Synthetic languages: two share some syllables, and the third uses a different script.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ter"],
    "bb": ["ka", "lo", "zu", "prö"],
    "cc": ["да", "не", "мир", "ст"],
}
EXAMPLES = [
    (generate_text((name, n), 80, syllables), name)
    for name, syllables in SYLLABLES.items()
    for n in range(5)
]


def rank_ngrams(texts, size):
    counts = Counter()
    for text in texts:
        normalised = " " + " ".join(regex.findall(r"\p{L}+", text.lower()))
        counts.update(
            (normalised + "   ")[start : start + n]
            for start in range(len(normalised))
            for n in range(1, 5)
        )
    del counts[" "]
    return (
        sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:size],
        counts,
    )


def spelled(gram):
    return int(gram).to_bytes(8).decode("utf-16-be").replace("\0", " ").rstrip("￿")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*EXAMPLES, EXAMPLES[0], ("unlabelled", None), (None, "dd"), ("1234", "dd")]
    return language.train_profiles(
        with_conflicting_columns(
            table(spark, rows, "text string, lang string"), "gram", "n"
        ),
        size=200,
    )


def test_counts_ngrams_over_full_text_ignoring_case_and_punctuation():
    text = f"Ça va, ÇA VA!  42 {generate_text(0, 3000)}"
    ngrams, counts = language.count_ngrams([text])
    assert dict(zip(map(spelled, ngrams), counts)) == rank_ngrams([text], 0)[1]


def test_score_uses_out_of_place_distance():
    ranked_ngrams = {}
    for name, syllables in SYLLABLES.items():
        ngrams, counts = language.count_ngrams([generate_text(name, 500, syllables)])
        ranked_ngrams[name] = ngrams[(-counts).argsort(kind="stable")[:60]]
    text = generate_text("probe", 30, SYLLABLES["bb"])
    ranks = {spelled(gram): rank for rank, gram in enumerate(ranked_ngrams["bb"])}
    doc_ngrams = rank_ngrams([text], 40)[0]
    distance = sum(
        abs(ranks[gram] - rank) if gram in ranks else 60
        for rank, gram in enumerate(doc_ngrams)
    )
    assert language.LanguageProfiles(ranked_ngrams, 60).closest(text, 40) == (
        "bb",
        pytest.approx(1 - distance / (40 * 60)),
    )


def test_identification_uses_full_text_and_marks_texts_without_letters_undetermined(
    spark, profiles
):
    mixed_text = generate_text(1, 3000, SYLLABLES["aa"]) + generate_text(
        2, 60_000, SYLLABLES["bb"]
    )
    texts = [mixed_text, "МИР да", "МИР да", None, "", "12 + 3 😀́", "語", "𝒜"]
    result = language.identify_language(
        with_conflicting_columns(create_docs_df(spark, texts), "score", "lang_pred"),
        profiles,
    )
    assert profiles.languages == ["aa", "bb", "cc"]
    assert collect_column(result, "lang_pred") == [
        "bb",
        "cc",
        "cc",
        "und",
        "und",
        "und",
        "aa",
        "aa",
    ]
    assert collect_column(result, "score")[3:] == [0] * 5


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = language.train_profiles(
        table(spark, [], "text string, lang string")
    )
    assert collect_column(
        language.identify_language(create_docs_df(spark, ["kalo"]), empty_profiles),
        "lang_pred",
    ) == ["und"]
    assert (
        language.identify_language(create_docs_df(spark, []), profiles).collect() == []
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.train_profiles(
            table(spark, EXAMPLES, "text string, lang string"), max_languages=2
        )


def test_query_matches_reference_implementation(spark, tmp_path):
    rows = [
        (doc_id, f"{text}.", name) for doc_id, (text, name) in enumerate(EXAMPLES * 2)
    ]
    table(spark, rows, "doc_id bigint, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_ids = {
        doc_id for doc_id, _, _ in rows if crc32(str(doc_id).encode()) % 4 == 2
    }
    ranks = {}
    for name in SYLLABLES:
        training_texts = (
            text
            for doc_id, text, lang in rows
            if lang == name and doc_id not in held_out_ids
        )
        counts = rank_ngrams(training_texts, 0)[1]
        ranked_ngrams = sorted(
            counts, key=lambda gram: (-counts[gram], gram.ljust(4, "\uffff"))
        )
        ranks[name] = {gram: rank for rank, gram in enumerate(ranked_ngrams[:1000])}

    def compute_score(text, name):
        doc_ngrams = rank_ngrams([text], 300)[0]
        distance = sum(
            min(abs(ranks[name].get(gram, 2000) - rank), 1000)
            for rank, gram in enumerate(doc_ngrams)
        )
        return 1 - distance / (1000 * len(doc_ngrams))

    expected = [
        (doc_id, doc_id in held_out_ids, name, pytest.approx(compute_score(text, name)))
        for doc_id, text, name in rows
    ]
    assert (
        sorted(map(tuple, language.languages(spark, str(tmp_path)).collect()))
        == expected
    )


def test_identifies_language_of_held_out_sample_documents(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    rows = language.languages(spark, sample).join(docs_df, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.2 < len(is_correct) / len(rows) < 0.3 and sum(is_correct) >= 0.99 * len(
        is_correct
    )
    assert all(0 <= row.score <= 1 for row in rows)
