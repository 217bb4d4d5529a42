import random
from base64 import b64encode
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from orderlake.operators.columns import to_ddl
from orderlake.sinks.scratch import Scratch
from tests.llm.corpus import generate_text, table, with_conflicting_columns

BENCHMARK_ITEM = generate_text("item", 25)

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def land(spark, data_dir, rows):
    documents = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    table(spark, documents, to_ddl(DOCUMENT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_text(0, 40_000)
    rows = [
        (0, long_text, "aa"),
        (1, long_text + " kalo", "aa"),
        (2, generate_text(2, 50), None),
        (2, generate_text(2, 50), None),
        (None, generate_text(3, 50), "aa"),
        (4, f"{generate_text(4, 50)} {BENCHMARK_ITEM}", "aa"),
        # The name and email address are synthetic.
        (5, f"{generate_text(5, 50)} Mary Li mary@post.example", "aa"),
        *(
            (6 + n, text, None)
            for n, text in enumerate([None, "", "12345", "совсем другой язык"])
        ),
    ]
    data_dir = land(spark, tmp_path, rows)
    docs_df, doc_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == list(DOCUMENT_SCHEMA.items())
        docs_df = Scratch(spark).keep(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score", "contaminated"),
                data_dir,
            )
        )
        doc_ids_by_stage.append(
            sorted((row.doc_id for row in docs_df.collect()), key=str)
        )
    assert (
        doc_ids_by_stage
        == [[0, 1, 2, 2, 4, 5, None], [0, 2, 4, 5, None]] + [[0, 2, 5, None]] * 3
    )
    for row in docs_df.collect():
        assert (
            row.round_trip
            and row.n_tokens == len(row.token_ids) > 0
            and row.n_chars == len(row.text)
        )
        assert "mary" not in row.text.lower()


@pytest.mark.parametrize(
    "number", range(5), ids=[name for name, _ in corpus_pipeline.STAGES]
)
def test_each_stage_handles_null_empty_and_duplicate_rows_in_isolation(
    spark, tmp_path, number
):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (1, None, None),
        (2, "", "aa"),
        (3, text, "aa"),
        (3, text, "aa"),
        (None, other_text, None),
    ]
    data_dir = land(spark, tmp_path, rows)
    result = corpus_pipeline.STAGES[number][1](
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    expected = {0: rows[2:], 1: rows[::2]}.get(number, rows)
    assert sorted((row[:3] for row in result.collect()), key=str) == expected


def test_language_filter_drops_only_gibberish_and_unknown_languages(spark, sample):
    # Synthetic data: random letters, Base64-encoded random bytes, and text in four languages not seen in training.
    rng = random.Random(0)
    unknown_texts = [
        *(
            " ".join(
                "".join(rng.choices(ascii_lowercase, k=6)) for _ in range(num_words)
            )
            for num_words in (100, 3000)
        ),
        b64encode(rng.randbytes(2000)).decode(),
        "Aamulla satoi lunta ja lapset lähtivät kouluun hiihtäen. Järven rannalla seisoi vanha punainen talo, "
        "jonka piipusta nousi savua. Illalla koko perhe istui saunassa ja puhui tulevasta kesästä.",
        "La mattina il mercato della piazza era pieno di gente che comprava frutta e verdura. Mia nonna preparava "
        "il pranzo per tutta la famiglia, mentre i bambini giocavano nel giardino dietro la chiesa.",
        "In de ochtend was de markt op het plein vol met mensen die fruit en groenten kochten. Mijn grootmoeder "
        "maakte de lunch voor de hele familie, terwijl de kinderen in de tuin achter de kerk speelden.",
        "De manhã o mercado da praça estava cheio de gente que comprava fruta e legumes. A minha avó preparava "
        "o almoço para toda a família, enquanto as crianças brincavam no jardim atrás da igreja.",
    ]
    english_text = "The committee will meet on Thursday to discuss the budget for the coming year, and the survey."
    rows = [
        (-index, text, None, None, len(text))
        for index, text in enumerate([english_text, *unknown_texts], 1)
    ]
    sample_df = spark.read.parquet(f"{sample}/documents.parquet")
    partly_labelled_df = sample_df.withColumn(
        "lang", when(col("doc_id") % 4 != 0, col("lang"))
    )
    docs_df = partly_labelled_df.unionByName(
        table(spark, rows, to_ddl(DOCUMENT_SCHEMA))
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, sample)
    assert sorted(filtered_df.select("doc_id").collect()) == [
        (-1,),
        *sorted(sample_df.select("doc_id").collect()),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, land(spark, tmp_path, [])).collect() == []


def test_pipeline_retains_most_sample_documents_without_duplicates(spark, tiny):
    texts = [
        row.text
        for row in corpus_pipeline.run(spark, tiny).filter(col("round_trip")).collect()
    ]
    assert (
        len(set(texts))
        == len(texts)
        > 0.8 * spark.read.parquet(f"{tiny}/documents.parquet").count()
    )
