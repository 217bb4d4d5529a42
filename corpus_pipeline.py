"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes the session, the previous stage's output, and the corpus folder. All but the last return
only the columns of ``documents``. Every stage processes texts of any length without truncation, and
returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from orderlake.llm import bpe, contamination, language, pii, simhash
from orderlake.session import build_session
from orderlake.sinks.scratch import Scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

OptionalScratch = Scratch | None
"""Storage for the intermediate data behind a stage's result, so the caller can clean it up. Defaults to a new folder."""


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: OptionalScratch = None
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language profile trained on the ``lang`` labels.

    Unlabelled documents are classified like any other, and duplicate rows get the same result. If no document
    is labelled there are no profiles to match, so only texts without letters are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return language.filter_known_languages(docs, language.train_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: OptionalScratch = None
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of texts linked by a SimHash Hamming distance of at most 4.

    Null and empty texts form one cluster. Null ids sort last, and duplicate rows are reduced to one.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(
        docs, scratch or Scratch(spark), shingle_words=4, max_distance=4
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: OptionalScratch = None
) -> DataFrame:
    """Drop rows whose text overlaps an item in the folder's benchmark. Duplicate rows get the same result.

    Null and empty texts are kept, as are texts that merely contain an item under five words, such as the answer "yes".
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    flagged = contamination.flag_contaminated(
        docs.select(DOCUMENT_COLUMNS), benchmark, scratch or Scratch(spark)
    )
    return flagged.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: OptionalScratch = None
) -> DataFrame:
    """Replace PII with surrogates, and recompute ``n_chars`` where the text changed.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows remain identical.
    """
    replaced = pii.replace_personal_data(
        docs.select(DOCUMENT_COLUMNS),
        pii.get_surrogate_key(),
        scratch or Scratch(spark),
    )
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: OptionalScratch = None
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text). Null text counts as empty."""
    return (
        bpe.round_trip(docs.select(DOCUMENT_COLUMNS), bpe.load_default_vocabulary())
        .withColumn("n_tokens", size("token_ids").cast("bigint"))
        .withColumn("round_trip", col("decoded") == coalesce("text", lit("")))
        .drop("decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents. Each output is materialised as Parquet, and only the last is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Scratch(spark) as scratch:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            output_scratch = scratch if stage_number < len(STAGES) else Scratch(spark)
            docs = output_scratch.keep(stage(spark, docs, sf_dir, scratch))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="the corpus folder, on any file system that Spark reaches"
    )
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args()
    pii.require_secret_key()
    run(build_session("corpus pipeline"), args.folder).write.parquet(args.out)
