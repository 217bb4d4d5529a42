"""Detect licence notices in documents using only built-in Spark functions.

Each paragraph's word n-grams are joined to the classifier's small vocabulary. Paragraphs with at least one match
are scored, and a predicted family is confirmed if the paragraph contains the ordered shingles of one of that
family's templates. Licence texts also mention other licences, so the evidence is aggregated per document.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exp,
    explode,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from orderlake.llm.license_model import (
    WORD_SEPARATOR_PATTERN,
    MAX_NGRAM_LENGTH,
    UNKNOWN,
    LicenseModel,
    standard_model,
)
from orderlake.llm.rows import large_literal, row_key, temp_column_name, sanitise_text

# A line break ends a paragraph if it precedes a blank line, follows the end of a sentence, or follows
# a line too long to have been hard-wrapped. Any other line break is treated as line wrapping.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n)|(?<=[^\n]{100}\n))"

MAX_BROADCAST_NGRAMS = 100_000

# A template with fewer shingles than this is little more than a licence name, so it requires a full match.
LONG_TEMPLATE_THRESHOLD = 13

# Many notices start with "All rights reserved" and then grant rights, so this family has the lowest priority.
PROPRIETARY_FAMILY = "proprietary"


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence family and the paragraph-level notices that support it."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_licenses(docs_df).select("doc_id", "license", "licenses", "notices")


def scan_licenses(
    docs_df: DataFrame,
    model: LicenseModel | None = None,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``license``, ``licenses`` and ``notices`` columns, replacing any existing columns with those names.

    ``notices`` lists each prediction: the zero-based ``paragraph``, the ``family``, its calibrated ``probability``,
    the ``similarity`` (the highest fraction of any template's shingles found in the paragraph) and whether it is
    ``confirmed``. Confirmation requires a full template match or, for the most probable family, at least
    ``min_similarity`` against a long template.

    ``licenses`` is the sorted list of confirmed families. ``license`` is the family with the most confirming
    shingles across the whole text, regardless of its length. Ties are broken alphabetically.

    ``license`` is ``unknown`` when no notice is confirmed, including for null or empty text. Each input row produces
    one output row and is classified by its own text, even if its id is null or duplicated. Empty input returns
    an empty DataFrame.
    """
    texts_df = docs_df.select(
        row_key(id_column, text_column).alias("key"),
        sanitise_text(text_column).alias("text"),
    )
    predictions_df = _predict_licenses(
        texts_df, model or standard_model(), min_similarity
    )

    family = col("family")
    is_confirmed = col("evidence") > 0
    notice = struct(
        "paragraph",
        "family",
        "probability",
        "similarity",
        is_confirmed.alias("confirmed"),
    )
    families_df = predictions_df.groupBy("key", "family").agg(
        F.sum("evidence").alias("evidence"), collect_list(notice).alias("notices")
    )
    sort_key = struct(
        (family == PROPRIETARY_FAMILY).alias("yields"),
        (-col("evidence")).alias("doubt"),
        "family",
    )
    top_family = F.min(when(is_confirmed, sort_key))["family"]
    non_proprietary = collect_set(
        when(is_confirmed & (family != PROPRIETARY_FAMILY), family)
    )
    summary = struct(
        top_family.alias("license"),
        when(top_family == PROPRIETARY_FAMILY, array(top_family))
        .otherwise(array_sort(non_proprietary))
        .alias("licenses"),
        array_sort(flatten(collect_list("notices"))).alias("notices"),
    )
    join_key = temp_column_name()
    summary_column = temp_column_name()
    summaries_df = families_df.groupBy(col("key").alias(join_key)).agg(
        summary.alias(summary_column)
    )
    return (
        docs_df.withColumn(join_key, row_key(id_column, text_column))
        .join(summaries_df, join_key, "left")
        .withColumn("license", coalesce(col(summary_column)["license"], lit(UNKNOWN)))
        .withColumn("licenses", coalesce(col(summary_column)["licenses"], array()))
        .withColumn("notices", coalesce(col(summary_column)["notices"], array()))
        .drop(join_key, summary_column)
    )


def _predict_licenses(
    texts_df: DataFrame, model: LicenseModel, min_similarity: float
) -> DataFrame:
    weights = large_literal(model.weights.tolist(), "array<array<double>>")
    templates = large_literal(model.templates, "array<array<array<int>>>")[col("class")]

    def add_weights(logits: Column, ngram_id: Column) -> Column:
        return zip_with(logits, weights[ngram_id], lambda logit, weight: logit + weight)

    def match_template(template: Column) -> Column:
        return struct(
            F.size(array_intersect(template, "grams")).alias("held"),
            F.size(template).alias("size"),
        )

    def compute_similarity(match: Column) -> Column:
        return match["held"] / match["size"]

    def compute_evidence(match: Column) -> Column:
        # Related licences can differ by a single word, so a partial match counts only for the most probable class.
        threshold = when(
            (match["size"] >= LONG_TEMPLATE_THRESHOLD) & (col("power") == 1),
            min_similarity,
        ).otherwise(1.0)
        return when(compute_similarity(match) >= threshold, match["held"])

    logits = aggregate("grams", lit(model.bias.tolist()), add_weights)
    scored_df = (
        _ngram_features(texts_df, model)
        .filter(_candidate_prefilter(model))
        .withColumn("logits", logits)
    )
    probability = col("power") / col("total")
    predictions_df = (
        scored_df.withColumn(
            "powers",
            transform("logits", lambda logit: exp(logit - array_max("logits"))),
        )
        .withColumn("total", aggregate("powers", lit(0.0), lambda acc, x: acc + x))
        .select(
            "key",
            "paragraph",
            "grams",
            "total",
            posexplode("powers").alias("class", "power"),
        )
        .filter((col("class") > 0) & (probability > float(model.threshold)))
    )
    return predictions_df.withColumn(
        "matches", transform(templates, match_template)
    ).select(
        "key",
        "paragraph",
        lit(model.classes)[col("class")].alias("family"),
        F.round(probability, 6).alias("probability"),
        coalesce(array_max(transform("matches", compute_similarity)), lit(0.0)).alias(
            "similarity"
        ),
        coalesce(array_max(transform("matches", compute_evidence)), lit(0)).alias(
            "evidence"
        ),
    )


def _candidate_prefilter(model: LicenseModel) -> Column:
    """Build a lossless prefilter that drops paragraphs with only incidental matches, using one sum for all classes.

    A family's probability is bounded above by its odds against the unknown class, and each n-gram's
    contribution to those odds is bounded by its largest contribution to any family.
    """
    max_gains = large_literal(
        (model.weights.max(axis=1) - model.weights[:, 0]).round(3).tolist(),
        "array<double>",
    )
    base_log_odds = float(model.bias[1:].max(initial=-math.inf) - model.bias[0])
    return (
        exp(
            aggregate(
                "grams",
                lit(base_log_odds),
                lambda acc, ngram_id: acc + max_gains[ngram_id],
            )
        )
        > model.threshold
    )


def _ngram_features(texts_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return a sparse feature vector of distinct n-gram ids, ``grams``, for each paragraph with a vocabulary match."""
    if len(model.grams) > MAX_BROADCAST_NGRAMS:
        raise ValueError(f"a licence model has at most {MAX_BROADCAST_NGRAMS} n-grams")
    indexed_ngrams = posexplode(large_literal(model.grams, "array<string>")).alias(
        "number", "gram"
    )
    vocabulary_df = texts_df.sparkSession.range(1).select(indexed_ngrams)
    paragraphs_df = texts_df.select(
        "key", posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "text")
    )
    tokenized_df = paragraphs_df.select(
        "key", "paragraph", split(lower("text"), WORD_SEPARATOR_PATTERN).alias("words")
    )
    # Use an outer explode: with a plain one, Spark splits each paragraph again to check for an empty array.
    words_df = tokenized_df.select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    next_words = [
        get("words", col("place") + offset) for offset in range(1, MAX_NGRAM_LENGTH)
    ]
    ngrams = array(
        *(
            concat_ws(" ", "word", *next_words[:size])
            for size in range(MAX_NGRAM_LENGTH)
        )
    )
    # Most words do not start a known n-gram, so filter them out before building n-grams.
    first_words_df = vocabulary_df.select(substring_index("gram", " ", 1).alias("word"))
    return (
        words_df.join(broadcast(first_words_df), "word", "left_semi")
        .select("key", "paragraph", explode(ngrams).alias("gram"))
        .join(broadcast(vocabulary_df), "gram")
        .groupBy("key", "paragraph")
        .agg(array_sort(collect_set("number")).alias("grams"))
    )
