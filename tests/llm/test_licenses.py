from bisect import bisect_left
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import regex

from orderlake.llm import license_model, licenses
from orderlake.llm.learning import softmax
from tests.llm.corpus import (
    collect_column,
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)

# None of these phrasings appears in the training data.
HELD_OUT_NOTICES = {
    "My little tool is offered to everyone under an MIT license": "MIT",
    " * you can modify it under the terms of the GNU\n * Lesser General Public License as\n * published": "LGPL",
    "The server code falls under the GNU Affero General Public License v3.": "AGPL",
    "Photo by a reader, shared under CC BY-SA 2.5": "CC-BY-SA",
    "Copyright 2003 Someone. ALL RIGHTS RESERVED": "proprietary",
    "Sie fährt mit dem Rad und er kommt mit": "unknown",
    "The general public needs a license to fish here.": "unknown",
    "Licensed under the Frobnitz Public License 1.0": "unknown",
}


# Full license texts installed on Debian-based systems, and their expected families.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
FULL_TEXT_LICENSES = {
    **{
        name: name.partition("-")[0]
        for name in ("Apache-2.0", "BSD", "GFDL-1.2", "GFDL-1.3", "MPL-1.1", "MPL-2.0")
    },
    **{
        name: name.partition("-")[0]
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-2.1", "LGPL-3")
    },
    "CC0-1.0": "public-domain",
    "Artistic": "unknown",
}


def reference_scan(model, text):
    """Compute the expected ``license`` and ``licenses`` by looping over paragraphs and templates."""
    evidence = Counter()
    for paragraph in regex.split(licenses.PARAGRAPH_BREAK, text):
        ngrams, probabilities = license_model.word_ngrams(
            paragraph
        ), predict_probabilities(model, paragraph)
        for class_index in np.flatnonzero(probabilities[1:] > model.threshold) + 1:
            matches = [
                (sum(model.grams[gram] in ngrams for gram in template), len(template))
                for template in model.templates[class_index]
            ]
            min_coverage = 0.8 if class_index == probabilities.argmax() else 1
            confirmed_hits = [
                hits
                for hits, size in matches
                if hits / size
                >= (min_coverage if size >= licenses.LONG_TEMPLATE_THRESHOLD else 1)
            ]
            evidence += Counter(
                {model.classes[class_index]: max(confirmed_hits, default=0)}
            )
    families = sorted(evidence.keys() - {licenses.PROPRIETARY_FAMILY} or evidence)
    return max(families, key=evidence.get, default="unknown"), families


def predict_probabilities(model, paragraph):
    positions = {
        gram: bisect_left(model.grams, gram)
        for gram in license_model.word_ngrams(paragraph)
    }
    feature_indices = [
        index
        for gram, index in positions.items()
        if model.grams[index : index + 1] == [gram]
    ]
    return softmax((model.bias + model.weights[feature_indices].sum(axis=0))[None])[0]


def test_classifies_unseen_notices_and_marks_other_text_unknown(spark):
    texts = [
        f"{generate_text(0, 40)}\n{notice}\n\n{generate_text(1, 9)}."
        for notice in HELD_OUT_NOTICES
    ]
    rows = sorted(licenses.scan_licenses(create_docs_df(spark, texts)).collect())
    assert [row.license for row in rows] == list(HELD_OUT_NOTICES.values())
    model = license_model.standard_model()
    for row, paragraph in zip(rows, HELD_OUT_NOTICES):
        probabilities = dict(
            zip(model.classes[1:], predict_probabilities(model, paragraph)[1:])
        )
        expected = {
            name: pytest.approx(p, abs=0.01)
            for name, p in probabilities.items()
            if p > model.threshold
        }
        assert {notice.family: notice.probability for notice in row.notices} == expected
        assert all(notice.paragraph == 1 for notice in row.notices)


def test_prediction_without_template_match_is_not_confirmed(spark):
    (row,) = licenses.scan_licenses(
        create_docs_df(spark, ["Licensed under the Mozilla Private License"])
    ).collect()
    assert ("MPL", False) in [
        (notice.family, notice.confirmed) for notice in row.notices
    ] and row.licenses == []


def test_bare_mentions_and_out_of_order_words_are_not_confirmed(spark):
    texts = [
        "MIT License",
        "I have read the GNU General Public License, version 3.",
        "Das Paket ist mit der Lizenz versehen: licensed under our own terms.",
    ]
    assert collect_column(
        licenses.scan_licenses(create_docs_df(spark, texts)), "licenses"
    ) == [[], [], []]


def test_sums_evidence_breaks_ties_by_name_and_uses_proprietary_only_as_fallback(spark):
    mit = "Released under the MIT License."
    isc = "Released under the ISC License."
    proprietary = "All rights reserved."
    texts = [
        "\n".join(lines)
        for lines in ([mit, isc], [mit, isc, mit], [proprietary] * 9 + [mit])
    ]
    result = licenses.scan_licenses(create_docs_df(spark, texts))
    assert [(row.license, row.licenses) for row in sorted(result.collect())] == [
        ("ISC", ["ISC", "MIT"]),
        ("MIT", ["ISC", "MIT"]),
        ("MIT", ["MIT"]),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system has no folder of licence texts"
)
def test_full_license_texts_match_expected_family_and_reference_scan(spark):
    texts = [(SYSTEM_LICENSES / name).read_text() for name in FULL_TEXT_LICENSES]
    actual = [
        (row.license, row.licenses)
        for row in sorted(
            licenses.scan_licenses(create_docs_df(spark, texts)).collect()
        )
    ]
    assert (
        dict(zip(FULL_TEXT_LICENSES, (family for family, _ in actual)))
        == FULL_TEXT_LICENSES
    )
    assert dict(zip(FULL_TEXT_LICENSES, actual))["GPL-3"] == ("GPL", ["GPL"])
    assert actual == [
        reference_scan(license_model.standard_model(), text) for text in texts
    ]


def test_held_out_accuracy_and_unknown_class_calibration():
    examples, templates = license_model.load_default_examples()
    model = license_model.train_model(examples[500:], templates)
    probabilities = np.array(
        [predict_probabilities(model, text) for text, _ in examples[:500]]
    )
    labels = np.array([model.classes.index(family) for _, family in examples[:500]])
    assert (probabilities.argmax(axis=1) == labels).mean() > 0.97
    assert probabilities[:, 0].mean() == pytest.approx((labels == 0).mean(), abs=0.02)
    assert (probabilities[labels == 0, 1:].max(axis=1) > model.threshold).mean() < 0.05


def test_scans_null_empty_duplicate_and_long_rows_independently(spark):
    mit = "Released under the MIT License."
    gpl_and_mit = f"Licensed under GPLv3.\n{generate_text(2, 60_000)} {mit}"
    docs_df = table(
        spark,
        [(None, mit), (None, None), (1, ""), (1, mit), (1, mit), (2, gpl_and_mit)],
    )
    actual = (
        licenses.scan_licenses(
            with_conflicting_columns(docs_df, "key", "license", "grams")
        )
        .select("doc_id", "licenses")
        .collect()
    )
    expected = [
        (None, ["MIT"]),
        (None, []),
        (1, []),
        (1, ["MIT"]),
        (1, ["MIT"]),
        (2, ["GPL", "MIT"]),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert licenses.scan_licenses(create_docs_df(spark, [])).collect() == []


def test_query_detects_sample_notices_without_python_workers(spark, sample):
    phrases = {
        "Apache": "Apache L",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU G",
        "MIT": "MIT L",
        "proprietary": "All rights",
    }
    texts = collect_column(spark.read.parquet(f"{sample}/documents.parquet"), "text")
    result = licenses.license_notices(spark, sample)
    assert collect_column(result, "licenses") == [
        [family for family in phrases if phrases[family] in text] for text in texts
    ]
    assert collect_column(result, "license") == [
        reference_scan(license_model.standard_model(), text)[0] for text in texts
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))
