"""Tests for the license classifier on wordings not seen in training. The documents are synthetic."""

import random
import re

import pytest

from stocktally.llm.license_training import fit_license_model
from stocktally.llm.licenses import UNKNOWN, classify_paragraphs, scan_licenses
from stocktally.llm.tables import read_table
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, prose, table
from tests.support import assert_same_rows, get_final_plan, rows_of, run_sql

LICENSE_NOTICES = {
    "This repository is available under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and more": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file otherwise.': "Apache",
    "You should have received a copy of the GNU General Public License with this program.": "GPL",
    "This library is covered by the GNU Lesser General Public License.": "LGPL",
    "The server is offered under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by a reader (CC BY 4.0)": "CC-BY",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "Slides shared as CC BY-NC-SA 4.0": "CC-BY-NC",
    "© 1999 Example Corp. ALL RIGHTS RESERVED": "Proprietary",
    "This is free and unencumbered software released into the public domain.": "Public-Domain",
}
NON_LICENSE_TEXTS = [
    "A fishing license costs ten dollars at the general store.",
    "Researchers at MIT released a new version of their robot.",
    "We reserved a table and talked about civil rights all night.",
    "The Apache lived in the southwest.",
]
SAMPLE_NOTICES = {
    "Apache License, Version 2.0": "Apache",
    "CC BY-NC 4.0": "CC-BY-NC",
    "GNU General Public License": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "Proprietary",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_license_model(read_table(spark, sample_dir, "documents"))


def scan_license_families(spark, model, texts):
    return [
        row.families
        for row in sorted(scan_licenses(documents(spark, texts), model).collect())
    ]


def test_classifies_unseen_notices_and_ignores_non_license_text(spark, model):
    rng = random.Random(1)
    texts = [
        f"{prose(rng)}\n\n{line}\n\n{prose(rng)}"
        for line in [*LICENSE_NOTICES, *NON_LICENSE_TEXTS]
    ]
    assert scan_license_families(spark, model, texts) == [
        [family] for family in LICENSE_NOTICES.values()
    ] + [[]] * len(NON_LICENSE_TEXTS)


def test_finds_all_notices_in_long_text(spark, model):
    filler = prose(random.Random(2), 3000)
    text = f"{filler} Released under the MIT License. {filler}\nAll rights reserved."
    assert scan_license_families(spark, model, [text, filler]) == [
        ["MIT", "Proprietary"],
        [],
    ]


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    scrambled = "GNU Lesser fruit, Lesser General fruit, LGPL"
    (paragraph,) = classify_paragraphs(documents(spark, [scrambled]), model).collect()
    assert (paragraph.family, paragraph.similarity, paragraph.confirmed) == (
        "LGPL",
        0.5,
        False,
    )


def test_classifies_sample_corpus_correctly_with_high_confidence(
    spark, sample_dir, model
):
    docs = read_table(spark, sample_dir, "documents")
    expected = [
        (
            doc_id,
            [family for notice, family in SAMPLE_NOTICES.items() if notice in text],
        )
        for doc_id, text in rows_of(
            run_sql(sample_dir, "SELECT doc_id, text FROM documents")
        )
    ]
    assert_same_rows(scan_licenses(docs, model).select("doc_id", "families"), expected)
    mean_probabilities = (
        classify_paragraphs(docs, model).groupBy("family").avg("probability").collect()
    )
    assert all(0.9 < mean <= 1 for _, mean in mean_probabilities)


def test_edge_case_texts_are_unknown_and_duplicate_rows_are_aggregated(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "MIT License."), (None, "MIT License.")]
    actual = scan_licenses(table(spark, DOCUMENTS_SCHEMA, rows), model).drop(
        "probability"
    )
    unknown_rows = [
        (doc_id, UNKNOWN, None, [], 0, 0) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    assert_same_rows(actual, [*unknown_rows, (None, "MIT", 0, ["MIT"], 2, 0)])


def test_custom_templates_work_with_empty_training_corpus(spark):
    templates = {
        "House": ["shared under the house rules"],
        "Guest": ["guest terms of use apply"],
    }
    model = fit_license_model(documents(spark, []), templates)
    assert scan_licenses(documents(spark, []), model).collect() == []
    assert scan_license_families(
        spark, model, ["All of this is shared under the house rules.", "MIT License"]
    ) == [["House"], []]


def test_scan_uses_no_python_udfs_and_does_not_shuffle_text(spark, tiny_dir, model):
    plan = get_final_plan(
        scan_licenses(read_table(spark, tiny_dir, "documents"), model)
    )
    assert not re.search("Python|Pandas|Arrow|RDD", plan)
    assert plan.count("Exchange") == 1
    assert "text#" not in plan.split("Exchange")[0]
