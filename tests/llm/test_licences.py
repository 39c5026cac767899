"""Tests for licence scanning on synthetic paragraphs held out from classifier training."""

import re
from collections import Counter

import pytest

from playlore.llm.licence_texts import build_labelled_paragraphs
from playlore.llm.licences import (
    load_builtin_examples,
    fit_licence_model,
    scan_licences,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_row_counts

HELD_OUT = {
    "Our library ships under the Apache License 2.0; see the NOTICE file.": "Apache",
    "The code in this repository falls under the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this "
    "software and associated documentation": "MIT",
    "Redistribution and use in source and binary forms, with or without\nmodification, are "
    "permitted provided that these conditions hold": "BSD",
    "You may share it under the GNU General Public License, version 2 or later.": "GPL",
    "The plugin is covered by the GNU Lesser General Public License v2.1.": "LGPL",
    "Server code: GNU Affero General Public License v3.": "AGPL",
    "These files are subject to the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by Ann Example, CC BY-SA 3.0": "CC-BY-SA",
    "Shared under CC BY-NC 2.5 by its author.": "CC-BY-NC",
    "Open access under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    "We waive our claims through CC0 1.0.": "public-domain",
    "© 2031 Example Widgets Ltd. ALL RIGHTS RESERVED": "proprietary",
    "He lost his fishing license in the river.": "unknown",
    "Wir fahren mit dem Rad.": "unknown",
    "Researchers at MIT trained an Apache pilot.": "unknown",
    "All tables are reserved, and the general manager is away.": "unknown",
    "It was written by hand in the public library.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(load_builtin_examples(spark))


def test_classifies_held_out_paragraphs_by_licence_family(spark, model):
    assert not set(HELD_OUT) & {text for _, text in build_labelled_paragraphs()}
    texts = [
        f"{generate_text(1, 90)}\n{text}\n\n{generate_text(2, 90)}" for text in HELD_OUT
    ]
    actual = collect_by_doc_id(scan_licences(documents(spark, texts), model), "licence")
    assert dict(zip(HELD_OUT, actual)) == HELD_OUT


def test_prediction_without_matching_template_is_not_confirmed(spark):
    examples = [("MIT", f"free kittens {n}") for n in range(30)]
    examples += [("unknown", f"tame goats {n}") for n in range(30)] + [
        (None, "x"),
        ("MIT", None),
    ]
    mistrained_model = fit_licence_model(
        create_dataframe(spark, "family string, text string", examples)
    )
    (row,) = scan_licences(
        documents(spark, ["Hello.\nFree kittens!"]), mistrained_model
    ).collect()
    (finding,) = row.licence_findings
    assert (finding.paragraph, finding.family, finding.confirmed) == (1, "MIT", False)
    assert (row.licence, row.licences) == ("unknown", [])


def test_scan_on_edge_case_rows(spark, model):
    dual_licence_text = (
        "Released under the MIT License.\n" * 2
        + "Under the Apache License, Version 2.0."
    )
    long_text = f"{generate_text(1, 200_000)}\nAll rights reserved."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, dual_licence_text),
        (20, dual_licence_text),
        (None, long_text),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, rows), "licence", "licences"
    )
    result = scan_licences(docs, model)
    assert_conflicting_columns_preserved(result)
    actual = result.selectExpr("doc_id", "array_join(licences, ',')")
    expected = [(n, "") for n in range(len(EDGE_CASE_TEXTS))] + [(20, "Apache,MIT")] * 2
    assert collect_row_counts(actual) == Counter([*expected, (None, "proprietary")])
    assert scan_licences(docs.limit(0), model).collect() == []


def test_model_without_training_examples_predicts_unknown(spark):
    untrained_model = fit_licence_model(load_builtin_examples(spark).limit(0))
    result = scan_licences(documents(spark, ["MIT License"]), untrained_model)
    assert collect_by_doc_id(result, "licence") == ["unknown"]


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = scan_licences(docs, model)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
