import textwrap

import pytest

from meterflow.llm import licenses, queries
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_prose

# Examples held out from training. The company names are fictional.
HELD_OUT = {
    "This project is licensed under the terms of the MIT licence.": "MIT",
    "(c) 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "# Licensed under the Apache License, Version 2.0 (the 'License');": "Apache",
    "The code is released under the GNU General Public License, version 2.": "GPL",
    "The parser is distributed under the GNU Lesser General Public License.": "LGPL",
    "Photos are available under CC BY-SA 3.0.": "CC-BY-SA",
    "Content licensed under CC BY-NC 2.5 unless noted.": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "These files are released under the Mozilla Public License.": "MPL",
    "This work is licensed under the Example Corporation Community License.": "unknown",
    "Released under the Eclipse Public License.": "unknown",
    "He left MIT to work on human rights.": "none",
    "Your driving licence is under the seat.": "none",
    "The general public may read the report.": "none",
}

# The opening paragraphs of some public licences' standard headers.
HEADERS = {
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "GPL": "This program is free software; you can redistribute it and/or modify it under the "
    "terms of the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version.",
    "LGPL": "This library is free software: you can redistribute it and/or modify it under the "
    "terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
    "either version 3 of the License, or (at your option) any later version.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction, subject to the following conditions:",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_license_model(licenses.build_default_examples(spark))


def test_classifies_held_out_examples(corpus, model):
    texts = (f"{make_prose(40)}\n{notice}\n{make_prose(40, 1)}" for notice in HELD_OUT)
    actual = collect_sorted_rows(
        licenses.scan_licenses(corpus(enumerate(texts)), model), "doc_id", "license"
    )
    assert dict(zip(HELD_OUT, (license for _, license in actual))) == HELD_OUT


def test_detects_all_sample_corpus_notices_without_false_positives(
    spark, delivery, delivered_texts, model
):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
    }
    family_by_phrase |= {"MIT License": "MIT", "rights reserved": "proprietary"}
    expected = [
        (k, [family_by_phrase[p] for p in family_by_phrase if p in text])
        for k, text in delivered_texts
    ]
    result_df = licenses.scan_licenses(queries.read_documents(spark, delivery), model)
    assert any(families for _, families in expected)
    assert collect_sorted_rows(result_df, "doc_id", "families") == expected


def test_scans_every_paragraph_to_end_of_long_text(corpus, model):
    text = f"All rights reserved.\n\n{LONG_TEXT} Released under the MIT License."
    result_df = licenses.scan_licenses(
        corpus([(1, text), (1, text), (1, "other")]), model
    )
    notices = ([0, 2], ["proprietary", "MIT"])
    assert collect_sorted_rows(result_df, "notices.paragraph", "notices.family") == [
        ([], []),
        notices,
        notices,
    ]


def test_detects_multiline_comment_header_as_single_notice(corpus, model):
    layouts = (60, " * ", "\n"), (72, "# ", "\r\n"), (80, "", " \n")
    texts, expected = [], []
    for family, header in HEADERS.items():
        for width, prefix, line_end in layouts:
            lines = [
                "Copyright 2020",
                "",
                *textwrap.wrap(header, width),
                "",
                make_prose(30),
            ]
            expected.append((len(texts), [family]))
            texts.append(line_end.join(prefix + line for line in lines))
    result_df = licenses.scan_licenses(corpus(enumerate(texts)), model)
    assert collect_sorted_rows(result_df, "doc_id", "notices.family") == expected


def test_training_accepts_two_examples_but_rejects_single_family(spark):
    rows = [
        ("MIT", "Released under MIT"),
        ("none", "Good morning"),
        (None, "text"),
        ("GPL", None),
    ]
    examples = spark.createDataFrame(rows * 2, "family string, text string")
    model = licenses.train_license_model(examples)
    assert (model.classes, model.temperature) == (["MIT", "none"], 1)
    with pytest.raises(ValueError, match="two families"):
        licenses.train_license_model(examples.filter("family = 'MIT'"))


def test_prediction_below_min_template_overlap_is_unknown(corpus, model):
    docs = corpus([(1, "under the Apache License")])
    for min_overlap, expected in (0.4, "Apache"), (0.9, "unknown"):
        result_df = licenses.scan_licenses(docs, model, min_overlap=min_overlap)
        assert collect_sorted_rows(result_df, "license") == [(expected,)]


def test_edge_case_rows_have_no_license(odd_corpus, model):
    expected = [(row[0], "none", [], []) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        collect_sorted_rows(licenses.scan_licenses(odd_corpus, model)), expected
    )


def test_empty_corpus_returns_no_rows(corpus, model):
    assert collect_sorted_rows(licenses.scan_licenses(corpus([]), model)) == []
