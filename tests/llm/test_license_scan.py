"""Tests for license detection. The notices follow real license wording, with fictional copyright holders."""

from tamiz.llm import jobs, license_scan
from tamiz.llm.corpus import DOCUMENTS
from tamiz.llm.license_rules import RULES, SENTENCE_PATTERNS
from tamiz.llm.license_scan import scan_licenses
from tests.llm.texts import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, final_plan, read_records

GRANT_CLAUSE = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright\n *    notice and this list of conditions."
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
NO_ENDORSEMENT_CLAUSE = "3. The name of the author may not be used to endorse or promote products derived from this software."
WARRANTY_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
)
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """you can redistribute it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""


def header(*sentences):
    return "\n * ".join(
        ["/* Copyright 2031 Nobody. All rights reserved.", *sentences, "*/"]
    )


CASES = [
    (
        header(
            GRANT_CLAUSE,
            SOURCE_CLAUSE,
            BINARY_CLAUSE,
            NO_ENDORSEMENT_CLAUSE,
            WARRANTY_DISCLAIMER,
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        header(GRANT_CLAUSE, SOURCE_CLAUSE, BINARY_CLAUSE, WARRANTY_DISCLAIMER),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (f"{GRANT_CLAUSE} {BINARY_CLAUSE} {SOURCE_CLAUSE}", [], "unknown"),
    (
        f"{GRANT_CLAUSE} {SOURCE_CLAUSE} Redistribution on Sundays is forbidden. {BINARY_CLAUSE}",
        [],
        "unknown",
    ),
    (MIT, ["MIT"], "permissive"),
    (MIT.replace("\n\n", " One. Two. Three. "), [], "unknown"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "Distributed under the GNU Lesser General Public Licence v2.1.",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    ("Released under the GPL. Enjoy!", ["GPL"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "Text under CC BY-NC-SA 4.0. Code under the MIT licence.",
        ["CC-BY-NC-SA-4.0", "MIT"],
        "restricted",
    ),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("Ich fahre mit dem Rad. The software works under the hood.", [], "none"),
    (
        f"{generate_text(1, LONG_DOC_WORD_COUNT)}\nAll rights reserved. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
]


def test_identifies_licenses_by_sentence_sequence(spark):
    result = scan_licenses(
        make_edge_case_documents(spark, enumerate([text for text, *_ in CASES], 10))
    )
    expected = [
        (doc_id, licenses, category)
        for doc_id, (_, licenses, category) in enumerate(CASES, 10)
    ]
    assert_rows(
        result.select("doc_id", "licenses", "category"),
        [*expected, *((i, [], "none") for i, _ in EDGE_CASE_ROWS)],
    )


def test_detects_all_short_notices_with_and_without_prefilter(spark, monkeypatch):
    rules = {rule.sentences: rule for rule in RULES}
    cases = [
        (
            f"{prefix} {name.removeprefix('under-')}. 7 files follow.",
            [rules[name].license],
            rules[name].category,
        )
        for name in SENTENCE_PATTERNS
        if name.startswith("under-")
        for prefix in (
            "Released under",
            "Subject to the terms of",
            "Governed by the",
            "License:",
        )
    ]
    cases += [
        ("Text under CC\nBY 4.0.", ["CC-BY-4.0"], "permissive"),
        ("Not released under MIT.", [], "unknown"),
        ("This file is not covered by the GPL.", [], "unknown"),
        ("The path is not covered by snow.", [], "none"),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    prefiltered_result = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(row.licenses, row.category) for row in prefiltered_result] == [
        case[1:] for case in cases
    ]
    monkeypatch.setattr(license_scan, "_gate", lambda sentences: "")
    assert scan_licenses(docs).orderBy("doc_id").collect() == prefiltered_result


def test_job_detects_notices_in_sample_documents_without_python_udfs(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    result = jobs.license_findings(spark, data_dir)
    expected = [
        (
            doc["doc_id"],
            [
                notices[notice]
                for notice in sorted(notices, key=doc["text"].find)
                if notice in doc["text"]
            ],
        )
        for doc in read_records(data_dir, DOCUMENTS)
    ]
    assert_rows(result.select("doc_id", "licenses"), expected)
    assert "Python" not in final_plan(result)
