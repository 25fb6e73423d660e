"""Tests for license detection and inheritance."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    generate_text,
    sample_dir,
    read_sample_rows,
    table,
)
from wakeline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from wakeline.llm.licenses import UNRECOGNIZED, scan_licenses
from wakeline.llm.queries import read_corpus

SCHEMA = "doc_id long, repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."

# The copyright holder is fictional.
GPL_HEADER = """#!/bin/sh
# Copyright (C) 2020 Example Person. All rights reserved.
#
# This script is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

echo hello
"""


def test_files_inherit_nearest_license_in_same_repo(spark):
    files = [
        (1, "a", "LICENSE", MIT),
        (2, "a", "src/main.c", "int x;"),
        (3, "a", "src/vendor/COPYING.txt", APACHE),
        (4, "a", "./src//vendor/deep/lib.c", None),
        (5, "a", "src/vendored/lib.c", ""),
        (6, "a", "src/vendor/run.sh", GPL_HEADER),
        (7, "b", "src/main.c", "int x;"),
        (8, "a", "private/licence.md", "Ask us first."),
        (9, "a", "private/key.c", "int y;"),
        (10, "a", "src/license.py", "pass"),
    ]
    rows_by_id = collect_by_id(scan_licenses(table(spark, files, SCHEMA)))
    assert {
        doc_id: (row.origin, row.license, row.evidence_path)
        for doc_id, row in rows_by_id.items()
    } == {
        1: ("own", "MIT", "LICENSE"),
        2: ("inherited", "MIT", "LICENSE"),
        3: ("own", "Apache-2.0", "src/vendor/COPYING.txt"),
        4: ("inherited", "Apache-2.0", "src/vendor/COPYING.txt"),
        5: ("inherited", "MIT", "LICENSE"),
        6: ("own", "GPL-2.0", "src/vendor/run.sh"),
        7: ("none", None, None),
        8: ("own", UNRECOGNIZED, "private/licence.md"),
        9: ("inherited", UNRECOGNIZED, "private/licence.md"),
        10: ("inherited", "MIT", "LICENSE"),
    }
    assert rows_by_id[6].evidence_line == 4


def test_each_template_matches_its_license(spark):
    files = [(doc_id, None, None, text) for doc_id, (_, text) in enumerate(TEMPLATES)]
    rows_by_id = collect_by_id(scan_licenses(table(spark, files, SCHEMA)))
    assert [rows_by_id[doc_id].license for doc_id in range(len(files))] == [
        license_id for license_id, _ in TEMPLATES
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    doc_freq = Counter(
        word
        for _, word in {
            (name, word) for name, text in TEMPLATES for word in tokenize(text)
        }
    )
    num_licenses = len(dict(TEMPLATES))

    def vectorize(text):
        counts = Counter(tokenize(text)).items()
        weights = {
            word: (1 + math.log(tf))
            * (1 + math.log((1 + num_licenses) / (1 + doc_freq[word])))
            for word, tf in counts
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    text = "This widget is licensed under the Apache License, the Version 2.0"
    best_score = max(
        sum(x * vectorize(template).get(word, 0) for word, x in vectorize(text).items())
        for _, template in TEMPLATES
    )
    row = scan_licenses(table(spark, [(1, "a", "x", text)], SCHEMA)).first()
    assert (row.license, row.similarity) == (
        "Apache-2.0",
        pytest.approx(best_score),
    ) and best_score < 0.95


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    files = [
        (1, "a", "LICENSE-MIT", MIT),
        (2, "a", "LICENSE-APACHE", APACHE),
        (3, "a", "x", ""),
        (3, "a", "x", ""),
        (4, None, "x", ""),
        (5, "a", None, "All rights reserved."),
        (6, "a", "long", f"{generate_text(0, 500_000)}\n{MIT}"),
        (None, None, None, None),
    ]
    rows = scan_licenses(table(spark, files, SCHEMA)).collect()
    expected = [
        (1, "MIT"),
        (2, "Apache-2.0"),
        (3, "Apache-2.0"),
        (3, "Apache-2.0"),
        (4, None),
        (5, ALL_RIGHTS_RESERVED),
    ]
    assert Counter((row.doc_id, row.license) for row in rows) == Counter(
        [*expected, (6, "MIT"), (None, None)]
    )
    assert scan_licenses(table(spark, [], SCHEMA)).isEmpty()


def test_detects_exactly_the_sample_documents_with_license_notices(spark):
    files_df = read_corpus(spark, sample_dir(), "documents").withColumns(
        {"repo": F.col("source"), "path": F.lit("x")}
    )
    detected_ids = {
        row.doc_id for row in scan_licenses(files_df).filter("origin = 'own'").collect()
    }
    notice_re = re.compile("(?i)(licensed|released) under|rights reserved")
    assert (
        detected_ids
        == {
            row["doc_id"]
            for row in read_sample_rows("documents")
            if notice_re.search(row["text"])
        }
        != set()
    )
