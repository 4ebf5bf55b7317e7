"""Test license rules on common notices and check the prefilter against an unfiltered scan."""

import re
import warnings

from hypothesis import find, settings
from hypothesis import strategies as st

from firmscope.llm import queries
from firmscope.llm.licenses import RULES, Rule, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_corpus
from tests.support import collect_multiset, collect_by_key

NOTICES = {
    "Released under the MIT License.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License");': "apache-2.0",
    "See http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "the GNU General Public License": "gpl",
    "the GNU Lesser General Public License": "lgpl",
    "GNU Lesser General\n * Public License, version 2.1": "lgpl-2.1",
    "GNU Lesser General Public License v3 or later": "lgpl-3.0-or-later",
    "GNU Affero General Public License v3.0": "agpl-3.0",
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": "gpl-2.0-or-later",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "# SPDX-License-Identifier: MIT-0": "mit-0",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    "Dual licensed: the 3-clause BSD license or GPLv2.": "bsd-3-clause,gpl-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "This file is not licensed under the GNU General Public License.": "",
    "© 2020. Tous droits réservés.": "rights-reserved",
    "Please submit license forms, and admit licensed drivers only.": "",
    "Wir fahren mit dem Zug.": "",
    generate_text(1): "",
}


def test_assigns_most_specific_label_to_common_notices(documents):
    scanned_df = scan_licenses(documents(enumerate(NOTICES))).selectExpr(
        "text",
        "array_join(licenses, ',') AS listed",
        "(license_score > 0) = (listed != '') AS fits",
    )
    assert collect_by_key(scanned_df.filter("fits"), "text", "listed") == NOTICES


def test_every_rule_passes_prefilter_and_matches_at_correct_offset(documents):
    fast_settings = settings(database=None, derandomize=True, phases=["generate"])
    with warnings.catch_warnings(action="ignore"):
        phrase_strategies = (
            st.from_regex(
                re.sub(r"\\S\+|\.\{1,60\}", "word", rule.pattern), fullmatch=True
            )
            for rule in RULES
        )
        texts = [
            find(strategy, bool, settings=fast_settings)
            for strategy in phrase_strategies
        ]
    expected = {
        (doc_id, rule_id, f" x {text} "[: match.start()].count(" "))
        for doc_id, text in enumerate(texts)
        for rule_id, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", f" x {text} ")
    }
    scanned_df = scan_licenses(
        documents((n, f"X: {text}.") for n, text in enumerate(texts))
    )
    detections = collect_multiset(
        scanned_df.selectExpr("doc_id", "inline(detections)"), "doc_id", "rule", "start"
    )
    assert (
        set(detections)
        == expected
        >= {(rule_id, rule_id, 1) for rule_id in range(len(RULES))}
    )
    assert len(RULES) >= 300


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(documents):
    rules = [
        Rule("inner", "b", "b c", priority=1, confidence=0.9),
        Rule("outer", "a", "a b c", priority=1, confidence=0.2),
        Rule("twin", "a", "a b c", priority=1, confidence=0.9),
        Rule("overlapping", "d", "c d", priority=1, confidence=0.3),
        Rule("long but weak", "e", "e f g h", priority=1, confidence=0.9),
        Rule("strong", "i", "h i", priority=2, confidence=0.4),
    ]
    row = scan_licenses(documents([(1, "A, b; c d e f g h i")]), rules).first()
    assert (row.licenses, row.license_score) == (
        ["outer", "overlapping", "strong"],
        0.4,
    )
    suppressed = [
        (match.label, match.start, match.stop) for match in row.detections if match[-1]
    ]
    assert suppressed == [("twin", 0, 3), ("inner", 1, 3), ("long but weak", 4, 8)]


def test_report_includes_suppressed_plain_phrase_matches(spark, tmp_path):
    rows = [(1, "GNU Lesser General Public License; " + "MIT license " * 20_000)]
    row = queries.document_licenses(
        spark, write_corpus(tmp_path, documents=rows)
    ).first()
    assert tuple(row) == (
        1,
        40_005,
        20_001,
        2,
        40_003,
        "gpl,mit",
        "gpl,lgpl,mit",
        0.5,
        "lgpl,mit",
    )


def test_handles_edge_case_rows(odd_docs):
    scanned_df = scan_licenses(odd_docs)
    assert (
        scanned_df.count() == len(EDGE_CASE_ROWS)
        and scanned_df.columns.count("detections") == 1
    )
    labels = collect_multiset(
        scanned_df.selectExpr("doc_id", "explode(licenses) AS label")
    )
    assert labels == {(-7, "mit"): 1, (8, "apache"): 1}
