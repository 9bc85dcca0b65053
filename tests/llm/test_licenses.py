"""Tests for license scanning: match positions against SQL, and labels on synthetic statements."""

import random
import re

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from rxmill.llm import queries, sql
from rxmill.llm.license_rules import RULES, parse_rules
from rxmill.llm.licenses import scan_licenses
from rxmill.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    make_documents_df,
    lower_ascii,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import make_records, write_table

EXPECTED_LABELS = {
    "// SPDX-License-Identifier: MIT": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    " * Licensed under the Apache\n * License, Version 2.0": ["apache-2"],
    "Shared under CC BY 4.0": ["cc-by"],
    "Shared under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "under a Creative Commons Attribution-NonCommercial license": ["cc-by-nc"],
    "GNU General Public License, version 3": ["gpl-3"],
    "GNU Lesser General Public License version 3": ["lgpl-3"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "the GNU General Public License": ["gpl"],
    "Dual: GPLv2 or the 3-clause BSD license": ["bsd-3-clause", "gpl-2"],
    "Mozilla Public License, v. 2.0": ["mpl-2"],
    "© 2021 Nobody. Tous droits réservés.": ["all-rights-reserved", "copyright-notice"],
    "Wir fahren mit dem Zug, submit license plates to the acc by noon": [],
}


def test_every_rule_keyword_appears_in_its_pattern():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:
        assert rule.keyword in re.split(r"[ ()|?:]", rule.pattern)
        assert 0 < rule.priority <= 100 and not re.fullmatch(rule.pattern, "")


@pytest.fixture(scope="module")
def wordings():
    """Return (rule index, text) pairs, with several texts generated from each rule's pattern."""
    drawn = set()
    patterns = (strategies.from_regex(rule.pattern, fullmatch=True) for rule in RULES)
    for rule_id, pattern in enumerate(patterns):

        @settings(max_examples=12, derandomize=True, deadline=None)
        @given(strategies.tuples(strategies.just(rule_id), pattern))
        def draw(wording):
            drawn.add(wording)

        draw()
    return sorted(drawn)


def test_every_rule_matches_its_generated_texts_after_prefilter(spark, wordings):
    comment_rows = [
        (rule_id, f"/* {text.replace(' ', ', ')}. */") for rule_id, text in wordings
    ]
    scanned_df = scan_licenses(make_documents_df(spark, comment_rows))
    unmatched_df = scanned_df.where(
        ~F.array_contains("matches.rule", F.col("doc_id").cast("int"))
    )
    assert {rule_id for rule_id, _ in wordings} == set(range(len(RULES)))
    assert unmatched_df.select("text").collect() == []


def test_most_specific_match_determines_label(spark):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(EXPECTED_LABELS)))
    assert_same_rows(scanned_df.select("text", "labels"), EXPECTED_LABELS.items())


def test_keyword_prefilter_drops_no_matches(spark):
    all_keywords = " ".join(rule.keyword for rule in RULES)
    texts = [all_keywords, *EXPECTED_LABELS, *(rule.pattern for rule in RULES)]
    for row in scan_licenses(make_documents_df(spark, enumerate(texts))).collect():
        normalized = re.sub(
            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", f" {lower_ascii(row.text)} "
        )
        expected = [
            (
                normalized.count(" ", 0, match.start()),
                normalized.count(" ", 0, match.end()),
                rule_id,
            )
            for rule_id, rule in enumerate(RULES)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
        ]
        assert [match[:3] for match in row.matches] == sorted(expected)


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    rules = parse_rules(
        "first 50 a a b\ntwin 50 a a b\ninner 50 b b\nbeside 50 c b c\nstrong 60 d d\nweak 10 d d e"
    )
    [row] = scan_licenses(
        make_documents_df(spark, [(1, "a b c, d e")]), rules
    ).collect()
    assert (len(row.matches), row.labels, row.score) == (
        6,
        ["beside", "first", "strong"],
        0.6,
    )


def test_report_matches_sql(spark, medium_dir):
    report_df = queries.license_statements(spark, medium_dir)
    assert_no_python_or_shuffle(report_df)
    assert_matches_sql(
        report_df.drop("labels", "score"), sql.LICENSE_PHRASES, medium_dir
    )


def test_noisy_text_positions_match_sql_and_base_labels_are_preserved(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "under THE ",
        "MIT_license",
        "Apache License Version 2",
        "cc-by-nc",
        " sa",
    ]
    fragments += "  ..\néİ0"
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    write_table(tmp_path, DOCUMENTS, make_records("doc_id text", *enumerate(texts)))
    report_df = queries.license_statements(spark, str(tmp_path))
    assert_matches_sql(
        report_df.drop("labels", "score"), sql.LICENSE_PHRASES, str(tmp_path)
    )
    for base_labels, labels in collect_rows(
        report_df.where("n_base > 0").select("base_labels", "labels")
    ):
        assert set(base_labels.split(",")) <= set(labels.split(","))


def test_handles_long_texts_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    rows = [(None, None), (None, None), (1, "CC BY-NC é. " * 20_000)]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"labels": F.lit(1), "score": F.lit("mine")}
    )
    scanned_df = scan_licenses(docs_df).select(
        "n_words", F.size("detections"), "labels", "score"
    )
    assert_same_rows(
        scanned_df, [(0, 0, [], 0.0)] * 2 + [(80_000, 20_000, ["cc-by-nc"], 0.8)]
    )
    assert scan_licenses(docs_df.limit(0)).isEmpty()
