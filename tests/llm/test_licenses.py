"""Tests that license notices match at any position and near misses do not. All notices are synthetic."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_doc_rows,
    random_words,
    read_table_rows,
)
from undersold.llm.__main__ import main
from undersold.llm.license_templates import TEMPLATES, Template
from undersold.llm.licenses import with_license_notices

MIT_GRANT_TEXT = TEMPLATES[1].text
ONE_LINE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def scan(spark, texts):
    docs = corpus(spark, make_doc_rows(texts)).withColumnRenamed("size", "notices")
    return [
        row.notices for row in with_license_notices(docs).orderBy("doc_id").collect()
    ]


def embed_in_random_text(notice, before=200):
    return " ".join([*random_words(notice, before), notice, *random_words(0, 200)])


def test_distinguishes_similar_license_templates(spark):
    texts = [
        variant
        for t in TEMPLATES
        for variant in (t.text, embed_in_random_text(t.text.upper()))
    ]
    actual = [[notice.license for notice in notices] for notices in scan(spark, texts)]
    assert actual == [[template.license] for template in TEMPLATES for _ in range(2)]


def test_detects_all_notices_in_long_text_in_order(spark):
    (notices,) = scan(
        spark,
        [embed_in_random_text("\n".join([*ONE_LINE_NOTICES] * 20), before=30_000)],
    )
    assert [notice.license for notice in notices] == [*ONE_LINE_NOTICES.values()] * 20
    assert (notices[0].start, notices[0].end) == (30_001, 30_005)


def test_matches_minor_variations_and_reports_diff(spark):
    reworded = (
        MIT_GRANT_TEXT.replace("any person", "anyone")
        .replace(" ", "\n * ")
        .replace('"', "”")
    )
    (notice,), (british_notice,) = scan(
        spark, [embed_in_random_text(reworded), "under the MIT\u00a0licence"]
    )
    assert (notice.license, notice.missing, notice.added) == (
        "MIT",
        ["any", "person"],
        ["anyone"],
    )
    assert notice.saving > 0.4 and british_notice.license == "MIT"


def test_near_misses_and_edge_case_texts_do_not_match(spark):
    negative_cases = [
        MIT_GRANT_TEXT.replace("is hereby", "is not hereby"),
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 2.5.",
        embed_in_random_text("She left her driving license under the car."),
        *EDGE_CASE_TEXTS,
    ]
    assert scan(spark, negative_cases * 2) == [[]] * len(negative_cases) * 2
    assert scan(spark, []) == []


def test_rejects_template_without_cue(spark):
    with pytest.raises(ValueError, match="cues"):
        with_license_notices(corpus(spark, []), [Template("Own", "Do as you please")])


def test_license_scan_query_matches_substring_search(spark, tables, tmp_path):
    expected = {
        doc_id: ",".join(
            sorted(name for line, name in ONE_LINE_NOTICES.items() if line in text)
        )
        or None
        for doc_id, text in read_table_rows(tables, "documents", "doc_id", "text")
    }
    main(["license_scan", tables, str(tmp_path / "found.parquet")])
    actual = dict(read_table_rows(tmp_path, "found", "doc_id", "licenses"))
    assert actual == expected and len(set(actual.values())) > 5
