"""Test licence scanning against a word-by-word reference search. The surrounding texts are synthetic."""

import random
import re

import pytest

from quarterbook.llm import queries
from quarterbook.llm.license_templates import (
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from quarterbook.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_document_rows,
    add_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, read_table_rows

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_base_phrase_matches(text):
    words = split(text)
    phrases = [
        (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
    ]
    return [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        starts, labels = (
            zip(*find_base_phrase_matches(row["text"]))
            if find_base_phrase_matches(row["text"])
            else ((), ())
        )
        first = min(starts, default=None)
        last = max(starts, default=None)
        expected.append(
            (
                row["doc_id"],
                len(split(row["text"])),
                len(starts),
                first,
                last,
                ",".join(sorted({*labels})),
            )
        )
    report = queries.license_report(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in report], expected)
    assert all(
        row.score == bool(row.labels) and row.base_labels in row.labels
        for row in report
    )
    assert {"gpl-3", "mit", "all-rights-reserved"} <= {row.labels for row in report}


def test_finds_all_phrase_occurrences_in_edge_case_rows(spark):
    rng = random.Random(1)
    parts = [
        "cc by nc",
        "CC",
        "by",
        "nc",
        "Under-the MIT\nlicense",
        "the mit",
        "apache license version 2",
        "0",
        "é",
    ]
    texts = [rng.choice([" ", "_"]).join(rng.choices(parts, k=40)) for _ in range(40)]
    rows = add_duplicate_and_null_ids(
        make_document_rows(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "cc by",
                "nc",
                "cc by ncé",
                generate_text(rng, 80_000) + " cc by nc",
            ]
        )
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [
                (match.start, match.label)
                for match in row.matches
                if match.template < len(BASE_LICENSE_PHRASES)
            ],
        )
        for row in scan_licenses(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual,
        [
            (
                row["doc_id"],
                len(split(row["text"])),
                find_base_phrase_matches(row["text"]),
            )
            for row in rows
        ],
    )


def test_matches_edited_notice_across_diagonals_but_not_scrambled_notice(spark):
    notice = NOTICE_TEMPLATES[0].text.split()
    edited = [
        *notice[:12],
        "kindly",
        "and",
        *notice[12:24],
        *notice[26:36],
        "gladly",
        *notice[36:],
    ]
    scrambled = [
        word
        for start in range(len(notice) - 6, -1, -6)
        for word in notice[start : start + 6]
    ]
    texts = [
        "one two three " + " ".join(words)
        for words in (edited, scrambled, notice[:20], notice * 2)
    ]
    matches = {
        row.doc_id: row.matches
        for row in scan_licenses(documents(spark, make_document_rows(texts))).collect()
    }
    n_words = len(split(NOTICE_TEMPLATES[0].text))
    assert list(map(tuple, matches[0])) == [
        (
            TEMPLATES.index(NOTICE_TEMPLATES[0]),
            "mit",
            3,
            n_words + 4,
            (n_words - 2) / n_words,
        )
    ]
    assert matches[1] == matches[2] == []
    assert [match.score for match in matches[3]] == [1, 1]


def test_empty_input_returns_no_rows_and_short_template_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT license")])
