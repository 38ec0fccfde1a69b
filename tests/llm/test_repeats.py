"""Test substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm import queries
from quarterbook.llm.repeats import find_repeats, remove_repeats
from quarterbook.llm.suffix_sort import find_duplicate_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_stored,
    documents,
    generate_text,
    make_document_rows,
    add_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, read_table_rows


def brute_force(rows, window):
    """Yield each row's document ID, byte length, repeated spans and the bytes outside those spans."""
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if window_counts[text[offset : offset + window]] > 1:
                repeat_mask[offset : offset + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield row["doc_id"], len(text), [
            run.span() for run in re.finditer(b"x+", repeat_mask)
        ], retained_bytes


def brute_force_on_words(rows, window):
    texts = [(row["text"] or "").encode() for row in rows]
    ngrams_by_doc = [
        list(zip(*(words[shift:] for shift in range(window))))
        for words in map(bytes.split, texts)
    ]
    ngram_counts = Counter(chain.from_iterable(ngrams_by_doc))
    for row, text, ngrams in zip(rows, texts, ngrams_by_doc):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        repeat_mask, retained_bytes = bytearray(len(word_spans)), bytearray(text)
        for offset, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                repeat_mask[offset : offset + window] = b"x" * window
        spans = [
            (word_spans[run.start()][0], word_spans[run.end() - 1][1])
            for run in re.finditer(b"x+", repeat_mask)
        ]
        for start, end in reversed(spans):
            del retained_bytes[start:end]
        yield row["doc_id"], len(text), spans, bytes(retained_bytes)


def assert_matches_brute_force(spark, rows, window, unit="bytes", **options):
    actual = find_repeats(documents(spark, rows), window, unit, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert_same_rows(
        actual,
        list((brute_force if unit == "bytes" else brute_force_on_words)(rows, window)),
    )


def test_repeated_passages_report_on_sample_data(spark, tiny_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            read_table_rows(tiny_dir, "documents"), 400
        )
    ]
    word_results = brute_force_on_words(read_table_rows(tiny_dir, "documents"), 50)
    expected = [
        (*row, n_bytes - len(retained_bytes))
        for row, (_, n_bytes, _, retained_bytes) in zip(
            expected, word_results, strict=True
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, tiny_dir), expected)


def test_report_detects_repeated_passage_of_short_words(spark, tmp_path):
    passage = " ".join(map(str, range(51)))
    rows = make_document_rows(
        [f"A {passage} B", f"C {passage} D", generate_text(random.Random(20), 90)],
        doc_id=[7, None, 7],
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_removed_by_words"
    )
    assert_same_rows(
        report_df, [(7, 0, len(passage)), (None, 0, len(passage)), (7, 0, 0)]
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"\0" * 70, b"ab" * 40]), min_size=1
    ),
    st.integers(1, 200),
)
def test_suffix_sort_returns_exactly_the_duplicate_windows_in_order(fragments, depth):
    data = b"".join(fragments).ljust(depth)
    windows = [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]
    starts = np.arange(len(windows))
    order, group_starts = find_duplicate_windows(
        np.frombuffer(data, np.uint8), starts, starts * 0, depth
    )
    duplicate_counts = Counter(
        {window: n for window, n in Counter(windows).items() if n > 1}
    )
    assert [windows[offset] for offset in order] == sorted(duplicate_counts.elements())
    assert [windows[offset] for offset in order[group_starts]] == sorted(
        duplicate_counts
    )


def test_byte_windows_handle_thresholds_overlaps_document_boundaries_and_edge_cases(
    spark,
):
    rng = random.Random(17)
    a, b, c, d, e = (generate_text(rng, 200)[:800] for _ in range(5))
    texts = [
        f"1{a[:400]}2",
        f"3{a[:400]}4",
        e,
        f"5{b[:399]}6",
        f"7{b[:399]}8",
        c[:300],
        c[300:600],
        c[:600],
    ]
    texts += [
        f"{d}|{d}",
        "q" * 400,
        "r" * 401,
        "st" * 201,
        generate_text(rng, 60_000, "cc") + e[100:700],
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(
        spark, add_duplicate_and_null_ids(make_document_rows(texts)), 400
    )


def test_word_windows_match_brute_force_on_sample_data(spark, tiny_dir):
    assert_matches_brute_force(
        spark, read_table_rows(tiny_dir, "documents"), 50, "words"
    )


def test_word_windows_ignore_word_length_and_whitespace(spark):
    rng = random.Random(19)
    short_words = " ".join(map(str, range(50)))
    below_threshold = generate_text(rng, 49, "cc")
    passage = generate_text(rng, 60, "bb")
    first_half = generate_text(rng, 30)
    second_half = generate_text(rng, 30)
    repeated_in_doc = generate_text(rng, 55)
    texts = [
        f"A {short_words} B",
        f"C {short_words}",
        generate_text(rng, 70),
        f"D {below_threshold} E",
        f"F {below_threshold} G",
    ]
    texts += [
        f" {passage}\n",
        "H " + passage.replace(" ", " \r\n"),
        first_half,
        second_half,
        f"{first_half} {second_half}",
    ]
    texts += [
        f"{repeated_in_doc} | {repeated_in_doc}",
        "q " * 50,
        "r " * 51,
        f"{generate_text(rng, 60_000, 'cc')} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(
        spark, add_duplicate_and_null_ids(make_document_rows(texts)), 50, "words"
    )


@pytest.mark.parametrize(
    "window, unit, bucket_runs",
    [(400, "bytes", 16), (9, "bytes", 8), (50, "words", 16)],
)
def test_splitting_skewed_buckets_does_not_change_results(
    spark, as_if_large, window, unit, bucket_runs
):
    rng = random.Random(18)
    passage = generate_text(rng, 120, "bb")
    fillers = [generate_text(rng, 40) for _ in range(100)]
    texts = [
        rng.choice(fillers)
        + passage[rng.choice([0, 0, 400, 550]) :]
        + rng.choice(fillers)
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark,
        make_document_rows(texts + [generate_text(rng, 150)] * 80),
        window,
        unit,
        bucket_runs=bucket_runs,
    )


def test_removal_preserves_utf8_boundaries_other_columns_and_unaffected_rows(spark):
    rows = make_document_rows(
        [
            "Aé-shared-ç1",
            "Bĩ-shared-è2",
            "copy of a text",
            " copy of a text",
            "unique",
            None,
            "",
        ]
    )
    rows[4]["n_chars"] = None
    expected = [
        {**rows[0], "text": "A1", "n_chars": 2},
        {**rows[1], "text": "B2", "n_chars": 2},
        *rows[4:],
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows), window=8), list(map(as_stored, expected))
    )


@pytest.mark.parametrize("unit", ["bytes", "words"])
def test_empty_table_has_no_repeats(spark, unit):
    assert find_repeats(documents(spark, []), unit=unit).collect() == []
