"""Test sequence packing against the reference tokenizer and a token-by-token round-robin scheduler."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterbook.llm import queries, tokens
from quarterbook.llm.packing import (
    CREDIT_PER_TOKEN,
    DEFAULT_TOKENIZER,
    RoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_document_rows,
    add_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, read_table_rows


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def encode_texts(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_full_and_gapless(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, window
        ) and 0 < piece.length <= window - piece.offset
        position += piece.length


def test_packed_pieces_report_on_sample_data(spark, tiny_dir):
    rows = read_table_rows(tiny_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*token_ids, 1]
        for row, token_ids in zip(rows, encode_texts(row["text"] for row in rows))
    }
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]],
                "<u4",
            )
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert_full_and_gapless(pieces, 2048)

    source_totals = Counter()
    counts_by_sequence = defaultdict(Counter)
    for piece in pieces:
        source_totals[piece.source] += piece.length
        counts_by_sequence[piece.sequence_id][piece.source] += piece.length
    for sequence_id in range(len(counts_by_sequence) - 1):
        assert all(
            abs(
                counts_by_sequence[sequence_id][source]
                - 2048 * n / source_totals.total()
            )
            < 12
            for source, n in source_totals.items()
        )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(1, 20), min_size=1, max_size=4), st.floats(0.05, 9)
        ),
        min_size=1,
    )
)
def test_schedule_matches_reference_deficit_round_robin(queues):
    totals = np.array([sum(lengths) for lengths, _ in queues])
    quanta = np.array([int(quantum * CREDIT_PER_TOKEN) for _, quantum in queues])
    expected = []
    sent_counts = [0] * len(queues)
    deficits = [0] * len(queues)
    while len(expected) < totals.sum():
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while (
                deficits[queue] >= CREDIT_PER_TOKEN
                and sent_counts[queue] < totals[queue]
            ):
                expected.append((queue, sent_counts[queue]))
                sent_counts[queue] += 1
                deficits[queue] -= CREDIT_PER_TOKEN
    actual = {}
    for queue, (lengths, _) in enumerate(queues):
        starts = np.cumsum(lengths) - lengths
        _, *turns = RoundRobinSchedule(totals, quanta).turns(
            np.full(len(lengths), queue), starts, np.array(lengths)
        )
        actual |= {
            stream_offset + i: (queue, queue_offset + i)
            for queue_offset, length, stream_offset in zip(*turns)
            for i in range(length)
        }
    assert actual == dict(enumerate(expected))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_IDS", 3000)
    rng = random.Random(19)
    encoder = tokens.TokenEncoder(read_tokenizer_definition(name))
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\0'sTΣİ1.é́🩺",
        "<|endoftext|>",
        "word",
        "Word ",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(60)
        ] + EDGE_CASE_TEXTS[:7]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == encode_texts(texts, name)


def test_edge_case_rows_round_trip_through_sequences_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(20)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(60)] + EDGE_CASE_TEXTS
    rows = add_duplicate_and_null_ids(
        make_document_rows(texts, source=["a", "b", None, "a", "c", "d", "e"])
    )
    rows += [rows[5]] * 250
    pieces_df = pack_documents(documents(spark, rows), window=100, max_queues=4)
    assert_full_and_gapless(pieces_df.collect(), 100)
    assert_same_rows(
        pieces_df,
        pack_documents(
            documents(spark, rows[::-1], partitions=2), window=100, max_queues=4
        ),
    )
    reconstructed_docs = defaultdict(list)
    for sequence in (
        assemble_sequences(pieces_df, window=100, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    ):
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert token_ids[sequence.n_tokens :] == [7] * (100 - sequence.n_tokens) * (
            sequence.n_tokens.bit_count() > 1
        )
        for piece in sequence.pieces:
            reconstructed_docs[piece.doc_id, piece.copy_no] += token_ids[
                piece.offset : piece.offset + piece.length
            ]
    expected = [
        (row["doc_id"], [*token_ids, 1])
        for row, token_ids in zip(rows, encode_texts(row["text"] for row in rows))
    ]
    assert_same_rows(
        [(doc_id, token_ids) for (doc_id, _), token_ids in reconstructed_docs.items()],
        expected,
    )


def test_explicit_proportions_hold_until_source_is_exhausted(spark):
    docs_df = documents(spark, make_document_rows(["a " * 29] * 20, source=["x", "y"]))
    pieces_df = pack_documents(docs_df, window=40, proportions={"x": 3, "y": 1})
    assert_same_rows(
        pieces_df.filter("source = 'x'").groupBy("sequence_id").sum("length"),
        [(i, 30) for i in range(10)],
    )
    with pytest.raises(ValueError, match="every source"):
        pack_documents(docs_df, proportions={"x": 1})


def test_empty_table_produces_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []
