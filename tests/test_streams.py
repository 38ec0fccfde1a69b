"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quarterbook import storage
from quarterbook.streaming import runner, statements
from tests import by_hand
from tests.expected import QUERIES, assert_expected
from tests.support import add_rows, assert_same_rows, read_table_rows, write_tables

STREAMED_TABLES = {
    "stream_expense_summary": "expense_ledger",
    "stream_top_states": "expense_ledger",
    "stream_above_market": "expense_ledger",
    "stream_dedup_statement_lines": "statement_lines",
    "stream_daily_quality": "statement_lines",
    "stream_consolidate_archives": "statement_archives",
    "stream_registry_upserts": "registry_files",
    "stream_history_lookups": "lookup_requests",
}


@pytest.mark.parametrize("name, table", STREAMED_TABLES.items())
def test_handles_out_of_order_batches_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    static_tables = {
        table_name: read_table_rows(awkward_dir, table_name)
        for table_name in ("operator_registry", "expense_ledger")
    }
    rows = read_table_rows(awkward_dir, table)
    random.Random(8).shuffle(rows)
    input_dir = write_tables(tmp_path / "data", **{**static_tables, table: rows[0::3]})

    def run_stream():
        return QUERIES[name](spark, input_dir, str(tmp_path / "out"), files_per_batch=1)

    assert_expected(name, run_stream(), input_dir)

    add_rows(input_dir, table, rows[1::3])
    add_rows(input_dir, table, rows[2::3])
    create_marker = storage.create_marker
    attempts = itertools.count()

    def fail_before_then_after_commit(session, path):
        if next(attempts):
            create_marker(session, path)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "create_marker", fail_before_then_after_commit)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_stream()
    assert_expected(name, run_stream(), awkward_dir)
    assert_expected(name, run_stream(), awkward_dir)


def test_lines_with_invalid_keys_are_quarantined_once(spark, awkward_dir, tmp_path):
    statements.stream_dedup_statement_lines(spark, awkward_dir, str(tmp_path))
    claims = [
        line
        for line in read_table_rows(awkward_dir, "statement_lines")
        if by_hand.is_claims(line["descricao"])
    ]
    expected = {
        (line["line_id"], line["reg_ans"])
        for line in claims
        if by_hand.to_key(line["reg_ans"]) is None
    }
    assert_same_rows(
        pq.read_table(tmp_path / "bad_key_lines/rows", columns=["line_id", "reg_ans"]),
        list(expected),
    )


def test_corrupt_archives_are_reported_and_session_config_is_preserved(
    spark, awkward_dir, tmp_path
):
    statements.stream_consolidate_archives(spark, awkward_dir, str(tmp_path))
    archives = read_table_rows(awkward_dir, "statement_archives")
    expected = [
        (row["archive_id"],)
        for row in archives
        if by_hand.members(row["archive_bytes"]) is None
    ]
    assert_same_rows(
        pq.read_table(tmp_path / "corrupt_archives/rows", columns=["archive_id"]),
        expected,
    )
    assert all(
        spark.conf.get(setting, None) is None for setting in runner.STATE_SETTINGS
    )
