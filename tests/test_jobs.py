"""Tests for batch job outputs and for rerunning jobs after a success or failure.

All statements, registries and corrupt files here are synthetic test data.
"""

import csv
import gzip
import io
import json
import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterbook import cli, storage
from quarterbook.jobs import consolidate, exports, loads, maintenance, stages, summarize
from quarterbook.operators import entities, facts
from quarterbook.plans import inputs
from quarterbook.sinks.merged import MergedTable, last_write_wins
from quarterbook.sinks.outputs import Outputs
from quarterbook.sinks.warehouse import Warehouse
from quarterbook.sources import folders, handoff, large_files
from tests import by_hand
from tests.awkward import build_zip
from tests.expected import QUERIES, SQL, assert_expected
from tests.support import (
    VALID_TAX_ID,
    add_rows,
    assert_same_rows,
    create_df,
    make_ledger_rows,
    money,
    run_sql,
    read_table_rows,
    collect_tuples,
    write_tables,
)

STATEMENT = 'REG_ANS;DESCRICAO;VL_SALDO_FINAL\n7;"evento ""a"";\r\nb";10,50\n8;provisão de sinistros;2\n7;aluguel;1\n'


def read_part_bytes(folder: Path) -> list[bytes]:
    parts = sorted(folder.glob("part-*"))
    return [
        (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        )
        for part in parts
    ]


def read_and_validate_export(
    output: Path, name: str, header: list[str]
) -> list[list[str]]:
    """Return CSV records in file order after checking each part's BOM and header and that the gzip copy matches."""
    records_by_format = []
    for folder in (output / f"{name}_csv", output / f"{name}_csv_gz"):
        parts = read_part_bytes(folder)
        assert parts and all(
            part.startswith(by_hand.BOM + ";".join(header).encode() + b"\n")
            for part in parts
        )
        readers = (
            csv.reader(io.StringIO(part.decode(), newline=""), delimiter=";")
            for part in parts
        )
        records_by_format.append(
            [record for reader in readers for record in list(reader)[1:]]
        )
    assert sorted(records_by_format[0]) == sorted(records_by_format[1])
    return records_by_format[0]


def stored(path: Path, *columns: str) -> list[tuple]:
    return collect_tuples(pq.read_table(path, columns=list(columns)))


def list_part_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("part-*") if "_previous" not in path.parts}


def write_landing_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def create_failing_df(spark):
    return spark.range(0, 100, 1, 2).selectExpr(
        "if(id < 70, id, raise_error('stopped')) AS id"
    )


def test_output_is_replaced_only_on_success_and_previous_version_is_kept(
    spark, tmp_path
):
    outputs = Outputs(spark, str(tmp_path / "out [1]"))
    outputs.write_table("numbers", spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        outputs.write_table("numbers", create_failing_df(spark))
    assert collect_tuples(outputs.read_table("numbers")) == [(0,)]
    assert collect_tuples(outputs.write_table("numbers", spark.range(5, 6))) == [(5,)]
    (backup_dir,) = (tmp_path / "out [1]" / "_previous").iterdir()
    assert stored(backup_dir, "id") == [(0,)]


def test_end_to_end_from_statement_files_to_summary_sql_export_and_lookups(
    spark, tmp_path, capsys
):
    files = {
        "2T2019/1T2024.CSV": STATEMENT.encode("latin-1"),
        "b/cut.txt": b'a;b\n"1',
        "c.pdf": STATEMENT.encode(),
    }
    registry = write_landing_files(
        tmp_path / "registry",
        {"r.csv": f"CD_OP,CNPJ,Razao_Social\n7,{VALID_TAX_ID},SETE\n".encode()},
    )
    output = tmp_path / "out"
    command = [
        "consolidate",
        "--statements",
        write_landing_files(tmp_path / "in", files),
        "--output",
        str(output),
    ]
    assert cli.main(command) == 0
    assert sorted(read_and_validate_export(output, "ledger", by_hand.LEDGER_HEADER))[0][
        5:
    ] == ["", "", "N/A"]

    assert cli.main([*command, "--registry", registry]) == 0
    assert sorted(
        read_and_validate_export(output, "ledger", by_hand.LEDGER_HEADER)
    ) == [
        ["7", "2024", "1T", "10.50", 'evento "a";\r\nb', VALID_TAX_ID, "SETE", "N/A"],
        ["8", "2024", "1T", "2.00", "provisão de sinistros", "", "", "N/A"],
    ]
    assert stored(output / "skipped_files", "file_path", "status") == [
        ("b/cut.txt", "unreadable")
    ]

    for ledger_name in ("ledger", "ledger_csv", "ledger_csv_gz"):
        assert (
            cli.main(
                [
                    "summarize",
                    "--ledger",
                    str(output / ledger_name),
                    "--output",
                    str(output),
                ]
            )
            == 0
        )
        assert stored(output / "summary", "legal_name", "total") == [
            ("SETE", money(10.5))
        ]
    for non_ledger_dir in (
        output / "skipped_files",
        output / "summary_csv",
        output / "validation_counts",
    ):
        assert (
            cli.main(
                ["summarize", "--ledger", str(non_ledger_dir), "--output", str(output)]
            )
            == 1
        )
        assert stored(output / "summary", "legal_name", "total") == [
            ("SETE", money(10.5))
        ]

    source_args = ["--ledger", str(output / "ledger_csv"), "--registry", registry]
    assert cli.main(["export-sql", *source_args, "--output", str(output)]) == 0
    assert f"VALUES (7, '{VALID_TAX_ID}', 'SETE', NULL);".encode() in b"".join(
        read_part_bytes(output / "sql_1_entities")
    )

    capsys.readouterr()
    assert cli.main(["history", *source_args, "11.222.333/0001-81"]) == 0
    assert "|7|1|2024|1T|10.50|" in capsys.readouterr().out.replace(" ", "")
    assert cli.main(["search", "--registry", registry, "set"]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|1|10|1|" in stdout and f"|7|{VALID_TAX_ID}|SETE|" in stdout


def test_end_to_end_from_raw_archives_to_overview_and_analytics_reports(
    spark, tmp_path
):
    def build_archive(quarter, first_amount, second_amount):
        lines = f"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n7;evento;{first_amount}\n8;sinistro;{second_amount}\n9;evento;1\n"
        return build_zip(
            [(f"{quarter}2025.csv", lines.encode()), ("leia-me.txt", b"notes")]
        )

    downloads = {
        "1T.zip": build_archive("1T", 100, 10),
        "_b/3T.zip": build_archive("3T", 150, 30),
        "x.zip": b"",
    }
    archives_dir = write_landing_files(tmp_path / "zips", downloads)
    registry_csv = (
        b"Registro_ANS;Razao_Social;Modalidade;UF\n7;SETE;Cooperativa;SP\n8;OITO;;RJ\n"
    )
    registry_args = [
        "--registry",
        write_landing_files(
            tmp_path / "registry", {"r.csv": registry_csv, "s.csv": b"a;b"}
        ),
    ]
    output = tmp_path / "out"
    assert (
        cli.main(
            [
                "load-downloads",
                "--archives",
                archives_dir,
                *registry_args,
                "--output",
                str(output),
            ]
        )
        == 0
    )
    assert_same_rows(
        stored(output / "warehouse/entities", "entity_id", "category"),
        [(7, "Cooperativa"), (8, None)],
    )
    assert stored(output / "skipped_archives", "url", "status") == [
        ("x.zip", "corrupt")
    ]
    assert stored(output / "skipped_files", "member") == [("leia-me.txt",)] * 2
    assert stored(output / "skipped_registry_files", "file_path") == [("s.csv",)]
    assert stored(output / "orphan_expenses", "entity_id") == [(9,)] * 2

    ledger_command = ["answer", "--ledger", str(output / "ledger_csv"), *registry_args]
    for command in (
        ledger_command,
        ["answer-warehouse", "--warehouse", str(output / "warehouse")],
    ):
        assert cli.main([*command, "--output", str(output)]) == 0
        overview = json.loads(b"".join(read_part_bytes(output / "overview")))
        assert overview == {
            "total_geral": 292,
            "top_ufs": [{"uf": "SP", "total": 250}, {"uf": "RJ", "total": 40}],
        }
        assert stored(output / "top_growth", "legal_name", "growth_pct") == [
            ("OITO", 200),
            ("SETE", 50),
        ]
        assert stored(output / "state_mean_per_entity", "state_code", "mean") == [
            ("SP", 250),
            ("RJ", 40),
        ]
        assert stored(output / "above_market_by_quarter", "n_entities") == [(1,)]

    assert (
        cli.main(
            [
                "consolidate-archives",
                "--archives",
                archives_dir,
                "--output",
                str(output),
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["answer", "--ledger", str(output / "ledger"), "--output", str(output)]
        )
        == 0
    )
    assert json.loads(b"".join(read_part_bytes(output / "overview"))) == {
        "total_geral": 292,
        "top_ufs": [],
    }


def test_summary_is_exported_in_rank_order_with_validation_counts(
    spark, as_if_large, awkward_dir, tmp_path
):
    for _ in range(2):
        result = summarize.summarize_expenses(spark, awkward_dir, str(tmp_path))
    records = read_and_validate_export(
        tmp_path, "summary", list(summarize.SUMMARY_HEADERS.values())
    )
    ranked_rows = result.orderBy("rank_no").collect()
    assert records == [
        [*row[:2], *(f"{value:.2f}" for value in row[2:5]), str(row.n_rows)]
        for row in ranked_rows
    ]
    counts = json.loads(b"".join(read_part_bytes(tmp_path / "validation_counts")))
    assert [counts] == run_sql(awkward_dir, SQL["quality_counts"]).to_pylist()


def test_missing_input_exits_with_error(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "summarize",
                "--ledger",
                str(tmp_path / "absent"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "input not found" in capsys.readouterr().err


def test_corrupt_registry_does_not_drop_ledger_rows(spark, tmp_path, caplog):
    write_landing_files(
        tmp_path,
        {"in/1T2025.csv": STATEMENT.encode(), "registry.parquet": b"not a table"},
    )
    ledger = consolidate.consolidate_files(
        spark, str(tmp_path / "in"), str(tmp_path / "registry.parquet")
    )
    assert_same_rows(ledger.select("entity_id", "legal_name"), [(7, None), (8, None)])
    assert "no usable registry" in caplog.text


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_landing_files(tmp_path, {"summary/notes.txt": b"mine"})
    with pytest.raises(FileExistsError):
        Outputs(spark, str(tmp_path)).write_table("summary", spark.range(1))
    assert (tmp_path / "summary/notes.txt").read_bytes() == b"mine"


def test_ledger_csv_export_round_trip(spark, awkward_dir, tmp_path):
    returned_rows = exports.export_consolidated(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    csv_body = b"".join(
        part.partition(b"\n")[2] for part in read_part_bytes(tmp_path / "ledger_csv")
    ).decode()
    assert sorted(csv_body.split("\n")) == sorted(
        "".join(row.record + "\n" for row in returned_rows).split("\n")
    )
    ledger = inputs.ledger(spark, awkward_dir).select(*handoff.LEDGER_HEADERS)
    assert (
        len(read_and_validate_export(tmp_path, "ledger", by_hand.LEDGER_HEADER))
        == ledger.count()
    )
    reloaded_df = folders.read_ledger(spark, str(tmp_path / "ledger_csv")).select(
        *handoff.LEDGER_HEADERS
    )
    # The format serializes nulls and empty strings identically, and a missing amount is read as 0.
    assert_same_rows(reloaded_df, ledger.replace("", None).fillna({"amount": 0}))


def test_sql_and_json_exports_match_returned_rows(spark, awkward_dir, tmp_path):
    def sort_lines(chunks):
        return sorted("".join(chunks).split("\n"))

    def read_output_lines(name):
        return sort_lines(part.decode() for part in read_part_bytes(tmp_path / name))

    statements = exports.export_sql_inserts(spark, awkward_dir, str(tmp_path)).collect()
    for kind, name in (("entity", "sql_1_entities"), ("expense", "sql_2_expenses")):
        assert read_output_lines(name) == sort_lines(
            row.statement + "\n" for row in statements if row.kind == kind
        )
    records = exports.export_json_records(spark, awkward_dir, str(tmp_path)).collect()
    assert read_output_lines("ledger_json") == sort_lines(
        row.json_text + "\n" for row in records
    )


def test_overview_is_written_as_single_json_document(spark, awkward_dir, tmp_path):
    overall, *states = sorted(
        collect_tuples(exports.expense_overview(spark, awkward_dir, str(tmp_path)))
    )
    document = json.loads(
        b"".join(read_part_bytes(tmp_path / "overview")), parse_float=Decimal
    )
    assert document == {
        "total_geral": overall[2],
        "top_ufs": [{"uf": uf, "total": total} for _, uf, total in states],
    }


def test_every_row_is_written_to_valid_or_rejected_partition(
    spark, awkward_dir, tmp_path
):
    summarize.validate_ledger_rows(spark, awkward_dir, str(tmp_path))
    expected = collect_tuples(
        run_sql(awkward_dir, SQL["validate_ledger_rows"]).select(["row_id", "is_valid"])
    )
    for verdict, is_valid in (("valid", True), ("rejected", False)):
        rows = stored(
            tmp_path / "validated_rows" / f"verdict={verdict}", "row_id", "is_valid"
        )
        assert_same_rows(rows, [row for row in expected if row[1] == is_valid])


def test_run_all_stages_stops_on_failure_and_can_resume(
    spark, awkward_dir, tmp_path, capsys, monkeypatch
):
    def fail_after_partial_write(ledger, outputs):
        outputs.write_table("summary", ledger)
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(stages, "write_summary", fail_after_partial_write)
        assert (
            cli.main(["run-all", "--data", awkward_dir, "--output", str(tmp_path)]) == 1
        )
    assert "stage 'summarize' failed: disk full" in capsys.readouterr().err
    assert not (tmp_path / "sql_1_entities").exists()

    ledger_files = list_part_files(tmp_path / "ledger")
    assert_expected(
        "run_all_stages",
        stages.run_all_stages(spark, awkward_dir, str(tmp_path), "summarize"),
        awkward_dir,
    )
    assert list_part_files(tmp_path / "ledger") == ledger_files

    result = stages.run_all_stages(spark, awkward_dir, str(tmp_path))
    assert_expected("run_all_stages", result, awkward_dir)
    row_counts = {name: n_rows for name, n_rows, _ in result.collect()}
    assert (
        len(read_and_validate_export(tmp_path, "ledger", by_hand.LEDGER_HEADER))
        == row_counts["ledger"]
    )
    assert (
        b"".join(read_part_bytes(tmp_path / "sql_1_entities")).count(b"INSERT INTO")
        == row_counts["entity_inserts"]
    )
    assert (
        b"".join(read_part_bytes(tmp_path / "sql_2_expenses")).count(b"INSERT INTO")
        == row_counts["expense_inserts"]
    )

    downloads = {
        row["url"]: row["archive_bytes"]
        for row in by_hand.get_rows_in_landing_order(awkward_dir, "statement_archives")
    }
    archive_urls = {url for _, url, _ in by_hand.resolve_archive_links(awkward_dir)}
    expected_skipped = [
        (url,)
        for url in archive_urls
        if by_hand.members(downloads.get(url, b"")) is None
    ]
    assert_same_rows(stored(tmp_path / "skipped_archives", "url"), expected_skipped)


def test_downstream_stage_rejects_incomplete_ledger(spark, awkward_dir, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        Outputs(spark, str(tmp_path)).write_table("ledger", create_failing_df(spark))
    with pytest.raises(stages.StageFailedError, match="no complete output"):
        stages.run_all_stages(
            spark, awkward_dir, str(tmp_path), first_stage="export-sql"
        )


def test_load_commands_write_tables_and_quality_reports(spark, tmp_path):
    def run_cli(command, option, files, *extra_args):
        assert (
            cli.main(
                [
                    command,
                    option,
                    write_landing_files(tmp_path / command, files),
                    "--output",
                    str(tmp_path),
                    *extra_args,
                ]
            )
            == 0
        )

    run_cli(
        "build-entities",
        "--registry",
        {"a.csv": b"CNPJ;UF\n1;SP\n", "b.csv": b"Registro ANS;SG_UF\n5.0;RJ\n5;BA\n"},
    )
    assert stored(tmp_path / "entities", "entity_id", "state_code", "file_id") == [
        (5, "RJ", 2)
    ]
    assert stored(tmp_path / "skipped_registry_files", "file_path", "headers") == [
        ("a.csv", ["CNPJ", "UF"])
    ]

    run_cli(
        "load-registry",
        "--registry",
        {"r.csv": 'x\r\n"1";"0012";"AÇÃO"\r\n1\r\njunk\r\n2\r\n'.encode("latin-1")},
    )
    assert (1, "0012", "AÇÃO") in stored(
        tmp_path / "operators", "entity_id", "tax_id", "legal_name"
    )
    assert_same_rows(
        stored(tmp_path / "key_violations", "key_value", "n_rows"), [(1, 2), (None, 1)]
    )

    run_cli(
        "load-ledger",
        "--handoff",
        {"h.csv": b"x\n7;a;b;c;2024;2T;1,5;evento\n"},
        "--layout",
        "bulk",
    )
    assert stored(tmp_path / "expenses", "entity_id", "ref_year", "amount") == [
        (7, 2024, money(1.5))
    ]

    run_cli(
        "build-expenses",
        "--handoff",
        {"b.csv": b"RegistroANS;Ano\n3\n", "a.csv": b"Ano;RegistroANS\n;9\n;x\n;8\n"},
    )
    assert_same_rows(
        stored(tmp_path / "expenses", "expense_id", "entity_id"),
        [(1, 9), (2, 8), (3, 3)],
    )


@pytest.mark.parametrize(
    "name, large_bytes",
    [
        *((name, 10**6) for name in ("crawl_and_consolidate", "screen_files")),
        *((name, 10**6) for name in ("load_ledger_positional", "build_expenses")),
        *(
            (name, 100)
            for name in (
                "crawl_and_consolidate",
                "detect_csv_dialect",
                "load_registry_positional",
            )
        ),
    ],
)
def test_raw_directory_input_matches_file_table_input(
    spark, awkward_dir, tmp_path, monkeypatch, name, large_bytes
):
    monkeypatch.setattr(large_files, "LARGE_FILE_BYTES", large_bytes)
    monkeypatch.setattr(large_files, "SLAB_BYTES", large_bytes)
    tables = {
        table: read_table_rows(awkward_dir, table)
        for table in ("listing_pages", "statement_archives")
    }
    for table, rows in tables.items():
        add_rows(tmp_path / "raw", table, rows)
    for table in ("statement_files", "registry_files", "handoff_files"):
        file_rows = read_table_rows(awkward_dir, table)
        rows_by_path = sorted(
            (f"{row.get('layout', 'all')}/{row['file_path']}", row) for row in file_rows
        )
        tables[table] = [
            {**row, "file_id": n, "file_path": path}
            for n, (path, row) in enumerate(rows_by_path, 1)
        ]
        write_landing_files(
            tmp_path / "raw" / table,
            {path: row["file_bytes"] for path, row in rows_by_path},
        )
    assert_expected(
        name,
        QUERIES[name](spark, str(tmp_path / "raw")),
        write_tables(tmp_path / "tables", **tables),
    )


def test_extract_unzips_archives_and_reports_corrupt_files(spark, tmp_path):
    archives_dir = write_landing_files(
        tmp_path / "in",
        {
            "a/1T.zip": build_zip([("x.csv", b"line")]),
            "2T.ZIP": b"<html>",
            "note.txt": b"x",
        },
    )
    assert (
        cli.main(["extract", "--archives", archives_dir, "--output", str(tmp_path)])
        == 0
    )
    assert stored(tmp_path / "corrupt_archives", "url") == [("2T.ZIP",)]
    assert ("a/1T.zip", "x.csv", b"line") in stored(
        tmp_path / "members", "url", "member", "file_bytes"
    )


def test_named_queries_can_be_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "top_growth: The five company names" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "find_orphans", "--data", awkward_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert_expected(
        "find_orphans", spark.read.parquet(str(tmp_path / "find_orphans")), awkward_dir
    )


def test_warehouse_load_and_period_overwrite_are_idempotent(
    spark, awkward_dir, tmp_path
):
    loads.load_star_schema(spark, awkward_dir, str(tmp_path))
    assert_expected(
        "load_star_schema",
        loads.load_star_schema(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
    )
    assert len(stored(tmp_path / "orphan_expenses", "expense_id")) == len(
        run_sql(awkward_dir, SQL["find_orphans"])
    )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), database="reopened")
    assert_expected(
        "summarize_expenses", warehouse.read("expense_summary"), awkward_dir
    )
    period_filter = "ref_year = 2025 AND ref_quarter = '1T'"
    other_rows = collect_tuples(
        warehouse.read("expenses").filter(f"NOT ({period_filter})")
    )
    files_before = list_part_files(tmp_path / "warehouse")
    for _ in range(2):
        warehouse.replace_periods(
            facts.build_expenses(
                create_df(spark, "expense_ledger", make_ledger_rows({"amount": 42}))
            )
        )
    assert_same_rows(
        warehouse.read("expenses").filter(f"NOT ({period_filter})"), other_rows
    )
    assert collect_tuples(
        warehouse.read("expenses").filter(period_filter).select("expense_id", "amount")
    ) == [(max(other_rows)[0] + 1, 42)]
    assert {
        path.parts[-3:-1]
        for path in files_before ^ list_part_files(tmp_path / "warehouse")
    } == {("ref_year=2025", "quarter_key=1T")}


def test_large_period_is_written_by_multiple_tasks(spark, tmp_path):
    period_df = spark.range(0, 600, 1, 6).selectExpr(
        "id AS entity_id", "2025 AS ref_year", "'1T' AS ref_quarter"
    )
    assert_same_rows(
        Outputs(spark, str(tmp_path)).write_periods("facts", period_df), period_df
    )
    assert len(list_part_files(tmp_path)) == 6


def test_reload_periods_overwrites_only_affected_partitions(spark, tmp_path):
    ledger = make_ledger_rows(
        {"ref_quarter": "1T"}, {"ref_quarter": "2T"}, {"ref_quarter": "2t"}
    )
    line = {
        "delivery_id": 1,
        "file_name": "2T2025.csv",
        "reg_ans": "9",
        "descricao": "evento",
        "vl_saldo_final": "5",
    }
    lines = [{**line, "line_id": 1, "landed_at": datetime(2025, 9, 1)}]
    data_dir = write_tables(
        tmp_path / "data", expense_ledger=ledger, statement_lines=lines
    )
    output = tmp_path / "out"
    maintenance.reload_periods(spark, data_dir, str(output))
    files_before = list_part_files(output)
    assert_expected(
        "reload_periods",
        maintenance.reload_periods(spark, data_dir, str(output)),
        data_dir,
    )
    assert {path.parent.name for path in files_before ^ list_part_files(output)} == {
        "quarter_key=2T"
    }


@pytest.mark.parametrize(
    "name, table",
    [
        ("upsert_restatements", "statement_lines"),
        ("upsert_entities", "registry_files"),
        ("registry_history", "registry_files"),
    ],
)
def test_merge_jobs_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, name, table
):
    rows = read_table_rows(awkward_dir, table)
    job = getattr(maintenance, name)
    data_dir = write_tables(
        tmp_path / "data",
        operator_registry=read_table_rows(awkward_dir, "operator_registry"),
    )
    for batch in (rows[1::2], rows[::2], []):
        add_rows(data_dir, table, batch)
        assert_expected(name, job(spark, data_dir, str(tmp_path / "out")), data_dir)


def test_lines_without_operator_or_account_are_quarantined(
    spark, awkward_dir, tmp_path
):
    maintenance.upsert_restatements(spark, awkward_dir, str(tmp_path))
    lines = read_table_rows(awkward_dir, "statement_lines")
    rejected = (
        line
        for line in lines
        if by_hand.to_key(line["reg_ans"]) is None or not line["cd_conta_contabil"]
    )
    assert set(stored(tmp_path / "rejected_lines/rows", "line_id")) == {
        (line["line_id"],) for line in rejected
    }


def test_incremental_summary_refresh_requires_only_new_loads(
    spark, awkward_dir, tmp_path
):
    ledger = read_table_rows(awkward_dir, "expense_ledger")
    for batch_id, years in enumerate([{2024}, {2024, 2025}, {2026}, {2026}]):
        rows = [row for row in ledger if row["filed_at"].year in years]
        result = summarize.refresh_summary(
            spark,
            write_tables(tmp_path / str(batch_id), expense_ledger=rows),
            str(tmp_path),
        )
    assert_expected("refresh_summary", result, awkward_dir)


def test_late_arriving_rows_for_processed_year_are_counted_once(
    spark, awkward_dir, tmp_path
):
    ledger = read_table_rows(awkward_dir, "expense_ledger")
    data_dir = write_tables(tmp_path / "data")
    output = tmp_path / "out"
    for batch in (ledger[::2], ledger[1::2]):
        add_rows(data_dir, "expense_ledger", batch)
        assert_expected(
            "refresh_summary",
            summarize.refresh_summary(spark, data_dir, str(output)),
            data_dir,
        )
    files_before = list_part_files(output)
    # Corrupt the already processed files to verify that a rerun does not read them.
    for part in Path(data_dir, "expense_ledger.parquet").iterdir():
        stat = part.stat()
        part.write_bytes(bytes(stat.st_size))
        os.utime(part, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    assert_expected(
        "refresh_summary",
        summarize.refresh_summary(spark, data_dir, str(output)),
        awkward_dir,
    )
    assert list_part_files(output) == files_before


def test_refresh_enrichment_preserves_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    maintenance.refresh_enrichment(spark, awkward_dir, str(tmp_path))
    repaired_df = spark.read.parquet(str(tmp_path / "repaired_ledger")).drop("repair")
    assert_same_rows(
        repaired_df.drop(*entities.ENRICHMENT_COLUMNS),
        inputs.ledger(spark, awkward_dir).drop(*entities.ENRICHMENT_COLUMNS),
    )
    assert (
        entities.refresh_enrichment(
            repaired_df, inputs.load_entities(spark, awkward_dir)
        )
        .filter("repair IS NOT NULL")
        .isEmpty()
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = MergedTable(
        spark,
        str(tmp_path),
        "id bigint, load int",
        last_write_wins("id"),
        loads_per_snapshot=2,
    )

    def make_load(load_id):
        return f"load.{load_id}", spark.range(load_id, load_id + 2).selectExpr(
            "id", f"{load_id} AS load"
        )

    def fail_before_commit(*_):
        raise OSError("stopped before the commit")

    assert table.merge(*make_load(0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "create_marker", fail_before_commit)
        table.merge(*make_load(1))
    assert_same_rows(table.read(), [(0, 0), (1, 0)])

    assert [table.merge(*make_load(load_id)) for load_id in (1, 2, 3, 0, 3)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert table.applied_loads() == [f"load.{load_id}" for load_id in range(4)]
    assert len(table.superseded_folders()) == 3
    assert not any(
        folder in file
        for folder in table.superseded_folders()
        for file in table.read().inputFiles()
    )
