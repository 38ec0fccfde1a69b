"""Tests for the delimited text, archive, listing and folder readers. All corrupt input is synthetic."""

import random
import zipfile
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, right, spark_partition_id, substring_index

from quarterbook.operators import audits
from quarterbook.sources import (
    archives,
    delimited,
    file_tree,
    folders,
    large_files,
    listings,
    statements,
)
from quarterbook.storage import stash
from tests import by_hand
from tests.awkward import build_zip
from tests.expected import QUERIES, assert_expected
from tests.support import (
    assert_same_rows,
    create_df,
    money,
    get_shuffle_columns,
    collect_tuples,
)

HEADER = "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n"
DIALECT_COLUMNS = ("file_id", "encoding", "sep", "header")
CSV_FRAGMENTS = [
    b";",
    b";",
    b",",
    b'"',
    b'""',
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    b"a",
    b" ",
    b"\\",
    b"\xc3\xa9",
    b"\xe9",
    b"\x85",
]


def create_statement_files_df(spark, contents):
    rows = [
        {"file_id": n, "file_path": f"{n}/1T2025.csv", "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    return create_df(spark, "statement_files", rows)


def create_unpacked_archives_df(spark, contents, urls=None):
    rows = [
        {
            "archive_id": n,
            "url": urls[n] if urls else str(n),
            "archive_bytes": data,
            "landed_at": datetime(2025, 1, 1),
        }
        for n, data in enumerate(contents)
    ]
    return archives.unpack_archives(create_df(spark, "statement_archives", rows))


def assert_matches_reference_parser(spark, contents):
    records = delimited.read_fields(
        statements.read_statement_blocks(create_statement_files_df(spark, contents)),
        ["file_id"],
    )
    expected = [
        (i, n, row)
        for i, content in enumerate(contents)
        for n, row in enumerate(by_hand.read(content)[1], 1)
    ]
    assert_same_rows(records, expected)
    return records


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map(b"".join),
        min_size=150,
        max_size=150,
    )
)
def test_fuzzed_input_matches_reference_parser(spark, contents):
    assert_matches_reference_parser(spark, contents)
    dialects = delimited.detect_dialect(
        create_statement_files_df(spark, contents)
    ).select("file_id", "encoding", "sep", "header")
    assert_same_rows(
        dialects,
        [(i, *by_hand.detect_dialect(content)) for i, content in enumerate(contents)],
    )


def test_short_records_are_padded_and_long_ones_skipped(spark):
    body = '1;41;EVENTOS;1000,50\n1;42;"Provisão; sinistros";-20,00\n2;46;Aluguel;70\n2;41;EVENTOS\n3;41;EVENTOS;5;\n'
    claims = statements.claims_from_files(
        create_statement_files_df(spark, [(HEADER + body).encode()])
    )
    assert_same_rows(
        claims.select("record_no", "amount"),
        [(1, money(1000.5)), (2, money(-20)), (4, money(0))],
    )


def test_dialect_does_not_change_parsed_rows(spark):
    text = HEADER + "1;41;eventos;5\n" * 50 + "2;41;provisão de sinistros;7\n"
    reordered = "".join(
        ";".join(reversed(line.split(";"))) + "\n" for line in text.splitlines()
    )
    variants = [text, text.replace(";", ","), text.replace("\n", "\r\n"), reordered]
    contents = [
        variant.encode(encoding)
        for variant in variants
        for encoding in ("utf-8", "utf-8-sig", "latin-1")
    ]
    claims = statements.claims_from_files(
        create_statement_files_df(spark, contents)
    ).drop("file_id")
    assert (
        collect_tuples(claims.groupBy(claims.columns).count().select("count"))
        == [(len(contents),)] * 51
    )


def test_large_file_is_parsed_in_parallel(spark, as_if_large):
    lines = [
        f'{n};4;"a\n""b"";";1\r\n' if n % 7 else f"{n};too;many;fields;here\n\n"
        for n in range(30_000)
    ]
    text = HEADER + "".join(lines) + "x;x;x;x;x\n" * 20_000
    records = assert_matches_reference_parser(
        spark, [text.encode(), (text + '1;"open').encode(), (text + "last").encode()]
    )
    partition_counts = (
        records.filter("file_id = 0").groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in partition_counts.collect()) < 10_000


def test_long_fields_and_records_do_not_cause_stack_overflow(spark):
    assert_matches_reference_parser(
        spark,
        [
            b'a;b\n"' + b'x""\r\n' * 200_000 + b'";1\n',
            b"a;" * 50_000 + b'\n"1";' + b"\r;" * 9999,
        ],
    )


def test_corrupt_archives_are_reported_and_yield_no_members(spark):
    valid_zip = build_zip(
        [
            ("a.csv", b"old"),
            ("pasta/B.TXT", b"x\r\n\n\xe9"),
            ("a.csv", b"\xef\xbb\xbfnew\n"),
            ("e.csv", b""),
        ]
    )
    stored_zip = build_zip(
        [("a.csv", b"first"), ("b.csv", b"second"), ("c.pdf", b"third")],
        zipfile.ZIP_STORED,
    )
    nested_zip = build_zip([("inner.zip", valid_zip)])
    contents = [
        valid_zip,
        stored_zip.replace(b"second", b"SECOND"),
        stored_zip.replace(b"third", b"THIRD"),
        valid_zip[:-9],
        nested_zip,
    ]
    unpacked_df = create_unpacked_archives_df(
        spark, contents, urls=["a", "a", "b", "c", "b"]
    )
    assert_same_rows(
        archives.read_member_lines(unpacked_df),
        [
            (0, "a.csv", 1, "new"),
            *((0, "pasta/B.TXT", n, line) for n, line in enumerate(["x", "", "é"], 1)),
            (2, "a.csv", 1, "first"),
            (2, "b.csv", 1, "second"),
        ],
    )
    assert_same_rows(
        archives.screen_archives(unpacked_df).select(
            "archive_id", "status", "n_members", "n_bytes"
        ),
        [
            (0, "ok", 3, 12),
            (1, "corrupt", 0, 0),
            (2, "superseded", 2, 11),
            (3, "corrupt", 0, 0),
            (4, "no_members", 0, 0),
        ],
    )


def test_archive_corruption_does_not_fail_job(spark):
    valid_zip = build_zip([("ação.csv", b"a;b\n1;2\n" * 20)])
    corrupt_zips = [
        valid_zip[:i] + bytes([valid_zip[i] ^ mask]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
        for mask in (1, 255)
    ]
    members = create_unpacked_archives_df(spark, corrupt_zips).filter(
        "member IS NOT NULL"
    )
    assert collect_tuples(members.select("file_bytes").distinct()) == [
        (b"a;b\n1;2\n" * 20,)
    ]


def test_large_member_preserves_line_numbers(spark):
    content = "".join(f"{n}\r\n" if n % 5 else "\n" for n in range(1, 40_001)).encode()
    lines = archives.read_member_lines(
        create_unpacked_archives_df(spark, [build_zip([("a.csv", content)])])
    ).select("line_no", "line")
    assert_same_rows(lines, list(enumerate(by_hand.physical_lines(content), 1)))


@pytest.mark.parametrize(
    "html, hrefs",
    [
        (
            "<a href=a/><A\tHREF\n=\n'b c'><a x=1 href=\" d \" href=e>",
            ["a/", "b c", " d "],
        ),
        ('<a href><a href=><a href="">', ["", "", ""]),
        ('<a hreflang="pt" data-href="x"><area href="y"><a', []),
        ('<SCRIPT a=">">"<a href=x>"</SCRIPT ><a href=y><!-- <a href=z>', ["y"]),
        ('<a href="?a=1&copy=2&amp;amp;&#65;&lt&nope;">', ["?a=1&copy=2&amp;A<&nope;"]),
        (
            f"<a href=&#00000000065;&#x0000000042&#{'9' * 5000};&#x110000;&#0;>",
            ["AB" + "\ufffd" * 3],
        ),
        ("<a href=\"it's\n$1\\\"><a href='\"'>", ["it's\n$1\\", '"']),
    ],
    ids=lambda value: ascii(value)[:20],
)
def test_extract_links_handles_anchor_variants(spark, html, hrefs):
    links = listings.extract_links(
        create_df(spark, "listing_pages", [{"page_id": 1, "url": "u", "html": html}])
    )
    assert collect_tuples(links.select("link_no", "href")) == list(enumerate(hrefs, 1))


def test_latest_periods_span_year_boundary(spark):
    root = "https://site.example/demonstracoes/"
    hrefs_by_url = {
        root: ["2023/", "2024/", "2025/"],
        f"{root}2025/": ["1T2025.zip", "?C=T"],
    }
    hrefs_by_url |= {
        f"{root}{year}/": [f"{q}T{year}.zip" for q in (1, 2, 3, 4)]
        for year in (2023, 2024)
    }
    links = spark.createDataFrame(
        [(url, href) for url in hrefs_by_url for href in hrefs_by_url[url]],
        "page_url string, href string",
    )
    assert_same_rows(
        listings.find_latest_period_links(links).select(
            "rank_no", substring_index("url", "/", -1)
        ),
        [(1, "1T2025.zip"), (2, "4T2024.zip"), (3, "3T2024.zip")],
    )


def test_duplicate_year_links_are_not_deduplicated(spark):
    root = "https://site.example/demonstracoes/"
    link_rows = [
        (root, "2025/"),
        (root, "2025/"),
        (f"{root}2025/", "1T"),
        (f"{root}2025/", "2T"),
    ]
    latest_links = listings.find_latest_period_links(
        spark.createDataFrame(link_rows, "page_url string, href string")
    )
    assert_same_rows(
        latest_links.select("rank_no", right("url", lit(2))),
        [(1, "2T"), (2, "1T"), (3, "2T")],
    )


def test_reads_directory_tree_as_file_table(spark, tmp_path):
    names = ["a=1/ação 100%.TXT", "b/c/[x].csv", "d.ZIP"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            build_zip([("m.csv", b"inside")]) if name == "d.ZIP" else b"one\ntwo\n"
        )
    files = folders.read_files(spark, str(tmp_path))
    assert_same_rows(files.select("file_id", "file_path"), list(enumerate(names, 1)))
    assert collect_tuples(
        folders.read_files(spark, str(tmp_path / "d.ZIP")).select("file_path")
    ) == [("d.ZIP",)]
    unpacked_df = archives.unpack_archives(folders.read_archives(spark, str(tmp_path)))
    assert collect_tuples(archives.read_member_lines(unpacked_df)) == [
        (1, "m.csv", 1, "inside")
    ]


def generate_multiline_csv_files(seed):
    """Generate UTF-8 and Latin-1 CSV contents with multiline quoted fields, some unterminated."""
    rng = random.Random(seed)
    bodies = [
        b"".join(rng.choices(CSV_FRAGMENTS[: rng.choice([-2, None])], k=150)) + b"\n"
        for _ in range(40)
    ]
    headers = [b"a;b;c\n", b'\n\n\n\n"a\n\n\n\n",b\r\n', by_hand.BOM + b"a,b\n", b""]
    edge_cases = [
        b"a;b\n" + b'1;"two\nlines"\n' * 40,
        b"a;b\n1\n",
        b"\n" * 30,
        b"",
        b'"a;b\n' + b"1;2\n" * 9,
    ]
    edge_cases += [
        by_hand.BOM * bom_count + b"a;b\n" * 9 + end
        for bom_count in (1, 2)
        for end in (b"\r", b"\xe9")
    ]
    return [rng.choice(headers) + body for body in bodies] + edge_cases


def test_chunked_member_reads_match_whole_member_reads(spark, monkeypatch):
    monkeypatch.setattr(archives, "LARGE_FILE_BYTES", 10)
    monkeypatch.setattr(archives, "SLAB_BYTES", 7)
    contents = generate_multiline_csv_files(2)
    unpacked_df = stash(
        create_unpacked_archives_df(
            spark, [build_zip([("a.csv", content)]) for content in contents]
        )
    )
    assert unpacked_df.count() > 10 * len(contents)

    def build_expected(parse):
        return [
            (i, n, item)
            for i, content in enumerate(contents)
            for n, item in enumerate(parse(content), 1)
        ]

    assert_same_rows(
        archives.read_member_lines(unpacked_df).drop("member"),
        build_expected(by_hand.physical_lines),
    )
    blocks = statements.read_statement_blocks(
        archives.get_member_files(unpacked_df, ["archive_id"]), ["archive_id"]
    )
    assert_same_rows(
        delimited.read_fields(blocks, ["archive_id"]),
        build_expected(lambda content: by_hand.read(content)[1]),
    )
    assert collect_tuples(
        archives.screen_archives(unpacked_df).select("n_members").distinct()
    ) == [(1,)]


@pytest.mark.parametrize("slab_bytes", [3, 25])
def test_chunked_file_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, slab_bytes
):
    contents = generate_multiline_csv_files(slab_bytes)
    contents.append(contents[0])
    for i, content in enumerate(contents):
        (tmp_path / f"{i:02d} [ç].csv").write_bytes(content)
    monkeypatch.setattr(large_files, "LARGE_FILE_BYTES", 10)
    monkeypatch.setattr(large_files, "SLAB_BYTES", slab_bytes)
    chunked_files = folders.read_files(spark, str(tmp_path))
    assert chunked_files.filter("file_id = 41").count() > 20
    whole_files = create_statement_files_df(spark, [b"", *contents]).filter(
        "file_id > 0"
    )
    key_cols = ["file_id"]
    detect_dialect = delimited.detect_dialect
    for read in (
        lambda files: delimited.read_fields(
            statements.read_statement_blocks(files), key_cols
        ),
        lambda files: delimited.read_fields(
            delimited.read_blocks(detect_dialect(files), key_cols, keep_overlong=True),
            key_cols,
        ),
        lambda files: statements.screen_statements(files).drop("file_path"),
        lambda files: delimited.read_headers(detect_dialect(files)).select(
            *DIALECT_COLUMNS, "names", "is_readable"
        ),
    ):
        assert_same_rows(read(chunked_files), read(whole_files))
    lines = folders.scan_files_recursive(spark, str(tmp_path)).selectExpr(
        "int(left(file_name, 2))", "line_no", "line"
    )
    expected_lines = map(by_hand.physical_lines, contents)
    assert_same_rows(
        lines,
        [
            (i, n, line)
            for i, file_lines in enumerate(expected_lines)
            for n, line in enumerate(file_lines, 1)
        ],
    )
    duplicates = audits.find_duplicate_files(
        folders.read_raw(spark, str(tmp_path))
    ).drop("file_path")
    assert collect_tuples(duplicates) == [(len(contents), 1, len(contents[0]), 2)]


@pytest.mark.parametrize(
    "second_line, status",
    [('1;4;"never closed;1\n', "unreadable"), ("1;4;evento;1\n", "ok")],
)
def test_large_file_content_is_not_checkpointed_or_shuffled(
    spark, as_if_large, tmp_path, monkeypatch, second_line, status
):
    (tmp_path / "1T2025.csv").write_text(
        HEADER + second_line + "2;41;evento;5\n" * 20_000
    )
    checkpoints = []
    monkeypatch.setattr(large_files, "LARGE_FILE_BYTES", 10_000)
    monkeypatch.setattr(large_files, "SLAB_BYTES", 10_000)
    monkeypatch.setattr(
        large_files,
        "stash",
        lambda df: checkpoints.append(stash(df)) or checkpoints[-1],
    )
    files = folders.read_files(spark, str(tmp_path))
    status_df = statements.screen_statements(files)
    parsed_df = statements.conform_statements(files)
    assert collect_tuples(status_df.select("status", "rows_kept")) == [
        (status, 20_001 * (status == "ok"))
    ]
    assert max(
        len(str(value))
        for df in checkpoints
        for row in collect_tuples(df)
        for value in row
    ) <= len(HEADER)
    assert [
        columns
        for columns in get_shuffle_columns(parsed_df)
        if "file_bytes#" in columns or "block#" in columns
    ] == []


def test_lists_all_files_except_spark_markers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_tree, "ENTRIES_PER_TASK", 1)
    names = [
        ".4T2025.csv",
        "1T2025.csv",
        "2T2025 10:30.csv",
        "_2T2025.csv",
        "_old/.deep/balanço 3T2025.csv",
    ]
    for name in [*names, "_SUCCESS", ".1T2025.csv.crc", "_temporary/part.csv"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(HEADER + "1;41;evento;5\n")
    (tmp_path / "empty.csv").touch()
    status_df = statements.screen_statements(folders.read_files(spark, str(tmp_path)))
    expected = [(n, name, "ok", 1, 1) for n, name in enumerate(names, 1)] + [
        (6, "empty.csv", "empty", 0, 0)
    ]
    assert_same_rows(status_df, expected)


def test_missing_file_is_reported_as_unreadable(spark, tmp_path):
    byte_ranges = [(1, "gone.csv", f"file:{tmp_path}/gone.csv", 0, 9)]
    files = file_tree.read_ranges(
        spark.createDataFrame(
            byte_ranges, ["file_id", "file_path", "uri", "start", "stop"]
        )
    )
    assert collect_tuples(statements.screen_statements(files)) == [
        (1, "gone.csv", "unreadable", 0, 0)
    ]


@pytest.mark.parametrize(
    "name", ["scan_csv_lenient", "scan_files_recursive", "find_duplicate_files"]
)
def test_large_files_in_large_table_are_read_in_chunks(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(folders, "is_narrow", lambda scan: False)
    monkeypatch.setattr(large_files, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(large_files, "SLAB_BYTES", 60)
    assert_expected(name, QUERIES[name](spark, awkward_dir), awkward_dir)
