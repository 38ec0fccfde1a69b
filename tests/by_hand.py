"""Plain-Python, row-by-row reference implementations of the queries on files and pages."""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from quarterbook.jobs import exports_sql
from quarterbook.plans import analytics_sql
from tests.support import arrow_table, run_sql, read_table_rows

BOM = b"\xef\xbb\xbf"
ZERO = Decimal("0.00")
QUARTERS = ["1T", "2T", "3T", "4T"]
LEDGER_HEADER = [
    "RegistroANS",
    "Ano",
    "Trimestre",
    "Valor Despesas",
    "Descricao",
    "CNPJ",
    "RazaoSocial",
    "UF",
]


def to_key(text):
    match = re.fullmatch(r"([0-9]{1,18})(\.0+)?", (text or "").strip(" "))
    return int(match[1]) if match else None


def to_year(text):
    return int(text) if re.fullmatch("[1-9][0-9]{3}", text or "") else None


def to_amount(text):
    text = (text or "").strip(" ").replace(",", ".")
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        or not 1e-3 < abs(float(text)) < 1e17
    ):
        return ZERO
    amount = Decimal(text).quantize(ZERO, ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else ZERO


def is_valid_tax_id(text):
    digits = [int(char) for char in text or "" if char in "0123456789"]
    if len(digits) != 14 or len(set(digits)) == 1:
        return False
    remainders = [
        sum(digit * (2 + i % 8) for i, digit in enumerate(reversed(digits[:n]))) % 11
        for n in (12, 13)
    ]
    return digits[12:] == [
        0 if remainder < 2 else 11 - remainder for remainder in remainders
    ]


def is_claims(text):
    return text is not None and ("EVENTO" in text.upper() or "SINISTRO" in text.upper())


def is_text(path):
    return path.lower().endswith((".csv", ".txt"))


def try_decode(content, encoding):
    try:
        return content.removeprefix(BOM).decode(encoding)
    except UnicodeDecodeError:
        return None


def detect_dialect(content):
    encoding = "ISO-8859-1" if try_decode(content, "UTF-8") is None else "UTF-8"
    header = next(filter(None, re.split("\r?\n", try_decode(content, encoding))), None)
    unquoted = "".join((header or "").split('"')[::2])
    if ";" in unquoted or "," in unquoted:
        return encoding, ";" if ";" in unquoted else ",", header
    return "UTF-8", ",", header if encoding == "UTF-8" else None


def split(text, sep):
    """Parse CSV text into records, character by character. Return None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    state = "start"
    pos = 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        if state == "quoted":
            if not char:
                return None
            if text.startswith('""', pos):
                field, pos = field + '"', pos + 1
            elif char == '"':
                state = "plain"
            else:
                field += char
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == sep:
            fields = [*fields, field or None]
            field = ""
            state = "start"
        elif char in ("", "\n"):
            if fields or state != "start":
                records.append([*fields, field or None])
            fields, field, state = [], "", "start"
        elif not text.startswith("\r\n", pos):
            field, state = field + char, "plain"
        pos += 1
    return records


def read(content, encoding=None, sep=";", width=None):
    """Return the header and null-padded records of a CSV file. The header is None if the file is unreadable."""
    if encoding is None:
        encoding, sep, _ = detect_dialect(content)
    text = try_decode(content, encoding)
    records = None if text is None else split(text, sep)
    if records is None:
        return None, []
    header, *data_records = records or [[]]
    valid_records = [
        record for record in data_records if width or len(record) <= len(header)
    ]
    return header, [
        record + [None] * ((width or len(header)) - len(record))
        for record in valid_records
    ]


def find_header_position(header, *predicates):
    matches = (
        i
        for pred in predicates
        for i, name in enumerate(header or [])
        if name is not None and pred(name)
    )
    return next(matches, None)


def select_fields(record, positions):
    return [None if pos is None else record[pos] for pos in positions]


def find_statement_positions(header):
    return [
        find_header_position(header, lambda name: name in ("REG_ANS", "CD_OP")),
        find_header_position(header, "CD_CONTA_CONTABIL".__eq__),
        find_header_position(header, lambda name: "DESC" in name.upper()),
        find_header_position(header, "VL_SALDO_FINAL".__eq__),
    ]


def conform_statement(content):
    header, records = read(content)
    positions = find_statement_positions(header)
    return (
        []
        if None in positions[2:]
        else [(n, *select_fields(row, positions)) for n, row in enumerate(records, 1)]
    )


def parse_period(path):
    name = path.split("/")[-1].upper()
    year = re.search("20[0-9]{2}", name)
    return int(year[0]) if year else 2025, next(
        (quarter for quarter in QUARTERS if quarter in name), "3T"
    )


def claims(path, content, labels):
    for row_no, key, _, description, amount in conform_statement(content):
        if is_claims(description):
            tax_id, name, state = labels.get(to_key(key), (None, None, None))
            state = "N/A" if state is None else state
            yield row_no, to_key(key), *parse_period(path), to_amount(
                amount
            ), description, tax_id, name, state


def operators(data_dir, *columns):
    rows = sorted(
        read_table_rows(data_dir, "operator_registry"), key=lambda row: -row["row_no"]
    )
    columns = columns or ("tax_id", "legal_name", "state_code")
    return {
        row["entity_id"]: tuple(map(row.get, columns))
        for row in rows
        if row["entity_id"] is not None
    }


def get_text_files(data_dir):
    return [
        file
        for file in read_table_rows(data_dir, "statement_files")
        if is_text(file["file_path"])
    ]


def get_rows_in_landing_order(data_dir, table):
    return sorted(
        read_table_rows(data_dir, table),
        key=lambda row: (row["landed_at"], next(iter(row.values()))),
    )


def members(content):
    """Return the contents of a ZIP archive's text files keyed by name, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            name: archive.read(name) for name in archive.namelist() if is_text(name)
        }
    except zipfile.BadZipFile:
        return None


def physical_lines(content):
    text = try_decode(content, "UTF-8")
    lines = re.split("\r?\n", content.decode("ISO-8859-1") if text is None else text)
    return lines if lines[-1] else lines[:-1]


def hrefs(html):
    links = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a":
                links.extend(
                    [value or "" for name, value in attributes if name == "href"][:1]
                )

    AnchorParser().feed(html or "")
    return links


def get_latest_page_links(data_dir):
    fetches = sorted(
        read_table_rows(data_dir, "listing_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    return {
        page["url"]: hrefs(page["html"]) for page in fetches if page["html"] is not None
    }


def find_registry_column_indexes(header, ranked, with_category=False):
    names = [
        name and name.strip().upper().replace(" ", "").replace("_", "")
        for name in header or []
    ]

    def contains(*tokens):
        return lambda name: any(token in name for token in tokens)

    if ranked:
        keys = [
            name.__eq__
            for name in (
                "REGISTROOPERADORA",
                "REGISTROANS",
                "CDOP",
                "CODIGO",
                "ANS",
                "REGISTRO",
            )
        ]
        roles = [
            keys,
            [contains("CNPJ")],
            [contains("RAZAO"), contains("NOME")],
            ["UF".__eq__],
        ]
    else:
        roles = [
            [contains("REGISTRO", "CDOP")],
            [contains("CNPJ")],
            [contains("RAZAO", "NOME")],
            [contains("UF")],
        ]
    if with_category:
        roles.insert(3, ["MODALIDADE".__eq__])
    return [find_header_position(names, *predicates) for predicates in roles]


def get_first_registry_records(files, ranked, with_category=False):
    first_by_key = {}
    for file in files:
        header, records = read(file["file_bytes"])
        positions = find_registry_column_indexes(header, ranked, with_category)
        for key, *values in (select_fields(record, positions) for record in records):
            first_by_key.setdefault(to_key(key), (*values, file["file_id"]))
    return [(key, *values) for key, values in first_by_key.items() if key is not None]


def get_standard_registry_history(data_dir):
    """Map each operator to the landing time and values of its first record per standard file, oldest first."""
    landed_at = {
        file["file_id"]: file["landed_at"]
        for file in read_table_rows(data_dir, "registry_files")
    }
    snapshots = defaultdict(dict)
    for file_id, _, key, *values in sorted(
        load_registry_positional(data_dir),
        key=lambda row: (landed_at[row[0]], *row[:2]),
    ):
        if key is not None:
            snapshots[key].setdefault(file_id, (landed_at[file_id], tuple(values)))
    return {key: list(by_file.values()) for key, by_file in snapshots.items()}


def read_handoff_rows(data_dir):
    for file in sorted(
        read_table_rows(data_dir, "handoff_files"), key=lambda file: file["file_id"]
    ):
        header, records = read(file["file_bytes"], "UTF-8")
        positions = [
            find_header_position(header, name.__eq__) for name in LEDGER_HEADER
        ]
        for row_no, record in enumerate(records, 1):
            key, year, quarter, amount, *texts = select_fields(record, positions)
            yield header, (
                file["file_id"],
                row_no,
                to_key(key),
                to_year(year),
                quarter,
                to_amount(amount),
                *texts,
            )


def extract_links(data_dir):
    pages = read_table_rows(data_dir, "listing_pages")
    return [
        (page["page_id"], n, page["url"], href)
        for page in pages
        for n, href in enumerate(hrefs(page["html"]), 1)
    ]


def latest_period_links(data_dir):
    pages, rows = get_latest_page_links(data_dir), []
    for root in (url for url in pages if url.endswith("/demonstracoes/")):
        years = sorted(
            href
            for href in pages[root]
            if re.fullmatch("[0-9]+", href.replace("/", "").strip(" "))
        )
        links = [
            root + year + href
            for year in years[::-1][:2]
            for href in sorted(pages.get(root + year, []), reverse=True)
            if re.search(r"t|\.zip", href, re.IGNORECASE) and href[0] != "?"
        ]
        rows += [(root, rank, url) for rank, url in enumerate(links[:3], 1)]
    return rows


def resolve_archive_links(data_dir):
    pages = get_latest_page_links(data_dir)
    rows = set()
    for _, _, url in latest_period_links(data_dir):
        links = [href for href in pages.get(url, []) if href.lower().endswith(".zip")]
        archives = (
            [url]
            if url.endswith(".zip")
            else [href if href[:4] == "http" else url + href for href in links]
        )
        rows |= {
            (url, archive, url.rpartition("/")[2].replace(".zip", ""))
            for archive in archives
        }
    return list(rows)


def scan_zip_archives(data_dir):
    return [
        (archive["archive_id"], name, line_no, line)
        for archive in read_table_rows(data_dir, "statement_archives")
        for name, content in (members(archive["archive_bytes"]) or {}).items()
        for line_no, line in enumerate(physical_lines(content), 1)
    ]


def scan_files_recursive(data_dir):
    return [
        (file["file_path"], file["file_path"].split("/")[-1], line_no, line)
        for file in get_text_files(data_dir)
        for line_no, line in enumerate(physical_lines(file["file_bytes"]), 1)
    ]


def detect_csv_dialect(data_dir):
    return [
        (file["file_id"], *detect_dialect(file["file_bytes"]))
        for file in get_text_files(data_dir)
    ]


def scan_csv_lenient(data_dir):
    files = get_text_files(data_dir)
    return [
        (file["file_id"], n, record)
        for file in files
        for n, record in enumerate(read(file["file_bytes"])[1], 1)
    ]


def conform_statement_files(data_dir):
    return [
        (f["file_id"], *row)
        for f in get_text_files(data_dir)
        for row in conform_statement(f["file_bytes"])
    ]


def screen_files(data_dir):
    rows = []
    for file in read_table_rows(data_dir, "statement_files"):
        content = file["file_bytes"] if is_text(file["file_path"]) else b""
        header, records = read(content)
        n_claims = len(list(claims("", content, {})))
        statuses = {
            "ignored": not is_text(file["file_path"]),
            "unreadable": header is None,
            "empty": not records,
            "no_description": find_statement_positions(header)[2] is None,
            "no_amount": find_statement_positions(header)[3] is None,
            "no_match": not n_claims,
            "ok": True,
        }
        rows.append(
            (
                file["file_id"],
                file["file_path"],
                next(filter(statuses.get, statuses)),
                len(records),
                n_claims,
            )
        )
    return rows


def consolidate_expenses(data_dir):
    labels = operators(data_dir)
    files = get_text_files(data_dir)
    return [
        (file["file_id"], *row)
        for file in files
        for row in claims(file["file_path"], file["file_bytes"], labels)
    ]


def crawl_and_consolidate(data_dir):
    labels = {row[0]: row[1:4] for row in conform_registry_by_priority(data_dir)}
    downloads = {
        row["url"]: row["archive_bytes"]
        for row in get_rows_in_landing_order(data_dir, "statement_archives")
    }
    files = [
        (file["file_path"], "", file["file_bytes"]) for file in get_text_files(data_dir)
    ]
    for url in {row[1] for row in resolve_archive_links(data_dir)}:
        files += [
            (url, name, content)
            for name, content in (members(downloads.get(url, b"")) or {}).items()
        ]
    return [
        (source, name, *row)
        for source, name, content in files
        for row in claims(name or source, content, labels)
    ]


def stream_consolidate_archives(data_dir):
    labels = operators(data_dir)
    downloads = (
        (row["url"], members(row["archive_bytes"]))
        for row in get_rows_in_landing_order(data_dir, "statement_archives")
    )
    latest = {url: files for url, files in downloads if files is not None}
    return [
        (url, name, *row)
        for url in latest
        for name in latest[url]
        for row in claims(name, latest[url][name], labels)
    ]


def conform_registry_by_priority(data_dir):
    return get_first_registry_records(
        sorted(
            read_table_rows(data_dir, "registry_files"),
            key=lambda file: file["file_id"],
        ),
        ranked=True,
    )


def build_entities(data_dir):
    return get_first_registry_records(
        sorted(
            read_table_rows(data_dir, "registry_files"),
            key=lambda file: file["file_id"],
        ),
        ranked=False,
    )


def stream_registry_upserts(data_dir):
    return get_first_registry_records(
        reversed(get_rows_in_landing_order(data_dir, "registry_files")), ranked=True
    )


def profile_registry_headers(data_dir):
    rows = []
    for file in read_table_rows(data_dir, "registry_files"):
        header = read(file["file_bytes"])[0]
        by_rank, by_token = (
            select_fields(header, find_registry_column_indexes(header, ranked))
            for ranked in (True, False)
        )
        for role, ranked_col, token_col in zip(
            ("key", "tax_id", "legal_name", "state_code"), by_rank, by_token
        ):
            rows.append(
                (
                    file["file_id"],
                    file["file_path"],
                    role,
                    ranked_col,
                    token_col,
                    ranked_col == token_col,
                )
            )
    return rows


def load_registry_positional(data_dir):
    return [
        (
            file["file_id"],
            row_no,
            to_key(record[0]),
            *select_fields(record, [1, 2, 4, 10]),
        )
        for file in read_table_rows(data_dir, "registry_files")
        if file["layout"] == "standard"
        for row_no, record in enumerate(
            read(file["file_bytes"], "ISO-8859-1", width=20)[1], 1
        )
    ]


def upsert_entities(data_dir):
    initial = operators(data_dir, "tax_id", "legal_name", "category", "state_code")
    merged = initial | {
        key: snapshots[-1][1]
        for key, snapshots in get_standard_registry_history(data_dir).items()
    }
    return [
        (
            key,
            *values,
            (
                "inserted"
                if key not in initial
                else "unchanged" if initial[key] == values else "updated"
            ),
        )
        for key, values in merged.items()
    ]


def registry_history(data_dir):
    rows = []
    for key, snapshots in get_standard_registry_history(data_dir).items():
        versions = [
            curr
            for prev, curr in zip([(None, None), *snapshots], snapshots)
            if prev[1] != curr[1]
        ]
        ends = [start for start, _ in versions[1:]] + [None]
        rows += [
            (key, n, *values, start, end)
            for n, ((start, values), end) in enumerate(zip(versions, ends), 1)
        ]
    return rows


def enrich_as_of_landing(data_dir):
    initial = operators(data_dir)
    history = defaultdict(list)
    rows = {}
    for key, *version in registry_history(data_dir):
        history[key].append(version)
    for line in (
        line
        for line in read_table_rows(data_dir, "statement_lines")
        if is_claims(line["descricao"])
    ):
        key = to_key(line["reg_ans"])
        landed_at = line["landed_at"]
        as_of = (0, *initial[key]) if key in initial else (None,) * 4
        for version_no, tax_id, name, _, state, valid_from, valid_to in history[key]:
            if valid_from <= landed_at and (valid_to is None or landed_at < valid_to):
                as_of = version_no, tax_id, name, state
        parsed = (
            key,
            *parse_period(line["file_name"]),
            to_amount(line["vl_saldo_final"]),
        )
        rows[line["line_id"]] = (
            line["line_id"],
            *parsed,
            *as_of[:3],
            "N/A" if as_of[3] is None else as_of[3],
        )
    return list(rows.values())


def scan_consolidated(data_dir):
    return [row for _, row in read_handoff_rows(data_dir)]


def attach_state_if_missing(data_dir):
    states = operators(data_dir, "state_code")
    return [
        (
            *row[:3],
            row[5],
            *(
                (row[9], False)
                if "UF" in header
                else (*states.get(row[2], [None]), True)
            ),
        )
        for header, row in read_handoff_rows(data_dir)
    ]


def build_expenses(data_dir):
    rows = []
    for header, (
        _,
        _,
        key,
        year,
        quarter,
        amount,
        description,
        *_,
    ) in read_handoff_rows(data_dir):
        if key is not None:
            month = next(
                (
                    3 * i + 1
                    for i, label in enumerate(QUARTERS)
                    if label in (quarter or "")
                ),
                1,
            )
            description = description if "Descricao" in header else "DESPESA GERAL"
            rows.append(
                (
                    len(rows) + 1,
                    key,
                    year,
                    quarter,
                    year and date(year, month, 1),
                    amount,
                    description,
                )
            )
    return rows


def load_ledger_positional(data_dir):
    positions = {"stage": [0, 1, 2, 3, 4], "bulk": [0, 4, 5, 6, 7]}
    rows = []
    for file in (
        file
        for file in read_table_rows(data_dir, "handoff_files")
        if file["layout"] in positions
    ):
        for row_no, record in enumerate(
            read(file["file_bytes"], "UTF-8", width=8)[1], 1
        ):
            key, year, quarter, amount, description = select_fields(
                record, positions[file["layout"]]
            )
            start = to_year(year) and date(
                to_year(year), {"1T": 1, "2T": 4, "3T": 7}.get(quarter, 10), 1
            )
            rows.append(
                (
                    file["file_id"],
                    row_no,
                    to_key(key),
                    to_year(year),
                    quarter,
                    start,
                    to_amount(amount),
                    description,
                )
            )
    return rows


def run_all_stages(data_dir):
    ledger = [row[3:] for row in crawl_and_consolidate(data_dir)]
    keyed_amounts = [amount for key, _, _, amount, *_ in ledger if key is not None]
    groups = defaultdict(Decimal)
    for _, _, _, amount, _, tax_id, name, state in ledger:
        if amount > 0 and name is not None and is_valid_tax_id(tax_id):
            groups[name, state] += amount
    return [
        ("ledger", len(ledger), sum((row[3] for row in ledger), ZERO)),
        ("summary", len(groups), sum(groups.values(), ZERO)),
        ("entity_inserts", len(build_entities(data_dir)), None),
        ("expense_inserts", len(keyed_amounts), sum(keyed_amounts, ZERO)),
    ]


def build_operator_dimension(data_dir):
    files = sorted(
        read_table_rows(data_dir, "registry_files"), key=lambda file: file["file_id"]
    )
    return {
        key: values
        for key, *values, _ in get_first_registry_records(
            files, ranked=False, with_category=True
        )
    }


def warehouse_from_downloads(data_dir):
    dimension, amounts = build_operator_dimension(data_dir), defaultdict(list)
    for _, _, _, key, year, quarter, amount, *_ in stream_consolidate_archives(
        data_dir
    ):
        if key is not None:
            amounts[key, year, quarter].append(amount)
    amounts |= {
        (key, None, None): []
        for key in dimension.keys() - {key for key, _, _ in amounts}
    }
    return [
        (
            *group,
            len(values),
            sum(values, ZERO),
            *dimension.get(group[0], [None] * 4),
            group[0] not in dimension,
        )
        for group, values in amounts.items()
    ]


def answer_from_handoff(data_dir):
    dimension = build_operator_dimension(data_dir)
    ledger = []
    for header, (_, _, key, year, quarter, amount, *_, state) in read_handoff_rows(
        data_dir
    ):
        state = state if "UF" in header else dimension.get(key, [None])[-1]
        ledger.append(
            dict(
                entity_id=key,
                ref_year=year,
                ref_quarter=quarter,
                amount=amount,
                state_code=state,
            )
        )
    registry = [
        dict(row_no=key, entity_id=key, legal_name=row[1], state_code=row[3])
        for key, row in dimension.items()
    ]
    tables = {"expense_ledger": ledger, "operator_registry": registry}
    queries = {
        "expense_overview": exports_sql.EXPENSE_OVERVIEW,
        "top_growth": analytics_sql.TOP_GROWTH,
        "state_mean_per_entity": analytics_sql.STATE_MEAN_PER_ENTITY,
        "above_market_by_quarter": analytics_sql.ABOVE_MARKET_BY_QUARTER,
    }
    columns = "legal_name state_code total base_total target_total growth_pct n_entities mean".split()
    return [
        (name, row.get("rank_no", 1), *map(row.get, columns))
        for name, sql in queries.items()
        for row in run_sql(
            data_dir,
            sql,
            {table: arrow_table(table, rows) for table, rows in tables.items()},
        ).to_pylist()
    ]
