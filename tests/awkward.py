"""Generate small random tables of edge cases. All test data, including tax IDs and corruption, is synthetic."""

from __future__ import annotations

import io
import random
import warnings
import zipfile
from datetime import datetime, timedelta

from tests.support import OTHER_VALID_TAX_ID, VALID_TAX_ID, money

HOT_KEY = 300000
KEYS = [0, 7, 177, *range(300001, 300021), 999_999_999_999_999_999]
KEY_TEXTS = [
    " 300001 ",
    "300002.00",
    "00300003",
    "30000-1",
    "n/d",
    "",
    "-7",
    "7.",
    "7.5",
    "７",
    "7\n",
    "1" * 19,
]
AMOUNT_TEXTS = [
    *(
        "1000,50",
        "-20,00",
        "12.5",
        " 7 ",
        "+3,1",
        ",5",
        "5,",
        "10,125",
        "-10,125",
        "0,00",
        "-0,001",
    ),
    *(
        "1,5E+03",
        "2e-2",
        "1e30",
        "1.234,56",
        "-1.234.567,89",
        "1.234",
        "9999999999999999,99",
        "1" * 17,
    ),
    *("(5,00)", "R$ 5,00", "-", "", "NaN", "Infinity", "1_000", "5d", "\t5", "0x10"),
]
TAX_IDS = [
    *(
        VALID_TAX_ID,
        "11.222.333/0001-81",
        "11222333000262",
        OTHER_VALID_TAX_ID,
        "1234567000195",
    ),
    *("11222333000171", f"{VALID_TAX_ID}.0", "0" * 14, "isento", "9" * 28, "", None),
]
NAMES = [
    *(
        "SAÚDE BOA S.A.",
        "Saude  Boa S.A. ",
        "SAÚDE BOA S/A",
        "D'OR \\ FILHOS",
        'A "B"; C',
        "#1 PLANOS",
    ),
    *("VIDA (100%)", "VIDA_LONGA " * 30, "linha\r\nnova", " ", "", None),
]
DESCRIPTIONS = [
    *(
        "Eventos conhecidos",
        "provisão de sinistros",
        "SINISTRO; avisado",
        'evento "raro", à parte',
        "Aluguel",
    ),
    *(
        "evento\nem duas linhas",
        "evento\r\ncom CRLF",
        " evento\t\\ 🩺 ",
        "evento " * 50,
        "[evento]",
        "",
        None,
    ),
]
QUARTERS = ["1T", "2T", "3T", "4T"] * 6 + ["XX", "1t", "", "4T/2T", "a=b%"]
STATES = ["SP", "SP", "RJ", "MG", "BA", "RS", "sp", " SP", "N/A", "", None]
CATEGORIES = ["Cooperativa", "Dental", "dental", "x" * 101, None]
ACCOUNTS = [
    "4",
    "41",
    "411",
    "4111",
    "411102",
    "412",
    "41203",
    "46",
    "461",
    " 41",
    "",
    None,
]
FILE_NAMES = [
    "1T2025.csv",
    "2t2024.CSV",
    "2026_4T.txt",
    "dados.txt",
    "4T_1T_2019_2021.csv",
    "balanço 3T2025.csv",
]
SEARCH_TERMS = [
    "",
    None,
    "saúde",
    "SAUDE",
    "a",
    "(",
    "%",
    "_",
    "\\",
    ".*",
    "3000",
    "0001-81",
    "saúde boa s.a.",
    " ",
]

STATEMENT_HEADERS = [
    ["REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"],
    ["REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"],
    ["VL_SALDO_FINAL", "Descrição", "", "CD_OP", "REG_ANS", "DESCONTO"],
    ["DESCRICAO", "VL_SALDO_FINAL"],
    ["reg_ans", "descricao", "vl_saldo_final"],
    ["REG_ANS", "VL_SALDO_FINAL"],
    ["DESCRICAO"],
]
REGISTRY_HEADERS = [
    ["Nome_Fantasia", " Registro ANS ", "NR_CNPJ", "Razao_Social", "SG_UF", "uf"],
    ["Data_Registro_ANS", "Codigo", "CD_OP", "Razão", "CNPJ"],
    ["Codigo", "Nome"],
    ["CNPJ", "UF"],
]
STANDARD_HEADER = [
    "REGISTRO_OPERADORA",
    "CNPJ",
    "Razao_Social",
    "Nome_Fantasia",
    "Modalidade",
    *"abcde",
    "UF",
    *"fghijklmn",
]
STAGE_HEADER = [
    "RegistroANS",
    "Ano",
    "Trimestre",
    "Valor Despesas",
    "Descricao",
    "CNPJ",
    "RazaoSocial",
    "UF",
]
BULK_HEADER = [
    "RegistroANS",
    "CNPJ",
    "RazaoSocial",
    "UF",
    "Ano",
    "Trimestre",
    "Valor Despesas",
    "Descricao",
]

ANCHORS = [
    '<a href="{}">',
    "<A HREF='{}'>",
    "<a href={} >",
    '<a data-href="x" title="a > b"\n href = "{}" href="y">',
]
NON_LINK_MARKUP = [
    *(
        '<!-- <a href="2099/"> -->',
        "<script>'<a href=\"9T.zip\">'</script>",
        '<abbr href="2098/">',
        "<a name=top>",
    ),
    *(
        '<a href="?C=T&amp;O=D">',
        '<a href="">',
        '<a href="../">',
        "<img alt='<a href=\"2097/\">'>",
        "1 < 2",
    ),
    *("<a title='href=\"2096/\"'>", '<a href="a&#45;b&#x2F;&ccedil;.pdf">'),
]


def build_zip(
    members: list[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def generate_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    pages, archive_urls = generator.sites()
    return {
        "expense_ledger": generator.ledger(),
        "operator_registry": generator.registry(),
        "statement_lines": generator.lines(),
        "statement_files": generator.statement_files(),
        "statement_archives": generator.archives(archive_urls),
        "registry_files": generator.landed_files(
            {"standard": [STANDARD_HEADER], "free": REGISTRY_HEADERS}
        ),
        "handoff_files": generator.landed_files(
            {
                "stage": [STAGE_HEADER[:n] for n in (4, 5, 7, 8)],
                "bulk": [BULK_HEADER],
                "other": [STAGE_HEADER],
            }
        ),
        "listing_pages": pages,
        "lookup_requests": generator.requests(),
    }


class _EdgeCaseGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-(2**40), 2**62), count)

    def key(self) -> int | None:
        return HOT_KEY if self.random() < 1 / 3 else self.choice([*KEYS, 555, None])

    def key_text(self) -> str:
        return self.choice(KEY_TEXTS) if self.random() < 0.2 else str(self.key())

    def moment(self, days: int = 6) -> datetime:
        return datetime(2024, 12, 29, 23, 30) + timedelta(days=self.randrange(days))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
        )

    def ledger(self) -> list[dict]:
        edge_amounts = [None, 0, "0.01", -500, 100, 100, "99999999999.99"]
        return [
            {
                "row_id": row_id,
                "entity_id": self.key(),
                "ref_year": self.choice([2021, 2023, 2024, 2025, 2025]),
                "ref_quarter": self.choice(QUARTERS),
                "amount": money(
                    self.choice(edge_amounts)
                    if self.random() < 0.25
                    else self.randrange(10**6) / 100
                ),
                "description": self.choice(DESCRIPTIONS),
                "tax_id": self.choice(TAX_IDS + [VALID_TAX_ID] * 12),
                "legal_name": self.choice(NAMES + NAMES[:1] * 10),
                "state_code": self.choice(STATES),
                "filed_at": self.moment(500),
            }
            for row_id in self.ids(1200)
        ]

    def registry(self) -> list[dict]:
        return [
            {
                "row_no": row_no,
                "entity_id": self.choice([*KEYS, HOT_KEY, HOT_KEY, None]),
                "tax_id": self.choice(TAX_IDS),
                "legal_name": self.choice(NAMES),
                "category": self.choice(CATEGORIES),
                "state_code": self.choice(STATES),
            }
            for row_no in self.ids(60)
        ]

    def lines(self) -> list[dict]:
        rows = [
            {
                "line_id": line_id,
                "delivery_id": self.randrange(5),
                "file_name": self.choice(FILE_NAMES),
                "reg_ans": self.choice([self.key_text()] * 20 + [None]),
                "cd_conta_contabil": self.choice(ACCOUNTS),
                "descricao": self.choice(DESCRIPTIONS),
                "vl_saldo_final": self.choice([*AMOUNT_TEXTS, None]),
                "landed_at": self.moment(),
            }
            for line_id in self.ids(700)
        ]
        return self.with_repeats(rows)

    def requests(self) -> list[dict]:
        pagination_values = [None, None, 1, 1, 2, 3, 0, -1, 2**31 - 1, -(2**31)]
        rows = [
            {
                "request_id": request_id,
                "requested_at": self.moment(),
                "route": self.choice(
                    ["search", "search", "history", "detail", "overview"]
                ),
                "lookup_text": self.choice(
                    [self.key_text(), self.choice(TAX_IDS), "0" * 25 + "177"]
                ),
                "search_term": self.choice(
                    [*SEARCH_TERMS, "longa vida_longa vida", "boa s.a.11222333"]
                ),
                "page_no": self.choice(pagination_values),
                "page_size": self.choice(pagination_values),
            }
            for request_id in self.ids(400)
        ]
        return self.with_repeats(rows)

    def cell(self, column_name: str) -> str:
        values_by_tokens = {
            ("DATA",): ["2020-01-01"],
            ("REG", "CD_OP", "CODIGO"): [self.key_text()],
            ("CONTA",): ACCOUNTS,
            ("DESC",): DESCRIPTIONS,
            ("VL_", "VALOR"): AMOUNT_TEXTS,
            ("CNPJ",): TAX_IDS[:1] * 12 + TAX_IDS,
            ("RAZ", "NOME"): NAMES[:1] * 20 + NAMES,
            ("UF",): ["SP"] * 20 + STATES,
            ("ANO",): ["2024", "2025", "2025", "0999", "2025.0", " 2025", "9999", ""],
            ("TRIMESTRE",): QUARTERS,
        }
        matches = (
            values
            for tokens, values in values_by_tokens.items()
            if any(token in column_name.upper() for token in tokens)
        )
        return self.choice(next(matches, ["x"])) or ""

    def delimited(self, header: list[str]) -> bytes:
        sep = self.choice(";;;;;,,\t")
        newline = self.choice(["\n", "\r\n"])
        quote_all = self.random() < 0.3

        def format_row(cells: list[str]) -> str:
            needs_quoting = [
                quote_all or any(char in cell for char in sep + '"\r\n')
                for cell in cells
            ]
            return sep.join(
                '"' + cell.replace('"', '""') + '"' if quote else cell
                for cell, quote in zip(cells, needs_quoting)
            )

        lines = [*[""] * self.choice([0, 0, 2]), format_row(header)]
        for _ in range(self.choice([0, 5, 12, 20])):
            cells = [self.cell(name) for name in header]
            malformed_lines = [
                format_row(cells[:-1]),
                format_row([*cells, ""]),
                format_row(header),
                "",
                f'7{sep}"a"b"c{sep}even"to\r{sep}1',
            ]
            lines.append(
                self.choice(malformed_lines)
                if self.random() < 0.2
                else format_row(cells)
            )
        text = newline.join(lines) + self.choice(
            [newline] * 8 + ["", f'{newline}7{sep}"cut off']
        )
        content = text.encode(
            self.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace"
        )
        return self.choice([content] * 20 + [b"", b"\xef\xbb\xbf", b"\x00\xff\xfe\x01"])

    def statement_files(self) -> list[dict]:
        contents = [self.delimited(self.choice(STATEMENT_HEADERS)) for _ in range(50)]
        return [
            {
                "file_id": file_id,
                "file_path": f"lote {index}/2T2019/{self.choice([*FILE_NAMES, 'nota.pdf', '1T2025.csv.bak'])}",
                "file_bytes": self.choice(contents),
                "landed_at": self.moment(),
            }
            for index, file_id in enumerate(self.ids(80))
        ]

    def landed_files(self, headers_by_layout: dict[str, list[list[str]]]) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "file_path": f"entregas/{file_id}.csv",
                "layout": layout,
                "file_bytes": self.delimited(self.choice(headers_by_layout[layout])),
                "landed_at": self.moment(),
            }
            for file_id, layout in zip(
                self.ids(50), self.choices(list(headers_by_layout), k=50)
            )
        ]

    def archive(self) -> bytes:
        names = self.choices(
            [*FILE_NAMES[:3], "2T2019/1T2025.csv", "capa.pdf", "antigo.zip"],
            k=self.randrange(4),
        )
        members = [
            (name, self.delimited(self.choice(STATEMENT_HEADERS))) for name in names
        ]
        content = build_zip(members)
        bad_checksum_zip = build_zip(
            [*members, ("z.csv", b"intact")], zipfile.ZIP_STORED
        ).replace(b"intact", b"broken")
        return self.choice(
            [content] * 9 + [content[:-30], bad_checksum_zip, b"", b"<html>404</html>"]
        )

    def archives(self, urls: list[str]) -> list[dict]:
        return [
            {
                "archive_id": archive_id,
                "url": self.choice(urls),
                "archive_bytes": self.archive(),
                "landed_at": self.moment(2),
            }
            for archive_id in self.ids(2 * len(urls))
        ]

    def sites(self) -> tuple[list[dict], list[str]]:
        links_by_url, archive_urls = {}, []
        for site in range(5):
            root = f"https://site{site}.example/demonstracoes/"
            links_by_url[root] = self.choices(
                ["2023/", "2024/", "2025/", "999/", " 2026/", "2027_novo/", "/"], k=4
            )
            for year in dict.fromkeys(links_by_url[root]):
                links_by_url[root + year] = self.choices(
                    ["1T.zip", "2t.zip", "3T.ZIP", "4T/", "anual.zip", "capa.pdf"], k=3
                )
                links_by_url[f"{root}{year}4T/"] = [
                    "a.zip",
                    "b.ZIP",
                    "https://mirror.example/c.zip",
                    "d.pdf",
                ]
                archive_urls += [
                    root + year + href
                    for href in (
                        "1T.zip",
                        "2t.zip",
                        "anual.zip",
                        "4T/a.zip",
                        "4T/b.ZIP",
                    )
                ]
        urls = self.choices(list(links_by_url), k=4 * len(links_by_url))
        pages = []
        for page_id, url in zip(self.ids(len(urls)), urls):
            tags = [
                self.choice(ANCHORS).format(href)
                for href in links_by_url[url]
                if self.random() < 0.9
            ]
            html = "\n".join(
                self.sample(tags + NON_LINK_MARKUP, len(tags) + len(NON_LINK_MARKUP))
            )
            pages.append(
                {
                    "page_id": page_id,
                    "url": url,
                    "html": self.choice([html] * 5 + [None]),
                    "fetched_at": self.moment(2),
                }
            )
        return pages, [*archive_urls, "https://mirror.example/c.zip"]
