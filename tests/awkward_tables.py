"""Generate edge-case input tables that are far dirtier than real data.

All values are synthetic. They are drawn from small pools of deliberately corrupted text to produce
frequent key collisions and ties, and to exercise every rule with nulls, padding and unusual whitespace.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from shelfline.layouts import STAGING_HEADERS, TABLE_SCHEMAS
from tests.support import make_arrow_table

BLANKS = [
    None,
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
]
CODES = [
    f"{prefix}{number}"
    for prefix in ("A", "0", "00", "é-")
    for number in (1, 2, 11, 12, 112)
]
CODES += ["O'X%", "a,b", "\N{HIKING BOOT}1", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}1"]
BARCODES = [
    f"{prefix}{number}" for prefix in ("b", "0", "") for number in range(1, 60)
] + ["7" * 35]
UPCS = [
    "036000291452",
    "36000291452",
    "036000291453",
    "96385074",
    "000000000000",
    "4006381333931",
    "12AB",
    "12\n",
]
NAMES = [
    'R&D tshirt 8" Cuff',
    "Sun/Moon: T-Shirt, red",
    "Kibble 5 lb",
    "kibble  5.0LB",
    "Kibble 12lb",
    " 3 OZ",
    "Purée\N{NO-BREAK SPACE}TSHIRT\\",
    "&",
]
PRICES = [
    None,
    *map(
        Decimal,
        ["0", "-1", "0.99", "10", "10.50", "39.99", "40", "55", "1050", "99999999.99"],
    ),
]
RAW_PRICES = [
    *BLANKS,
    "10",
    "10.5",
    "10.50",
    "$10.50",
    "10,50",
    "1e1",
    "1E1",
    "55.",
    "40",
    "9" * 16,
    "10\n",
]
SIZES = [None, "", "n/a", "NA ", "1/2", "12", "x_l", "XL ", "9", "10", " S"]
SEASONS = [None, "", " ", "so ", "DISCO", " SO", *["FALL", "fall ", "SOUTH"] * 5]
TYPES = [None, "woolsocks", "GELINSOLES", "botdenim", " BOTND", "TOPS "]
GROUPS = [None, "", "foot ", "APPAR", "PET", " PET"]
# The first timestamp falls in the daylight saving time gap, so it is not a valid local time where DST applies.
TIMES = [
    datetime(2025, 3, 9, 2, 30) + timedelta(minutes=offset)
    for offset in (0, 1, 29, 31, 1440, 43200, 44640, 600000)
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    for name, rows in _TableGenerator(seed).tables().items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list]:
        styles = [self.style(style_id) for style_id in range(-2, 58)]
        sheets = {
            name: self.sheet()
            for name in [
                "é 1+1=2%.csv",
                "Z.csv",
                *(f"s{number}.csv" for number in range(14)),
            ]
        }
        return {
            "styles": styles,
            "tickets": self.with_repeats(
                [self.item(self.choice(styles)) for _ in range(700)]
            ),
            "sku_report": self.with_repeats(
                [self.item(self.choice(styles)) for _ in range(700)]
            ),
            "sku_lookups": self.with_repeats(
                [
                    (
                        self.randrange(300),
                        self.choice([1, 1, 1, 2, None]),
                        self.spoiled(UPCS),
                    )
                    for _ in range(150)
                ]
            ),
            "listed_styles": [[self.spoiled(CODES) or ""] for _ in range(12)],
            "style_keys": [
                [self.spoiled([*CODES, "1", "A", "0111", "%"]) or ""] for _ in range(60)
            ],
            "barcode_keys": [[self.spoiled(BARCODES + UPCS) or ""] for _ in range(40)],
            "staging_rows": self.sample(rows := self.staging_rows(sheets), len(rows)),
            "staging_lines": self.staging_lines(sheets),
        }

    def spoiled(self, pool: list[str]) -> str | None:
        text = self.choice(pool) or ""
        return self.choice(
            [text] * 12
            + [text.upper(), text.lower(), f"{text}  ", f" {text}", self.choice(BLANKS)]
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8)

    def style(self, style_id: int) -> dict:
        return {
            "style_id": style_id,
            "style": self.spoiled(CODES),
            "description": self.spoiled(NAMES),
            "status_finish": self.choice(["N", "N", "N", "N", "n ", "Y", " N", None]),
        }

    def item(self, style: dict) -> dict:
        """Generate a row with the columns of both the tickets and stock tables."""
        return {
            "sku_id": self.randrange(300),
            "store_id": self.choice([1, 1, 1, 2, 3]),
            "style_id": self.choice([style["style_id"]] * 20 + [None, 999]),
            # A trailing space in the style, or a second brand, would invalidate the extract's feed.
            "style": style["style"]
            and self.choice([str.upper, str.lower])(style["style"].rstrip(" ")),
            "brand": (
                self.choice(['Acme, "Ltd"', 'ACME, "LTD"'])
                if len((style["style"] or "").strip()) % 2
                else None
            ),
            "description": self.spoiled(
                [style["description"]] * 9 + [self.choice(NAMES)]
            ),
            "price": self.choice(PRICES),
            "typ": self.choice(TYPES),
            "subtyp_1": self.choice([None, "", "x"]),
            "dept": self.choice(
                [None, "", "Pet impulse", "BOOTS", "boots ", "BOOTS", "Tack"]
            ),
            "of1": self.choice(SEASONS),
            "of2": self.choice(GROUPS),
            "of6": self.spoiled(["V1", "V2"]),
            "lookup": self.spoiled(BARCODES),
            "siz": self.choice(SIZES),
            "attr1": self.choice([None, "", "N/A", "red", "Red/Blue", "RED_BLUE"]),
            "attr2": self.choice([None, "", "w", "W "]),
            "first_rcvd": self.choice([None, *TIMES]),
            "qoh": self.choice([None, -3, -1, 0, 1, 3, 8]),
        }

    def sheet(self) -> list[dict]:
        records = [
            self.record("", is_header=False) for _ in range(self.choice([0, 0, 2]))
        ]
        for _ in range(self.randrange(14)):
            product = self.spoiled(CODES)
            if self.random() < 0.98:
                records.append(self.record(product, is_header=True))
            records += [
                self.record(product, is_header=False)
                for _ in range(self.choice([0, 1, 2, 3, 3, 5, 40, 105]))
            ]
        return records

    def record(self, product: str | None, is_header: bool) -> dict:
        return {
            "product": product and self.choice([product, product, product.lower()]),
            "search_keywords": ",".join(
                self.spoiled([*CODES, "cold weather"]) or ""
                for _ in range(self.randrange(2))
            ),
            "name": self.spoiled(NAMES) if is_header else None,
            "price": self.choice(RAW_PRICES),
            "item_type": self.choice([*"123455", "03", "3 ", None]),
            "upc": self.choice([None, self.spoiled(UPCS)]),
            "primary_barcode": (
                self.choice(BLANKS) if is_header else self.spoiled(BARCODES)
            ),
            "size": self.choice(SIZES),
            "width": self.choice([*BLANKS, '30"']),
            "color": self.choice([*BLANKS, "red, dark "]),
        }

    def staging_rows(self, sheets: dict[str, list[dict]]) -> list[dict]:
        rows = []
        for source_file, records in sheets.items():
            file_saved_at, row_num = self.choice(TIMES), 1
            for record in records:
                row_num += self.choice([1] * 30 + [5000])
                row_saved_at = self.choice([file_saved_at] * 30 + TIMES)
                rows.append(
                    {
                        "source_file": source_file,
                        "row_num": row_num,
                        "saved_at": row_saved_at,
                        **record,
                    }
                )
        return rows

    def staging_lines(self, sheets: dict[str, list[dict]]) -> list[tuple]:
        rows = [("nothing.csv", 1, ""), ("titles.csv", 1, "Product,Name")]
        for source_file, records in sheets.items():
            columns = (
                self.sample(list(STAGING_HEADERS), 13)
                if self.random() < 0.6
                else list(STAGING_HEADERS)[:9]
            )
            headers = [
                self.choice([str, str.upper])(STAGING_HEADERS[column])
                for column in columns
            ]
            lines = ["", self.choice(["", "\N{BYTE ORDER MARK}"]) + self.line(headers)][
                self.randrange(2) :
            ]
            for record in records:
                cells = [
                    (record.get(column) or "").replace("\n", "") for column in columns
                ]
                lines += [
                    self.line(
                        self.choice([cells] * 200 + [cells[:-1], [*cells, "surplus"]])
                    )
                ]
                lines += [""] * (self.random() < 0.05)
            rows += [
                (source_file, line_no * 97, line)
                for line_no, line in enumerate(lines, 1)
            ]
        return rows

    def line(self, cells: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(cells)
        return buffer.getvalue()
