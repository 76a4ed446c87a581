"""Generate a small feed of edge cases. All data, including the corrupt text, is synthetic.

Values are drawn from short lists, so nulls, ties, duplicates and key collisions are common.
"""

import csv
import random
from datetime import datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq

from freightbook.schemas import AMOUNT_COLUMNS, INVOICE_COLUMNS, TEXT_COLUMNS
from tests.support import TABLE_SCHEMAS, arrow_table, csv_bytes, upload

CLIENTS = {"Zeta": 11, "acme": 12, "B2B": 13, "Quiet": 14}

TEXT_VALUES = [
    None,
    "",
    "NA",
    " NA",
    "n/a",
    "007",
    "0",
    "1.5",
    "x",
    'a "b", c',
    "two\r\nlines",
    "é",
    "|",
]
VALID_AMOUNTS = [
    None,
    "",
    "N/A",
    "12.50",
    "-3",
    "$1,234.50",
    "(12.50)",
    "1.234,56",
    "1E3",
    "+2.5e-3",
]
VALID_AMOUNTS += [
    ".5",
    "7.",
    "12 lbs",
    "free",
    "5 CR",
    "\N{MINUS SIGN}4",
    "0.00015",
    "-0.00001",
    " 1E3",
]
INVALID_AMOUNTS = ["12.50-", "1.2.3", "-", ".", "1E999", "9" * 400, "a.b"]
DATES = [
    None,
    "2024-01-31",
    "02/29/2024",
    "20240301",
    "2024-03-01",
    "2025-12-31",
    "1900-01-01",
]
DATES += [
    "2999-12-31",
    "2023-02-29",
    "2024-1-5",
    " 2024-01-05",
    "3000-01-01",
    "2024-01-05\n",
    "NA",
]
VALUES_BY_COLUMN = {
    "trackingnumber": [None, "", *(f"T{n}" for n in range(25))],
    "invoicenumber": [None, "", "i1", "é", "\N{PACKAGE}", "\N{LATIN SMALL LIGATURE FI}"]
    + [f"I{n}" for n in range(40)],
    "currency": [None, "USD", "USD", "USD", "usd"],
    "chargecategory": [
        None,
        "FREIGHT",
        "FREIGHT",
        "FREIGHT",
        "CREDIT",
        "CREDIT",
        "FUEL",
        "fuel",
    ],
    "invoicedate": DATES,
    "shipdate": DATES,
    "pieces": [
        None,
        "1",
        "\xa03\t",
        "2.0",
        "2.",
        "1.5",
        "+4",
        "-0",
        "2147483648",
        chr(0x663),
    ],
    "shipperstate": [None, "tx", " TX", "TX\N{IDEOGRAPHIC SPACE}", "NA", ""],
    "loadtimestamp": [
        None,
        "2024-03-10 02:30:00",
        "2024-10-06T02:15:00",
        "2024-01-01 24:00:00",
    ]
    + [
        "2024-02-30 10:00:00",
        "2024-01-01",
        "2024-01-01 10:00:00.5",
        "1899-12-31 10:00:00",
    ],
}
NUMBERS = [
    0.0,
    0.0,
    0.01,
    0.0101,
    10.0,
    10.0,
    -10.0,
    90.0,
    100.0,
    100.0,
    123456789012.3456,
]
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1),
    datetime(2024, 10, 6, 2),
]
TIMES += [datetime(2025, 3, 1), datetime(2025, 4, 30, 23, 30), datetime(2025, 6, 1, 12)]
DELAYS = [
    timedelta(minutes=m, microseconds=u)
    for m in (0, 30, 60, 48 * 60)
    for u in (0, 0, 1)
]
FILE_NAME_TEMPLATES = ["{}.csv"] * 8
FILE_NAME_TEMPLATES += [
    "{}.CSV",
    "_{} [1]%+.csv",
    "transformed{}.csv",
    "clientB{}.csv",
    "É{}.csv",
]


class _FeedGenerator(random.Random):
    def rarely(self, one_in: int = 12) -> bool:
        return self.randrange(one_in) == 0

    def time(self) -> datetime:
        return self.choice(TIMES) + self.choice(DELAYS)

    def number(self) -> int:
        return (
            self.choice([-5, 2**40]) if self.rarely(40) else self.randrange(1000, 1200)
        )

    def client_id(self) -> int:
        return self.choice([11, 11, 11, 11, 12, 12, 13, 99])

    def texts(self) -> dict:
        return {
            name: self.choice(VALUES_BY_COLUMN.get(name, TEXT_VALUES))
            for name in TEXT_COLUMNS
        }

    def record(self) -> dict:
        return self.texts() | {
            name: self.choice(INVALID_AMOUNTS if self.rarely(250) else VALID_AMOUNTS)
            for name in AMOUNT_COLUMNS
        }

    def stamps(self, control_no: int) -> dict:
        edge_case_keys = [
            "",
            "abc",
            f"{control_no}.9",
            f"\t+{control_no} ",
            "-.5",
            "1e3",
            "9" * 20,
        ]
        edge_case_keys.append(self.number())
        return {
            "controlno": self.choice(edge_case_keys) if self.rarely(6) else control_no,
            "clientid": (
                self.choice(["", "11.0"]) if self.rarely() else self.client_id()
            ),
            "carrier": (
                self.choice(["", "UPS", "\xa0fdx "]) if self.rarely(8) else "FDX"
            ),
        }

    def file(self, control_no: int | None = None) -> bytes:
        """Return the CSV bytes of an upload, or of a staged file if ``control_no`` is given."""
        columns = [
            *INVOICE_COLUMNS,
            *(["controlno", "clientid", "carrier"] if control_no else []),
        ]
        if self.rarely(3):
            self.shuffle(columns)
        if self.rarely():
            columns.pop()
        if self.rarely(3):
            extra_columns = [
                "carrier",
                "carrier",
                "",
                'réf, "x"',
                "zone",
                "childid",
                "zones",
                "piéces",
            ]
            columns.insert(self.randrange(len(columns)), self.choice(extra_columns))
        header = [
            self.choice([name, name.upper(), f"\xa0{name}\t"]) for name in columns
        ]
        records = [
            self.record() | self.stamps(control_no or 0)
            for _ in range(self.randrange(8))
        ]
        lines = [[record.get(name, "extra") for name in columns] for record in records]
        if lines and self.rarely(3):
            lines.append(
                self.choice([lines[0], lines[0][:5], [""], [], [*lines[0], ""]])
            )
        content = csv_bytes(
            [header, *lines],
            "utf-8" if control_no or self.rarely() else "latin-1",
            lineterminator=self.choice(["\n", "\r\n", "\r"]),
            quoting=csv.QUOTE_ALL if self.rarely(4) else csv.QUOTE_MINIMAL,
        )
        if self.rarely(25):
            return self.choice([b"", b"\n\n", b"\xef\xbb\xbf", b'a,"b'])
        prefix = self.choice([b"\xef\xbb\xbf", b"\r\n"]) if self.rarely(5) else b""
        suffix = (
            self.choice([b'x,"cut ""', b'48" long,a"b', b"\n\n", b","])
            if self.rarely(5)
            else b""
        )
        return prefix + content + suffix


def write_edge_case_feed(folder: Path, seed: int) -> None:
    gen = _FeedGenerator(seed)
    tables = {name: [] for name in TABLE_SCHEMAS}
    tables["client_registry"] = [
        {"client_id": client_id, "client_name": name, "client_order": client_id // 2}
        for name, client_id in CLIENTS.items()
    ]
    control_nos = [2**40, -5, *gen.sample(range(1000, 1200), 150)]
    for index, control_no in enumerate(control_nos):
        _add_file(gen, tables, index, control_no)
    for index in range(50):
        _add_parsed_file(gen, tables["parsed_lines"], index)
    for control_no in [None, 7, 2**39, 2**41, *gen.sample(range(1000, 1200), 60)]:
        _add_batch(gen, tables["invoice_facts"], control_no)
    for name, rows in tables.items():
        gen.shuffle(rows)
        pq.write_table(
            arrow_table(TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )


def _add_file(
    gen: _FeedGenerator, tables: dict[str, list], index: int, control_no: int
) -> None:
    """Add an upload, plus the archive, staging and ledger rows that earlier runs may have left."""
    uploads = tables["landing_files"]
    ledger = tables["control_ledger"]
    client = gen.choice(["Zeta", "Zeta", "Zeta", "acme", "B2B", "ZETA", "no_one"])
    name = gen.choice(FILE_NAME_TEMPLATES).format(index)
    content = (
        gen.choice(uploads[-4:])["content"] if uploads and gen.rarely(4) else gen.file()
    )
    prior_content = (
        gen.choice([gen.file(), content + b"\nmore"]) if gen.rarely(3) else content
    )
    uploads.append(upload(client, name, content, gen.time()))
    if gen.rarely(3):
        archived_at = uploads[-1]["modified_at"] + gen.choice(
            [*DELAYS, timedelta(seconds=-1)]
        )
        tables["raw_archive"].append(
            {
                "raw_name": f"{client.lower()}_{name}",
                "archived_at": archived_at,
                "content": prior_content,
            }
        )
    staged_name = (
        f"{client.lower()}_transformed_20250101_{gen.choice(['120000', '12'])}_{name}"
    )
    staged_control_no = gen.choice([control_no, control_no, gen.number(), 5000])
    tables["staged_files"].append(
        {
            "staged_name": staged_name,
            "staged_at": gen.time(),
            "content": gen.file(staged_control_no),
        }
    )
    if not gen.rarely(3):
        other_names = [staged_name, *(row["filename"] for row in ledger[-3:])]
        ledger.append(
            {
                "controlno": control_no,
                "clientid": CLIENTS.get(client, 99),
                "filename": gen.choice(other_names) if gen.rarely(5) else name,
                "recordcount": gen.choice([None, 0, 1, 2, 3, 4, 5, 10, 25, 2**50]),
                "loadtimestamp": gen.time(),
                "filehash": (
                    None if gen.rarely(6) else sha256(prior_content).hexdigest()
                ),
            }
        )


def _add_parsed_file(gen: _FeedGenerator, lines: list[dict], index: int) -> None:
    file_metadata = {"staged_name": f"parsed{index}.csv", "staged_at": gen.time()}
    if lines and gen.rarely(5):
        lines += [
            row | file_metadata
            for row in lines
            if row["staged_name"] == lines[-1]["staged_name"]
        ]
        return
    control_no = gen.number()
    for record_no in gen.sample(range(1, 20), gen.randrange(1, 9)):
        control_fields = {
            "controlno": (
                gen.choice([None, gen.number()]) if gen.rarely() else control_no
            ),
            "clientid": None if gen.rarely() else gen.client_id(),
            "carrier": gen.choice([None, "UPS", " fdx\t"]) if gen.rarely(6) else "FDX",
        }
        lines.append(
            gen.record() | control_fields | file_metadata | {"record_no": record_no}
        )


def _add_batch(gen: _FeedGenerator, facts: list[dict], control_no: int | None) -> None:
    rows = []
    if facts and gen.rarely(3):
        rows = [row for row in facts if row["controlno"] == facts[-1]["controlno"]]
    for _ in range(gen.randrange(3) if rows else gen.randrange(1, 10)):
        amounts = {name: gen.choice(NUMBERS) for name in AMOUNT_COLUMNS}
        row = (
            gen.texts()
            | amounts
            | {"childid": None if gen.rarely() else gen.client_id()}
        )
        rows += [row] * gen.choice([1, 1, 1, 2])
    facts += [row | {"controlno": control_no} for row in rows]
