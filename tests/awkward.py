"""Small tables and folders of edge cases. All values, including the garbled ones, are synthetic test data."""

import random
import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from milepost.schemas import (
    ACCIDENTS,
    CUSTOMER_COLUMNS,
    CUSTOMER_DOMAINS,
    SURVEYS,
    CategoricalDomain,
    Feed,
)

NEW_YEAR = datetime(2022, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
ARRIVALS = [
    NEW_YEAR + timedelta(days=days) + offset * MICROSECOND
    for days in (0, 90, 135, 400)
    for offset in (-1, 0, 1)
]

# The mojibake in these values is intentional.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "SÃO",
    "SÃ£o",
    "Ã",
    "Ã£😀",
    "\uffff",
    "😀",
    "NA",
    'x"y',
    "p;q",
    "a\r\nb",
    "\\",
]
DATES = [
    "2022-06-03",
    "03/06/2022",
    "3/6/2022",
    " 2022-6-3\t",
    "2022-06-01",
    "05/06/2022",
    "2023-01-31",
] * 6 + [
    *(
        None,
        "",
        "31/02/2022",
        "29/02/2024",
        "0000-01-01",
        "0001-01-01",
        "31/12/9999",
        "1582-10-10",
    ),
    *(
        "2022-06-03 10:00",
        "3.6.22T7:05:09",
        "3-6-2022 24:00",
        "3/6-2022",
        "2022/6/3",
        "3/6/22",
        "٢٠٢٢-6-3",
    ),
]
LATITUDES = [
    "-23,5",
    "-23.5",
    " -23.500004\n",
    "-23,550525",
    "-23.55052",
    "-23.501",
    "-2.35e1",
    "-23.51",
] * 5 + [
    *(
        None,
        "",
        "0",
        "-0",
        "-0,000001",
        "90",
        "90.000006",
        "1.234,5",
        "1d",
        "NaN",
        "inf",
        "1e305",
        "1e999",
        ".5",
    )
]
LONGITUDES = ["-46,6", "-46.60000", "-46.601", "-46.61"] * 8 + [
    None,
    None,
    "x",
    "0",
    "180",
    "-180",
    "5.",
    "1e30",
]
NUMBERS = ["0", "1", "1,5", "2", "2.0", "3", "40", "100"] * 3 + [
    None,
    "",
    "-0",
    "-1",
    "100,1",
    "1e9",
    "fim",
]
VALUES_BY_COLUMN = {
    "id": [None, "", "01", *map(str, range(40))],
    "data_inversa": DATES,
    "data": DATES,
    "latitude": LATITUDES,
    "longitude": LONGITUDES,
    "uf": ["SP", "SP", "SP", "sp", "RJ", "", None],
    "br": ["17", "017", "0", "116", "x", None],
    "rodovia": ["BR-017", "17/2", "BR-000", "br 116", "acesso", None],
    **dict.fromkeys(["km", "km_inicial", "km_final", "icm"], NUMBERS),
    **dict.fromkeys(
        ["mortos", "feridos_graves"], ["0"] * 12 + ["1", "0,5", "-1", "x", None]
    ),
    "idade": ["35", " 7 ", "+1", None],
    "icc": ["1", "9223372036854775808", None],
    "icp": ["true", " FALSE", None],
}
INTEGERS = [
    None,
    "",
    "0",
    "-0",
    "6",
    "7",
    "8",
    "9",
    "10",
    "11",
    "17",
    "18",
    "025",
    "26",
    "35.0",
    " 65\t",
    "66",
]
INTEGERS += [
    "100",
    "101",
    "+300",
    "850",
    "851",
    "7.5",
    "1e2",
    "5.",
    "-1",
    "2147483647",
    "2147483648",
    "٣",
]
AMOUNTS = [
    None,
    " ",
    "0",
    "-0.004",
    "-0.005",
    "10.005",
    "10.004999999999999999999999999999999999999999",
    "10.01",
]
AMOUNTS += [
    "1500",
    "1500.00",
    "7,5",
    "1e3",
    ".5",
    "NaN",
    "99999999999999.99",
    "99999999999999.995",
    "9" * 50,
]


def tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all six test tables, keyed by name."""
    rng = random.Random(seed)
    customers = generate_customer_rows(rng, 300)
    for index, row in enumerate(customers):
        row["cliente_id"] = index - 10
    customer_schema = pa.schema(
        [
            ("cliente_id", pa.int64()),
            *((name, pa.string()) for name in CUSTOMER_COLUMNS),
        ]
    )
    tables_by_name = {
        "bank_customers": pa.Table.from_pylist(customers, customer_schema),
        "customer_files": archive(
            _generate_csv_files(
                rng, generate_customer_rows(rng, 200), CUSTOMER_COLUMNS, ","
            )
        ),
    }
    for feed, count in ((ACCIDENTS, 400), (SURVEYS, 120)):
        tables_by_name[feed.table] = build_loaded_table(
            feed, generate_road_rows(rng, feed, count)
        )
        columns = [*feed.content, *feed.other_columns]
        tables_by_name[feed.archive] = archive(
            _generate_csv_files(rng, generate_road_rows(rng, feed, 120), columns, ";")
        )
    return tables_by_name


def generate_road_rows(rng: random.Random, feed: Feed, count: int) -> list[dict]:
    """Generate rows for one feed, including blank rows, missing keys, and duplicates within and across files."""
    columns = [*feed.content, *feed.other_columns]
    rows = [
        {name: rng.choice(VALUES_BY_COLUMN.get(name, TEXTS)) for name in columns}
        for _ in range(count)
    ]
    rows += [{}, {}, {feed.other_columns[0]: "x"}, {"uf": " "}, {feed.date: "1/6/2022"}]
    rows += rng.choices(rows, k=count // 2)
    files = ["a.csv", "b.csv", "É.csv"]
    return [
        {
            **row,
            "arquivo_origem": rng.choice(files),
            "received_at": rng.choice(ARRIVALS),
        }
        for row in rows
    ]


def generate_customer_rows(rng: random.Random, count: int) -> list[dict]:
    """Generate customer records with boundary and out-of-range values, plus one empty record."""

    def generate_value(name: str) -> str | None:
        domain = CUSTOMER_DOMAINS[name]
        if isinstance(domain, CategoricalDomain):
            label = rng.choice(domain.labels)
            # "NÃ£o" is intentional mojibake.
            return rng.choice(
                [
                    label,
                    label,
                    label.upper(),
                    f" {label}\u0301\t",
                    "nao",
                    "NÃ£o",
                    "S",
                    "",
                    None,
                ]
            )
        return rng.choice(INTEGERS if domain.data_type == "int" else AMOUNTS)

    return [
        {name: generate_value(name) for name in CUSTOMER_COLUMNS} for _ in range(count)
    ] + [{}]


def build_loaded_table(feed: Feed, rows: Sequence[Mapping]) -> pa.Table:
    """Build a feed's loaded table. Source file and arrival time have defaults; other missing values are null."""
    columns = [*feed.content, *feed.other_columns, "arquivo_origem"]
    schema = pa.schema(
        [
            *((name, pa.string()) for name in columns),
            ("received_at", pa.timestamp("us", "UTC")),
        ]
    )
    return pa.Table.from_pylist(
        [{"arquivo_origem": "a.csv", "received_at": NEW_YEAR, **row} for row in rows],
        schema,
    )


def archive(files: Mapping[str, bytes]) -> pa.Table:
    """Convert files to a table with one row per line, in shuffled order."""
    lines = [
        {"file_name": name, "line_no": line_no, "line_bytes": line}
        for name, content in files.items()
        for line_no, line in enumerate(
            re.findall(rb"[^\n]*\n|[^\n]+", content) or [b""], start=1
        )
    ]
    random.Random(0).shuffle(lines)
    return pa.Table.from_pylist(lines)


def write_data_folder(folder: Path, tables_by_name: Mapping[str, pa.Table]) -> str:
    """Write each table to `folder` as Parquet and return the folder's path."""
    for name, table in tables_by_name.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write files to `folder` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def _generate_csv_files(
    rng: random.Random, rows: list[dict], columns: Sequence[str], separator: str
) -> dict[str, bytes]:
    def build_csv(
        names: Sequence[str],
        *,
        quote_all: bool = False,
        newline: str = "\n",
        format_header=str,
    ) -> bytes:
        def format_field(field: str) -> str:
            needs_quotes = quote_all or re.search(f'^"|[\r\n{separator}]', field)
            return '"' + field.replace('"', '""') + '"' if needs_quotes else field

        def format_line(fields) -> str:
            return (
                separator.join(format_field(field or "") for field in fields) + newline
            )

        body = (
            format_line(map(row.get, names))
            for row in rng.choices(rows, k=len(rows) // 3)
        )
        return (format_line(map(format_header, names)) + "".join(body)).encode()

    separator_bytes = separator.encode()
    return {
        "plain.csv": build_csv(columns),
        "_resent 100%+ç.csv": b"\n  \n"
        + build_csv(columns, quote_all=True, newline="\r\n").rstrip(b"\r\n"),
        "titled.csv": b"\xef\xbb\xbf"
        + build_csv(
            columns[::-1], format_header=lambda name: name.replace("_", " ").title()
        ),
        "indexed.csv": build_csv(
            ["Unnamed: 0", "", "Extensão", *columns[2:], columns[3]]
        ),
        "only_header.csv": separator_bytes.join(
            [columns[0].encode(), b"Observa\xe7\xe3o"]
        ),
        "cut_short.csv": build_csv(columns) + b'"never closed',
        "too_wide.csv": build_csv(columns) + separator_bytes * len(columns),
        "empty.csv": b"",
        **dict.fromkeys(
            [".hidden.csv", "old/kept.csv", "upper.CSV"], build_csv(columns)
        ),
    }
