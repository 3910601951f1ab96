"""Input tables for the tests. All locations, values and malformed files are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from panelsmith.presets.columns import (
    ATTRIBUTES,
    EPIDEMIC_MEASURES,
    FULL_FILE_SCHEMA,
    MEASURES,
    INPUT_COLUMNS,
    PREVENTION_MEASURES,
)

NAN = float("nan")
HOT_CODE, HOT_DAY = "HOT", dt.date(2021, 1, 2)
CODES = [
    *("AAA", "BBB", "CCC", "DDD", "OWID_WRL"),
    *("AAA ", "aaa", "EEE\n", "ØRN", "OWIDX", "owid_x", "LONGER-THAN-TEN", "", None),
]
NAMES = [
    *("Alpha", 'Be, "ta"', " Gamma ", "Del\\ta\\", "two\nlines", "cr\r\nlf\r"),
    *("e\u0301", "é", "#1", "x" * 300, "", None),
]
CONTINENTS = [
    "Europe",
    "Europe",
    "Asia",
    "Asia",
    "Africa",
    "europe",
    " Asia",
    "Atlantis",
    "",
    None,
]
DATES = [
    dt.date(2020, 12, 24) + dt.timedelta(days)
    for days in (*range(16), 40, 100, 101, 400)
]
EDGE_CASE_DATES = [
    dt.date(2020, 3, 1),
    dt.date(2020, 3, 2),
    dt.date(2025, 3, 1),
    dt.date(2025, 3, 2),
    None,
]
NUMERIC_STRINGS = [
    *("12", " 7.5 ", "+3", "-2", "1e3", ".5", "5.", "0"),
    *("1e999", "", "NA", "NaN", "1,204", "3d", "１２", "4\n", None),
]
DATE_STRINGS = [
    "2021-03-04",
    " 2021-03-04 ",
    "2021-03-04T23:59:59",
    "2021-03-04 24:00:00",
    "2020-02-29",
    "2021-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2021-3-04",
    "04.03.2021",
    "2021-03-04\n",
    "",
    None,
]


def write_tables(tables: Mapping[str, pa.Table], output_dir: Path) -> str:
    """Write each table as ``<name>.parquet`` and return the output directory."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build_worked_example() -> pa.Table:
    """Build a panel of two locations and an aggregate, with a gap, a correction, a duplicate and decreasing totals."""
    locations = {
        "AAA": ("Alpha", "Europe", 1000),
        "BBB": ("Beta", "Asia", 0),
        "OWID_WRL": ("World", None, 9000),
    }
    reports = [
        ("AAA", "2020-12-30", None, None, None, None, None, None, None),
        ("AAA", "2020-12-31", 100, 100, 2, 2, None, 50, 40.5),
        ("AAA", "2021-01-01", -5, 95, 0, 2, 10, -1, None),
        ("AAA", "2021-01-01", 7, 107, 1, 3, 30, 5, 50),
        ("AAA", "2021-01-02", 20, None, 1, 3, None, None, None),
        ("AAA", "2021-01-04", 5, 120, 0, 3, 25, 8, 60),
        ("BBB", "2021-01-01", 9, 9, 1, 1, None, None, None),
        ("OWID_WRL", "2021-01-01", 4, 104, 1, 3, 10, None, None),
    ]
    columns = (
        "row_no",
        "iso_code",
        "date",
        "location",
        "continent",
        "population",
        *MEASURES,
    )
    rows = [
        dict(
            zip(
                columns,
                (row_no, code, dt.date.fromisoformat(day), *locations[code], *values),
                strict=True,
            )
        )
        for row_no, (code, day, *values) in enumerate(reports)
    ]
    arrow_types = {"string": pa.string(), "date": pa.date32(), "double": pa.float64()}
    fields = [
        (name, arrow_types[FULL_FILE_SCHEMA.columns[name]]) for name in INPUT_COLUMNS
    ]
    return pa.Table.from_pylist(rows, pa.schema([("row_no", pa.int64()), *fields]))


def odd_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Build all input tables with edge cases and skew: one code has half the daily rows, one of its dates a third."""
    rng = random.Random(seed)

    def sample_values(values: Sequence, count: int) -> list:
        return rng.choices(values, k=count)

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-count, 5 * count), count)

    def sample_numbers(columns: Sequence[str], count: int) -> dict[str, list]:
        typical_values = [float(value) for value in range(0, 260, 13)]
        return {
            name: sample_values(
                [
                    *typical_values,
                    None,
                    None,
                    None,
                    NAN,
                    0.0,
                    -1.0,
                    -40.0,
                    2.5,
                    99.0,
                    100.0,
                    9e6,
                ],
                count,
            )
            for name in columns
        }

    def sample_keys(count: int, hot_fraction: float = 1 / 3) -> dict[str, list]:
        hot_count = int(count * hot_fraction)
        codes = [HOT_CODE] * (count // 2) + sample_values(CODES, count - count // 2)
        return {
            "iso_code": codes,
            "date": [HOT_DAY] * hot_count
            + sample_values([*DATES, *EDGE_CASE_DATES], count - hot_count),
        }

    def sample_locations(count: int) -> dict[str, list]:
        return {
            "location": sample_values(NAMES, count),
            "continent": sample_values(CONTINENTS, count),
        }

    def add_duplicates(table: pa.Table) -> pa.Table:
        return table.take([*range(len(table)), *range(20), *[3] * (len(table) // 2)])

    panel_keys = sample_keys(600)
    numeric_columns = [
        name for name, dtype in FULL_FILE_SCHEMA.columns.items() if dtype == "double"
    ]
    location_codes = [HOT_CODE, *sample_values(CODES[1:], 24)]
    arrival_times = [
        dt.datetime(2020, 12, 30, 23, 30) + dt.timedelta(hours=hours)
        for hours in (0, 1, 1, 50, 200, 17_640, 17_680)
    ]
    tables = {
        "daily_panel": {
            "row_no": sample_ids(600),
            "iso_code": panel_keys["iso_code"],
            **sample_locations(600),
            "date": panel_keys["date"],
            **sample_numbers(numeric_columns, 600),
        },
        "untyped_reports": {
            "row_no": sample_ids(120),
            "iso_code": sample_values(CODES, 120),
            "date": sample_values(DATE_STRINGS, 120),
            **{name: sample_values(NUMERIC_STRINGS, 120) for name in MEASURES},
        },
        "report_feed": {
            "report_id": sample_ids(300),
            "received_at": sample_values(arrival_times, 300),
            **sample_keys(300),
            **sample_numbers(MEASURES, 300),
        },
        "staged_locations": {
            "row_no": sample_ids(25),
            "iso_code": location_codes,
            **sample_locations(25),
            **{name: sample_values(NUMERIC_STRINGS, 25) for name in ATTRIBUTES},
        },
        "staged_epidemic": {
            "row_no": sample_ids(150),
            **sample_keys(150),
            **sample_numbers(EPIDEMIC_MEASURES, 150),
        },
        "staged_prevention": {
            "row_no": sample_ids(150),
            **sample_keys(150),
            **sample_numbers(PREVENTION_MEASURES, 150),
        },
        "dw_location": {
            "location_sk": range(1, 13),
            "iso_code": location_codes[:12],
            **sample_locations(12),
            **sample_numbers(ATTRIBUTES, 12),
        },
        "dw_time": {"time_sk": range(1, 21), "date": [*DATES[2:], HOT_DAY, None]},
        "dw_fact": {
            "fact_sk": sample_ids(300),
            "location_sk": sample_values([*range(1, 15), 1, 1, 1, 1, 1, 1, None], 300),
            "time_sk": sample_values([*range(1, 23), None], 300),
            **sample_numbers(MEASURES, 300),
        },
        "orders": {
            "o_orderkey": sample_ids(200),
            "o_custkey": sample_values([1, 1, 1, 2, 3, 4, 5, 9, None], 200),
            "o_orderdate": sample_values([*arrival_times, None], 200),
            **sample_numbers(["o_totalprice"], 200),
        },
        "customer": {"c_custkey": [1, 2, 3, 4, 5], "c_nationkey": [0, 1, 2, 7, None]},
        "nation": {
            "n_nationkey": [0, 1, 2],
            "n_name": ["Ayland", "Beeland", None],
            "n_regionkey": [0, 5, 0],
        },
        "region": {"r_regionkey": [0], "r_name": ["North"]},
        "panel_csv_files": _build_archive_columns(
            build_edge_case_csv_files(rng), "csv"
        ),
        "panel_csv_exports": _build_archive_columns(
            build_edge_case_csv_files(rng), "csv"
        ),
        "panel_workbooks": _build_archive_columns(build_edge_case_workbooks(), "xlsx"),
    }
    return {
        name: (
            add_duplicates(pa.table(columns))
            if name in ("report_feed", "dw_fact")
            else pa.table(columns)
        )
        for name, columns in tables.items()
    }


def build_edge_case_csv_files(rng: random.Random) -> list[str]:
    """Build CSV contents with varying headers, line endings, field counts and sizes, including some with no data."""

    def build_csv(header: Sequence[str], num_records: int, line_ending: str) -> str:
        choices = {
            "iso_code": [*CODES, "NA"],
            "location": NAMES,
            "continent": CONTINENTS,
            "date": DATE_STRINGS,
        }
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_ending)
        writer.writerow(header)
        for _ in range(num_records):
            fields = [rng.choice(choices.get(name, NUMERIC_STRINGS)) for name in header]
            writer.writerow(
                rng.choice(
                    [fields] * 6 + [fields[:2], [*fields, ""], [*fields, "more"], []]
                )
            )
        return buffer.getvalue()

    shuffled_header = rng.sample(
        [*INPUT_COLUMNS, "extra", "with,comma"], len(INPUT_COLUMNS) + 2
    )
    return [
        build_csv(INPUT_COLUMNS, 300, "\n"),
        "\ufeff" + build_csv(shuffled_header, 40, "\r\n"),
        "\n\r\n"
        + build_csv(["date", "location", "iso_code", "new_cases"], 30, "\n").rstrip(
            "\n"
        ),
        build_csv(["iso_code", "Date", "new_cases"], 5, "\n"),
        '\ufeff"iso_code","date"\r\n',
        "\ufeff\n",
        "",
    ]


def build_edge_case_workbooks() -> list[bytes]:
    """Build workbooks covering every cell type, one with no date column, and two invalid files."""
    rows = {
        1: ["date", "note", "iso_code", "new_cases", "location"],
        2: [44197, "first", "AAA", 12, " Alpha "],
        3: [44198.75, None, "NA", " 1e2 ", ""],
        4: [None, None, None, None, None],
        6: ["2021-02-29", None, "BBB", "1,204", ZeroDivisionError],
        7: ["2021-03-04", None, None, ZeroDivisionError, "a <b> & c"],
        9: [None, "only a note"],
    }
    valid = workbook(rows, shared=True)
    return [
        valid,
        workbook(rows, shared=False),
        workbook({1: ["iso_code"], 2: ["AAA"]}, shared=True),
        valid[:200],
        b"",
    ]


def workbook(rows: Mapping[int, Sequence], shared: bool) -> bytes:
    """Build an .xlsx file from ``rows``, keyed by row number. Exception classes become error cells.

    The data is on the first tab, which is stored as the second worksheet in the archive.
    """
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if value is None:
            return f'<c r="{address}"/>'
        if isinstance(value, type):
            return f'<c r="{address}" t="e"><v>#DIV/0!</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        shared_strings.append(
            f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        )
        if shared:
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def render_part(tag: str, body: str) -> str:
        return f'<{tag} xmlns="urn:sheet" xmlns:r="urn:links">{body}</{tag}>'

    def render_relationships(**targets: str) -> str:
        entries = [
            f'<Relationship Id="{key}" Type="urn:x/{key.split("_")[0]}" Target="{path}"/>'
            for key, path in targets.items()
        ]
        return render_part("Relationships", "".join(entries))

    def render_row(row_no: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{chr(ord('A') + index)}{row_no}", value)
            for index, value in enumerate(values)
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    rows_xml = "".join(render_row(row_no, values) for row_no, values in rows.items())
    parts = {
        "_rels/.rels": render_relationships(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": render_part(
            "workbook",
            '<sheets><sheet r:id="worksheet_2"/><sheet r:id="worksheet_1"/></sheets>',
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            worksheet_1="worksheets/sheet1.xml",
            worksheet_2="/xl/worksheets/sheet2.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/worksheets/sheet1.xml": render_part("worksheet", "<sheetData/>"),
        "xl/worksheets/sheet2.xml": render_part(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        ),
        "xl/sharedStrings.xml": render_part(
            "sst", "".join(f"<si>{text}</si>" for text in shared_strings)
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_archive_columns(contents: Sequence, extension: str) -> dict[str, list]:
    file_ids = range(1, len(contents) + 1)
    return {
        "file_id": list(file_ids),
        "file_name": [f"../delivery {file_id}.{extension}" for file_id in file_ids],
        "content": list(contents),
    }
