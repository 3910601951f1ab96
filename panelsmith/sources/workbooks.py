"""Read the first sheet of each workbook in an .xlsx delivery.

A workbook is a compressed archive of at most about a million rows, so parsing is parallelized by file.
Tasks only extract the expected columns as strings; type casting uses the same Spark code as CSV.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import math
import posixpath
import string
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from panelsmith.operators.skew import estimate_size_bytes
from panelsmith.sources.archive import (
    FOLDER_OPTIONS,
    original_file_name,
    original_file_size,
)
from panelsmith.sources.deliveries import (
    Delivery,
    FileSchema,
    repartition_small_files,
    list_input_files,
)

# Day 0 for Excel serial dates in the default (1900) and 1904 date systems.
EPOCH = dt.date(1899, 12, 30)
EPOCH_1904 = dt.date(1904, 1, 1)
RECORDS_PER_BATCH = 10_000

# A non-blank cell as (text, is_number). The text is None for error cells.
Cell = tuple[str | None, bool]


def read_workbook_folder(
    spark: SparkSession, folder: str, layout: FileSchema
) -> Delivery:
    """Read every workbook in ``folder``, matching columns by the header names in row 1.

    ``record_no`` is the row number minus 1. Unreadable files are rejected without failing the job.
    """
    columns = dict(layout.columns)
    required = layout.required
    text_columns = ["problem", "text", *columns]
    schema = pa.schema(
        [
            ("file", pa.string()),
            ("record_no", pa.int64()),
            *[(name, pa.string()) for name in text_columns],
        ]
    )

    def to_record_batches(file: str, records: Iterable[dict]) -> list[pa.RecordBatch]:
        chunks = itertools.batched(
            ({"file": file, **record} for record in records), RECORDS_PER_BATCH
        )
        return [pa.RecordBatch.from_pylist(list(chunk), schema) for chunk in chunks]

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch["file"].to_pylist(), batch["content"], strict=True
            ):
                # Finish parsing before yielding, so corruption anywhere rejects the whole file.
                try:
                    parsed = to_record_batches(
                        file, _parse_records(content.as_py(), columns, required)
                    )
                except MemoryError:
                    raise
                except Exception as error:
                    parsed = to_record_batches(
                        file, [{"record_no": 0, "problem": f"unreadable: {error!r}"}]
                    )
                yield from parsed

    files_df = spark.read.load(folder, "binaryFile", **FOLDER_OPTIONS)
    file_names_df, file_count = list_input_files(files_df)
    contents_df = files_df.where(original_file_size() > 0).select(
        original_file_name().alias("file"), "content"
    )
    balanced_df = repartition_small_files(
        contents_df, file_count, estimate_size_bytes(files_df)
    )
    return Delivery(
        layout.typed(
            balanced_df.mapInArrow(parse_workbooks, from_arrow_schema(schema))
        ),
        layout,
        file_names_df,
    )


def _parse_records(
    content: bytes, columns: Mapping[str, str], required: Sequence[str]
) -> Iterator[dict]:
    """Yield record 0 with any file-level problem, then the expected columns of each non-blank row as strings."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        epoch, rows = _read_first_sheet(archive)
        row_number, header = next(rows, (1, {}))
        positions = (
            {text: index for index, (text, _) in reversed(header.items())}
            if row_number == 1
            else {}
        )
        missing_columns = [name for name in required if name not in positions]
        yield {
            "record_no": 0,
            "problem": (
                f"header lacks {', '.join(missing_columns)}"
                if missing_columns
                else None
            ),
        }
        column_specs = [
            (name, positions[name], dtype == "date")
            for name, dtype in columns.items()
            if name in positions
        ]
        for row_number, cells in () if missing_columns else rows:
            record = {"record_no": row_number - 1}
            for name, index, is_date in column_specs:
                text, is_number = cells.get(index, (None, False))
                record[name] = (
                    _serial_to_iso_date(text, epoch) if is_date and is_number else text
                )
            yield record


def _read_first_sheet(
    archive: zipfile.ZipFile,
) -> tuple[dt.date, Iterator[tuple[int, dict[int, Cell]]]]:
    """Return the workbook's date epoch and the rows of its first sheet in tab order."""
    workbook_path = next(
        path
        for rel_type, path in _read_relationships(archive, "").values()
        if rel_type == "officeDocument"
    )
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    rels = _read_relationships(archive, workbook_path)
    sheet_rel_id = next(
        value
        for key, value in workbook.find("{*}sheets/{*}sheet").items()
        if key.endswith("}id")
    )
    shared_strings = [
        _parse_rich_text(item)
        for rel_type, path in rels.values()
        if rel_type == "sharedStrings"
        for item in ElementTree.fromstring(archive.read(path)).iterfind("{*}si")
    ]
    is_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook.iterfind("{*}workbookPr")
    )
    return EPOCH_1904 if is_1904 else EPOCH, _rows(
        archive, rels[sheet_rel_id][1], shared_strings
    )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its type and target path."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )

    def resolve_target(rel: ElementTree.Element) -> str:
        return posixpath.normpath(
            posixpath.join("/", folder, rel.get("Target"))
        ).lstrip("/")

    return {
        rel.get("Id"): (posixpath.basename(rel.get("Type")), resolve_target(rel))
        for rel in rels
    }


def _rows(
    archive: zipfile.ZipFile, sheet_path: str, shared_strings: Sequence[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield the row number and cells, keyed by column number, of each non-blank row."""
    row_number = 0
    for _, row in ElementTree.iterparse(archive.open(sheet_path)):
        if row.tag.endswith("}row"):
            row_number = int(row.get("r", row_number + 1))
            column_number = 0
            cells = {}
            namespace = row.tag.removesuffix("row")
            for cell in row:
                column_number = (
                    _parse_column_number(cell.get("r", "")) or column_number + 1
                )
                if parsed_cell := _parse_cell(cell, namespace, shared_strings):
                    cells[column_number] = parsed_cell
            row.clear()
            if cells:
                yield row_number, cells


def _parse_cell(
    cell: ElementTree.Element, namespace: str, shared_strings: Sequence[str]
) -> Cell | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        inline_string = cell.find(f"{namespace}is")
        return (
            None if inline_string is None else (_parse_rich_text(inline_string), False)
        )
    if not value and (value is None or cell_type != "str"):
        return None
    match cell_type:
        case "s":
            return shared_strings[int(value)], False
        case "b":
            return "TRUE" if value == "1" else "FALSE", False
        case "d":
            return value.partition("T")[0], False
        case "e":
            return None, False
    return value, cell_type == "n"


def _parse_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in element.iterfind(path)
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip(string.digits):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _serial_to_iso_date(serial: str, epoch: dt.date) -> str | None:
    try:
        return (epoch + dt.timedelta(days=math.floor(float(serial)))).isoformat()
    except (ValueError, OverflowError):
        return None
