"""Tests for readers and writers, using Python's csv module as a reference and round-trip checks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import math
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from panelsmith.plans import ingestion
from panelsmith.plans.inputs import restore_archive
from panelsmith.plans.series import sorted_panel_export
from panelsmith.plans.streams import stream_csv_deliveries
from panelsmith.presets.columns import FULL_FILE_SCHEMA, INPUT_FILE_SCHEMA
from panelsmith.session import create_small_df
from panelsmith.sources import csv_files
from panelsmith.sources.archive import unpack_files
from panelsmith.sources.tables import TableFolder
from tests import made_up
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    read_csv_parts,
    collect_rows,
    settings,
)


def typed(text, data_type):
    if text in (None, "", "NA", "N/A", "NaN", "null"):
        return None
    try:
        if data_type == "date":
            return (
                dt.date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        if data_type == "double":
            return (
                float(text)
                if re.fullmatch(r"[0-9 .eE+-]+", text) and math.isfinite(float(text))
                else None
            )
    except ValueError:
        return None
    return text


def parse_with_python(data_dir, table="panel_csv_files", schema=INPUT_FILE_SCHEMA):
    """Return typed records by file ID and record number for each valid file. Records with extra fields are None."""

    def parse_record(header, record):
        raw_values = dict(zip(header, record, strict=False))
        values = {
            name: typed(raw_values.get(name), data_type)
            for name, data_type in schema.columns.items()
        }
        return values if len(record) <= len(header) else None

    files = {}
    for file in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        records = filter(
            None,
            csv.reader(io.StringIO(file["content"].removeprefix("\ufeff"), newline="")),
        )
        header = next(records, [])
        if {"iso_code", "date"} <= set(header):
            files[file["file_id"]] = {
                number: parse_record(header, record)
                for number, record in enumerate(records, 1)
            }
    return files


@pytest.mark.parametrize(
    ("tables", "values"),
    [
        ("sample_tables", {}),
        ("odd_tables", {}),
        (
            "odd_tables",
            {**LARGE_DATA_CONF, "spark.sql.files.maxPartitionBytes": "4000"},
        ),
    ],
    ids=["sample", "whole files", "split files"],
)
def test_csv_ingestion_matches_python_csv_reader(
    spark, request, tmp_path, tables, values
):
    data_dir = request.getfixturevalue(tables)
    records = [
        (file_id, number, record)
        for file_id, file_records in parse_with_python(data_dir).items()
        for number, record in file_records.items()
    ]
    with settings(spark, values):
        ingested = ingestion.ingest_csv_files(spark, data_dir, tmp_path)
    assert_same_rows(
        ingested,
        [
            (file_id, number, *record.values())
            for file_id, number, record in records
            if record
        ],
    )
    quarantined = pq.read_table(
        tmp_path / "csv_quarantine.parquet", columns=["file", "record_no"]
    )
    assert_same_rows(
        quarantined,
        [
            (f"{file_id}.csv", number)
            for file_id, number, record in records
            if not record
        ],
    )
    if tables == "odd_tables":
        reasons = [
            ("4.csv", "header lacks date"),
            ("6.csv", "no header"),
            ("7.csv", "empty file"),
        ]
        assert_same_rows(
            pq.read_table(tmp_path / "csv_rejected_files.parquet"), reasons
        )


def read_whole_and_split(spark, input_dir):
    """Yield the result of reading each file whole, then of reading each file line by line across input splits."""
    for limit, conf in (
        (2**30, {}),
        (1, {**LARGE_DATA_CONF, "spark.sql.files.maxPartitionBytes": "1m"}),
    ):
        with settings(spark, {**conf, csv_files.WHOLE_FILE_SETTING: str(limit)}):
            result = csv_files.read_csv_folder(
                spark, str(input_dir), INPUT_FILE_SCHEMA
            ).materialized()
        yield result


def test_record_boundaries_depend_on_syntax_not_size(spark, tmp_path):
    # Synthetic files; all but the first are deliberately malformed.
    long_text = ("x" * 997 + '"\n') * 17_100
    header = "iso_code,date,location\n"
    (tmp_path / "long.csv").write_text(
        header + 'LNG,,"' + long_text.replace('"', '""') + '"\nEND,,\n'
    )
    (tmp_path / "stray+quote 100%.csv").write_text(
        header + 'AAA,,5" wide\nBBB,,"6" wide\nCCC,,\n'
    )
    (tmp_path / "unclosed.csv").write_text(header + 'DDD,,\nEEE,,"open\r\n\r\nFFF,,\n')
    (tmp_path / "header.csv").write_text('iso_code,date,"location\nGGG,,\n')
    valid = [
        ("LNG", long_text),
        ("END", None),
        ("AAA", '5" wide'),
        ("BBB", "6 wide"),
        ("CCC", None),
        ("DDD", None),
    ]
    for result in read_whole_and_split(spark, tmp_path):
        assert_same_rows(result.records().select("iso_code", "location"), valid)
        malformed = [
            ("unclosed.csv", 2, "unclosed quote", text)
            for text in ('EEE,,"open', "FFF,,")
        ]
        assert_same_rows(result.quarantined(), malformed)
        assert_same_rows(result.rejected(), [("header.csv", "unclosed quote")])
        assert_same_rows(result.files, [(path.name,) for path in tmp_path.iterdir()])


def test_whole_file_and_split_reads_match_on_fuzzed_input(spark, tmp_path):
    # Synthetic files built from random tokens.
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", " "]
    for file_id in range(150):
        body = "".join(rng.choices(tokens, k=rng.randint(0, 60) if file_id else 5000))
        (tmp_path / f"{file_id}.csv").write_bytes(
            f"iso_code,location,continent,date\n{body}".encode()
        )
    whole_result, split_result = read_whole_and_split(spark, tmp_path)
    assert_same_rows(split_result.rows, collect_rows(whole_result.rows))
    assert whole_result.records().count() > 500


def test_export_ingestion_returns_all_known_columns(spark, sample_tables):
    files = parse_with_python(
        sample_tables, ingestion.CSV_EXPORTS_ARCHIVE, FULL_FILE_SCHEMA
    )
    records = [
        (key, number, *record.values())
        for key in files
        for number, record in files[key].items()
        if record
    ]
    with settings(
        spark,
        {
            csv_files.WHOLE_FILE_SETTING: "200000",
            "spark.sql.files.maxPartitionBytes": "100k",
        },
    ):
        assert_same_rows(ingestion.ingest_csv_exports(spark, sample_tables), records)


def test_row_numbers_follow_numeric_file_name_order(spark, tmp_path):
    for pattern in ("{}.csv", "week-{}-final.csv"):
        (input_dir := tmp_path / pattern.format("all")).mkdir()
        for number in range(1, 14):
            (input_dir / pattern.format(number)).write_text(
                f"iso_code,date,new_cases\nAAA,2021-01-01,{number}\n"
            )
        panel = ingestion.import_deliveries(
            {"csv": str(input_dir)}, TableFolder(spark, str(tmp_path))
        )
        assert_same_rows(
            panel.select("row_no", "new_cases"),
            [(number, float(number)) for number in range(1, 14)],
        )


def test_ingestion_log_matches_python_counts_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    expected = [(4, "rejected", 0, 0, None, None), (6, "rejected", 0, 0, None, None)]
    for file_id, rows in parse_with_python(odd_tables).items():
        dates = [
            row["date"]
            for row in rows.values()
            if row and row["iso_code"] and row["date"]
        ]
        expected.append(
            (
                file_id,
                "loaded",
                len(dates),
                len(rows) - len(dates),
                min(dates, default=None),
                max(dates, default=None),
            )
        )
    for _ in range(2):
        assert_same_rows(stream_csv_deliveries(spark, odd_tables, tmp_path), expected)
    assert len(list((tmp_path / "raw").iterdir())) > 1
    assert pq.read_table(tmp_path / "raw").num_rows == sum(
        entry[2] for entry in expected
    )
    assert pq.read_table(tmp_path / "quarantine")["text"].drop_null().length() == sum(
        entry[3] for entry in expected
    )


def test_schema_check_validates_headers_without_loading(spark, odd_tables):
    results = {
        row.file_id: row
        for row in ingestion.delivery_schema_check(spark, odd_tables).collect()
    }
    statuses = [results[file_id].status for file_id in range(1, 8)]
    assert statuses == [
        "complete",
        "complete",
        "partial",
        "rejected",
        "partial",
        "empty",
        "empty",
    ]
    assert results[2].extra_columns in ("extra,with,comma", "with,comma,extra")
    assert (results[3].present_columns, results[4].extra_columns) == (
        "iso_code,location,date,new_cases",
        "Date",
    )
    assert results[7][2:] == ("", ",".join(INPUT_FILE_SCHEMA.columns), "")


def test_workbook_ingestion_reads_first_sheet_and_lists_rejected_files(
    spark, odd_tables, tmp_path
):
    sheet_rows = [
        (1, "AAA", " Alpha ", dt.date(2021, 1, 1), 12.0, None),
        (2, None, None, dt.date(2021, 1, 2), 100.0, None),
        (5, "BBB", None, None, None, None),
        (6, None, "a <b> & c", dt.date(2021, 3, 4), None, None),
        (8, None, None, None, None, None),
    ]
    ingested = ingestion.ingest_workbooks(spark, odd_tables, tmp_path)
    assert_same_rows(
        ingested.select(
            "file_id",
            "record_no",
            "iso_code",
            "location",
            "date",
            "new_cases",
            "population",
        ),
        [(file_id, *row) for file_id in (1, 2) for row in sheet_rows],
    )
    reasons = {
        file: reason.split(":")[0]
        for file, reason in collect_rows(
            pq.read_table(tmp_path / "xlsx_rejected_files.parquet")
        )
    }
    assert reasons == {
        "3.xlsx": "header lacks date",
        "4.xlsx": "unreadable",
        "5.xlsx": "empty file",
    }


def test_all_input_files_are_combined_into_raw_panel(spark, odd_tables, tmp_path):
    records = [
        record
        for file in parse_with_python(odd_tables).values()
        for record in file.values()
        if record
    ]
    ingestion.assemble_raw_panel(spark, odd_tables, tmp_path)
    panel = pq.read_table(tmp_path / "daily_panel.parquet").sort_by("row_no")
    assert set(panel.column_names) == set(
        pq.read_schema(f"{odd_tables}/daily_panel.parquet").names
    )
    assert panel["row_no"].to_pylist() == list(range(1, len(records) + 11))
    assert (
        panel.select(list(INPUT_FILE_SCHEMA.columns)).to_pylist()[:100] == records[:100]
    )


def test_restore_archive_supports_hadoop_only_file_system(spark, odd_tables, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.made-up.link./shared", tmp_path.as_uri()
    )
    for extension, read in ingestion.READERS.items():
        local_dir, _ = restore_archive(spark, odd_tables, extension)
        for _ in range(2):
            remote_dir, count = restore_archive(
                spark, odd_tables, extension, f"viewfs://made-up/shared/{extension}"
            )
        expected = read(spark, local_dir, INPUT_FILE_SCHEMA)
        actual = read(spark, remote_dir, INPUT_FILE_SCHEMA)
        assert (
            sorted(collect_rows(actual.files)) == sorted(collect_rows(expected.files))
            and count == actual.files.count()
        )
        assert_same_rows(actual.records(), collect_rows(expected.records()))
        assert_same_rows(actual.rejected(), collect_rows(expected.rejected()))


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not the name of a visible file"):
        unpack_files(spark.range(1), lit("../escaped"), lit("x"), str(tmp_path))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product('",\\\r\n \t#\0a\ufeff😀', repeat=length)
    ]
    rows = [
        (text, 0.1 * index, text) for index, text in enumerate([*texts, *made_up.NAMES])
    ]
    df = create_small_df(spark, rows, "first string, figure double, last string")
    assert (
        collect_rows(TableFolder(spark, str(tmp_path), "csv").store("table", df))
        == rows
    )


def test_large_single_partition_csv_is_read_back_in_multiple_partitions(
    spark, tmp_path
):
    row_count = 600_000
    df = spark.range(row_count, numPartitions=1).withColumn("remark", lit("two\nlines"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        stored = TableFolder(spark, str(tmp_path), "csv").store("table", df)
        partition_counts = (
            stored.groupBy(spark_partition_id(), "remark").count().collect()
        )
    assert max(row["count"] for row in partition_counts) < row_count / 2
    assert (
        sum(row["count"] for row in partition_counts if row.remark == "two\nlines")
        == row_count
    )
    assert [int(row["id"]) for row in read_csv_parts(tmp_path / "table.csv")] == list(
        range(row_count)
    )


def test_csv_writer_respects_session_max_records_per_file(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        TableFolder(spark, str(tmp_path), "csv").write(
            "table", spark.range(5, numPartitions=1)
        )
    assert len(list(tmp_path.glob("table.csv/part-*"))) == 3


def test_export_skips_unknown_tables_and_returns_row_count(spark, tmp_path):
    tables = {"a": spark.range(3), "b": spark.range(4), "unwanted": spark.range(5)}
    assert (
        TableFolder(spark, str(tmp_path), "csv").export(tables, ["a", "absent", "b"])
        == 7
    )
    assert {path.name for path in tmp_path.iterdir()} == {"a.csv", "b.csv"}


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_table_is_backed_up_and_replaced_only_after_successful_write(
    spark, tmp_path, file_format
):
    folder = TableFolder(spark, str(tmp_path / "with space"), file_format)
    original = folder.store("table", spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        folder.write(
            "table",
            spark.range(1).selectExpr("bigint(raise_error('stopped midway')) AS id"),
        )
    assert [path.name for path in tmp_path.glob("*/*")] == [f"table.{file_format}"]
    assert_same_rows(
        folder.store("table", original.selectExpr("id + 10 AS id")), [(10,), (11,)]
    )
    (backup_dir,) = tmp_path.glob("*/_replaced/*")
    assert_same_rows(
        TableFolder(spark, str(backup_dir), file_format).read("table", original.schema),
        [(0,), (1,)],
    )


def test_existing_file_at_table_path_is_backed_up(spark, tmp_path):
    (tmp_path / "table.csv").write_text("id\n7\n")
    assert_same_rows(
        TableFolder(spark, str(tmp_path), "csv").store("table", spark.range(1)), [(0,)]
    )
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/table.csv")] == [
        "id\n7\n"
    ]


def test_sorted_export_preserves_order_across_part_files(
    spark, odd_tables, tmp_path, as_if_huge
):
    count = sorted_panel_export(spark, odd_tables, tmp_path).count()
    assert len(list(tmp_path.glob("sorted_panel.csv/part-*"))) > 1
    assert [
        int(row["position"]) for row in read_csv_parts(tmp_path / "sorted_panel.csv")
    ] == list(range(1, count + 1))
