"""Read CSV deliveries whose headers differ from file to file.

Spark's CSV reader applies one header to all files, cannot number records, and cannot split a file
that may contain quoted newlines. Files are therefore read as text and parsed with built-in functions:
small files whole, large ones line by line across many tasks. Both paths use the same grammar and produce
the same rows: a quote opens a quoted value only at the start of a field and is otherwise a literal character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.joins import lookup_join
from panelsmith.operators.relational import union_all
from panelsmith.operators.series import SeriesScanPlan, largest, last_non_null, total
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
from panelsmith.storage import materialize

WHOLE_FILE_SETTING = "spark.panelsmith.maxWholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 * 2**20

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long input.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+'
_FILE_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n|\z))*+"
_LINE_END_PATTERN = r"\r?+(?:\n|\z)"
_RECORD_PATTERN = rf'(?!{_LINE_END_PATTERN})(?:[^"\r\n]++(?={_LINE_END_PATTERN})|{_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+)'
_FIELD_PATTERN = rf",({_QUOTED_PATTERN}[^,]*+)"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{_QUOTED_PATTERN}[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_BYTE_ORDER_MARK = "\ufeff"


def read_csv_folder(
    spark: SparkSession, folder: str | Sequence[str], layout: FileSchema
) -> Delivery:
    """Read the files in ``folder``, or a list of files, matching columns by header name.

    Empty lines and a leading byte-order mark are ignored, short records are padded with nulls, and
    records with too many fields are flagged in ``problem``. There is no limit on record length. A record with
    an unclosed quote at the end of its file is also flagged, and is returned as one row per line.
    """
    max_bytes = int(spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))
    whole_files_df = spark.read.options(**FOLDER_OPTIONS).text(folder, wholetext=True)
    files, file_count = list_input_files(whole_files_df)
    total_bytes = estimate_size_bytes(whole_files_df)

    small_files_df = whole_files_df.filter(original_file_size().between(1, max_bytes))
    records_df = repartition_small_files(
        _parse_records_from_files(small_files_df, layout), file_count, total_bytes
    )
    if total_bytes > max_bytes:
        lines_df = (
            spark.read.options(**FOLDER_OPTIONS)
            .text(folder, lineSep="\n")
            .filter(original_file_size() > max_bytes)
        )
        if not lines_df.isEmpty():
            records_df = records_df.unionByName(
                _parse_records_from_lines(_assign_record_numbers(lines_df), layout)
            )
    return Delivery(
        layout.typed(_extract_schema_fields(records_df, layout)), layout, files
    )


def check_headers(
    files_df: DataFrame, content_column: str, layout: FileSchema
) -> DataFrame:
    """Validate each file's header, replacing ``content_column`` with a ``status`` and present, missing and extra columns."""
    expected = lit(list(layout.columns))
    header = col("_header")
    actual = coalesce(header, array().cast("array<string>"))
    missing = array_except(expected, actual)
    status = (
        when(header.isNull(), "empty")
        .when(layout.rejection(header).isNotNull(), "rejected")
        .when(size(missing) > 0, "partial")
        .otherwise("complete")
    )
    result_columns = {
        "status": status,
        "present_columns": array_join(array_intersect(expected, actual), ","),
        "missing_columns": array_join(missing, ","),
        "extra_columns": array_join(
            F.filter(actual, lambda name: ~array_contains(expected, name)), ","
        ),
    }
    headers_df = files_df.withColumn(
        "_first", _extract_first_record(content_column)
    ).withColumn("_header", split_fields(col("_first")))
    return headers_df.withColumns(result_columns).drop(
        content_column, "_first", "_header"
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1),
            lit('""'),
            lit('"'),
        )
        suffix = regexp_extract(field, rf"(?s)\A{_QUOTED_PATTERN}(.*+)", 1)
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN)), unquote
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def _extract_first_record(content_column: str) -> Column:
    return nullif(
        regexp_extract(
            content_column, rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+({_RECORD_PATTERN})", 1
        ),
        lit(""),
    )


def _with_header(
    files_df: DataFrame, first_record: Column, layout: FileSchema
) -> DataFrame:
    """Add a ``header`` struct: rejection reason (``problem``), field count (``width``) and schema column ``positions``."""
    positions = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in layout.columns
    )
    header = struct(
        layout.rejection(col("names")).alias("problem"),
        expr("size(names) AS width"),
        expr(f"array({positions}) AS positions"),
    )
    parsed_df = files_df.withColumn("first", first_record).withColumn(
        "names", split_fields(col("first"))
    )
    return parsed_df.withColumn("header", header)


def _extract_schema_fields(records_df: DataFrame, layout: FileSchema) -> DataFrame:
    """Return each record's ``problem`` and schema fields as strings. Keep only record 0 of a rejected file."""
    problem_expr = """
        CASE WHEN unclosed THEN 'unclosed quote' WHEN size(fields) > header.width THEN 'too many fields'
             ELSE header.problem END AS problem"""
    field_exprs = [
        f"get(fields, header.positions[{i}]) AS {identifier(name)}"
        for i, name in enumerate(layout.columns)
    ]
    return (
        records_df.filter(
            "record_no = 0 OR (header IS NOT NULL AND header.problem IS NULL)"
        )
        .withColumn("fields", split_fields(col("text")))
        .selectExpr("file", "record_no", problem_expr, "text", *field_exprs)
    )


def _parse_records_from_files(files_df: DataFrame, layout: FileSchema) -> DataFrame:
    """Parse whole-file rows into records with ``file``, ``record_no``, ``text``, ``unclosed`` and ``header``."""
    content, record = col("value"), col("col")
    without_bom = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    texts = when(
        col("unclosed"), array_remove(split(record, _LINE_END_PATTERN), "")
    ).otherwise(array(record))
    return (
        _with_header(
            files_df.select(original_file_name().alias("file"), "value"),
            _extract_first_record("value"),
            layout,
        )
        .select(
            "file",
            "header",
            posexplode_outer(regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 0)),
        )
        .withColumns(
            {
                "record_no": expr("bigint(coalesce(pos, 0))"),
                "unclosed": _has_unclosed_quote(record),
            }
        )
        .select("file", "record_no", explode(texts).alias("text"), "unclosed", "header")
    )


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign each line a ``record_no``, flagging records that are multiline (``fragment``) or ``unclosed``.

    A line starts either outside or inside quotes. It preserves that state, toggles it, or resets it to a value
    that does not depend on the starting state. The quote state before a line can therefore be derived
    from the last reset and the number of toggles since.
    """
    value = col("value")
    indexed_df = materialize(
        lines_df.select(
            original_file_name().alias("file"),
            expr("_metadata.file_block_start AS split"),
            monotonically_increasing_id().alias("line"),
            _has_unclosed_quote(value).alias("opens"),
            _has_unclosed_quote(concat(lit('"'), value)).alias("stays_open"),
            value.isin("", "\r").alias("blank"),
            value,
        )
    )
    scan_plan = SeriesScanPlan.plan(indexed_df, ["file"], ["split", "line"])
    toggle_counts_df = scan_plan.scan(
        scan_plan.with_blocks(indexed_df),
        earlier={"flips": total(expr("int(opens AND NOT stays_open)"))},
        overall={"has_records": largest(~col("blank"))},
    )
    base_state_df = scan_plan.scan(
        toggle_counts_df,
        {
            "base": last_non_null(
                expr("IF(opens = stays_open, int(opens) + nvl(flips, 0), NULL)")
            )
        },
    )
    quote_state_df = base_state_df.selectExpr(
        "*", "(nvl(base, 0) + nvl(flips, 0)) % 2 = 1 AS continues"
    )
    record_count = total(expr("int(NOT continues AND NOT blank)"))
    ends_in_quotes = last_non_null(expr("IF(continues, stays_open, opens)"))
    # Keep the first line of an all-blank file so that the file can be reported as rejected.
    return materialize(
        scan_plan.scan(
            quote_state_df,
            earlier={"begun": record_count},
            overall={"records": record_count, "ends_open": ends_in_quotes},
        )
        .filter("continues OR NOT blank OR (NOT has_records AND flips IS NULL)")
        .selectExpr("*", "nvl(begun, 0) - int(continues) AS record_no")
        .selectExpr(
            "file",
            "record_no",
            "continues OR opens AS fragment",
            "ends_open AND record_no = records - 1 AS unclosed",
            "split",
            "line",
            "value",
        )
    )


def _parse_records_from_lines(lines_df: DataFrame, layout: FileSchema) -> DataFrame:
    """Parse numbered lines into the same output as :func:`_parse_records_from_files`, grouping only multiline records."""
    record_keys = ["file", "record_no", "unclosed"]
    is_multiline = expr("fragment AND NOT unclosed")
    concatenated_lines = expr(
        r"array_join(sort_array(collect_list(struct(split, line, value))).value, '\n') AS value"
    )
    multiline_df = (
        lines_df.filter(is_multiline).groupBy(*record_keys).agg(concatenated_lines)
    )
    text = nullif(regexp_replace("value", r"\r\z", ""), lit(""))
    records_df = union_all([lines_df.filter(~is_multiline), multiline_df]).select(
        *record_keys, text.alias("text")
    )
    headers_df = _with_header(
        records_df.filter("record_no = 0 AND NOT unclosed"), col("text"), layout
    )
    filtered_df = records_df.filter("text IS NOT NULL OR NOT unclosed")
    return lookup_join(
        filtered_df,
        materialize(headers_df.select("file", "header")),
        ["file"],
        keys_like=lines_df,
    )
