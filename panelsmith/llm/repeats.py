"""Deduplicate long substrings across a corpus by suffix sorting over a prefix-free parse.

1. Parse the texts into phrases (see :mod:`panelsmith.llm.phrases`). Keep only the first occurrence of each
   phrase with the same following context, so a more repetitive corpus leaves less data to sort.
2. Bucket the remaining phrases by the first bytes of the parse suffix that follows them, so identical
   windows share a bucket. A phrase in a singleton bucket contains only first-seen windows.
3. In the other buckets, combine the suffix orders of the dictionary and the parse to sort all windows,
   with identical windows adjacent and the earliest first. Buckets too large for one task are first
   split on progressively longer substrings around the trigger, up to the full window.
4. Remove every window that is not a first occurrence from its text.

Suffixes are compared only up to the minimum repeat length, since sorting deeper would not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
    when,
)

from panelsmith.llm.batches import find_run_starts, slice_by_weight, slice_texts
from panelsmith.llm.phrases import PhraseParser
from panelsmith.llm.tables import (
    select_document_texts,
    deduplicate_by_doc_id,
    checkpoint_table,
    checkpoint_result,
    summary,
)
from panelsmith.operators.relational import union_all

# Size of each sort batch within a task, measured as phrase count times window length.
SORT_BYTES = 1 << 18
SPLIT_FACTOR = 8
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(
    docs: DataFrame, length: int = 100, modulus: int = 64, bucket_size: int = 1000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings never cross documents, may overlap, and are
    matched against the original input. Returns one row per document with ``doc_id``, ``n_bytes``, ``removed`` (the
    maximal spans of removed UTF-8 bytes, end-exclusive) and ``kept`` (the remaining bytes). ``kept`` is binary
    because a span may end mid-character. Phrases are treated as equal when both of their 64-bit fingerprints match.
    ``modulus`` (typical phrase length) and ``bucket_size`` (phrases sorted together) only affect how work is split.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are not truncated.
    Rows with a null ID are dropped, and duplicate IDs are resolved by keeping the greatest text. Other
    columns are ignored. Empty input produces an empty result.
    """
    texts = select_document_texts(docs).select("doc_id", col("text").cast("binary"))
    first_seen_windows = checkpoint_result(
        docs.sparkSession,
        partial(
            _find_first_seen_windows, texts, PhraseParser(length, modulus), bucket_size
        ),
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.join(first_seen_windows, "doc_id", "left").mapInArrow(
        partial(_remove_repeated_spans, length), schema
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = 100, modulus: int = 64, bucket_size: int = 1000
) -> DataFrame:
    """Replace each document's ``text`` with what :func:`remove_repeats` keeps, preserving all other columns.

    Partially removed characters are dropped so the text stays valid UTF-8. Null text stays null, and fully
    duplicated text becomes empty. IDs and empty input are handled as in :func:`remove_repeats`.
    """

    def deduplicate_text(text: bytes | None, runs: pa.ListScalar) -> str | None:
        if text is None:
            return None
        return "".join(
            segment.decode(errors="ignore")
            for segment in _bytes_outside_spans(
                _find_repeated_spans(runs, text, length), text
            )
        )

    @arrow_udf("string")
    def deduplicate_text_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(map(deduplicate_text, texts.to_pylist(), runs), pa.string())

    unique_docs = deduplicate_by_doc_id(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(text) AS text", "struct(*) AS row"
    )
    texts = unique_docs.filter("text IS NOT NULL").drop("row")
    first_seen_windows = checkpoint_result(
        docs.sparkSession,
        partial(
            _find_first_seen_windows, texts, PhraseParser(length, modulus), bucket_size
        ),
    )
    updated_row = col("row").withField("text", deduplicate_text_udf("text", "runs"))
    return (
        unique_docs.join(first_seen_windows, "doc_id", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _find_first_seen_windows(
    texts: DataFrame, parser: PhraseParser, bucket_size: int
) -> DataFrame:
    """Return each document's ``runs`` of first-seen windows, with start and count packed into one long."""
    schema = "doc_id long, start int, windows int, head int, lead long, context long"
    parsed_df = texts.mapInArrow(partial(_parse_phrases, parser), schema)
    phrases = checkpoint_table(_first_occurrences(parsed_df).drop("context"))
    shared_buckets = checkpoint_table(
        phrases.groupBy("lead").agg(count("*").alias("rivals")).filter("rivals > 1")
    )
    bucket_key = when(col("rivals").isNotNull(), col("lead"))
    phrases = checkpoint_table(
        phrases.join(shared_buckets, "lead", "left").withColumn("lead", bucket_key)
    )

    candidates = _split_oversized_buckets(
        checkpoint_table(
            _with_context_bytes(phrases.filter("rivals > 1"), texts, parser)
        ),
        parser,
        bucket_size,
    )
    singletons = phrases.filter("rivals IS NULL").select("doc_id", "start", "windows")
    runs = singletons.union(_first_by_suffix_order(candidates, parser))
    packed_runs = runs.selectExpr(
        "doc_id", "shiftleft(bigint(start), 32) + windows AS run"
    ).repartition("doc_id")
    return packed_runs.groupBy("doc_id").agg(collect_list("run").alias("runs"))


def _parse_phrases(
    parser: PhraseParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    ):
        doc_ids = chunk["doc_id"].to_numpy()
        phrase_batches = [
            pa.record_batch({"doc_id": doc_ids[columns.pop("row")], **columns})
            for columns in parser.parse(chunk["text"])
        ]
        if phrase_batches:
            yield pa.concat_batches(phrase_batches)


def _with_context_bytes(
    phrases: DataFrame, texts: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Add a ``context`` column with the bytes covered by each phrase's windows."""
    phrases_by_doc = phrases.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("phrases")
    )
    schema = phrases.withColumn("context", lit(None).cast("binary")).schema

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        ):
            phrase_batch, doc_texts = (
                pa.RecordBatch.from_struct_array(chunk["phrases"].flatten()),
                chunk["text"].to_pylist(),
            )
            location_columns = [
                pc.list_parent_indices(chunk["phrases"]),
                phrase_batch["start"],
                phrase_batch["windows"],
            ]
            locations = zip(
                *[column.to_pylist() for column in location_columns], strict=True
            )
            contexts = [
                doc_texts[row][start : start + window_count + parser.length - 1]
                for row, start, window_count in locations
            ]
            yield phrase_batch.append_column("context", pa.array(contexts, pa.binary()))

    return texts.join(phrases_by_doc, "doc_id").mapInArrow(extract_contexts, schema)


def _split_oversized_buckets(
    phrases: DataFrame, parser: PhraseParser, bucket_size: int
) -> DataFrame:
    """Repeatedly split buckets with more than ``bucket_size`` phrases, keeping identical windows together."""
    within_limit = col("rivals") <= bucket_size
    span = parser.length - parser.lead + 1
    completed_dfs = []
    while span > 1 and not phrases.filter(~within_limit).isEmpty():
        span = max(span // SPLIT_FACTOR, 1)
        completed_dfs.append(phrases.filter(within_limit))
        phrases = _split_phrases(phrases.filter(~within_limit), parser.length, span)
    return union_all([*completed_dfs, phrases])


def _split_phrases(phrases: DataFrame, length: int, span: int) -> DataFrame:
    """Split phrases wherever the distance to the trigger crosses a multiple of ``span``.

    All possible windows of a segment share ``length - span + 1`` bytes, which determine its bucket key, ``lead``.
    """
    exploded_df = phrases.selectExpr(
        "*",
        f"explode(sequence((head - windows + 1) div {span}, head div {span})) AS piece",
    )
    with_offsets = exploded_df.selectExpr(
        "*",
        f"int(head - piece * {span}) AS last",
        f"greatest(last - {span} + 1, 0) AS shift",
    )
    segments = with_offsets.withColumn(
        "windows", expr("least(last + 1, windows) - shift")
    ).selectExpr(
        f"xxhash64(piece, substring(context, last + 1, {length - span + 1})) AS lead",
        f"substring(context, shift + 1, windows + {length - 1}) AS context",
        "doc_id",
        "start + shift AS start",
        "windows",
        "head - shift AS head",
    )
    unique_segments = checkpoint_table(_first_occurrences(segments))
    return checkpoint_table(
        unique_segments.join(
            summary(unique_segments, ["lead"], rivals=count("*")), "lead"
        )
    )


def _first_occurrences(phrases: DataFrame) -> DataFrame:
    earliest = F.min(struct("doc_id", "start", "windows", "head")).alias("earliest")
    return (
        phrases.groupBy("lead", "context")
        .agg(earliest)
        .select("lead", "context", "earliest.*")
    )


def _first_by_suffix_order(phrases: DataFrame, parser: PhraseParser) -> DataFrame:
    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in (batch["phrases"] for batch in batches):
            for row_slice in slice_by_weight(
                buckets.value_lengths().to_numpy() * parser.length, SORT_BYTES
            ):
                phrase_batch = pa.RecordBatch.from_struct_array(
                    buckets[row_slice].flatten()
                )
                phrase_batch = phrase_batch.sort_by(
                    [("doc_id", "ascending"), ("start", "ascending")]
                )
                phrase_indices, offsets = parser.first_windows(
                    phrase_batch["context"], phrase_batch["head"].to_numpy()
                )
                doc_ids = phrase_batch["doc_id"].to_numpy()[phrase_indices]
                starts = phrase_batch["start"].to_numpy()[phrase_indices] + offsets
                run_starts = find_run_starts(doc_ids, starts - np.arange(len(starts)))
                window_counts = np.diff(run_starts, append=len(starts)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[run_starts],
                        "start": starts[run_starts].astype(np.int32),
                        "windows": window_counts,
                    }
                )

    bucket_phrases = collect_list(struct("doc_id", "start", "head", "context")).alias(
        "phrases"
    )
    return (
        phrases.groupBy("lead")
        .agg(bucket_phrases)
        .mapInArrow(sort_buckets, "doc_id long, start int, windows int")
    )


def _remove_repeated_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    ):
        removed_spans, kept_bytes = [], []
        for text, runs in zip(chunk["text"].to_pylist(), chunk["runs"], strict=True):
            removed_spans.append(_find_repeated_spans(runs, text, length))
            kept_bytes.append(b"".join(_bytes_outside_spans(removed_spans[-1], text)))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "removed": pa.array(removed_spans, SPANS_TYPE),
                "kept": pa.array(kept_bytes, pa.binary()),
            }
        )


def _bytes_outside_spans(spans: list[tuple[int, int]], text: bytes) -> list[bytes]:
    boundaries = [0, *[offset for span in spans for offset in span], len(text)]
    return [
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def _find_repeated_spans(
    first_seen_runs: pa.ListScalar, text: bytes, length: int
) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by the windows outside ``first_seen_runs``."""
    packed_runs = (
        first_seen_runs.values.to_numpy()
        if first_seen_runs.is_valid
        else np.empty(0, np.int64)
    )
    starts, window_counts = np.divmod(np.sort(packed_runs), 1 << 32)
    gap_starts = np.append(0, starts + window_counts)
    gap_ends = np.append(starts, len(text) - length + 1)
    is_nonempty = gap_starts < gap_ends
    spans: list[tuple[int, int]] = []
    for gap_start, gap_end in zip(
        gap_starts[is_nonempty].tolist(), gap_ends[is_nonempty].tolist(), strict=True
    ):
        start = spans.pop()[0] if spans and gap_start <= spans[-1][1] else gap_start
        spans.append((start, gap_end + length - 1))
    return spans
