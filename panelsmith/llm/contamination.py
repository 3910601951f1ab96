"""Detect benchmark contamination by running Wu-Manber search over the full text of each document.

The benchmark is broadcast in size-bounded partitions, each requiring one scan of the documents.
In the usual case of a single partition, no shuffle is needed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    expr,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from panelsmith.llm.batches import (
    to_list_array,
    counts_to_offsets,
    counts_to_group_indices,
    concat_ranges,
    find_run_starts,
    split_words,
    slice_texts,
)
from panelsmith.llm.tables import checkpoint_table, with_exclusive_prefix_sum
from panelsmith.llm.wu_manber import PatternSet

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
CONTAMINATION_SCHEMA = (
    "struct<n_words: long, hit_words: array<long>, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids``, describing how each row's ``text`` overlaps the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Each item in
    ``benchmark`` (``item_id``, ``text``) is split into n-grams of ``window`` words; a shorter item is a single n-gram.
    ``hit_words`` holds the zero-based positions of the words covered by any matching n-gram, and ``item_ids``
    holds the distinct IDs of the matched items as sorted strings. Each broadcast covers at most ``part_bytes``
    of items plus one additional item.

    Each row is searched independently and in full, regardless of its ID. A null text has no words. Items without
    words never match; items with a null ID can match but are omitted from ``item_ids``. Existing columns with the
    output names are replaced, and either table may be empty.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    first_part, *remaining_parts = _partition_benchmark(benchmark, part_bytes)
    packed_df = docs.drop("n_words", "hit_words", "item_ids").select(
        struct("*").alias("row")
    )
    text = col("row.text").cast("string")
    matches_df = packed_df.withColumn(
        "found", _find_benchmark_matches(first_part, window, text)
    )
    if not remaining_parts:
        return matches_df.select("row.*", "found.*")

    digest = sha2(text, 256).alias("digest")
    scans = (
        packed_df.select(
            digest, _find_benchmark_matches(part, window, text).alias("more")
        )
        for part in remaining_parts
    )
    hits_df = reduce(
        DataFrame.union,
        (
            checkpoint_table(df.filter("size(more.hit_words) > 0").distinct())
            for df in scans
        ),
    )
    hits_by_digest = checkpoint_table(
        hits_df.groupBy("digest").agg(collect_list("more").alias("more"))
    )
    merge_exprs = [
        f"array_sort(array_union(found.{name}, coalesce(flatten(more.{name}), array()))) AS {name}"
        for name in ("hit_words", "item_ids")
    ]
    return (
        matches_df.select("*", digest)
        .join(hits_by_digest, "digest", "left")
        .selectExpr("row.*", "found.n_words", *merge_exprs)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the other rows unchanged."""
    matches_df = find_contamination(
        docs.select("text", struct("*").alias("original")), benchmark, window
    )
    return matches_df.filter("size(hit_words) = 0").select("original.*")


@dataclass(frozen=True)
class BenchmarkIndex:
    """An inverted index of benchmark n-grams. Each pattern set has posting lists that map its patterns to items."""

    item_ids: pa.Array
    vocabulary: dict[bytes, int]
    windows: list[tuple[PatternSet, pa.ListArray]]

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> BenchmarkIndex:
        """Build the index, with separate tables per n-gram length so short items don't reduce every shift distance."""
        words = split_words(texts, SEPARATORS)
        encoded = words.values.dictionary_encode()
        token_ids = encoded.indices.to_numpy() + 1
        item_offsets = counts_to_offsets(words.counts)[:-1]
        lengths = np.minimum(words.counts, window)
        windows = []
        for length in np.unique(lengths[lengths > 0]):
            ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
            ngrams = token_ids[
                concat_ranges(item_offsets, ngram_counts)[:, None] + np.arange(length)
            ]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            order = np.argsort(pattern_ids, kind="stable")
            pattern_ids = pattern_ids[order]
            item_indices = counts_to_group_indices(ngram_counts)[order]
            run_starts = find_run_starts(pattern_ids, item_indices)
            windows.append(
                (
                    PatternSet.of(patterns),
                    to_list_array(
                        item_indices[run_starts], pattern_ids[run_starts], len(patterns)
                    ),
                )
            )
        return cls(
            item_ids,
            {
                word: token_id
                for token_id, word in enumerate(encoded.dictionary.to_pylist(), 1)
            },
            windows,
        )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the benchmark matches for each text as a :data:`CONTAMINATION_SCHEMA` struct."""
        words = split_words(texts, SEPARATORS)
        encoded = words.values.dictionary_encode()
        vocab_ids = [
            self.vocabulary.get(word, 0)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        token_ids = np.array(vocab_ids, np.int32)[encoded.indices.to_numpy()]
        token_rows = counts_to_group_indices(words.counts)
        hit_mask = np.zeros(len(token_ids), bool)
        row_item_pairs = [np.empty((0, 2), np.int64)]
        for patterns, postings in self.windows:
            starts, match_ids = patterns.search(token_ids)
            same_row = token_rows[starts] == token_rows[starts + patterns.length - 1]
            hit_mask[starts[same_row, None] + np.arange(patterns.length)] = True
            rows, pattern_ids = np.unique(
                np.column_stack([token_rows[starts[same_row]], match_ids[same_row]]),
                axis=0,
            ).T
            item_indices = postings.take(pattern_ids)
            row_item_pairs.append(
                np.column_stack(
                    [
                        np.repeat(rows, item_indices.value_lengths()),
                        item_indices.flatten(),
                    ]
                )
            )
        rows, item_indices = np.unique(np.concatenate(row_item_pairs), axis=0).T
        positions = np.flatnonzero(hit_mask)
        hit_words = to_list_array(
            positions - counts_to_offsets(words.counts)[token_rows[positions]],
            token_rows[positions],
            len(texts),
        )
        columns = [
            words.counts,
            hit_words,
            to_list_array(self.item_ids.take(item_indices), rows, len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).filter("text IS NOT NULL")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    sized_df = items_df.withColumns(
        {"size": item_bytes, "key": xxhash64("item_id", "text")}
    )
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items_df]
    partitioned_df = checkpoint_table(
        with_exclusive_prefix_sum(sized_df, "size", ["key"]).withColumn(
            "part", expr(f"before div {part_bytes}")
        )
    )
    return [
        partitioned_df.filter(col("part") == part)
        for part in range((total_bytes - 1) // part_bytes + 1)
    ]


def _find_benchmark_matches(
    benchmark_part: DataFrame, window: int, text: Column
) -> Column:
    items = benchmark_part.select("item_id", "text").toArrow()
    index = BenchmarkIndex.of(
        items["item_id"].combine_chunks(), items["text"].combine_chunks(), window
    )
    # Unlike default broadcast pickling, cloudpickle includes the class definitions for executors without the package.
    broadcast_index = benchmark_part.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(index)
    )

    @arrow_udf(CONTAMINATION_SCHEMA)
    def search_benchmark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_index = pickle.loads(broadcast_index.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    local_index.search(texts[row_slice])
                    for row_slice in slice_texts(texts)
                ]
            )

    matches = search_benchmark(text)
    return matches.withField(
        "item_ids", array_sort(array_distinct(array_compact(matches["item_ids"])))
    )
