"""Cluster near-duplicate documents using a Jaccard similarity join on parity sketches, with no false negatives.

1. Each document is converted to a set of word shingles and one parity sketch per size band
   (see :mod:`panelsmith.llm.parity`). Documents with identical sets share one representative.
2. Sketches are joined on equal cells in a single shuffle, with hot cells pre-aggregated to counts. By the
   pigeonhole principle a set needs only its rarest cells, so boilerplate cells generate no candidates.
3. Cells with the same pivot (smallest document id) form one *candidate group*. Within a group, the Hamming
   distance between bit sketches prunes most pairs, and the rest are verified against their shingles.
4. Tasks emit only edges that merge two components, never all pairs. A large candidate group is split into
   blocks; a second pass compares only the documents outside its largest component against all its blocks.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelsmith.llm.batches import counts_to_offsets, iter_text_chunks
from panelsmith.llm.components import connected_components, replace_with_root
from panelsmith.llm.parity import Similarity
from panelsmith.llm.tables import (
    select_document_texts,
    filter_by_doc_ids,
    checkpoint_table,
    checkpoint_result,
    summary,
    exclude_documents,
)

# Approximate maximum number of shingles per block, regardless of document length.
BLOCK_SHINGLES = 1 << 19
PAIRS_PER_BATCH = 10_000
# Cells a task buffers per run to detect duplicate keys, and each sketch's memory overhead measured in cells.
CELLS_PER_RUN = 1 << 21
CELLS_PER_SKETCH = 50
SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "band": pa.int64(),
        "own_band": pa.bool_(),
        "spare": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "repeated_keys": pa.list_(pa.int64()),
    }
)

# Maps a tile's rows and their shingle sets to pairs of integers.
TileFunction = Callable[
    [Sequence[dict], Sequence[np.ndarray]], Iterable[tuple[int, int]]
]


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_size: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest id).

    Text is ASCII-lowercased and tokenised on ASCII whitespace. Each document is represented by its distinct
    shingles of ``words`` words, identified by 64-bit hashes; a shorter text forms a single shingle. Two
    documents are linked if the Jaccard similarity of their sets is at least ``threshold``. ``block_size`` is
    the number of documents per block and affects performance only.

    ``count_links`` adds ``n_links``, the number of documents linked to each one. Tasks still do not emit all
    pairs, but every link must be verified, which is quadratic in the number of distinct texts per group.

    Null, empty or blank text has no shingles and matches nothing. Long texts are not truncated. Rows with a
    null id are dropped, and rows that share an id are merged into one document with their maximum text value.
    Other columns are ignored, and empty input gives an empty result.
    """
    similarity = Similarity(words, Fraction(threshold).limit_denominator(1_000_000))
    return checkpoint_result(
        docs.sparkSession,
        partial(
            _cluster_documents,
            select_document_texts(docs),
            similarity,
            block_size,
            count_links,
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns."""
    duplicates = near_duplicate_groups(docs, words, threshold).where(
        "doc_id != component_id"
    )
    return exclude_documents(docs, duplicates)


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, block_size: int, count_links: bool
) -> DataFrame:
    sketches = checkpoint_table(
        docs.mapInArrow(
            partial(_sketch_batches, similarity), from_arrow_schema(SKETCH_SCHEMA)
        )
    )
    set_attributes = [
        F.max(column).alias(column) for column in ("n_shingles", "own_band", "spare")
    ]
    distinct_sets = checkpoint_table(
        sketches.groupBy("fingerprint", "band").agg(
            F.min("doc_id").alias("doc_id"), *set_attributes
        )
    )

    members = _build_candidate_groups(
        distinct_sets, _find_shared_cells(sketches), block_size
    )
    texts = checkpoint_table(filter_by_doc_ids(docs, members, "semi"))
    components = connected_components(
        _find_spanning_edges(_build_initial_tiles(members), texts, similarity)
    )
    if not (multi_block_members := members.where("blocks > 1")).isEmpty():
        remaining_edges = _find_spanning_edges(
            _build_remaining_tiles(multi_block_members, components), texts, similarity
        )
        components = connected_components(components.union(remaining_edges))

    representatives = distinct_sets.where("own_band").select(
        "fingerprint", col("doc_id").alias("component_id")
    )
    documents = (
        sketches.where("own_band")
        .join(representatives, "fingerprint")
        .select("doc_id", "n_shingles", "component_id")
    )
    if count_links:
        documents = _with_link_counts(
            checkpoint_table(documents), members, texts, similarity
        )
    return replace_with_root(documents, "component_id", components)


def _sketch_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one :data:`SKETCH_SCHEMA` batch per buffered run of sketches.

    A document gets no keys if its shingle set already appeared in the same run under a smaller id.
    """
    run, min_doc_ids, n_cells = [], {}, 0
    for chunk in iter_text_chunks(batches):
        for doc_id, shingles in zip(
            chunk["doc_id"].to_pylist(),
            similarity.shingle_sets(chunk["text"]),
            strict=True,
        ):
            # Fingerprint empty sets by document id so they match nothing, including other empty sets.
            hash_input = shingles if len(shingles) else f"empty {doc_id}".encode()
            fingerprint = hashlib.sha256(hash_input).digest()[:16]
            bands = similarity.bands(len(shingles))
            min_doc_id = min_doc_ids[fingerprint] = min(
                min_doc_ids.get(fingerprint, doc_id), doc_id
            )
            for band in bands:
                keys, spare = similarity.sketch_keys(
                    shingles if doc_id == min_doc_id else shingles[:0], band
                )
                run.append(
                    (
                        doc_id,
                        len(shingles),
                        fingerprint,
                        band,
                        band == bands[-1],
                        spare,
                        keys,
                    )
                )
                n_cells += CELLS_PER_SKETCH + len(keys)
            if n_cells >= CELLS_PER_RUN:
                yield _separate_repeated_keys(run)
                run, min_doc_ids, n_cells = [], {}, 0
    if run:
        yield _separate_repeated_keys(run)


def _separate_repeated_keys(run: Sequence[tuple]) -> pa.RecordBatch:
    """Build a batch with one occurrence of each key in ``keys`` and all other occurrences in ``repeated_keys``."""
    *columns, key_arrays = zip(*run, strict=True)
    keys = np.concatenate(key_arrays)
    offsets = counts_to_offsets(np.array([len(row_keys) for row_keys in key_arrays]))
    repeat_indices = _duplicate_indices(keys)
    repeat_offsets = repeat_indices.searchsorted(offsets)
    unique_keys = pa.ListArray.from_arrays(
        (offsets - repeat_offsets).astype(np.int32), np.delete(keys, repeat_indices)
    )
    repeated_keys = pa.ListArray.from_arrays(
        repeat_offsets.astype(np.int32), keys[repeat_indices]
    )
    return pa.record_batch(
        [*map(pa.array, columns), unique_keys, repeated_keys], schema=SKETCH_SCHEMA
    )


def _duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all but one occurrence of each key.

    Sorting uses far less memory for this than a hash table.
    """
    order = np.argsort(keys)
    sorted_keys = keys[order]
    return np.sort(order[1:][sorted_keys[1:] == sorted_keys[:-1]])


def _find_shared_cells(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``band`` for each occurrence of a cell that is shared by several documents.

    ``holders`` is the cell's document count and ``pivot`` its smallest document id. To limit skew, each key's
    window gets at most one row per run plus one aggregated row for its repeats, however frequent the key is.
    """
    run_keys, repeated_keys = (
        sketches.select("doc_id", "band", explode(column).alias("key"))
        for column in ("keys", "repeated_keys")
    )
    repeat_counts = repeated_keys.groupBy("key").agg(
        count("*").alias("tally"), F.min("doc_id").alias("doc_id")
    )
    key_window = Window.partitionBy("key")
    with_counts = run_keys.unionByName(repeat_counts, allowMissingColumns=True).select(
        "doc_id",
        "band",
        when(isnotnull("tally"), col("key")).alias("tallied"),
        F.sum(coalesce("tally", lit(1))).over(key_window).alias("holders"),
        F.min("doc_id").over(key_window).alias("pivot"),
    )
    shared = checkpoint_table(with_counts.where("holders > 1"))
    shared_repeats = repeated_keys.join(
        shared.selectExpr("tallied AS key", "holders", "pivot"), "key"
    ).drop("key")
    return shared.where("tallied IS NULL").drop("tallied").unionByName(shared_repeats)


def _build_candidate_groups(
    distinct_sets: DataFrame, shared: DataFrame, block_size: int
) -> DataFrame:
    """Return each member's ``pivot``, ``doc_id``, ``load`` (fraction of a block) and ``blocks`` (count per group)."""
    pivots_by_frequency = sort_array(collect_list(struct("holders", "pivot")))[
        "pivot"
    ].alias("pivots")
    join_keys = ["doc_id", "band"]
    ranked = (
        shared.repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(pivots_by_frequency)
        .join(distinct_sets, join_keys)
    )
    prefix_pivots = array_distinct(
        F.slice("pivots", 1, (size("pivots") - col("spare")).cast("int"))
    )
    load = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / block_size))
    candidates = ranked.where("size(pivots) > spare")
    members = checkpoint_table(
        candidates.select(
            explode(prefix_pivots).alias("pivot"), "doc_id", load.alias("load")
        ).distinct()
    )
    group_sizes = summary(
        members, ["pivot"], size=count("*"), blocks=_required_block_count()
    )
    return checkpoint_table(
        members.join(group_sizes.where("size > 1"), "pivot").drop("size")
    )


def _required_block_count() -> Column:
    return least(ceil(F.sum("load")), count("*"))


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign the members of each candidate group to first-pass tiles.

    A small group is one tile. A large group is hash-partitioned with two salts so edges can connect its blocks.
    """
    salted = members.withColumn(
        "cut", explode(expr("if(blocks > 1, array(0L, 1L), array(0L))"))
    )
    tile = xxhash64("pivot", "cut", pmod(xxhash64("doc_id", "pivot", "cut"), "blocks"))
    return salted.select(tile.alias("tile"), "doc_id", col("doc_id").alias("label"))


def _build_remaining_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pair blocks so each document outside its group's largest component is compared with every other member."""
    labelled = checkpoint_table(
        replace_with_root(
            members.selectExpr("pivot", "doc_id", "load", "doc_id AS label"),
            "label",
            components,
        )
    )
    component_loads = labelled.groupBy("pivot", "label").agg(
        F.sum(least("load", lit(1))).alias("load")
    )
    block_layouts = component_loads.groupBy("pivot").agg(
        max_by("label", "load").alias("largest"),
        ceil(F.max("load")).alias("inner_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    block_assignments = labelled.join(
        checkpoint_table(block_layouts.where("outer_blocks > 0")), "pivot"
    ).withColumn(
        "block",
        when(
            expr("label = largest"),
            expr("outer_blocks + pmod(xxhash64(doc_id), inner_blocks)"),
        ).otherwise(expr("pmod(xxhash64(doc_id), outer_blocks)")),
    )
    partner_blocks = expr(
        "sequence(0, outer_blocks + if(label = largest, 0, inner_blocks) - 1)"
    )
    block_pairs = block_assignments.withColumn(
        "partner", explode(partner_blocks)
    ).where("partner != block")
    tile = xxhash64("pivot", least("block", "partner"), greatest("block", "partner"))
    return block_pairs.select(tile.alias("tile"), "doc_id", "label")


def _find_spanning_edges(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a minimal set of edges between labels that connects the linked documents within each tile."""

    def find_tile_edges(
        rows: Sequence[dict], shingle_sets: Sequence[np.ndarray]
    ) -> Iterable[tuple[int, int]]:
        labels = [row["label"] for row in rows]
        merged = similarity.merged_labels(shingle_sets, np.array(labels)).tolist()
        return {
            (old, new) for old, new in zip(labels, merged, strict=True) if old != new
        }

    return _apply_per_tile(tiles, texts, similarity, find_tile_edges)


def _with_link_counts(
    documents: DataFrame, members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``n_links`` to documents whose ``component_id`` is still the representative of their shingle set.

    All block pairs are compared. Each document pair is counted once, in the shared candidate group with the
    smallest pivot.
    """

    def count_tile_links(
        rows: Sequence[dict], shingle_sets: Sequence[np.ndarray]
    ) -> Iterable[tuple[int, int]]:
        counts = Counter()
        pivots = [set(row["pivots"]) for row in rows]
        for i, j in similarity.candidates(
            shingle_sets, np.array([row["label"] for row in rows])
        ):
            if min(pivots[i] & pivots[j]) == rows[i]["tile"][0] and similarity.links(
                shingle_sets[i], shingle_sets[j]
            ):
                counts[rows[i]["doc_id"]] += rows[j]["copies"]
                counts[rows[j]["doc_id"]] += rows[i]["copies"]
        return counts.items()

    copy_counts = documents.groupBy(col("component_id").alias("doc_id")).agg(
        count("*").alias("copies")
    )
    doc_metadata = (
        members.groupBy("doc_id")
        .agg(collect_list("pivot").alias("pivots"))
        .join(copy_counts, "doc_id")
    )
    block_assignments = members.join(doc_metadata, "doc_id").withColumn(
        "block", expr("pmod(xxhash64(doc_id), blocks)")
    )
    tiles = block_assignments.withColumn(
        "partner", explode(expr("sequence(0, blocks - 1)"))
    ).selectExpr(
        "array(pivot, least(block, partner), greatest(block, partner)) AS tile",
        "if(block = partner, doc_id, block) AS label",
        *doc_metadata.columns,
    )
    partial_counts = _apply_per_tile(tiles, texts, similarity, count_tile_links).union(
        copy_counts.selectExpr("doc_id", "copies - 1")
    )
    totals = summary(
        partial_counts.toDF("component_id", "links"),
        ["component_id"],
        n_links=F.sum("links"),
    )
    return documents.join(totals, "component_id").select(*documents.columns, "n_links")


def _apply_per_tile(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity, tile_fn: TileFunction
) -> DataFrame:
    """Co-locate the texts of each ``tile`` in one partition, apply ``tile_fn`` and return the resulting pairs.

    Tile sizes vary a hundredfold, so range partitioning is used instead of hash partitioning to balance row counts.
    """

    def iter_shingled_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, np.ndarray]]:
        for chunk in iter_text_chunks(batches):
            yield from zip(
                chunk.drop_columns("text").to_pylist(),
                similarity.shingle_sets(chunk["text"]),
                strict=True,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(
            iter_shingled_rows(batches), key=lambda member: member[0]["tile"]
        )
        pairs = (
            pair for _, tile in by_tile for pair in tile_fn(*zip(*tile, strict=True))
        )
        for pair_batch in batched(pairs, PAIRS_PER_BATCH):
            yield pa.record_batch(
                [
                    pa.array(values, pa.int64())
                    for values in zip(*pair_batch, strict=True)
                ],
                ["one", "other"],
            )

    tile_texts = (
        tiles.join(texts, "doc_id")
        .repartitionByRange("tile")
        .sortWithinPartitions("tile")
    )
    return tile_texts.mapInArrow(process_partition, "one long, other long")
