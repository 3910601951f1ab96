"""Exact duplicates, by giving every text a collision-free name (after Karp, Miller and Rosenberg, 1972).

Texts are cut into blocks of a fixed size. The distinct blocks are sorted and numbered; then the distinct
pairs of neighbouring names are, and so on, until one name is left of each text. Two texts end with the
same name on the same level if and only if they are equal. Only built-in functions run, and the blocks
are shuffled once, after each task has dropped its own repeats.
"""

from __future__ import annotations

import string
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    substring,
    translate,
    when,
    xxhash64,
)

from panelsmith.llm.tables import (
    select_document_texts,
    checkpoint_table,
    checkpoint_result,
    summary,
    exclude_documents,
)


def exact_duplicate_groups(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once A to Z are in lower case; ``text_sha256`` reports the digest
    of that form, and decides nothing. Of equal texts, the one with the largest id is kept. ``block_bytes``
    only divides the work.

    A null text equals the empty one. Long texts count whole. Rows without an id are left out, and rows
    that share one are one document, with the greatest of their texts. Other columns are ignored, and an
    empty table gives an empty result.
    """
    if block_bytes < 1:
        raise ValueError("A block must hold at least one byte.")
    named = checkpoint_result(
        docs.sparkSession,
        partial(_assign_content_ids, select_document_texts(docs), block_bytes),
    )
    groups = summary(
        named, ["level", "name"], keep_id=F.max("doc_id"), group_size=F.count("*")
    )
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
    ]
    return named.join(groups, ["level", "name"]).selectExpr(*columns)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that :func:`exact_duplicate_groups` keeps, with all their columns."""
    return exclude_documents(docs, exact_duplicate_groups(docs).filter("NOT kept"))


def lower_ascii(text: Column) -> Column:
    """Put A to Z in lower case, and no other letters. ``lower`` is far faster, but right for ASCII text only."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def block_address(attempt: int) -> list[Column]:
    """A short key by which an occurrence looks up the name of its block."""
    return [
        xxhash64(lit(attempt), lit(half), "block").alias(half)
        for half in ("high", "low")
    ]


def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``doc_id``, ``text_sha256``, and the ``level`` and ``name`` that identify the text."""
    levels = [_encode_blocks(_split_into_blocks(docs, block_bytes))]
    while not (unfinished := levels[-1].filter("width > 1")).isEmpty():
        levels.append(_encode_pairs(unfinished))
    finished = [
        names.filter("width = 1").withColumn("level", lit(level))
        for level, names in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, finished).select(
        "doc_id", "text_sha256", "level", "name"
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Each text as ``width`` blocks, at least one. The first carries the text's digest."""
    bodies = docs.select(
        "doc_id", lower_ascii(col("text")).cast("binary").alias("body")
    )
    sized = bodies.withColumn(
        "width", greatest(ceil(length("body") / block_bytes), lit(1)).cast("int")
    )
    return sized.withColumn("position", explode(expr("sequence(0, width - 1)"))).select(
        "doc_id",
        "position",
        "width",
        when(col("position") == 0, sha2("body", 256)).alias("text_sha256"),
        substring("body", col("position") * block_bytes + 1, block_bytes).alias(
            "block"
        ),
    )


def _encode_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block by its name.

    Names come from comparing whole blocks, and travel back by address so that the text is not shuffled
    again. The dictionary holds every block, so it proves that no two share an address, or others are drawn.
    """
    for attempt in count():
        names = checkpoint_table(
            _build_dictionary(blocks, "block").select(*block_address(attempt), "name")
        )
        if names.groupBy("high", "low").count().filter("count > 1").isEmpty():
            break
    occurrences = blocks.select(
        "doc_id", "position", "width", "text_sha256", *block_address(attempt)
    )
    return checkpoint_table(
        occurrences.join(names, ["high", "low"], "left").drop("high", "low")
    )


def _encode_pairs(names: DataFrame) -> DataFrame:
    """Halve each text: neighbouring names pair up, an odd last one with -1, and every pair gets a name."""
    pairs = names.groupBy("doc_id", shiftright("position", 1).alias("position")).agg(
        expr("shiftright(max(width) + 1, 1) AS width"),
        expr("max(text_sha256) AS text_sha256"),
        expr("max(if(position % 2 = 0, name, -1)) AS former"),
        expr("max(if(position % 2 = 1, name, -1)) AS latter"),
    )
    dictionary = checkpoint_table(_build_dictionary(pairs, "former", "latter"))
    return checkpoint_table(
        pairs.join(dictionary, ["former", "latter"]).drop("former", "latter")
    )


def _build_dictionary(df: DataFrame, *columns: str) -> DataFrame:
    """The distinct values, named by their partition and their rank in it. A retried task gives the same names."""
    ordered = df.select(*columns).distinct().sortWithinPartitions(*columns)
    return ordered.withColumn("name", monotonically_increasing_id())
