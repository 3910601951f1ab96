"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from panelsmith.session import create_small_df
from tests.support import collect_rows

# Extra column names that collide with the operators' output or internal columns.
COLLIDING_COLUMN_NAMES = (
    "n_shingles component_id score kept keep_id removed size key before count row record found label name block "
    "bucket ticket original spans blocks place shard slot epoch n_words _range"
).split()


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 400
) -> str:
    """Generate a text of random words from a small vocabulary."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(0, 1), 10_000
        ).split()
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, blanks, duplicate rows and ids, special characters and very long text."""
    rng = random.Random(1)
    typical_text = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 40_000, 50_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "One\ttwo",
        "É",
        "é",
        "a\0b \u00a0 😀" * 40,
        typical_text,
        typical_text.upper(),
        long_text,
    ]
    texts += [f"{long_text} more", "a" * 5000, "ab " * 700, None, ""]
    boundary_id_rows = [(-(2**63), typical_text), (2**63 - 1, "one")]
    duplicate_id_rows = [
        (None, typical_text),
        (None, None),
        (50, typical_text),
        (50, typical_text),
        (51, "b"),
        (51, "a"),
    ]
    return [*enumerate(texts, -3), *boundary_id_rows, *duplicate_id_rows]


def resolve_documents_by_id(
    rows: Iterable[tuple[int | None, str | None]],
) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns: colliding names, a dotted name and a map."""
    extra_columns = dict.fromkeys(
        [*COLLIDING_COLUMN_NAMES, "odd.name"], lit("extra")
    ) | {"tags": expr("map('a', 1)")}
    df = create_small_df(spark, rows, schema)
    return df.withColumns(
        {name: value for name, value in extra_columns.items() if name not in df.columns}
    ).repartition(3)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without Spark."""
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )
