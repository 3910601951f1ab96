"""Mix sources to target weights, exact to the word, in built-in functions.

Each document gets a seeded random key. Within its source, a range sort on the keys and a distributed
prefix sum tell how many words precede it. A source is repeated for as many whole epochs as its budget
holds, and the last epoch is cut at the word at which the budget runs out.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    format_string,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelsmith.llm.tables import (
    deduplicate_by_doc_id,
    checkpoint_table,
    with_exclusive_prefix_sum,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]++"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*+"

# Adds a ``weight`` to a table with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Weigh sources by name, ``None`` naming the null source. Sources that are not named weigh nothing."""
    _validate_weights(list(weights.values()))
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cycled_weights(cycle: Sequence[float]) -> WeightFunction:
    """Give the sources, ordered by code point with null last, the weights of ``cycle`` over and over."""
    _validate_weights(cycle)

    def weigh(sources: DataFrame) -> DataFrame:
        counted = sources.withColumns({"unnamed": isnull("source"), "one": lit(1)})
        weight = get(
            lit([float(weight) for weight in cycle]),
            (col("before") % len(cycle)).cast("int"),
        )
        return with_exclusive_prefix_sum(counted, "one", ["unnamed", "source"]).select(
            *sources.columns, weight.alias("weight")
        )

    return weigh


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``; see :func:`plan_mix`."""

    docs: DataFrame
    seed: int
    plan: DataFrame

    def shares(self) -> DataFrame:
        """Per document: ``doc_id``, ``size``, ``source_size``, its source's ``target`` and the words ``taken``."""
        taken = "epochs * size + least(size, greatest(remainder - before, 0)) AS taken"
        return self.plan.selectExpr(
            "doc_id", "size", "source_size", "target", taken, "source"
        )

    def documents(self) -> DataFrame:
        """The mix: each document once per ``epoch`` (from 0) that takes it, with all its columns.

        In each source, at most one text is cut short. Documents without words are never taken. A row finds its
        fate by comparing its key with its source's cut, so the texts are not sorted.
        """
        cuts = self.plan.filter(
            "before <= remainder AND remainder < before + size"
        ).selectExpr(
            "source",
            "epochs",
            "struct(key, doc_id) AS cut",
            "remainder - before AS words",
        )
        place = struct(_random_key(self.seed), "doc_id").alias("place")
        rows = (
            self.docs.filter(col("text").rlike(WORD_PATTERN))
            .drop("epoch")
            .select(struct("*").alias("row"), place)
        )
        joined = rows.join(checkpoint_table(cuts), expr("row.source <=> source"))
        copies = expr("epochs + int(place < cut OR place = cut AND words > 0)")
        repeated = joined.filter(copies > 0).withColumn(
            "epoch", explode(sequence(lit(0), copies - 1))
        )
        leading_words = regexp_substr(
            "row.text",
            format_string(f"^(?:{WHITESPACE_PATTERN}{WORD_PATTERN}){{%d}}+", "words"),
        )
        text = when(expr("place = cut AND epoch = epochs"), leading_words).otherwise(
            col("row.text")
        )
        return repeated.withColumn("row", col("row").withField("text", text)).select(
            "row.*", "epoch"
        )


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus's words, which are runs of anything but ASCII white space.

    The sources divide these words by weight. A target stops at ``max_epochs`` times its source's size, and the
    excess goes to the others by weight. Each source gives exactly its target, rounded to a whole word.

    A null text has no words, and the null source is a source like any other. Long texts count whole. Rows
    without an id are left out, and rows that share one are one document, that with the greatest text. Other
    columns pass through, but for ``epoch``, which is replaced. An empty table gives an empty mix.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share cannot be negative, and at least one epoch must be allowed."
        )
    docs = deduplicate_by_doc_id(docs)
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = checkpoint_table(
        docs.select("doc_id", "source", _random_key(seed), size.alias("size"))
    )
    sources = checkpoint_table(
        weigh(
            checkpoint_table(
                sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
    )
    budgets = _with_targets(sources, share, max_epochs).selectExpr(
        "source AS budgeted",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
    ordered = with_exclusive_prefix_sum(
        sizes, "size", ["key", "doc_id"], groups=["source"]
    )
    return MixPlan(
        docs, seed, ordered.join(budgets, expr("source <=> budgeted")).drop("budgeted")
    )


def _random_key(seed: int) -> Column:
    return xxhash64(lit("mix"), lit(seed), "doc_id").alias("key")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target``: raise the words per unit of weight until no further source reaches its limit."""
    limit = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        full = limit <= weight * level
        words, given, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(full, limit).otherwise(0)),
            F.sum(when(~full, weight)),
        ).first()
        if (
            not open_weight
            or (raised := (share * words - given) / open_weight) <= level
        ):
            return sources.withColumn(
                "target", least(limit.cast("double"), weight * level)
            )
        level = raised


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and no negative ones.")
