"""Extract the main text of web pages with a decision tree on shallow features (after Kohlschütter et al., 2010).

Each page is parsed into text blocks (see :mod:`panelsmith.llm.html_blocks`). A block's features are its
word count and link density, those of its two neighbours, and hints from the surrounding markup. The tree is
fitted to a small table of labelled pages and evaluated as a Spark expression. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from panelsmith.llm.html_blocks import Block, extract_text_blocks

BLOCKS_TYPE = pa.list_(
    pa.struct(
        zip(Block._fields, ["string", "int32", "double", "bool", "int8"], strict=True)
    )
)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are ``True`` for main text and ``False`` otherwise."""

    feature: str
    threshold: float
    below: Split | bool
    above: Split | bool


def fit_block_classifier(
    labelled_pages: DataFrame, max_blocks: int = 100_000, max_depth: int = 8
) -> Split | bool:
    """Fit a decision tree to pages (``html``) whose ``content`` lists the text of each main block.

    At most ``max_blocks`` blocks are sampled by hash. Pages with null ``content`` are ignored. If there are
    no labelled blocks, the tree classifies every block as main text.
    """

    def build_example(block: Column, index: Column) -> Column:
        features = [
            value.alias(name)
            for name, value in _block_features(col("blocks"), index).items()
        ]
        label = array_contains("content", block["text"])
        sample_key = xxhash64("page", index)
        return struct(*features, label.alias("label"), sample_key.alias("chance"))

    pages = labelled_pages.where("content IS NOT NULL").select(
        xxhash64("html").alias("page"), "content", _extract_blocks()
    )
    examples = (
        pages.select(inline(transform("blocks", build_example)))
        .orderBy("chance")
        .limit(max_blocks)
    )
    table = examples.drop("chance").fillna(False).toArrow()
    features = {name: table[name].to_numpy() for name in table.column_names}
    return _build_tree(features.pop("label"), features, max_depth)


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks that ``tree`` classifies as main text, space-joined in order.

    Character references are decoded and whitespace within a block is collapsed. Rows are processed independently,
    without truncation or deduplication, and malformed HTML is parsed on a best-effort basis. Null or empty pages
    and pages without main text give an empty string. An existing ``text`` column is replaced; others pass through.
    """
    parsed = pages.drop("text").select(struct("*").alias("row"), _extract_blocks())
    main_blocks = F.filter(
        "blocks", lambda _, index: _predict(tree, _block_features(col("blocks"), index))
    )
    return (
        parsed.withColumn("text", array_join(main_blocks["text"], " "))
        .select("row.*", "text")
        .drop("html")
    )


def _extract_blocks() -> Column:
    @arrow_udf(from_arrow_type(BLOCKS_TYPE))
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page.as_py() or "") for page in pages], BLOCKS_TYPE
        )

    return parse_pages(make_valid_utf8("html")).alias("blocks")


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """The features of one block. Beyond the ends of the page lie blocks without words."""
    features = {name: get(blocks, index)[name] for name in ("zone", "heading")}
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        features |= {
            prefix + name: get(blocks, index + offset)[name]
            for name in ("words", "link_density")
        }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _predict(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    below = _predict(tree.below, features)
    above = _predict(tree.above, features)
    return when(features[tree.feature] <= tree.threshold, below).otherwise(above)


def _build_tree(
    labels: np.ndarray, features: Mapping[str, np.ndarray], max_depth: int
) -> Split | bool:
    """Split recursively to minimise Gini impurity, stopping at pure nodes or at ``max_depth``."""
    majority = bool(2 * labels.sum() >= len(labels))
    splits = {
        name: _find_best_split(values, labels)
        for name, values in features.items()
        if len(np.unique(values)) > 1
    }
    if max_depth == 0 or not splits or (labels == majority).all():
        return majority
    feature = min(splits, key=lambda name: splits[name][0])
    is_below = features[feature] <= (threshold := splits[feature][1])
    subsets = [
        (labels[mask], {name: values[mask] for name, values in features.items()})
        for mask in (is_below, ~is_below)
    ]
    below, above = (_build_tree(*subset, max_depth - 1) for subset in subsets)
    return below if below == above else Split(feature, threshold, below, above)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the split of ``values`` with the lowest weighted Gini impurity."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    left_counts = np.bincount(inverse).cumsum()[:-1]
    left_positives = np.bincount(inverse, labels).cumsum()[:-1]
    right_counts = len(labels) - left_counts
    right_positives = labels.sum() - left_positives
    impurities = left_positives * (
        1 - left_positives / left_counts
    ) + right_positives * (1 - right_positives / right_counts)
    best = impurities.argmin()
    return float(impurities[best]), float(unique_values[best : best + 2].mean())
