"""General-purpose DataFrame transformations, parameterized by column names, rules and thresholds.

Operators treat null as the only missing value. The readers in :mod:`panelsmith.sources` convert NaN
to null; pass other input through :func:`panelsmith.operators.relational.nan_to_null` first.
"""
