"""Evaluate costly column expressions exactly once per row.

When a filter is pushed below a projection, Catalyst substitutes each column
it uses by its defining expression, so a parse used by a filter and by the
output runs twice or more (and join conditions add inferred NOT NULL filters
of their own). The columns are computed in a projection (where code generation shares
common subexpressions) and then passed through a one-row ``inline``
generator, which makes them plain attributes: nothing above can be pushed
beneath it, so the definitions are evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    keep = [c for c in df.columns if c not in columns]
    staged = {n: f"__once_{n}" for n in columns}
    computed = df.select(*keep, *[e.alias(staged[n]) for n, e in columns.items()])
    passed = F.struct(*[F.col(staged[n]).alias(n) for n in columns])
    return computed.select(*keep, F.inline(F.array(passed)))
