"""Column helpers for work inside array columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that are computed once per row.

    A plain projection may be copied into every later use, also into a lambda
    that runs per array element; the output of a generator never is.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
