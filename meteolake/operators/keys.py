"""Keyed selection and merge operators.

Picking one row per key is done with ``max_by``/``min_by`` aggregates rather
than a ``row_number`` window: the aggregate is computed partially on each
map task before the shuffle, so a hot key (one code holding a large share of
all rows) reaches the reducer as one row per task instead of all its rows.
Grouping treats NULL keys as one group, which is the null-safe comparison the
loads need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def _ordering(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    packed = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, _ordering(order)).alias(_ROW))
            .select(f"{_ROW}.*"))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    packed = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, _ordering(order)).alias(_ROW))
            .select(f"{_ROW}.*"))


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop repeated rows identified by ``keys`` (copies of one logged row)."""
    return df.dropDuplicates(list(keys))


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (NULLs equal) is absent from ``right``.

    Catalyst plans a null-safe equality as an ordinary equi-join key, so this
    stays a hash or sort-merge join rather than a nested loop.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace stored rows by incoming rows with the same key; keep the rest.

    ``incoming`` must already hold one row per key.  Incoming values replace
    stored ones whole, NULLs included.  One full outer join on the key (NULLs
    equal) evaluates each side once - the usual merge plan.
    """
    cols = stored.columns
    inc = incoming.select(*[F.col(c).alias(f"__n_{c}") for c in cols], F.lit(True).alias("__n"))
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(inc[f"__n_{k}"])
        cond = c if cond is None else cond & c
    j = stored.join(inc, cond, "full_outer")
    take_new = F.coalesce(F.col("__n"), F.lit(False))
    return j.select(*[F.when(take_new, F.col(f"__n_{c}")).otherwise(stored[c]).alias(c) for c in cols])


def insert_missing(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add incoming rows whose key is not stored; stored rows never change."""
    cols = stored.columns
    return stored.unionByName(anti_join_null_safe(incoming.select(*cols), stored, keys))
