"""Top-k with a total order: count descending, then group columns ascending with NULLs last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric: str, keys: Sequence[str]) -> list[Column]:
    """Order used by every ranking: metric descending, then keys ascending, NULLs last."""
    return [F.col(metric).desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int, by: Sequence[str] = ()) -> DataFrame:
    """Rank rows (already aggregated to one per group) and keep ranks 1..k, adding ``rank``.

    With ``by`` the ranking is per group of ``by`` columns (a per-group row_number over
    aggregated rows, so the window only sees one row per key); without it the plan is a
    global ``TakeOrderedAndProject`` of k rows.
    """
    order = ranking_order(metric, keys)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (
            df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int"))
        )
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
