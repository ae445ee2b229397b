"""Retention of stored observations.

The window is measured back from the latest stored observation, not from
today, so a paused feed never empties the table. The rollup is never touched:
pruned months keep their daily aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_KEEP_DAYS = 70
MIN_KEEP_DAYS = 70


def keep_days(days: int = DEFAULT_KEEP_DAYS, force: bool = False) -> int:
    """Validated retention window; shorter than 70 days needs force, below 1 counts as 1."""
    if days < MIN_KEEP_DAYS and not force:
        raise ValueError(
            f"refusing to keep fewer than {MIN_KEEP_DAYS} days ({days}); pass force=True"
        )
    return max(1, days)


def latest_date(facts: DataFrame) -> dt.date | None:
    return facts.agg(F.max("date").alias("d")).first()["d"]


def cutoff_for(latest: dt.date | None, days: int) -> dt.date | None:
    return None if latest is None else latest - dt.timedelta(days=days)


def retained(facts: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Rows on or after the cutoff (all rows of an empty table: none)."""
    if cutoff is None:
        return facts
    return facts.where(F.col("date") >= F.lit(cutoff))


def prune_plan(facts: DataFrame, days: int) -> DataFrame:
    """One row describing a prune: latest date, window, cutoff and the rows it
    would delete and keep. Both counts come from one aggregate."""
    latest = F.max("date")
    stats = facts.agg(latest.alias("latest_date"))
    row = stats.first()
    cut = cutoff_for(row["latest_date"], days)
    zero = F.lit(0).cast("bigint")
    if cut is None:
        doomed = zero
    else:
        doomed = F.coalesce(F.count_if(F.col("date") < F.lit(cut)), zero)
    return facts.agg(
        F.max("date").alias("latest_date"),
        doomed.alias("rows_to_delete"),
        F.count(F.lit(1)).alias("_all"),
    ).select(
        "latest_date",
        F.lit(days).cast("int").alias("keep_days"),
        F.lit(cut).cast("date").alias("cutoff"),
        "rows_to_delete",
        (F.col("_all") - F.col("rows_to_delete")).alias("rows_remaining"),
    )


def periods_before(cutoff: dt.date) -> str:
    """Months wholly before the cutoff are those < the cutoff's own month."""
    return cutoff.strftime("%Y-%m")


def monthly_storage(facts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per stored month: fact rows, rollup rows, how many fact rows one rollup
    row stands for (2 places, half up), distinct items and premises. Sizes the
    retention window and the storage of the rollup that outlives it."""
    from pricetide.functions.numbers import div_round, from_units

    per_fact = facts.groupBy("period").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("item_code").alias("items"),
        F.countDistinct("premise_code").alias("premises"),
    )
    per_rollup = rollup.groupBy("period").agg(F.count(F.lit(1)).alias("rollup_rows"))
    out = per_fact.join(per_rollup, "period", "full")
    zero = F.lit(0).cast("bigint")
    fact_rows = F.coalesce(F.col("fact_rows"), zero)
    rollup_rows = F.coalesce(F.col("rollup_rows"), zero)
    return out.select(
        "period", fact_rows.alias("fact_rows"), rollup_rows.alias("rollup_rows"),
        from_units(div_round(fact_rows * F.lit(100), rollup_rows), 2).alias("reduction"),
        F.coalesce(F.col("items"), zero).alias("items"),
        F.coalesce(F.col("premises"), zero).alias("premises"),
    )
