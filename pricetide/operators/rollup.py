"""Daily item-by-state rollup of stored observations.

The rollup is the materialised aggregate every price read uses: one row per
(date, item_code, state) with min, max, exact half-up 4-place average and the
number of observations. The average is computed from whole cents with integer
division, so it is exact however many observations a group holds; all four
aggregates are partial aggregates that Spark combines on the map side before
the shuffle on the group key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import mean_units
from pricetide.functions.parse import PERIOD_PATTERN, period_of
from pricetide.operators.joins import bounded_broadcast

# Premise-to-state pairs up to this many rows are broadcast to the fact scan.
MAX_BROADCAST_STATES = 1_000_000

ROLLUP_KEY = ["date", "item_code", "state"]
ROLLUP_COLUMNS = [
    "date", "item_code", "state", "min_price", "max_price", "avg_price", "sample_count", "period",
]


def stated_observations(facts: DataFrame, premises: DataFrame) -> DataFrame:
    """Observations with the state of their premise; premises that are
    unknown or have no state are left out."""
    states = premises.where(F.col("state").isNotNull()).select("premise_code", "state")
    return facts.join(bounded_broadcast(states, MAX_BROADCAST_STATES), "premise_code", "inner")


def daily_rollup(facts: DataFrame, premises: DataFrame) -> DataFrame:
    """Rollup rows of all dates present in `facts` (filter `facts` first to
    roll up a window of days; the filter reaches the Parquet scan)."""
    rows = stated_observations(facts, premises)
    agg = rows.groupBy(*ROLLUP_KEY).agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(F.col("price").cast("decimal(8,2)")).alias("_total"),
        F.count(F.lit(1)).alias("sample_count"),
    )
    avg_units = mean_units(F.col("_total"), F.col("sample_count"))
    return agg.select(
        "date", "item_code", "state", "min_price", "max_price",
        (avg_units.cast("decimal(14,0)") * F.lit(Decimal("0.0001"))).cast("decimal(10,4)").alias("avg_price"),
        "sample_count",
        period_of("date").alias("period"),
    )


def last_rollup_day(facts: DataFrame, premises: DataFrame) -> dt.date | None:
    """Greatest date that has rollup rows: the latest date of an observation
    whose premise has a state. A scalar, so later reads can filter (and prune)
    on it. The latest month is tried first, so the usual answer needs the
    join over one month only; earlier months are searched only when the
    latest month has no observation of a stated premise."""
    states = premises.where(F.col("state").isNotNull()).select("premise_code")
    last_period = facts.agg(F.max("period").alias("p")).first()["p"]
    if last_period is None:
        return None
    recent = facts.where(F.col("period") == F.lit(last_period))
    row = recent.join(states, "premise_code", "left_semi").agg(F.max("date").alias("d")).first()
    if row["d"] is not None:
        return row["d"]
    older = facts.where(F.col("period") < F.lit(last_period))
    return older.join(states, "premise_code", "left_semi").agg(F.max("date").alias("d")).first()["d"]


def days_between(facts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Facts of the closed date range [first, last], with the matching period
    range so a period-partitioned table is pruned too."""
    return facts.where(
        (F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last))
        & (F.col("period") >= F.lit(first.strftime("%Y-%m")))
        & (F.col("period") <= F.lit(last.strftime("%Y-%m")))
    )


def month_bounds(period: str) -> tuple[dt.date, dt.date]:
    """First and last day of a yyyy-MM month; a malformed month is refused."""
    import re

    if period is None or not re.match(PERIOD_PATTERN, period):
        raise ValueError(f"period must look like yyyy-MM, got {period!r}")
    year, month = int(period[:4]), int(period[5:7])
    if not 1 <= month <= 12:
        raise ValueError(f"period must name a month 01..12, got {period!r}")
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def merge_rollup(old: DataFrame, new: DataFrame) -> DataFrame:
    """New rollup rows plus every old row whose key has no new row; groups
    that vanished keep their old values (the merge never deletes)."""
    kept = old.join(new.select(*ROLLUP_KEY), ROLLUP_KEY, "left_anti")
    return new.select(*ROLLUP_COLUMNS).unionByName(kept.select(*ROLLUP_COLUMNS))


def rebuild_period(old_rollup: DataFrame, facts: DataFrame, premises: DataFrame,
                   period: str) -> DataFrame:
    """Recompute the rollup rows of one month from `facts` and merge them into
    `old_rollup`. Only the month's own rows take part in the merge; the other
    months pass through untouched, so a stored rollup needs only that one
    partition rewritten."""
    return rebuild_period_rows(old_rollup, facts, premises, period).unionByName(
        old_rollup.where(F.col("period") != F.lit(period)).select(*ROLLUP_COLUMNS)
    )


def rebuild_period_rows(old_rollup: DataFrame, facts: DataFrame, premises: DataFrame,
                        period: str) -> DataFrame:
    """The merged rollup rows of month `period` alone."""
    first, last = month_bounds(period)
    new = daily_rollup(days_between(facts, first, last), premises)
    return merge_rollup(old_rollup.where(F.col("period") == F.lit(period)), new)
