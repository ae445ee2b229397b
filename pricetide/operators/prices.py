"""Price reads over the daily rollup.

Every read here takes rollup rows (already narrowed to the days it needs, so
a stored, period-partitioned rollup is pruned at the scan) and re-aggregates
them with distributive aggregates: least minimum, greatest maximum, summed
counts and the sample-weighted mean sum(avg*n)/sum(n) of the 4-place state
averages, which is never the plain mean of state means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numbers import (
    div_round, from_units, units, weighted_average, weighted_units,
)
from pricetide.operators.joins import bounded_broadcast

SERIES_WINDOWS = (30, 90, 365)
PAGE_SIZE = 24


def check_series_days(days: int) -> int:
    """Look-back windows a series may use."""
    if days not in SERIES_WINDOWS:
        raise ValueError(f"series window must be one of {SERIES_WINDOWS}, got {days!r}")
    return days


def _national(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        weighted_average("avg_price", "sample_count").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("sample_count").alias("sample_count"),
    )


def latest_prices(day_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Every catalogued item's national price on one rollup day."""
    national = _national(day_rows, "item_code")
    return national.join(items, "item_code", "inner").select(
        "item_code", "item", "unit", "item_category",
        "avg_price", "min_price", "max_price", "sample_count",
    )


def latest_prices_by_state(day_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Every catalogued item's price in every state on one rollup day."""
    return day_rows.join(items, "item_code", "inner").select(
        "state", "item_code", "item", "unit", "item_category",
        F.col("avg_price").cast("double").alias("avg_price"),
        "min_price", "max_price", "sample_count",
    )


def search_items(latest: DataFrame, term: str | None = None,
                 category: str | None = None) -> DataFrame:
    """Rows of `latest` whose item contains `term` ignoring case ('%' and '_'
    act as wildcards, a backslash is itself), optionally of one exact category."""
    out = latest
    if term:
        literal = term.replace("\\", "\\\\")
        out = out.where(F.col("item").ilike(f"%{literal}%"))
    if category is not None:
        out = out.where(F.col("item_category") == F.lit(category))
    return out


def browse_pages(latest: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Positions and page numbers of items in name order (ties by code), with
    the total on every row. `latest` has one row per catalogued item."""
    w = Window.orderBy(F.col("item"), F.col("item_code"))
    return latest.select(
        "item_code", "item",
        F.row_number().over(w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total"),
    ).select(
        "item_code", "item",
        F.ceil(F.col("position") / F.lit(page_size)).cast("int").alias("page"),
        F.col("position").cast("bigint").alias("position"),
        F.col("total").cast("bigint").alias("total"),
    )


def price_series(window_rows: DataFrame) -> DataFrame:
    """Daily national series: one row per item and date of `window_rows`."""
    return _national(window_rows, "item_code", "date").select(
        "item_code", "date", "avg_price", "min_price", "max_price", "sample_count"
    )


def price_series_by_state(window_rows: DataFrame) -> DataFrame:
    """Daily series per item and state: the rollup rows themselves."""
    return window_rows.select(
        "item_code", "state", "date",
        F.col("avg_price").cast("double").alias("avg_price"),
        "min_price", "max_price", "sample_count",
    )


def national_daily_average(rollup: DataFrame) -> DataFrame:
    """Sample-weighted national average of every item on every rollup day."""
    return rollup.groupBy("item_code", "date").agg(
        weighted_average("avg_price", "sample_count").alias("national_avg"),
        F.sum("sample_count").alias("samples"),
        F.count(F.lit(1)).alias("states"),
    )


def observed_prices(day_rows: DataFrame) -> DataFrame:
    """Observed price per (item, scope) of one day, state rows and the
    national row from one pass (grouping sets via rollup). Keeps the exact
    weighted numerator `w_units` (10^-4 units) and denominator `samples`
    so a threshold can be compared without rounding."""
    agg = day_rows.rollup("item_code", "state").agg(
        weighted_units("avg_price", "sample_count").alias("w_units"),
        F.sum("sample_count").alias("samples"),
        F.grouping_id().alias("_g"),
    )
    return agg.where((F.col("_g") < 3) & (F.col("samples") > 0)).select(
        "item_code",
        F.col("state").alias("scope"),
        "w_units",
        "samples",
        from_units(div_round(F.col("w_units"), F.col("samples")), 4).alias("price"),
        div_round(F.col("w_units"), F.col("samples")).alias("price_units"),
    )


def observed_prices_all_scopes(day_rows: DataFrame) -> DataFrame:
    return observed_prices(day_rows).select("item_code", "scope", "price")


def state_breakdown(day_rows: DataFrame) -> DataFrame:
    """States of every item on one day, ranked from the cheapest average."""
    w = Window.partitionBy("item_code").orderBy("avg_price")
    return day_rows.select(
        "item_code", "state", "avg_price", "min_price", "max_price", "sample_count",
        F.rank().over(w).cast("int").alias("rank"),
    )


def state_bar_widths(day_rows: DataFrame) -> DataFrame:
    """Bar width in percent of the dearest state of the item, at least 3."""
    a = units("avg_price", 4)
    top = F.max(a).over(Window.partitionBy("item_code"))
    top = F.when(top == 0, F.lit(10_000)).otherwise(top)
    width = F.greatest(F.lit(3), div_round(a * F.lit(100), top))
    return day_rows.select("item_code", "state", width.cast("int").alias("width"))


def cheapest_premises(day_facts: DataFrame, premises: DataFrame, k: int = 10,
                      by_state: bool = False) -> DataFrame:
    """The k cheapest premises per item (or per item and state) of one day,
    ties broken by premise code. The rank filter becomes a per-partition
    top-k before the shuffle, so a heavily reported item stays cheap."""
    attrs = premises.select("premise_code", "premise", "premise_type", "district", "state")
    rows = day_facts.select("item_code", "premise_code", "price").join(attrs, "premise_code", "inner")
    keys = ["item_code"]
    if by_state:
        rows = rows.where(F.col("state").isNotNull())
        keys = ["item_code", "state"]
    w = Window.partitionBy(*keys).orderBy("price", "premise_code")
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    cols = ["item_code", "state", "rank"] if by_state else ["item_code", "rank"]
    rest = ["premise_code", "price", "premise", "premise_type", "district"]
    if not by_state:
        rest.append("state")
    return ranked.select(*cols, *rest).withColumn("rank", F.col("rank").cast("int"))


def coverage_summary(stated_facts: DataFrame, items: DataFrame, premises: DataFrame) -> DataFrame:
    """One row: observations in the rollup (= observations whose premise has a
    state), catalogued items, premises and the latest rollup date. One
    aggregate over a union, so the three counts run as one job."""
    zero = F.lit(0).cast("bigint")
    no_date = F.lit(None).cast("date")
    parts = (
        stated_facts.select(F.lit(1).cast("bigint").alias("o"), zero.alias("i"), zero.alias("p"),
                            F.col("date").alias("d"))
        .unionByName(items.select(zero.alias("o"), F.lit(1).cast("bigint").alias("i"),
                                  zero.alias("p"), no_date.alias("d")))
        .unionByName(premises.select(zero.alias("o"), zero.alias("i"),
                                     F.lit(1).cast("bigint").alias("p"), no_date.alias("d")))
    )
    return parts.agg(
        F.coalesce(F.sum("o"), zero).alias("observations"),
        F.coalesce(F.sum("i"), zero).alias("items"),
        F.coalesce(F.sum("p"), zero).alias("premises"),
        F.max("d").alias("latest_date"),
    )


def premise_price_index(facts: DataFrame, national: DataFrame) -> DataFrame:
    """Per premise and month: how its prices compare with the national
    average of the same items on the same days. index = 100 * sum(price) /
    sum(national average), 2 places half up; 100 is national level, below
    100 cheaper. Only observations of (item, day) pairs with a national
    average count. `national` is national_daily_average's output."""
    nat = bounded_broadcast(
        national.select("item_code", "date", units("national_avg", 4).alias("_n4")), 5_000_000
    )
    rows = facts.select("premise_code", "item_code", "date", "period", units("price", 2).alias("_c"))
    per = rows.join(nat, ["item_code", "date"]).groupBy("premise_code", "period").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum("_c").alias("_cents"),
        F.sum("_n4").alias("_nat"),
    )
    return per.select(
        "premise_code", "period", "observations",
        from_units(div_round(F.col("_cents") * F.lit(1_000_000), F.col("_nat")), 2).alias("price_index"),
    )
