"""How prices spread, move and go wrong: dispersion across states, monthly
bulletins, a chained index per category, and prices that look mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numbers import units, units_to_decimal, weighted_units
from pricetide.functions.parse import period_of


def _month_number(period: Column) -> Column:
    """yyyy-MM as a count of months, so that neighbours differ by one."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def price_dispersion(rollup: DataFrame) -> DataFrame:
    """Per item and day: the gap between the cheapest and the dearest state
    average, and its ratio to the sample-weighted national average."""
    days = rollup.groupBy("item_code", "date").agg(
        F.count(F.lit(1)).alias("states"),
        F.min("avg_price").alias("lowest"),
        F.max("avg_price").alias("highest"),
        weighted_units("avg_price", "sample_count").cast("double").alias("_sum"),
        F.sum("sample_count").alias("_n"),
    )
    gap = F.col("highest") - F.col("lowest")
    ratio = units(gap, 4).cast("double") * F.col("_n") / F.nullif(F.col("_sum"), F.lit(0.0))
    return days.select("item_code", "date", "states", "lowest", "highest",
                       gap.cast("decimal(11,4)").alias("gap"), ratio.alias("ratio"))


def monthly_bulletin(rollup: DataFrame, items: DataFrame) -> DataFrame:
    """Per item and month of the rollup: the national price and its ratio to
    the calendar month before. Needs no observations, so pruned months stay."""
    months = rollup.groupBy("item_code", "period").agg(
        (weighted_units("avg_price", "sample_count").cast("double") / F.sum("sample_count") / F.lit(10_000.0)).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("sample_count").alias("samples"),
    )
    # One row per month in each partition of the window.
    w = Window.partitionBy("item_code").orderBy("period")
    follows = _month_number(F.col("period")) == _month_number(F.lag("period").over(w)) + 1
    before = F.when(follows, F.nullif(F.lag("avg_price").over(w), F.lit(0.0)))
    return months.withColumn("ratio", F.col("avg_price") / before).join(
        items.select("item_code", "item"), "item_code", "left"
    ).select("item_code", "period", "item", "avg_price", "min_price", "max_price", "samples", "ratio")


def category_index(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Chained monthly index per item category (100 = start of the chain).

    A month's link is the geometric mean of price relatives to the month
    before, over items seen at the same premise in both; a month without such
    pairs starts the chain anew. Prices of zero don't take part."""
    months = facts.where("price > 0").groupBy("item_code", "premise_code", period_of("date").alias("period")).agg(
        (F.sum(units("price", 2)).cast("double") / F.count(F.lit(1))).alias("mean")
    )
    same = Window.partitionBy("item_code", "premise_code").orderBy("period")
    follows = _month_number(F.col("period")) == _month_number(F.lag("period").over(same)) + 1
    relative = F.when(follows, F.ln(F.col("mean") / F.lag("mean").over(same)))
    links = months.withColumn("relative", relative).join(
        items.where(F.col("item_category").isNotNull()).select("item_code", "item_category"), "item_code"
    ).groupBy("item_category", "period").agg(F.count("relative").alias("pairs"), F.avg("relative").alias("_link"))
    upto = Window.partitionBy("item_category").orderBy("period")
    chains = links.withColumn("_chain", F.count_if(F.col("pairs") == 0).over(upto))
    chain = Window.partitionBy("item_category", "_chain").orderBy("period")
    level = F.exp(F.coalesce(F.sum("_link").over(chain), F.lit(0.0))) * 100
    return chains.select("item_category", "period", "pairs", F.exp("_link").alias("link"), level.alias("index"))


def suspect_prices(facts: DataFrame) -> DataFrame:
    """Observations at ten times the item's median price of that month or more,
    or at a tenth of it or less; an item whose median is zero has none.

    Equal prices are counted before the median is taken, so an item with very
    many observations adds only its distinct prices."""
    counted = facts.groupBy("item_code", "period", units("price", 2).cast("bigint").alias("_cents")).agg(F.count(F.lit(1)).alias("_n"))
    # Twice the median in cents is a whole number, also between two prices.
    medians = counted.groupBy("item_code", "period").agg(
        (F.percentile("_cents", F.lit(0.5), F.col("_n")) * 2).cast("bigint").alias("_twice")
    ).where("_twice > 0")
    cents = units("price", 2)
    far = (cents * 2 >= F.col("_twice") * 10) | (cents * 20 <= F.col("_twice"))
    return facts.join(medians, ["item_code", "period"]).where(far).select(
        "date", "premise_code", "item_code", "price", units_to_decimal(F.col("_twice") * 5, 3, 9).alias("median")
    )
