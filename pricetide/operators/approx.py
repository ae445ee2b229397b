"""Approximate coverage and distribution figures for very large histories.

All three use mergeable sketches (HyperLogLog for distinct counts, the
Greenwald-Khanna summary for quantiles) as partial aggregates, so even a
group holding a third of all rows is summarised on the map side and only
small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.rollup import stated_observations

# Size of the distinct-count sketches: 2 ** 12 registers keep estimates within
# about 2 percent.
SKETCH_SIZE = 12
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.1, 0.5, 0.9)


def _distinct_estimate(rows: DataFrame, keys: list[str], value: F.Column, count_name: str) -> DataFrame:
    """Per group of `keys`: row count `count_name` and `_est`, an estimate of the
    number of distinct `value`s between 1 and the row count."""
    agg = rows.select(*keys, value.cast("bigint").alias("_v")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.hll_sketch_estimate(F.hll_sketch_agg("_v", F.lit(SKETCH_SIZE))).alias("_sketch"),
    )
    return agg.withColumn("_est", F.least(F.greatest("_sketch", F.lit(1)), F.col(count_name)))


def distinct_premises(facts: DataFrame) -> DataFrame:
    """Per item and month: exact observations and an estimate of distinct premises."""
    agg = _distinct_estimate(facts, ["item_code", "period"], F.col("premise_code"), "observations")
    return agg.select("item_code", "period", "observations", F.col("_est").cast("double").alias("premises_est"))


def price_quantiles(facts: DataFrame, premises: DataFrame) -> DataFrame:
    """Per item, state and month: row count and approximate 10th/50th/90th
    percentile prices (each one of the group's prices)."""
    rows = stated_observations(facts, premises)
    agg = rows.groupBy("item_code", "state", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "item_code", "state", "period", "n",
        *[F.col("_q")[i].cast("decimal(8,2)").alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)],
    )


def distinct_keys_per_file(accepted: DataFrame) -> DataFrame:
    """Per file: exact accepted lines and an estimate of distinct fact keys."""
    key = F.xxhash64("date", "premise_code", "item_code")
    agg = _distinct_estimate(accepted, ["file_id"], key, "lines")
    return agg.select("file_id", "lines", F.col("_est").cast("double").alias("keys_est"))
