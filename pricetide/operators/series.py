"""Series metrics for charts: change, scaled points, grid lines, tooltips.

All figures come from the 4-place averages of the series as whole numbers of
10^-4 units, so scaling and rounding are exact integer arithmetic. Windows are
partitioned by item (and state): a series has at most one row per day of its
look-back window, so no partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numbers import div_round, from_units, units

# Plot geometry of a chart, in pixels.
CHART_WIDTH = 760
CHART_HEIGHT = 240
CHART_PADDING = 32
GRID_LINES = 4

_INNER_W = CHART_WIDTH - 2 * CHART_PADDING
_INNER_H = CHART_HEIGHT - 2 * CHART_PADDING
# Widened bounds are kept in 1/200000 units: the widening p = max(0.5, |hi| * 0.05)
# is then a whole number (hi * 0.05 in these units is hi in 10^-4 units).
_FINE = 20
_HALF_IN_FINE = 100_000


def series_change(series: DataFrame, keys: list[str]) -> DataFrame:
    """Percent change from the first to the last day of every series with at
    least two days; `series` carries `date` and a DOUBLE `avg_price` that is
    exact to 4 places."""
    v = units("avg_price", 4)
    stats = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.min_by(v, F.col("date")).alias("f"),
        F.max_by(v, F.col("date")).alias("l"),
        F.max("date").alias("last_date"),
    ).where(F.col("points") >= 2)
    change = F.when(F.col("f") == 0, F.lit(0.0)).otherwise(
        from_units(div_round((F.col("l") - F.col("f")) * F.lit(10_000), F.col("f")), 2)
    )
    return stats.select(
        *keys,
        F.col("points").cast("int").alias("points"),
        from_units(F.col("f"), 4).alias("first_value"),
        from_units(F.col("l"), 4).alias("last_value"),
        "last_date",
        change.alias("change_pct"),
    )


def chart_frames(series: DataFrame) -> DataFrame:
    """Per point of every series with at least two days: index i, last index
    L and the (possibly widened) bounds lo/hi in 1/200000 units."""
    by_item = Window.partitionBy("item_code")
    v = units("avg_price", 4)
    framed = series.select(
        "item_code", "date", "avg_price",
        (v * _FINE).alias("v"),
        (F.row_number().over(by_item.orderBy("date")) - 1).alias("i"),
        (F.count(F.lit(1)).over(by_item) - 1).alias("L"),
        F.min(v).over(by_item).alias("lo_u"),
        F.max(v).over(by_item).alias("hi_u"),
    ).where(F.col("L") >= 1)
    flat = F.col("hi_u") == F.col("lo_u")
    pad = F.greatest(F.lit(_HALF_IN_FINE), F.abs(F.col("hi_u")))
    lo = F.when(flat, F.col("lo_u") * _FINE - pad).otherwise(F.col("lo_u") * _FINE)
    hi = F.when(flat, F.col("hi_u") * _FINE + pad).otherwise(F.col("hi_u") * _FINE)
    return framed.select("item_code", "date", "avg_price", "v", "i", "L",
                         lo.alias("lo"), hi.alias("hi"))


def chart_points(series: DataFrame) -> DataFrame:
    """x/y pixel coordinates of every point, rounded half up to 2 places."""
    f = chart_frames(series)
    L, i, lo, hi, v = (F.col(c) for c in ("L", "i", "lo", "hi", "v"))
    span = hi - lo
    x100 = div_round(F.lit(CHART_PADDING * 100) * L + F.lit(_INNER_W * 100) * i, L)
    y100 = div_round(F.lit(CHART_PADDING * 100) * span + F.lit(_INNER_H * 100) * (hi - v), span)
    return f.select(
        "item_code", "date",
        from_units(x100, 2).alias("x"),
        from_units(y100, 2).alias("y"),
        F.col("avg_price").alias("value"),
    )


def chart_gridlines(series: DataFrame) -> DataFrame:
    """Four horizontal grid lines per chart with their value labels."""
    bounds = chart_frames(series).groupBy("item_code").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi")
    )
    lines = bounds.select("item_code", "lo", "hi",
                          F.explode(F.sequence(F.lit(0), F.lit(GRID_LINES - 1))).alias("line"))
    line, lo, hi = F.col("line"), F.col("lo"), F.col("hi")
    steps = GRID_LINES - 1
    y100 = div_round(F.lit(CHART_PADDING * 100 * steps) + line * F.lit(_INNER_H * 100), F.lit(steps))
    # value = hi - line/3 * (hi - lo), in 1/200000 units; to cents: / 2000
    value100 = div_round(F.lit(steps) * hi - line * (hi - lo), F.lit(steps * 2000))
    return lines.select(
        "item_code", F.col("line").cast("int").alias("line"),
        from_units(y100, 2).alias("y"),
        from_units(value100, 2).alias("value"),
    )


def _money(value_units4: F.Column) -> F.Column:
    cents = div_round(value_units4, F.lit(100))
    return F.concat(F.lit("RM "), F.format_number((cents.cast("decimal(38,0)") / 100).cast("decimal(38,2)"), 2))


def chart_tooltips(series: DataFrame) -> DataFrame:
    """Tooltip texts of every point of every series with at least two days."""
    n_days = F.count(F.lit(1)).over(Window.partitionBy("item_code"))
    rows = series.withColumn("_n", n_days).where(F.col("_n") >= 2)
    n = F.col("sample_count")
    samples = F.when(n == 1, F.lit("1 premise")).otherwise(
        F.concat(F.format_number(n, 0), F.lit(" premises"))
    )
    return rows.select(
        "item_code", "date",
        F.date_format("date", "EEE, d MMM yyyy").alias("date_label"),
        _money(units("avg_price", 4)).alias("price_label"),
        F.concat(_money(units("min_price", 4)), F.lit(" – "), _money(units("max_price", 4)))
        .alias("range_label"),
        samples.alias("samples_label"),
    )
