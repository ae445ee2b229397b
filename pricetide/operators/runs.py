"""Reports over the ingest run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numbers import div_round
from pricetide.operators.triage import quarantine_rate

# Shown in place of a figure that was never measured.
MISSING = "—"
# Unknown codes of a run, which a kept run log holds as JSON text.
CODES = "struct<items:array<bigint>,premises:array<bigint>>"
BYTES_PER_MB = 1_048_576


def codes_to_json(runs: DataFrame) -> DataFrame:
    return runs.withColumn("unknown_codes", F.to_json("unknown_codes"))


def codes_from_json(runs: DataFrame) -> DataFrame:
    return runs.withColumn("unknown_codes", F.from_json("unknown_codes", CODES))


def _tenths_text(tenths: F.Column) -> F.Column:
    return F.format_number((tenths.cast("decimal(38,0)") / 10).cast("decimal(38,1)"), 1)


def run_metrics(runs: DataFrame) -> DataFrame:
    """Per run: quarantine rate, orphaned rows, throughput, success flag and
    display texts for duration and memory."""
    ms = F.col("duration_ms")
    mem = F.col("peak_memory_bytes")
    duration = (
        F.when(ms.isNull(), F.lit(MISSING))
        .when(ms < 1000, F.concat(ms.cast("string"), F.lit(" ms")))
        .otherwise(F.concat(_tenths_text(div_round(ms, F.lit(100))), F.lit(" s")))
    )
    memory = F.when(mem.isNull(), F.lit(MISSING)).otherwise(
        F.concat(_tenths_text(div_round(mem * F.lit(10), F.lit(BYTES_PER_MB))), F.lit(" MB"))
    )
    throughput = F.when(ms > 0, F.col("rows_read") / (ms / F.lit(1000)))
    return runs.select(
        "run_id",
        quarantine_rate(F.col("rows_quarantined"), F.col("rows_read")).alias("quarantine_rate"),
        F.greatest(F.lit(0).cast("bigint"), F.col("rows_quarantined") - F.col("rows_malformed"))
        .alias("orphaned"),
        throughput.cast("double").alias("throughput"),
        F.col("status").isin("completed", "skipped").alias("succeeded"),
        duration.alias("duration_text"),
        memory.alias("memory_text"),
    )


def recent_runs(runs: DataFrame, n: int | None = 25) -> DataFrame:
    """The n runs with the largest run_id (all runs when n is None). The rank
    filter runs as a per-partition top-n before the single final sort."""
    if n is None:
        return runs
    return runs.orderBy(F.col("run_id").desc()).limit(n)


def recent_run_totals(runs: DataFrame, n: int | None = 25) -> DataFrame:
    """Row totals and outcome counts over the most recent n runs."""
    chosen = recent_runs(runs, n)
    zero = F.lit(0).cast("bigint")
    return chosen.agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("rows_read"), zero).alias("rows_read"),
        F.coalesce(F.sum("rows_upserted"), zero).alias("rows_upserted"),
        F.coalesce(F.sum("rows_quarantined"), zero).alias("rows_quarantined"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )


def unresolved_codes(runs: DataFrame, items: DataFrame, n: int | None = None) -> DataFrame:
    """Unknown item codes reported by runs, how many runs reported each, and
    whether the cleaned item lookup now knows it."""
    chosen = recent_runs(runs, n)
    codes = chosen.select(
        "run_id", F.explode(F.array_distinct(F.col("unknown_codes.items"))).alias("item_code")
    ).where(F.col("item_code").isNotNull())
    per_code = codes.groupBy("item_code").agg(F.countDistinct("run_id").alias("runs"))
    names = items.select("item_code", "item")
    return per_code.join(names, "item_code", "left").select(
        "item_code", "runs", F.col("item").isNotNull().alias("resolved"), "item"
    )
