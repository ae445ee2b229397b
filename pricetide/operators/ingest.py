"""Upsert of accepted price lines into the stored observations.

Accepted lines are ordered by the staging time of their file, then by their
position in it; for every (date, premise_code, item_code) the last line wins.
The winner is chosen by a `max_by` aggregate (partial on the map side, so a
key repeated across many files or lines never gathers in one task), and the
merge with the stored rows is one more aggregate that prefers the new price.
Only months that received lines take part in the merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.parse import period_of

FACT_KEY = ["date", "premise_code", "item_code"]
FACT_COLUMNS = ["date", "premise_code", "item_code", "price", "period"]

INGEST = "ingest"
SKIP = "skip"
ERROR = "error"
PRICES = "prices"


# Line numbers stay below 2^40 (a trillion lines per file); the file's rank
# in staging order fills the bits above.
LINE_BITS = 40


def file_sequence(staged_files: DataFrame) -> DataFrame:
    """Rank of every staged file in staging order (staged_at, then file_id).
    The staging log holds one row per fetched file, so this window is small."""
    w = Window.orderBy("staged_at", "file_id")
    return staged_files.select("file_id", F.row_number().over(w).cast("bigint").alias("file_seq"))


def with_file_order(accepted: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Accepted lines with one BIGINT order key: file rank in staging order,
    then line number. A single primitive key keeps the winner aggregate a
    hash aggregate (a struct key would force a sort-based one)."""
    seq = file_sequence(staged_files)
    order = F.shiftleft(F.coalesce(F.col("file_seq"), F.lit(0).cast("bigint")), LINE_BITS) + F.col("line_no")
    fits = F.col("line_no").between(0, (1 << LINE_BITS) - 1)
    order = F.when(fits, order).otherwise(F.raise_error(F.lit(f"line_no must be at least 0 and below 2^{LINE_BITS}")).cast("bigint"))
    return accepted.join(seq, "file_id", "left").withColumn("line_order", order)


def winning_lines(accepted: DataFrame, staged_files: DataFrame) -> DataFrame:
    """One row per key: the price of its last accepted line."""
    ordered = with_file_order(accepted, staged_files)
    return ordered.groupBy(*FACT_KEY).agg(F.max_by("price", "line_order").alias("price")).select(
        *FACT_KEY, "price", period_of("date").alias("period")
    )


def merge_facts(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows with each winning key inserted or its price replaced."""
    both = stored.select(*FACT_KEY, "price", F.lit(0).alias("_new")).unionByName(
        winners.select(*FACT_KEY, "price", F.lit(1).alias("_new"))
    )
    merged = both.groupBy(*FACT_KEY).agg(F.max_by("price", F.col("_new")).alias("price"))
    return merged.select(*FACT_KEY, "price", period_of("date").alias("period"))


def touched_periods(winners: DataFrame) -> list[str]:
    """Months that receive at least one winning line (a short list)."""
    return sorted(r["period"] for r in winners.select("period").distinct().collect())


def upsert(stored: DataFrame, winners: DataFrame, periods: list[str]) -> DataFrame:
    """The whole fact table after the upsert: untouched months as stored,
    touched months merged."""
    touched = F.col("period").isin(periods) if periods else F.lit(False)
    merged = merge_facts(stored.where(touched), winners)
    return stored.where(~touched).select(*FACT_COLUMNS).unionByName(merged.select(*FACT_COLUMNS))


def price_revisions(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored keys whose price the winning lines change, with both prices."""
    old = stored.select(*FACT_KEY, F.col("price").alias("old_price"))
    new = winners.select(*FACT_KEY, F.col("price").alias("new_price"))
    return old.join(new, FACT_KEY, "inner").where(F.col("old_price") != F.col("new_price")).select(
        *FACT_KEY, "old_price", "new_price"
    )


def out_of_period_lines(accepted: DataFrame, staged_files: DataFrame,
                        retention_start: dt.date | None) -> DataFrame:
    """Accepted lines dated outside their file's month, per file and date,
    flagging dates before the retention window."""
    periods = staged_files.select("file_id", F.col("period").alias("file_period"))
    rows = accepted.join(periods, "file_id", "inner").where(
        period_of("date") != F.col("file_period")
    )
    before = F.lit(False) if retention_start is None else F.col("date") < F.lit(retention_start)
    return rows.groupBy("file_id", "date").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_id", "date", "lines", before.alias("before_retention")
    )


def plan_files(staged_files: DataFrame, runs: DataFrame) -> DataFrame:
    """For every staged file: 'error' when empty, 'skip' when a completed run
    of the same dataset (and month, for price files) read the same content,
    else 'ingest'."""
    def match_period(df: DataFrame) -> F.Column:
        return F.when(F.col("dataset") == PRICES, F.col("period")).otherwise(F.lit(""))

    done = (
        runs.where((F.col("status") == "completed") & F.col("source_checksum").isNotNull())
        .select("dataset", match_period(runs).alias("_p"), F.col("source_checksum").alias("sha256"))
        .distinct()
        .withColumn("_done", F.lit(True))
    )
    files = staged_files.withColumn("_p", match_period(staged_files))
    joined = files.join(done, ["dataset", "_p", "sha256"], "left")
    action = (
        F.when(F.col("size_bytes") == 0, F.lit(ERROR))
        .when(F.col("_done").isNotNull(), F.lit(SKIP))
        .otherwise(F.lit(INGEST))
    )
    return joined.select("file_id", "dataset", "file_name", "period", action.alias("action"))
