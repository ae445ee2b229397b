"""Validation and triage of raw price lines.

Every distinct line is parsed strictly and classified as
  accepted  - well formed, both codes known to the cleaned lookups,
  malformed - a field fails its parsing rule,
  orphaned  - well formed but naming an unknown item and/or premise.

The classification is one projection plus two equi-joins against the code
sets of the cleaned lookups. A code set is broadcast when counting proves it
small (joins.bounded_broadcast); a larger one is joined by shuffle, where
adaptive execution splits the partition of a hot code (one item may carry a
tenth of all lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import div_round, from_units
from pricetide.functions.parse import period_of, strict_date, strict_integer, strict_price
from pricetide.operators.joins import bounded_broadcast

ACCEPTED = "accepted"
MALFORMED = "malformed"
ORPHANED = "orphaned"

# Largest number of unknown codes of each kind reported per file.
UNKNOWN_CODE_LIMIT = 200

CLASSIFIED_COLUMNS = [
    "file_id", "line_no", "status", "date", "premise_code", "item_code", "price",
    "unknown_item", "unknown_premise",
]


def distinct_lines(price_lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no). A line delivered twice is a whole-row
    copy, so a plain DISTINCT removes it; grouping on the row itself keeps it
    a hash aggregate with map-side combining."""
    return price_lines.select(
        "file_id", "line_no", "date", "premise_code", "item_code", "price"
    ).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw text columns kept as raw_*, plus parsed date / codes / price and a
    `well_formed` flag."""
    parsed = lines.select(
        "file_id", "line_no",
        F.col("date").alias("raw_date"),
        F.col("premise_code").alias("raw_premise_code"),
        F.col("item_code").alias("raw_item_code"),
        F.col("price").alias("raw_price"),
        strict_date("date").alias("p_date"),
        strict_integer("premise_code").alias("p_premise_code"),
        strict_integer("item_code").alias("p_item_code"),
        strict_price("price").alias("p_price"),
    )
    ok = (
        F.col("p_date").isNotNull() & F.col("p_premise_code").isNotNull()
        & F.col("p_item_code").isNotNull() & F.col("p_price").isNotNull()
    )
    return parsed.withColumn("well_formed", ok)


def classify_lines(lines: DataFrame, items: DataFrame, premises: DataFrame) -> DataFrame:
    """Classify distinct lines against the cleaned lookups.

    Returns the columns of CLASSIFIED_COLUMNS plus the raw text fields
    (raw_date, raw_premise_code, raw_item_code, raw_price).
    """
    parsed = parse_lines(lines)
    item_keys = bounded_broadcast(
        items.select(F.col("item_code").alias("k_item"), F.lit(True).alias("item_known"))
    )
    premise_keys = bounded_broadcast(premises.select(
        F.col("premise_code").alias("k_premise"), F.lit(True).alias("premise_known")
    ))
    joined = (
        parsed.join(item_keys, parsed.p_item_code == item_keys.k_item, "left")
        .join(premise_keys, parsed.p_premise_code == premise_keys.k_premise, "left")
    )
    wf = F.col("well_formed")
    unknown_item = wf & F.col("item_known").isNull()
    unknown_premise = wf & F.col("premise_known").isNull()
    status = (
        F.when(~wf, F.lit(MALFORMED))
        .when(unknown_item | unknown_premise, F.lit(ORPHANED))
        .otherwise(F.lit(ACCEPTED))
    )

    def parsed_or_null(c: str):
        return F.when(wf, F.col(f"p_{c}")).alias(c)

    return joined.select(
        "file_id", "line_no",
        status.alias("status"),
        parsed_or_null("date"), parsed_or_null("premise_code"),
        parsed_or_null("item_code"), parsed_or_null("price"),
        unknown_item.alias("unknown_item"), unknown_premise.alias("unknown_premise"),
        "raw_date", "raw_premise_code", "raw_item_code", "raw_price",
    )


def quarantine_reason(classified: DataFrame) -> DataFrame:
    """Rejected lines with their original text and the reason they were rejected."""
    reason = (
        F.when(F.col("status") == MALFORMED, F.lit("malformed"))
        .when(F.col("unknown_item") & F.col("unknown_premise"), F.lit("unknown_item_premise"))
        .when(F.col("unknown_item"), F.lit("unknown_item"))
        .otherwise(F.lit("unknown_premise"))
    )
    return classified.where(F.col("status") != ACCEPTED).select(
        "file_id", "line_no",
        F.col("raw_date").alias("date"),
        F.col("raw_premise_code").alias("premise_code"),
        F.col("raw_item_code").alias("item_code"),
        F.col("raw_price").alias("price"),
        reason.alias("reason"),
    )


def quarantine_rate(quarantined, read):
    """round(quarantined / read * 100, 4) as DOUBLE, 0 when nothing was read."""
    rate = from_units(div_round(quarantined.cast("decimal(38,0)") * F.lit(1_000_000), read), 4)
    return F.when(read > 0, rate).otherwise(F.lit(0.0))


def triage_counts(classified: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Per file: lines read / upserted / quarantined / malformed / orphaned,
    accepted lines dated outside the file's month, and the quarantine rate."""
    periods = staged_files.select("file_id", "period")
    acc = F.col("status") == ACCEPTED
    counts = (
        classified.join(periods, "file_id", "left")
        .groupBy("file_id", "period")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(acc).alias("rows_upserted"),
            F.count_if(F.col("status") == MALFORMED).alias("rows_malformed"),
            F.count_if(F.col("status") == ORPHANED).alias("rows_orphaned"),
            F.count_if(acc & (period_of("date") != F.col("period"))).alias("rows_out_of_period"),
        )
    )
    quarantined = F.col("rows_malformed") + F.col("rows_orphaned")
    return counts.select(
        "file_id", "period", "rows_read", "rows_upserted",
        quarantined.alias("rows_quarantined"),
        "rows_malformed", "rows_orphaned",
        quarantine_rate(quarantined, F.col("rows_read")).alias("quarantine_rate"),
        "rows_out_of_period",
    )


def file_counters(file_ids: list[int]) -> list[Column]:
    """Metrics to observe while classified lines are written: per file the lines
    read, accepted and malformed."""
    return [
        F.count_if((F.col("file_id") == fid) & kind).alias(f"{name}_{fid}")
        for fid in file_ids
        for name, kind in (("read", F.lit(True)), ("accepted", F.col("status") == ACCEPTED), ("malformed", F.col("status") == MALFORMED))
    ]


def counted_files(seen: dict[str, int], file_ids: list[int]) -> dict[int, dict[str, int]]:
    """The observed metrics as counts of a run per file."""
    return {
        fid: {
            "rows_read": seen[f"read_{fid}"],
            "rows_upserted": seen[f"accepted_{fid}"],
            "rows_quarantined": seen[f"read_{fid}"] - seen[f"accepted_{fid}"],
            "rows_malformed": seen[f"malformed_{fid}"],
        }
        for fid in file_ids
    }


def _smallest_codes(classified: DataFrame, flag: str, code: str, alias: str) -> DataFrame:
    # Distinct (file, code) pairs first, then the smallest codes per file; Spark
    # applies the rank limit on the map side, so a file with millions of
    # distinct unknown codes never gathers them in one task.
    from pyspark.sql import Window

    pairs = classified.where(F.col(flag)).select("file_id", F.col(code).alias("code")).distinct()
    w = Window.partitionBy("file_id").orderBy("code")
    kept = pairs.withColumn("_rank", F.row_number().over(w)).where(
        F.col("_rank") <= UNKNOWN_CODE_LIMIT
    )
    return kept.groupBy("file_id").agg(F.sort_array(F.collect_list("code")).alias(alias))


def unknown_codes(classified: DataFrame) -> DataFrame:
    """Per file: the sorted distinct unknown item and premise codes of orphaned
    lines, the 200 smallest of each, NULL when there are none."""
    files = classified.select("file_id").distinct()
    items = _smallest_codes(classified, "unknown_item", "item_code", "items")
    premises = _smallest_codes(classified, "unknown_premise", "premise_code", "premises")
    return files.join(items, "file_id", "left").join(premises, "file_id", "left")


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Accepted lines with typed columns and their period."""
    return classified.where(F.col("status") == ACCEPTED).select(
        "file_id", "line_no", "date", "premise_code", "item_code", "price",
        period_of("date").alias("period"),
    )
