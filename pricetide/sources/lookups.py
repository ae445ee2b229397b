"""Cleaning of the item and premise lookup files.

Each lookup line is validated and trimmed with column expressions; among the
valid lines of one code the line published last wins. The winner is picked
with a `max_by` aggregate, which Spark combines partially on the map side, so
a code repeated many times never gathers all its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.parse import strict_integer
from pricetide.functions.text import clip, blank_to_null, optional_text

# Length limits of the stored lookup columns (characters).
NAME_LIMIT = 255
ADDRESS_LIMIT = 1000
UNIT_LIMIT = 50
ATTRIBUTE_LIMIT = 100

ITEM_COLUMNS = ["item_code", "item", "unit", "item_group", "item_category"]
PREMISE_COLUMNS = ["premise_code", "premise", "address", "premise_type", "state", "district"]


def _code_and_name(code_col: str, name_col: str) -> tuple[Column, Column, Column]:
    code = strict_integer(code_col)
    name = blank_to_null(name_col)
    valid = code.isNotNull() & (code > 0) & name.isNotNull()
    return code, clip(name, NAME_LIMIT), valid


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Every item lookup line with its cleaned fields and a `valid` flag."""
    code, name, valid = _code_and_name("item_code", "item")
    return lines.select(
        "file_id", "line_no",
        code.alias("item_code"),
        name.alias("item"),
        optional_text("unit", UNIT_LIMIT).alias("unit"),
        optional_text("item_group", ATTRIBUTE_LIMIT).alias("item_group"),
        optional_text("item_category", ATTRIBUTE_LIMIT).alias("item_category"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def parse_premise_lines(lines: DataFrame) -> DataFrame:
    """Every premise lookup line with its cleaned fields and a `valid` flag."""
    code, name, valid = _code_and_name("premise_code", "premise")
    return lines.select(
        "file_id", "line_no",
        code.alias("premise_code"),
        name.alias("premise"),
        optional_text("address", ADDRESS_LIMIT).alias("address"),
        optional_text("premise_type", ATTRIBUTE_LIMIT).alias("premise_type"),
        optional_text("state", ATTRIBUTE_LIMIT).alias("state"),
        optional_text("district", ATTRIBUTE_LIMIT).alias("district"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def _latest_valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    key, rest = columns[0], columns[1:]
    order = F.struct(F.col("line_no"), F.col("file_id"))
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_row")
    return (
        parsed.where(F.col("valid"))
        .groupBy(key)
        .agg(latest)
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


def clean_items(item_lines: DataFrame) -> DataFrame:
    """One row per valid item code: the cleaned fields of its last valid line."""
    return _latest_valid(parse_item_lines(item_lines), ITEM_COLUMNS)


def clean_premises(premise_lines: DataFrame) -> DataFrame:
    """One row per valid premise code: the cleaned fields of its last valid line."""
    return _latest_valid(parse_premise_lines(premise_lines), PREMISE_COLUMNS)


def lookup_line_counts(parsed: DataFrame, dataset: str) -> DataFrame:
    """Lines read, accepted and rejected per lookup file; a rejected lookup
    line counts as both quarantined and malformed."""
    rejected = F.count_if(~F.col("valid"))
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("valid")).alias("rows_upserted"),
        rejected.alias("rows_quarantined"),
        rejected.alias("rows_malformed"),
    ).select(F.lit(dataset).alias("dataset"), "*")


def lookup_triage_counts(item_lines: DataFrame, premise_lines: DataFrame) -> DataFrame:
    """Per lookup file (dataset, file_id): rows read, upserted, quarantined, malformed."""
    return lookup_line_counts(parse_item_lines(item_lines), "lookup_item").unionByName(
        lookup_line_counts(parse_premise_lines(premise_lines), "lookup_premise")
    )


def state_list(premises: DataFrame) -> DataFrame:
    """Distinct non-NULL states of the cleaned premises, ascending."""
    return premises.where(F.col("state").isNotNull()).select("state").distinct().orderBy("state")


def category_list(items: DataFrame) -> DataFrame:
    """Distinct non-NULL categories of the cleaned items, ascending."""
    return (
        items.where(F.col("item_category").isNotNull())
        .select("item_category").distinct().orderBy("item_category")
    )
