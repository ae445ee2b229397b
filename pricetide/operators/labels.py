"""Display forms of catalogue names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.text import display_name


def display_names(items: DataFrame, premises: DataFrame) -> DataFrame:
    """Display form of every cleaned item and premise name."""
    return items.select(
        F.lit("item").alias("kind"), F.col("item_code").alias("code"),
        display_name("item").alias("display"),
    ).unionByName(premises.select(
        F.lit("premise").alias("kind"), F.col("premise_code").alias("code"),
        display_name("premise").alias("display"),
    ))
