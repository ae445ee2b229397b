"""From raw documents to training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the
last return the columns of documents; run() writes every stage's result in the
cluster's shared folder, and the next stage reads it there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.corpus import keep, read_table
from pricetide.llm.line_dedup import drop_repeated_lines
from pricetide.llm.packing import pack_documents
from pricetide.llm.quality import keep_good
from pricetide.llm.set_join import keep_one_of_each
from pricetide.llm.toxicity import keep_clean, learn_toxicity


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_clean(docs, learn_toxicity(docs, read_table(spark, tables_dir, "labels")))


def documents_without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    cleaned = drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def one_document_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", clean_documents),
    ("line dedup", documents_without_repeated_lines),
    ("near duplicates", one_document_of_each_group),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
