"""What the corpus operators share: reading tables, keeping intermediate
tables in the cluster's shared folder, and 64-bit word hashes."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.session import new_work_dir

MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus. Arrow batches are kept small in the session,
    because single texts can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts_of(documents: DataFrame) -> DataFrame:
    """doc_id and text only, whatever other columns there are."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """What queries made in here shuffle is deleted as soon as they have run."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write df as a table in the shared folder and read it back: cuts the
    lineage, and survives the loss of executors."""
    return _written(df, new_work_dir(df.sparkSession, label))


@contextmanager
def kept(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The same for a table that is read in the with block only: its folder is
    removed at the end."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, parted by ASCII white space."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` neighbouring word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mix(out + words[k:k + count])
    return out


def word_shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles. A text with fewer
    words than `size` is one shingle; one without words has none."""
    words = lower_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    return np.unique(window_hashes(hashes, min(size, len(words))))
