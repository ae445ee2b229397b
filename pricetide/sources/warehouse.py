"""The stored tables a job maintains: a folder of Parquet tables.

Fact and rollup tables are partitioned by month (`period`). Updates use only
Spark writes:
  * `replace_partitions` - dynamic partition overwrite: only months present
    in the written rows are replaced;
  * `drop_partitions` - a static `INSERT OVERWRITE ... PARTITION` with no
    rows, which removes whole months;
  * `append` / `overwrite` for audit logs and small tables.
Rows merged from a table's own rows are written beside it first and copied over
then. A job that takes the folder over calls `finish_writes`, which completes a copy
that a stop cut short, so a stop inside a write loses no stored row.

A table can lie over another one (`lay_over`): partitions that the folder doesn't hold
are then read where they are, and only those that a job changes are written.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Tables of a store that other modules read too.
FACTS, ROLLUP, ITEMS, PREMISES = "facts", "rollup", "items", "premises"

# Types of the partition columns used by the stored tables (Parquet keeps
# them in folder names, from which Spark would otherwise guess a type).
PARTITION_TYPES = {"period": "string", "file_id": "bigint", "batch_id": "bigint", "date": "date"}
# Rows on their way into a table, and the notes of which have arrived.
PENDING, NOTES = "pending", "pending_writes"
NOTE_SCHEMA = "name string, partition_by string, number long, done boolean"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Tables written through this object: name -> partition column (or
        # None). Saves a listing of the table folder on every later read.
        self._written: dict[str, str | None] = {}
        # Their columns: a table without rows may have no file to read them from.
        self._schemas: dict[str, StructType] = {}
        # Tables that partitions missing here are read from, and partitions dropped from those.
        self._under: dict[str, DataFrame] = {}
        self._dropped: dict[str, set[str]] = {}
        self._held: dict[str, set[str]] = {}

    def lay_over(self, name: str, under: DataFrame) -> None:
        """Let table `name`, partitioned by month, take the months that this folder
        doesn't hold from `under`. Holds for this object only."""
        self._under[name] = under

    def lies_over(self, name: str) -> bool:
        return name in self._under

    def held_months(self, name: str) -> set[str]:
        """Months that a table laid over another no longer takes from there."""
        if name not in self._held:
            files = self._stored(name).inputFiles() if self._on_disk(name) else []
            self._held[name] = set(re.findall("/period=([^/]+)/", "\n".join(files)))
        return self._held[name] | self._dropped.get(name, set())

    def _remember(self, name: str, df: DataFrame, partition_by: str | None) -> None:
        self._written[name] = partition_by
        last = [f for f in df.schema.fields if f.name == partition_by]
        self._schemas[name] = StructType([f for f in df.schema.fields if f.name != partition_by] + last)
        self._held.pop(name, None)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return name in self._under or self._on_disk(name)

    def _on_disk(self, name: str) -> bool:
        if name in self._written:
            return True
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return False
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """A stored table; partition columns get their stored types back."""
        if name not in self._under:
            return self._stored(name)
        held = self.held_months(name)
        rest = self._under[name].where(~F.col("period").isin(*held)) if held else self._under[name]
        return rest.unionByName(self._stored(name)) if self._on_disk(name) else rest

    def _stored(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        df = reader.parquet(self.path(name))
        if name in self._written:
            partitioned = {self._written[name]} - {None}
        else:
            files = df.inputFiles()
            folders = files[0].split("/") if files else []
            partitioned = {c for c in PARTITION_TYPES if any(p.startswith(f"{c}=") for p in folders)}
        for column in partitioned & set(df.columns):
            df = df.withColumn(column, df[column].cast(PARTITION_TYPES[column]))
        return df

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def _write(self, name: str, df: DataFrame, partition_by: str | None, mode: str = "overwrite",
               dynamic: bool = False) -> None:
        writer = df.write.mode(mode)
        if partition_by:
            # Gathers a partition's rows in few files; large ones are split.
            writer = (df.hint("rebalance", partition_by) if mode == "overwrite" else df).write.mode(mode)
            writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        writer.parquet(self.path(name))
        self._remember(name, df, partition_by)

    def _swap(self, name: str, df: DataFrame, partition_by: str | None) -> None:
        """Replace stored rows by ones merged from them. Spark deletes the old
        files before it puts the new ones in place, so the merged rows are first
        written beside the table; finish_writes() repeats a copy cut short."""
        self._write(f"{PENDING}/{name}", df, partition_by)
        number = time.time_ns()
        self._note(name, partition_by, number, False)
        self._put(name, partition_by)
        self._note(name, partition_by, number, True)
        # The copy has served; an empty one takes its place.
        self._write(f"{PENDING}/{name}", self.spark.createDataFrame([], df.schema), None)

    def _put(self, name: str, partition_by: str | None) -> None:
        self._write(name, self.read(f"{PENDING}/{name}"), partition_by, dynamic=partition_by is not None)

    def _note(self, name: str, partition_by: str | None, number: int, done: bool) -> None:
        note = self.spark.createDataFrame([(name, partition_by, number, done)], NOTE_SCHEMA)
        self._write(NOTES, note.coalesce(1), None, mode="append")

    def finish_writes(self) -> list[str]:
        """Complete the swaps that a stopped job left half done; returns the
        tables mended."""
        if not self.exists(NOTES):
            return []
        swaps = self.read(NOTES).groupBy("name", "partition_by", "number").agg(F.bool_or("done").alias("done"))
        last = swaps.groupBy("name").agg(F.max_by(F.struct("partition_by", "number", "done"), "number").alias("s"))
        mended = []
        for row in last.where("not s.done").collect():  # at most one row per table
            self._put(row["name"], row["s"]["partition_by"])
            self._note(row["name"], row["s"]["partition_by"], row["s"]["number"], True)
            mended.append(row["name"])
        return mended

    def overwrite(self, name: str, df: DataFrame, partition_by: str | None = None,
                  merged: bool = False) -> DataFrame:
        """Replace the whole table; returns the table as stored. `merged` says
        that `df` is made from the table's own rows."""
        if merged and self._on_disk(name):
            self._swap(name, df, partition_by)
        else:
            self._write(name, df, partition_by)
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        self._write(name, df, partition_by, mode="append")

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str = "period",
                           merged: bool = False) -> None:
        """Replace exactly the partitions present in `df`; others stay. `merged`
        says that `df` holds rows of the partitions that it replaces."""
        if merged and self._on_disk(name):
            self._swap(name, df, partition_by)
        else:
            self._write(name, df, partition_by, dynamic=True)

    def drop_partitions(self, name: str, values: list[str], partition_by: str = "period") -> None:
        """Remove whole partitions of a partitioned table."""
        values = [str(v) for v in values]
        if name in self._under:
            held = self.held_months(name)
            self._dropped.setdefault(name, set()).update(values)
            values = [v for v in values if v in held]
        if not values or not self._on_disk(name):
            return
        schema = self._stored(name).schema
        data_cols = [f for f in schema.fields if f.name != partition_by]
        view = f"pricetide_{name}_{uuid.uuid4().hex[:8]}"
        cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {view} ({cols_ddl}) USING parquet PARTITIONED BY (`{partition_by}`) "
            f"LOCATION '{self.path(name)}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {view} RECOVER PARTITIONS")
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
            for value in values:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {view} PARTITION (`{partition_by}` = '{value}') "
                    f"SELECT {empty} WHERE false"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {view}")
