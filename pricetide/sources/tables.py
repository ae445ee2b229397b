"""Access to the stored input tables of a price warehouse directory.

A warehouse directory holds one Parquet dataset per table, named
`<table>.parquet`. The raw tables carry the text of the published files; the
typed tables carry what earlier imports stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw lines of published monthly price files and of the two lookup files.
PRICE_LINES = "price_rows"
ITEM_LINES = "item_lookup"
PREMISE_LINES = "premise_lookup"
# Stored, typed observations and the staging / audit / user tables.
FACTS = "price_facts"
STAGED_FILES = "staged_files"
RUNS = "ingest_runs"
ACCOUNTS = "accounts"
WATCHES = "watch_rules"
ALERTS = "alert_log"
NOTICES = "outbox_notices"

ALL_TABLES = (
    PRICE_LINES, ITEM_LINES, PREMISE_LINES, FACTS, STAGED_FILES, RUNS, ACCOUNTS, WATCHES, ALERTS,
    NOTICES,
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table of the warehouse directory `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one warehouse directory."""

    # Whether a lookup file is imported by its own lines, without those of other files.
    lookups_stand_alone = False

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def price_lines(self) -> DataFrame:
        return self._read(PRICE_LINES)

    def item_lines(self) -> DataFrame:
        return self._read(ITEM_LINES)

    def premise_lines(self) -> DataFrame:
        return self._read(PREMISE_LINES)

    def facts(self) -> DataFrame:
        return self._read(FACTS)

    def staged_files(self) -> DataFrame:
        return self._read(STAGED_FILES)

    def runs(self) -> DataFrame:
        return self._read(RUNS)

    def accounts(self) -> DataFrame:
        return self._read(ACCOUNTS)

    def watches(self) -> DataFrame:
        return self._read(WATCHES)

    def alerts(self) -> DataFrame:
        return self._read(ALERTS)

    def dropped_lines(self, file_id: int) -> int:
        """Lines of a file that were left out for a wrong number of fields."""
        return 0

    def notices(self) -> DataFrame:
        return self._read(NOTICES)
