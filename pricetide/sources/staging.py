"""Staged source files: presence, size and content checksums.

A staged file is reused as long as it exists and is not empty; an empty or
missing file is an error the import reports instead of reading nothing.
Content hashes are computed on the executors, one task per file: by Spark's
`binaryFile` source and `sha2`, or piece by piece for files too large for one value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Monthly price files are named <dataset>_<yyyy-MM>.csv, optionally with a
# revision tag before the extension (prices_2026-07.ab12cd34.csv).
PERIOD_IN_NAME = r"_([0-9]{4}-[0-9]{2})(\.[0-9a-f]+)?\.csv$"
# A task holds a file's content several times over to hash it as one value, so
# larger files are hashed in pieces.
WHOLE_BYTES = 32 << 20
PIECE_BYTES = 16 << 20


class StagedFileError(RuntimeError):
    """A staged file is missing or empty."""


def period_from_name(file_name: str) -> str | None:
    """The yyyy-MM month a price file's name carries."""
    m = re.search(PERIOD_IN_NAME, file_name or "")
    return m.group(1) if m else None


def period_column(file_name_col: str = "file_name"):
    """Column expression: the month in a price file's name, NULL when absent."""
    return F.nullif(F.regexp_extract(F.col(file_name_col), PERIOD_IN_NAME, 1), F.lit(""))


def plain_path(path: str) -> str:
    """A path without scheme and host, to compare paths by."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "", path).rstrip("/")


def requested_paths(found: list[str], requested: list[str], escaped: bool = False) -> dict[str, str]:
    """For every file found, the requested path that names it or its folder.
    `escaped`: the found ones are written as addresses, with %20 for a space."""
    asked = {plain_path(p): p for p in requested}
    plain = {f: plain_path(unquote(f) if escaped else f) for f in found}
    places = {f: (p, p.rpartition("/")[0]) for f, p in plain.items()}
    return {f: asked[p] for f, both in places.items() for p in both if p in asked}


def file_checksums(spark: SparkSession, paths: list[str], whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """path (as requested), size_bytes and sha256 (hex) of every file; raises
    when a file is missing or empty. A path may also name a folder that holds one file."""
    try:
        files = spark.read.format("binaryFile").load(paths)
    except AnalysisException as missing:
        raise StagedFileError(f"staged file missing: {missing}") from missing
    # Spark's file scans skip zero-length files, so an empty staged file shows
    # up as a requested path without a row.
    sizes = {r["path"]: r["length"] for r in files.where(F.col("length") > 0).select("path", "length").collect()}
    names = requested_paths(list(sizes), paths)
    if empty := set(paths) - set(names.values()):
        raise StagedFileError(f"staged file is empty: {', '.join(sorted(empty))}")
    schema = "path string, size_bytes long, sha256 string"
    large = [(f, sizes[f]) for f in names if sizes[f] > whole_bytes and _opens_in_pieces(f)]
    sums = spark.createDataFrame([], schema)
    if len(large) < len(names):
        small = spark.read.format("binaryFile").load(sorted(set(names) - {f for f, _ in large}))
        sums = small.select("path", F.col("length").alias("size_bytes"), F.sha2("content", 256).alias("sha256"))
    if large:
        listed = spark.createDataFrame(large, "path string, size_bytes long").repartition(len(large), "path")
        sums = sums.unionByName(listed.mapInPandas(_hash_in_pieces, schema))
    return sums.replace(names, subset="path")


def _file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(plain_path(path) if path.startswith("file:") else path)


def _opens_in_pieces(path: str) -> bool:
    """False for file systems that only Spark can open."""
    try:
        _file_system(path)
        return True
    except (pa.ArrowException, OSError):
        return False


def _hash_in_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sums = []
        for path in batch["path"]:
            system, place = _file_system(path)
            digest = hashlib.sha256()
            with system.open_input_stream(place) as file:
                while piece := file.read(PIECE_BYTES):
                    digest.update(piece)
            sums.append(digest.hexdigest())
        yield batch.assign(sha256=sums)
