"""Token-id files: every document's ids in ascending doc_id order, packed with
one canonical Huffman code made from the counts of the whole corpus.

A token folder holds two tables, so that any store Spark can write to will do:

* code: one row with the code length of every id.
* blocks: (shard, block, documents, payload, checkpoints). Shards are ranges of
  doc_id in ascending order, blocks are numbered within a shard. `documents`
X
Nulls: a null text is an empty document; rows without doc_id are left out.
Repeated rows are kept as documents of their own. Further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm import huffman
from pricetide.llm.corpus import keep, read_table, texts_of, tokenizer_file
from pricetide.llm.word_tokens import word_tokenizer
from pricetide.session import new_work_dir

BLOCK = 1 << 19  # a block closes with the document that fills this many ids
BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("total", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("payload", pa.binary()), ("checkpoints", pa.binary())])


def token_ids(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids): each text's ids and the end id, as zstandard-packed
    unsigned 16-bit integers (32-bit ones if an id is larger)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, packer = word_tokenizer(tokenizer, True), zstandard.ZstdCompressor(1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            packed = []
            for ids in library.encode(batch.column("text").to_pylist()):
                ids = np.frombuffer(ids + end, "<u4")
                narrow = ids.max() < 1 << 16
                packed.append((b"\2" if narrow else b"\4") + packer.compress(ids.astype("<u2").tobytes() if narrow else ids.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    return texts_of(documents).where("doc_id is not null").mapInArrow(encode, "doc_id long, ids binary")


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[1:]), "<u2" if packed[0] == 2 else "<u4")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus. What reaches the driver
    is one row per id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                own = np.bincount(unpack(packed))
                if len(own) > len(total):
                    own, total = total, own
                total[: len(own)] += own
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"].to_numpy(int)] = rows["n"]
    return counts


def _blocks(lengths: np.ndarray, codes: np.ndarray):
    def pack(shard: int, block: int, docs: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
        payload, checkpoints = huffman.encode(np.concatenate(parts), lengths, codes)
        counts = [len(x) for x in parts]
        row = [shard, block, sum(counts), docs, counts, payload, checkpoints]
        return pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip(row, BLOCKS)], schema=BLOCKS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, size = TaskContext.get().partitionId(), 0, 0
        docs, parts = [], []
        for batch in batches:
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                docs.append(doc_id)
                parts.append(unpack(packed))
                size += len(parts[-1])
                if size >= BLOCK:
                    yield pack(shard, block, docs, parts)
                    block, size, docs, parts = block + 1, 0, [], []
        if docs:
            yield pack(shard, block, docs, parts)

    return write


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode every text and write the token folder."""
    tokens = keep(token_ids(documents, tokenizer, end_id), "token-ids")
    lengths = huffman.code_lengths(id_counts(tokens))
    codes = huffman.canonical_codes(lengths)
    documents.sparkSession.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{folder}/code")
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(lengths, codes), from_arrow_schema(BLOCKS)).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder: (doc_id, start, n_tokens, ids) per document; start
    counts the ids of all documents before it, ids are little-endian unsigned
    32-bit integers."""
    return _decoded(spark, folder, pa.field("ids", pa.binary()), lambda ids: ids)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As read_token_files, with the ids' crc32 in place of the ids."""
    return _decoded(spark, folder, pa.field("ids_crc32", pa.int64()), zlib.crc32)


def _decoded(spark: SparkSession, folder: str, last: pa.Field, of: Callable[[bytes], object]) -> DataFrame:
    table = huffman.decode_table(np.frombuffer(spark.read.parquet(f"{folder}/code").first()["lengths"], np.uint8))
    blocks = spark.read.schema(from_arrow_schema(BLOCKS)).parquet(f"{folder}/blocks")
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_id", pa.int64()), ("within", pa.int64()), ("n_tokens", pa.int64()), last])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                ids = memoryview(huffman.decode(row["payload"], row["checkpoints"], row["total"], table).astype("<u4").tobytes())
                starts = np.cumsum(counts) - counts
                values = [of(bytes(ids[4 * s:4 * (s + n)])) for s, n in zip(starts.tolist(), row["n_tokens"])]
                columns = [[row["shard"]] * len(counts), [row["block"]] * len(counts), row["doc_ids"], starts, counts, values]
                yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, schema)], schema=schema)

    # One row per shard goes through the unpartitioned window, one per block
    # through the other.
    sizes = blocks.select("shard", "block", "total")
    shards = sizes.groupBy("shard").agg(F.sum("total").alias("ids"))
    shards = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("shard_start"))
    before = F.sum("total").over(Window.partitionBy("shard").orderBy("block")) - F.col("total")
    starts = sizes.withColumn("before", before).join(shards, "shard").select("shard", "block", (F.col("before") + F.col("shard_start")).alias("block_start"))
    documents = blocks.mapInArrow(read, from_arrow_schema(schema)).join(starts, ["shard", "block"])
    return documents.select("doc_id", (F.col("block_start") + F.col("within")).alias("start"), "n_tokens", last.name)


def document_token_checksums(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Write the documents table as token files with the byte-level vocabulary,
    read them back, and return each document's place, length and checksum."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id, folder)
    return token_checksums(spark, folder)
