"""Packing documents into as few fixed-length sequences as possible.

Pieces are dealt into groups by hash and each group is packed best-fit
decreasing. Dual feasible functions give a number of sequences that no packing of
a group can go below. A group that needs no more is certified and left alone, but
for its emptiest sequence. The sequences with gaps of the others are dealt into new
groups of the same size and packed again, until a turn saves none. The same bound
for all pieces ends the packing early.

A null text is an empty document, which has just the end id. Repeated rows are
packed each on its own. Further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.corpus import keep, read_table, texts_of, tokenizer_file
from pricetide.llm.word_tokens import word_tokenizer

GROUP = 20_000  # pieces that one group holds on average
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", pool long, sequence_id long, offset long, open boolean"


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Tokenise every text, add the end id, and cut what is longer than `size`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        library, end = word_tokenizer(tokenizer, False), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], library.encode(batch["text"].tolist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_of(documents).where("doc_id is not null").mapInPandas(run, PIECES)


def fewest(lengths: np.ndarray, size: int) -> int:
    """A lower bound of the number of sequences for pieces of these lengths."""
    return fewest_by_count(np.bincount(lengths, minlength=size + 1), size)


def fewest_by_count(often: np.ndarray, size: int) -> int:
    """The same from how often each length occurs, by dual feasible functions.

    For every threshold t, pieces shorter than t count nothing and those longer
    than size - t a whole sequence. For every k, a piece counts the share of a
    sequence that is left when multiples of 1 / (k + 1) are rounded down to ones
    of 1 / k.
    """
    held = np.arange(size + 1) * often
    thresholds = np.arange(0, size // 2 + 1)
    upto, number = np.cumsum(held), np.cumsum(often)
    middle = upto[size - thresholds] - np.concatenate([[0], upto])[thresholds]
    bounds = number[-1] - number[size - thresholds] + -(-middle // size)
    x, k = np.arange(size + 1)[:, None], np.arange(1, 51)
    whole = (k + 1) * x % size == 0
    shares = np.where(whole, x * k, (k + 1) * x // size * size)  # in units of 1 / (k * size)
    return int(max(bounds.max(), np.max(-(-(often @ shares) // (k * size)))))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence, and the room that each leaves."""
    room: list[int] = []
    having: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by room left
    filled, place = 0, np.empty(len(lengths), np.int64)  # bit r: some sequence has room r
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        fits = filled >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            one = having[left].pop()
            if not having[left]:
                filled ^= 1 << left
        else:
            one, left = len(room), size
            room.append(0)
        room[one] = left - need
        having[left - need].append(one)
        filled |= 1 << (left - need)
        place[k] = one
    return place, np.array(room, np.int64)


def _pack_group(size: int, turn: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = group["length"].to_numpy(np.int64)
        place, room = best_fit(lengths, size)
        pool = int(group["pool"].iloc[0])
        before = group["sequence_id"].nunique() if turn else len(room) + 1
        if len(room) < before:
            order = np.lexsort((np.arange(len(place)), place))
            starts = np.flatnonzero(np.diff(place[order], prepend=-1))
            ahead = np.cumsum(lengths[order]) - lengths[order]
            offsets = np.empty(len(place), np.int64)
            offsets[order] = ahead - np.repeat(ahead[starts], np.diff(starts, append=len(order)))
            group["sequence_id"], group["offset"] = (turn << 56) + (pool << 24) + place, offsets
        room = size - group.groupby("sequence_id")["length"].sum()
        gaps = room[room > 0]
        if len(room) <= fewest(lengths, size):
            gaps = gaps.nlargest(1)
        group["open"] = group["sequence_id"].isin(gaps.index)
        return group

    return pack


def count_sequences(packed: DataFrame) -> int:
    """Every sequence has one piece at its start."""
    return packed.where("offset = 0").count()


def pack_pieces(pieces: DataFrame, size: int, group: int = GROUP, turns: int | None = None) -> DataFrame:
    """Give every piece a sequence and its place there, without gaps. `turns` ends
    the exchange among groups early."""
    pieces = keep(pieces, "pieces")
    often = np.zeros(size + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most `size` rows
        often[r["length"]] = r["count"]
    least, pools, turn, done, closed = fewest_by_count(often, size), int(often.sum()) // group + 1, 0, [], 0
    dealt = pieces.withColumns({"pool": F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(pools)), "sequence_id": F.lit(-1).cast("long"),
                                "offset": F.lit(0).cast("long"), "open": F.lit(True)})
    packed = keep(dealt.groupBy("pool").applyInPandas(_pack_group(size, 0), PLACED), "packed")
    used = count_sequences(packed)
    while pools > 1 and (turns is None or turn + 1 < turns) and closed + used > least:
        done.append(packed.where("not open"))
        shut = count_sequences(done[-1])
        closed, before, left = closed + shut, used - shut, packed.where("open")
        # Whole sequences move, so that a group that saves nothing keeps them.
        turn, pools = turn + 1, left.count() // group + 1
        left = left.withColumn("pool", F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(pools)))
        packed = keep(left.groupBy("pool").applyInPandas(_pack_group(size, turn), PLACED), "repacked")
        used = count_sequences(packed)
        if used == before:
            break
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("pool", "open")


def document_sequences(spark: SparkSession, tables_dir: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack the documents table, tokenised with the lower-case vocabulary."""
    return pack_documents(read_table(spark, tables_dir, "documents"), size, end_id)


def pack_documents(documents: DataFrame, size: int = 4096, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    return pack_pieces(cut_pieces(documents, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id, size), size)
