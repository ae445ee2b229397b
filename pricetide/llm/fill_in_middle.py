"""Fill-in-the-middle documents, moved byte by byte in whole batches.

A text is cut twice between words, and its middle moves to the end, so that a
model learns to fill gaps. Cuts are found for all texts of a batch at once. Where
the shift between old and new place changes, the change goes into an array; its
running sum is every byte's shift, and one scatter writes all new texts.
restore_texts() finds the marks and gathers the bytes back the same way.

Null and empty texts stay as they are, and so do texts that hold a mark already.
Repeated rows are cut alike, a null doc_id counts as an empty one, and further
columns are ignored.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.corpus import read_table, texts_of

MARK = np.array([list(b"<P>"), list(b"<M>"), list(b"<S>")], np.uint8)  # before prefix, middle and suffix
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = FORMS = ["plain", "psm", "spm"]
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTES = 4 << 20  # texts worked on at once; a longer text is worked on alone


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts and the last ends."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.empty(0, np.uint8)
    return data, starts - starts[0]


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of some megabytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // BYTES
    for rows in np.split(np.arange(len(run)), np.flatnonzero(np.diff(run)) + 1):
        if len(rows):
            yield batch.slice(rows[0], len(rows))


def _marks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every mark's place, its text and which of the three it is."""
    at = np.flatnonzero(data[:-2] == MARK[0, 0]) if len(data) > 2 else np.empty(0, np.int64)
    at = at[data[at + 2] == MARK[0, 2]]
    kind = (data[at + 1][:, None] == MARK[:, 1]) @ np.array([1, 2, 3]) - 1
    at, kind = at[kind >= 0], kind[kind >= 0]
    row = np.searchsorted(starts, at, "right") - 1
    whole = at + 3 <= starts[row + 1]
    return at[whole], row[whole], kind[whole]


def _shifts(starts: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    """The shift of each of `size` bytes, from that of every piece. An empty
    piece starts where the next one does, whose shift then counts."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts.ravel(), np.diff(shift.ravel(), prepend=0))
    return np.cumsum(change[:-1])


def _cuts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text its units (words with the blanks before them, and blanks at the
    end) and words; the end of every word, and each text's first of them."""
    filled, (first, end) = ~BLANK[data], (starts[:-1], starts[1:])
    ends = filled.copy()
    ends[:-1] &= ~filled[1:]
    last = end[end > first] - 1
    ends[last] = filled[last]
    ends = np.flatnonzero(ends) + 1
    head = np.searchsorted(ends, first, "right")
    words = np.searchsorted(ends, end, "right") - head
    units = words.copy()
    units[end > first] += ~filled[last]
    return units, words, np.append(ends, 0), head


def _move(ids: list[int | None], texts: pa.Array, seed: int, percent: int, suffix_first: int) -> list:
    data, starts = _bytes_of(texts)
    units, words, ends, head = _cuts(data, starts)
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in ids)
    draws = np.array([struct.unpack(">4I", d[:16]) for d in digests], np.int64)
    cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
    inside = ends[np.minimum(head[:, None] + np.maximum(cuts, 1) - 1, len(ends) - 1)]
    first, end = starts[:-1], starts[1:]
    places = np.where(cuts == 0, first[:, None], np.where(cuts <= words[:, None], inside, end[:, None]))
    form = np.where(draws[:, 3] % 100 < suffix_first, 2, 1)
    form[(draws[:, 2] % 100 >= percent) | (first == end)] = 0
    form[_marks(data, starts)[1]] = 0
    moved = form > 0
    pieces = np.column_stack([first, places])  # where prefix, middle and suffix start
    prefix, middle, suffix = np.diff(np.column_stack([pieces, end]), axis=1).T
    new = np.concatenate([[0], np.cumsum(end - first + MARK.size * moved)])
    target = np.where((form == 1)[:, None], np.column_stack([0 * prefix, prefix + suffix + 6, prefix + 3]), np.column_stack([suffix + 3, suffix + prefix + 6, 0 * suffix]))
    target += new[:-1, None] + 3
    target[~moved] = (pieces - first[:, None] + new[:-1, None])[~moved]
    out = np.empty(new[-1], np.uint8)
    out[np.arange(len(data)) + _shifts(pieces, target - pieces, len(data))] = data
    out[target[moved][:, :, None] - 3 + np.arange(3)] = MARK
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    count = lambda a, b: pa.array(chars[b] - chars[a], pa.int64(), mask=~moved)
    return [pa.array(units, pa.int64()), pa.array(np.array(FORMS)[form], pa.string()), count(first, places[:, 0]), count(places[:, 0], places[:, 1]), _texts(out, new)]


def _restore(form: pa.Array, texts: pa.Array) -> pa.Array:
    data, starts = _bytes_of(texts)
    moved = np.array([f in FORMS[1:] for f in form.to_pylist()], bool)
    at, row, kind = _marks(data, starts)
    at, row, kind = at[moved[row]], row[moved[row]], kind[moved[row]]
    # Where prefix, middle and suffix lie, and where each ends: at the next mark or the text's end.
    lie, stop = np.repeat(starts[:-1, None], 3, axis=1), np.repeat(starts[:-1, None], 3, axis=1)
    stop[:, 0] = np.where(moved, stop[:, 0], starts[1:])
    lie[row, kind] = at + 3
    following = np.append(row[1:] == row[:-1], False)
    stop[row, kind] = np.where(following, np.append(at[1:], 0), starts[row + 1])
    sizes = stop - lie
    places = np.concatenate([[0], np.cumsum(sizes.ravel())])
    target = places[:-1].reshape(-1, 3)
    out = data[np.arange(places[-1]) + _shifts(target, lie - target, places[-1])]
    return _texts(out, places[::3])


def move_middles(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) per document.

    `percent` of the documents are cut, `suffix_first` percent of these start with
    their suffix. The draws depend on seed and doc_id only. n is the number of
    units between which cuts may fall; the counts are null for uncut texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, "text"):
                columns = _move(part.column("doc_id").to_pylist(), part.column("text"), seed, percent, suffix_first)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return texts_of(documents).mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(moved: DataFrame) -> DataFrame:
    """Adds `restored`, the text that form and output were made from, to the
    columns of move_middles()."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, "output"):
                yield part.append_column("restored", _restore(part.column("form"), part.column("output")))

    columns = moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")
    return columns.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, restored string")


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts of every document, with digests of the new and the restored text."""
    both = restore_texts(move_middles(read_table(spark, tables_dir, "documents")))
    return both.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
