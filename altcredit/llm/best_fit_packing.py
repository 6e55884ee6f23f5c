"""Best-fit packing of token ids into rows of a fixed length, ready for training.

Documents longer than a row are cut into whole rows and a rest; nothing is
lost.  Pieces are then placed from the longest to the shortest, each into the
open row with the least room that still takes it.  A segment tree over the
amounts of room finds that row in logarithmic time.

Every task packs what it reads in blocks of bounded size, so nothing is
shuffled.  A row holds its ids, where its pieces end, and positions that start
again at each piece.

Defined cases: a null or empty text has the end id only.  Repeated ids and rows
without id are packed like others.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.harmonic_packing import with_end
from altcredit.llm.inputs import read_documents
from altcredit.llm.ngrams import slices
from altcredit.llm.tokens import Encoder, read_tokenizer

ROW_LENGTH = 2048
END_ID = 50256
BLOCK_BYTES = 16_000_000

SCHEMA = ("row_id long, ids binary, segment_ends array<int>, positions binary, doc_ids array<long>, starts array<long>")


class Rooms:
    """Open rows by the room they have left; finds the least room of at least a given size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and row that fit ``size`` best."""
        node = self.leaves + size
        if not self.count[node]:
            # Up to the first right neighbour that has any row, then down to its smallest room.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The row of every piece, with the longest pieces placed first."""
    rooms, row_of, rows = Rooms(capacity), np.zeros(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    placed = []
    for length in lengths[order].tolist():
        found = rooms.take(length)
        if found is None:
            found, rows = (capacity, rows), rows + 1
        room, row = found
        placed.append(row)
        if room > length:
            rooms.put(room - length, row)
    row_of[order] = placed
    return row_of


def _rows(ids: np.ndarray, bounds: np.ndarray, doc_ids: pa.Array, capacity: int, pad_id: int, first_id: int) -> pa.RecordBatch:
    lengths = np.diff(bounds)
    count = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * capacity
    length = np.minimum(capacity, lengths[owner] - start)
    row = best_fit(length, capacity)
    order = np.argsort(row, kind="stable")
    owner, start, length, row = owner[order], start[order], length[order], row[order]
    rows = int(row[-1]) + 1 if len(row) else 0
    first = np.searchsorted(row, np.arange(rows + 1))
    before = np.cumsum(length) - length
    at = before - before[first[:-1]][row]  # in its row
    step = np.arange(length.sum()) - np.repeat(before, length)
    place = np.repeat(row * capacity + at, length) + step
    matrix, positions = np.full(rows * capacity, pad_id, "<u2"), np.zeros(rows * capacity, "<u2")
    matrix[place] = ids[np.repeat(bounds[owner] + start, length) + step]
    positions[place] = step
    lists = pa.array(first.astype(np.int32))
    fixed = lambda values: pa.Array.from_buffers(pa.binary(), rows, [
        None, pa.py_buffer(np.arange(rows + 1, dtype=np.int32) * (2 * capacity)), pa.py_buffer(values.tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array(first_id + np.arange(rows)), fixed(matrix), pa.ListArray.from_arrays(lists, pa.array((at + length).astype(np.int32))), fixed(positions),
         pa.ListArray.from_arrays(lists, doc_ids.take(pa.array(owner))), pa.ListArray.from_arrays(lists, pa.array(start))],
        names=["row_id", "ids", "segment_ends", "positions", "doc_ids", "starts"])


def pack_best_fit(
    documents: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    row_length: int = ROW_LENGTH, end_id: int = END_ID, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row of ``row_length`` ids per result row, filled up with ``end_id``.

    ``ids`` and ``positions`` are unsigned 16-bit, little-endian.
    ``segment_ends`` adds up the lengths of the row's pieces, and ``doc_ids``
    and ``starts`` say which part of which document each one is.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = Encoder(definition.value), TaskContext.get().partitionId() << 40
        if encoder.special >= 2**16 or row_length > 2**16:
            raise ValueError("token ids and positions have to fit 16 bits")
        for batch in batches:
            for part in slices(batch, size=block_bytes):
                ids, bounds = with_end(*encoder.encode(part.column("text")), end_id)
                packed = _rows(ids, bounds, part.column("doc_id"), row_length, end_id, next_id)
                next_id += packed.num_rows
                yield packed

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, SCHEMA)


def training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as packed rows of token ids with segment ends and positions."""
    return pack_best_fit(read_documents(spark, source_dir))
