"""Pack token ids into full sequences by classes of length.

A document of more than a half of a sequence is in class 1, one of more than a
third in class 2, and so on: a sequence holds as many documents as its class's
number.  The room that they leave is filled with pieces cut from other documents:
the ends of those longer than a sequence, short ones of no class, and those left
over in their class.  Where these are too few, the emptiest sequences are taken
apart again to fill the others.  So sequences need no padding, and a document that
fits into one sequence lies whole in it, unless it serves to fill.

Every task fills its own sequences while it reads, so nothing is shuffled and a
task keeps less than one open sequence.  What is left at its end goes into
shorter sequences whose lengths are powers of two.

Defined cases: a null or empty text has the end id only.  Repeated ids and rows
without id are packed like others.  An empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altcredit.llm.inputs import read_documents
from altcredit.llm.ngrams import slices
from altcredit.llm.tokens import Encoder, read_tokenizer

CAPACITY = 2048
#: Documents in a sequence of the last class; shorter ones only fill.
CLASSES = 16
END_ID = 1
SLICE_BYTES = 16_000_000

#: Part of a document; ``at`` is where its ids begin among those at hand.
PIECE = np.dtype([("doc_id", "i8"), ("no_id", "?"), ("doc_tokens", "i8"), ("start", "i8"), ("length", "i8"), ("at", "i8")])
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents with ``end_id`` after each."""
    return np.insert(ids, bounds[1:], end_id).astype("<u4"), bounds + np.arange(len(bounds))


def document_pieces(bounds: np.ndarray, doc_ids: np.ndarray, no_id: np.ndarray, capacity: int) -> np.ndarray:
    """Every document as one piece, or as whole sequences and an end if it is longer than one."""
    lengths = np.diff(bounds)
    count = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * capacity
    pieces = np.zeros(len(owner), PIECE)
    for name, values in zip(PIECE.names, (doc_ids[owner], no_id[owner], lengths[owner], start, np.minimum(capacity, lengths[owner] - start), bounds[owner] + start)):
        pieces[name] = values
    return pieces


def class_sequences(pieces: np.ndarray, capacity: int, classes: int) -> np.ndarray:
    """The sequence of each piece, or -1 for those that fill the room left; these are enough to fill it all."""
    number = capacity // pieces["length"]
    number[(number > classes) | ((pieces["start"] > 0) & (pieces["length"] < capacity))] = 0
    sequence, used = np.full(len(pieces), -1), 0
    for size in range(1, classes + 1):
        members = np.flatnonzero(number == size)
        members = members[: len(members) // size * size]
        sequence[members] = used + np.arange(len(members)) // size
        used += len(members) // size
    held = sequence >= 0
    room = capacity - np.bincount(sequence[held], pieces["length"][held], used).astype(np.int64)
    lacking = room.sum() - pieces["length"][~held].sum()
    if lacking > 0:  # each sequence taken apart gains its whole length: its documents fill, its own room goes
        apart = np.zeros(used, bool)
        apart[np.argsort(-room, kind="stable")[: -(-lacking // capacity)]] = True
        sequence[held] = np.where(apart[sequence[held]], -1, (np.cumsum(~apart) - 1)[sequence[held]])
    return sequence


def cut_at(pieces: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``pieces``, laid end to end, cut where an edge falls inside one; also where each part starts."""
    ends = np.cumsum(pieces["length"])
    marks = np.union1d(np.concatenate([[0], ends]), edges)
    marks = marks[marks <= (ends[-1] if len(ends) else 0)]
    owner = np.searchsorted(ends, marks[:-1], "right")
    parts = pieces[owner]
    into = marks[:-1] - (ends - pieces["length"])[owner]
    parts["start"] += into
    parts["at"] += into
    parts["length"] = np.diff(marks)
    return parts, marks[:-1]


class Packer:
    """Packs pieces as they come and keeps what doesn't fill a sequence yet."""

    def __init__(self, capacity: int, classes: int, first_id: int):
        self.capacity, self.classes, self.next_id = capacity, classes, first_id
        self.pieces, self.ids = np.zeros(0, PIECE), np.zeros(0, "<u4")

    def add(self, pieces: np.ndarray, ids: np.ndarray, last: bool = False) -> pa.RecordBatch:
        """Take pieces in and return those of full sequences (of all, if these are the last)."""
        kept = len(self.pieces)
        pieces["at"] += len(self.ids)
        pieces, ids = np.concatenate([self.pieces, pieces]), np.concatenate([self.ids, ids])
        sequence = np.full(len(pieces), -1)
        sequence[kept:] = class_sequences(pieces[kept:], self.capacity, self.classes)
        held = sequence >= 0
        order = np.argsort(sequence[held], kind="stable")
        whole, own = pieces[held][order], sequence[held][order]
        used = np.bincount(own, whole["length"]).astype(np.int64) if len(own) else np.zeros(0, np.int64)
        before = np.cumsum(whole["length"]) - whole["length"]
        offset = before - before[np.searchsorted(own, own)]

        fill = pieces[~held]
        left = int(fill["length"].sum()) - int((self.capacity - used).sum())
        lengths = [self.capacity] * (left // self.capacity)
        if last:  # powers of two, the largest first
            lengths += [1 << b for b in range(self.capacity.bit_length(), -1, -1) if left % self.capacity >> b & 1]
        edges = np.concatenate([[0], np.cumsum(np.concatenate([self.capacity - used, np.array(lengths, np.int64)]))]).astype(np.int64)
        parts, at = cut_at(fill, edges)
        done = at < edges[-1]
        room = np.searchsorted(edges, at[done], "right") - 1
        filled = np.concatenate([used, np.zeros(len(lengths), np.int64)])[room] + at[done] - edges[room]

        placed = np.concatenate([whole, parts[done]])
        number, offset = np.concatenate([own, room]), np.concatenate([offset, filled]).astype(np.int64)
        order = np.lexsort((offset, number))
        placed, number, offset = placed[order], number[order], offset[order]
        values, bounds = gather(placed, ids)
        self.ids, ends = gather(parts[~done], ids)
        self.pieces = parts[~done]
        self.pieces["at"] = ends[:-1]
        sequence_id = self.next_id + number
        self.next_id += len(edges) - 1
        binary = pa.Array.from_buffers(pa.binary(), len(placed), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(values.tobytes())])
        column = lambda name: pa.array(np.ascontiguousarray(placed[name]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(placed["doc_id"]), mask=np.ascontiguousarray(placed["no_id"])), column("start"), column("length"),
             column("doc_tokens"), pa.array(sequence_id), pa.array(offset), binary],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def gather(pieces: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces end to end, and their bounds."""
    bounds = np.concatenate([[0], np.cumsum(pieces["length"])]).astype(np.int64)
    return ids[np.repeat(pieces["at"] - bounds[:-1], pieces["length"]) + np.arange(bounds[-1])], bounds


def pack_by_class(
    documents: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, classes: int = CLASSES, end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: the document's part, its place in a sequence, and its ids (unsigned 32-bit, little-endian).

    ``tokenizer`` is the path of a byte-level tokenizer's definition, read
    here and sent to the tasks.  ``capacity`` is a power of two.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        packer = Packer(capacity, classes, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                ids, bounds = with_end(*encoder.encode(part.column("text")), end_id)
                doc = part.column("doc_id")
                doc_ids, no_id = doc.fill_null(0).to_numpy(), doc.is_null().to_numpy(zero_copy_only=False)
                yield packer.add(document_pieces(bounds, doc_ids, no_id, capacity), ids)
        yield packer.add(np.zeros(0, PIECE), np.zeros(0, "<u4"), last=True)

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every part of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_by_class(read_documents(spark, source_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
