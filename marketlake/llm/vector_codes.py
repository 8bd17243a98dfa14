"""Product quantisation of embedding vectors in whole numbers.

A vector is cut into equal parts and each part replaced by the index of its nearest codebook entry.
The codebooks are trained on all vectors by a fixed number of k-means rounds. Every sum is taken over
integers, so the result doesn't depend on how Spark deals out the rows.

Most parts keep their entry from round to round, and bounds tell so without comparing them with every
entry: a part remembers how far its own entry and the nearest other one were, and in which rounds that
was measured. The codebooks of all rounds are kept, so the bound moves by the net way an entry has gone
since then, which is at most the sum of its steps (norm-of-sum bounds, Newling and Fleuret 2016). Only
parts whose bounds overlap are compared with every entry again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.tables import Versions, stored

#: What a part remembers: its entry, the distances to it and to the nearest other one, and their rounds.
STATE = np.dtype([("entry", "u1"), ("own_round", "u1"), ("other_round", "u1"), ("own", "f4"), ("other", "f4")])
ROWS = "vec_id long, label string, numbers binary, state binary, sums array<long>"
#: Squared distances of whole vectors stay below 2**63 for components up to this size.
LIMIT = 1 << 27


@dataclass(frozen=True)
class Quantiser:
    """``scale``: components are multiplied by it and rounded down. Up to 256 ``entries``, 255 ``rounds``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows ``x`` the index of the nearest entry of ``book``, ties to the lower one, its squared
    distance, and that of the nearest other one (infinite if there is none)."""
    far = np.stack([((x - e) ** 2).sum(1) for e in book], 1)
    entry = far.argmin(1)
    own = far[np.arange(len(x)), entry]
    rest = far.astype(float)
    rest[np.arange(len(x)), entry] = np.inf
    return entry, own, rest.min(1)


class Bounds:
    """Decides which parts may have a new nearest entry, from the codebooks of all rounds so far."""

    def __init__(self, history: list[np.ndarray]):
        self.book, now = history[-1], history[-1].astype(float)
        # Net way of each entry since each round, and the longest way of any other entry.
        self.moved = np.stack([np.sqrt(((now - old) ** 2).sum(-1)) for old in history])
        others = np.where(np.eye(now.shape[1], dtype=bool), 0, self.moved[:, :, None, :])
        self.others_moved, self.round = others.max(-1), len(history) - 1

    def update(self, x: np.ndarray, part: int, state: np.ndarray) -> None:
        """Bring the ``state`` of one part of rows ``x`` up to the latest codebook."""
        book, entry = self.book[part], state["entry"]
        floor = state["other"] - self.others_moved[state["other_round"], part, entry]
        own = state["own"] + self.moved[state["own_round"], part, entry]
        # float32 keeps 24 bits: the margin covers all rounding, and a tie is always compared again.
        unsure = np.flatnonzero(~(own * (1 + 1e-5) + 1e-3 < floor * (1 - 1e-5)))
        exact = np.sqrt(((x[unsure] - book[entry[unsure]]) ** 2).sum(1).astype(float))
        state["own"][unsure], state["own_round"][unsure] = exact, self.round
        again = unsure[~(exact * (1 + 1e-5) + 1e-3 < floor[unsure] * (1 - 1e-5))]
        if len(again):
            found, own, other = nearest(x[again], book)
            state["entry"][again], state["own"][again], state["other"][again] = found, np.sqrt(own.astype(float)), np.sqrt(other)
            state["own_round"][again] = state["other_round"][again] = self.round


def whole_numbers(vectors: DataFrame, how: Quantiser, id_column: str, vector: str, label: str) -> DataFrame:
    """``ROWS`` of the usable vectors as 32-bit integers, without bounds yet."""
    usable = vectors.select(F.col(f"`{id_column}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("string").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
    usable = usable.filter(F.col("v").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            numbers = np.floor(column.flatten().to_numpy() * how.scale)
            if len(numbers) and np.abs(numbers).max() > LIMIT:
                raise ValueError(f"components are limited to {LIMIT // how.scale}")
            ends = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))
            rows = [numbers[a:b].astype("<i4").tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            empty = pa.nulls(len(batch))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(rows, pa.binary()), empty.cast(pa.binary()), empty.cast(pa.list_(pa.int64()))],
                                  ["vec_id", "label", "numbers", "state", "sums"])

    return usable.mapInArrow(read, ROWS)


def first_entries(rows: DataFrame, how: Quantiser) -> np.ndarray:
    """The codebooks to start with, (parts, entries, width): the parts of the vectors of smallest id."""
    ids = rows.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(how.entries).withColumnRenamed("vec_id", "first_id")
    first = rows.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("first_id"))).groupBy("vec_id").agg(F.min("numbers").alias("numbers"))
    found = [np.frombuffer(r.numbers, "<i4").astype(np.int64) for r in first.orderBy(F.asc_nulls_last("vec_id")).collect()]
    if len({len(v) for v in found}) > 1 or (found and len(found[0]) % how.parts):
        raise ValueError(f"vectors must be of one length that {how.parts} divides")
    return np.stack(found).reshape(len(found), how.parts, -1).swapaxes(0, 1) if found else np.zeros((how.parts, 0, 0), np.int64)


def assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` with their state after the latest codebook, and one more row for each task that holds the
    ``sums`` of all parts of each entry and their number."""
    parts, entries, width = history[-1].shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, sums = Bounds(history), np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            raw = batch.column("numbers").to_pylist()
            if any(len(v) != 4 * parts * width for v in raw):
                raise ValueError(f"vectors must all have {parts * width} components")
            x = np.frombuffer(b"".join(raw), "<i4").astype(np.int64).reshape(-1, parts, width)
            if batch.column("state").null_count:
                state = np.zeros((len(x), parts), STATE)
                state["own"] = np.inf
            else:
                state = np.frombuffer(b"".join(batch.column("state").to_pylist()), STATE).reshape(-1, parts).copy()
            for p in range(parts):
                bounds.update(x[:, p], p, state[:, p])
                sums[p, :, width] += np.bincount(state["entry"][:, p], minlength=entries)
                for d in range(width):
                    sums[p, :, d] += np.bincount(state["entry"][:, p], x[:, p, d], entries).astype(np.int64)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), batch.column("numbers"), pa.array([s.tobytes() for s in state], pa.binary()),
                                   pa.nulls(len(x), pa.list_(pa.int64()))], ["vec_id", "label", "numbers", "state", "sums"])
        yield pa.RecordBatch.from_pylist([{"sums": sums.ravel().tolist()}], pa.schema([
            ("vec_id", pa.int64()), ("label", pa.string()), ("numbers", pa.binary()), ("state", pa.binary()), ("sums", pa.list_(pa.int64()))]))

    return rows.filter("sums is null").mapInArrow(step, ROWS)


def moved_entries(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook whose entries are the rounded-down means of their parts; unused entries stay."""
    parts, entries, width = book.shape
    cells = rows.filter("sums is not null").select(F.posexplode("sums").alias("cell", "x")).groupBy("cell").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("x"))
    totals = {r.cell: int(r.x) for r in cells.collect()}
    new = book.reshape(-1, width).copy()
    for entry in range(len(new)):
        *total, used = (totals[entry * (width + 1) + d] for d in range(width + 1))
        if used:
            new[entry] = [t // used for t in total]
    return new.reshape(book.shape)


def compress(vectors: DataFrame, how: Quantiser = Quantiser(), id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label`` (as text), ``code`` (one byte per part) and ``error`` (squared distance between the
    vector and what its code stands for, both scaled) of every usable vector, and the codebooks.

    Vectors that are null, empty or hold a null or non-finite component are left out. Repeated rows are each
    coded. Of repeated ids the smallest vector may start a codebook; rows without an id start one only where
    ids run out. Fewer vectors than ``entries`` give smaller codebooks, none give an empty table. Vectors of
    different lengths raise an error. Other columns are ignored.

    Each round reads the vectors with their bounds and writes them anew, without a shuffle; only the sums
    of entries, whose number is fixed, come together. The table of the round before is then removed."""
    versions = Versions(vectors.sparkSession, "vectors")
    rows = versions.store(whole_numbers(vectors, how, id_column, vector, label))
    history = [first_entries(rows, how)]
    if history[0].size:
        for _ in range(how.rounds):
            rows = versions.store(assigned(rows, history))
            history.append(moved_entries(rows, history[-1]))
        rows = versions.store(assigned(rows, history))
    book = history[-1]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<i4").astype(np.int64).reshape(len(batch), book.shape[0], -1)
            codes = np.frombuffer(b"".join(batch.column(3).to_pylist()), STATE).reshape(len(batch), -1)["entry"]
            error = ((x - book[np.arange(len(book)), codes]) ** 2).sum((1, 2)) if len(batch) else np.zeros(0, np.int64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["vec_id", "label", "code", "error"])

    coded = rows.filter("sums is null").select("vec_id", "label", "numbers", "state").mapInArrow(finish, "vec_id long, label string, code binary, error long")
    return coded, book


def decode(codes: list[bytes], book: np.ndarray, how: Quantiser = Quantiser()) -> np.ndarray:
    """The vectors that ``codes`` stand for."""
    chosen = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, len(book))
    return (book[np.arange(len(book)), chosen].reshape(len(codes), -1) + 0.5) / how.scale


def digest(book: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the sum of ``error`` over all rows of an equal label; nulls are one label."""
    sums = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
