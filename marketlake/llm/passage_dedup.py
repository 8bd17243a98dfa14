"""Removes every passage of a given length that occurs more than once in a corpus, byte for byte.

All equal strings must meet, but no task can hold a corpus. So each text is cut into tiles:

1. A tile is a run of positions whose strings of the wanted length have the same smallest hash among their
   short pieces, its anchor. Equal strings have equal anchors, wherever they lie.
2. Tiles with an anchor of their own can't repeat. Equal tiles count as one with copies.
3. Where tiles of one anchor differ, they are joined to a text of limited size, and its Burrows-Wheeler
   transform tells which strings repeat (``suffixes.py``).
4. An anchor with too many different tiles for one task is dealt to several. Each then names the strings it
   found once by a hash, and those that another task found too are repeats as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.suffixes import repeated_starts
from marketlake.llm.tables import stored
from marketlake.llm.words import _powers as powers, blocks, mix

#: Texts are hashed in pieces of about so many bytes.
SLICE_BYTES = 1 << 17
_BYTES = mix(np.arange(256, dtype=np.uint64), 5)
_FACTORS = mix(np.arange(64, dtype=np.uint64), 6) | np.uint64(1)


@dataclass(frozen=True)
class Passages:
    """``shortest``: bytes of a passage, 8 at least. ``block``: bytes of tiles that a task joins at a time.
    ``crowd``: bytes of tiles with one anchor that a task joins; more are dealt to several tasks."""

    shortest: int = 400
    block: int = 1 << 19
    crowd: int = 1 << 22

    @property
    def piece(self) -> int:
        """Bytes of the short pieces: a power of two, about a sixth of a passage."""
        return 1 << max(0, (self.shortest // 6).bit_length() - 1)


def slices(column: pa.Array, overlap: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, byte in that row's text, offsets of texts, bytes) of short texts together and long ones in parts.

    Slices are small enough for a processor's cache."""
    for first, offsets, data in blocks(column):
        row = 0
        while row < len(offsets) - 1:
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
            own = data[offsets[row] : offsets[to]]
            if to > row + 1:
                yield first + row, 0, offsets[row : to + 1] - offsets[row], own
            else:
                for at in range(0, max(1, len(own) - overlap), SLICE_BYTES):
                    part = own[at : at + SLICE_BYTES + overlap]
                    yield first + row, at, np.array([0, len(part)]), part
            row = to


def find_tiles(offsets: np.ndarray, data: np.ndarray, how: Passages) -> tuple[np.ndarray, ...]:
    """Tiles of the texts in ``data``: first position, number of positions, anchor, hash of the tile's bytes, and
    whether the anchor occurs in it twice, without which a tile holds no repeat of its own."""
    empty = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    if len(data) < how.shortest:
        return empty
    pieces, size = _BYTES[data], 1
    while size < how.piece:
        pieces, size = pieces[:-size] * _FACTORS[size.bit_length()] + pieces[size:], 2 * size
    pieces = mix(pieces)
    window = how.shortest - how.piece + 1
    least, size = pieces, 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(pieces) - window + 1], least[window - size :])

    change = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= how.shortest
    change[offsets[:-1][long]] += 1
    change[offsets[1:][long] - how.shortest + 1] -= 1
    inside = np.cumsum(change)[: len(least)] > 0
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])))
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(least))
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    if not len(starts):
        return empty
    anchors = least[starts]

    low = np.flatnonzero(pieces <= anchors.max())
    names, name = np.unique(pieces[low], return_inverse=True)
    places = np.sort(name * len(data) + low)
    own = np.searchsorted(names, anchors) * len(data)
    twice = np.searchsorted(places, own + ends - 1 + window) - np.searchsorted(places, own + starts) > 1

    up, down = powers(1 << len(pieces).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(pieces * up[: len(pieces)])))
    prints = mix((sums[ends - 1 + window] - sums[starts]) * down[starts], 3) ^ mix((ends - starts).astype(np.uint64))
    return starts, ends - starts, anchors, prints, twice


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a second key, since ids may repeat or lack."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def _tiles(docs: DataFrame, how: Passages) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, at, offsets, data in slices(batch.column(2), how.shortest - 1):
                starts, n, anchors, prints, twice = find_tiles(offsets, data, how)
                row = np.searchsorted(offsets, starts, "right") - 1
                of = pa.array(first + row)
                yield pa.record_batch([batch.column(0).take(of), batch.column(1).take(of), pa.array(at + starts - offsets[row]), pa.array(n),
                                       pa.array(anchors.view(np.int64)), pa.array(prints.view(np.int64)), pa.array(twice)],
                                      ["doc_id", "text_key", "at", "n", "anchor", "print", "twice"])

    return _keyed(docs).mapInArrow(read, "doc_id long, text_key long, at long, n long, anchor long, print long, twice boolean")


def _cut_tiles(docs: DataFrame, tiles: DataFrame, how: Passages) -> DataFrame:
    """``tiles`` (doc_id, text_key, at, n, anchor, print, copied) with their bytes."""
    wanted = tiles.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key")).agg(F.collect_list(F.struct("at", "n", "anchor", "print", "copied")).alias("tiles"))
    found = _keyed(docs).join(wanted, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_key")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 100):
                texts, lists = batch.slice(first, 100).columns
                own, sizes = lists.flatten(), lists.value_lengths().to_pylist()
                ranges = zip(own.field("at").to_pylist(), own.field("n").to_pylist())
                cuts = [data[a : a + n + how.shortest - 1].to_pybytes() for text, size in zip(texts, sizes) for data in (text.as_buffer(),) for a, n in islice(ranges, size)]
                yield pa.record_batch([own.field("anchor"), own.field("print"), own.field("n"), own.field("copied"), pa.array(cuts, pa.binary())],
                                      ["anchor", "print", "n", "copied", "bytes"])

    return found.select("text", "tiles").mapInArrow(cut, "anchor long, print long, n long, copied boolean, bytes binary").dropDuplicates(["anchor", "print"])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False]))))
    return edges[::2], edges[1::2]


def _repeats(tiles: DataFrame, how: Passages) -> DataFrame:
    """``anchor``, ``print``, ``start`` and ``stop`` of the positions in each of ``tiles`` that start a repeat."""
    sizes = tiles.groupBy("anchor").agg(F.ceil(F.sum(F.length("bytes")) / how.crowd).cast("int").alias("blocks"))
    crowded = stored(sizes.filter("blocks > 1"), "crowded_anchors")
    dealt = tiles.join(crowded, "anchor", "left").withColumn("block", F.pmod(F.col("print"), F.coalesce("blocks", F.lit(1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def close() -> Iterator[pa.RecordBatch]:
            parts = [r["bytes"] for r in held]
            flags, one = repeated_starts(parts, np.array([r["n"] for r in held]), np.array([r["copied"] for r in held]), how.shortest)
            rows = []
            key = lambda i, a: int.from_bytes(blake2b(parts[i][a : a + how.shortest], digest_size=8).digest(), "little", signed=True)
            for i, r in enumerate(held):
                rows += [(r["anchor"], r["print"], a, b, None) for a, b in zip(*(x.tolist() for x in _runs(flags[i])))]
                if r["blocks"]:
                    rows += [(r["anchor"], r["print"], a, a + 1, key(i, a)) for a in np.flatnonzero(~flags[i]).tolist()]
            rows += [(held[i]["anchor"], None, None, None, key(i, a)) for i, a in one.tolist() if held[i]["blocks"]]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor", "print", "start", "stop", "string"])

        for batch in batches:
            for r in batch.to_pylist():
                if held and size >= how.block and (r["anchor"], r["block"]) != last:
                    yield from close()
                    held, size = [], 0
                held.append(r)
                size, last = size + len(r["bytes"]), (r["anchor"], r["block"])
        if held:
            yield from close()

    together = dealt.repartition("anchor", "block").sortWithinPartitions("anchor", "block")
    found = stored(together.mapInArrow(search, "anchor long, print long, start long, stop long, string long"), "repeats")
    # A string has one row for each task that found it, so no group here is large.
    again = found.filter("string is not null").groupBy("anchor", "string").agg(F.count("*").alias("tasks"), F.collect_list(F.struct("print", "start", "stop")).alias("x"))
    linked = again.filter("tasks > 1").select("anchor", F.explode("x").alias("x")).select("anchor", "x.*").filter("print is not null")
    return found.filter("string is null").drop("string").union(linked)


def repeated_passages(docs: DataFrame, how: Passages = Passages()) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``starts``, sorted ranges (start, stop) of the byte positions
    at which a string of ``how.shortest`` bytes starts that also starts elsewhere in ``docs``."""
    tiles = stored(_tiles(docs, how), "tiles")
    anchors = tiles.groupBy("anchor").agg(F.count("*").alias("rows"), F.max("twice").alias("twice"), (F.min("print") != F.max("print")).alias("differ"))
    shared = stored(anchors.filter("rows > 1 or twice").select("anchor", (F.col("twice") | F.col("differ")).alias("search")), "shared_anchors")
    own = stored(tiles.drop("twice").join(shared, "anchor"), "shared_tiles")

    prints = own.filter("search").groupBy("anchor", "print").agg(F.min(F.struct("doc_id", "text_key", "at", "n")).alias("x"), (F.count("*") > 1).alias("copied"))
    texts = stored(_cut_tiles(docs, prints.select("anchor", "print", "x.*", "copied"), how), "tile_texts")
    found = stored(_repeats(texts, how), "found")

    whole = own.filter("not search").select("doc_id", "text_key", F.col("at").alias("start"), (F.col("at") + F.col("n")).alias("stop"))
    parts = own.filter("search").join(found, ["anchor", "print"]).select("doc_id", "text_key", F.col("at") + F.col("start"), F.col("at") + F.col("stop"))
    return whole.union(parts).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("starts"))


def without_passages(docs: DataFrame, how: Passages = Passages()) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes of the text in UTF-8 that no repeated passage covers.

    Every occurrence goes, the first included, also where occurrences overlap. Cuts are made at bytes and may split
    a character. Null texts are empty. Rows with equal or missing ids, and repeated rows, are documents of their own,
    so a repeated row of enough bytes is removed whole. Other columns are ignored."""
    gone = stored(repeated_passages(docs, how).select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key"), "starts"), "passages")
    found = _keyed(docs).join(gone, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_key")), "left")

    def rest(data: bytes, ranges: pa.ListScalar) -> tuple[int, int, int, bytes]:
        if not ranges.is_valid:
            return len(data), 0, 0, data
        starts, stops = ranges.values.field("start").to_numpy(), ranges.values.field("stop").to_numpy() + how.shortest - 1
        new = np.flatnonzero(np.concatenate(([True], starts[1:] > np.maximum.accumulate(stops)[:-1])))
        begins, ends = starts[new].tolist(), np.maximum.reduceat(stops, new).tolist()
        kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)]))
        return len(data), len(data) - len(kept), len(new), kept

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 100):
                docs_of, texts, lists = batch.slice(first, 100).columns
                rows = [rest(t.as_buffer().to_pybytes() if t.is_valid else b"", x) for t, x in zip(texts, lists)]
                yield pa.record_batch([docs_of, *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.select("doc_id", "text", "starts").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
