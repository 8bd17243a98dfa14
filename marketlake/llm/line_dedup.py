"""Removes lines that repeat across a corpus, exactly or nearly.

Each line gets a MinHash signature of its character shingles. Lines that agree in a band of the signature
share a bucket. All pairs of a bucket are decided by exact Jaccard similarity, and union-find over the links
that hold leaves one line of each component: the first by document and position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.components import components
from marketlake.llm.ngram_join import region_links, tiles
from marketlake.llm.tables import stored
from marketlake.llm.words import mix

#: Base of the polynomials that hash shingles.
FACTOR = 0x9E3779B97F4A7C15
#: Bands are dealt into so many parts, which are the smallest units of a shuffle.
PARTS = 4096


@dataclass(frozen=True)
class Fuzzy:
    """Lines are near copies if their shingles have ``percent`` of their union in common.

    At 80 percent, 20 bands of 6 rows bring 99.7 of 100 pairs into a common bucket, at 90 percent all but one
    in a million. ``block``: shingles of one side that a task compares at a time."""

    shingle: int = 5
    percent: int = 80
    bands: int = 20
    rows: int = 6
    block: int = 1_000_000


def split_lines(text: str | None) -> list[tuple[int, str]]:
    """The lines that hold more than blanks, stripped, with their numbers."""
    return [(i, s) for i, line in enumerate((text or "").split("\n")) if (s := line.strip())]


def line_ids(lines: list[str]) -> np.ndarray:
    """A 64-bit hash of each line."""
    return pd.util.hash_array(np.array(lines, object), categorize=False)


def shingles(lines: list[str], size: int, kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the type ``kind`` of all shingles, and where each line's begin.

    A line shorter than a shingle is its only one."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(kind, copy=False)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(sizes)
    grams, kept = np.zeros(len(codes), kind), np.ones(len(codes), bool)
    for j in range(size):
        grams *= kind(FACTOR & np.iinfo(kind).max)
        grams[: max(0, len(codes) - j)] += codes[j:]
        if j:
            kept[ends[sizes > j] - j] = False
    short = np.flatnonzero(sizes < size)
    if len(short):
        grams[ends[short] - sizes[short]] = line_ids([lines[i] for i in short]).astype(kind)
    counts = np.maximum(sizes - size + 1, 1)
    return grams[kept], np.cumsum(counts) - counts


def signatures(lines: list[str], how: Fuzzy) -> np.ndarray:
    """The bands of each line as (lines, bands) hashes."""
    grams, starts = shingles(lines, how.shingle, np.uint32)
    # The low bits of a product depend on low bits alone, so shingles are mixed before odd factors permute them.
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        grams ^= grams >> np.uint32(shift)
        grams *= np.uint32(factor)
    grams ^= grams >> np.uint32(16)
    factors = mix(np.arange(how.bands * how.rows, dtype=np.uint64), 99).astype(np.uint32) | np.uint32(1)
    keys = np.repeat(np.arange(1, how.bands + 1, dtype=np.uint64)[:, None], len(lines), 1)
    for row in range(how.rows):
        least = np.stack([np.minimum.reduceat(grams * f, starts) for f in factors[row :: how.rows]])
        keys = mix(keys ^ least, 7)
    return keys.T


def _places(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``line`` and ``id``, the hash of its text, for every line."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [split_lines(t) for t in part.column(2).to_pylist()]
                if not any(found):
                    continue
                of = pa.array(np.repeat(np.arange(len(part)), [len(x) for x in found]))
                numbers, lines = zip(*(x for one in found for x in one))
                yield pa.record_batch([part.column(0).take(of), part.column(1).take(of), pa.array(numbers, pa.int32()), pa.array(line_ids(list(lines)).view(np.int64))],
                                      ["doc_id", "text_key", "line", "id"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(read, "doc_id long, text_key long, line int, id long")


def packed(rows: np.ndarray) -> pa.RecordBatch:
    """Rows (band, id) as one binary value ``rows`` for each ``part`` of the bands."""
    part = (rows[:, 0] % np.uint64(PARTS)).astype(np.uint16)
    rows = rows[np.argsort(part, kind="stable")]
    sizes = np.bincount(part, minlength=PARTS)
    used = np.flatnonzero(sizes)
    ends = np.concatenate(([0], np.cumsum(sizes[used]) * rows.itemsize * 2)).astype(np.int32)
    values = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(ends), pa.py_buffer(rows)])
    return pa.record_batch([pa.array(used, pa.int32()), values], ["part", "rows"])


def unpacked(values: pa.Array) -> np.ndarray:
    """All rows (band, id) that binary values of ``packed`` hold."""
    return np.frombuffer(b"".join(values.to_pylist()), np.int64).reshape(-1, 2)


def _buckets(docs: DataFrame, how: Fuzzy) -> DataFrame:
    """The ``packed`` rows of every band of every line. A row of its own for each band would cost more than its hash."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 50):
                lines = list({line for t in batch.column(0).slice(at, 50).to_pylist() for _, line in split_lines(t)})
                if lines:
                    bands = signatures(lines, how)
                    held.append(np.stack([bands.ravel(), np.repeat(line_ids(lines), how.bands)], 1))
                    size += bands.size
                if size > 1_000_000:
                    yield packed(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield packed(np.concatenate(held))

    return docs.select("text").mapInArrow(read, "part int, rows binary")


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``id`` and ``line_text`` for ``places`` (doc_id, text_key, line, id)."""
    wanted = places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("line", "id")).alias("lines"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = [], []
            for text, lines in zip(batch.column(0), batch.column(1).to_pylist()):
                parts = text.as_py().split("\n")
                for x in lines:
                    if x["line"] < len(parts):
                        ids.append(x["id"])
                        texts.append(parts[x["line"]].strip())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], ["id", "line_text"])

    return docs.filter("text is not null").join(wanted.hint("merge"), ["doc_id", "text_key"]).select("text", "lines").mapInArrow(read, "id long, line_text string").dropDuplicates(["id"])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; for short arrays faster than NumPy's own."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _regions(buckets: DataFrame) -> DataFrame:
    """``pivot`` and ``member`` for the lines of every bucket of ``_buckets`` that holds different ones.

    The smallest id of a bucket is its pivot. A task keeps each line of a bucket once, however often it comes."""
    def once(rows: np.ndarray) -> np.ndarray:
        rows = rows[:, np.lexsort(rows[::-1])]
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:, 1:] != rows[:, :-1]).any(0)
        return rows[:, new]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, kept = [np.zeros((2, 0), np.int64)], 0, 0
        for batch in batches:
            held.append(unpacked(batch.column(0)).T)
            size += held[-1].shape[1]
            if size > 2 * kept + 4_000_000:
                held = [once(np.hstack(held))]
                size = kept = held[0].shape[1]
        rows = np.hstack(held)
        rows = rows[:, np.argsort(rows[0])]
        # Most buckets hold one line; only the others need a full sort.
        same = np.zeros(rows.shape[1] + 1, bool)
        same[1:-1] = rows[0, 1:] == rows[0, :-1]
        band, own = once(rows[:, same[:-1] | same[1:]])
        first = np.flatnonzero(np.diff(band, prepend=~band[:1]))
        sizes = np.diff(np.append(first, len(band)))
        pivots, crowded = np.repeat(own[first], sizes), np.repeat(sizes > 1, sizes)
        table = pa.table({"pivot": pivots[crowded], "member": own[crowded]})
        yield from table.to_batches(100_000)

    return buckets.repartition("part").select("rows").mapInArrow(meet, "pivot long, member long").distinct()


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows of tiles (pivot, left, right, ...), many whole tiles at a time, and where each tile ends."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([table.column(c).to_numpy() for c in ("pivot", "left", "right")])
        ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        if len(ends):
            yield table.slice(0, ends[-1]), ends
        rest = table.slice(ends[-1] if len(ends) else 0)
    if rest is not None and len(rest):
        yield rest, np.array([len(rest)])


def _links(members: DataFrame, how: Fuzzy) -> DataFrame:
    """Links ``a``, ``b`` of each tile of ``members`` (pivot, left, right, member, side, line_text).

    Most tiles hold two lines, so a task takes many at once and makes the shingles of each line one time."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_tiles(batches):
            ids, side, pivots = (table.column(c).to_numpy() for c in ("member", "side", "pivot"))
            _, first, line = np.unique(ids, return_index=True, return_inverse=True)
            lines, sets, links = table.column("line_text").take(pa.array(first)).to_pylist(), [], []
            for at in range(0, len(lines), 500):
                grams, starts = shingles(lines[at : at + 500], how.shingle)
                sets += [distinct(own) for own in np.split(grams, starts[1:])]
            for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
                if b - a == 2:
                    # One of the two is the pivot.
                    one, two = sets[line[a]], sets[line[a + 1]]
                    both = np.sort(np.concatenate((one, two)))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    if 100 * shared >= how.percent * (len(both) - shared):
                        links.append((int(ids[a]), int(ids[a + 1])))
                elif b - a > 2:
                    pivot = int(np.flatnonzero(ids[a:b] == pivots[a])[0])
                    links += region_links(ids[a:b], [sets[i] for i in line[a:b].tolist()], side[a:b].copy(), pivot, how.percent)
            one, two = zip(*links) if links else ((), ())
            yield pa.record_batch([pa.array(one, pa.int64()), pa.array(two, pa.int64())], ["a", "b"])

    key = ["pivot", "left", "right"]
    return members.select(*key, "member", "side", "line_text").repartition(*key).sortWithinPartitions(*key).mapInArrow(join, "a long, b long")


def repeated_lines(docs: DataFrame, how: Fuzzy = Fuzzy()) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``lines``, the numbers of the lines to remove, for documents
    that have any.

    Lines are compared without outer blanks; blank lines are never removed. Lines of rows without a
    doc_id are left alone; rows that repeat both doc_id and text are treated as one document, different texts
    with one doc_id as several. Equal lines are told by a 64-bit hash. Other columns are ignored."""
    docs = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    places = stored(_places(docs), "line_places")
    lines = stored(places.groupBy("id").agg(F.min(F.struct("doc_id", "text_key", "line")).alias("x"), F.count("*").alias("n")).select("id", "x.*", "n"), "distinct_lines")

    # Buckets with the same pivot are one region.
    regions = stored(_regions(_buckets(docs, how)), "line_regions")
    wanted = regions.select(F.col("member").alias("id")).distinct()
    texts = stored(_texts(docs, lines.join(wanted, "id").select("doc_id", "text_key", "line", "id")).withColumnRenamed("id", "member"), "line_texts")

    inside = regions.join(texts.select("member", F.length("line_text").alias("n")), "member")
    links = _links(tiles(inside, how.block).join(texts, "member"), how)
    roots = components(links).withColumnRenamed("node", "id")

    grouped = lines.join(roots, "id", "left").filter("n > 1 or root is not null").select("id", "doc_id", "text_key", "line", F.coalesce("root", "id").alias("root"))
    keepers = grouped.groupBy("root").agg(F.min(F.struct("doc_id", "text_key", "line")).alias("kept"))
    fate = stored(grouped.select("id", "root").join(keepers, "root").select("id", "kept"), "line_fates")
    gone = places.join(fate, "id").filter(F.struct("doc_id", "text_key", "line") != F.col("kept"))
    return gone.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))


def without_repeats(docs: DataFrame, how: Fuzzy = Fuzzy()) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed``, their number; other columns stay."""
    gone = stored(repeated_lines(docs, how), "removed_lines")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("of_text"))
    found = rows.join(gone.hint("merge"), (F.col("of_doc") == F.col("doc_id")) & (F.col("of_text") == F.col("text_key")), "left")
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda x, i: ~F.array_contains("lines", i)), "\n")
    return found.select(*(F.when(F.col("lines").isNull(), text).otherwise(kept).alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c)
                          for c in docs.columns if c != "n_removed"), F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"))
