"""Exact Jaccard join of documents on word shingles, as a metric-space join.

Jaccard distance obeys the triangle inequality, so pivots can cut the space into regions. Most documents
are at distance 1 from most pivots, which the usual cells can't separate; regions are therefore built
from the shingles themselves:

1. Every document lists its smallest shingle hashes, so many that two similar documents must share a given
   number of them. Counting how many documents list a shingle allows a second, better order, rare shingles
   first: each document keeps only so many of those that similar documents still share one. The smallest
   document id that keeps a shingle is the pivot of all that keep it. A document lies in the region of every
   pivot it meets so, and is replicated to each; each similar pair meets in at least one region.
2. In a region, members are laid out by their exact distance to the pivot. Those within the allowed
   distance are linked to it. Of the rest, each in turn becomes the pivot of what remains, and by the
   triangle inequality needs comparing only with a window of similar distance to the region's pivot.
3. A region too large for one task is cut into blocks, and each pair of blocks is joined on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from marketlake.llm.components import components
from marketlake.llm.tables import stored
from marketlake.llm.words import mix, shingle_sets


@dataclass(frozen=True)
class Similarity:
    """``percent``: least intersection per union. ``spare``: part of a set listed beyond what one common
    shingle takes; more of it costs more rows and leaves fewer candidates. ``block``: shingles of one side
    that a task joins at a time."""

    shingle: int = 5
    percent: int = 80
    spare: float = 0.05
    block: int = 1_000_000

    def needed(self, n: int) -> int:
        """The least size of a set similar to one of ``n`` shingles, and the least that both share."""
        return (self.percent * n + 99) // 100

    def listed(self, n: int) -> int:
        """Shingles that a set of ``n`` lists: similar sets share ``1 + spare`` of the smaller one's."""
        return n - self.needed(n) + max(1, int(self.spare * n))

    def kept(self, n: int) -> int:
        """Of those, how many are enough in any order to meet every similar set."""
        return self.listed(n) - max(1, int(self.spare * self.needed(n))) + 1


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)))


def _prefixes(docs: DataFrame, how: Similarity) -> DataFrame:
    """``doc_id``, the set's size ``n``, two hashes of the whole set, its ``listed`` shingles and how many to keep."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, listed = [], [], [], []
            for own in shingle_sets(batch.column(1), how.shingle):
                sizes.append(len(own))
                one.append(np.add.reduce(mix(own, 11)))
                two.append(np.add.reduce(mix(own, 12)))
                listed.append(own[: how.listed(len(own))] if len(own) else own)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
                                   _lists(listed), pa.array([how.kept(n) for n in sizes], pa.int64())], ["doc_id", "n", "one", "two", "listed", "keep"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n long, one long, two long, listed array<long>, keep long")


def _regions(prefixes: DataFrame) -> DataFrame:
    """``pivot`` and ``member``, once for every region a document lies in."""
    one = prefixes.filter("n > 0 and doc_id is not null").groupBy("one", "two").agg(F.min(F.struct("doc_id", "listed", "keep")).alias("x"))
    listed = one.select(F.col("x.doc_id").alias("member"), (F.size("x.listed") - F.col("x.keep")).alias("over"), F.explode("x.listed").alias("shingle"))
    shared = listed.join(listed.groupBy("shingle").agg(F.count("*").alias("members")).filter("members > 1"), "shingle")
    # Shingles of one document alone come first and meet nobody: only the common end of the list may go.
    from_end = F.row_number().over(W.partitionBy("member").orderBy(F.desc("members"), F.desc("shingle")))
    kept = stored(shared.withColumn("from_end", from_end).filter("from_end > over").select("member", "shingle"), "kept")
    pivots = kept.groupBy("shingle").agg(F.min("member").alias("pivot"), F.count("*").alias("members")).filter("members > 1")
    return kept.join(pivots, "shingle").select("pivot", "member").distinct()


def _sets(docs: DataFrame, how: Similarity) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part.column(0), _lists(list(shingle_sets(part.column(1), how.shingle)))], ["member", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(read, "member long, shingles array<long>")


def region_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, pivot: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar members of a region; a spanning set, not every pair.

    ``side``: 0 and 1 for the members of two blocks, of which only pairs across are sought, 2 for all.
    ``pivot``: index of the region's pivot."""
    sizes = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(int(tokens.max()) + 1, np.int64)

    def shared(own: np.ndarray, flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
        mark[own] = 1
        found = np.add.reduceat(mark[flat], begins)
        mark[own] = 0
        return found

    similar = lambda both, a, b: 100 * both >= percent * (a + b - both)
    both = shared(tokens[starts[pivot] : starts[pivot + 1]], tokens, starts[:-1])
    away = 1 - both / (sizes + sizes[pivot] - both)
    near = similar(both, sizes, sizes[pivot])
    links = [(int(ids[pivot]), int(ids[i])) for i in np.flatnonzero(near) if i != pivot]
    if near.all():
        return links

    order = np.argsort(away, kind="stable")
    tokens = np.concatenate([tokens[starts[i] : starts[i + 1]] for i in order])
    ids, sizes, side, away, near = ids[order], sizes[order], side[order], away[order], near[order]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    reach = 1 - percent / 100 + 1e-9
    root = np.arange(len(ids))
    for i in np.flatnonzero(~near).tolist():
        # Members before i that are not near the pivot have been compared with i already.
        a, b = np.searchsorted(away, (away[i] - reach, away[i] + reach)).tolist()
        both = shared(tokens[starts[i] : starts[i + 1]], tokens[starts[a] : starts[b]], starts[a:b] - starts[a])
        linked = similar(both, sizes[a:b], sizes[i]) & (near[a:b] | (np.arange(a, b) > i)) & ((side[a:b] != side[i]) | (side[i] == 2))
        for j in (a + np.flatnonzero(linked)).tolist():
            if root[i] != root[j]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column as NumPy arrays."""
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    ends, values = flat.offsets.to_numpy(), flat.values.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def tiles(inside: DataFrame, block: int) -> DataFrame:
    """Lay out ``inside`` (pivot, member, n) for ``join_regions``: regions of more than ``block`` shingles
    are cut into blocks, and each pair of blocks is a tile ``left``, ``right`` that holds the pivot too."""
    blocks = inside.groupBy("pivot").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    places = F.when((F.col("blocks") == 1), F.array(F.struct(F.lit(0).alias("left"), F.lit(0).alias("right"), F.lit(2).alias("side")))).when(
        F.col("member") == F.col("pivot"), F.flatten(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.transform(
            F.sequence(i, F.col("blocks") - 1), lambda j: F.struct(i.alias("left"), j.alias("right"), F.when(i == j, 2).when(own == i, 0).otherwise(1).alias("side")))))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
            F.least(own, j).alias("left"), F.greatest(own, j).alias("right"), F.when(own == j, 2).when(own < j, 0).otherwise(1).alias("side"))))
    return inside.select("pivot", "member").join(blocks, "pivot").select("pivot", "member", F.explode(places).alias("t")).select("pivot", "member", "t.*")


def join_regions(members: DataFrame, column: str, sets: Callable[[pa.ChunkedArray], list[np.ndarray]], percent: int) -> DataFrame:
    """Links ``a``, ``b`` of each tile of ``members``; ``sets`` makes the members' shingles of ``column``."""
    def join(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        at = batch.column("member").to_numpy()
        side = batch.column("side").to_numpy().copy()
        links = region_links(at, sets(batch.column(column)), side, int(np.flatnonzero(at == key[0].as_py())[0]), percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("pivot", "left", "right").applyInArrow(join, "a long, b long")


def similar_groups(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable over links of at least ``how.percent`` similarity, itself included.

    Texts that are null or have no word have no shingles and no links. Equal sets are one document to the
    join, so copies cost nothing. A null doc_id is in no component."""
    docs = docs.select("doc_id", "text")
    prefixes = stored(_prefixes(docs, how), "prefixes")
    regions = stored(_regions(prefixes), "regions")
    wanted = regions.select("member").distinct()
    sets = stored(_sets(docs.join(stored(wanted, "members"), docs.doc_id == F.col("member"), "left_semi"), how)
                  .withColumn("n", F.size("shingles")), "sets")

    inside = regions.join(sets.select("member", "n"), "member")
    links = join_regions(tiles(inside, how.block).join(sets.select("member", "shingles"), "member"), "shingles", arrays, how.percent)
    groups = components(links)

    alike = prefixes.filter("n > 0").groupBy("one", "two").agg(F.min("doc_id").alias("node"))
    alike = alike.join(groups, "node", "left").select("one", "two", F.coalesce("root", "node").alias("component_id"))
    rest = prefixes.filter("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (prefixes.filter("n > 0").join(alike, ["one", "two"])
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")).union(rest))


def keep_one_per_group(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, with their columns unchanged.

    Of rows that repeat both doc_id and text, one stays. Rows without a doc_id stay."""
    groups = stored(similar_groups(docs, how), "groups").filter("doc_id is not null")
    gone = stored(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "near_copies")
    repeated = stored(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated_ids")
    once = docs.join(repeated, "doc_id", "left_anti").join(gone, "doc_id", "left_anti")
    again = docs.join(repeated, "doc_id", "left_semi").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    own = [F.col(f"`{c}`") for c in docs.columns]
    return once.select(*own).union(again.select(*own))
