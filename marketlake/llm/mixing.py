"""Mixes sources to target weights by pivotal dependent rounding.

Each document of a source has the same expected number of copies, the source's target over its size.
The whole part is given; the fraction is rounded by the pivotal method (Deville and Tillé 1998): a pair
with fractional copies exchanges words at random, in fair proportion, until one side has a whole number of
copies. Words are only moved, never made, so a source misses its target by at most part of the one
document that is left over.

Documents are dealt to leaves of bounded size. In a leaf, the largest document is paired with all smaller
ones together, then the next, so that a small one is left; the documents left by the leaves are paired with
each other level by level, in a reduction tree.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window as W, functions as F

from marketlake.llm.tables import stored


@dataclass(frozen=True)
class Mix:
    """``weights`` go to the sources in code point order, null last, and repeat. Targets add up to
    ``share`` of all words; none is above ``most`` times its source's words. ``leaf``: documents
    rounded in one task, and left-over documents joined at a time."""

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most: float = 2.0
    leaf: int = 20_000
    seed: int = 7


def source_targets(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` for every source of ``sizes`` (source, size).

    What a source can't take is shared by weight among the others, until no target is above its limit.
    The sources are ordered in one task, one row for each."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(mix.weights)
    rows = totals.withColumn("weight", F.get(F.array(*map(F.lit, map(float, mix.weights))), place)).withColumn("limit", mix.most * F.col("source_size"))
    # In the order in which sources reach their limit as the rate per weight rises.
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    rate = (mix.share * F.sum("source_size").over(everything) - earlier("limit")) / (F.sum("weight").over(everything) - earlier("weight"))
    rows = rows.withColumn("rate", rate).withColumn("place", F.row_number().over(order))
    first = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct("place", "rate"))).over(everything)
    return rows.select("source", "source_size", "documents", F.least("limit", F.coalesce(first["rate"] * F.col("weight"), F.col("limit"))).alias("target"))


def _exchange(x: float, p: float, y: float, q: float, draw: float) -> tuple[float, float]:
    """Moves words between parts ``x`` of size ``p`` and ``y`` of size ``q`` until one is 0 or 1."""
    up, down = min(p * (1 - x), q * y), min(p * x, q * (1 - y))
    moved = up if draw * (up + down) < down else -down
    return tuple(float(round(v)) if min(v, 1 - v) < 1e-9 else v for v in (x + moved / p, y - moved / q))


def leaf_parts(sizes: np.ndarray, part: float, rng: np.random.Generator) -> np.ndarray:
    """Like ``pivotal`` for documents that all have the same part: each is paired with all that follow."""
    found, y = np.zeros(len(sizes)), part
    rest = (np.cumsum(sizes[::-1])[::-1] - sizes).tolist()
    for i, draw in enumerate(rng.random(len(sizes) - 1).tolist()):
        found[i], y = _exchange(y, float(sizes[i]), y, rest[i], draw)
        if y in (0.0, 1.0):
            found[i + 1 :] = y
            return found
    found[-1] = y
    return found


def pivotal(sizes: np.ndarray, parts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rounds ``parts`` (each between 0 and 1) so that all but at most one are whole; sum(sizes * parts) stays.

    Each part keeps its expectation. Sizes are positive and should fall, so that a small one is left."""
    parts = parts.tolist()
    sizes, draws = sizes.tolist(), rng.random(len(parts)).tolist()
    a = -1
    for b, y in enumerate(parts):
        if not 1e-9 < y < 1 - 1e-9:
            parts[b] = float(round(y))
            continue
        if a < 0:
            a = b
            continue
        parts[a], parts[b] = _exchange(parts[a], sizes[a], y, sizes[b], draws[b])
        if parts[a] in (0.0, 1.0):
            a = b if parts[b] not in (0.0, 1.0) else -1
    return np.array(parts)


def copies(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``rows``, ``source_size``, ``target`` and ``copies`` for the distinct rows of
    ``sizes`` (doc_id, source, size).

    Rows that repeat are taken together. A document without words costs nothing and is taken once.
    The draws depend on the seed, the source and the documents alone, so that reruns agree."""
    sizes = stored(sizes, "sizes")
    targets = stored(source_targets(sizes, mix), "targets")
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    units = units.alias("u").join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source"))).select("u.*", "source_size", "documents", "target")
    rate = F.col("target") / F.col("source_size")
    units = stored(units.withColumn("whole", F.when(F.col("size") > 0, F.floor(rate)).otherwise(1))
                   .withColumn("part", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0))
                   .withColumn("leaf", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / mix.leaf))), "units")

    def settle(level: int, last: bool):
        def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["words", "doc_id", "size"], ascending=[False, True, True], na_position="last")
            name = zlib.crc32(("" if key[0] is None else f"={key[0]}").encode())
            rng, words, parts = np.random.default_rng([mix.seed, name, level, int(key[1])]), rows["words"].to_numpy(), rows["part"].to_numpy()
            parts = pivotal(words, parts, rng) if level else leaf_parts(words, float(parts[0]), rng)
            return rows.assign(part=np.round(parts) if last else parts)
        return one

    schema = "doc_id long, source string, size long, words double, part double, leaf long"
    open_, done, level = units.filter("part > 0").select("doc_id", "source", "size", (F.col("size") * F.col("rows")).cast("double").alias("words"), "part", "leaf"), [], 0
    leaves = (units.agg(F.max("leaf")).first()[0] or 0) + 1
    while True:
        last = leaves == 1
        settled = stored(open_.groupBy("source", "leaf").applyInPandas(settle(level, last), schema), f"level_{level}")
        done.append(settled.filter("part = 1").select("doc_id", "source", "size"))
        if last:
            break
        leaves, level = -(-leaves // mix.leaf), level + 1
        open_ = settled.filter("part > 0 and part < 1").withColumn("leaf", F.floor(F.col("leaf") / mix.leaf))
    extra = done[0]
    for more in done[1:]:
        extra = extra.union(more)
    extra = extra.withColumn("extra", F.lit(1))
    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("doc_id", "source", "size")]
    return (units.alias("u").join(extra.alias("e"), same, "left")
            .select("u.doc_id", "u.source", "u.size", "rows", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies")))


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of blank-separated words, 0 for a null text."""
    return docs.select("doc_id", "source", size_of("text").alias("size"))


def size_of(text: str):
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns unchanged."""
    taken = stored(copies(word_sizes(docs), mix).select("doc_id", "source", "size", "copies"), "copies")
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), size_of("text").alias("words"))
    same = F.col("row.doc_id").eqNullSafe(taken.doc_id) & F.col("row.source").eqNullSafe(taken.source) & (F.col("words") == taken.size)
    return own.join(taken.filter("copies > 0").hint("merge"), same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
