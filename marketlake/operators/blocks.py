"""Statistics of all pairs of keys over shared dates, as matrix products of blocks.

A self-join on the date would shuffle a row for every date and pair. Here each key is one row that holds its
series, keys are dealt into blocks, and every pair of blocks meets in one task, which gets all its pairs
from one matrix product. The shuffle carries each series once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys of one block: two blocks of ten years of daily values take some 40 MB.
BLOCK = 1000
#: Keys of one block where every date has its own matrix.
DATED_BLOCK = 128
#: Rows that a task hands over at once.
ROWS = 1 << 16


def series(panel: DataFrame, key: str, values: Sequence[str], ts: str = "ts") -> DataFrame:
    """One row per ``key`` with an array of each of ``values`` in time order. Arrays of different keys line up
    where every key has a row on every date; their length is that of the calendar."""
    rows = F.array_sort(F.collect_list(F.struct(ts, *values)))
    g = panel.groupBy(key).agg(rows.alias("_r"))
    return g.select(key, *[F.col(f"_r.{v}").alias(v) for v in values])


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def lists(x: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists, NaN as null."""
    flat = x.ravel()
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(flat, pa.float64(), mask=np.isnan(flat)))


def meeting_blocks(wide: DataFrame, key: str, block: int, group: str | None = None) -> DataFrame:
    """The rows of ``wide`` once for every pair of blocks (``_left``, ``_right``) that their own block is in. With
    ``group``, each of its values has blocks of its own."""
    columns = wide.columns
    if group:
        sizes = wide.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))
        wide = wide.join(F.broadcast(sizes), group)
    else:
        wide = wide.withColumn("_blocks", F.lit(-(-wide.count() // block) or 1))
    own = F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int")
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda j: F.struct(
        F.least(own, j).alias("left"), F.greatest(own, j).alias("right"), own.alias("own"))))
    return wide.select(*columns, meets.alias("_m")).select(*columns, F.col("_m.left").alias("_left"), F.col("_m.right").alias("_right"), F.col("_m.own").alias("_own"))


def two_sides(group: pa.Table) -> tuple[pa.Table, pa.Table, bool]:
    """The rows of both blocks of a pair from ``meeting_blocks``, and whether they are the same block."""
    side = group.column("_own").to_numpy()
    left, right = group.column("_left")[0].as_py(), group.column("_right")[0].as_py()
    return group.filter(pa.array(side == left)), group.filter(pa.array(side == right)), left == right


def paired(one: pa.Table, two: pa.Table, same: bool, key: str, diagonal: bool = False) -> tuple[np.ndarray, ...]:
    """Places ``i`` in the first block and ``j`` in the second of every pair of keys, and its keys in order."""
    a, b = np.array(one.column(key).to_pylist(), object), np.array(two.column(key).to_pylist(), object)
    i, j = np.indices((len(a), len(b))).reshape(2, -1)
    if same:
        kept = (a[i] < b[j]) | (diagonal & (i == j))
        i, j = i[kept], j[kept]
    first = a[i] <= b[j]
    return i, j, np.where(first, a[i], b[j]), np.where(first, b[j], a[i])


def pair_blocks(wide: DataFrame, key: str, products: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]],
                columns: Sequence[str], diagonal: bool = False, block: int = BLOCK, group: str | None = None) -> DataFrame:
    """``a``, ``b`` and ``columns`` for every pair of keys a < b of ``wide`` (with ``diagonal`` a <= b), with
    ``group`` only for pairs that share its value, which comes first.

    ``products`` gets the rows of two blocks and returns one matrix per column: rows stand for the keys of
    the first block, columns for those of the second. It must not depend on the order of a pair."""
    groups = [group] if group else []
    schema = pa.schema([*((c, pa.string()) for c in (*groups, "a", "b")), *((c, pa.float64()) for c in columns)])

    def join(rows: pa.Table) -> pa.Table:
        one, two, same = two_sides(rows)
        if not len(one) or not len(two):
            return schema.empty_table()
        found = products(one, two)
        i, j, a, b = paired(one, two, same, key, diagonal)
        cells = [found[c][i, j] for c in columns]
        return pa.table([*(pa.repeat(rows.column(g)[0], len(i)) for g in groups), pa.array(a, pa.string()), pa.array(b, pa.string()),
                         *(pa.array(x, pa.float64(), mask=np.isnan(x)) for x in cells)], schema)

    result = ", ".join([*(f"{c} string" for c in (*groups, "a", "b")), *(f"{c} double" for c in columns)])
    return meeting_blocks(wide, key, block, group).groupBy(*groups, "_left", "_right").applyInArrow(join, result)


def dated_pairs(wide: DataFrame, key: str, steps: Callable[[pa.Table, pa.Table], Iterator[tuple[int, list[np.ndarray]]]],
                columns: Sequence[str], block: int = DATED_BLOCK, group: str | None = None) -> DataFrame:
    """``ts``, ``a``, ``b`` and ``columns`` for every date and pair of keys a < b of ``wide``, with ``group`` as in
    ``pair_blocks``. The column ``day`` of ``wide`` holds the dates of its arrays.

    ``steps`` gets the rows of two blocks and yields the place of a date and its matrices, date by date. They are
    handed over as they come, so a task never holds all dates of its pairs."""
    groups = [group] if group else []
    names = [*groups, "ts", "a", "b", *columns]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        one, two, same = two_sides(rows)
        i, j, *keys = paired(one, two, same, key)
        if not len(i):
            return
        days = rows.column("day")[0].values
        most = max(1, ROWS // len(i))
        keys = [pa.array(np.tile(k, most), pa.string()) for k in keys]
        label = [pa.repeat(rows.column(g)[0], most * len(i)) for g in groups]

        def batch(found: list[tuple[int, list[np.ndarray]]]) -> pa.RecordBatch:
            n = len(found) * len(i)
            cells = [np.concatenate(x) for x in zip(*(c for _, c in found))]
            ts = days.take(pa.array(np.repeat([t for t, _ in found], len(i))))
            return pa.RecordBatch.from_arrays([*(g[:n] for g in label), ts, *(k[:n] for k in keys),
                                               *(pa.array(x, pa.float64(), from_pandas=True) for x in cells)], names)

        found = []
        for t, matrices in steps(one, two):
            found.append((t, [m[i, j] for m in matrices]))
            if len(found) == most:
                yield batch(found)
                found = []
        if found:
            yield batch(found)

    result = ", ".join([*(f"{g} string" for g in groups), "ts timestamp, a string, b string", *(f"{c} double" for c in columns)])
    return meeting_blocks(wide, key, block, group).groupBy(*groups, "_left", "_right").applyInArrow(join, result)


def correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pearson correlation of every row of ``x`` with every row of ``y``; NaN where a row is constant."""
    def unit(m: np.ndarray) -> np.ndarray:
        away = m - m.mean(1, keepdims=True) if m.shape[1] else m
        size = np.sqrt((away**2).sum(1, keepdims=True))
        flat = size <= 1e-12 * np.sqrt((m**2).sum(1, keepdims=True))
        return np.divide(away, size, out=np.full_like(away, np.nan), where=~flat)

    return unit(x) @ unit(y).T if x.shape[1] else np.full((len(x), len(y)), np.nan)


def joint_moments(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every row of ``x`` with every row of ``y``, over the columns where neither is NaN: their number, the sums
    of squared deviations of both from their means, and the sum of products of these deviations."""
    seen, away = [], []
    for m in (x, y):
        here = ~np.isnan(m)
        low, high = np.where(here, m, np.inf).min(1, initial=np.inf), np.where(here, m, -np.inf).max(1, initial=-np.inf)
        mean = np.where(here, m, 0).sum(1) / np.maximum(here.sum(1), 1)
        centre = np.where(low == high, low, mean)  # a constant row is then exactly 0
        seen.append(here.astype(float))
        away.append(np.where(here, m - centre[:, None], 0))
    (u, v), (p, q) = seen, away
    n = u @ v.T
    size = np.maximum(n, 1)
    sp, sq, pp, qq = p @ v.T, u @ q.T, (p * p) @ v.T, u @ (q * q).T
    xx, yy, xy = pp - sp * sp / size, qq - sq * sq / size, p @ q.T - sp * sq / size
    # Where little is left of a sum of squares, rounding would hide a series that is constant on the shared columns.
    i, j = np.nonzero(((xx < 1e-6 * pp) & (pp > 0)) | ((yy < 1e-6 * qq) & (qq > 0)))
    for at in range(0, len(i), 4096):
        k, l = i[at:at + 4096], j[at:at + 4096]
        both = (u[k] * v[l]).astype(bool)
        parts = []
        for m in (p[k], q[l]):
            first = np.take_along_axis(m, both.argmax(1)[:, None], 1)
            m = np.where(both, m - first, 0)
            parts.append(np.where(both, m - m.sum(1, keepdims=True) / size[k, l][:, None], 0))
        xx[k, l], yy[k, l], xy[k, l] = (parts[0] ** 2).sum(1), (parts[1] ** 2).sum(1), (parts[0] * parts[1]).sum(1)
    return n, xx, yy, xy


def joint_correlations(x: np.ndarray, y: np.ndarray, least: int = 2) -> np.ndarray:
    """Pearson correlation of every row of ``x`` with every row of ``y`` over the columns where neither is NaN; NaN
    below ``least`` such columns or where a row is constant on them."""
    def some(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        n, xx, yy, xy = joint_moments(x, y)
        both = np.sqrt(xx * yy)
        return np.divide(xy, both, out=np.full_like(xy, np.nan), where=(n >= least) & (both > 0))

    full = ~(np.isnan(x).all(0) | np.isnan(y).all(0))
    x, y = x[:, full], y[:, full]
    left, right = np.isnan(x).any(1), np.isnan(y).any(1)
    found = np.full((len(x), len(y)), np.nan)
    if x.shape[1] >= least:
        found[np.ix_(~left, ~right)] = correlations(x[~left], y[~right])
        if left.any():
            found[left] = some(x[left], y)
        if right.any():
            found[np.ix_(~left, right)] = some(x[~left], y[right])
    return found
