"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.llm.tables import stored


def _star(pairs: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours of each node under the smallest one: the larger neighbours, or the smaller and the node."""
    if large:
        pairs = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    if large:
        hung = pairs.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = pairs.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return hung.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node ``root`` of its component, for every node that has a link.

    ``links`` has two id columns; nulls and links to oneself are ignored. Both contractions keep the
    components (Kiveris et al. 2014) and the loop ends when nothing changes, after a number of steps
    that grows with the logarithm of the nodes. A node of any degree is handled by joins, not lists."""
    a, b = links.columns
    pairs = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(f"{a} is not null and {b} is not null")
                   .filter("a > b").distinct(), "links")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    now = state(pairs)
    while now[0]:
        pairs = stored(_star(_star(pairs, True), False), "stars")
        last, now = now, state(pairs)
        if last == now:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select(F.col("b"), F.col("b"))).distinct()
