"""Finds benchmark passages in documents by winnowing.

Of every ``WINDOW`` consecutive words, the k-gram with the smallest hash is kept as a fingerprint, in
documents and benchmark items alike. A shared span of ``WINDOW`` words then always shares a fingerprint
(Schleimer, Wilkerson, Aiken 2003), so a join on fingerprints misses none. Each hit is extended: the
document's windows around it are compared as a whole with the item's windows.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from marketlake.llm.tables import let, stored

WINDOW = 13
GRAM = 5
_SPAN = WINDOW - GRAM + 1  # k-grams in a window
_AT = (1 << 31) - 1  # the low bits of a packed value hold the position

#: Letters, digits and everything beyond ASCII make words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower(word: Column) -> Column:
    """Lower-cases A-Z only."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")
    return F.transform(words, lambda w: F.xxhash64(_lower(w)))


def _gram(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, at + j) for j in range(size)))


def _starts(words: Column, size: int) -> Column:
    """Start positions of all windows of ``size`` words."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))


def fingerprints(words: Column) -> Column:
    """The winnowed k-grams of a text as structs of hash ``h`` and position ``at``."""
    def pick(grams):
        packed = F.transform(grams, lambda g, i: g.bitwiseAND(F.lit(~_AT)).bitwiseOR(i.cast("long")))
        least = let(packed, lambda p: F.array_distinct(
            F.transform(_starts(p, _SPAN), lambda i: F.array_min(F.slice(p, i + 1, _SPAN)))))
        return F.transform(least, lambda x: F.struct(
            F.get(grams, x.bitwiseAND(F.lit(_AT)).cast("int")).alias("h"), x.bitwiseAND(F.lit(_AT)).cast("int").alias("at")))

    return let(words, lambda w: let(F.transform(_starts(w, GRAM), lambda i: _gram(w, i, GRAM)), pick))


def _windows(words: Column, size: int, starts: Column) -> Column:
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(size).alias("width"), _gram(words, i, size).alias("h")))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, window hash ``h`` and ``width``: the 13-word windows, or a shorter item as one window."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("w"))
    whole = F.when(F.size("w").between(1, WINDOW - 1), F.array(F.struct(F.size("w").alias("width"), F.col("w"))))
    long = items.select("item_id", F.explode(let(F.col("w"), lambda w: _windows(w, WINDOW, _starts(w, WINDOW)))).alias("x")).select("item_id", "x.width", "x.h")
    padded = [F.get("x.w", F.lit(j)) for j in range(WINDOW - 1)]  # xxhash64 passes over nulls, so the padding is neutral
    short = items.select("item_id", F.explode(whole).alias("x")).select("item_id", "x.width", F.xxhash64(*padded).alias("h"))
    return long.union(short).distinct()


def _covered(spans: Column) -> Column:
    """Words covered by structs of ``start`` and ``end``, sorted by start."""
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    step = lambda acc, s: F.struct(
        (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reach"]))).alias("total"),
        F.greatest(acc["reach"], s["end"]).alias("reach"))
    return F.aggregate(spans, zero, step, lambda acc: acc["total"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``print`` (a hash of its text), ``n_words``, ``n_hit`` (words
    inside an occurrence of an item's window), ``n_items``, ``items`` (their sorted ids as strings) and
    ``contaminated`` (hits make up at least a twentieth of the words).

    Null texts have no words and are clean. Repeated rows get equal results. Items without words never
    occur; an item of fewer than 13 words counts where the whole item occurs."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("print"))
    windows = stored(item_windows(benchmark), "item_windows")
    prints = stored(benchmark.select(F.explode(fingerprints(word_hashes(F.col("text")))).alias("x")).select("x.h").distinct(), "item_prints")

    found = (docs.select("doc_id", "print", F.explode(fingerprints(word_hashes(F.col("text")))).alias("x"))
             .select("doc_id", "print", "x.*").join(prints, "h", "left_semi"))
    near = stored(found.groupBy("doc_id", "print").agg(F.collect_set("at").alias("spots")), "candidates")

    last = lambda w: F.size(w) - WINDOW
    around = lambda w, spots: F.array_distinct(F.flatten(F.transform(
        spots, lambda p: F.sequence(F.greatest(p - _SPAN + 1, F.lit(0)), F.least(p, last(w))))))
    spread = (docs.alias("d").join(near.alias("n"), F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("d.print") == F.col("n.print")))
              .select("d.doc_id", "d.print", F.explode(let(word_hashes(F.col("text")), lambda w: _windows(w, WINDOW, around(w, F.col("spots"))))).alias("x")))
    # Items below 13 words have no fingerprint; their few lengths are looked up at every position.
    for (size,) in windows.filter(F.col("width") < WINDOW).select("width").distinct().collect():
        spread = spread.union(docs.select("doc_id", "print", F.explode(
            let(word_hashes(F.col("text")), lambda w: _windows(w, size, _starts(w, size)))).alias("x")))

    hits = (spread.select("doc_id", "print", "x.*").join(windows, ["h", "width"]).groupBy("doc_id", "print")
            .agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("width")).alias("end")))).alias("spans"),
                 F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
            .select("doc_id", "print", _covered(F.col("spans")).alias("n_hit"), "items"))
    hits = stored(hits, "hits")
    sizes = docs.select("doc_id", "print", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SEPARATORS.replace("[", "[^", 1))).cast("long").alias("n_words"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0).cast("long"))
    return (sizes.alias("s").join(hits.alias("h"), F.col("s.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("s.print") == F.col("h.print")), "left")
            .select("s.doc_id", "s.print", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    bad = stored(benchmark_overlap(docs, benchmark).filter("contaminated").select("doc_id", "print").distinct(), "contaminated")
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return own.join(bad, F.col("row.doc_id").eqNullSafe(bad.doc_id) & (F.xxhash64("row.text") == bad.print), "left_anti").select("row.*")
