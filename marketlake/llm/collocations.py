"""Word pairs and triples that occur together more often than their parts suggest, by language.

Every task counts the phrases of a few megabytes of text and stores them as automata (``phrase_counts.py``), one
for each range of prefixes. Automata of a range are united and their counts summed; where a corpus needs
many ranges, they are split further step by step, so no task writes more than a few dozen. The counts of a
phrase's parts come from following the parts through the automata of their ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from marketlake.llm.phrase_counts import BITS, COLUMNS, LONGEST, MASK, Phrases, composed, count_phrases, from_row, read_words, spelled, to_batch, united
from marketlake.llm.tables import stored


@dataclass(frozen=True)
class Collocations:
    """``least``: occurrences of a phrase. ``top``: phrases per language. ``covered``: a phrase goes if one that
    contains it has this percentage of its occurrences. ``shard``: bytes of text that a task counts at a time.
    ``range``: bytes of text per range of prefixes. ``fan``: ranges are split by so many bits at a time."""

    least: int = 10
    top: int = 2000
    covered: int = 50
    shard: int = 1 << 24
    range: int = 1 << 24
    fan: int = 8


def _split(lang: str, bits: int, n_words: int, phrases: Phrases) -> Iterator[pa.RecordBatch]:
    """Automata of ``phrases`` for each of ``2**bits`` ranges that they lie in, one at a time, as all together take
    far more memory than their phrases."""
    own = phrases.buckets(bits).astype(np.int32)
    found, sizes = np.unique(own, return_counts=True)
    order, ends = np.argsort(own, kind="stable").astype(np.int32), np.cumsum(sizes)
    del own
    for b, size, end in zip(found.tolist(), sizes, ends):
        yield to_batch([(lang, b, n_words, phrases.only(order[end - size : end]))])
        n_words = 0


def _shards(docs: DataFrame, how: Collocations, bits: int) -> DataFrame:
    """Automata of the phrases in every ``how.shard`` bytes of text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0

        def close() -> Iterator[pa.RecordBatch]:
            while held:
                # Texts are let go once read: their words and counts need the memory.
                lang, texts = held.popitem()
                words, piece = read_words(texts)
                del texts
                for at in range(0, len(words), MASK // 2):
                    stop = min(len(words), at + MASK // 2)
                    yield from _split(lang, bits, stop - at, count_phrases(words, piece, at, stop))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(lang, []).append(text.as_py())
                size += len(text.as_buffer())
                if size >= how.shard:
                    yield from close()
                    size = 0
        yield from close()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null").mapInArrow(read, COLUMNS)


def _narrower(rows: DataFrame, how: Collocations, at: int, bits: int, last: int) -> DataFrame:
    """Automata of ``2**at`` ranges split into ``2**bits``. Each task unites about as much as a last range holds."""
    def split(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        n_words, parts = sum(group.column("n_words").to_pylist()), []
        for phrases in united([spelled(from_row(group, i)) for i in range(len(group))]):
            parts += _split(key[0].as_py(), bits, n_words, phrases)
            n_words = 0
        return pa.Table.from_batches(parts)

    task = F.pmod(F.xxhash64("labels", "weights"), F.lit(1 << (last - at)))
    return rows.groupBy("lang", "range", task).applyInArrow(split, COLUMNS)


def _frequent(rows: DataFrame, least: int) -> DataFrame:
    """One automaton for each range, with the phrases that occur ``least`` times or more in all.

    Parts of a phrase occur at least as often as the phrase, so no count that a later step needs is lost."""
    def unite(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        n_words, rows = sum(group.column("n_words").to_pylist()), []
        for phrases in united([spelled(from_row(group, i)) for i in range(len(group))]):
            rows.append((key[0].as_py(), key[1].as_py(), n_words, phrases.only(phrases.counts >= least)))
            n_words = 0
        return pa.Table.from_batches([to_batch(rows)])

    return rows.groupBy("lang", "range").applyInArrow(unite, COLUMNS)


def _cuts(ranges: DataFrame, bits: int) -> DataFrame:
    """Each phrase of two or more words with its count ``a`` and both parts for every ``cut``, after so many words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = spelled(from_row(batch, i))
                own = Phrases(own.words, own.keys[(long := (own.keys >> BITS & MASK) > 0)], own.counts[long])
                for cut in range(1, LONGEST):
                    keep = (1 << (LONGEST - cut) * BITS) - 1
                    able = (own.keys >> (LONGEST - 1 - cut) * BITS & MASK) > 0
                    keys = own.keys[able]
                    first, rest = Phrases(own.words, keys & ~keep, keys), Phrases(own.words, (keys & keep) << cut * BITS, keys)
                    yield pa.record_batch([pa.array([batch.column("lang")[i].as_py()] * len(keys), pa.string()), Phrases(own.words, keys, keys).texts(), pa.array(own.counts[able]),
                                           pa.array(np.full(len(keys), cut, np.int32)), first.texts(), pa.array(first.buckets(bits)), rest.texts(), pa.array(rest.buckets(bits))],
                                          ["lang", "phrase", "a", "cut", "first", "first_range", "rest", "rest_range"])

    return ranges.mapInArrow(read, "lang string, phrase string, a long, cut int, first string, first_range long, rest string, rest_range long")


def _looked_up(ranges: DataFrame, parts: DataFrame) -> DataFrame:
    """``lang``, ``part`` and its count ``f`` for ``parts`` (lang, range, part)."""
    def look(key: tuple[pa.Scalar, ...], automata: pa.Table, wanted: pa.Table) -> pa.Table:
        parts = wanted.column("part").to_pylist()
        f = sum((composed(from_row(automata, i), parts) for i in range(len(automata))), np.zeros(len(parts), np.int64))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(parts), pa.string()), "part": pa.array(parts, pa.string()), "f": pa.array(f)})

    return ranges.groupBy("lang", "range").cogroup(parts.groupBy("lang", "range")).applyInArrow(look, "lang string, part string, f long")


def collocations(docs: DataFrame, how: Collocations = Collocations()) -> DataFrame:
    """For each language of ``docs`` (text, lang) its ``how.top`` phrases: ``lang``, ``rank``, ``phrase``, its count ``a``,
    the counts ``l`` and ``r`` of its two parts, the words of the language ``n`` and ``score``.

    The score is a * a / (l * r) in millionths, rounded down, for the cut where it is lowest. Ties go to the more
    frequent phrase, then to the first by its UTF-8 bytes. Words are what lies between blanks, A-Z lower-cased;
    phrases don't cross punctuation or line ends. A null language is ``und``; null and empty texts add nothing.
    Repeated rows count each time; other columns are ignored."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    last = max(0, (size // how.range).bit_length())
    at = min(last, how.fan)
    rows = _shards(docs, how, at)
    while at < last:
        bits = min(last, at + how.fan)
        rows, at = _narrower(rows, how, at, bits, last), bits
    ranges = stored(_frequent(rows, how.least), "phrase_ranges")

    cuts = stored(_cuts(ranges.filter(F.size("labels") > 0), last), "phrase_cuts")
    parts = [cuts.select("lang", F.col(f"{side}_range").alias("range"), F.col(side).alias("part")) for side in ("first", "rest")]
    counts = stored(_looked_up(ranges, parts[0].union(parts[1]).distinct()), "part_counts")
    both = cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    both = both.withColumn("above", a * a * 1000000).withColumn("below", l * r).withColumn("score", F.expr("above div below"))
    scored = both.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("x"))

    inside = cuts.select("lang", F.explode(F.array("first", "rest")).alias("phrase"), "a").filter(F.contains("phrase", F.lit(" ")))
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * how.covered)
    words = stored(ranges.groupBy("lang").agg(F.sum("n_words").alias("n")), "language_words")
    best = W.partitionBy("lang").orderBy(F.desc("x.score"), F.desc("a"), "phrase")
    top = left.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= how.top)
    return top.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "x.l", "x.r", "n", "x.score")
