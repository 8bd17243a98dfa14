"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Each rule compares one measure of a document with a cutoff. The cutoffs are not guessed: documents
labelled good serve as a holdout, and a cutoff is only used if an exact binomial bound shows, at the
stated confidence, that it rejects at most the allowed share of good documents of its stratum.

All measures, counts and bounds are DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from marketlake.llm.tables import covered, let, stored, words_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


@dataclass(frozen=True)
class Risk:
    """``share``: most good documents of a stratum that all rules together may reject.
    ``doubt``: chance that this fails for any stratum. ``cutoffs``: tried from lenient to strict."""

    share: float = 0.05
    doubt: float = 0.05
    cutoffs: dict[str, tuple[float, ...]] = field(default_factory=lambda: {
        "symbols_per_word": (2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
        "capital_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
        "dup_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
        "repeat_word_share": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2),
    })


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text."""
    def hashes(w):
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def repeated(h):
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return let(ordered, lambda s: let(
            F.sort_array(F.transform(
                F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))), lambda x: x["at"])),
            lambda starts: covered(starts, 3)))

    # Most texts repeat nothing, which a hash set shows without sorting.
    # ``let`` keeps the words from being split anew for each window when a filter is pushed down to here.
    return let(let(words, hashes), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(repeated(h)))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each document's whole text as columns ``MEASURES`` (long, 0 for a null text).

    Columns of ``docs`` with these names are replaced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    made = docs.withColumn("_words", words_of(F.col("text"))).withColumn("_lines", lines)
    return made.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_words")),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
    }).drop("_words", "_lines")


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rates() -> dict[str, Column]:
    """The measure each rule compares with its cutoff; higher is worse, 0 where it is undefined."""
    share = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    return {"symbols_per_word": share("n_symbols", "n_words"), "capital_share": share("n_capitals", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_word_share": share("n_repeat_words", "n_words")}


def at_most(n: Column, k: Column, share: float) -> Column:
    """P(X <= k) for X binomial(n, share), from the log of each term in turn."""
    odds = math.log(share / (1 - share))
    zero = F.struct((n * math.log(1 - share)).alias("log_p"), F.lit(0.0).alias("total"))
    step = lambda acc, j: F.struct(
        (acc["log_p"] + F.when(j < n, F.log((n - j) / (j + 1.0))).otherwise(-1e9) + odds).alias("log_p"),
        (acc["total"] + F.exp(acc["log_p"])).alias("total"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), zero, step, lambda acc: acc["total"])


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: Risk = Risk(), stratum: str = "lang") -> DataFrame:
    """One row per stratum with a labelled good document: ``stratum`` and a cutoff per rule.

    A cutoff passes if the exact (Clopper-Pearson) upper bound on its share of rejected good documents
    is within the rule's part of ``risk.share``. The doubt is divided among all strata and rules
    (Bonferroni). Within a rule the cutoffs are tested from lenient to strict and the first that fails
    ends the sequence, so that they need no further division. A document with several labels counts once, as good
    if all of them say so. Of those that passed, the one that rejects
    most documents labelled bad is taken, the most lenient on ties; null if none rejects any."""
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0), F.lit(False))
    marks = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min(good).alias("_good"))
    held = (measured.filter(~base_failed()).select("doc_id", F.col(stratum).alias("stratum"), *(v.alias(k) for k, v in rates().items()))
            .join(marks, "doc_id"))
    tried = [(rule, i, cut) for rule, cuts in risk.cutoffs.items() for i, cut in enumerate(cuts)]
    over = lambda side: [F.count_if(side & (F.col(rule) > cut)) for rule, _, cut in tried]
    counts = held.groupBy("stratum").agg(
        F.count_if("_good").alias("n"),
        F.array(*over(F.col("_good"))).alias("wrong"), F.array(*over(~F.col("_good"))).alias("right"))
    rows = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("level"), F.lit(cut).alias("cutoff"),
                              F.get("wrong", F.lit(j)).alias("wrong"), F.get("right", F.lit(j)).alias("right"))
                     for j, (rule, i, cut) in enumerate(tried)))
    counts = stored(counts.filter("n > 0"), "rule_counts")
    strata = counts.agg(F.count("*").alias("strata"))
    share = risk.share / len(risk.cutoffs)
    bound = F.when(F.col("wrong") >= share * F.col("n"), F.lit(1.0)).otherwise(at_most(F.col("n"), F.col("wrong"), share))
    tests = (counts.crossJoin(strata).select("stratum", "n", "strata", F.explode(rows).alias("r")).select("stratum", "n", "strata", "r.*")
             .withColumn("passed", bound <= risk.doubt / (F.col("strata") * len(risk.cutoffs))))
    first_fail = F.coalesce(F.min(F.when(~F.col("passed"), F.col("level"))), F.lit(1 << 30))
    chosen = (tests.groupBy("stratum", "rule").agg(first_fail.alias("end"), F.collect_list(F.struct("level", "right", "cutoff")).alias("all"))
              .withColumn("usable", F.filter("all", lambda x: (x["level"] < F.col("end")) & (x["right"] > 0)))
              .withColumn("best", F.array_max(F.transform("usable", lambda x: F.struct(x["right"], -x["level"], x["cutoff"].alias("cutoff")))))
              .select("stratum", "rule", F.col("best.cutoff").alias("cutoff")))
    return chosen.groupBy("stratum").pivot("rule", list(risk.cutoffs)).agg(F.first("cutoff"))


def judged(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``; a stratum without cutoffs is held to the base rules only."""
    names = [c for c in cutoffs.columns if c != "stratum"]
    cuts = cutoffs.select(F.col("stratum").alias("_stratum"), *(F.col(c).alias(f"_cut_{c}") for c in names))
    rate = rates()
    broken = F.lit(False)
    for c in names:
        broken = broken | F.coalesce(rate[c] > F.col(f"_cut_{c}"), F.lit(False))
    return (measured.join(cuts, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~broken)
            .drop("_stratum", *(f"_cut_{c}" for c in names)))


def rule_verdicts(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs`` (doc_id, text, lang).

    A null text has no words and fails. Repeated rows are judged alike. Without labels only the base
    rules hold. An empty table gives an empty result."""
    measured = stored(measure(docs.select("doc_id", "text", "lang")).drop("text"), "measures")
    cutoffs = stored(certified_cutoffs(measured, labels, risk), "cutoffs")
    return judged(measured, cutoffs).select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged.

    The texts are measured again instead of joined with the verdicts, so they never pass a shuffle."""
    measured = stored(measure(docs.select("doc_id", "text", "lang")).drop("text"), "measures")
    cutoffs = stored(certified_cutoffs(measured, labels, risk), "cutoffs")
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text", "lang")
    # Exploding the one struct keeps the filter above the measures, which are then taken once.
    once = measure(own).select("_row", "lang", F.explode(F.array(F.struct(*MEASURES))).alias("_m")).select("_row", "lang", "_m.*")
    return judged(once, cutoffs).filter("kept").select("_row.*")
