"""Phrase automata and collocations against plain counting, on made-up texts."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest

from marketlake.llm.collocations import Collocations, _split, collocations
from marketlake.llm.phrase_counts import build, composed, count_phrases, read_words, spelled, united

SCHEMA = "text string, lang string, phrase string, a int, range int"


def plain_counts(texts):
    """Every phrase of up to three words within a piece, counted one by one."""
    counts = Counter()
    for text in texts:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda x: x.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts.update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    return counts


def test_automata_keep_all_counts():
    rng = random.Random(2)
    for _ in range(100):
        texts = ["".join(rng.choice(["a", "B", "é ", "x", "y", " ", ". ", "\n", "\xa0", " the ", " of"]) for _ in range(rng.randrange(60))) for _ in range(5)]
        words, piece = read_words(texts)
        step = rng.choice((3, 10, 1000))
        shards = [build(count_phrases(words, piece, at, at + step)) for at in range(0, len(words), step)]
        want = plain_counts(texts)
        if shards:
            (all_counts,) = united([spelled(s) for s in shards])
            assert dict(zip(all_counts.texts().to_pylist(), all_counts.counts.tolist())) == want
            asked = [*want, "zz", "a zz", "zz a"]
            assert composed(build(all_counts), asked).tolist() == [want[x] for x in asked]


def test_repeated_endings_share_states():
    words, piece = read_words([f"start{i} of line. other{i} of line" for i in range(50)])
    automaton = build(count_phrases(words, piece, 0, len(words)))
    assert len(automaton["sizes"]) < 10 < len(spelled(automaton).keys)


def test_ranges_are_built_one_at_a_time():
    rng = random.Random(4)
    words, piece = read_words([" ".join(f"w{rng.randrange(3000)}" for _ in range(20000))])
    phrases = count_phrases(words, piece, 0, len(words))
    tracemalloc.start()
    try:
        ranges = _split("en", 6, len(words), phrases)
        sizes = [next(ranges).nbytes]
        held, _ = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        sizes += [batch.nbytes for batch in ranges]
        peak = tracemalloc.get_traced_memory()[1] - held
    finally:
        tracemalloc.stop()
    assert len(sizes) == 64 and peak < sum(sizes) / 4


@pytest.mark.parametrize("how", [Collocations(least=3, top=40), Collocations(least=2, top=10000, shard=2000, range=300, fan=2), Collocations(least=4, top=5, covered=90, range=2000)])
def test_best_phrases(spark, how):
    rng = random.Random(5)
    word = lambda: rng.choice(("New", "york", "city", "of", "the", "élan", "vital", "𝒳", "￿", "run", "x-ray"))
    rows = [("".join(word() + rng.choice((" ", " ", "  ", "\t", ", ", ".\n")) for _ in range(rng.randrange(60))), rng.choice(("en", "en", "fr", None, "und")), "x", 1, 1) for _ in range(80)]
    rows += [(None, "en", "x", 1, 1), ("", "de", "x", 1, 1), ("New York city " * 40, "en", "x", 1, 1), ("once", "it", "x", 1, 1)]
    by_lang, want = defaultdict(list), []
    for text, lang, *_ in rows:
        by_lang[lang or "und"].append(text)
    for lang, texts in by_lang.items():
        f = plain_counts(texts)
        candidates = {p: n for p, n in f.items() if n >= how.least and " " in p}
        scored = []
        for p, a in candidates.items():
            w = p.split(" ")
            cuts = [(10**6 * a * a // (f[" ".join(w[:k])] * f[" ".join(w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            if not any(f" {p} " in f" {q} " and q != p and 100 * b >= how.covered * a for q, b in candidates.items()):
                scored.append((-score, -a, p.encode(), f[" ".join(w[:k])], f[" ".join(w[k:])]))
        n = sum(c for p, c in f.items() if " " not in p)
        want += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[: how.top])]
    got = [tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), how).collect()]
    assert sorted(got) == sorted(want) and len(want) > 5
    assert collocations(spark.createDataFrame([], SCHEMA), how).count() == 0
