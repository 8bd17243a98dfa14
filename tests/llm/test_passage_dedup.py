"""Repeated passages against a count of all strings, on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from marketlake.llm.passage_dedup import Passages, without_passages
from marketlake.llm.suffixes import repeated_starts

SCHEMA = "doc_id long, text string, bytes string, print int"


def expected(texts, shortest):
    """(bytes, removed, runs, kept) of each text by counting every string of ``shortest`` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + shortest] for d in data for i in range(len(d) - shortest + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - shortest + 1):
            if seen[d[i : i + shortest]] > 1:
                gone[i + 1 : i + 1 + shortest] = True
        kept = bytes(b for b, g in zip(d, gone[1:-1]) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return out


def made_up_texts():
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(("une", "été", "stone", "over", "a", "river", "日本", "x")) + str(rng.randrange(50)) for _ in range(n))
    shared, page = prose(30), prose(200)
    texts = [None, "", "short", page, page, page[:400] + "!" + page[401:], "-" * 900, "ab" * 300, "-" * 50, shared * 3, prose(4000)]
    texts += [prose(rng.randrange(3, 40)) + shared + prose(rng.randrange(3, 40)) for _ in range(60)]
    texts += [shared[:i] for i in range(60, 80)] + [prose(50) for _ in range(20)]
    return texts


@pytest.mark.parametrize("how", [Passages(64), Passages(100, block=3000, crowd=3000), Passages(33), Passages(400)])
def test_removed_passages(spark, how):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (3, texts[20], "x", 1)]
    want = expected([r[1] for r in rows], how.shortest)
    got = without_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), how).collect()
    tidy = lambda x: sorted(x, key=str)
    assert tidy((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == tidy((r[0], *w) for r, w in zip(rows, want))
    assert without_passages(spark.createDataFrame([], SCHEMA), how).count() == 0


def test_repeats_of_a_small_alphabet():
    rng = random.Random(1)
    for _ in range(150):
        size = rng.choice((8, 9, 12, 20))
        base = bytes(rng.choice(b"ab\x00\xff"[: rng.choice((1, 2, 4))]) for _ in range(60))
        parts = [base[(a := rng.randrange(60)) : a + rng.randrange(60)] + bytes(rng.choice(b"abc") for _ in range(rng.randrange(size, 40))) for _ in range(rng.randrange(1, 8))]
        counted = np.array([rng.randrange(1, len(p) - size + 2) for p in parts])
        copies = np.array([rng.random() < 0.1 for _ in parts])
        seen = Counter()
        for p, n, c in zip(parts, counted, copies):
            seen.update({p[i : i + size]: 0 for i in range(n)})
            for i in range(n):
                seen[p[i : i + size]] += 1 + int(c)
        flags, one = repeated_starts(parts, counted, copies, size)
        assert [f.tolist() for f in flags] == [[seen[p[i : i + size]] > 1 for i in range(n)] for p, n in zip(parts, counted)]
        assert sorted(parts[i][a : a + size] for i, a in one) == sorted(s for s, n in seen.items() if n > 1)
