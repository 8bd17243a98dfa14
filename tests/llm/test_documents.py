"""The document operators against brute force, on small made-up texts with odd rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import cotraining, decontamination, line_dedup, mixing, ngram_join, quality_rules, token_counts, token_files
from marketlake.llm.encoding import Encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n int, row string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
BLANK = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnop") + rng.choice("éXyz,") + str(rng.randrange(40)) for _ in range(n))
    base = text(120).split(" ")
    near = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 110, 11)]
    texts = [None, "", " \n ", "one", "ONE", "one two three", *near, near[0], text(5000), *(text(rng.randrange(20, 90)) for _ in range(20)), "a b c\n" * 40]
    return [(None if i == 9 else i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_similar_groups(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = BLANK.findall((text or "").lower())
        if i is not None:
            sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    for how in (ngram_join.Similarity(4, 85), ngram_join.Similarity(4, 85, block=150)):
        got = {r[0]: (r[1], r[2]) for r in ngram_join.similar_groups(docs, how).collect()}
        assert got.pop(None)[1] is None
        assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    kept = ngram_join.keep_one_per_group(docs, ngram_join.Similarity(4, 85))
    assert kept.columns == docs.columns and kept.count() == len(set(root.values())) + 1
    assert ngram_join.keep_one_per_group(docs.union(docs.filter("doc_id > 3")), ngram_join.Similarity(4, 85)).count() == kept.count()
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_benchmark_overlap(spark, docs, rows):
    words = rows[20][1].split(" ")
    bench = spark.createDataFrame([(1, " ".join(words[3:19]).upper().replace("É", "é")), (2, "One"), (3, None), (4, "never seen " * 9)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, bench).collect()}
    assert len(got) == len(rows) and got[0].n_words == 0 and not got[0].contaminated
    assert got[rows[20][0]]["items"] == ["1"] and got[rows[20][0]].n_hit >= 16
    assert {i for i, r in got.items() if "2" in r["items"]} == {3, 4, 5}
    clean = decontamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in got.values())


def test_quality_measures_and_certified_cutoffs(spark, docs, rows):
    got = {r.n: r for r in quality_rules.measure(docs.drop("n_words")).collect()}
    for i, text, *_, n, _ in rows:
        w = BLANK.findall(text or "")
        seen = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        cover = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (got[n].n_words, got[n].word_chars, got[n].n_repeat_words) == (len(w), sum(map(len, w)), len(cover))
    words = lambda i, mark: " ".join(f"w{i}x{j}{mark}" for j in range(60))
    many = [(i, words(i, "#" if i % 5 == 0 else ""), "en") for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(1500)], "doc_id long, quality int, toxic int")
    verdicts = quality_rules.rule_verdicts(spark.createDataFrame(many, "doc_id long, text string, lang string"), labels).collect()
    assert all(r.kept == (r.doc_id % 5 > 0) for r in verdicts)
    few = quality_rules.rule_verdicts(spark.createDataFrame(many[:50], "doc_id long, text string, lang string"), labels).collect()
    assert all(r.kept for r in few), "too few labels certify no cutoff"


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(2)
    sizes = [(i, None if i % 4 == 3 else f"s{i % 4}", int(v)) for i, v in enumerate(rng.lognormal(4, 1, 2000))] + [(5000, "s0", 0), (5001, "s0", 9), (5001, "s0", 9)]
    df = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    taken = mixing.copies(df, mixing.Mix(leaf=100)).collect()
    by = Counter()
    for r in taken:
        assert 0 <= r.copies <= 2
        by[r.source, r.target] += r["size"] * r.rows * r.copies
    assert abs(sum(t for _, t in by) - 1.5 * sum(s[2] for s in sizes)) < 1
    assert all(abs(v - t) < 0.02 * t for (_, t), v in by.items())
    assert sorted(map(str, taken)) == sorted(map(str, mixing.copies(df, mixing.Mix(leaf=100)).collect()))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_token_files_and_sections(spark, docs, rows, tmp_path):
    known = Encoder(TOKENIZER)
    for text in ("a  b\n\n c", "it's, a\xa0 b", "x \n", "\x1c! y", "é<|endoftext|> z"):
        assert known.encode(text).tolist() == known._tokenizer.encode(text, add_special_tokens=False).ids
    token_files.write_tokens(docs, f"{tmp_path}/t", TOKENIZER, 2, block_ids=500)
    got, at = {r.doc_id: r for r in token_files.read_tokens(spark, f"{tmp_path}/t").collect()}, 0
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.append(known.encode(text), 2).astype("<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_files.document_ids(spark, f"{tmp_path}/t", 17).tolist() == [*known.encode(rows[17][1]).tolist(), 2]
    for bits in (1, 13, 16, 17):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 99).astype(np.uint32)
        assert (token_files.unpack(token_files.pack(ids, bits), bits, 5, 80) == ids[5:80]).all()
    totals = Counter()
    for r in token_counts.section_tokens(docs, TOKENIZER).collect():
        totals[r.doc_id] += r.n_tokens
    assert all(totals[i] == len(known.encode(text)) for i, text, *_ in rows)


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog while thirteen grey cats look on from the old garden wall"
    texts = [(1, f"{line}\nown one"), (2, f" {line} \nanother\n\nlast"), (3, line.replace("wall", "well")), (4, None), (5, "own"), (None, line)]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: (texts[0][1], 0), 2: ("another\n\nlast", 1), 3: ("", 1), 4: (None, 0), 5: ("own", 0), None: (line, 0)}


def test_clashing_columns_and_repeated_labels(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(60)) + (" #" * 9 if i % 5 == 0 else "")
    rows = [(i, text(i), "en", "s", 9, "x", 1, 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, member string, y int, n int")
    assert ngram_join.keep_one_per_group(docs).columns == docs.columns and ngram_join.keep_one_per_group(docs).count() == 400
    labels = [(i, int(i % 5 > 0), 0) for i in range(400)]
    marks = lambda times: spark.createDataFrame(labels * times, "doc_id long, quality int, toxic int")
    assert cotraining.score(docs, cotraining.train(docs, marks(1))).count() == 400
    kept = [quality_rules.rule_verdicts(docs, marks(times)).filter("kept").count() for times in (1, 9)]
    assert kept == [400, 400], "labels that repeat certify no more than the documents they are on"


def test_texts_that_share_an_id_and_columns_that_clash(spark):
    """Made-up rows: each text of an id keeps its own unique lines."""
    rows = [(1, "same\nfirst own", "a", 1), (1, "same\nsecond own", "b", 2), (1, "same\nfirst own", "c", 3), (2, None, "d", 4)]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, lines string, _gone int"))
    assert found.columns == ["doc_id", "text", "lines", "_gone", "n_removed"]
    got = {r["_gone"]: (r["text"], r["lines"], r["n_removed"]) for r in found.collect()}
    assert got[1][::2] == got[3][::2] and {got[1][0], got[2][0]} in ({"same\nfirst own", "second own"}, {"first own", "same\nsecond own"}) and got[4] == (None, "d", 0)


def test_near_copies_of_lines_that_share_a_template(spark):
    """Made-up lines of one template: near copies must be found among many lines that are almost as close."""
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    template, lines = " ".join(word(7) for _ in range(10)), []
    for _ in range(300):
        own = word(14)
        lines += [f"{template} {own}", f"{template} {own[:7]}#{own[8:]}"]
    lines += [(line := word(70)), line[:35] + "#" + line[36:]]
    shingles = [{x[i : i + 5] for i in range(len(x) - 4)} for x in lines]
    root = list(range(len(lines)))
    for i, x in enumerate(shingles):
        for j in range(i):
            if root[i] != root[j] and 10 * len(x & shingles[j]) >= 8 * len(x | shingles[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    for block in (1_000_000, 20_000):
        found = line_dedup.without_repeats(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), line_dedup.Fuzzy(shingle=5, bands=20, rows=6, block=block))
        assert {r.doc_id for r in found.collect() if not r.n_removed} == set(root)
    assert len(set(root)) == 301


def test_one_changed_character_makes_a_near_copy(spark):
    rng = random.Random(6)
    line = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(68))
    texts = [(1, f"<{line}>"), (2, f"<{line[:34]}#{line[35:]}>")]
    assert [r.n_removed for r in line_dedup.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()] == [0, 1]


def test_bands_of_many_lines_travel_in_few_rows(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(1, 60))).strip() or "a" for _ in range(2000)]
    how = line_dedup.Fuzzy()
    docs = spark.createDataFrame([("\n".join(lines[i : i + 10]),) for i in range(0, 2000, 10)], "text string").coalesce(1)
    found = line_dedup._buckets(docs, how).toArrow()
    assert len(found) <= line_dedup.PARTS < how.bands * len(set(lines))
    rows = line_dedup.unpacked(found.column("rows").combine_chunks())
    bands = line_dedup.signatures(lines, how).view(np.int64)
    expected = {(b, i) for own, i in zip(bands.tolist(), line_dedup.line_ids(lines).view(np.int64).tolist()) for b in own}
    assert set(map(tuple, rows.tolist())) == expected


def test_cotraining_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(("fine", "good", "plain") if i % 3 else ("junk!!", "SPAM", "plain")) for _ in range(30)), f"s{i % 2}", None, 90) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, None, None, None)], "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.good for r in cotraining.score(docs, cotraining.train(docs, labels)).collect()}
    assert np.mean([got[i] == (i % 3 > 0) for i in range(400, 1200)]) > 0.97 and len(got) == 1201


def test_few_labels_among_many_documents_are_all_used(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(("fine", "good", "plain") if i % 3 else ("junk!!", "SPAM", "plain")) for _ in range(30)), "s", None, 90) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 3000, 50)], "doc_id long, quality int, toxic int")
    how = cotraining.CoTraining(pool=100)
    got = {r.doc_id: r.good for r in cotraining.score(docs, cotraining.train(docs, labels, how), how).collect()}
    assert np.mean([got[i] == (i % 3 > 0) for i in range(3000)]) > 0.95


def test_sources_with_a_common_end_differ():
    one, two = (set(cotraining.meta_features(s, "en", 9)[0]) for s in ("news.example.org", "spam.example.org"))
    assert one != two
