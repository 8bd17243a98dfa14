"""Phrase counts as weighted acyclic automata.

An automaton spells phrases of one to three words from its root. Each arc carries a word and the count of the
phrase that ends with it; arcs that only lead on count 0. States with equal arcs are one, so the many rare endings
of a text are stored once. States are numbered from the root, 0, and their arcs lie in that order.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.words import mix

LONGEST = 3
#: Phrases are sorted as three word numbers in one integer; 0 stands for no word.
BITS = 21
MASK = (1 << BITS) - 1
COLUMNS = "lang string, range long, n_words long, words string, labels array<int>, weights array<long>, targets array<int>, sizes array<int>"
_KIND = (np.isin(np.arange(256), list(b" \t")) + 2 * np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8) + np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8) * np.uint8(32)


@dataclass
class Phrases:
    """Packed phrases with their counts, sorted where an automaton is to be built from them; word number i + 1 is ``words[i]``."""

    words: pa.Array
    keys: np.ndarray
    counts: np.ndarray

    def buckets(self, bits: int) -> np.ndarray:
        """The range of each phrase among ``2**bits``, by a hash of its first two words."""
        known = np.concatenate(([0], np.fromiter(map(crc32, self.words.cast(pa.binary()).to_pylist()), np.uint64, len(self.words)) + np.uint64(1))).astype(np.uint64)
        h = mix(mix(known[self.keys >> 2 * BITS], 1) + known[self.keys >> BITS & MASK], 2)
        return (h >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(h), np.int64)

    def only(self, chosen: np.ndarray) -> Phrases:
        """The chosen phrases, with the words that they use."""
        keys = self.keys[chosen]
        used = np.zeros(len(self.words) + 1, bool)
        for shift in range(LONGEST):
            used[keys >> shift * BITS & MASK] = True
        used[0] = False
        number = np.cumsum(used) * used
        return Phrases(self.words.filter(pa.array(used[1:])), _renamed(keys, number), self.counts[chosen])

    def texts(self) -> pa.Array:
        """The phrases with their words joined by blanks."""
        words = np.array(["", *self.words.to_pylist()], object)
        out = words[self.keys >> 2 * BITS]
        for shift in (1, 0):
            more = np.flatnonzero(part := self.keys >> shift * BITS & MASK)
            out[more] += " " + words[part[more]]
        return pa.array(out, pa.string())


def _renamed(keys: np.ndarray, number: np.ndarray) -> np.ndarray:
    return number[keys >> 2 * BITS] << 2 * BITS | number[keys >> BITS & MASK] << BITS | number[keys & MASK]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    by = np.argsort(keys)
    keys, counts = keys[by], counts[by]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def read_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, A-Z lower-cased, and the piece between punctuation or line ends that each lies in."""
    data = _LOWER[np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass"), np.uint8)]
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], kind == 0, [False]))))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0]))
    return words, np.searchsorted(np.flatnonzero(kind == 2), starts)


def count_phrases(words: pa.Array, piece: np.ndarray, at: int, stop: int) -> Phrases:
    """Counts of the phrases that start at words ``at`` to ``stop`` and stay within a piece."""
    coded = words[at : stop + LONGEST - 1].dictionary_encode()
    number, own = coded.indices.to_numpy().astype(np.int64) + 1, piece[at : stop + LONGEST - 1]
    n = min(stop, len(words)) - at
    keys, found = number << 2 * BITS, [number[:n] << 2 * BITS]
    for k in range(1, LONGEST):
        keys = keys[:-1] | number[k:] << (LONGEST - 1 - k) * BITS
        found.append(keys[:n][own[k:][:n] == own[:-k][:n]])
    keys = np.concatenate(found)
    del found, number, own
    keys.sort()
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return Phrases(coded.dictionary.cast(pa.string()), keys[first], np.diff(first, append=len(keys)))


def united(parts: list[Phrases], bits: int = 0) -> list[Phrases]:
    """The parts as one, with summed counts; as several with different phrases if all words are too many to number."""
    words = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
    if len(words.dictionary) > MASK:
        halves = [[p.only((p.buckets(bits + 1) & 1) == side) for p in parts] for side in (0, 1)]
        return [x for half in halves for x in united(half, bits + 1)]
    number, at, keys = words.indices.to_numpy().astype(np.int64) + 1, 0, []
    for p in parts:
        keys.append(_renamed(p.keys, np.concatenate(([0], number[at : at + len(p.words)]))))
        at += len(p.words)
    return [Phrases(words.dictionary, *_summed(np.concatenate(keys), np.concatenate([p.counts for p in parts])))]


def _states(parent: np.ndarray, labels: np.ndarray, weights: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For arcs grouped by ``parent``: the state of each parent, the first arc and the size of each different state.

    States are told apart by 128 bits of hashes."""
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(parent)), bool), parent[1:] != parent[:-1])))
    if not len(first):
        return first, first, first
    sizes = np.diff(np.append(first, len(parent)))
    one, two = (np.add.reduceat(mix(mix(mix(labels.astype(np.uint64), salt) ^ weights.astype(np.uint64), salt) ^ targets.astype(np.uint64), salt), first) for salt in (21, 22))
    # Should two states share the first hash alone, some copies may stay apart, which costs only space.
    by = np.argsort(one)
    new = np.concatenate(([True], (one[by][1:] != one[by][:-1]) | (two[by][1:] != two[by][:-1])))
    state = np.empty(len(first), np.int64)
    state[by] = np.cumsum(new) - 1
    return state, first[by[new]], sizes[by[new]]


def spans(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``begins``, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)


def build(phrases: Phrases) -> dict:
    """The smallest automaton of ``phrases``, built from the ends of the phrases towards the root."""
    keys, counts = phrases.keys, phrases.counts
    levels, below, below_states = [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    for depth in range(LONGEST, 0, -1):
        shift = (LONGEST - depth) * BITS
        here = np.flatnonzero(keys >> shift & MASK)
        node = keys[here] >> shift
        new = np.concatenate((np.ones(min(1, len(node)), bool), node[1:] != node[:-1]))
        first, node = here[new], node[new]
        ends_here = (keys[first] & ((1 << shift) - 1)) == 0
        targets = np.zeros(len(node), np.int64)
        targets[np.searchsorted(node, below)] = below_states + 1
        labels, weights = node & MASK, counts[first] * ends_here
        parent = node >> BITS
        state, begins, sizes = _states(parent, labels, weights, targets)
        arcs = spans(begins, sizes)
        levels.append((labels[arcs], weights[arcs], targets[arcs], sizes))
        below, below_states = np.unique(parent), state
    levels.reverse()
    # States of a level follow those of the levels above it; a target of 0 leads nowhere.
    above = np.cumsum([len(level[3]) for level in levels])
    targets = [np.where(t > 0, t - 1 + n, 0) for (_, _, t, _), n in zip(levels, above)]
    return {"words": phrases.words, "labels": np.concatenate([x[0] for x in levels]), "weights": np.concatenate([x[1] for x in levels]),
            "targets": np.concatenate(targets), "sizes": np.concatenate([x[3] for x in levels])}


def spelled(automaton: dict) -> Phrases:
    """All phrases that an automaton counts, the shorter ones first."""
    sizes, begins = automaton["sizes"].astype(np.int64), np.cumsum(automaton["sizes"]) - automaton["sizes"]
    state, prefix, keys, counts = np.zeros(min(1, len(sizes)), np.int64), np.zeros(min(1, len(sizes)), np.int64), [], []
    for depth in range(LONGEST):
        arcs = spans(begins[state], sizes[state])
        prefix = np.repeat(prefix, sizes[state]) | automaton["labels"][arcs].astype(np.int64) << (LONGEST - 1 - depth) * BITS
        weights = automaton["weights"][arcs]
        keys.append(prefix[weights > 0])
        counts.append(weights[weights > 0])
        on = automaton["targets"][arcs] > 0
        state, prefix = automaton["targets"][arcs][on], prefix[on]
    return Phrases(automaton["words"], np.concatenate(keys), np.concatenate(counts))


def composed(automaton: dict, wanted: list[str]) -> np.ndarray:
    """The counts of ``wanted`` phrases, found by following all of them through the automaton at once; 0 if absent."""
    number = {w: i + 1 for i, w in enumerate(automaton["words"].to_pylist())}
    steps = np.zeros((len(wanted), LONGEST), np.int64)
    for i, phrase in enumerate(wanted):
        for k, word in enumerate(phrase.split(" ")):
            steps[i, k] = number.get(word, MASK)
    arcs = np.repeat(np.arange(len(automaton["sizes"])), automaton["sizes"]) << BITS | automaton["labels"]
    state, counts = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
    for k in range(LONGEST):
        counts[steps[:, k] > 0] = 0
        on = np.flatnonzero((steps[:, k] > 0) & (state >= 0))
        arc = np.minimum(np.searchsorted(arcs, seek := state[on] << BITS | steps[on, k]), len(arcs) - 1)
        hit = arcs[arc] == seek if len(arcs) else np.zeros(len(on), bool)
        counts[on] = np.where(hit, automaton["weights"][arc], 0) if len(arcs) else 0
        state[on] = np.where(hit & (automaton["targets"][arc] > 0), automaton["targets"][arc], -1) if len(arcs) else -1
    return counts


def to_batch(rows: list[tuple[str, int, int, Phrases]]) -> pa.RecordBatch:
    """One row for each (lang, range, words read, phrases), with the automaton in ``COLUMNS``."""
    built = [build(phrases) for *_, phrases in rows]

    def lists(name: str, kind: type) -> pa.Array:
        ends = np.cumsum([0, *(len(x[name]) for x in built)]).astype(np.int32)
        values = pa.concat_arrays([x[name] for x in built]) if name == "words" else pa.array(np.concatenate([x[name] for x in built]).astype(kind))
        found = pa.ListArray.from_arrays(pa.array(ends), values)
        return pc.binary_join(found, "\n") if name == "words" else found

    kinds = {"words": str, "labels": np.int32, "weights": np.int64, "targets": np.int32, "sizes": np.int32}
    keys = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
    return pa.record_batch([*keys, *(lists(c, t) for c, t in kinds.items())], ["lang", "range", "n_words", *kinds])


def from_row(batch: pa.RecordBatch | pa.Table, row: int) -> dict:
    """The automaton in one row."""
    words = batch.column("words")[row]
    words = pc.split_pattern(pa.array([words.as_py()]), "\n").values if len(words.as_buffer()) else pa.array([], pa.string())
    return {"words": words, **{c: batch.column(c)[row].values.to_numpy() for c in ("labels", "weights", "targets", "sizes")}}
