"""Counts the tokens of a document's sections without encoding the sections on their own.

A text is encoded once, as a whole, as a model will see it. The spans of its tokens are then joined with
those of its sections. A token that crosses a boundary goes to the section that holds most of its bytes, the
earlier one on ties, so that the counts of the sections add up to those of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.encoding import encoder


def line_ends(text: bytes) -> np.ndarray:
    """Each line with its line feed is a section."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section. Both lists ascend and end with the text."""
    begins = np.concatenate(([0], token_ends[:-1]))
    first = np.minimum(np.searchsorted(section_ends, begins, "right"), len(section_ends) - 1)
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for i in np.flatnonzero(last > first):
        cuts = np.concatenate(([begins[i]], section_ends[first[i] : last[i]], [token_ends[i]]))
        owner[i] = first[i] + np.argmax(np.diff(cuts))
    return np.bincount(owner, minlength=len(section_ends))


def section_tokens(docs: DataFrame, tokenizer: str, sections: Callable[[bytes], np.ndarray] = line_ends) -> DataFrame:
    """``doc_id``, ``section`` (from 0), ``n_bytes`` and ``n_tokens`` for every section of ``docs`` (doc_id, text).

    ``sections`` gives the ends of a text's sections in bytes. A null or empty text has one empty section."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ends, counts = [], []
                for text in part.column(1).to_pylist():
                    ends.append(sections(text.encode()) if text else np.zeros(1, np.int64))
                    counts.append(attribute(known.byte_ends(text), ends[-1]) if text else np.zeros(1, np.int64))
                sizes = np.fromiter(map(len, ends), np.int64, len(ends))
                doc = part.column(0).take(pa.array(np.repeat(np.arange(len(part)), sizes)))
                yield pa.record_batch([doc, pa.array(np.concatenate([np.arange(n) for n in sizes])), pa.array(np.concatenate([np.diff(e, prepend=0) for e in ends])),
                                       pa.array(np.concatenate(counts))], ["doc_id", "section", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, section long, n_bytes long, n_tokens long")
