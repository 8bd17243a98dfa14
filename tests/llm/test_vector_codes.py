"""Vector codes against a plain k-means over the same whole numbers."""

import numpy as np
import pytest

from marketlake.llm import vector_codes
from marketlake.llm.vector_codes import Quantiser

SCHEMA = "vec_id long, embedding array<float>, label int, code string, sums int"


def plain(vectors, how):
    """Codebooks, codes and errors by comparing every part with every entry in every round."""
    x = np.array([[np.floor(how.scale * float(np.float32(v))) for v in row] for row in vectors], np.int64).reshape(len(vectors), how.parts, -1)
    book = x[: how.entries].swapaxes(0, 1).copy()
    for _ in range(how.rounds + 1):
        last = book.copy()
        far = ((x[:, :, None] - book[None]) ** 2).sum(-1)
        code = far.argmin(-1)
        for p in range(how.parts):
            for e in range(book.shape[1]):
                own = x[code[:, p] == e, p]
                if len(own):
                    book[p, e] = [int(s) // len(own) for s in own.sum(0)]
    return last, code, far.min(-1).sum(1)


@pytest.mark.parametrize("how, spread", [(Quantiser(), 0.2), (Quantiser(parts=2, entries=5, rounds=12), 0.2), (Quantiser(parts=4, entries=7, rounds=4, scale=8), 0.3), (Quantiser(), 900.0)])
def test_codes_equal_those_without_bounds(spark, how, spread):
    rng = np.random.default_rng(5)
    rows = (rng.normal(0, spread, (900, 16)) + rng.integers(0, 4, (900, 1)) * spread).tolist()
    rows[40:60] = [rows[3]] * 20
    book, code, error = plain(rows, how)
    odd = [(5000, None, 1), (5001, [None] * 16, 1), (5002, [float("nan")] * 16, None), (5003, [float("inf")] * 16, 1), (5004, [], 2)]
    table = [(i, v, i % 3 or None) for i, v in enumerate(rows)] + odd
    df = spark.createDataFrame([(*r, "x", 1) for r in table], SCHEMA).repartition(5)
    coded, found = vector_codes.compress(df, how)
    assert (found == book).all()
    got = {r.vec_id: r for r in vector_codes.with_label_errors(coded).collect()}
    assert len(got) == len(rows)
    for i in range(len(rows)):
        assert (list(got[i].code), got[i].error) == (code[i].tolist(), error[i])
        assert got[i].label_error == sum(error[j] for j in range(i % 3, len(rows), 3))
    near = vector_codes.decode([bytes(got[i].code) for i in range(len(rows))], found, how)
    assert ((near - np.array(rows)) ** 2).sum() <= 1.1 * error.sum() / how.scale**2 + len(rows) * 16 / how.scale**2


def test_few_and_repeated_vectors(spark):
    make = lambda rows: vector_codes.compress(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), Quantiser(parts=2, entries=4))
    coded, book = make([(1, None, 1)])
    assert coded.count() == 0 and book.shape == (2, 0, 0)
    coded, book = make([(1, [0.5, 1.0], 1), (1, [0.5, 1.0], 1), (None, [2.0, 1.0], None)])
    assert book.shape == (2, 2, 1) and sorted(bytes(r.code) for r in coded.collect()) == [b"\0\0", b"\0\0", b"\1\0"]
    with pytest.raises(Exception, match="length|components"):
        make([(1, [0.5, 1.0], 1), (2, [0.5, 1.0, 2.0, 3.0], 1)])[0].count()
