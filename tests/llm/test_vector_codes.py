"""Vector codes against comparing every part with every entry in whole numbers."""

import math
import random

import numpy as np
import pytest

from lakeward.llm import vector_codes


def brute(vectors):
    """Codes, errors and codebooks of (vec_id, vector) by full scans with Python integers."""
    rows = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in vectors)
    size = len(rows[0][1]) // 4
    parts = [[v[p * size : (p + 1) * size] for _, v in rows] for p in range(4)]
    books = [part[:256] for part in parts]

    def assign(part, book):
        away = [[sum((a - b) ** 2 for a, b in zip(x, entry)) for entry in book] for x in part]
        return [min(range(len(book)), key=lambda k: (d[k], k)) for d in away], [min(d) for d in away]

    for _ in range(4):
        for p in range(4):
            codes, _ = assign(parts[p], books[p])
            used = {k: [x for x, c in zip(parts[p], codes) if c == k] for k in set(codes)}
            books[p] = [[sum(c) // len(used[k]) for c in zip(*used[k])] if k in used else e for k, e in enumerate(books[p])]
    last = [assign(parts[p], books[p]) for p in range(4)]
    return {i: (bytes(last[p][0][k] for p in range(4)), sum(last[p][1][k] for p in range(4))) for k, (i, _) in enumerate(rows)}, books


@pytest.mark.parametrize("rows", [420, 30])
def test_codes_equal_full_scans(spark, rows):
    rng = random.Random(rows)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(20)]
    vectors = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for i in rng.sample(range(5000), rows)]
    vectors += [(6000 + k, vectors[k % 3][1]) for k in range(20)]  # equal vectors, so ties and unused entries
    odd = [(9000, None), (9001, [0.1] * 7 + [None]), (9002, [float("nan")] * 8), (9003, [float("inf")] * 8), (9004, []), (9005, [0.5] * 4)]
    df = spark.createDataFrame([(i, v, i % 3 or None, "own") for i, v in vectors + odd], "vec_id long, vector array<double>, label int, codes string").repartition(5)
    coded, books = vector_codes.compress(df)
    want, want_books = brute(vectors)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == want
    assert books.tolist() == want_books


def test_bounds_spare_most_scans_and_change_nothing():
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(0, 300, (3000, 16)))
    history = [x[:256].copy()]
    code, bound, stamp = np.zeros(3000, np.uint8), np.zeros((3000, 8), np.float32), np.zeros((3000, 8), np.uint8)
    work = []
    for _ in range(6):
        winner, away, n = vector_codes.nearest(x, history, code, bound, stamp)
        full = ((x[:, None] - history[-1][None]) ** 2).sum(2)
        assert (winner == full.argmin(1)).all() and (away == full.min(1)).all()
        code[:] = winner
        work.append(n)
        # Entries drift back and forth: their net displacement stays small.
        history.append(history[-1] + (-1) ** len(history) * 2)
    assert work[0] >= 3000 * 256 and work[-1] < 0.5 * work[0]


def test_empty_and_unequal_tables(spark):
    schema = "vec_id long, vector array<double>, label int"
    assert vector_codes.compress(spark.createDataFrame([], schema))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [0.0] * 6, 1)], schema))
