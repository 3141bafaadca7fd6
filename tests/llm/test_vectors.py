"""Whitening and vector codes against plain computations on small tables."""

import hashlib
from decimal import Decimal
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from wagelens.llm.vector_codes import Codebooks, compress
from wagelens.llm.whitening import greatest_roots, polynomial_modulo, roots_above, whiten

ODD = [(900, None, 1, "x"), (901, [1.0, None, 1.0], 1, "x"), (902, [float("nan")] * 3, None, "x"), (903, [float("-inf")] * 3, 1, "x")]
SCHEMA = "vec_id long, embedding array<double>, label int, component string"


def vector_table(spark, vectors, odd=()):
    return spark.createDataFrame([(k, [float(x) for x in v], k % 3 or None, "x") for k, v in enumerate(vectors)] + list(odd), SCHEMA)


def test_roots_of_a_known_polynomial():
    matrix = [[2, 0, 0, 0], [0, 2, 0, 0], [0, 0, 7, 0], [0, 0, 0, 0]]
    p = 2**31 - 1
    polynomial = [c - p if 2 * c > p else c for c in polynomial_modulo(matrix, p).tolist()]
    assert polynomial == [0, -28, 32, -11, 1]
    assert [roots_above(polynomial, at, 1) for at in (-1, 0, 3, 4, 13, 14)] == [4, 3, 3, 1, 1, 0]
    assert [round(r, 20) for r in greatest_roots(polynomial, 9)] == [7, 2, 2]


@pytest.mark.parametrize("stretch", [1, 1e3, 2e7, 1e30])
def test_whitening_matches_numpy(spark, stretch):
    """One component stretched far beyond the others must not blur them."""
    draw = np.random.default_rng(3)
    table = draw.normal(size=(60, 5)).round(2) * [3, 1, 2, 1, 1]
    table[20:30] = table[0]
    table[7, 1] *= stretch
    found = whiten(vector_table(spark, table, ODD)).collect()
    x = np.array([[min(floor(v * 256), 2**63 - 1) for v in row] for row in table], object)
    fit = np.array(sorted({tuple(row) for row in x.tolist()}), object)
    assert len(found) == 4 * len(table) and {r.n for r in found} == {len(fit)}
    assert all(r.identity_error < 1e-9 for r in found)
    centred = len(fit) * x - fit.sum(axis=0)
    assert all(r.deviation == (centred[r.vec_id] ** 2).sum() for r in found if (centred[r.vec_id] ** 2).sum() < 10**38)
    if stretch < 1e6:  # beyond that, numpy itself blurs the others
        values, vectors = np.linalg.eigh(np.cov(fit.astype(float).T, bias=True))
        for k in range(4):
            want = (x - fit.mean(axis=0)).astype(float) @ vectors[:, -1 - k] / values[-1 - k] ** 0.5
            got = np.array([r.whitened for r in sorted(found, key=lambda r: r.vec_id) if r.component == k + 1])
            assert min(abs(got - want).max(), abs(got + want).max()) < 1e-5
            assert all(r.explained == pytest.approx(values[-1 - k] / values.sum()) for r in found if r.component == k + 1)


def test_whitening_of_vectors_without_variance(spark):
    flat = vector_table(spark, [[1, 2, 3]] * 4)
    assert whiten(flat).count() == whiten(flat.limit(0)).count() == 0
    line = whiten(vector_table(spark, [[0, 0], [1, 1], [2, 2], [2, 2]])).collect()
    assert {r.component for r in line} == {1} and line[0].explained == 1.0 and isinstance(line[0].deviation, Decimal)


def plain_codes(table):
    """Codes, errors and codebooks by comparing every part with every entry."""
    width = -(-table.shape[1] // 8)
    rows = [[[floor(Fraction(x) * 4096) for x in part] for part in np.pad(v, (0, 8 * width - len(v))).reshape(8, width)] for v in table.tolist()]
    books = [[row[p] for row in rows[:16]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda k: (far(part, book[k]), k))
    for _ in range(6):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for row in rows:
                members[nearest(row[p], book)].append(row[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else old for m, old in zip(members, book, strict=True)]
    codes = [[nearest(part, book) for part, book in zip(row, books, strict=True)] for row in rows]
    errors = [sum(far(part, book[k]) for part, book, k in zip(row, books, code, strict=True)) for row, code in zip(rows, codes, strict=True)]
    return ["".join(f"{k:02x}" for k in code) for code in codes], errors, books


@pytest.mark.parametrize("most", [1, 1e6])
def test_codes_match_all_comparisons(spark, most):
    draw = np.random.default_rng(4)
    table = draw.integers(-3, 4, size=(200, 20)) / 4  # many ties
    table[150:] = draw.normal(size=(50, 20))
    table[9, 4] = most  # too large for squares in a long
    codes, errors, books = plain_codes(table)
    found = {r.vec_id: r for r in compress(vector_table(spark, table, ODD)).collect()}
    assert [found[k].code for k in range(200)] == codes and len(found) == 200
    assert [found[k].error for k in range(200)] == errors
    assert found[3].label_error == sum(errors[::3]) and found[1].label_error == sum(errors[1::3])
    assert found[0].codebooks_sha256 == hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_codes_of_few_and_repeated_vectors(spark):
    few = vector_table(spark, [[0.5] * 3, [0.5] * 3, [1e300] * 3])
    assert [r.code for r in compress(few).orderBy("vec_id").collect()] == ["00" * 8, "00" * 8, "02" * 3 + "00" * 5]
    assert compress(few.limit(0)).count() == 0


def test_lists_of_neighbours_lead_to_the_lower_of_two_nearest():
    books = Codebooks([[[100 * k] for k in range(16)]])
    codes, far = books.nearest(np.array([[[1510]], [[49]], [[50]], [[51]]]))
    assert codes.ravel().tolist() == [15, 0, 0, 1] and far.ravel().tolist() == [100, 2401, 2500, 2401]
