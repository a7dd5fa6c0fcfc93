"""Hard negatives against a plain search in whole numbers."""

import math

import numpy as np
import pytest

from strata.llm.hard_negatives import Residues, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, square string"


def plain_search(rows, anchor, positives=5, negatives=3):
    kept = {}
    for i, vector, label, _ in sorted((r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[2])):
        kept.setdefault(i, ([math.floor(256 * x) for x in vector], label))
    found = []
    for i, (vector, label) in kept.items():
        if anchor(i):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, own) for j, (v, own) in kept.items() if j != i)
            for p, j, _ in [x for x in scored if x[2] == label][:positives]:
                window = [x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p]
                found += [(i, j, k + 1, n, -p, -q) for k, (q, n, _) in enumerate(window[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("scale", [0.3, 900.0])
def test_negatives_as_a_plain_search_finds_them(spark, scale):
    """Vectors made up for the test: some repeat, some lack a label, a component or an id."""
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(4, 6))
    rows = [(i, [float(np.float32(x)) for x in (centres[draw.integers(4)] + draw.normal(size=6) * 0.6) * scale], int(draw.integers(4)), "extra") for i in range(150)]
    rows += [(200 + i, rows[3][1], i % 4, None) for i in range(30)]
    odd = [(None, rows[0][1], 1, None), (300, None, 1, None), (301, [1.0, None] * 3, 1, None), (302, [float("nan")] * 6, 1, None), (303, [float("inf")] * 6, 1, None), (304, rows[0][1], None, None)]
    table = spark.createDataFrame(rows + rows[:9] + odd, SCHEMA)
    got = sorted(map(tuple, hard_negatives(table, lambda i: i % 5 == 0).collect()))
    assert len(got) > 100 and got == plain_search(rows + odd, lambda i: i % 5 == 0)


def test_empty_and_single_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1, None), (1, [], 1, None)], SCHEMA)
    for rows in (table.limit(0), table.limit(1), table):
        assert hard_negatives(rows, lambda i: i >= 0).collect() == []


@pytest.mark.parametrize(("most", "width"), [(3, 5), (300, 64), (2**20, 1500), (2**29, 7)])
def test_products_are_exact(most, width):
    draw = np.random.default_rng(1)
    left, right = draw.integers(-most, most + 1, (9, width)), draw.integers(-most, most + 1, (11, width))
    left[0], right[0] = most, -most
    exact = Residues(width * most * most, width)
    assert (exact.products(exact.split(left), exact.split(right)) == left @ right.T).all()
