"""Runs against brute force over words that repeat a lot."""

import random

import numpy as np
import pytest

from strata.llm.common_prefixes import CommonPrefixes
from strata.llm.periodic_runs import find_runs, periodic_runs


def brute_force(words, repeats, least):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        end = 0
        while end + period < len(words):
            start = end
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, repeats * period):
                found.setdefault((start, end - start + period), period)
            end += end == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(draw):
    """Phrases of few different words, made up for the test, each repeated some times."""
    words = []
    while draw.random() < 0.85 and len(words) < 150:
        phrase = [draw.choice(draw.choice(["ab", "abcdefgh"])) for _ in range(draw.randrange(1, 9))]
        words += (phrase * draw.randrange(1, 9))[:draw.randrange(1, 60)]
    return words


@pytest.mark.parametrize(("repeats", "least"), [(4, 6), (3, 5), (6, 1)])
def test_runs_as_brute_force_finds_them(repeats, least):
    draw = random.Random(repeats)
    for _ in range(300):
        texts = [made_up_words(draw) for _ in range(draw.randrange(1, 6))]
        got = find_runs([" ".join(x).encode() for x in texts], repeats, least)
        assert [list(map(tuple, x.T.tolist())) for x in got] == [brute_force(x, repeats, least) for x in texts]


def test_common_prefixes_of_all_pairs():
    draw = np.random.default_rng(2)
    for n in (2, 13, 14, 60, 90):
        words = draw.integers(0, 2, n)
        words[n // 2:] = words[:n - n // 2]
        a, b = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n)))
        a, b = a[a != b], b[a != b]
        got = np.minimum(CommonPrefixes(words, n)(a, b), n - np.maximum(a, b))
        want = [next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), n) for i, j in zip(a, b)]
        assert got.tolist() == want


def test_repeated_phrases_collapse(spark):
    rows = [(1, "so it is " + "on and " * 6 + "on  it\ngoes"), (1, None), (None, "a " * 5), (None, "a " * 6), (2, ""), (3, "x y\n" * 40_000)]
    table = spark.createDataFrame([(*x, "extra") for x in rows], "doc_id long, text string, runs string")
    got = [(r["n_runs"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(table).collect()]
    assert got == [(1, [(3, 13, 2)], "so it is on and it goes"), (0, [], ""), (0, [], "a a a a a"), (1, [(0, 6, 1)], "a"), (0, [], ""), (1, [(0, 80_000, 2)], "x y")]
    assert periodic_runs(table.limit(0)).count() == 0
