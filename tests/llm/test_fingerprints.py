"""Fingerprints add up from paragraphs and tell how much two texts share."""

import hashlib
import itertools

from pyspark.sql import functions as F

from strata.llm.fingerprints import add_fingerprints, fingerprints, likeness, with_paragraphs, without_paragraphs


def test_equal_for_the_same_paragraphs_in_any_order():
    lines = [b"one line", b"", b"another", b"another", "größer".encode()]
    same = {fingerprints([b"\n".join(x)])[0] for x in itertools.permutations(lines)}
    other = fingerprints([b"\n".join(lines[:-1]), b"\n".join([*lines, b"another"]), b"one line another", b"", b"\n"])
    assert len(same) == 1 and len({*same, *other}) == 6


def test_texts_side_by_side_have_their_own_fingerprints(documents):
    texts = [(r["text"] or "").encode() for r in documents.collect()]
    assert fingerprints(texts) == [fingerprints([x])[0] for x in texts]
    assert len(set(fingerprints(texts))) == len({tuple(sorted(x.split(b"\n"))) for x in texts})


def test_paragraphs_are_inserted_and_deleted(spark):
    """Texts made up for the test."""
    rows = spark.createDataFrame([("a\nb b\nc", "b b", "a\nc"), ("x" * 3000 + "\n", "", "x" * 3000)], "whole string, part string, rest string")
    f = add_fingerprints(rows, {"whole": "w", "part": "p", "rest": "r"})
    got = f.select(F.col("w") == with_paragraphs(F.col("r"), F.col("p")), F.col("r") == without_paragraphs(F.col("w"), F.col("p"))).collect()
    assert [tuple(x) for x in got] == [(True, True)] * 2


def test_likeness_follows_the_shared_part(spark):
    """Texts made up for the test: words that have no run of letters in common."""
    text = lambda start, end: " ".join(hashlib.sha1(str(i).encode()).hexdigest()[:9] for i in range(start, end))
    rows = [(text(0, 800), text(0, 800)), (text(0, 800), text(200, 1000)), (text(0, 800), text(3000, 3800)), (None, ""), ("", "word")]
    f = add_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"})
    same, most, none, empty, short = [r[0] for r in f.select(likeness(F.col("x"), F.col("y"))).collect()]
    assert same == empty == 1 and 0.6 < most < 0.9 and none < 0.2 and short == 0


def test_empty_tables_and_awkward_rows(awkward):
    made = add_fingerprints(awkward, {"text": "fingerprint"})
    assert made.where("fingerprint is not null").count() == awkward.count() and add_fingerprints(awkward.limit(0), {"text": "f"}).count() == 0
