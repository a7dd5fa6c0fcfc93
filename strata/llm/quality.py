"""Quality rules for training text, run as a cascade that stops early.

Each document must pass every rule, so their order changes the work and not
the verdict.  Rules are timed on a sample; those that reject the most per
second come first, and a rule looks only at documents that all before it passed.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import input_table
from .words import covered, hash_words, mix, text_bytes, text_slices, whole_windows, windows

SPACE, SYMBOLS = b" \t\n\r\v\f", b"#*$%&|<>"
REPEAT_WORDS, MIN_WORDS, MAX_REPEATED_PERCENT = 8, 20, 30
#: Documents, about, on which rules are timed.  Only their order depends on it.
SAMPLE_DOCUMENTS = 500
CAPITALS, CONTINUED = bytes(range(65, 91)), bytes(range(128, 192))


class Text:
    """A UTF-8 text with its words and its lines that hold a word."""

    def __init__(self, text: bytes):
        self.text, self.words = text, text.split()
        self.lines = [x for x in text.split(b"\n") if x and not x.isspace()]


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells whether a text is bad."""

    name: str
    rejects: Callable[[Text], bool]


def count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def length(text: bytes) -> int:
    """Characters of a UTF-8 text: all bytes but those that continue one."""
    return len(text) - count(text, CONTINUED)


def most_common(items: Iterable) -> int:
    """How often the most frequent item occurs."""
    return max(Counter(items).values(), default=0)


RUN_OF_ONE = re.compile(rb"(.)\1{29}")
LIST_SIGNS, ELLIPSES = (b"-", b"*", b"\xe2\x80\xa2", b">"), (b"...", b"\xe2\x80\xa6")
#: Fewest lines of a text whose lines are compared with each other.
SOME_LINES = 5


def many_lines(x: Text, percent: int, found: Callable[[bytes], bool]) -> bool:
    return len(x.lines) >= SOME_LINES and 100 * sum(map(found, x.lines)) > percent * len(x.lines)


RULES = (
    Rule("symbols", lambda x: 10 * count(x.text, SYMBOLS) > len(x.words)),
    Rule("capitals", lambda x: 2 * count(x.text, CAPITALS) > length(x.text) - count(x.text, SPACE)),
    Rule("shouting", lambda x: 10 * x.text.count(b"!!") > len(x.words)),
    Rule("word_length", lambda x: not 2 * len(x.words) <= length(x.text) - count(x.text, SPACE) <= 15 * len(x.words)),
    Rule("digits", lambda x: 3 * count(x.text, b"0123456789") > length(x.text)),
    Rule("one_character", lambda x: any(RUN_OF_ONE.search(word) for word in x.words if len(word) >= 30)),
    Rule("stutter", lambda x: 5 * sum(map(eq, x.words, x.words[1:])) > len(x.words)),
    Rule("few_words", lambda x: 20 * len(set(x.words)) < len(x.words)),
    Rule("list_lines", lambda x: many_lines(x, 90, lambda line: line.lstrip().startswith(LIST_SIGNS))),
    Rule("cut_lines", lambda x: many_lines(x, 30, lambda line: line.rstrip().endswith(ELLIPSES))),
    Rule("line_starts", lambda x: len(x.lines) >= SOME_LINES and 2 * most_common(tuple(line.split(None, 3)[:3]) for line in x.lines) > len(x.lines)),
    Rule("one_phrase", lambda x: 15 * most_common(zip(x.words, x.words[1:], x.words[2:])) > len(x.words)),
)

BASE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, rejected_by string"


def repeated_words(texts: list[bytes], window: int = REPEAT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many lie in a window that it holds twice."""
    words, starts = hash_words(texts, lower=False)
    n_words, keys = np.diff(starts), windows(words, window)
    at = np.flatnonzero(whole_windows(starts, window, len(keys)))
    keys = mix(keys[at] + np.searchsorted(starts, at, side="right").astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(words), bool)
    flags[at[order[1:][same]]] = flags[at[order[:-1][same]]] = True
    sums = np.concatenate([[0], np.cumsum(covered(flags, window, len(words)))])
    return n_words, sums[starts[1:]] - sums[starts[:-1]]


def judge(texts: list[bytes], cascade: Iterable[Rule], rules: Iterable[Rule]) -> Iterator[tuple]:
    """The values of :data:`BASE` for each text.  ``cascade`` has the ``rules``
    in the order to run them."""
    for text, n_words, repeated in zip(texts, *(x.tolist() for x in repeated_words(texts)), strict=True):
        x = Text(text)
        failed = fails_base(n_words, repeated)
        bad = not failed and any(rule.rejects(x) for rule in cascade)
        # Of the rules that reject a text, the first as listed is named, whichever ran first.
        why = "base" if failed else next(rule.name for rule in rules if rule.rejects(x)) if bad else None
        yield n_words, length(text) - count(text, SPACE), count(text, SYMBOLS), len(x.lines) - len(set(x.lines)), repeated, failed, why is None, why


def fails_base(n_words: int, repeated: int) -> bool:
    return n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words


def time_rules(texts: Iterable[bytes], rules: Iterable[Rule]) -> Iterator[tuple[str, float, int]]:
    """Name, seconds and rejected texts of each rule, over those that pass the base check."""
    texts = list(texts)
    good = [Text(x) for x, n, repeated in zip(texts, *repeated_words(texts), strict=True) if not fails_base(n, repeated)]
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, good))
        yield rule.name, time.perf_counter() - began, rejected


def by_gain(rules: Iterable[Rule], figures: Iterable[tuple[str, float, int]]) -> list[Rule]:
    """``rules`` by texts rejected per second, most first; of equal ones the fastest."""
    of = {name: (-rejected / (seconds + 1e-9), seconds) for name, seconds, rejected in figures}
    return sorted(rules, key=lambda x: of.get(x.name, (0, 0)))


def cascade_for(documents: DataFrame, rules: tuple[Rule, ...], size: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """The order for ``documents``, from about ``size`` whole texts all over the table."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, seconds, rejected = zip(*time_rules(text_bytes(batch), rules), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(seconds), pa.array(rejected, pa.int64())], ["name", "seconds", "rejected"])

    if not rules:
        return []
    share = min(1.0, size / max(1, documents.count()))
    sample = documents.select(F.col("text").cast("string").alias("text")).sample(share, seed=1)
    figures = sample.mapInArrow(measure, "name string, seconds double, rejected long").groupBy("name").agg(F.sum("seconds"), F.sum("rejected"))
    return by_gain(rules, map(tuple, figures.collect()))


def quality_report(documents: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id, what was counted in its text, and the verdict.

    ``base_failed`` is set for texts of fewer than 20 words or with over 30 % of
    the words in repeated 8-word windows; NULL and empty texts are among them.
    Other texts go through the cascade.  ``rejected_by`` names the first of
    ``rules`` that rejects the text, in the order given.
    """
    rules = tuple(rules)
    texts = documents.select("doc_id", F.col("text").cast("string"))
    ordered = cascade_for(texts, rules)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in BASE.split(", ")]
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
        for batch in text_slices(batches):
            columns = zip(*judge(text_bytes(batch), ordered, rules), strict=True)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x, t) for x, t in zip(columns, types, strict=True))], ["doc_id", *names])

    return texts.mapInArrow(report, f"doc_id {dict(texts.dtypes)['doc_id']}, {BASE}")


def keep_good(documents: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """The documents that pass, with all their columns.

    Each row is judged by its own text, whatever its doc_id.
    """
    rules = tuple(rules)
    ordered = cascade_for(documents, rules)

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [x.split()[0] for x in BASE.split(", ")].index("kept")
        for batch in text_slices(batches):
            yield batch.filter(pa.array([x[kept] for x in judge(text_bytes(batch), ordered, rules)], pa.bool_()))

    return documents.mapInArrow(passing, documents.schema)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of every document."""
    return quality_report(input_table(spark, data_dir, "documents"))
