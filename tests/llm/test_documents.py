"""Operators on documents against brute force over small made-up tables."""

import hashlib
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import exact_dedup, language_model, line_dedup, packing, pieces, quality, similar_documents, substring_dedup
from strata.llm.fm_index import WordIndex
from strata.llm.words import text_bytes, text_slices

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
WORD_TOKENS, PIECE_MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("word_bpe_49k.json", "piece_bpe_32k.model"))
GOOD_TEXT = "This is a plain text of many words which says something new in each of its clauses and then comes to a calm end."


def texts(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_equal_texts_form_groups(documents):
    want = texts(documents)
    got = by_id(exact_dedup.group_equal_texts(documents, block_bytes=8))
    copies = Counter(want.values())
    for i, text in want.items():
        keep = max(k for k, x in want.items() if x == text)
        assert tuple(got[i]) == (i, keep, copies[text], keep == i, hashlib.sha256(text.encode()).hexdigest())


def test_later_copies_of_three_lines_go(documents):
    seen, got = set(), by_id(line_dedup.dedupe_lines(documents))
    for i, text in sorted(texts(documents).items()):
        lines, gone = text.split("\n"), set()
        filled = [k for k, x in enumerate(lines) if WORDS.search(x)]
        for a, _, c in zip(filled, filled[1:], filled[2:]):
            key = tuple(lines[k] for k in filled if a <= k <= c)
            gone |= set(range(a, c + 1)) if key in seen else set()
            seen.add(key)
        assert (got[i]["text"] or "") == "\n".join(x for k, x in enumerate(lines) if k not in gone)
        assert got[i]["n_removed_lines"] == len(gone) and got[i]["id"] == "extra"


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    """Texts made up for the test: one passage recurs; the others stand once, some under the same id or none."""
    passage = "\n".join(f"line {k} of a passage" for k in range(3))
    once = ["\n".join(f"text {i} says {k} alone" for k in range(4)) for i in range(2)]
    rows = [(1, passage), (None, once[0]), (5, once[1]), (5, passage + "\nend"), (None, passage + "\ntail")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["text"] for r in line_dedup.dedupe_lines(table).collect()} == {"", *once, "end", passage + "\ntail"}
    assert {r["text"] for r in substring_dedup.remove_repeats(table, 15).collect()} == {"", *once, "end", "tail"}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_documents_are_linked(documents, size, percent):
    sets = {}
    for i, text in texts(documents).items():
        w = WORDS.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    linked = {i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])} for i in sets}
    assert any(linked.values())
    got = by_id(similar_documents.similar_documents(documents, size, percent))
    for i in sets:
        reach, new = {i}, {i}
        while new:
            new = set().union(*(linked[x] for x in new)) - reach
            reach |= new
        assert tuple(got[i]) == (i, len(sets[i]), min(reach), len(linked[i]))


def test_short_near_copies_meet_where_one_holds_common_words(spark):
    """Texts made up for the test: only the second of each pair ends in words that many hold."""
    first = [" ".join(f"w{i}x{k}" for k in range(57)) for i in range(20)]
    rows = [(2 * i + k, x + end) for i, x in enumerate(first) for k, end in enumerate(["", " of the day"])]
    got = by_id(similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90))
    assert {i: (r["component_id"], r["n_links"]) for i, r in got.items()} == {i: (i - i % 2, 1) for i, _ in rows}


@pytest.mark.parametrize("window", [4, 35])
def test_repeated_passages_go(documents, window):
    words = {i: WORDS.findall(x) for i, x in texts(documents).items()}
    seen = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    got = by_id(substring_dedup.remove_repeats(documents, window))
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(k, k + window)}
        assert WORDS.findall(got[i]["text"] or "") == [x for k, x in enumerate(w) if k not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))


def test_a_common_phrase_does_not_fill_one_shard(spark, monkeypatch):
    """Texts made up for the test: one phrase between words that differ, some of which recur."""
    most, search = [], substring_dedup.search_shards

    def watched(found, shards, window):
        most.extend(r["count"] for r in found.groupBy("seed").count().collect())
        return search(found, shards, window)

    monkeypatch.setattr(substring_dedup, "SHARD_SEGMENTS", 80)
    monkeypatch.setattr(substring_dedup, "search_shards", watched)
    rows = [(i, f"a{i} b{i % 45} the rest of the day c{i % 50} d{i}") for i in range(90)] + [(90, "x y z u v w q"), (91, "x y z u v w r")]
    got, window = by_id(substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 6)), 6
    seen = Counter(tuple(w[k:k + window]) for _, x in rows for w in [x.split()] for k in range(len(w) - window + 1))
    for i, text in rows:
        w = text.split()
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(k, k + window)}
        assert got[i]["text"].split() == [x for k, x in enumerate(w) if k not in gone]
    assert max(most) <= 10


def test_index_counts_windows_as_brute_force_does():
    draw = np.random.default_rng(3)
    for _ in range(40):
        lengths, window = draw.integers(1, 30, 6), int(draw.integers(1, 7))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        words, copies = draw.integers(0, 3, starts[-1]).astype(np.uint64), draw.integers(1, 3, 6)
        places = [(k, i) for i in range(6) for k in range(starts[i], starts[i + 1] - window + 1)]
        seen = Counter()
        for k, i in places:
            seen[tuple(words[k:k + window])] += copies[i]
        want = np.zeros(len(words), bool)
        want[[k for k, _ in places if seen[tuple(words[k:k + window])] > 1]] = True
        assert (WordIndex(words, starts, copies).repeated_windows(window) == want).all()


def test_quality_counts_and_verdicts(documents, spark):
    got = by_id(quality.quality_report(documents))
    for i, text in texts(documents).items():
        w, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = len({j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)})
        failed = len(w) < 20 or 100 * repeated > 30 * len(w)
        assert tuple(got[i])[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and got[i]["kept"])
    rows = spark.createDataFrame([(1, GOOD_TEXT), (2, GOOD_TEXT.upper()), (3, GOOD_TEXT.replace(" ", " | "))], "doc_id long, text string")
    assert [r["doc_id"] for r in quality.keep_good(rows).collect()] == [1]


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(None, GOOD_TEXT), (None, "short"), (7, GOOD_TEXT.upper()), (7, GOOD_TEXT), (8, None)]
    assert [tuple(r) for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [(None, GOOD_TEXT), (7, GOOD_TEXT)]


#: Texts made up for the test, each bad in the way that its name tells.
BAD_TEXTS = {
    "symbols": GOOD_TEXT.replace(" ", " | "), "capitals": GOOD_TEXT.upper(), "shouting": GOOD_TEXT.replace(" a ", "!! a ").replace(" is ", "!! is ") + "!!",
    "word_length": GOOD_TEXT.replace(" ", "abcdefghijklmno" + "pqrstuv ").replace("is", "on"), "digits": " ".join(str(1000 + i) for i in range(30)), "one_character": GOOD_TEXT + " " + "é" * 5 + "w" * 30,
    "stutter": GOOD_TEXT + " so so so so so so so so", "list_lines": "\n".join(f"- {w}" for w in GOOD_TEXT.split()), "cut_lines": GOOD_TEXT.replace(" ", " ...\n"),
    "line_starts": "\n".join(f"read more about {w}" for w in GOOD_TEXT.split()), "one_phrase": GOOD_TEXT + " go on now".join([" x", " y", " z", " v", " w"]),
}


def plain_reasons(text):
    """The rules that a text breaks, worked out from its characters."""
    words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
    n, chars, some = len(words), sum(map(len, words)), len(lines) >= 5
    most = lambda items: max(Counter(items).values(), default=0)
    found = {
        "symbols": len(re.findall(r"[#*$%&|<>]", text)) > n / 10, "capitals": len(re.findall("[A-Z]", text)) > chars / 2, "shouting": text.count("!!") > n / 10,
        "word_length": not 2 <= chars / n <= 15, "digits": len(re.findall("[0-9]", text)) > len(text) / 3, "one_character": any(w[i] * 30 == w[i:i + 30] for w in words for i in range(len(w)) if w[i] < "\x80"),
        "stutter": sum(words[i] == words[i - 1] for i in range(1, n)) > n / 5, "few_words": len(set(words)) < n / 20,
        "list_lines": some and sum(x.strip()[0] in "-*•>" for x in lines) > 0.9 * len(lines), "cut_lines": some and sum(x.rstrip().endswith(("...", "…")) for x in lines) > 0.3 * len(lines),
        "line_starts": some and most(tuple(WORDS.findall(x)[:3]) for x in lines) > len(lines) / 2, "one_phrase": most(tuple(words[i:i + 3]) for i in range(n - 2)) > n / 15,
    }
    return [name for name, bad in found.items() if bad]


def test_the_cascade_gives_the_plain_verdict_in_any_order(documents):
    every = [x or "" for x in texts(documents).values()] + [GOOD_TEXT, *BAD_TEXTS.values()]
    want = []
    for text, (n, _, _, _, _, failed, kept, why) in zip(every, quality.judge([x.encode() for x in every], quality.RULES, quality.RULES), strict=True):
        reasons = ["base"] if failed else plain_reasons(text)
        assert (kept, why) == (not reasons, reasons[0] if reasons else None)
        want.append(why)
    assert [x[7] for x in quality.judge([x.encode() for x in every], quality.RULES[::-1], quality.RULES)] == want
    assert want[-len(BAD_TEXTS) - 1] is None
    assert all(name in plain_reasons(text) for name, text in BAD_TEXTS.items())


def test_cascade_puts_rejections_per_second_first(spark):
    never, always = quality.Rule("never", lambda x: False), quality.Rule("always", lambda x: True)
    assert [x.name for x in quality.by_gain((never, always), [("never", 0.1, 0), ("always", 5.0, 9)])] == ["always", "never"]
    rows = spark.createDataFrame([(GOOD_TEXT,)] * 50, "text string")
    assert [x.name for x in quality.cascade_for(rows, (never, always))] == ["always", "never"]
    assert quality.cascade_for(rows, ()) == []


def test_packed_pieces_hold_all_tokens(documents):
    from tokenizers import Tokenizer

    tokenizer, length = Tokenizer.from_file(WORD_TOKENS), 64
    rows = packing.pack_documents(documents, WORD_TOKENS, length).toPandas()
    for i, text in texts(documents).items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows["doc_id"] == i].sort_values("piece")
        assert [(r.start, r.length, r.ids_crc32) for r in own.itertuples()] == [
            (k, len(ids[k:k + length]), zlib.crc32(ids[k:k + length].tobytes())) for k in range(0, len(ids), length)]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() <= length
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / length + 1


def test_a_task_holds_the_words_of_few_texts_at_once():
    batch = pa.record_batch({"text": ["some words of text " * 5000] * 80})
    tracemalloc.start()
    try:
        n_words = sum(int(quality.repeated_words(text_bytes(x))[0].sum()) for x in text_slices([batch]))
        assert n_words == 80 * 20_000 and tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


def test_a_task_remembers_the_ids_of_few_words():
    """Words made up for the test, all different."""
    letters = str.maketrans("0123456789", "abcdefghij")
    encode, most = packing.TextIds(WORD_TOKENS), 0
    for start in range(0, 500_000, 50_000):
        words = [str(i).translate(letters) for i in range(start, start + 50_000)]
        ids = encode([" ".join(words).encode()])[0]
        most = max(most, len(encode.known))
    assert most <= 360_000
    assert np.frombuffer(ids, "<u4").tolist() == encode.tokenizer.encode(" ".join(words), add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert bins.tolist() == [2, 1, 1, 2, 0] and offsets.tolist() == [0, 0, 7, 6, 0]


def test_sampled_pieces_decode_to_the_text(documents):
    encoded = pieces.encode_pieces(documents, PIECE_MODEL, seed=1).cache()
    assert {r["doc_id"]: r["text"] for r in pieces.decode_pieces(encoded, PIECE_MODEL).collect()} == {r["doc_id"]: r["text"] for r in documents.collect()}
    again = {r["doc_id"]: r["pieces"] for r in pieces.encode_pieces(documents.repartition(7), PIECE_MODEL, seed=1).collect()}
    other = {r["doc_id"]: r["pieces"] for r in pieces.encode_pieces(documents, PIECE_MODEL, seed=2).collect()}
    first = {r["doc_id"]: r["pieces"] for r in encoded.collect()}
    assert first == again and first != other
    encoded.unpersist()


def test_scores_follow_corpus_counts(documents):
    got = by_id(language_model.score_texts(documents, documents["doc_id"] % 5 == 0))
    tokens = {i: [*re.sub("[A-Z]", lambda x: x[0].lower(), x).split(), None] if x.isascii() else [*WORDS.findall(re.sub("[A-Z]", lambda y: y[0].lower(), x)), None] for i, x in texts(documents).items()}
    counts = Counter(x for i, w in tokens.items() if i % 5 for x in w)
    total = sum(counts.values())
    for i, w in tokens.items():
        base = sum(np.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert got[i]["score"] < 0


def plain_chance(model, kind, before):
    """Log10 probability of a class, with one loop for each sum."""
    side = int(len(model.place) ** 0.5)
    guess = [sum(model.context[c][d] * w[d] for c, w in zip(before, model.weights, strict=True)) for d in range(model.context.shape[1])]
    weigh = lambda row: np.exp(sum(g * t for g, t in zip(guess, model.target[row], strict=True)) + model.bias[row])
    group, place = model.place[kind] // side, model.place[kind]
    groups, members = [weigh(side * side + i) for i in range(side)], [weigh(group * side + i) for i in range(side)]
    return np.log10(groups[group] / sum(groups) * members[place % side] / sum(members))


def test_model_is_normalised_and_learns_from_several_words():
    """Sequences made up for the test: a class follows from the one before the last."""
    draw = np.random.default_rng(3)
    texts = []
    for _ in range(300):
        kind = [0, *draw.integers(1, 16, 2)]
        texts.append([int(x) for x in kind[1:]])
        for _ in range(60):
            texts[-1].append(1 + (texts[-1][-2] * 7 + int(draw.random() < 0.2)) % 15)
    column = pa.array(texts, pa.list_(pa.int16()))
    kind, before = language_model.with_context(column, language_model.BEFORE)
    assert before[:, :2].tolist() == [[0, texts[0][0]], [0, 0], [0, 0], [0, 0]]
    pairs = np.bincount(before[0].astype(int) * 16 + kind, minlength=256).reshape(16, 16).astype(np.float32)
    model = language_model.train(pairs, size=8)
    weights, tokens = language_model.learn_weights(model, [column] * 5)
    learnt = language_model.Model(**{**vars(model), "weights": weights})
    scorer = language_model.Scorer(learnt)
    assert tokens == 5 * len(kind)
    assert scorer.log_chances(kind, before).mean() > language_model.Scorer(model).log_chances(kind, before).mean()
    every = np.arange(16)
    for at in (0, 5, 77):
        got = scorer.log_chances(every, np.repeat(before[:, at:at + 1], 16, axis=1))
        assert (10 ** got).sum() == pytest.approx(1, rel=1e-5)
        assert got.tolist() == pytest.approx([plain_chance(learnt, k, before[:, at]) for k in every], rel=1e-4)


def test_only_the_most_frequent_words_are_collected(spark):
    counts = spark.createDataFrame([(5, 100), (3, 50), (8, 1), (9, 1), (1, 7)], "word long, n long")
    assert language_model.well_known_words(counts, 4)["word"].to_pylist() == [1, 3, 5]
    assert language_model.well_known_words(counts, 5).num_rows == 5
    assert language_model.well_known_words(counts.where("n = 1"), 1).num_rows == 0


OPERATORS = [
    exact_dedup.group_equal_texts, line_dedup.dedupe_lines, similar_documents.similar_documents, substring_dedup.remove_repeats, quality.quality_report,
    lambda x: packing.pack_documents(x, WORD_TOKENS), lambda x: pieces.encode_pieces(x, PIECE_MODEL), lambda x: language_model.score_texts(x, x["doc_id"] == 1),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables_and_awkward_rows(awkward, operator):
    assert operator(awkward.limit(0)).count() == 0
    assert operator(awkward).count() >= awkward.count()


def test_a_text_of_many_lines_takes_time_in_proportion(spark):
    """Two equal texts of numbered lines, made up for the test: the second loses all its lines."""

    def seconds(n):
        rows = spark.createDataFrame([(i, "\n".join(f"line {k} of many" for k in range(n)) + f"\nend {i}\n" * 2) for i in range(2)], "doc_id long, text string")
        began = time.perf_counter()
        got = {r["doc_id"]: (r["n_lines"], r["n_removed_lines"]) for r in line_dedup.dedupe_lines(rows).collect()}
        assert got == {0: (n + 4, 0), 1: (n + 4, n)}
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(100_000) < 20 * max(1.0, seconds(10_000))


def test_one_of_each_group_stays_whatever_ids_rows_share(spark):
    """Texts made up for the test: B is like nothing else, but shares its id with a copy of A."""
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(3, a), (5, a), (5, b), (None, c), (None, c + " end"), (7, c), (8, ""), (9, None), (None, None)]
    got = [tuple(r) for r in similar_documents.keep_one_of_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    stays = c if (None, c) in got else c + " end"  # of two rows without an id either may stay
    assert sorted(got, key=repr) == sorted([(3, a), (5, b), (None, stays), (8, ""), (9, None), (None, None)], key=repr)
