"""Ranked search, repeated stretches and the quality classifier against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulmetrics.llm import quality as quality_model
from haulmetrics.llm.periodic_runs import collapsed, fragments, may_repeat, numbered_by_text, tiles, with_runs, word_codes
from haulmetrics.llm.ranked_search import ranked_search

RNG = random.Random(4)
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["gate", "Driver", "wait-ing", "four", "Café", "漢字", "x=1", "the", "THE", "of"]


def _texts():
    plain = [" ".join(RNG.choices(WORDS, weights=range(1, 11), k=RNG.randint(1, 50))) for _ in range(120)]
    return [*plain, plain[0], plain[0], None, "", " \n-- ", "gate " * 5000, " ".join(WORDS * 400)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a repeated row, a null id and columns named like those of the results."""
    rows = [(k, text, "mine", 1) for k, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id gate", "a", 2)],
                                 "doc_id long, text string, runs string, rank int").repartition(3)


def _terms(text):
    return [re.sub(rb"[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall((text or "").encode())]


def test_ranked_search_matches_plain_scores(spark, docs):
    items = [(0, "the gate of the Driver"), (1, None), (2, "nowhere else"), (3, "漢字 café x"), (3, "漢字 café x"), (4, "")]
    got = ranked_search(docs, spark.createDataFrame(items, "item_id long, text string")).orderBy("item_id", "rank").collect()
    rows = [(r["doc_id"], Counter(_terms(r["text"]))) for r in docs.collect()]
    n_docs, n_terms = sum(bool(c) for _, c in rows), sum(c.total() for _, c in rows)
    held = Counter(t for _, c in rows for t in c)
    want = []
    for item, text in sorted({i for i in items if i[1]}):
        scores = []
        for doc_id, counts in rows:
            m = 100 - 25 + 25 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in _terms(text))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        want += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:20], 1)]
    assert [tuple(r) for r in got] == want


def _plain_runs(words):
    """All maximal stretches by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, q, length) for (s, length), q in found.items())


def _periodic_texts():
    out = [None, "", "a b", "x " * 3000, "a\tb\n" * 12, ("p q " * 7 + "r ") * 4]
    for _ in range(150):
        words = []
        for _ in range(RNG.randint(1, 4)):
            root = RNG.choices("abcdefgh"[: RNG.choice([1, 2, 8])], k=RNG.randint(1, 40))
            words += (root * 90)[: RNG.randint(1, 5 * len(root) + 20)]
        out.append(" ".join(words))
    return out


def test_runs_and_collapsed_texts_match_plain_search(spark):
    rows = [(k % 140, text, "mine") for k, text in enumerate(_periodic_texts())]
    docs = spark.createDataFrame([*rows, rows[7], (None, rows[8][1], None)], "doc_id long, text string, runs string").repartition(3)
    found, runs = with_runs(docs)
    assert runs == "_runs" and found.columns == [*docs.columns, "_runs"]
    got = found.withColumn("short", collapsed(F.col("text"), F.col(runs))).collect()
    assert len(got) == docs.count()
    for r in got:
        words = (r["text"] or "").split()
        want = _plain_runs(words)
        assert [tuple(x) for x in r[runs]] == want
        dropped = {i for s, q, length in want for i in range(s + q, s + length)}
        assert r["short"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_a_run_in_a_long_text_is_pieced_together_from_tiles():
    words = np.concatenate([np.arange(5000), np.tile(np.arange(700), 20), np.arange(9000, 9900)]).astype(np.int32)
    parts = sorted(f for tile in tiles(words) for f in fragments(*tile[:3], tile[3].tolist()))
    assert len(parts) > 10 and {p for p, _, _ in parts} == {700}
    # The words from 0 on stand in front of the run as well, but not one period before it.
    assert (min(s for _, s, _ in parts), max(e for _, _, e in parts)) == (5000, 5000 + 19 * 700)


def test_tiles_of_many_texts_are_those_of_each():
    """Made-up texts, some empty, null, odd or equal to their neighbours: no text takes part in the search of another."""
    line = b"p q r s t u v w "
    texts = pa.array([None, b"", b" \n ", line * 2, line * 2, b"\xff y\x0b\n" * 30, line, line * 9, None, b"x " * 700, line * 2], pa.binary())
    codes, ends = word_codes(texts)
    assert np.diff(ends).tolist() == [len((t or b"").split()) for t in texts.to_pylist()]
    numbers = numbered_by_text(codes, ends)
    assert all(numbers[a:b].min() == 0 for a, b in pairwise(ends.tolist()) if a < b)
    got = sorted((text, *tile, len(set(words.tolist()))) for *tile, words, text in tiles(numbers, ends))
    alone = [(k, *tile, len(set(words.tolist()))) for k in range(len(texts)) for *tile, words, _ in tiles(word_codes(texts[k: k + 1])[0])]
    assert got == sorted(alone) and {k for k, *_ in got} == {5, 7, 9}
    assert may_repeat(texts).to_pylist() == [k in (5, 7, 9) for k in range(len(texts))]


def test_quality_of_held_out_texts(spark):
    def text(good):
        signs = ["", "", ","] if good else ["!!", "$$$", ""]
        return " ".join(RNG.choice(WORDS) + RNG.choice(signs) for _ in range(RNG.randint(8, 60)))

    rows = [(text(k % 4 > 0), int(k % 4 > 0)) for k in range(1200)]
    train = spark.createDataFrame([*rows[::2], (None, 1), ("no label", None)], "text string, label int")
    test = spark.createDataFrame(rows[1::2] + rows[4::40], "text string, label int")
    model = quality_model.train(test.select("text").union(train.select("text")), train)
    got = test.select("label", quality_model.quality(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in got]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), (" \n ",), ("a" * 3_000_000 + " b",)], "text string")
    scores = [r[0] for r in odd.select(quality_model.quality(model, F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    # Word vectors are whole sums, so partitions change nothing.
    assert (quality_model.word_vectors(train) == quality_model.word_vectors(train.repartition(5))).all()


def test_network_gradients_lower_the_loss_and_temperature_calibrates():
    """Features with a noisy label: the true probability is known, and scores come near it."""
    rng = np.random.default_rng(2)
    x = rng.standard_normal((6000, 3))
    chance = 1 / (1 + np.exp(-(2 * x[:, 0] - x[:, 1])))
    model = quality_model.fit(np.zeros((1, 1)), x, (rng.random(6000) < chance).astype(float))
    scores = 1 / (1 + np.exp(-model.raw(x) / model.temperature))
    assert np.abs(scores - chance).mean() < 0.05


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "gate")], "item_id long, text string")
    assert ranked_search(none, items).count() == 0 and ranked_search(docs, items.limit(0)).count() == 0
    assert with_runs(none)[0].count() == 0
    assert quality_model.train(docs, spark.createDataFrame([], "text string, label int")) is None
    assert none.select(quality_model.quality(None, F.col("text"))).count() == 0
