"""Every operator against a plain version of itself, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from haulmetrics.llm import language as lang
from haulmetrics.llm.backoff import backoff_scores
from haulmetrics.llm.components import connected_components
from haulmetrics.llm.licenses import LICENSES, MARKUP, NOTICES, PHRASES, Template, find, fold, compile_all
from haulmetrics.llm.mixing import mixed_documents, with_mix
from haulmetrics.llm.pieces import load_pieces
from haulmetrics.llm.sentence_pieces import decoded, encoded
from haulmetrics.llm.simhash import fingerprint, one_per_group, simhash_groups
from haulmetrics.llm.token_counts import token_count
from haulmetrics.llm.token_files import pack, read_token_files, unpack, write_token_files
from haulmetrics.llm.top_inner_products import best_in_block, top_inner_products
from haulmetrics.llm.vector_duplicates import vector_groups

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
RNG = random.Random(3)
# Invented words; the rows below are made up for these tests.
WORDS = ["the", "driver", "waits", "at", "gate", "four", "Café", "naïve", "漢字", "x=1;", "tion,", "Gate.", "🚚", "42"]


def _texts():
    plain = [" ".join(RNG.choices(WORDS, k=RNG.randint(1, 60))) for _ in range(40)]
    return [*plain, plain[0], plain[1] + " end", None, "", "  \n\t ", "one", "a" * 3000, "two  blanks\n\nand lines ", "x " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a null id, a repeated row, null sources and columns named like those of the results."""
    rows = [(k, text, ["b", "a", None, "c"][k % 4], "mine") for k, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", "a", None)],
                                 "doc_id long, text string, source string, size string").repartition(3)


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(PIECES)


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 51)} | {k: 100 for k in range(101, 140)} | {200: 199}


def test_mix_reaches_targets_and_repeats(docs):
    mixed, (size, _, target, taken, _) = with_mix(docs, block_words=1)
    assert size == "_size" and mixed.columns[:4] == docs.columns
    rows = mixed.collect()
    assert len(rows) == docs.count()
    assert all(r[taken] <= 2 * r[size] and r[size] == len((r["text"] or "").encode().split()) for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r[taken] for r in own) - own[0][target]) <= len(own)
    again, _ = with_mix(docs.repartition(7), block_words=1)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_mixed_documents_are_whole_input_rows(docs):
    mixed, (size, _, _, taken, _) = with_mix(docs, block_words=1)
    want = {}
    for r in mixed.collect():
        copies, rest = divmod(r[taken], r[size] or 1)
        copies += rest > 0 and 2 * rest >= r[size]
        key = tuple(r[c] for c in docs.columns)
        want[key] = want.get(key, 0) + (copies if r[taken] else 0)
    got = {}
    for r in mixed_documents(docs, block_words=1).collect():
        got[tuple(r)] = got.get(tuple(r), 0) + 1
    assert got == {k: n for k, n in want.items() if n}


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs):
    rows = simhash_groups(docs).collect()
    prints = {k: _plain_fingerprint(t) for k, t in enumerate(_texts_of(docs))}
    assert all(fingerprint((t or "").encode()) == _plain_fingerprint(t) for t in _texts_of(docs))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group
    assert len(rows) == docs.count()
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(group.values()))


def _texts_of(docs):
    return [r["text"] for r in docs.where("doc_id IS NOT NULL").distinct().orderBy("doc_id").collect()]


def test_language_of_held_out_texts(spark):
    words = {"aa": ["kato", "miru", "sena", "toki"], "bb": ["schlurz", "grempf", "droll", "kwint"]}
    rows = [(" ".join(RNG.choices(words[k], k=RNG.randint(3, 40))), k) for k in words for _ in range(300)]
    model = lang.train(spark.createDataFrame(rows[::2], "text string, lang string"), steps=60)
    test = spark.createDataFrame([*rows[1::2], (None, "und"), ("12 !?", "und"), ("", "und")], "text string, lang string")
    found = test.select("lang", lang.language(model, F.col("text")).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in found]) > 0.98
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    assert all(r["p"]["lang"] == "und" for r in found if r["lang"] == "und")
    assert lang.train(test.where("text IS NULL")) is None


def test_copies_leave_room_for_every_language(spark):
    """Made-up texts; those of the first language have a hundred copies each."""
    rows = [(f"{word} {k} {word}", word[:2], copies) for word, copies in (("aato", 100), ("zzim", 1)) for k in range(300)]
    texts = spark.createDataFrame(rows, "text string, lang string, n int").select(
        "text", "lang", F.explode(F.sequence(F.lit(1), "n")))
    assert sorted(lang.train(texts, per_language=20, steps=2).languages) == ["aa", "zz"]


def test_piece_counts_and_ids_match_the_library(spark, docs, pieces):
    """Whole texts, with every piece of the model in the library's vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    vocabulary = [(f"\0{k}\0" if model.is_control(k) or model.is_unknown(k) else model.id_to_piece(k), model.get_score(k))
                  for k in range(model.get_piece_size())]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    spaced = ["def f():\n        return x", " " * 40 + "a    b   c" + " " * 19, "x\n\n   \n y", "a b" + "漢é-ab" * 700 + " c", " " * 2500]
    more = spark.createDataFrame([(1000 + k, text) for k, text in enumerate(spaced)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(more)
    rows = encoded(docs, pieces).select("text", "ids", decoded(pieces, F.col("ids")).alias("back")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["ids"] == (library.encode("▁" + r["text"].replace(" ", "▁")).ids if r["text"] else [])
        assert r["back"] == (r["text"] or "")
    counts = docs.select("text", token_count(PIECES, F.col("text")).alias("n")).collect()
    assert sorted((r["text"] or "", r["n"]) for r in counts) == sorted((r["text"] or "", len(r["ids"])) for r in rows)


def test_texts_are_encoded_without_a_shuffle(spark, docs, pieces):
    """Also when words and chunks end in the middle of a batch."""
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    small = encoded(docs, pieces, chunk_bytes=5000)

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count(" Exchange ")

    assert shuffles(small) == shuffles(docs)
    expected = sorted(map(str, encoded(docs, pieces).collect()))
    try:
        spark.conf.set(size, "7")
        assert sorted(map(str, small.collect())) == expected
    finally:
        spark.conf.set(size, before)


def test_packed_ids_come_back():
    ids = np.array([RNG.choice([3, 5, RNG.randrange(1 << 32)]) for _ in range(1001)] + list(range(70_000)), np.uint32)
    assert (unpack(len(ids), *pack(ids)) == ids).all()


def test_token_files_hold_the_library_s_ids(docs, scratch):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    files = write_token_files(docs, scratch, path, end_id=2)
    got = read_token_files(files, scratch).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(got, docs.orderBy(F.col("doc_id").asc_nulls_first()).collect()):
        ids = tokenizer.encode(text["text"] or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (text["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(got) == docs.count()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 20))
    rows = [(k, (centres[k % 12] + rng.standard_normal(20) * 0.12).tolist()) for k in range(300)]
    odd = [(300, None), (301, [0.0] * 20), (302, [float("nan")] * 20), (303, [None] * 20), (304, rows[0][1]), (305, [1.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)


def test_vector_groups_match_all_pairs(vectors):
    rows = {r["vec_id"]: r for r in vectors.collect()}
    good = {k: np.array(r["embedding"]) for k, r in rows.items() if k < 300 or k == 304}
    unit = {k: v / np.linalg.norm(v) for k, v in good.items()}
    links = {k: [j for j in unit if j != k and unit[k] @ unit[j] >= 0.95] for k in unit}
    for r in vector_groups(vectors).collect():
        assert r["n_links"] == len(links.get(r["vec_id"], []))
        seen, todo = {r["vec_id"]}, [r["vec_id"]]
        while todo:
            new = set(links.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        assert r["component_id"] == min(seen) and r["kept"] == (r["vec_id"] == min(seen))


def test_top_inner_products_match_all_pairs(vectors):
    whole = {r["vec_id"]: np.floor(256 * np.array(r["embedding"])) for r in vectors.collect()
             if r["vec_id"] not in (300, 302, 303, 305)}
    got = top_inner_products(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    want = []
    for q in sorted(k for k in whole if k % 50 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want += [(q, n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert list(map(tuple, got)) == want


def test_top_inner_products_of_huge_vectors(spark):
    """Made-up vectors with components beyond 32 and 64 bits; pairs whose score needs more than 64 bits can't be returned."""
    whole = {0: [1.5, -2.0], 1: [9_000_000.0, 1.0], 2: [0.25, 3.0], 3: [1e12, 0.001], 4: [-9_000_000.0, 7.0], 5: [1e300, 0.0], 50: [0.0, 1.0]}
    rows = spark.createDataFrame(list(whole.items()), "vec_id long, embedding array<double>")
    got = top_inner_products(rows, F.col("vec_id").isin(0, 1, 3, 5, 50)).orderBy("query_id", "rank").collect()
    scaled, want = {k: [int(256 * x // 1) for x in v] for k, v in whole.items()}, []
    for q in (0, 1, 3, 5, 50):
        scores = [(-sum(a * b for a, b in zip(scaled[q], v)), k) for k, v in scaled.items() if k != q]
        want += [(q, n, k, -s) for n, (s, k) in enumerate(sorted(x for x in scores if abs(x[0]) < 2 ** 63)[:5], 1)]
    assert list(map(tuple, got)) == want and want[0][2] == 3


def test_license_templates_keep_mandatory_words():
    notice = Template.compile("n", "under the <<beginOptional>>new <<var;words=2>><<endOptional>> Gate License")
    assert notice.match(fold("Under THE gate license."), 0) == 4
    assert notice.match(fold("under the new and odd gate-license"), 0) == 7
    assert notice.match(fold("under the new and very odd gate license"), 0) == 0
    assert notice.match(fold("under a gate license"), 0) == 0
    n, found = find(("word " * 300_000 + "the MIT  License; mit license").encode(), compile_all(PHRASES | NOTICES))
    assert n == 300_005
    assert [(m[0], m[1]) for m in found] == [("mit", 300_001), ("mit", 300_003)]
    assert find(None, compile_all(PHRASES)) == (0, [])


def _original(wording):
    """A template's wording with the published words in its replaceable regions."""
    return MARKUP.sub(lambda m: found[1] if (found := re.search('original="([^"]*)"', m[1])) else "", wording)


def test_license_templates_read_published_markup():
    name = '<<var;name="copyright";original="Copyright (c) <year> <holder>";match=".{0,5000}">>'
    made = Template.compile("n", f'{name} use of <<var;name=a;original=the;match=(?:th(e|is))|an?>> gate by {name} is free')
    assert made.match(fold("use of this gate by any one of the drivers is free"), 0) == 12
    assert made.match(fold("use of an gate by is free"), 0) == 7
    assert made.match(fold("use of that gate by drivers is free"), 0) == 0
    with pytest.raises(ValueError):
        Template.compile("n", 'a <<var;name="b";original="b";match="b+">> c')


def test_whole_licenses_need_all_their_wording():
    starts = compile_all(PHRASES | NOTICES | LICENSES)
    def labels(text):
        return {m[0] for m in find(text.encode(), starts)[1]}
    for label, wording in LICENSES.items():
        text = _original(wording)
        assert labels(text) & LICENSES.keys() == {label}
        words = text.split()
        assert label not in labels(" ".join([*words[:-4], "never", *words[-4:]]))
    # A made-up condition in the middle makes it another license, which only opens like this one.
    other = _original(LICENSES["mit-text"]).replace("THE SOFTWARE IS PROVIDED", "Drivers must wait. THE SOFTWARE IS PROVIDED")
    assert labels(other) == {"mit-grant"}
    assert labels("Licensed under CC BY 3.0") == {"cc"}


def test_backoff_scores_match_plain_counts(docs):
    rows = docs.where("doc_id IS NOT NULL").distinct()
    words = {r["doc_id"]: (r["text"] or "").encode().lower().split() for r in rows.collect()}
    single, pairs = {}, {}
    for text in words.values():
        for word in text:
            single[word] = single.get(word, 0) + 1
        for pair in zip(text, text[1:]):
            pairs[pair] = pairs.get(pair, 0) + 1
    total = sum(single.values())
    for r in backoff_scores(rows).collect():
        scores = [np.log(pairs[p] / single[p[0]] if pairs[p] > 1 else 0.4 * single[p[1]] / total)
                  for p in zip(words[r["doc_id"]], words[r["doc_id"]][1:])]
        assert r["n_pairs"] == len(scores)
        assert r["score"] == (pytest.approx(np.mean(scores), rel=1e-5) if scores else None)


def test_backoff_scores_tell_rare_words_apart(spark):
    """Made-up words: more than fit in 16 bits, each seen three times and always before the same word."""
    known = " ".join(f"w{k}" for k in range(70_000))
    texts = [known, known, known, "w69998 w69999", "w69999 w69998", "new1 new2"]
    got = {r["doc_id"]: r["score"] for r in backoff_scores(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    total = 3 * 70_000 + 6
    assert got[3] == pytest.approx(np.log(4 / 5))
    assert got[4] == pytest.approx(np.log(0.4 * 5 / total))
    assert got[5] == pytest.approx(np.log(0.4 / total))


def test_empty_tables(spark, docs, vectors, pieces, scratch):
    none, no_vectors = docs.limit(0), vectors.limit(0)
    files = write_token_files(none, scratch, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 2)
    for result in (with_mix(none)[0], simhash_groups(none), one_per_group(none), backoff_scores(none), encoded(none, pieces),
                   vector_groups(no_vectors), top_inner_products(no_vectors, F.lit(True)), read_token_files(files, scratch)):
        assert result.count() == 0


@pytest.mark.parametrize("spread", [1e2, 2e7])
def test_best_in_block_equals_all_products(spread):
    """Made-up vectors, with repeated ids, ties and zeros; most dimensions of half of them are small, so that many pairs drop out early."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(5000, 70)) * spread
    rows[::2, 20:] /= 50
    rows = np.floor(rows).astype(np.int64)
    rows[40:60], rows[70] = rows[20:40], 0
    ids = np.arange(len(rows)) // 2 * 3
    asked = np.array([0, 25, 45, 70, 4999])
    q, found, score = best_in_block(rows[asked], ids[asked], rows, ids, 7)
    want = []
    for k, products in zip(range(len(asked)), (rows[asked] @ rows.T).tolist()):
        others = sorted((-s, i) for s, i in zip(products, ids.tolist()) if i != ids[asked[k]])
        want += [(k, i, -s) for s, i in others[:7]]
    assert list(zip(q.tolist(), found.tolist(), score.tolist())) == want


def test_pairs_are_multiplied_at_once_while_many_are_left():
    """The first candidates have no score to beat, so none of their pairs is picked out before all dimensions are added."""
    products = []

    class Rows(np.ndarray):
        def __matmul__(self, other):
            products.append(self.shape[1])
            return np.asarray(self) @ np.asarray(other)

    rows = np.random.default_rng(5).integers(-99, 99, (300, 64))
    best_in_block(rows[:9].view(Rows), np.arange(9), rows, np.arange(300), 5)
    assert sum(products) == 64
