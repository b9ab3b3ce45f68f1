"""Language identification, quality, fingerprints, decontamination and the pipeline."""

import hashlib
import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import ODD_TEXTS, documents, prose
from txnguard.llm import decontamination, language, simhash
from txnguard.llm.arrays import text_bytes
from txnguard.llm.tokens import vocabulary


def test_word_probability_sums_all_segmentations():
    def code(piece):
        h = 0
        for byte in piece:
            h = (h * int(language._STEP) + byte + 1) % 2**64
        return h

    p = {b" ": 0.2, b"a": 0.1, b"b": 0.15, b" a": 0.05, b"ab": 0.25, b" ab": 0.03, b"ba": 0.07}
    order = sorted(p, key=code)
    model = language.PieceModel(["x"], np.array([code(w) for w in order], np.uint64), np.log([[p[w]] for w in order]))

    def ways(text):
        return 1.0 if not text else sum(q * ways(text[len(w):]) for w, q in p.items() if text.startswith(w))

    rows, sizes, word, _ = language.distinct_words(*text_bytes(pa.array(["ab abba a bab", "abababab"])))
    scores = language.word_scores(rows, sizes, model)[:, 0]
    for row, size, score in zip(rows, sizes, scores):
        assert math.isclose(score, math.log(ways(row[:size].tobytes())), rel_tol=1e-9)
    assert len(word) == 5


def test_languages_of_held_out_documents(spark, sf_dir):
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf_dir).join(known, "doc_id").where("held_out").collect()
    right = [r.lang == r.lang_pred for r in rows if r.lang is not None and r.lang_pred != "und"]
    assert len(right) > 200 and sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS, [None] + ["en"] * (len(ODD_TEXTS) - 1))
    rows = language.add_language(docs, language.train(docs, vocabulary("piece_bpe_32k.model"))).collect()
    und = {r.doc_id for r in rows if r.lang_pred == "und"}
    assert und == {i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    model = language.train(unlabelled, vocabulary("piece_bpe_32k.model"))
    assert {r.lang_pred for r in language.add_language(docs, model).collect()} == {"und"}


def test_fingerprints_of_edits(spark):
    texts = ODD_TEXTS + [prose(300, k) for k in range(30)]
    rows = sorted(simhash.fingerprint_edits(documents(spark, texts).repartition(7)).collect())
    whole = [t or "" for t in texts]
    edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(whole, whole[1:] + whole[:1])]
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.n_chars for r in rows] == list(map(len, whole))
    assert [r.edited_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    for column, of in (("fingerprint", whole), ("edited_fingerprint", edited)):
        assert [r[column] for r in rows] == simhash.fingerprints(pa.array(of)).view(np.int64).tolist()
    assert np.mean([r.near_edited - r.near_next for r in rows[-30:]]) > 0.3
    alone = simhash.fingerprint_edits(documents(spark, ["one text alone"])).collect()
    assert len(alone) == 1 and simhash.fingerprint_edits(documents(spark, ["x"]).where("false")).count() == 0


def test_fingerprint_bits_are_weighted_votes(monkeypatch):
    monkeypatch.setattr(simhash, "_TERMS", 50)
    texts = ["", "one", "a b a b a b c", *(prose(n, n) for n in (2, 40, 700))]
    for text, found in zip(texts, simhash.fingerprints(pa.array(texts)).tolist()):
        words = text.lower().split()
        # The fingerprint of a single pair of words is that pair's hash.
        terms = [f"{a} {b}" for a, b in zip(words, words[1:])] or words
        votes = [0] * 64
        for term in set(terms):
            value = int(simhash.fingerprints(pa.array([term]))[0])
            for bit in range(64):
                votes[bit] += round(64 * (1 + math.log(terms.count(term)))) * (1 if value >> bit & 1 else -1)
        assert found == sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_search_finds_classes_of_near_documents(spark):
    rng = np.random.default_rng(5)
    values = [int(v) for v in rng.integers(0, 2**62, 8)]
    prints = [values[int(rng.integers(8))] ^ (1 << int(rng.integers(62)) if k % 3 else 0) for k in range(200)]
    rows = simhash.with_near_documents(spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long"))
    first = {p: prints.index(p) for p in prints}
    found = {r.doc_id: r for r in rows.collect()}
    for k, own in enumerate(prints):
        near = sorted(i for p, i in first.items() if p != own and (p ^ own).bit_count() <= 3)
        assert (found[k].class_id, found[k].near_classes) == (first[own], near if k % 20 == 0 else None)


def test_all_near_fingerprints_are_found(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 40)
    values = [int(v) for v in base]
    for v in base:
        for flips in (1, 3, 4):
            values.append(int(v) ^ sum(1 << int(b) for b in rng.choice(63, flips, replace=False)))
    df = spark.createDataFrame([(v,) for v in values + values[:5] + [None]], "fingerprint long")
    found = {(r[0], r[1]): r[2] for r in simhash.near_fingerprints(df, df).collect()}
    expected = {}
    for a, b in combinations(set(values), 2):
        if (a ^ b).bit_count() <= 3:
            expected[a, b] = expected[b, a] = (a ^ b).bit_count()
    assert found == expected


def test_seeds_meet_any_two_changed_words():
    for changed in combinations(range(decontamination.WINDOW), decontamination.CHANGED):
        assert any(all(at + k not in changed for k, used in enumerate(seed) if used == "1")
                   for seed in decontamination.SEEDS[:2] for at in range(decontamination.WINDOW - len(seed) + 1))


def test_leaks_equal_comparing_all_windows(spark):
    items = [prose(30, k, [f"w{i}" for i in range(200)]) for k in range(6)] + [None, "", "too short to tell"]
    texts = list(ODD_TEXTS)
    for k in range(40):
        words = items[k % 6].split()[k % 9:k % 9 + 10 + k % 7]
        for change in range(k % 4):
            words[3 + 5 * change if 3 + 5 * change < len(words) else 0] = "changed"
        texts.append(f"{prose(20, k)} {' '.join(words).upper()} {prose(k, k)}")

    def windows(text):
        words = (text or "").lower().split()
        return [words[i:i + 13] for i in range(len(words) - 12)]

    expected = {}
    for d, text in enumerate(texts):
        own = windows(text) if len(text or "") < 5000 else []
        for i, item in enumerate(items):
            if any(sum(a == b for a, b in zip(x, y)) >= 11 for x in windows(item) for y in own):
                expected.setdefault(d, []).append(i)
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    rows = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: r.item_ids for r in rows} == expected and 5 < len(expected) < 40
    assert decontamination.find_leaks(documents(spark, texts), benchmark.where("false")).count() == 0


def test_short_items_must_be_held_whole(spark):
    # Made-up items of 4 to 12 words.
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in range(4, 13)}
    texts, expected = [], {}
    for n, item in items.items():
        for changed in (None, *range(n)):
            words = [w if k != changed else "other" for k, w in enumerate(item)]
            if n >= 10 or (changed is None and n >= 5):
                expected[len(texts)] = [n]
            texts.append(" ".join(words if len(texts) % 2 else ["before", *words, "after"]))
        texts.append(" ".join(item[:-2]))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    rows = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: r.item_ids for r in rows} == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, odd_dir, name, stage):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    some = stage(spark, docs, odd_dir)
    assert some.count() > 0
    if name != "packing":
        assert some.columns == docs.columns and some.count() <= docs.count()
    assert stage(spark, docs.where("false"), odd_dir).count() == 0
    gaps = docs.limit(20).select(*(F.lit(None).cast(kind).alias(c) for c, kind in docs.dtypes))
    assert stage(spark, gaps, odd_dir).count() >= 0


def test_pipeline_packs_what_is_kept(spark, sf_dir):
    rows = corpus_pipeline.run(spark, sf_dir).collect()
    kept = {p.doc_id for r in rows for p in r.pieces}
    assert 600 < len(kept) < 1000 and sum(r.n_tokens < 1024 for r in rows) <= 1


def test_stages_judge_rows_without_ids_and_keep_any_column(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id < 300")
    # Made up for the test: the same rows once more without ids, repeated rows, and columns named as inside the stages.
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    names = ["_letters", "lang_pred", "document", "component_id", "_id"]
    more = docs.unionByName(nameless).unionByName(docs.where("doc_id < 50")).withColumns({c: F.lit(7) for c in names})
    stages = dict(corpus_pipeline.STAGES)
    for name in ("language", "quality", "decontamination"):
        rows = stages[name](spark, more, sf_dir)
        assert rows.columns == more.columns and rows.where(" OR ".join(f"{c} != 7" for c in names)).count() == 0
        texts = [sorted(r.text for r in rows.where(f"doc_id IS {which} NULL").dropDuplicates(["doc_id", "text"]).collect())
                 for which in ("NOT", "")]
        assert sorted(set(texts[0])) == sorted(set(texts[1])) and 0 < len(texts[0]) <= 300
    kept = stages["near duplicates"](spark, more, sf_dir).collect()
    alone = stages["near duplicates"](spark, docs, sf_dir).collect()
    assert sorted(r.text or "" for r in kept if (r.text or "").strip()) == sorted(r.text or "" for r in alone if (r.text or "").strip())
