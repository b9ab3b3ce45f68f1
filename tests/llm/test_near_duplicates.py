"""Near-duplicate groups against comparing all pairs."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.texts import ODD_TEXTS, documents, prose
from txnguard.llm import near_duplicates
from txnguard.llm.components import components


def groups(n, links):
    parent = list(range(n))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return [top(x) for x in range(n)]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(39)], [(i, 39 - i) for i in range(20)] + [(5, 5)],
    [(random.Random(i).randrange(40), random.Random(-i).randrange(40)) for i in range(35)]], ids=["chain", "pairs", "mixed"])
def test_components(spark, links):
    expected = groups(40, links)
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: expected[x] for a, b in links if a != b for x in (a, b)}


@pytest.mark.parametrize("size, similarity", [(4, (85, 100)), (5, (4, 5)), (2, (1, 2))])
def test_groups_equal_all_pairs(spark, monkeypatch, size, similarity):
    monkeypatch.setattr(near_duplicates, "COMMON", 3)
    rng, texts = random.Random(5), list(ODD_TEXTS)
    shared = prose(60, 99)
    for k in range(12):
        base = prose(120, k).split() if k % 3 else shared.split() + prose(60, k).split()
        for _ in range(8):  # copies with more and more changed words
            texts.append(" ".join(base))
            base[rng.randrange(len(base))] = f"new{rng.random()}"
            base[rng.randrange(len(base))] = f"new{rng.random()}"
    sets = [shingles(t, size) for t in texts]
    part, whole = similarity
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b])]
    rows = sorted(near_duplicates.near_duplicates(documents(spark, texts).repartition(5), size, similarity).collect())
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == groups(len(texts), links)


def test_common_ngrams_are_counted_in_all_documents(spark):
    # Of 12,000 documents one in 2000 is six: the first twenty passages are just common, the others just not.
    passages = [prose(5, k) for k in range(40)]
    shared = [p for k, p in enumerate(passages) for _ in range(6 if k < 20 else 5)]
    texts = shared + [f"single{k}" for k in range(12_000 - len(shared))]
    found = near_duplicates.common_shingles(documents(spark, texts), 5)
    assert set(found) == set(near_duplicates._sets(pa.array(passages[:20]), 5)[0])


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["x"]).where("false")).count() == 0
