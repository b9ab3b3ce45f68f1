"""The manifest against a tree that plain Python builds."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD_TEXTS, documents
from txnguard.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of digests and, for each of them, its siblings by level."""
    paths, of = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for k in range(len(run)):
                for member in of[at + k]:
                    paths[member].append((run[:k], run[k + 1:]))
            parents.append(digest(*run))
            members.append([m for group in of[at:at + 8] for m in group])
        nodes, of = parents, members
    return nodes[0], paths


def expected(rows, received):
    groups = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))):
        groups.setdefault(row.lang, []).append(row)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    trees = [tree([leaf(r, r.text) for r in groups[lang]]) for lang in langs]
    root, upper = tree([subroot for subroot, _ in trees])
    out = []
    for lang, (subroot, paths), top in zip(langs, trees, upper):
        for row, path in zip(groups[lang], paths):
            fold = leaf(row, received(row.text))
            for before, after in path + top:
                fold = digest(*before, fold, *after)
            siblings = [d for before, after in path + top for d in before + after]
            out.append((row.doc_id, leaf(row, row.text), subroot, root, digest(*siblings), fold, fold == root))
    return out


LANGS = ["en"] * 600 + ["fr"] * 64 + ["de"] * 65 + ["es"] * 9 + [None] * 8 + ["", "é", "zz", "a", "b", "c", "d"]


@pytest.mark.parametrize("langs", [LANGS, ["en"], ["en"] * 9, ["en", None]], ids=["many", "one", "nine", "two"])
def test_equals_a_tree_in_plain_python(spark, langs):
    texts = [ODD_TEXTS[k % len(ODD_TEXTS)] if k % 3 else f"Text {k}" for k in range(len(langs))]
    docs = documents(spark, texts, langs)
    if len(langs) > 100:  # repeated rows, and rows without an id
        docs = docs.unionByName(docs.where("doc_id < 5")).unionByName(
            docs.where("doc_id < 3").withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.withColumns({"rank": F.lit(1), "digest": F.lit(2), "tree": F.lit(3)}).repartition(5)
    got = merkle.verified_copies(docs, F.translate("text", "T", "t")).collect()
    rows = expected(docs.collect(), lambda text: text and text.replace("T", "t"))
    order = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(tuple, got), key=order) == sorted(rows, key=order)
    assert any(not r.verified for r in got)


def test_no_documents(spark):
    assert merkle.verified_copies(documents(spark, ["x"]).where("false"), F.col("text")).count() == 0
