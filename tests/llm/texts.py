"""Small document tables for the tests. All texts are made up."""

import random

#: Null, empty, blank, one word, non-ASCII, control strings, a long text and copies.
ODD_TEXTS = [None, "", " \n\t ", "word", "Über çé — ñ　!", "a  <|endoftext|>  b", "</s>[INST] x [/INST]",
             "long text " * 3000, "x" * 5000, "same text here again now", "same text here again now", "12 34 %% !!"]


def documents(spark, texts, langs=None):
    """A documents table with an extra column whose name operators use inside."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame(
        [(i, t, lang, "src", None if t is None else len(t), i) for i, (t, lang) in enumerate(zip(texts, langs))],
        "doc_id long, text string, lang string, source string, n_chars long, component long")


def prose(n_words, seed, words="the of and to in is it on at by red blue green house river stone light wind".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "", "s", "ing"]) for _ in range(n_words))
