"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import collections
import random
import re

from excursio.llm import spelling


def _near(a: str, b: str) -> bool:
    """Do the words differ by exactly one inserted, deleted or replaced letter?"""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(count: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in count if _near(w, v)] for w in count}
    best = {w: min(v, key=lambda x: (-count[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if count[v] >= 10 * count[w]}
    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(400)} | {"a" * 7, "a" * 8, "a" * 9, "a" * 8 + "b"}
    occurrences = [w for w in sorted(words) for _ in range(rng.choice([1, 2, 3, 30, 400]))]
    rows = spark.createDataFrame([(w, 1) for w in occurrences] + [(None, 2)], "word string, n int")
    count = {w: n for w, n in collections.Counter(occurrences).items() if n > 1 and len(w) >= 7}
    got = {tuple(r) for r in spelling.spelling_variants(rows).collect()}
    assert got == _expected(count)
    assert any(r[1] != r[2] and r[1] for r in got)  # some chains have more than one step


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_long_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Short wörter; LÄNGERE Wörterbücher×÷abc dictionaries-dictionaries ŁŁŁŁŁŁŁŁ under_scored", "x" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert sorted(map(tuple, spelling.long_words(rows).collect())) == sorted(expected)
