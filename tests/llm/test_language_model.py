"""Language model scores against exact counts, on texts made up for the test."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from excursio.llm import language_model


def _tokens(text):
    return [*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")), None]


def _expected(training, text, prior):
    """Known tokens, base score and score of a text by plain dictionaries of counts."""
    one, two, before = collections.Counter(), collections.Counter(), lambda tokens: [None, *tokens[:-1]]
    for t in map(_tokens, training):
        one.update(t)
        two.update(zip(before(t), t))
    tokens, known, base, score = _tokens(text), 0, 0.0, 0.0
    for u, w in zip(before(tokens), tokens):
        share = (one[w] + 1) / (sum(one.values()) + len(one) + 1)
        rounded = 2 ** int(math.log2(two[u, w])) if two[u, w] > 1 else 0
        known += one[w] > 0
        base += math.log10(share)
        score += math.log10((rounded + prior * share) / (one[u] + prior))
    return len(tokens), known, base, score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    made = [" ".join(rng.choice(words[: rng.randint(2, 60)]) for _ in range(rng.randint(1, 80))) for _ in range(120)]
    return [None, "", " \n", "The the THE the", "new words only", "long " * 20_000, *made, made[0]]


@pytest.mark.parametrize("shard, chunk", [(2_000_000, 2_000_000), (50, 300)])
def test_scores_match_exact_counts(spark, texts, monkeypatch, shard, chunk):
    monkeypatch.setattr(language_model, "SHARD_KEYS", shard)
    monkeypatch.setattr(language_model, "SCORED_WORDS", chunk)
    rows = spark.createDataFrame([(i, t, "kept", -1.0) for i, t in enumerate(texts)], "doc_id long, text string, other string, score double")
    training = [t for i, t in enumerate(texts) if i % 3 and i != 4]
    model = language_model.train(rows.filter("doc_id % 3 != 0 and doc_id != 4"), prior=50.0)
    scored = model.score(rows)
    assert scored.columns == ["doc_id", "other", "n_tokens", "n_known", "base_score", "score"]
    got = scored.collect()
    assert len(got) == len(texts)
    wrong = 0
    for row in got:
        n, known, base, score = _expected(training, texts[row.doc_id], 50.0)
        assert (row.n_tokens, row.n_known) == (n, known) and row.base_score == pytest.approx(base)
        # A filter takes one in some hundred pairs for more frequent than they are, which can only raise a score.
        assert row.score >= score - 1e-6
        wrong += row.score != pytest.approx(score)
    assert wrong < len(texts) / 4


def test_a_model_of_no_texts_knows_nothing(spark):
    rows = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert tuple(language_model.train(rows.limit(0)).score(rows).first()) == (1, 3, 0, 0.0, pytest.approx(0.0))
    assert language_model.train(rows).score(rows.limit(0)).collect() == []


def test_filters_rarely_add_pairs():
    keys = np.random.default_rng(3).integers(0, 2**63, 40_000, dtype=np.uint64)
    counts = np.random.default_rng(4).integers(2, 100, 20_000)
    bits = language_model._filter(keys[:20_000], counts)
    assert (language_model._levels(bits, keys[:20_000]) >= np.floor(np.log2(counts))).all()
    assert (language_model._levels(bits, keys[20_000:]) > 0).mean() < 0.01
