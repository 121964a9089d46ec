"""Comparison of sources against exact fractions, on texts made up for the test."""

from __future__ import annotations

import collections
import random
import re
import weakref

import numpy as np
import pyarrow as pa
import pytest

from excursio.llm import divergence
from excursio.llm.perfect_hash import PerfectHash

DOCS = "doc_id long, text string, lang string, source string, value string"


def _expected(rows, fewest, listed):
    words = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    docs, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for _, text, lang, source, _ in rows:
        docs.update((lang or "", w) for w in set(words(text)))
        counts[lang or "", source or ""].update(words(text))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [w for (x, w), n in docs.items() if x == lang and n >= fewest]
        groups = {g[1]: {w: c[w] for w in kept} for g, c in counts.items() if g[0] == lang}
        share = lambda c: {w: 1 + 1_000_000_000 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept)) for w in kept}
        whole = share({w: sum(c[w] for c in groups.values()) for w in kept})
        for name, c in groups.items():
            p = share(c)
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), other.encode()) for other, q in ((o, share(x)) for o, x in groups.items()) if other != name]
            terms = [(whole[w] - p[w], w.encode()) for w in kept if c[w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out |= {(lang, name, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("shard_terms, cells, held", [(500_000, 4_000_000, 16_000_000), (7, 40, 50)])
def test_sources_match_exact_fractions(spark, monkeypatch, shard_terms, cells, held):
    for name, value in (("SHARD_TERMS", shard_terms), ("BLOCK_CELLS", cells), ("HELD_SLOTS", held)):
        monkeypatch.setattr(divergence, name, value)
    rng = random.Random(1)
    words = ["the", "The", "été", "中文", "a1b", "x_y", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "fr", None]), rng.choice(["web", "books", "", None, "é"]), "other") for i in range(200)]
    rows += [(900, None, "de", "web", ""), (901, "", "en", "silent", ""), (902, "only here", "xx", "one", ""), (None, "the " * 3000, "en", "web", None)]
    got = divergence.compare_sources(spark.createDataFrame([*rows, rows[0]], DOCS), fewest=9, listed=5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _expected([*rows, rows[0]], 9, 5)


def test_no_documents_give_no_rows(spark):
    assert divergence.compare_sources(spark.createDataFrame([], DOCS)).collect() == []


def test_perfect_hash_has_a_slot_for_each_key():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64))
    known, others = keys[::2], keys[1::2]
    made = PerfectHash.build(known)
    assert sorted(made.find(known).tolist()) == list(range(len(known)))
    assert (made.find(others) == -1).all() and (PerfectHash.build(known[:0]).find(others) == -1).all()


def test_a_chunk_is_released_before_the_next_is_read(monkeypatch):
    batch, chunks, held = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["some words"]}), divergence._chunks, []

    def watched(_):
        for _ in range(2):
            made = list(chunks(iter([batch])))
            rows = weakref.ref(made[0][0])
            yield made.pop()
            held.append(rows() is not None)

    monkeypatch.setattr(divergence, "_chunks", watched)
    assert sum(found.num_rows for found in divergence._count_documents(iter([]))) == 4 and held == [False, False]
