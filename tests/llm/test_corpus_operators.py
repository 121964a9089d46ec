"""Corpus operators against brute force, exact round trips and other tokenizers, on texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from excursio.llm import bpe, decontaminate, jaccard, quality, quoted_replies, repeated_passages, token_counts, toxicity, url_rules, warc

DOCS = "doc_id long, text string, _row string, n int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(60)]
    near = []
    for i in range(12):
        changed = list(base)
        for _ in range(i % 5):
            changed[rng.randrange(60)] = f"new{rng.random()}"
        near.append(" ".join(changed))
    return [None, "", " \n\t", "one", "One", "a b c d", "A b  c\nd", "x " * 40, "ha ha " * 9 + "\nline\nline\n", *near, near[0],
            "# $ % " * 5, " ".join(rng.choice(words) for _ in range(3000)), "é\u00a0中文 \x85 ok\x1f!"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[12], (None, "no id", None, None)], DOCS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_match_brute_force(documents):
    for row in quality.ledger(documents).join(documents, "doc_id").collect():
        words = _words(row.text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = collections.Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
        lines = [line for line in (row.text or "").split("\n") if _words(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", row.text or "")))


def test_ablation_counts_documents_rejected_by_one_rule(documents):
    rows = quality.ledger(documents)
    found = {(r.policy, r.rule): (r.failing, r.rejected_by_it_alone) for r in quality.ablation(rows).collect()}
    assert found["base", "few_words"][0] == rows.filter("n_words < 10").count()
    assert quality.keep_good_documents(documents).columns == documents.columns


def test_bpe_equals_the_tokenizers_library(spark, documents):
    from tokenizers import Tokenizer

    content = bpe.tokenizer_file()
    known, own = Tokenizer.from_str(content), bpe.Vocabulary(content)
    rng = random.Random(3)
    alphabet = "aab \n\t'sttheHELLO<|endoftext|>é中文 \x85\x1c\u2028\0  123٣٤ .,!?_-😀"
    texts = [t or "" for t in _texts()] + ["<|endoftext|>", "a" * 3000, " " * 300] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 150))) for _ in range(800)]
    flat, counts = own.encode(texts)
    for text, ids, back in zip(texts, np.split(flat, np.cumsum(counts)[:-1]), own.decode(flat, counts)):
        assert known.encode(text, add_special_tokens=False).ids == ids.tolist() and back == text
    encoded = bpe.encode(documents, content)
    assert encoded.columns == ["doc_id", "_row", "n", "ids"]
    assert sorted((r.n or 0, r.text) for r in bpe.decode(encoded, content).collect()) == sorted((r.n or 0, r.text or "") for r in documents.collect())


def test_benchmark_windows_match_brute_force(spark, documents):
    source = _words(_texts()[-2])
    items = spark.createDataFrame([(1, " ".join(source[50:75]).upper()), (2, "A, b... C d"), (3, None), (4, "--"), (None, "ok")], "item_id long, text string")
    normal = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    owners = collections.defaultdict(set)
    for r in items.collect():
        words = normal(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            owners[tuple(words[i : i + 10])] |= {str(r.item_id)} - {"None"}
    windows = owners.keys()
    for block_words in (decontaminate.BLOCK_WORDS, 12):
        for row in decontaminate.find_benchmark(documents.withColumn("body", F.col("text")), items, "body", block_words).collect():
            words = normal(row.text)
            found = [(i, w) for n in {len(w) for w in windows} for i in range(len(words) - n + 1) if (w := tuple(words[i : i + n])) in windows]
            hit = {i + k for i, w in found for k in range(len(w))}
            assert row["items"] == sorted(set().union(*(owners[w] for _, w in found)))
            raw = (row.text or "").encode()
            assert row.n_words == len(words)
            assert [raw[a:b].decode().lower() for a, b in zip(row.hit_starts, row.hit_ends)] == [words[i] for i in sorted(hit)]


def test_near_duplicates_match_brute_force(documents):
    rows = documents.collect()
    sets = []
    for r in rows:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    first = {}
    for r, x in zip(rows, label):
        if r.doc_id is not None:
            first[x] = min(first.get(x, r.doc_id), r.doc_id)
    expected = sorted(((r.doc_id, len(s), first.get(x)) for r, s, x in zip(rows, sets, label)), key=str)
    assert sorted(map(tuple, jaccard.similar_documents(documents).collect()), key=str) == expected
    kept = sorted((r.doc_id for r in jaccard.keep_one_of_each(documents).collect()), key=str)
    assert kept == sorted([*{first[x] for x in first}, None], key=str)


def test_repeated_passages_stay_once(spark):
    passage = "The first sentence has words. The second one has some too. A third one follows here. And a fourth ends it."
    rows = [(1, f"Own start of one. {passage} Own end."), (2, f"Another text begins\n{passage}\nAnd ends in its own way, quite freely."), (3, "Clean and short."), (4, None)]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].text for i in (1, 3, 4)] == [rows[0][1], rows[2][1], None]
    assert "second one" not in got[2].text and "quite freely." in got[2].text and "Another text begins" in got[2].text


def test_long_repeated_passages_are_cut_whatever_their_sentences(spark):
    # Invented words: a passage without any punctuation, one of single-word sentences and one whose lines are wrapped anew.
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    plain, verse, wrapped = some(50), [f"{w}." for w in some(50)], some(50)
    lines = lambda words, n: "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))
    passages = [(" ".join(plain), " ".join(plain)), (" ".join(verse), " ".join(verse)), (lines(wrapped, 7), lines(wrapped, 9))]
    rows, own = [], {}
    for i, (first, again) in enumerate(passages):
        own[i + 10] = some(30)
        rows += [(i, f"{' '.join(some(20))} {first} {' '.join(some(20))}"), (i + 10, f"{' '.join(own[i + 10][:15])} {again} {' '.join(own[i + 10][15:])}")]
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (first, _) in enumerate(passages):
        assert got[i] == dict(rows)[i]
        left = got[i + 10].split()
        assert [w for w in left if w in own[i + 10]] == own[i + 10] and len(left) - 30 < 25


def test_url_rules_match_a_scan_of_all_rules(spark):
    urls = [None, "", "no scheme", "http://COM/", "http://a.www.example.com/en/x?y#z", "http://www.example.com/en", "ftp://example.com/en/",
            "http://xexample.com/en/", "http://b.net/fr/", "http://net/de/", "http://example.org", "x://a://com/", "http://.com/"] * 2
    def judged(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host, path = re.match(r"[^/?#]*", rest)[0], re.match(r"[^/?#]*([^?#]*)", rest)[1]
        host = host.lower()
        best = max(((len(h + p), len(h), h + p, v) for h, p, v in url_rules.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)), default=(0, 0, None, "allow"))
        return host, path, *best[2:]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, spread=3).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}


def test_archives_round_trip(spark, scratch):
    long = "<p>the same page</p>" * 10
    rows = [(3, "u3", long), (1, "u1", long), (2, None, None), (4, "u4", ""), (5, "u\n5", "short"), (6, "u6", "short"), (None, "u", long)]
    rows += [(i, f"http://x/{i}", f"<html>{'page ' * 50}{i}</html>") for i in range(10, 60)]
    folder = f"file://{scratch}/archives"
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), folder)
    got = {r.page_id: r for r in warc.read_archives(files, folder).collect()}
    for page_id, _, html in rows:
        row, data = got[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if page_id == 3 else ("response", None))
        assert row.payload == ("" if page_id == 3 else html or "")


def test_token_counts_across_blocks(spark, scratch):
    rng, expected = np.random.default_rng(1), collections.Counter()
    os.makedirs(f"{scratch}/tokens")
    for name in "abc":
        ids = rng.integers(0, 6, 300 if name != "c" else 0).astype("<u2")
        ids.tofile(f"{scratch}/tokens/{name}")
        parts = "".join(map(str, ids)).split("5")
        expected.update((name, i, len(p), i < len(parts) - 1) for i, p in enumerate(parts) if i < len(parts) - 1 or p)
    for block in (4, 7, 1000):
        found = token_counts.count_tokens(spark, f"{scratch}/tokens", 5, block_tokens=block).collect()
        assert collections.Counter((r.file[-1], r.position, r.n_tokens, r.ended) for r in found) == expected


def test_replies_are_linked_through_quotes(spark):
    # Invented mails: 2 answers 1, 3 answers 2 and still quotes 1, 4 stands alone.
    rows = [(1, 1, "a", "Shall we meet?\nOn Monday?"), (2, 2, "b", "> shall we  MEET?\n> On Monday?\nYes, gladly."),
            (3, 3, "a", "Good.\n> Yes, gladly.\n>> On Monday?"), (4, 4, "c", None), (4, 4, "c", None), (5, 5, "c", "> never written\nHm.")]
    got = quoted_replies.build_conversations(spark.createDataFrame(rows, "message_id long, sent int, role string, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.reply_level, r.parent_id, r.text) for r in got) == [
        (1, 1, 0, None, "Shall we meet?\nOn Monday?"), (2, 1, 1, 1, "Yes, gladly."), (3, 1, 2, 2, "Good."), (4, 4, 0, None, ""), (5, 5, 0, None, "Hm.")]


def test_replies_stay_in_their_conversation_when_messages_are_copied(spark):
    # Invented mails: two conversations whose second message is the same "Yes.", each answered with it quoted.
    rows = [(1, 1, "a", "Tea?"), (2, 1, "a", "Cake?"), (3, 2, "b", "Yes.\n> Tea?"), (4, 2, "b", "Yes.\n> Cake?"),
            (5, 3, "a", "Here it is.\n> Yes.\n> > Tea?"), (6, 3, "a", "There it is.\n> Yes.\n> > Cake?"), (7, None, "c", "Cake?")]
    links = quoted_replies.link_replies(spark.createDataFrame(rows, "message_id long, sent int, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in links} == {3: 1, 4: 2, 5: 3, 6: 4}


def test_toxicity_chain_on_held_out_documents(spark):
    # Invented texts: documents with the word "grumble" are flawed, those that also say "curse" are toxic.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        flawed, toxic = i % 3 == 0, i % 6 == 0
        rows.append((i, " ".join([rng.choice("abcdefgh") * 3 for _ in range(20)] + ["grumble"] * flawed + ["curse"] * toxic), int(flawed), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, flawed int, toxic int")
    scored = toxicity.fit_chain(data.filter("doc_id < 400"), ["flawed", "toxic"]).score(data.filter("doc_id >= 400"))
    wrong = scored.filter("(p_toxic >= 0.5) != (toxic = 1) or (p_flawed >= 0.5) != (flawed = 1)").count()
    assert wrong <= 2 and scored.columns == ["doc_id", "text", "flawed", "toxic", "p_flawed", "p_toxic"]


def test_columns_of_any_name_and_empty_tables_pass(spark, documents):
    names = ("removed_sentences", "_later", "row", "prediction", "p_toxic", "component_id", "n_words", "items", "repeated", "failed_rules")
    clashing = documents.select("doc_id", "text", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    benchmark = spark.createDataFrame([("a", "one")], "item_id string, text string")
    stages = (quality.keep_good_documents, jaccard.keep_one_of_each, repeated_passages.cut_repeated_passages,
              lambda docs: decontaminate.drop_contaminated(docs, benchmark))
    for stage in stages:
        got = stage(clashing)
        assert got.columns == clashing.columns
        assert {tuple(r)[2:] for r in got.collect()} == {tuple(range(len(names)))}
        assert stage(clashing.limit(0)).collect() == []
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    scored = toxicity.fit_chain(labelled, ["toxic"]).score(clashing)
    assert scored.count() == clashing.count() and scored.filter("p_toxic is not null").isEmpty()


def test_token_files_keep_documents_apart(spark, scratch):
    # Made-up texts, one of which spells out the end-of-text marker.
    texts = ["one two", "before <|endoftext|> after", None, "", "last"]
    content = bpe.tokenizer_file()
    folder = f"file://{scratch}/token-files"
    token_counts.write_token_files(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), folder, content, 50256)
    got = sorted((r.position, r.n_tokens, r.ended) for r in token_counts.count_tokens(spark, f"{folder}/*.tokens", 50256).collect())
    assert [n > 0 for _, n, _ in got] == [True, True, False, False, True] and all(ended for *_, ended in got)
    assert got[1][1] > bpe.encode(spark.createDataFrame([(texts[1],)], "text string"), content).select(F.size("ids")).first()[0]
