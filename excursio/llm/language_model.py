"""Log probabilities of texts under a two-word language model held in Bloom filters.

Counts of single words are exact.  Counts of word pairs are rounded down to powers of two and kept in
log-frequency Bloom filters: a pair that occurs at least ``2**level`` times is entered once for every level
up to that one, so its count is read by asking for level 1, 2, ... until the filter says no.  A wrong
yes needs eight bits set by chance, and each further level eight more.

The probability of a word after another is smoothed towards the word's own share of the corpus, as if
``PRIOR`` words drawn from that share had also been seen after the other word.

Word counts and filters grow with the corpus.  They go to the executors in shards of bounded size, and a
task asks one shard after the other about all words of a chunk of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import broadcast_rows, read_shard, shard_bounds, shard_of
from .storage import stored
from .words import find_words, mix, slices

# Pairs seen only once say little about other texts and are left to the smoothing.
FEWEST_PAIRS = 2
PRIOR = 2000.0
# Bits of a filter for each entry, and bits that an entry sets.
ENTRY_BITS, PROBES = 12, 8
# Words or pairs in one shard; words of a chunk of texts that are counted, or scored, together.
SHARD_KEYS = 500_000
COUNTED_WORDS, SCORED_WORDS = 1_000_000, 500_000

# Stands after every text and before the first one.
_END = np.uint64(0x5851F42D4C957F2C)
_RESULT = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]]:
    """Rows, the hashes of all their words with an end after each text, and the number of both per text."""
    rows, hashes, counts, held = [], [], [], 0

    def taken() -> tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]:
        made = list(rows), np.concatenate(hashes), np.concatenate(counts)
        for held_back in (rows, hashes, counts):
            held_back.clear()  # nothing of a chunk is kept here while it is worked on
        return made

    for batch in batches:
        for at, texts in slices(batch.column(batch.num_columns - 1)):
            words = find_words(texts)
            rows.append(batch.slice(at, len(texts)))
            hashes.append(np.insert(words.hashes & ~np.uint64(1), words.bounds[1:], _END))
            counts.append(np.diff(words.bounds) + 1)
            held += len(hashes[-1])
            if held >= size:
                yield taken()
                held = 0
    if rows:
        yield taken()


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash for each word together with the one before it; odd, while those of words are even."""
    before = np.concatenate([[_END], words[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, _ in _chunks(batches, COUNTED_WORDS):
        for keys in (words, _pairs(words)):
            keys, counts = np.unique(keys, return_counts=True)
            for at in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + 100_000].view(np.int64)), pa.array(counts[at : at + 100_000])], ["key", "n"])


def _hashes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a pair's bits at a level begin, and how far apart they are."""
    first = mix(keys + np.uint64(level * 0xD1342543DE82EF95 % 2**64))
    return first, mix(first) | np.uint64(1)


def _filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a log-frequency filter that holds the pairs."""
    levels = np.frexp(counts)[1] - 1  # the power of two at or below each count
    bits = np.zeros((int(levels.sum()) * ENTRY_BITS // 8 + 1) * 8, bool)
    for level in range(1, levels.max(initial=0) + 1):
        first, step = _hashes(keys[levels >= level], level)
        for probe in range(PROBES):
            bits[(first + np.uint64(probe) * step) % np.uint64(len(bits))] = True
    return np.packbits(bits, bitorder="little")


def _levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level up to which the filter has each pair, 0 for none."""
    found, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        level += 1
        first, step = _hashes(keys[left], level)
        for probe in range(PROBES):
            at = (first + np.uint64(probe) * step) % np.uint64(8 * len(bits))
            there = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left, first, step = left[there], first[there], step[there]
        found[left] = level
    return found


def _shard(rows: pa.Table) -> pa.Table:
    """Sorted words with their counts, or the filter of the pairs."""
    keys, counts = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(keys)
    data = (_filter(keys, counts), counts[:0]) if rows["pairs"][0].as_py() else (keys[order], counts[order])
    return pa.table({"pairs": rows["pairs"][:1], "shard": rows["shard"][:1], "keys": [data[0].tobytes()], "counts": [data[1].tobytes()]})


@dataclass
class Model:
    """Broadcast shards of word counts and pair filters, with the number of all and of distinct words."""

    words: list[Broadcast]
    pairs: list[Broadcast]
    n_words: int
    n_distinct: int
    prior: float = PRIOR

    def _look_up(self, keys: np.ndarray, shards: list[Broadcast], of_pairs: bool) -> np.ndarray:
        """Counts of words, or levels of pairs; 0 for those not found.  Every shard is read once."""
        distinct, place = np.unique(keys, return_inverse=True)
        found, bounds = np.zeros(len(distinct), np.int64), shard_bounds(distinct, len(shards))
        for shard, begin, end in zip(shards, bounds, bounds[1:]):
            if begin == end:
                continue
            row, asked = read_shard(shard), distinct[begin:end]
            if of_pairs:
                found[begin:end] = _levels(np.frombuffer(row["keys"], np.uint8), asked)
            elif row["keys"]:
                known, counts = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64)
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                found[begin:end] = np.where(known[at] == asked, counts[at], 0)
        return found[place]

    def _probabilities(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count of each word, its smoothed share of the corpus and its probability after the word before it."""
        counts = self._look_up(words, self.words, False)
        before = np.concatenate([counts[-1:], counts[:-1]])  # the last word of a chunk is an end, as is the one before its first
        share = (counts + 1) / (self.n_words + self.n_distinct + 1)
        # A pair is no more frequent than either of its words, so most pairs of rare words need no question.
        possible = np.flatnonzero(np.minimum(counts, before) >= FEWEST_PAIRS)
        levels = self._look_up(_pairs(words)[possible], self.pairs, True)
        together = np.zeros(len(words))
        together[possible] = np.minimum(np.where(levels > 0, 2.0 ** levels, 0), np.minimum(counts, before)[possible])
        return counts, share, (together + self.prior * share) / (before + self.prior)

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Replace ``text`` by its ``n_tokens`` (words and an end), ``n_known`` (those that the model was
        trained on), ``base_score`` and ``score``, the log10 probabilities without and with the word before.

        A null text has only its end.  Input columns with the names of results are replaced."""
        kept = [f"`{c}`" for c in documents.columns if c != text and c not in _RESULT]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, words, sizes in _chunks(batches, SCORED_WORDS):
                counts, share, probability = self._probabilities(words)
                first = np.cumsum(sizes) - sizes
                made = [sizes, np.add.reduceat((counts > 0).astype(np.int64), first),
                        np.add.reduceat(np.log10(share), first), np.add.reduceat(np.log10(probability), first)]
                at = 0
                for batch in rows:
                    new = [pa.array(m[at : at + batch.num_rows], kind) for m, kind in zip(made, _RESULT.values())]
                    yield pa.RecordBatch.from_arrays(batch.columns[:-1] + new, names=batch.schema.names[:-1] + list(_RESULT))
                    at += batch.num_rows

        columns = documents.select(*kept, text)
        schema = documents.select(*kept, *[F.lit(0).cast("long" if pa.types.is_integer(kind) else "double").alias(name) for name, kind in _RESULT.items()]).schema
        return columns.mapInArrow(run, schema)


def train(texts: DataFrame, prior: float = PRIOR) -> Model:
    """A model of the column ``text`` of ``texts``.

    Words are runs without white space, with A-Z as a-z; every text adds one end, a null text only that.
    Without any texts the model knows no word and gives each the probability 1.
    """
    is_pair = F.col("key").bitwiseAND(1) == 1
    counts = stored(texts.select("text").mapInArrow(_count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                    .withColumn("pairs", is_pair).filter(~F.col("pairs") | (F.col("n") >= FEWEST_PAIRS)), "counts")
    totals = {r["pairs"]: r for r in counts.groupBy("pairs").agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n")).collect()}
    shards = {pairs: -(-r["keys"] // SHARD_KEYS) for pairs, r in totals.items()}
    built = stored(counts.withColumn("shard", shard_of("key", F.when(F.col("pairs"), shards.get(True, 0)).otherwise(shards.get(False, 0))))
                   .groupBy("pairs", "shard").applyInArrow(_shard, "pairs boolean, shard int, keys binary, counts binary"), "shards")
    words, pairs = ([None] * shards.get(kind, 0) for kind in (False, True))
    for shard in broadcast_rows(built):
        row = read_shard(shard)
        (pairs if row["pairs"] else words)[row["shard"]] = shard
    return Model(words, pairs, *((totals[False]["n"], totals[False]["keys"]) if False in totals else (0, 0)), prior)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; ``held_out`` marks the others."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2
    marked = documents.withColumn("held_out", held_out)
    model = train(marked.filter(~F.col("held_out")))
    return model.score(marked).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_words).cast("long").alias("train_tokens"),
                                      "base_score", "score")
