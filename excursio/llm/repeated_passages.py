"""Passages that several documents share, found as runs of consecutive sentences and cut out.

Every shortest run of whole sentences with at least ``MIN_WORDS`` words is hashed and counted over the
corpus.  The first occurrence of a run, by document id and place, stays; words covered by a later one
are removed.  Long sentences are split at places that depend on their words alone, so of any repeated
passage of three times ``MIN_WORDS`` words or more at most ``MIN_WORDS`` words stay at either edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored
from .words import Words, find_words, run_hashes, slices

# Shorter runs ("Yes. No. Why?") repeat by chance and are left alone.
MIN_WORDS = 12
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?;:,")] = True


def _split_places(hashes: np.ndarray, ends_sentence: np.ndarray) -> np.ndarray:
    """Whether a part of a sentence ends at each word: every sentence end, and in each stretch of
    ``MIN_WORDS`` words without one the word with the smallest hash."""
    if len(hashes) < MIN_WORDS:
        return ends_sentence
    ranks = np.where(ends_sentence, np.uint64(0), hashes | np.uint64(1))
    # Row k of each view is the array from its place k on.
    smallest = np.lib.stride_tricks.sliding_window_view(ranks, len(ranks) - MIN_WORDS + 1).min(axis=0)
    around = np.lib.stride_tricks.sliding_window_view(np.pad(smallest, MIN_WORDS - 1), len(ranks)).max(axis=0)
    return ends_sentence | (around == ranks)


def _shortest_runs(ends_part: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First and last word (exclusive) of the runs of whole parts that have ``MIN_WORDS`` words and of
    which no part can be spared at the end, or none at the beginning.

    Together they cover every sequence of whole parts with ``MIN_WORDS`` words or more.
    """
    end = np.flatnonzero(ends_part) + 1
    begin = np.append(0, end)[: len(end)]
    text = np.searchsorted(bounds, begin, "right")
    ahead = np.searchsorted(end, begin + MIN_WORDS)
    back = np.searchsorted(begin, end - MIN_WORDS, "right") - 1
    ahead_fits = (ahead < len(end)) & (text[np.minimum(ahead, len(end) - 1)] == text)
    back_fits = (back >= 0) & (text[back] == text)
    return np.concatenate([np.stack([begin[ahead_fits], end[ahead[ahead_fits]]], 1), np.stack([begin[back[back_fits]], end[back_fits]], 1)])


def _sentence_runs(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, the sentence of each word, the runs as first and last word (exclusive) in the
    order of their texts and places, their hashes, and the first run of each text.

    A sentence, or a clause of one, ends at a word that ends in ``.!?;:,`` and at a line break.  Runs
    are also taken without regard to line breaks, so a passage is found however its lines are wrapped.
    """
    words = find_words(texts)
    n = len(words.starts)
    if not n:
        return words, np.zeros(0, int), np.zeros((0, 2), int), np.zeros(0, np.int64), np.zeros(len(words.bounds), int)
    marked = _ENDS_SENTENCE[words.data[words.ends - 1]]
    marked[words.bounds[1:][words.bounds[1:] > 0] - 1] = True
    lines = np.cumsum(words.data == 10)[words.starts]
    last = marked | np.append(lines[1:] > lines[:-1], True)
    runs = [_shortest_runs(_split_places(words.hashes, ends), words.bounds) for ends in (last, marked)]
    pairs = np.unique(np.concatenate(runs) @ np.array([n + 1, 1]))
    runs = np.stack(np.divmod(pairs, n + 1), 1)
    hashes = run_hashes(words.hashes, runs[:, 0], runs[:, 1]).view(np.int64)
    return words, np.cumsum(last) - last, runs, hashes, np.searchsorted(runs[:, 0], words.bounds)


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column(1)):
            _, _, _, hashes, first = _sentence_runs(texts)
            counts = np.diff(first)
            place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
            ids = batch.column(0).slice(at, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), counts)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(place.astype(np.int32)), pa.array(hashes)], names=["doc_id", "place", "run"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words of repeated runs; the last two columns are the runs' places and hashes."""
    for batch in batches:
        for at, texts in slices(batch.column(batch.num_columns - 3)):
            part = batch.slice(at, len(texts))
            cleaned, removed = [], []
            marked = part.column(part.num_columns - 2).to_pylist(), part.column(part.num_columns - 1).to_pylist()
            words, sentence, spans, hashes, first = _sentence_runs(texts)
            for i, (text, places, runs) in enumerate(zip(texts.to_pylist(), *marked)):
                a, b = words.bounds[i], words.bounds[i + 1]
                covered = np.zeros(b - a, bool)
                for place, run in zip(places or (), runs or ()):
                    k = first[i] + place
                    if k < first[i + 1] and hashes[k] == run:
                        covered[spans[k, 0] - a : spans[k, 1] - a] = True
                if covered.any():
                    raw = text.encode()
                    at_word = np.append(words.starts[a:b], words.text_starts[i + 1]) - words.text_starts[i]
                    # Where cut stretches begin and end, in turn.
                    edges = at_word[np.flatnonzero(np.diff(covered, prepend=False, append=False))]
                    text = b"".join(raw[x:y] for x, y in zip([0, *edges[1::2]], [*edges[::2], len(raw)])).decode()
                cleaned.append(text)
                removed.append(len(np.unique(sentence[a:b][covered])))
            yield pa.RecordBatch.from_arrays([*part.columns[:-3], pa.array(cleaned, pa.string()), pa.array(removed, pa.int64())],
                                             names=[*part.schema.names[:-3], "text", "removed_sentences"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut repeated passages from ``text`` and add ``removed_sentences``, those cut in whole or in part.

    ``documents`` needs ``doc_id`` and ``text``; other columns pass through, whatever their names, but
    for an earlier ``removed_sentences``, which is replaced; ``text`` moves behind them.  Null and empty texts stay as they are.  Rows that share a doc_id count as one document,
    so exact repeats of a row do not cut each other; rows without a doc_id are counted but not cut.
    First occurrences are found before the shuffle as far as a task sees them, and stored, so that the
    join with them can spread a passage that a third of all documents share over several tasks.
    """
    runs = documents.select("doc_id", "text").mapInArrow(_all_runs, documents.select("doc_id").schema.add("place", "integer").add("run", "long"))
    first = stored(runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("_first"), F.count(F.lit(1)).alias("_n"))
                   .filter("_n > 1").drop("_n"), "passages")
    later = (runs.join(first, "run").filter(~F.struct("doc_id", "place").eqNullSafe(F.col("_first")))
             .groupBy("doc_id").agg(F.collect_list(F.struct("place", "run")).alias("_later")))
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("text", "removed_sentences")]).alias("row")
    marked = documents.select("doc_id", rest, "text").join(later, "doc_id", "left").select(
        "row", "text", F.col("_later.place").alias("places"), F.col("_later.run").alias("runs"))
    schema = marked.select("row", "text").schema.add("removed_sentences", "long")
    return marked.mapInArrow(_cut, schema).select("row.*", "text", "removed_sentences")


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages, all columns as they were but for ``text``."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    return (remove_repeated_passages(documents.select("doc_id", row, "text"))
            .select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*"))


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages an earlier document already holds."""
    return remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
