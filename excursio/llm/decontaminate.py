"""Benchmark texts found in documents by one automaton over their normalised word windows."""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored
from .words import slices

WINDOW = 10
# Words of benchmark text that one automaton holds, in some 500 MB; a larger benchmark is searched in several blocks.
BLOCK_WORDS = 500_000

# Normalising maps A-Z to a-z and every ASCII byte other than letters and digits to a blank.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def _normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


class Windows:
    """Automaton over the windows of ten words of all items; an item of fewer words is one window.

    It reads two characters for each word, the digits of the word's number.  First and second digits
    are different characters, so a match always begins at a word; words of no item are two zeros.
    """

    def __init__(self, items: list[tuple[str | None, str | None]]):
        import ahocorasick

        self.names = [item_id for item_id, _ in items]
        known = {word for _, text in items for word in _normal_words(text)}
        base = isqrt(len(known)) + 1
        self.codes = {word: chr(1 + n // base) + chr(1 + base + n % base) for n, word in enumerate(known)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        sizes, owners, places = array("b"), array("q"), array("q")
        for item, (_, text) in enumerate(items):
            words = [self.codes[word] for word in _normal_words(text)]
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                window = "".join(words[i : i + WINDOW])
                place = self.automaton.get(window, len(sizes))
                if place == len(sizes):
                    self.automaton.add_word(window, place)
                    sizes.append(len(window) // 2)
                places.append(place)
                owners.append(item)
        self.automaton.make_automaton()
        # The items of window w are owners[first[w]:first[w + 1]].
        self.sizes, places = np.array(sizes, np.int64), np.array(places, np.int64)
        self.owners = np.array(owners, np.int64)[np.argsort(places, kind="stable")]
        self.first = np.append(0, np.cumsum(np.bincount(places, minlength=len(sizes)))).astype(np.int64)

    def scan(self, text: bytes) -> tuple[int, list[int], list[int], list[str]]:
        """Number of words; where hit runs of words begin and end in the text's bytes; their items."""
        plain = text.translate(_NORMAL)
        words = plain.split()
        hits = list(self.automaton.iter("".join([self.codes.get(word, "\0\0") for word in words]))) if len(self.sizes) else []
        if not hits:
            return len(words), [], [], []
        at, window = np.array(hits, np.int64).T
        end = (at + 1) // 2
        edges = np.bincount(end - self.sizes[window], minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
        hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        spans = np.array([m.span() for m in _WORD.finditer(plain)])[hit]
        items = {self.names[i] for w in np.unique(window) for i in self.owners[self.first[w] : self.first[w + 1]]}
        return len(words), spans[:, 0].tolist(), spans[:, 1].tolist(), sorted(items - {None})


_built: dict[str, Windows] = {}


def _windows(items: list[tuple[str | None, str | None]], key: str) -> Windows:
    """The automaton of one block of items; a Python worker keeps the last one it built."""
    if key not in _built:
        _built.clear()
        _built[key] = Windows(items)
    return _built[key]


def _search(documents: DataFrame, items: list[tuple[str | None, str | None]], last: bool) -> DataFrame:
    """Add what ``items`` find to the columns n_words, hit_starts, hit_ends and items, which stand
    before the text in last place; the text is dropped after the last block."""
    shared, key = documents.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex
    kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string()))
    names = documents.columns[:-1] if last else documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(shared.value, key)
        for batch in batches:
            for at, texts in slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(at, len(texts))
                made = []
                for text, *before in zip(texts.cast(pa.binary()).to_pylist(), *(c.to_pylist() for c in part.columns[-4:-1])):
                    n_words, starts, ends, found = windows.scan(text or b"")
                    made.append((n_words, *(sorted({*old, *new}) for old, new in zip(before, (starts, ends, found)))))
                columns = part.columns[:-5] + [pa.array([m[i] for m in made], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns if last else [*columns, texts], names=names)

    return documents.mapInArrow(run, documents.select(*[f"`{c}`" for c in names]).schema)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """Replace ``text`` by what it shares with the benchmark's texts.

    Adds ``n_words``; ``hit_starts`` and ``hit_ends``, the byte spans in the original UTF-8 text of
    words inside any window of an item; and ``items``, the ids of items with such windows as sorted
    strings.  Words are runs of letters, digits and non-ASCII characters, with A-Z folded.  Null and
    empty texts have no words; items without words match nothing; an item without an id still
    marks words but is not listed.  The benchmark goes to the executors in blocks of about
    ``block_words`` words, each searched in its own pass over the texts.  What a pass found is stored
    before the next begins, so that the driver and every worker hold one block at a time.
    """
    small = benchmark.select(F.col("item_id").cast("string"), "text").filter(F.length("text") > 0)
    n_words = F.size(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    blocks = -(-(small.agg(F.sum(n_words)).first()[0] or 0) // block_words) or 1
    spans = F.array().cast("array<int>")
    found = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c != text],
                             F.lit(0).cast("long").alias("n_words"), spans.alias("hit_starts"), spans.alias("hit_ends"),
                             F.array().cast("array<string>").alias("items"), text)
    for block in range(blocks):
        here = small.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _search(found, [tuple(r) for r in here.collect()], block == blocks - 1)
        if block < blocks - 1:
            found = stored(found, "benchmark-hits")
    return found


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the benchmark items they belong to."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.size("hit_starts").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    found = find_benchmark(documents.select(row.alias("_row"), F.col("text").alias("_body")), benchmark, "_body")
    return found.filter(F.size("hit_starts") == 0).select("_row.*")
