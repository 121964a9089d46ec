"""How far the vocabularies of a corpus's sources differ, language by language.

1. Each task counts in how many of its documents a term occurs; the sums leave each language with the terms
   that enough of its documents have.
2. The kept terms get slots by minimal perfect hashes, in shards of bounded size that are broadcast.
   Each shard also stores its terms' own hashes, so other terms find no slot.
3. The texts are read again.  A task adds up every source's terms in one dense array of slots each.
4. Shares of terms are compared in whole numbers: billionths, with ``SMOOTHING`` added to each count.

Terms are told apart by 64-bit hashes in the second and third step.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .perfect_hash import PerfectHash
from .shared import broadcast_rows, read_shard, shard_bounds, shard_of
from .storage import stored
from .words import Words, find_words, slices

# Documents of its language that a term must occur in, and the count added to each term of a source.
FEWEST_DOCUMENTS, SMOOTHING = 30, 5
UNIT = 1_000_000_000
# Terms that are listed for each source.
LISTED = 50
# Terms in a shard of slots, text bytes counted together, slots a task holds, and cells of a block of sources by terms.
SHARD_TERMS, CHUNK_BYTES, HELD_SLOTS, BLOCK_CELLS = 500_000, 6 << 20, 16_000_000, 4_000_000

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_GROUP = ("lang", "source")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[Words]]]:
    """Rows with about ``CHUNK_BYTES`` of text together, and the terms of their texts."""
    rows, words, held = [], [], 0
    for batch in batches:
        for at, texts in slices(batch.column(batch.num_columns - 1)):
            rows.append(batch.slice(at, len(texts)).select(range(batch.num_columns - 1)))
            words.append(find_words(texts, _LETTERS))
            held += len(words[-1].data)
            if held >= CHUNK_BYTES:
                yield pa.Table.from_batches(rows), words
                rows, words, held = [], [], 0
    if rows:
        yield pa.Table.from_batches(rows), words


def _codes(values: pa.ChunkedArray) -> tuple[list, np.ndarray]:
    """Distinct values and the place of each row's value among them."""
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def _terms(words: Words, at: np.ndarray) -> pa.Array:
    """The terms with the numbers ``at``, with A-Z lower-cased."""
    starts, sizes = words.starts[at], words.ends[at] - words.starts[at]
    ends = np.cumsum(sizes)
    data = words.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data)])


def _count_chunk(rows: pa.Table, words: list[Words]) -> Iterator[pa.RecordBatch]:
    """For each language and term of a chunk, the number of documents that have it."""
    langs, codes = _codes(rows["lang"])
    document = np.repeat(np.arange(len(codes), dtype=np.int32), np.concatenate([np.diff(w.bounds) for w in words]))
    hashes, lang = np.concatenate([w.hashes for w in words]), codes[document]
    starts = np.cumsum([0, *(len(w.hashes) for w in words)])
    for code, name in enumerate(langs):
        own = np.flatnonzero(lang == code)
        own = own[np.argsort(hashes[own], kind="stable")]  # each term's documents stay in order
        if not len(own):
            continue
        term = np.append(True, hashes[own][1:] != hashes[own][:-1])
        first = np.flatnonzero(term)
        fresh = term | np.append(True, document[own][1:] != document[own][:-1])
        found, counts = own[first], np.add.reduceat(fresh.astype(np.int64), first)
        piece = np.searchsorted(starts, found, "right") - 1
        for k in np.unique(piece):
            here = piece == k
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * int(here.sum()), pa.string()), _terms(words[k], found[here] - starts[k]).cast(pa.string()),
                pa.array(hashes[found[here]].view(np.int64)), pa.array(counts[here])], names=["lang", "term", "key", "docs"])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_count_chunk`` for each chunk; one is released before the next is read."""
    return itertools.chain.from_iterable(itertools.starmap(_count_chunk, _chunks(batches)))


def frequent_terms(documents: DataFrame, fewest: int = FEWEST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and its hash ``key`` for the terms that at least ``fewest`` documents of the language have."""
    counted = documents.select("lang", "text").mapInArrow(_count_documents, "lang string, term string, key long, docs long")
    return counted.groupBy("lang", "term", "key").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= fewest).drop("docs")


def _hash_shard(rows: pa.Table) -> pa.Table:
    made = PerfectHash.build(rows["key"].to_numpy().view(np.uint64))
    return pa.table({"lang": rows["lang"][:1], "shards": rows["shards"][:1], "shard": rows["shard"][:1], "sizes": pa.array([made.sizes], pa.list_(pa.int64())),
                     "bits": [made.bits.tobytes()], "before": [made.before.tobytes()], "keys": [made.keys.tobytes()]})


def _slots(kept: DataFrame) -> dict[str, list[Broadcast]]:
    """Broadcast perfect hashes of the kept terms: the shards of each language in order."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("shards"))
    hashed = (kept.join(sizes, "lang").withColumn("shard", shard_of("key", F.col("shards"))).select("lang", "shards", "shard", "key")
              .groupBy("lang", "shard").applyInArrow(_hash_shard, "lang string, shards long, shard int, sizes array<long>, bits binary, before binary, keys binary"))
    found: dict[str, list] = {}
    for shard in broadcast_rows(stored(hashed, "slots")):
        row = read_shard(shard)
        found.setdefault(row["lang"], [None] * row["shards"])[row["shard"]] = shard
    return found


def _recount(slots: dict[str, list[Broadcast]]):
    """Count the terms with slots in each source's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}

        def told() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), counts in held.items():
                there = np.flatnonzero(counts)
                keys = np.frombuffer(read_shard(slots[lang][shard])["keys"], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([v] * len(there), pa.string()) for v in (lang, source)]
                                                 + [pa.array(keys[there]), pa.array(counts[there])], names=[*_GROUP, "key", "n"])
            held.clear()

        for rows, words in _chunks(batches):
            langs, of_lang = _codes(rows["lang"])
            sources, of_source = _codes(rows["source"])
            group = of_lang.astype(np.int64) * len(sources) + of_source
            hashes, group = np.concatenate([w.hashes for w in words]), np.repeat(group, np.concatenate([np.diff(w.bounds) for w in words]))
            order = np.argsort(hashes)
            hashes, group = hashes[order], group[order]
            for code, lang in enumerate(langs):
                own = group // len(sources) == code
                terms, source_of = hashes[own], group[own] % len(sources)
                shards = slots.get(lang, [])
                bounds = shard_bounds(terms, len(shards))
                for shard, (begin, end) in enumerate(zip(bounds, bounds[1:])):
                    if begin == end or shards[shard] is None:
                        continue
                    row = read_shard(shards[shard])
                    known = PerfectHash(row["sizes"], *(np.frombuffer(row[c], t) for c, t in (("bits", np.uint64), ("before", np.uint32), ("keys", np.uint64))))
                    slot, source = known.find(terms[begin:end]), source_of[begin:end]
                    by_source = np.argsort(source, kind="stable")
                    cuts = np.searchsorted(source[by_source], np.arange(len(sources) + 1))
                    for i in np.flatnonzero(np.diff(cuts)):
                        mine = slot[by_source[cuts[i] : cuts[i + 1]]]
                        counts = np.bincount(mine[mine >= 0], minlength=len(known.keys))
                        at = (lang, sources[i], shard)
                        held[at] = held[at] + counts if at in held else counts
                        if sum(map(len, held.values())) > HELD_SLOTS:
                            yield from told()
        yield from told()
    return run


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", whole(count + SMOOTHING) * F.lit(UNIT).cast("decimal(10,0)"), whole(total + SMOOTHING * terms)).cast("long") + 1


def _shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``_share`` for many counts, by long division, so that no step leaves 64 bits."""
    left, whole, divisor = counts + SMOOTHING, np.zeros_like(counts), totals + SMOOTHING * terms
    for _ in range(3):
        left = left * 1000
        whole, left = whole * 1000 + left // divisor, left % divisor
    return whole + 1


def _distances(block: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources over one block of a language's terms."""
    groups, counts = block.filter(pa.compute.is_null(block["key"])), block.filter(pa.compute.is_valid(block["key"]))
    names, totals = groups["source"].to_pylist(), groups["n"].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    keys, column = np.unique(counts["key"].to_numpy(), return_inverse=True)
    table = np.zeros((len(names), len(keys)), np.int64)
    if len(keys):
        sources, codes = _codes(counts["source"])
        table[np.array([place[s] for s in sources])[codes], column] = counts["n"].to_numpy()
        table = _shares(table, totals[:, None], groups["terms"][0].as_py())
    apart = np.array([np.abs(table - row).sum(axis=1) for row in table]).ravel()
    n = len(names)
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * n * n, pa.string()), "source": pa.array(np.repeat(np.array(names, object), n), pa.string()),
                     "item": pa.array(names * n, pa.string()), "value": pa.array(apart, pa.int64())})


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value`` for all ordered pairs of sources in a language."""
    cells = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) * F.max("terms") / BLOCK_CELLS)).alias("blocks"))
    sized = groups.join(cells, "lang")
    every = sized.select("lang", "source", F.lit(None).cast("long").alias("key"), F.col("total").alias("n"), "terms",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    found = counts.join(cells, "lang").select("lang", "source", "key", "n", F.lit(None).cast("long").alias("terms"),
                                              F.pmod("key", "blocks").alias("block"))
    apart = every.unionByName(found).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    return apart.filter("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(documents: DataFrame, fewest: int = FEWEST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    Reads ``lang``, ``source`` and ``text``; nulls count as empty.  Terms are runs of ASCII letters and
    non-ASCII characters with A-Z lower-cased; a language keeps those that ``fewest`` of its documents have.
    ``part`` is "pair" for another source ``item`` of the same language, with the summed difference of the
    shares of all kept terms as ``value``, or "term" for one of the ``listed`` terms whose share exceeds the
    language's by most.  ``rank`` starts at 1; equal values are in the order of their items' UTF-8.  A
    source without kept terms still has its pairs, and the only source of a language has none.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    kept = stored(frequent_terms(texts, fewest), "terms")
    counted = texts.mapInArrow(_recount(_slots(kept)), "lang string, source string, key long, n long")
    counts = stored(counted.groupBy(*_GROUP, "key").agg(F.sum("n").alias("n")), "counts")
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = stored(texts.select(*_GROUP).distinct().join(counts.groupBy(*_GROUP).agg(F.sum("n").alias("total")), list(_GROUP), "left")
                    .join(terms, "lang", "left").fillna(0, ["total", "terms"]), "groups")
    overall = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    common = counts.groupBy("lang", "key").agg(F.sum("n").alias("lang_n"))
    marked = (counts.join(groups, list(_GROUP)).join(overall, "lang").join(common, ["lang", "key"])
              .withColumn("value", _share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
              .filter("value > 0").join(kept, ["lang", "key"]).select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    pairs = _pairs(counts, groups).select(*_GROUP, F.lit("pair").alias("part"), "item", "value")
    return ranked(pairs).unionByName(ranked(marked).filter(F.col("rank") <= listed))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between all sources of the documents, and the terms that mark each source."""
    return compare_sources(spark.read.parquet(f"{root}/documents.parquet"))
