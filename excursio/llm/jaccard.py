"""Near-duplicate documents: an exact Jaccard join of their sets of five-word shingles.

Two documents are linked when their sets' similarity is at least 3/4.  The join never lists all pairs
of a group of copies; it keeps one node per distinct set and finds every component in four steps.

1. Shingles that only one document has are set aside.  Each task first compares its own documents and
   then sends every distinct shingle once, so a passage in a third of all texts makes few rows.
   A document can only be linked if three quarters of its set are left.  Sets are counted by 64-bit
   hashes and compared by 48 bits of them, enough to tell the shingles of two documents apart.
2. Nodes that share a minimum hash are compared with the most typical one among them, which joins
   large groups of copies by as many links as they have members.
3. For links between the components found so far, each node announces a prefix of its shingles, rarest
   first.  The prefix is lengthened while that lowers the estimated number of candidates: one that is
   ``level`` shingles longer asks for ``level`` shared ones.  It is cut to the sizes of both sets.
4. Candidates are verified on their whole sets, and the links are merged into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import link_components
from .storage import stored
from .words import find_words, shingle_sets, slices

SHINGLE = 5
# Shingles and documents that a task compares by itself before it sends them on.
CHUNK_SHINGLES, CHUNK_DOCUMENTS = 2_000_000, 30_000
LEADER_HASHES = 6
LEVELS = (1, 2, 4, 8, 16, 32)
# Cost of verifying the pairs that a shared prefix entry brings, in such entries: most pairs lie within a component
# and need no verification.
VERIFY_COST = 2
# Ratio of the largest to the smallest set in a class of sizes.
SIZE_STEP = 1.05


def _pack(items: np.ndarray) -> bytes:
    """Sorted 48-bit hashes as differences, split into byte planes: the upper planes are all but zero,
    so the shuffle's compression leaves about half of the bytes."""
    return np.diff(items, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _grouped(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Distinct owners and the list of values of each."""
    order = np.argsort(owners, kind="stable")
    owners, values = owners[order], values[order]
    first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])) if len(owners) else np.zeros(0, int)
    return owners[first], pa.ListArray.from_arrays(np.append(first, len(owners)).astype(np.int32), values.view(np.int64))


_SENT = ("part", "chunk", "uid", "doc_id", "n_shingles", "node", "items", "owners")
_TOLD = "chunk long, uid long, doc_id long, n_shingles long, node binary, items binary, owners binary"


def _send(parts: int):
    """Rows for the exchange: each document with the shingles already known to be shared, and each
    distinct shingle of the chunk in its part, with its owner if that is to be told of others."""
    def flush(base: int, ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        nodes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        seen: set[bytes | None] = {None}
        new = [not (node in seen or seen.add(node)) for node in nodes]
        sizes = np.array([len(s) if fresh else 0 for s, fresh in zip(sets, new)])
        items = np.concatenate([np.zeros(0, np.uint64), *(s for s, fresh in zip(sets, new) if fresh)]) >> np.uint64(16)
        owners = np.repeat(np.arange(len(sets), dtype=np.int16), sizes)
        order = np.argsort(items)
        items, owners = items[order], owners[order]
        first = np.flatnonzero(np.append(True, items[1:] != items[:-1])) if len(items) else np.zeros(0, int)
        count = np.diff(np.append(first, len(items)))
        known = np.repeat(count > 1, count)
        holders, lists = _grouped(owners[known], items[known])
        shared = dict(zip(holders.tolist(), range(len(holders))))
        flat = lists.flatten().to_numpy()
        ends = lists.offsets.to_numpy()
        told = [flat[ends[k] : ends[k + 1]].tobytes() if (k := shared.get(i)) is not None else b"" for i in range(len(sets))]
        asked, owner = items[first], np.where(count > 1, np.int16(-1), owners[first])
        cut = np.searchsorted((asked >> np.uint64(16)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        sent = [i for i in range(parts) if cut[i + 1] > cut[i]]
        n, m = len(sets), len(sent)
        return pa.RecordBatch.from_arrays([
            pa.array([(base + i) % parts for i in range(n)] + sent, pa.int32()),
            pa.array([base] * (n + m), pa.int64()),
            pa.array([base + i for i in range(n)] + [None] * m, pa.int64()),
            pa.array(ids + [None] * m, pa.int64()),
            pa.array([len(s) for s in sets] + [None] * m, pa.int64()),
            pa.array(nodes + [None] * m, pa.binary()),
            pa.array(told + [_pack(asked[cut[i] : cut[i + 1]]) for i in sent], pa.binary()),
            pa.array([None] * n + [owner[cut[i] : cut[i + 1]].tobytes() for i in sent], pa.binary()),
        ], names=list(_SENT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held = TaskContext.get().partitionId() << 36, 0
        ids: list = []
        sets: list[np.ndarray] = []
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                ids += batch.column(0).slice(at, len(texts)).to_pylist()
                new = list(shingle_sets(find_words(texts), SHINGLE))
                sets += new
                held += sum(map(len, new))
                while len(sets) >= CHUNK_DOCUMENTS or held >= CHUNK_SHINGLES:
                    yield flush(base, ids[:CHUNK_DOCUMENTS], sets[:CHUNK_DOCUMENTS])
                    base += min(len(sets), CHUNK_DOCUMENTS)
                    ids, sets = ids[CHUNK_DOCUMENTS:], sets[CHUNK_DOCUMENTS:]
                    held = sum(map(len, sets))
        if sets:
            yield flush(base, ids, sets)
    return run


def _answer(part: pa.Table) -> pa.Table:
    """Pass documents on, and tell each chunk which of its shingles other chunks have too, and whose they are."""
    asked = part.filter(pc.is_valid(part["owners"]))
    items = [_unpack(i) for i in asked["items"].to_pylist()]
    owners = [np.frombuffer(o, np.int16) for o in asked["owners"].to_pylist()]
    chunk = np.repeat(np.arange(len(items)), [len(i) for i in items])
    items, owners = np.concatenate([np.zeros(0, np.uint64), *items]), np.concatenate([np.zeros(0, np.int16), *owners])
    order = np.argsort(items)
    same = items[order][1:] == items[order][:-1]
    repeated = np.zeros(len(items), bool)
    repeated[order] = (np.append(same, False) | np.append(False, same))[: len(items)]
    told = np.flatnonzero(repeated & (owners >= 0))
    cuts = np.searchsorted(chunk[told], np.arange(len(asked) + 1))
    some = np.flatnonzero(np.diff(cuts))
    pieces = [told[cuts[i] : cuts[i + 1]] for i in some]
    answers = pa.table({"chunk": asked["chunk"].take(pa.array(some)), "items": pa.array([items[p].tobytes() for p in pieces], pa.binary()),
                        "owners": pa.array([owners[p].tobytes() for p in pieces], pa.binary())})
    kept = part.filter(pc.is_null(part["owners"])).drop_columns(["part"])
    return pa.concat_tables([kept, answers], promote_options="default")


def _collect(chunk: pa.Table) -> pa.Table:
    """The documents of a chunk, each with all its shingles that other documents have too."""
    documents, told = (chunk.filter(test(chunk["owners"])) for test in (pc.is_null, pc.is_valid))
    place = documents["uid"].to_numpy() - chunk["chunk"][0].as_py()
    known = [np.frombuffer(i, np.uint64) for i in documents["items"].to_pylist()]
    items = np.concatenate([np.zeros(0, np.uint64), *known, *(np.frombuffer(i, np.uint64) for i in told["items"].to_pylist())])
    owners = np.concatenate([np.zeros(0, np.int64), np.repeat(place, [len(k) for k in known]), *(np.frombuffer(o, np.int16) for o in told["owners"].to_pylist())])
    order = np.argsort(owners, kind="stable")
    ends = np.searchsorted(owners[order], np.arange(len(place) + 1))
    documents = documents.take(pa.array(np.argsort(place)))
    shared = pa.ListArray.from_arrays(ends.astype(np.int32), items[order].view(np.int64))
    return documents.select(["uid", "doc_id", "n_shingles", "node"]).append_column("items", shared)


def shared_shingles(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``uid``, ``doc_id``, ``n_shingles``, ``node`` (equal for
    equal sets, null for none) and ``items``, the shingles that other documents have too.

    Of equal texts within one task, only the first has items.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_send(parts), f"part int, {_TOLD}")
    return (sent.groupBy("part").applyInArrow(_answer, _TOLD).groupBy("chunk")
            .applyInArrow(_collect, "uid long, doc_id long, n_shingles long, node binary, items array<long>"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``src``, ``dst`` whose whole sets reach the similarity."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("n").alias(f"{name}_n"), F.col("items").alias(f"{name}_items"))
    common = F.size(F.array_intersect("src_items", "dst_items"))
    return (pairs.join(side("src"), "src").join(side("dst"), "dst")
            .filter(100 * common >= 75 * (F.col("src_n") + F.col("dst_n") - common)).select("src", "dst"))


def _leader_pairs(nodes: DataFrame) -> DataFrame:
    """Each node with the most typical node among those that share one of its minimum hashes."""
    def minimum(k: int):
        return F.array_min(F.transform("items", lambda item: F.xxhash64(item, F.lit(k))))

    keys = F.array(*map(minimum, range(LEADER_HASHES)))
    # The more documents have a node's shingles, the nearer it is to the text that its group varies.
    typical = F.aggregate("ranked", F.lit(0).cast("long"), lambda total, r: total + r["df"]) / F.col("n")
    keyed = nodes.select("id", typical.alias("typical"), F.posexplode(keys).alias("k", "key"))
    leaders = keyed.groupBy("k", "key").agg(F.max_by("id", F.struct("typical", "id")).alias("dst"))
    return keyed.join(leaders, ["k", "key"]).select(F.col("id").alias("src"), "dst").filter("src != dst").distinct()


def _prefixes(nodes: DataFrame) -> DataFrame:
    """Each node's chosen ``top`` level and the longest ``prefix`` of shared shingles that it allows."""
    # Of the first n/4 shingles in order, those that only this node has come first and match nothing.
    free = F.floor(F.col("n") / 4) - (F.col("n") - F.size("ranked"))
    # Most candidates are about as large as the node, so their number is estimated from the prefix for its own size.
    alike = F.col("n") - _needed(F.col("n"), F.col("n")) - (F.col("n") - F.size("ranked"))
    def cost(level):
        entries = F.aggregate(F.slice("ranked", F.lit(1), F.greatest(F.lit(0), alike + level).cast("int")), F.lit(0).cast("double"),
                              lambda total, r: total + r["df"] - 1)
        return F.struct((entries * (1 + VERIFY_COST / level)).alias("cost"), F.lit(level).alias("level"))
    possible = F.array(*[F.when(F.col("free") + level <= F.size("ranked"), cost(level)) for level in LEVELS])
    chosen = (nodes.withColumn("free", free).withColumn("top", F.array_min(F.array_compact(possible))["level"])
              .withColumn("prefix", F.slice("ranked", F.lit(1), (F.col("free") + F.col("top")).cast("int"))))
    return chosen.select("id", "n", "top", F.size("ranked").alias("shared"), "prefix").filter(F.size("prefix") > 0)


def _needed(a, b):
    """Shingles that sets of the sizes ``a`` and ``b`` must share at least."""
    return F.ceil(3 * (a + b) / 7)


def _crossing_pairs(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Candidate pairs of nodes in different components.

    For each shingle, nodes outside its most frequent component are paired with all others; a shingle
    that only one component has makes no pairs at all.  The more alike two sets are in size, the more they
    must share and the shorter are the prefixes in which a shared shingle must lie.  So each node announces
    itself once for every class of sizes that its partners may have, with the prefix for that class.
    """
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(SIZE_STEP)))
    entries = (_prefixes(nodes).join(components.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component_id", "id")).drop("component_id")
               .withColumns({"own": size_class(F.col("n")), "partner": F.explode(F.sequence(size_class(F.ceil(3 * F.col("n") / 4)), size_class(4 * F.col("n") / 3)))}))
    smallest = F.greatest(F.floor(F.pow(F.lit(SIZE_STEP), "partner")), F.ceil(3 * F.col("n") / 4))
    unshared = F.col("n") - F.col("shared")
    length = (F.col("n") - _needed(F.col("n"), smallest) + F.col("top") - unshared).cast("int")
    entries = (entries.withColumn("length", length).filter("length > 0")
               .select("id", "n", "top", "shared", "component", "own", "partner", F.posexplode(F.slice("prefix", F.lit(1), "length")).alias("at", "r"))
               .withColumn("at", F.col("at") + unshared).withColumn("item", F.col("r.item")).drop("r"))
    main = (entries.groupBy("item", "component").count().groupBy("item")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
            .filter("components > 1").drop("components"))
    open_entries = entries.join(main, "item")
    told = ("id", "n", "top", "shared", "at", "component")
    a = open_entries.filter("component != main").select("item", "own", "partner", *[F.col(c).alias(f"a_{c}") for c in told])
    b = open_entries.select("item", F.col("partner").alias("own"), F.col("own").alias("partner"), "main", *[F.col(c).alias(f"b_{c}") for c in told])
    both, needed = F.least("a_top", "b_top"), _needed(F.col("a_n"), F.col("b_n"))
    paired = a.join(b, ["item", "own", "partner"]).filter(
        (F.col("a_component") != F.col("b_component")) & ((F.col("b_component") == F.col("main")) | (F.col("a_id") < F.col("b_id")))
        & (4 * F.least("a_n", "b_n") >= 3 * F.greatest("a_n", "b_n")) & (F.least("a_shared", "b_shared") >= needed)
        & (F.col("a_at") < F.col("a_n") - needed + both) & (F.col("b_at") < F.col("b_n") - needed + both))
    return (paired.groupBy(F.least("a_id", "b_id").alias("src"), F.greatest("a_id", "b_id").alias("dst"), both.alias("needed"))
            .count().filter("count >= needed").select("src", "dst"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable over links.

    Only ``doc_id`` and ``text`` are read.  Words are split at white space with A-Z folded; a text of
    fewer than five words is one shingle; null texts and texts without words have no set and are linked
    with nothing.  Repeated rows are copies of each other.  A row without a doc_id takes part in links,
    and where no row of a component has one, ``component_id`` is null.
    """
    texts = stored(shared_shingles(documents), "shingles")
    linked = texts.filter((F.col("n_shingles") > 0) & (4 * F.size("items") >= 3 * F.col("n_shingles")))
    candidates = linked.groupBy("node").agg(F.min("uid").alias("id"), F.first("n_shingles").alias("n"),
                                            F.max_by("items", F.size("items")).alias("items"))
    candidates = stored(candidates, "candidates")
    entries = candidates.select("id", F.explode("items").alias("item"))
    frequent = entries.groupBy("item").agg(F.count(F.lit(1)).cast("int").alias("df")).filter("df > 1")
    ranked = entries.join(frequent, "item").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "item"))).alias("ranked"))
    nodes = stored(candidates.drop("items").join(ranked, "id")
                   .filter(4 * F.size("ranked") >= 3 * F.col("n")).withColumn("items", F.col("ranked.item")), "nodes")
    keep = lambda df: stored(df, "links")
    near = keep(_similar(_leader_pairs(nodes), nodes))
    components = link_components(near, keep)
    across = keep(_similar(_crossing_pairs(nodes, components), nodes))
    merged = link_components(components.select(F.col("node").alias("src"), F.col("component_id").alias("dst")).unionByName(across), keep)
    names = nodes.select("id", "node")
    classes = (merged.join(names.withColumnRenamed("id", "node_id").withColumnRenamed("node", "own"), F.col("node") == F.col("node_id"))
               .select(F.col("own").alias("node"), "component_id"))
    labelled = texts.drop("items").join(classes, "node", "left").withColumn(
        "class", F.coalesce(F.col("component_id").cast("string").cast("binary"), F.col("node"))).drop("component_id")
    smallest = labelled.groupBy("class").agg(F.min("doc_id").alias("component_id")).filter(F.col("class").isNotNull())
    return labelled.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate component, that with its smallest doc_id; columns unchanged.

    Of repeated rows with that doc_id one stays.  Rows without a doc_id stay unless their component
    has one.
    """
    labels = similar_documents(documents)
    dropped = labels.filter("doc_id != component_id").select("doc_id").distinct()
    repeated = labels.groupBy("doc_id").count().filter("count > 1").select("doc_id", F.lit(True).alias("repeated"))
    whole = documents.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    kept = whole.join(dropped, "doc_id", "left_anti").join(repeated, "doc_id", "left")
    once = kept.filter("repeated").dropDuplicates(["doc_id"])
    return kept.filter("repeated is null").unionByName(once).select("row.*")
