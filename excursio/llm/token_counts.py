"""Tokens per document of flat token files that have no index, only end-of-document identifiers.

Files are scanned in blocks of fixed size, each searched for the separator at once.  A document that
crosses blocks is put together by a prefix scan over one small row per block.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import bpe
from .storage import stored

BLOCK_TOKENS = 8 << 20


def _scan(separator: int, kind: str, block_tokens: int):
    width = np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if not path.startswith("file:///") else path)
                with store.open_input_file(name) as source:
                    source.seek(block * block_tokens * width)
                    ids = np.frombuffer(source.read(block_tokens * width), kind)
                ends = np.flatnonzero(ids == separator)
                lengths = np.diff(ends, prepend=-1) - 1
                rest = len(ids) - (ends[-1] + 1 if len(ends) else 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([lengths], pa.list_(pa.int64())), pa.array([rest], pa.int64())],
                    names=["file", "block", "lengths", "rest"])
    return run


def count_tokens(spark: SparkSession, files: str, separator: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in the token files that the path or pattern ``files`` names.

    Returns ``file``, ``position`` (from 0 in the file), ``n_tokens`` without the separator and
    ``ended``, which is false for tokens after a file's last separator.  Two separators in a row stand
    for an empty document; an empty file has none.  ``kind`` is the numpy type of an identifier; a file
    whose size is no multiple of it fails.
    """
    width = np.dtype(kind).itemsize
    found = spark.read.format("binaryFile").load(files).select(F.col("path").alias("file"), "length")
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "file")).cast("long"))
    blocks = (found.withColumn("length", whole).filter("length > 0")
              .select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / (block_tokens * width)))).alias("block")))
    scanned = stored(blocks.repartition("file", "block").mapInArrow(
        _scan(separator, kind, block_tokens), "file string, block long, lengths array<bigint>, rest long"), "token-blocks")
    # ``run`` numbers the stretches that begin with a block holding a separator; what such a stretch
    # leaves over belongs to the first document that ends in the next one.
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    marks = scanned.select("file", "block", F.size("lengths").alias("ends"), "rest").select(
        "file", "block", "rest", "ends", (F.sum("ends").over(in_file) - F.col("ends")).alias("before"),
        F.sum(F.signum("ends").cast("long")).over(in_file).alias("run"))
    left_over = marks.groupBy("file", "run").agg(F.sum("rest").alias("carried"), F.sum("ends").alias("_ends"), F.max(F.col("before") + F.col("ends")).alias("position"))
    starts = (marks.filter("ends > 0").join(left_over.select("file", (F.col("run") + 1).alias("run"), "carried"), ["file", "run"], "left")
              .select("file", "block", "before", F.coalesce("carried", F.lit(0)).alias("carried")))
    ended = (scanned.join(starts, ["file", "block"]).select("file", "before", "carried", F.posexplode("lengths").alias("nth", "length"))
             .select("file", (F.col("before") + F.col("nth")).alias("position"),
                     (F.col("length") + F.when(F.col("nth") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"), F.lit(True).alias("ended")))
    last = left_over.groupBy("file").agg(F.max_by(F.struct("position", "carried"), "run").alias("end")).filter("end.carried > 0")
    return ended.unionByName(last.select("file", "end.position", F.col("end.carried").alias("n_tokens"), F.lit(False).alias("ended")))


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, separator: int, kind: str = "<u2") -> None:
    """Write the token ids of every ``text``, each text followed by ``separator``, as flat files ``*.tokens``.

    ``tokenizer`` is the content of a tokenizer file.  Special tokens written out in a text are encoded
    as plain text, so the separator stands between documents only.  Null and empty texts are empty
    documents.  Each task writes one file, in the order of its rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{root}/{uuid.uuid4().hex}"
        with store.open_output_stream(f"{name}.part", compression=None) as out:
            for batch in batches:
                ids = batch.column(0)
                flat, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy()
                out.write(np.insert(flat, ends[1:] - ends[0], separator).astype(kind).tobytes())
        yield pa.RecordBatch.from_pydict({"file": [name]})

    plain = json.dumps(json.loads(tokenizer) | {"added_tokens": []})
    # Only files of attempts that succeeded get their final name.
    for row in bpe.encode(documents.select("text"), plain).mapInArrow(run, "file string").collect():
        store, root = fs.FileSystem.from_uri(folder)
        store.move(f"{row.file}.part", f"{row.file}.tokens")
