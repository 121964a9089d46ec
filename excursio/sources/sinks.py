"""Writers: tables with descriptions, views and ordered CSV extracts."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .dictionary import descriptions


# Held by the thread that replaces tables or reads back what it built.
_TABLES = threading.RLock()


def holds_tables(job: Callable) -> Callable:
    """Let no other thread replace tables while ``job`` runs.

    Threads of an application share its tables, so two builds at the same time would delete each other's files
    and read each other's rows.  They take turns instead; a job may call others that hold the tables too.  Only
    what ``job`` has finished when it returns is safe from later builds.
    """
    @functools.wraps(job)
    def held(*args, **kwargs):
        with _TABLES:
            return job(*args, **kwargs)
    return held


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_descriptions(df: DataFrame, column_comments: Mapping[str, str]) -> DataFrame:
    """Attach a ``comment`` to the metadata of each named column and to no other; the catalog stores it with the table."""
    for field in df.schema:
        if "comment" in field.metadata and field.name not in column_comments:
            df = df.withMetadata(field.name, {k: v for k, v in field.metadata.items() if k != "comment"})
    for name, comment in column_comments.items():
        if name in df.columns:
            df = df.withMetadata(name, {**df.schema[name].metadata, "comment": comment})
    return df


def table_folder(spark: SparkSession, name: str) -> str:
    """Where table ``name`` is stored: in a folder of this application's own.

    Applications that share a warehouse folder but not a catalog can so build the same tables at the same time:
    none deletes files that another one reads, and none meets files that its catalog does not list.
    """
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{spark.sparkContext.applicationId}/{name.replace('.', '/')}"


@holds_tables
def save_table(df: DataFrame, name: str, comment: str | None = None,
               partition_by: Sequence[str] | None = None,
               bucket_by: Sequence[str] | None = None, buckets: int | None = None,
               counts: Observation | None = None) -> DataFrame:
    """Replace table ``name`` in full with ``df`` and store table and column descriptions.

    Column descriptions come from the data dictionary.  A table with a ``comment`` is published: all its
    columns must be described there, or ``UndescribedColumns`` is raised before anything is written.
    ``counts`` receives the number of ``rows`` and, under each column's name, of its NULLs, counted while
    the rows are written.
    ``bucket_by`` hashes rows into ``buckets`` sorted buckets (default: the session's shuffle
    partitions).  Tables bucketed alike on a join or grouping key are joined and grouped on it
    without a shuffle.  Rows are first hash-partitioned the same way, so each bucket is one file.
    Returns the table as written, read back from the catalog.
    """
    spark = df.sparkSession
    out = with_descriptions(df, descriptions(name, df.columns, complete=comment is not None))
    if bucket_by:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartition(buckets, *bucket_by)
    if counts:
        # The last step before the write belongs to its final stage, whose repeated tasks are not counted twice.
        nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]
        out = out.observe(counts, F.count(F.lit(1)).alias("rows"), *nulls)
    writer = out.write.mode("overwrite").format("parquet").option("path", table_folder(spark, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(name)
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS {_sql_text(comment)}")
    return spark.table(name)


@holds_tables
def save_view(spark: SparkSession, name: str, source: str, comment: str, columns: Sequence[str] = ()) -> DataFrame:
    """Publish ``columns`` (default: all) of table ``source`` as a view that every session of the catalog can read.

    A view stores no rows; readers see the table's current ones.  Its columns are described like a table's.
    """
    columns = columns or spark.table(source).columns
    described = ", ".join(f"`{c}` COMMENT {_sql_text(text)}" for c, text in descriptions(name, columns, complete=True).items())
    chosen = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({described}) COMMENT {_sql_text(comment)} AS SELECT {chosen} FROM {source}")
    return spark.table(name)


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The stored description of a table, if any."""
    return spark.catalog.getTable(name).description


def export_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> int:
    """Write ``df`` as one headed CSV file ordered by ``order_by``; NULL is an empty field, quoting only where needed.

    An empty input leaves no data file, also where an earlier run wrote one.  Returns the number of rows written.
    """
    rows = df.count()
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).coalesce(1)
    if rows == 0:
        # An empty table with a partition column writes no file, and overwriting removes the old one.
        ordered = df.limit(0).withColumn("_none", F.lit(0))
        ordered.write.mode("overwrite").partitionBy("_none").csv(path)
        return 0
    (ordered.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))
    return rows
