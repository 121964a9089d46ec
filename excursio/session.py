"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

# All calendar days in the warehouse are UTC days.
UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so every date derived from an instant is a UTC day."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(master: str = "local[*]", app: str = "excursio", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the jobs expect: UTC, AQE with skew handling, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names; where it is unset, one beside the tables."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and go on from there.

    Later steps start from the stored rows, so a lost executor does not repeat what came before, and a plan
    that uses a result several times computes it once.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored_model(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Save a fitted model in the shared checkpoint folder and read it back.

    A model just fitted keeps its training summary, and with that its session.  Once a session has observed the
    counts of a query it cannot be sent to tasks, and neither can such a model; a stored one has no summary.
    """
    path = f"{checkpoint_dir(spark)}/model-{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)
