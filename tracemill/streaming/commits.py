"""Exactly-once outputs for micro-batches without deleting anything.

``foreachBatch`` may run a batch again after a failure. Each run of a batch
writes its outputs to a fresh ``batch_id=N/attempt=A`` folder and, once all of
them are written, appends one row to a commit log. Readers take, per batch,
the first committed attempt, so a retried batch is read once and an attempt
that died half way is never read. Nothing is overwritten or removed.

A stream that commits every few seconds makes thousands of tiny files a day, so
the log has groups of ``GROUP`` batches. A micro-batch looks only at its own group
and the one before. Once a group is complete it is folded into one file, and
readers of the whole log read that file in place of the group's.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

FOLDED = T.StructType([*COMMITS.fields, T.StructField("group", T.IntegerType())])


def new_attempt() -> str:
    """A fresh attempt name (prefixed so partition inference keeps it a string)."""
    return "a" + uuid.uuid4().hex


def attempt_path(out_dir: str, name: str, batch_id: int, attempt: str) -> str:
    return os.path.join(out_dir, name, f"batch_id={batch_id}", f"attempt={attempt}")


GROUP = 50


def _group(out_dir: str, log: str, group: int) -> str:
    return os.path.join(out_dir, "_commits", log, f"group-{group}")


def _folded(out_dir: str, log: str) -> str:
    return os.path.join(out_dir, "_commits", log, "folded")


def _read_log(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """Rows of a part of the log, or None if there is no such part."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _chosen(commits: DataFrame) -> DataFrame:
    return commits.groupBy("batch_id").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))


def commit(spark: SparkSession, out_dir: str, batch_id: int, attempt: str, log: str = "outputs") -> None:
    """Record that ``attempt`` wrote every output of ``batch_id``.

    The first batch of a group also folds the group before. A fold that is lost or
    repeated changes no result.
    """
    row = [(int(batch_id), attempt, dt.datetime.now(dt.timezone.utc))]
    path = os.path.join(_group(out_dir, log, batch_id // GROUP), str(batch_id))
    spark.createDataFrame(row, COMMITS).coalesce(1).write.mode("append").parquet(path)
    if batch_id % GROUP == 0 and batch_id:
        group = batch_id // GROUP - 1
        whole = _read_log(spark, COMMITS, _group(out_dir, log, group))
        if whole is not None:
            whole.withColumn("group", F.lit(group)).coalesce(1).write.mode("append").parquet(_folded(out_dir, log))


def committed(spark: SparkSession, out_dir: str, log: str = "outputs") -> DataFrame:
    """The chosen attempt of every committed batch: ``(batch_id, attempt)``."""
    commits = _read_log(spark, FOLDED, _folded(out_dir, log))
    folded = set() if commits is None else {r["group"] for r in commits.select("group").distinct().collect()}
    commits = spark.createDataFrame([], COMMITS) if commits is None else commits.drop("group")
    group = 0
    while True:  # groups follow one another, since every micro-batch commits
        if group not in folded:
            part = _read_log(spark, COMMITS, _group(out_dir, log, group))
            if part is not None:
                commits = commits.unionByName(part)
            elif group > max(folded, default=0):
                return _chosen(commits)
        group += 1


def committed_attempt(spark: SparkSession, out_dir: str, batch_id: int, log: str) -> str | None:
    """The chosen attempt of one batch, if it was committed (reads that batch's rows only)."""
    rows = _read_log(spark, COMMITS, os.path.join(_group(out_dir, log, batch_id // GROUP), str(batch_id)))
    row = None if rows is None else _chosen(rows).first()
    return None if row is None else row["attempt"]


def latest_commit_before(spark: SparkSession, out_dir: str, batch_id: int, log: str) -> tuple[int, str] | None:
    """Number and chosen attempt of the last committed batch before ``batch_id``; looks back from group to group."""
    for group in range(batch_id // GROUP, -1, -1):
        rows = _read_log(spark, COMMITS, _group(out_dir, log, group))
        last = None if rows is None else _chosen(rows.where(F.col("batch_id") < batch_id)).orderBy(F.col("batch_id").desc()).first()
        if last is not None:
            return last["batch_id"], last["attempt"]
    return None


def read_committed(
    spark: SparkSession, out_dir: str, name: str, log: str = "outputs", schema: str | None = None
) -> DataFrame:
    """Rows of output ``name`` from the chosen attempt of each committed batch.

    Keeps ``batch_id``; the commit table has one row per batch, and Spark
    broadcasts it or not from its file size. An output that no batch has written is an
    error, unless ``schema`` names the columns of the empty result.
    """
    try:
        data = spark.read.parquet(os.path.join(out_dir, name))
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id long")
    data = data.withColumn("batch_id", F.col("batch_id").cast("long"))
    return data.join(committed(spark, out_dir, log), ["batch_id", "attempt"], "left_semi").drop("attempt")
