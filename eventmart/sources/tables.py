"""Batch reads of the Parquet tables in a folder, and the folder a job writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventmart.topics import WIRE_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_wire(spark: SparkSession, folder: str, wire_table: str) -> DataFrame:
    """Broker records of one topic as a batch DataFrame with the wire columns."""
    return read_table(spark, folder, wire_table).select(*WIRE_SCHEMA.fieldNames())


def workspace(spark: SparkSession, label: str) -> str:
    """Path of a fresh folder for one job run, under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage that every
    executor can reach; the run folder lives beneath it so written tables and
    checkpoints survive a lost executor. Only a local-mode session without
    that setting gets a temporary folder of its own, which becomes the
    session's checkpoint folder. Spark's writers create the folder itself.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="eventmart-")
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
