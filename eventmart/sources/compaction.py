"""Merging the many small files that a stream's frequent batches leave in each day of a stage.

The stream keeps its own list of the files it wrote, and readers of its
folder follow that list, so its files are neither changed nor removed. Merged
files go to a folder beside it. One small file in ``replaced`` then tells
readers at once which files the new ones stand for. If a merge fails before
that, its files are never read. The stream can go on writing all the time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.topics import STAGE_PARTITIONS, Topic

#: Size that merged files should have.
FILE_BYTES = 128 * 1024 * 1024


def _merged_folder(path: str) -> str:
    return f"{path.rstrip('/')}_merged"


def _place(file: str) -> str:
    """Day folders and name of a file. Names are unique, while Spark writes the path before them in several forms."""
    return file[file.index(f"/{STAGE_PARTITIONS[0]}="):]


def _written(spark: SparkSession, path: str) -> list[str]:
    return spark.read.schema("ts timestamp").parquet(path).inputFiles()


def current_files(spark: SparkSession, path: str) -> list[str] | None:
    """The files that hold a stage's rows since its last merge; None when nothing was merged yet."""
    try:
        changes = spark.read.schema("file string, added boolean").parquet(f"{_merged_folder(path)}/replaced").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    added, gone = [c["file"] for c in changes if c["added"]], {_place(c["file"]) for c in changes if not c["added"]}
    return [file for file in added + _written(spark, path) if _place(file) not in gone]


def read_files(spark: SparkSession, files: list[str], topic: Topic, with_file: bool = False) -> DataFrame:
    """The stage rows in ``files``; ``with_file`` adds each row's ``file`` and ``file_bytes``."""
    bases: dict[str, list[str]] = {}
    for file in files:  # day columns come from the folders below the stage or below one merge
        bases.setdefault(file.removesuffix(_place(file)), []).append(file)
    source = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_bytes")] * with_file
    frames = [spark.read.schema(topic.stage_schema).option("basePath", base).parquet(*some).select("*", *source)
              for base, some in bases.items()]
    return reduce(DataFrame.unionAll, frames)


def stage_files(spark: SparkSession, path: str, topic: Topic) -> DataFrame:
    """Each file that readers of the stage read: its day, ``file``, ``file_bytes`` and ``rows``. The stage has some."""
    files = current_files(spark, path) or _written(spark, path)
    return read_files(spark, files, topic, with_file=True).groupBy(*STAGE_PARTITIONS, "file", "file_bytes").agg(
        F.count("*").alias("rows"))


def compact_stage(spark: SparkSession, path: str, topic: Topic, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of every day that has more than it needs at ``file_bytes`` each; returns how many were replaced.

    Rows keep their day and their number; their order within a day may
    change. Run one merge of a stage at a time. The replaced files stay where
    they are for readers that have begun with them; delete them when none is left.
    """
    days = stage_files(spark, path, topic).groupBy(*STAGE_PARTITIONS).agg(
        F.collect_list("file").alias("files"), F.ceil(F.sum("file_bytes") / file_bytes).cast("int").alias("wanted"))
    todo = days.where(F.size("files") > F.col("wanted")).collect()  # one row for each day
    if not todo:
        return 0
    replaced = [file for day in todo for file in day["files"]]
    rows = read_files(spark, replaced, topic)
    label = F.concat_ws("/", *STAGE_PARTITIONS)
    large = {"/".join(str(day[c]) for c in STAGE_PARTITIONS if day[c] is not None): day["wanted"] for day in todo if day["wanted"] > 1}
    # Rows of a large day are dealt out by their content, so a task that runs again writes the same ones.
    parts = F.lit(1)
    for day, wanted in large.items():
        parts = F.when(label == day, F.lit(wanted)).otherwise(parts)
    merged = f"{_merged_folder(path)}/{uuid.uuid4().hex}"
    (rows.repartition(*STAGE_PARTITIONS, F.pmod(F.xxhash64(*rows.columns), parts))
     .write.partitionBy(*STAGE_PARTITIONS).parquet(merged))
    changes = [(file, True) for file in _written(spark, merged)] + [(file, False) for file in replaced]
    spark.createDataFrame(changes, "file string, added boolean").coalesce(1).write.mode("append").parquet(
        f"{_merged_folder(path)}/replaced")
    return len(replaced)
