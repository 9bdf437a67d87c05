"""Exact duplicates: documents with identical text, letter case A-Z aside.

Rows are grouped by a 128-bit hash together with the text itself, so texts
that merely share a hash are never merged. Each task first combines the
copies it reads, so a text held by a third of all rows crosses the network
once for each task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalised(text: str) -> Column:
    """The text with A-Z in lower case and null as empty; other letters stay as they are."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", largest: bool = False) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the smallest id stays, or the largest if ``largest``. Null
    texts count as empty. An id is only kept when null if its whole group has
    none. Of rows repeated with the same id and text one is kept. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("text")).withColumn(
        "digest", F.md5(F.col("text").cast("binary")))
    sha256 = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    keep = F.max("doc_id") if largest else F.min("doc_id")
    groups = (rows.groupBy("digest", "text").agg(keep.alias("keep_id"), F.count("*").alias("group_size"))
              .select("digest", sha256, "keep_id", "group_size"))
    marked = rows.select("doc_id", "digest", sha256).join(groups, ["digest", "text_sha256"])
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy("keep_id")
    return marked.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", largest: bool = False) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that ``mark_duplicates`` would keep."""
    row = F.struct(*(F.col(f"`{c}`").alias(c) for c in docs.columns))
    rank = F.coalesce(F.col(doc_id) if largest else -F.col(doc_id), F.lit(-2**63).cast("long"))
    rows = docs.select(normalised(text).alias("_text"), rank.alias("_rank"), row.alias("_row"))
    groups = rows.groupBy(F.md5(F.col("_text").cast("binary")), "_text").agg(F.max_by("_row", "_rank").alias("_row"))
    return groups.select("_row.*")
