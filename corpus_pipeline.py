"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of tables. All but the last return documents with their columns
unchanged; the last returns the place of each document's tokens. Documents
whose text is null or has no letter go in the first stage, as do those in no
known language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import dedup, language, mixing, packing, similarity
from eventmart.llm.common import in_written_order, saved
from eventmart.llm.queries import tokenizer_file
from eventmart.sources.tables import read_table


def _keeping_columns(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``decide`` returns, with the columns of ``docs`` as they were, also where it adds some of these names."""
    aside = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text", "source")}
    return decide(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages."""
    model = language.fit_language_model(docs)
    return _keeping_columns(docs, lambda rows: language.identify_languages(rows, model).where("accepted"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of equal texts the document with the largest id."""
    return dedup.drop_duplicates(docs, largest=True)


def distinct_enough(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id."""
    groups = similarity.similar_groups(docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents in an order in which every source keeps close to its target weight."""
    weights = mixing.tempered_weights(docs)
    return _keeping_columns(docs, lambda rows: mixing.mix(rows, weights).orderBy("mix_position"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document's tokens in full sequences that follow the order in which ``docs`` was written."""
    pieces = packing.tokenized_pieces(in_written_order(docs, "position"), tokenizer_file(), position="position")
    return packing.pack_in_order(pieces, "position")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_enough),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``; each result is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
