"""The text operators applied to the tables of a folder, whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (chat, dedup, extraction, language, mixing, packing, phrases, quality, secrets,
                           similarity, slack, vectors)
from eventmart.llm.common import id_remainder
from eventmart.sources.tables import read_table


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and read turns and loss text back from the output."""
    messages = conversations.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts"))
    done = chat.format_conversations(messages).select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss_text"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the three quarters of them that are not held out."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labels of the four fifths that are not held out."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    model = quality.fit_quality_model(docs, read_table(spark, tables, "labels").where(~held_out))
    return quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stands for its text; the largest id of equal texts stays."""
    return dedup.mark_duplicates(read_table(spark, tables, "documents"), largest=True)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similarity.similar_groups(read_table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, by inner product of components in steps of 1/256."""
    rows = read_table(spark, tables, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = rows.where(finite & (F.size("embedding") > 0)).select("vec_id", whole.alias("vector"))
    return vectors.nearest(usable, usable.where(F.col("vec_id") % 50 == 0), 5)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extraction.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names, which every machine has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file())


def tightly_packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of every document in sequences of 2048 tokens without padding."""
    return slack.pack_with_least_slack(read_table(spark, tables, "documents"), tokenizer_file())


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 most closely tied phrases of every language."""
    return phrases.collocations(read_table(spark, tables, "documents"), top=2000)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The position of every document when sources are mixed by the square root of their size."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by pattern and the spans of all findings."""
    found = secrets.scan_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    by_pattern = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*by_pattern))
    return found.select("doc_id", *(_count("secrets", kind) for kind in by_pattern),
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))
