"""Chat formatting: turns of typed parts become one training string with a loss mask.

Each turn is written as start mark, role, separator, content and end mark.
Text, image, audio and document parts are flattened in order: text is
escaped, every other part becomes a placeholder and an attachment entry with
its reference and the number of tokens it expands to. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|start|>", "<|content|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings with a meaning to this template or to common tokenizers; texts may not imitate them.
CONTROL_STRINGS = (START, SEPARATOR, END, *PLACEHOLDERS.values(), "<|im_start|>", "<|im_end|>", "<|endoftext|>",
                   "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
PATCH_PIXELS, AUDIO_TOKENS_PER_SECOND, DOCUMENT_TOKENS_PER_PAGE = 28, 25, 256

_REST = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string; one more where backslashes stand there."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_REST})", "$1$2")


def text_parts(text: Column) -> Column:
    """A message that consists of text alone, as an array of parts; null text is empty."""
    fields = [F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text")]
    return F.array(F.struct(*fields, *(F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")))
                   ).cast(f"array<{PART}>")


def _content(parts: Column) -> Column:
    """All parts in order. Neighbouring texts are joined before they are escaped, since together they can form a mark."""
    def state(done: Column, text: Column) -> Column:
        return F.struct(done.alias("done"), text.alias("text"))

    def add(before: Column, part: Column) -> Column:
        placeholder = reduce(lambda other, kind: F.when(part["type"] == kind, F.lit(PLACEHOLDERS[kind])).otherwise(other),
                             PLACEHOLDERS, F.lit(None).cast("string"))
        return F.when(placeholder.isNull(), state(before["done"], F.concat(before["text"], F.coalesce(part["text"], F.lit(""))))
                      ).otherwise(state(F.concat(before["done"], escape(before["text"]), placeholder), F.lit("")))

    return F.aggregate(parts, state(F.lit(""), F.lit("")), add, lambda end: F.concat(end["done"], escape(end["text"])))


def _tokens(part: Column) -> Column:
    """Tokens that take the place of an attachment's placeholder; one where its size is unknown."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    size = (F.when(part["type"] == "image", patches)
            .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
            .otherwise(part["pages"].cast("long") * DOCUMENT_TOKENS_PER_PAGE))
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def _attachments(parts: Column) -> Column:
    others = F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS))
    return F.transform(others, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                                  _tokens(p).alias("tokens")))


def format_conversations(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row for each conversation of ``messages`` (conv_id, turn, role, parts).

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss`` (array of start
    and length in code points of ``formatted``: the content of each turn by
    ``loss_role``), ``attachments`` (type, ref, tokens, in the order of their
    placeholders) and ``attachment_tokens``.

    Turns are ordered by ``turn`` (null first), ties by role and content;
    repeated rows are separate turns. A null role is empty, null parts are
    empty content, parts of an unknown type count as text, and rows without
    ``conv_id`` form one conversation. Other columns are ignored; an empty
    table gives an empty result. A conversation becomes one value, so its
    turns meet in one task.
    """
    parts = F.coalesce("parts", F.expr(f"CAST(array() AS array<{PART}>)"))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        _content(parts).alias("content"), _attachments(parts).alias("attachments"))
    turns = turns.withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("head") + F.length("content") + len(END)
    placed = turns.select(
        "*", F.row_number().over(order).alias("position"),
        (F.sum(size).over(before) - F.length("content") - len(END)).alias("start"))
    turn = F.struct("position", "role", "start", F.length("content").cast("long").alias("length"),
                    F.concat("head", "content", F.lit(END)).alias("piece"), "attachments")
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    loss = F.filter("turns", lambda t: t["role"] == loss_role)
    attachments = F.flatten(F.col("turns.attachments"))
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(loss, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from a formatted string."""
    pieces = F.split(formatted, re.escape(END), -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    fields = F.transform(pieces, lambda p: F.split(F.substring(p, len(START) + 1, 2**31 - 1), re.escape(SEPARATOR), 2))
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
