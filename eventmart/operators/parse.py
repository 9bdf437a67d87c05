"""Decode and type broker records: binary JSON payload to stage columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions import epoch_millis_to_timestamp
from eventmart.topics import Topic

# JSON reading options: the text "NaN" or "Infinity" is not a number here, and only double quotes make text.
_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
# Text fields that senders may also write as a JSON number.
_NUMBER_OR_TEXT = {"zip"}
# A field of the value that is read behind each payload; no sender uses the name.
_END_FIELD = "\u2403end"


def payload_text(value: str = "value") -> Column:
    """The record value as UTF-8 text."""
    return F.col(value).cast("string")


def json_objects(element: T.DataType, value: str = "value") -> Column:
    """The payload read as ``element``, followed by an end mark: an array of two when it is one JSON value.

    The reader stops after the first value of a text and ignores what
    follows. As an element of an array, a value with text behind it is an
    error, or keeps the end mark from being the second element. ``element``
    is a struct that :func:`with_end_mark` made, or a map.
    """
    closed = F.concat(F.lit("["), payload_text(value), F.lit(f',{{"{_END_FIELD}":true}}]'))
    return F.from_json(closed, T.ArrayType(element), _JSON_OPTIONS)


def with_end_mark(fields: Sequence[T.StructField]) -> T.StructType:
    """The struct to read payloads with ``fields`` by :func:`json_objects`."""
    return T.StructType([*fields, T.StructField(_END_FIELD, T.BooleanType())])


def is_one_object(objects: str | Column) -> Column:
    """True when a column made by :func:`json_objects` was read from exactly one JSON object."""
    return F.coalesce((F.size(objects) == 2) & F.get(objects, F.lit(0)).isNotNull()
                      & F.get(objects, F.lit(1))[_END_FIELD].isNotNull(), F.lit(False))


def _may_lack_quotes(name: str, text: Column) -> Column:
    """True for text that may have been a number, a truth value, an object or an array in the JSON."""
    nested = text.startswith("{") | text.startswith("[") | text.isin("true", "false")
    return nested if name in _NUMBER_OR_TEXT else nested | ((text >= "-") & (text < ":"))


def parse_records(wire: DataFrame, topic: Topic, keep: Sequence[str] = ("kafka_offset",),
                  fields: Sequence[str] | None = None) -> DataFrame:
    """Parse each record's JSON with the topic schema into typed stage columns.

    One row out per row in. A field that is missing, null or of another JSON
    type is NULL; unknown keys are ignored and names are case-sensitive. A
    payload that is NULL, empty, not JSON or not an object gives a row whose
    fields are all NULL. ``ts`` becomes a UTC timestamp with milliseconds
    (NULL outside years 1 to 9999) and ``year``, ``month``, ``day`` are its
    calendar parts. Listen records may spell ``sessionid``; it fills
    ``sessionId`` when that is absent. The ``keep`` wire columns come first.
    Jobs that need few ``fields`` name them, and only those are read from the
    JSON and returned, in the order of the stage.
    """
    wanted = [c for c in topic.stage_columns if fields is None or c in fields]
    json_fields = [f for f in topic.json_schema.fields
                   if f.name in wanted or (f.name == "sessionid" and "sessionId" in wanted)
                   or (f.name == "ts" and {"year", "month", "day"} & set(wanted))]
    objects = wire.select(*keep, F.col("value").alias("_value"), json_objects(with_end_mark(json_fields)).alias("_objects"))
    # Filters cannot move below the generator and repeat the parse there, so each record is decoded once.
    # Its columns are named by position, since some field names differ only in case.
    rows = objects.select(*keep, "_value", F.inline_outer(
        F.when(is_one_object("_objects"), F.slice("_objects", 1, 1))).alias(
            *[f"_f{i}" for i in range(len(json_fields))], "_end"))

    columns = {f.name: F.col(f"_f{i}") for i, f in enumerate(json_fields)}
    texts = [f.name for f in json_fields if f.dataType == T.StringType()]
    if texts:
        # A variant knows whether a value was text in the JSON, but is slow to read: only for records in doubt.
        typed = json_objects(with_end_mark([T.StructField(t, T.VariantType()) for t in texts]), "_value")
        doubtful = reduce(Column.__or__, (_may_lack_quotes(t, columns[t]) for t in texts))
        rows = rows.withColumn("_typed", F.when(doubtful, F.get(typed, F.lit(0))))
        for t in texts:
            kind = F.schema_of_variant(F.col("_typed")[t])
            allowed = kind == "STRING"
            if t in _NUMBER_OR_TEXT:
                allowed = allowed | kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
            columns[t] = F.when(F.col("_typed").isNull() | allowed, columns[t])
    if "sessionid" in columns:
        columns["sessionId"] = F.coalesce(columns["sessionId"], columns["sessionid"])
    if "ts" in columns:
        columns["ts"] = epoch_millis_to_timestamp(columns["ts"])
        columns |= {"year": F.year(columns["ts"]), "month": F.month(columns["ts"]), "day": F.dayofmonth(columns["ts"])}
    return rows.select(*keep, *[columns[c].alias(c) for c in wanted])


def is_readable(value: str = "value") -> Column:
    """True when the payload is one JSON object, by the rules of :func:`parse_records`."""
    return is_one_object(json_objects(with_end_mark([]), value))
