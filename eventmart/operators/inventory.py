"""The fields that broker records really carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.operators.parse import is_one_object, json_objects
from eventmart.topics import Topic


def field_inventory(wire: DataFrame, topic: Topic) -> DataFrame:
    """Per top-level field and JSON type: records that carry it, when it was first seen, and whether it is staged.

    New fields and changed types show up here before they are missed in the
    stage. Names are compared exactly. Payloads that are not one JSON object
    are ignored.
    """
    objects = wire.select("kafka_ts", json_objects(T.MapType(T.StringType(), T.VariantType())).alias("objects"))
    fields = objects.select("kafka_ts", F.explode(
        F.when(is_one_object("objects"), F.get("objects", F.lit(0)))).alias("field", "content"))
    kind = F.schema_of_variant("content")
    json_type = (F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string")
                 .when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
                 .when(kind.startswith("ARRAY"), "array").otherwise("number"))
    return fields.groupBy("field", json_type.alias("json_type")).agg(
        F.count("*").alias("records"), F.min("kafka_ts").alias("first_seen")).select(
        F.lit(topic.name).alias("topic"), "field", "json_type", "records", "first_seen",
        F.col("field").isin(topic.json_schema.fieldNames()).alias("staged"))
