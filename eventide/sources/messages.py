"""Decoders for landed message-queue records (topic_partition, kafka_offset, kafka_time, value).

A message is identified by (topic_partition, kafka_offset); copies of a row are one
message. JSON is decoded with `from_json` against fixed schemas; a payload that is not a
JSON object is recognised with `json_object_keys`, so no row ever fails a job. Fields that
must hold text are read as variants, which keep their type. Of a repeated key, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MESSAGE_ID = ["topic_partition", "kafka_offset"]

ACCESS_SCHEMA = ("device variant, deviceType variant, os variant, event variant, net variant, channel variant, "
                 "uid variant, nu int, ip variant, time long, version variant, province variant, city variant, "
                 "product struct<category: variant, name: variant>")

ENVELOPE_SCHEMA = ("data array<map<string, string>>, database string, es long, id long, isDdl boolean, "
                   "pkNames array<string>, `sql` string, `table` string, ts long, type string")

TRACKING_SCHEMA = ("array<struct<distinct_id: string, event: string, time: long, "
                   "properties: struct<`$title`: string, `$user_id`: long, time_at: long>>>")

CASE_FIELDS = ["id", "lastUpdateTime", "name", "total_confirm", "total_suspect", "total_heal", "total_dead",
               "total_severe", "total_input", "today_confirm", "today_suspect", "today_heal", "today_dead",
               "today_severe", "today_input", "today_storeConfirm", "extData"]
CASE_SCHEMA = ", ".join(f"`{f}` string" for f in CASE_FIELDS)


def once_per_message(df: DataFrame) -> DataFrame:
    """Drop copies of a message. Rows with the same partition and offset are exact copies, so
    a batch uses a whole-row distinct, a hash aggregation with map-side reduction; a stream
    keeps only the message ids in its state."""
    return df.dropDuplicates(MESSAGE_ID) if df.isStreaming else df.dropDuplicates()


def is_json_object(value: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    return F.json_object_keys(value).isNotNull()


def json_text(field: Column | str) -> Column:
    """A variant field that holds text; another JSON type counts as null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def decode(df: DataFrame, schema: str, name: str = "j", value: str = "value") -> DataFrame:
    """Add struct column `name` decoded from `value` and boolean `<name>_ok` (a JSON object)."""
    v = F.col(value)
    return df.withColumn(name, F.from_json(v, schema)).withColumn(f"{name}_ok", F.coalesce(is_json_object(v), F.lit(False)))


def decode_access(df: DataFrame) -> DataFrame:
    """App-access messages to typed columns plus `parsed` (a JSON object)."""
    d = decode(once_per_message(df), ACCESS_SCHEMA)
    return d.select(
        "topic_partition", "kafka_offset", "kafka_time", "value", F.col("j_ok").alias("parsed"),
        *[F.col(f"j.{c}").alias(c) if c in ("nu", "time") else json_text(f"j.{c}").alias(c)
          for c in ["device", "deviceType", "os", "event", "net", "channel", "uid", "nu", "ip", "time", "version", "province", "city"]],
        json_text("j.product.category").alias("category"), json_text("j.product.name").alias("product_name"))


def decode_envelopes(df: DataFrame) -> DataFrame:
    """Change-data envelopes; rows that are not JSON objects are dropped."""
    d = decode(once_per_message(df), ENVELOPE_SCHEMA)
    return d.filter("j_ok").select("topic_partition", "kafka_offset", "kafka_time",
                                   *[F.col(f"j.`{c}`").alias(c) for c in ["data", "es", "id", "table", "type", "ts"]])


def decode_cases(df: DataFrame) -> DataFrame:
    """Case snapshots (all fields are strings); non-objects are dropped."""
    d = decode(once_per_message(df), CASE_SCHEMA)
    return d.filter("j_ok").select("topic_partition", "kafka_offset", "kafka_time",
                                   *[F.col(f"j.`{c}`").alias(c) for c in CASE_FIELDS])
