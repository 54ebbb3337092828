"""The sign-up topic: decode, attach metadata, hand records to a handler, land each message once, publish.

Every function takes a streaming (or batch) DataFrame shaped like a message-broker topic read:
``key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
timestampType int`` — exactly what ``spark.readStream.format("kafka")`` yields — so the transport is the
caller's choice: a broker in production, landed topic files in tests.

Decoding parses the UTF-8 value once into a variant; all field extraction is JVM-side, no Python per
message. Writers use checkpoints, so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.columns import strict_json

MESSAGE_KEY = ["topic", "partition", "offset"]

# The five fields of a sign-up record and their types.
SIGNUP_FIELDS = (("user_id", "bigint"), ("user_name", "string"), ("user_address", "string"),
                 ("platform", "string"), ("signup_at", "string"))

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def payload(value: Column) -> Column:
    """The message value decoded as UTF-8 text."""
    return value.cast("string")


def _object(value: Column) -> Column:
    return F.try_variant_get(strict_json(payload(value)), "$", "map<string,variant>")


def _text(x: Column) -> Column:
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(x, "$", "string")
    )


def _user_id(x: Column) -> Column:
    kind = F.schema_of_variant(x)
    return F.when(kind == "BIGINT", F.try_variant_get(x, "$", "bigint")).when(
        kind == "STRING", F.try_variant_get(x, "$", "string").try_cast("bigint")
    )


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``record``: the five-field sign-up record, null when the value is null or not a JSON object."""
    m = F.col("__obj")
    staged = messages.withColumn("__obj", _object(F.col("value")))
    fields = [_user_id(m["user_id"]).alias("user_id")] + [
        _text(m[name]).alias(name) for name, _ in SIGNUP_FIELDS[1:]
    ]
    return staged.withColumn("record", F.when(m.isNotNull(), F.struct(*fields))).drop("__obj")


def typed_records(messages: DataFrame) -> DataFrame:
    """One row per message that decodes: partition, offset and the five fields."""
    decoded = with_decoded(messages).where(F.col("record").isNotNull())
    return decoded.select("partition", "offset", "record.*")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is null or is not a JSON object, with the reason."""
    decoded = with_decoded(messages).where(F.col("record").isNull())
    return decoded.select(
        "topic", "partition", "offset", "timestamp", payload(F.col("value")).alias("payload"),
        F.when(F.col("value").isNull(), F.lit("null value")).otherwise(F.lit("value is not a JSON object"))
        .alias("reason"),
    )


def with_metadata(messages: DataFrame) -> DataFrame:
    """Schema-less consumption: the payload text, whether it is JSON, and the message metadata."""
    text = payload(F.col("value"))
    return messages.select(
        text.alias("payload"),
        F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(strict_json(text).isNotNull())
        .alias("is_json"),
        F.struct(
            F.col("topic"), F.col("partition"), F.col("offset"),
            F.unix_millis(F.col("timestamp")).alias("timestamp"),
            F.col("timestampType").alias("timestamp_type"), F.col("key"),
        ).alias("meta_data"),
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Records as broker messages: no key, and the value the UTF-8 JSON of the five fields (nulls kept)."""
    body = F.to_json(F.struct(*[F.col(n) for n, _ in SIGNUP_FIELDS]), {"ignoreNullFields": "false"})
    return records.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"),
    )


def publish(messages: DataFrame, checkpoint: str, fmt: str = "kafka", options: dict | None = None,
            path: str | None = None) -> StreamingQuery:
    """Publish encoded messages as a stream: to a broker (``fmt="kafka"`` with its options) or to files."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if path is not None:
        writer = writer.option("path", path)
    return writer.trigger(availableNow=True).start()


def process(records: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
            available_now: bool = True) -> StreamingQuery:
    """Hand every micro-batch of records to ``handler(batch, batch_id)``; the checkpoint makes restarts resume."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def distinct_messages(messages: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Decodable messages of a stream with their record, each (topic, partition, offset) once (see :func:`land_once`)."""
    _use_rocksdb(messages.sparkSession)
    return _dedup(with_decoded(messages).where(F.col("record").isNotNull()), redelivery_horizon)


def keep_totals(messages: DataFrame, summarise: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> StreamingQuery:
    """Add what is new in a stream to the totals under ``path``, each message once.

    ``summarise`` aggregates the distinct messages of a batch into rows that can be merged later. Each batch has a folder
    of its own, which a repeated batch overwrites, so a restart counts nothing twice and a run reads new messages only.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        landing_handler(path)(summarise(batch), batch_id)

    return process(distinct_messages(messages), add, checkpoint)


def count_per_hour(batch: DataFrame) -> DataFrame:
    """Messages per UTC hour of their timestamp and platform."""
    return batch.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), F.col("record.platform").alias("platform")
                         ).agg(F.count(F.lit(1)).alias("signups"))


def merge_hours(totals: DataFrame) -> DataFrame:
    """Sign-ups per hour and platform over all batches; late messages add to the hour of their timestamp."""
    return totals.groupBy("hour_start", "platform").agg(F.sum("signups").alias("signups"))


def latest_per_user(batch: DataFrame) -> DataFrame:
    """The latest message of each user, by timestamp, topic, partition and offset, and the number of messages."""
    return (batch.where("record.user_id IS NOT NULL").select("record.user_id", F.struct(
        "timestamp", *MESSAGE_KEY, *(f"record.{name}" for name, _ in SIGNUP_FIELDS[1:])).alias("latest"))
        .groupBy("user_id").agg(_latest().alias("latest"), F.count(F.lit(1)).alias("signups")))


def merge_users(totals: DataFrame) -> DataFrame:
    """One row per user over all batches, with the details of the latest message, whatever the order of arrival."""
    merged = totals.groupBy("user_id").agg(_latest().alias("latest"), F.sum("signups").alias("signups"))
    return merged.select("user_id", *(f"latest.{name}" for name, _ in SIGNUP_FIELDS[1:]),
                         F.col("latest.timestamp").alias("last_message_at"), "signups")


def _latest() -> Column:
    return F.max_by("latest", F.struct(*(f"latest.{name}" for name in ("timestamp", *MESSAGE_KEY))))


def print_handler(batch: DataFrame, batch_id: int) -> None:
    """Print each record where its partition is processed; nothing is gathered on the driver."""

    def show(rows):
        for row in rows:
            print(f"[batch {batch_id}] {row.asDict()}")

    batch.foreachPartition(show)


def both_handlers(*handlers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One handler that runs several in order on the same batch (the batch is cached between them)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for h in handlers:
                h(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def landing_handler(root: str) -> Callable[[DataFrame, int], None]:
    """A handler that writes each batch to ``root/batch_id=<n>``; a replayed batch overwrites itself."""

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return land


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != STATE_STORE_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def _dedup(df: DataFrame, horizon: str | None) -> DataFrame:
    if horizon is None:
        return df.dropDuplicates(MESSAGE_KEY)
    return df.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(MESSAGE_KEY)


def land_once(messages: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
              redelivery_horizon: str | None = None, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Land decodable messages once each, by (topic, partition, offset), and quarantine the rest.

    De-duplication keeps every message key seen in the checkpointed state store (RocksDB), so a
    redelivery is dropped however late it comes and a restart neither repeats nor loses a message; the
    Parquet file sink commits each batch exactly once. The state grows with the number of distinct
    messages; when the broker bounds how late a redelivery can come, pass that bound as
    ``redelivery_horizon`` (e.g. ``"1 day"``) and keys are kept only that long past the watermark.
    Messages older than the watermark are then dropped as late, so the bound must cover real lateness.
    ``available_now`` processes what is there and stops; otherwise the queries keep running.
    """
    _use_rocksdb(messages.sparkSession)
    decoded = with_decoded(messages)
    good = _dedup(decoded.where(F.col("record").isNotNull()), redelivery_horizon).select(
        "topic", "partition", "offset", "timestamp", "record.*")
    bad = _dedup(rejected_messages(messages), redelivery_horizon)
    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    return start(good, table_path, "table"), start(bad, rejects_path, "rejects")
