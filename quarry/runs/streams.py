"""Sign-up stream jobs reading the landed topic table of a data folder as a file stream.

In production the same functions take ``spark.readStream.format("kafka")``; here the topic is the
``signup_messages`` table, read with the file stream source (one micro-batch per new file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_folder
from quarry.streaming import signup

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def topic_stream(spark: SparkSession, data_dir: str, table: str = "signup_messages",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic as a stream; ``table`` may be one Parquet file or a folder of them."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob matches both a single file and a folder of part files.
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parquet*")


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def signup_stream_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into the sign-up record and hand every batch to handlers that land and print it."""
    out = run_folder(spark, "signup_stream_typed")
    records = signup.typed_records(topic_stream(spark, data_dir))
    handler = signup.both_handlers(signup.landing_handler(f"{out}/records"), signup.print_handler)
    _await(signup.process(records, handler, f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/records").drop("batch_id")


def signup_stream_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-less consumption with message metadata, written by a checkpointed stream."""
    out = run_folder(spark, "signup_stream_with_metadata")
    q = (
        signup.with_metadata(topic_stream(spark, data_dir)).writeStream.format("parquet")
        .option("path", f"{out}/records").option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True).start()
    )
    _await(q)
    return spark.read.parquet(f"{out}/records")


def signup_stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode decoded sign-ups as keyless UTF-8 JSON messages and publish them to a topic folder."""
    out = run_folder(spark, "signup_stream_publish")
    encoded = signup.encode_records(signup.typed_records(topic_stream(spark, data_dir)))
    _await(signup.publish(encoded, f"{out}/checkpoint", fmt="parquet", path=f"{out}/topic"))
    return spark.read.parquet(f"{out}/topic")


def signup_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each decodable message once in a table, undecodable ones in a rejects table."""
    out = run_folder(spark, "signup_stream_to_table")
    _await(*signup.land_once(topic_stream(spark, data_dir), f"{out}/table", f"{out}/rejects",
                             f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(
        "partition", "offset", "user_id", "user_name", "user_address", "platform", "signup_at"
    )


def signups_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per hour and platform, kept up to date by a stream that counts each message once."""
    out = run_folder(spark, "signups_per_hour")
    _await(signup.keep_totals(topic_stream(spark, data_dir), signup.count_per_hour, f"{out}/totals", f"{out}/checkpoint"))
    return signup.merge_hours(spark.read.parquet(f"{out}/totals"))


def latest_signup_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest details and number of sign-ups, kept up to date by a stream that counts each message once."""
    out = run_folder(spark, "latest_signup_per_user")
    _await(signup.keep_totals(topic_stream(spark, data_dir), signup.latest_per_user, f"{out}/totals", f"{out}/checkpoint"))
    return signup.merge_users(spark.read.parquet(f"{out}/totals"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

SIGNUP_STREAM_WITH_METADATA_SQL = """
SELECT decode(value) AS payload,
       CASE WHEN value IS NULL THEN NULL ELSE coalesce(json_valid(decode(value)), false) END AS is_json,
       {'topic': topic, 'partition': partition, 'offset': "offset", 'timestamp': CAST(floor(epoch_us(timestamp) / 1000) AS BIGINT),
        'timestamp_type': timestampType, 'key': key} AS meta_data
FROM signup_messages
"""

USER_ID_SQL = """CASE json_type(p, '$.user_id') WHEN 'BIGINT' THEN CAST(json_extract(p, '$.user_id') AS BIGINT)
                                      WHEN 'UBIGINT' THEN TRY_CAST(json_extract(p, '$.user_id') AS BIGINT)
                                      WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(p, '$.user_id') AS BIGINT)
       END"""

SIGNUP_STREAM_TYPED_SQL = f"""
WITH m AS (
  SELECT partition, "offset", decode(value) AS p FROM signup_messages
  WHERE value IS NOT NULL AND json_valid(decode(value))
)
SELECT partition, "offset",
       {USER_ID_SQL} AS user_id,
       json_extract_string(p, '$.user_name') AS user_name,
       json_extract_string(p, '$.user_address') AS user_address,
       json_extract_string(p, '$.platform') AS platform,
       json_extract_string(p, '$.signup_at') AS signup_at
FROM m WHERE json_type(p) = 'OBJECT'
"""

SIGNUP_STREAM_TO_TABLE_SQL = f"""
SELECT DISTINCT ON (partition, "offset") * FROM ({SIGNUP_STREAM_TYPED_SQL})
"""


def signup_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the once-only landing: each undecodable message once, with the reason."""
    out = run_folder(spark, "signup_stream_rejects")
    _await(*signup.land_once(topic_stream(spark, data_dir), f"{out}/table", f"{out}/rejects",
                             f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/rejects").select("topic", "partition", "offset", "payload", "reason")


SIGNUP_STREAM_REJECTS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
       decode(value) AS payload,
       CASE WHEN value IS NULL THEN 'null value' ELSE 'value is not a JSON object' END AS reason
FROM signup_messages
WHERE value IS NULL OR NOT coalesce(json_valid(decode(value)), false) OR json_type(decode(value)) <> 'OBJECT'
"""

SIGNUPS_PER_HOUR_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") timestamp, decode(value) AS p FROM signup_messages
  WHERE value IS NOT NULL AND json_valid(decode(value))
)
SELECT date_trunc('hour', timestamp) AS hour_start, json_extract_string(p, '$.platform') AS platform, count(*) AS signups
FROM m WHERE json_type(p) = 'OBJECT' GROUP BY ALL
"""

LATEST_SIGNUP_PER_USER_SQL = f"""
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, decode(value) AS p
  FROM signup_messages WHERE value IS NOT NULL AND json_valid(decode(value))
), u AS (SELECT *, {USER_ID_SQL} AS user_id FROM m WHERE json_type(p) = 'OBJECT')
SELECT user_id, json_extract_string(p, '$.user_name') AS user_name, json_extract_string(p, '$.user_address') AS user_address,
       json_extract_string(p, '$.platform') AS platform, json_extract_string(p, '$.signup_at') AS signup_at,
       timestamp AS last_message_at, count(*) OVER (PARTITION BY user_id) AS signups
FROM u WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, topic DESC, partition DESC, "offset" DESC) = 1
"""
