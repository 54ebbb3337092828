"""Sign-up streams: decoding odd messages, restarts from a checkpoint, landing each message once.

The messages are made up for the tests.
"""

import datetime as dt
import json

from quarry.runs.streams import TOPIC_SCHEMA, topic_stream
from quarry.streaming import signup

T = dt.datetime(2023, 5, 1, 12, 0, 0)


def msg(partition, offset, value):
    raw = None if value is None else (value if isinstance(value, bytes) else json.dumps(value).encode())
    return (None, raw, "signups", partition, offset, T, 0)


GOOD = {"user_id": 20001, "user_name": "Åsa Øst", "user_address": "1 Road", "platform": "Mobile",
        "signup_at": "2023-05-01 10:00:00"}
ROWS_1 = [
    msg(0, 0, GOOD),
    msg(0, 1, dict(GOOD, user_id="20002", referrer="x")),    # quoted id, extra key
    msg(0, 2, {k: v for k, v in GOOD.items() if k != "platform"}),  # missing field
    msg(0, 3, None),                                          # null value
    msg(0, 4, b'{"user_id": 5, "user_na'),                    # truncated JSON
    msg(0, 0, GOOD),                                          # a redelivery
]
ROWS_2 = [msg(1, 0, dict(GOOD, user_id=20003)), msg(0, 1, dict(GOOD, user_id="20002", referrer="x"))]


def write_topic(spark, folder, batches):
    """Append each batch of messages to the topic folder as new files, as a landing process would."""
    for rows in batches:
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/signup_messages.parquet")


def test_decoding_is_lenient_and_keeps_text(spark):
    df = spark.createDataFrame(ROWS_1, TOPIC_SCHEMA)
    got = sorted((r["offset"], r["user_id"], r["user_name"], r["platform"]) for r in signup.typed_records(df).collect())
    assert got == [(0, 20001, "Åsa Øst", "Mobile"), (0, 20001, "Åsa Øst", "Mobile"),
                   (1, 20002, "Åsa Øst", "Mobile"), (2, 20001, "Åsa Øst", None)]
    meta = {r["meta_data"]["offset"]: r["is_json"] for r in signup.with_metadata(df).collect()}
    assert meta[3] is None and meta[4] is False and meta[0] is True


def test_encoded_value_decodes_back(spark):
    df = spark.createDataFrame(ROWS_1, TOPIC_SCHEMA)
    out = signup.encode_records(signup.typed_records(df)).collect()
    back = [json.loads(r["value"].decode("utf-8")) for r in out]
    assert all(set(b) == {"user_id", "user_name", "user_address", "platform", "signup_at"} for b in back)
    assert any(b["platform"] is None for b in back)
    assert all(r["key"] is None for r in out)


def test_land_once_survives_restart(spark, tmp_path):
    src = str(tmp_path / "topic")
    out = str(tmp_path / "out")
    write_topic(spark, src, [ROWS_1])
    for q in signup.land_once(topic_stream(spark, src), f"{out}/table", f"{out}/rejects", f"{out}/ck"):
        q.awaitTermination()
    write_topic(spark, src, [ROWS_1, ROWS_2])  # every first message delivered again, plus new ones
    for q in signup.land_once(topic_stream(spark, src), f"{out}/table", f"{out}/rejects", f"{out}/ck"):
        q.awaitTermination()
    table = sorted((r["partition"], r["offset"]) for r in spark.read.parquet(f"{out}/table").collect())
    assert table == [(0, 0), (0, 1), (0, 2), (1, 0)]
    rejects = sorted(r["offset"] for r in spark.read.parquet(f"{out}/rejects").collect())
    assert rejects == [3, 4]


def test_handler_resumes_after_last_batch(spark, tmp_path):
    src = str(tmp_path / "topic")
    out = str(tmp_path / "out")
    write_topic(spark, src, [ROWS_1])
    seen = []

    def handler(batch, batch_id):
        seen.append((batch_id, batch.count()))

    signup.process(signup.typed_records(topic_stream(spark, src)), handler, f"{out}/ck").awaitTermination()
    write_topic(spark, src, [ROWS_2])
    signup.process(signup.typed_records(topic_stream(spark, src)), handler, f"{out}/ck").awaitTermination()
    assert seen == [(0, 4), (1, 2)]


def test_bounded_state_variant_lands_the_same(spark, tmp_path):
    src = str(tmp_path / "topic")
    out = str(tmp_path / "out")
    write_topic(spark, src, [ROWS_1, ROWS_2])
    for q in signup.land_once(topic_stream(spark, src), f"{out}/table", f"{out}/rejects", f"{out}/ck",
                              redelivery_horizon="1 day"):
        q.awaitTermination()
    table = sorted((r["partition"], r["offset"]) for r in spark.read.parquet(f"{out}/table").collect())
    assert table == [(0, 0), (0, 1), (0, 2), (1, 0)]


def test_both_handlers_see_every_batch(spark, tmp_path):
    src = str(tmp_path / "topic")
    out = str(tmp_path / "out")
    write_topic(spark, src, [ROWS_1])
    seen = []

    def count(batch, batch_id):
        seen.append(batch.count())

    handler = signup.both_handlers(signup.landing_handler(f"{out}/records"), count)
    signup.process(signup.typed_records(topic_stream(spark, src)), handler, f"{out}/ck").awaitTermination()
    assert seen == [4]
    assert spark.read.parquet(f"{out}/records").count() == 4


def test_totals_take_new_messages_only(spark, tmp_path):
    """Redelivered, late and undecodable messages of a second run leave the totals of the first one right."""
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    at = lambda m, hours: (*m[:5], T + dt.timedelta(hours=hours), 0)
    named = lambda offset, name: msg(2, offset, dict(GOOD, user_name=name))
    read = []

    def run(summarise, merge, name):
        def noted(batch):
            read.append(batch.count())
            return summarise(batch)
        signup.keep_totals(topic_stream(spark, src), noted, f"{out}/{name}", f"{out}/{name}-checkpoint").awaitTermination()
        return merge(spark.read.parquet(f"{out}/{name}"))

    def both():
        hours = {(r["hour_start"].hour, r["platform"]): r["signups"]
                 for r in run(signup.count_per_hour, signup.merge_hours, "hours").collect()}
        users = {r["user_id"]: (r["user_name"], r["last_message_at"].hour, r["signups"])
                 for r in run(signup.latest_per_user, signup.merge_users, "users").collect()}
        return hours, users

    write_topic(spark, src, [[*ROWS_1, at(named(0, "new"), 2)]])
    assert both() == ({(12, "Mobile"): 2, (12, None): 1, (14, "Mobile"): 1},
                      {20001: ("new", 14, 3), 20002: ("Åsa Øst", 12, 1)})
    write_topic(spark, src, [[*ROWS_1, at(named(1, "late"), 1), at(named(0, "new"), 2)]])
    assert both() == ({(12, "Mobile"): 2, (12, None): 1, (13, "Mobile"): 1, (14, "Mobile"): 1},
                      {20001: ("new", 14, 4), 20002: ("Åsa Øst", 12, 1)})
    assert read == [4, 4, 1, 1]
