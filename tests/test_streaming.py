"""Streams: ingest across restarts equals batch cleaning; the online view keeps the newest row."""

import datetime as dt
import os

from helpers import orders

from ledgerlark.operators import cleaning
from ledgerlark.plans.staging import read_staged
from ledgerlark.streaming.features import read_online_features, start_latest_features_stream
from ledgerlark.streaming.ingest import ingest_until_caught_up


def _land(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_ingest_stream_restarts_without_duplicates(spark, scratch):
    landing, staging, checkpoint = f"{scratch}/landing", f"{scratch}/staging", f"{scratch}/cp"
    first = orders(spark, [("O1", "C1", "2024-01-01 10:00:00", "completed", "1.00", 0), ("O2", None, "x", "x", "1", 0)])
    second = orders(spark, [("O3", "C1", "2024-01-03 10:00:00", " Pending", "3.00", 1)])
    _land(first, landing, "d1")
    ingest_until_caught_up(spark, landing, "order_feed", staging, checkpoint, "parquet", max_files_per_trigger=1)
    ingest_until_caught_up(spark, landing, "order_feed", staging, checkpoint, "parquet", max_files_per_trigger=1)
    _land(second, landing, "d2")
    ingest_until_caught_up(spark, landing, "order_feed", staging, checkpoint, "parquet", max_files_per_trigger=1)
    staged = read_staged(spark, staging, "orders").drop("_staged_at")
    batch = cleaning.ingest_orders(first.unionByName(second)).drop("_staged_at")
    key = ["order_id", "status", "created_month"]
    assert sorted(map(tuple, staged.select(key).collect()), key=str) == sorted(map(tuple, batch.select(key).collect()), key=str)


def test_latest_features_keep_newest(spark, scratch):
    schema = "record_id string, event_time date, x int"
    source = f"{scratch}/rows"
    waves = [
        [("C1", dt.date(2024, 2, 29), 2), ("C2", dt.date(2024, 1, 31), 1)],
        [("C1", dt.date(2024, 1, 31), 1), ("C1", dt.date(2024, 2, 29), 2)],
        [("C2", dt.date(2024, 3, 31), 3)],
    ]
    for rows in waves:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        q = start_latest_features_stream(spark, source, spark.createDataFrame([], schema).schema, f"{scratch}/online", f"{scratch}/cp", buckets=4)
        q.awaitTermination()
    got = sorted(tuple(r) for r in read_online_features(spark, f"{scratch}/online").select("record_id", "event_time", "x").collect())
    assert got == [("C1", dt.date(2024, 2, 29), 2), ("C2", dt.date(2024, 3, 31), 3)]


def test_failure_alarm_stream_counts_late_lines(spark, scratch):
    import datetime as dt

    from ledgerlark.streaming.alarms import LOG_SCHEMA, read_alarms, start_failure_alarm_stream

    logs = f"{scratch}/logs"
    t = dt.datetime(2024, 1, 1, 0, 5)
    on_time = [(t, "j", 1, "ERROR", "Job failed: boom", t), (t + dt.timedelta(hours=2), "j", 2, "INFO", "ok", t + dt.timedelta(hours=2))]
    # Made up for the test: a failure line that reaches the log store two hours after it happened.
    late = [(t + dt.timedelta(minutes=1), "j", 3, "ERROR", "Job failed: late", t + dt.timedelta(hours=2))]
    for rows in (on_time, late):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(logs)
        start_failure_alarm_stream(spark, logs, f"{scratch}/alarms", f"{scratch}/cp").awaitTermination()
    got = [(r["window_start"], r["failures"], r["state"]) for r in read_alarms(spark, f"{scratch}/alarms").collect()]
    assert got == [(t, 2, "ALARM")]


def test_fact_batch_replay_after_failure(spark, scratch, monkeypatch):
    import pytest

    import ledgerlark.streaming.fact as fact

    batch = orders(spark, [("O1", "C1", "2024-01-01 10:00:00", "completed", "5.00", 0)])
    handle = fact.fact_batch_handler(spark, scratch, "order_feed")
    real_upsert = fact.upsert

    def failing_upsert(*args, **kwargs):
        raise RuntimeError("lost before the fact was written")

    monkeypatch.setattr(fact, "upsert", failing_upsert)
    with pytest.raises(RuntimeError):
        handle(batch, 0)
    monkeypatch.setattr(fact, "upsert", real_upsert)
    handle(batch, 0)
    handle(batch, 0)
    rows = fact.read_fact(spark, scratch).collect()
    assert [(r["order_id"], r["status"]) for r in rows] == [("O1", "completed")]
    seen = fact._seen_rows(spark, scratch, "order_feed").count()
    assert seen == 1


def test_older_features_never_replace_stored_ones_after_a_new_checkpoint(spark, scratch):
    schema = "record_id string, event_time string, orders int"
    for run, row in enumerate([("C1", "2024-02-29", 2), ("C1", "2024-01-31", 1)]):
        spark.createDataFrame([row], schema).write.parquet(f"{scratch}/in{run}")
        start_latest_features_stream(
            spark, f"{scratch}/in{run}", schema, f"{scratch}/online", f"{scratch}/checkpoint{run}"
        ).awaitTermination()
    assert [tuple(r) for r in read_online_features(spark, f"{scratch}/online").collect()] == [("C1", "2024-02-29", 2)]


def test_alarm_streams_count_lines_a_week_late_once(spark, scratch):
    import ledgerlark.streaming.alarms as streams

    t, hour = dt.datetime(2024, 1, 1, 0, 5), dt.timedelta(hours=1)
    # Made up for the test: lines and readings of one window that arrive over a week.
    lines = [[(t, "j", 1, "ERROR", "Job failed: a", t)], [(t + 170 * hour, "j", 2, "INFO", "ok", None)], [(t, "j", 3, "ERROR", "Job failed: b", None)] * 2]
    readings = [[(t, "j", 1, "m", 5, t)], [(t + 170 * hour, "j", 2, "m", 7, None)], [(t, "j", 1, "m", 3_600_001, None), (t, "k", 1, "m", None, None)]]
    for name, schema, start, waves in (
        ("lines", streams.LOG_SCHEMA, streams.start_failure_alarm_stream, lines),
        ("readings", streams.METRIC_SCHEMA, streams.start_duration_alarm_stream, readings),
    ):
        for wave in waves:
            spark.createDataFrame(wave, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            start(spark, f"{scratch}/{name}", f"{scratch}/of_{name}", f"{scratch}/cp_{name}").awaitTermination()
        # A batch that was stored, but not yet noted as done by the stream, runs again.
        newest = max((f for f in os.listdir(f"{scratch}/cp_{name}/commits") if f.isdigit()), key=int)
        for file in (newest, f".{newest}.crc"):
            os.rename(f"{scratch}/cp_{name}/commits/{file}", f"{scratch}/{name}-{file}")
        start(spark, f"{scratch}/{name}", f"{scratch}/of_{name}", f"{scratch}/cp_{name}").awaitTermination()
    failures = read_alarms_of(spark, f"{scratch}/of_lines")
    assert [(r.window_start, r.failures, r.state) for r in failures] == [(t, 3, "ALARM")]
    durations = read_alarms_of(spark, f"{scratch}/of_readings")
    assert [(r.window_start, r.job_name, r.max_elapsed_ms, r.state) for r in durations] == [
        (dt.datetime(2024, 1, 1), "j", 3_600_001, "ALARM"), (dt.datetime(2024, 1, 8, 2), "j", 7, "OK"),
    ]


def read_alarms_of(spark, table):
    from ledgerlark.streaming.alarms import read_alarms

    return read_alarms(spark, table).orderBy("window_start").collect()
