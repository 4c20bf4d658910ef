"""Tests for streaming jobs across multiple micro-batches, including restarts and failures."""

import json
import random
import time
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.operators.measures import COUNTED_MEASURES_LAYOUT, DOCUMENTS_LAYOUT
from skyledger.plans.ingest.codecs import with_hex_payload
from skyledger.plans.streams import json_topic, monitors
from skyledger.schemas import AVRO_MESSAGE_SCHEMA, JSON_MESSAGE_SCHEMA
from skyledger.sinks.documents import open_json_table
from skyledger.sinks.jdbc import JdbcTable
from skyledger.sources.tables import read_table
from skyledger.sources.topics import KafkaTopic, from_kafka_records
from skyledger.streaming import (
    bridge,
    corrections,
    delivery,
    measures,
    station_state,
    window_jobs,
)
from skyledger.streaming.runtime import RunSettings, start_foreach_batch
from tests.comparison import assert_matches_sql
from tests.feed import (
    HOUR,
    NEW_YEAR_EPOCH,
    make_dataframe,
    epoch_to_datetime,
    make_reading_json,
    make_message,
    encode_payload,
    reading,
    collect_sorted_rows,
)


def split_into_thirds(messages: list[dict], shuffled: bool = False) -> list[list[dict]]:
    messages = (
        random.Random(0).sample(messages, len(messages)) if shuffled else messages
    )
    size = len(messages) // 3 + 1
    return [messages[start : start + size] for start in range(0, len(messages), size)]


def days(messages: list[dict]) -> list[list[dict]]:
    return [
        list(group)
        for _, group in groupby(messages, key=lambda row: row["arrived_at"].date())
    ]


def test_bridge_publishes_each_message_once(spark, rig, hostile, hostile_dir):
    batches = split_into_thirds(hostile["json_messages"])
    rig.run_in_parts(
        lambda: bridge.start_bridge(spark, rig.topic, rig.output, rig.settings),
        batches,
        "json_messages",
    )
    published_df = with_hex_payload(
        rig.output.published(spark, AVRO_MESSAGE_SCHEMA), "msg_id", "key"
    )
    assert_matches_sql(published_df, json_topic.job_json_to_avro, hostile_dir)


def test_bridge_resumes_from_stored_offsets(spark, rig):
    commit = dict(
        commit_id=1,
        group_name="bridge",
        partition_no=0,
        next_offset=2,
        committed_at=epoch_to_datetime(NEW_YEAR_EPOCH),
    )
    commits_df = make_dataframe(spark, "offset_commits", [commit])
    offsets_table = rig.table("reached")

    def run_bridge(settings):
        bridge.start_bridge_from_commits(
            spark, rig.topic, rig.output, commits_df, offsets_table, settings
        ).wait()
        return collect_sorted_rows(
            rig.output.published(spark, AVRO_MESSAGE_SCHEMA), "msg_id"
        )

    rig.send(
        [make_message(n, make_reading_json()) for n in (1, 2, 5)]
        + [make_message(6, make_reading_json(), partition_no=1)],
        "json_messages",
    )
    assert (
        run_bridge(rig.settings)
        == run_bridge(rig.settings)
        == run_bridge(rig.settings.for_stage("new"))
        == [(2,), (5,)]
    )
    assert collect_sorted_rows(
        offsets_table.read(), "group_name", "partition_no", "next_offset"
    ) == [("bridge", 0, 6)]
    rig.send([make_message(7, make_reading_json())], "json_messages")
    assert run_bridge(rig.settings.for_stage("newer")) == [(2,), (5,), (7,)]


def test_validation_quarantines_invalid_messages_with_raw_payload(spark, rig):
    payloads = [
        make_reading_json(),
        "<html>",
        make_reading_json(temp="hot"),
        make_reading_json(id=0),
        make_reading_json(datetime=None),
    ]
    accepted = rig.table("accepted")
    quarantine = rig.table("quarantine")
    batches = [[make_message(n, payload) for n, payload in enumerate(payloads)]]
    rig.run_in_parts(
        lambda: bridge.start_validation(
            spark, rig.topic, accepted, quarantine, rig.settings
        ),
        batches,
        "json_messages",
    )
    assert collect_sorted_rows(accepted.read(), "msg_id", "temp") == [(0, 280)]
    reject_reasons = ["unreadable", "bad_field", "no_id", "no_time"]
    assert collect_sorted_rows(quarantine.read(), "msg_id", "value", "verdict") == list(
        zip(range(1, 5), payloads[1:], reject_reasons)
    )


@pytest.mark.parametrize("scale", ["hostile", "sf0.01"])
def test_forwarding_respects_rate_limit_and_offset_order(
    spark, data_root, hostile_dir, scale
):
    data_dir = hostile_dir if scale == "hostile" else str(data_root / scale)
    forwarded_df = json_topic.stream_rate_limit(spark, data_dir)
    source_df = read_table(spark, data_dir, "json_messages")
    assert collect_sorted_rows(forwarded_df.drop("batch_no")) == collect_sorted_rows(
        source_df.drop("arrived_at")
    )
    batch_ids, batch_sizes = zip(
        *collect_sorted_rows(forwarded_df.groupBy("batch_no").count())
    )
    assert list(batch_ids) == list(range(len(batch_ids)))
    assert max(batch_sizes) <= -(-source_df.count() // 4)
    in_offset_order = collect_sorted_rows(
        forwarded_df, "partition_no", "msg_offset", "batch_no"
    )
    assert in_offset_order == sorted(in_offset_order, key=lambda row: (row[0], row[2]))


def test_rate_limit_requires_known_file_size(spark, rig):
    with pytest.raises(ValueError, match="at most that many"):
        rig.topic.read(spark, JSON_MESSAGE_SCHEMA, limit=10)


def test_documents_are_flat_json(spark, rig):
    rig.send([make_message(1, encode_payload(reading(datetime=0)))])
    target = open_json_table(spark, str(rig.folder / "documents"))
    measures.start_measures(
        spark,
        rig.topic,
        target,
        rig.table("rejects"),
        rig.settings,
        layout=DOCUMENTS_LAYOUT,
    ).wait()
    lines = [
        line
        for path in (rig.folder / "documents").rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]
    fields = dict(
        maxtemp=280, lat=43, idcity=1, log=3, mintemp=280, avghumed=50.0, avgpres=1000.0
    )
    assert {**fields, "start_window": "1969-12-31T23:59:59.000Z"} in map(
        json.loads, lines
    )


def test_write_failure_fails_batch_without_data_loss(spark, rig, monkeypatch):
    target = rig.table("measures")
    rejects = rig.table("rejects")

    def run_job():
        measures.start_measures(
            spark,
            rig.topic,
            target,
            rejects,
            rig.settings,
            layout=COUNTED_MEASURES_LAYOUT,
        ).wait()

    rig.send([make_message(1, encode_payload(reading()))])
    run_job()
    rig.send([make_message(2, encode_payload(reading()))])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target, "write", lambda *_: 1 / 0)
        run_job()
    assert spark.streams.active == []
    run_job()
    assert collect_sorted_rows(target.read(), "n_readings") == [(2,), (2,)]


def test_pipeline_stages_run_together_or_independently(
    spark, rig, hostile, hostile_dir
):
    target = rig.table("measures")
    rejects = rig.table("rejects")
    first_batch, second_batch, third_batch = split_into_thirds(hostile["json_messages"])
    interval_settings = replace(rig.settings, interval="100 milliseconds")
    with measures.start_end_to_end(
        spark, rig.topic, rig.output, target, rejects, interval_settings
    ) as job:
        for batch in (first_batch, second_batch):
            rig.send(batch, "json_messages")
            job.catch_up()
    rig.send(third_batch, "json_messages")
    bridge.start_bridge(
        spark, rig.topic, rig.output, rig.settings.for_stage("bridge")
    ).wait()
    measures.start_measures(
        spark, rig.output, target, rejects, rig.settings.for_stage("statistics")
    ).wait()
    assert_matches_sql(target.read(), json_topic.job_json_to_measures, hostile_dir)


def test_graceful_shutdown_completes_in_flight_batch(spark, rig):
    progress = []

    def process_batch_slowly(batch):
        progress.append("started")
        time.sleep(1)
        progress.append(batch.rows.count())

    rig.send([make_message(1, b"")])
    job = start_foreach_batch(
        rig.topic.read(spark, AVRO_MESSAGE_SCHEMA),
        process_batch_slowly,
        replace(rig.settings, interval="1 hour"),
    )
    job.wait(stop_requested=lambda: bool(progress))
    assert progress == ["started", 1]
    assert (rig.folder / "checkpoint" / "commits" / "0").exists()


@pytest.mark.parametrize(
    "start, plan",
    [
        (window_jobs.start_change_feed, monitors.stream_changed_windows),
    ],
)
def test_append_jobs_write_each_batch_once(
    spark, rig, hostile, hostile_dir, start, plan
):
    target = rig.table("target")
    rig.run_in_parts(
        lambda: start(spark, rig.topic, target, rig.settings),
        days(hostile["avro_messages"]),
    )
    assert_matches_sql(target.read(), plan, hostile_dir)


@pytest.mark.parametrize(
    "start, plan",
    [
        (window_jobs.start_distinct_stats, monitors.stream_dedup_stats),
        (station_state.start_latest_conditions, monitors.stream_latest_conditions),
        (station_state.start_sessions, monitors.stream_station_sessions),
    ],
)
def test_results_are_independent_of_batching_and_message_order(
    spark, rig, hostile, hostile_dir, start, plan
):
    target = rig.table("target")
    rig.run_in_parts(
        lambda: start(spark, rig.topic, target, rig.settings),
        split_into_thirds(hostile["avro_messages"], True),
    )
    assert_matches_sql(target.read(), plan, hostile_dir)


def test_station_is_marked_silent_when_other_messages_advance_stream_time(spark, rig):
    target = rig.table("conditions")
    for msg_id, (value, arrival_s, is_silent) in enumerate(
        [
            (encode_payload(reading()), 0, False),
            (b"", 6 * HOUR, False),
            (b"", 6 * HOUR + 0.5, True),
        ]
    ):
        rig.send([make_message(msg_id, value, NEW_YEAR_EPOCH + arrival_s)])
        station_state.start_latest_conditions(
            spark, rig.topic, target, rig.settings
        ).wait()
        assert collect_sorted_rows(target.read(), "msg_id", "is_silent") == [
            (0, is_silent)
        ]


def test_running_job_updates_only_newly_silent_stations(spark, rig, monkeypatch):
    target, written_ids = rig.table("conditions"), []
    original_write = target.write

    def capture_write(df, token):
        written_ids.append(collect_sorted_rows(df, "id"))
        original_write(df, token)

    monkeypatch.setattr(target, "write", capture_write)
    rig.send(
        [
            make_message(
                n,
                encode_payload(reading(id=n, datetime=NEW_YEAR_EPOCH + n * HOUR)),
                NEW_YEAR_EPOCH + 3 * HOUR,
            )
            for n in (1, 2, 3)
        ]
    )
    interval_settings = RunSettings(rig.settings.checkpoint, interval="0 seconds")
    with station_state.start_latest_conditions(
        spark, rig.topic, target, interval_settings
    ) as job:
        job.catch_up()
        for hours in (7.5, 8.5):
            rig.send([make_message(int(hours), b"", NEW_YEAR_EPOCH + hours * HOUR)])
            job.catch_up()
    assert written_ids == [[(1,), (2,), (3,)], [(1,)], [(2,)]]
    assert collect_sorted_rows(target.read(), "id", "is_silent") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_frost_alerts_survive_restarts(spark, rig, hostile, hostile_dir):
    alerts = rig.table("alerts")
    state = rig.table("state")
    batches = split_into_thirds(hostile["avro_messages"])
    rig.run_in_parts(
        lambda: station_state.start_frost_alerts(
            spark, rig.topic, alerts, state, rig.settings
        ),
        batches,
    )
    assert_matches_sql(alerts.read(), monitors.stream_frost_alerts, hostile_dir)


def test_crash_between_alert_and_state_writes_does_not_duplicate_alerts(
    spark, rig, monkeypatch
):
    alerts = rig.table("alerts")
    state = rig.table("state")
    rig.send(
        [
            make_message(
                n, encode_payload(reading(datetime=NEW_YEAR_EPOCH + n, temp=temp))
            )
            for n, temp in enumerate([272, 274, 275])
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(state, "write", lambda *_: 1 / 0)
        station_state.start_frost_alerts(
            spark, rig.topic, alerts, state, rig.settings
        ).wait()
    station_state.start_frost_alerts(
        spark, rig.topic, alerts, state, rig.settings
    ).wait()
    assert collect_sorted_rows(alerts.read(), "msg_id", "event") == [
        (0, "raised"),
        (2, "cleared"),
    ]


def test_late_readings_are_routed_to_side_output(spark, rig, hostile, hostile_dir):
    target = rig.table("target")
    late_table = rig.table("late")
    batches = split_into_thirds(hostile["avro_messages"])
    rig.run_in_parts(
        lambda: window_jobs.start_cutoff_stats(
            spark, rig.topic, target, late_table, rig.settings
        ),
        batches,
    )
    assert_matches_sql(target.read(), monitors.stream_late_cutoff, hostile_dir)
    assert (
        late_table.read().count() == target.read().agg(F.sum("n_late")).first()[0] > 0
    )


def test_country_hourly_aggregates_update_across_batches(
    spark, rig, hostile, hostile_dir
):
    target = rig.table("target")
    stations_df = read_table(spark, hostile_dir, "stations")
    batches = split_into_thirds(hostile["avro_messages"])
    rig.run_in_parts(
        lambda: window_jobs.start_country_hours(
            spark, rig.topic, stations_df, target, rig.settings
        ),
        batches,
    )
    assert_matches_sql(target.read(), monitors.stream_country_hourly, hostile_dir)


def test_bounded_stats_evicts_expired_window_state_and_counts_on_time_readings(
    spark, rig
):
    target = rig.table("target")
    dropped = rig.table("dropped")
    # (event time, arrival time) in seconds after NEW_YEAR_EPOCH. Covers clock skew, the last on-time arrival, and late data.
    batches = [
        [(0, 0), (2459, 2399), (9 * HOUR, 2399)],
        [(1799, 2399)],
        [(1799, 2400), (5 * HOUR, 5 * HOUR)],
    ]
    for batch_index, batch in enumerate(batches):
        rig.send(
            [
                make_message(
                    batch_index,
                    encode_payload(reading(datetime=NEW_YEAR_EPOCH + event_s)),
                    NEW_YEAR_EPOCH + arrival_s,
                )
                for event_s, arrival_s in batch
            ]
        )
        job = window_jobs.start_bounded_stats(
            spark, rig.topic, target, dropped, rig.settings
        )
        job.wait()
    assert collect_sorted_rows(target.read(), "window_start", "n_readings") == [
        (NEW_YEAR_EPOCH, 2),
        (NEW_YEAR_EPOCH + 1800, 1),
        (NEW_YEAR_EPOCH + 5 * HOUR, 1),
    ]
    assert collect_sorted_rows(dropped.read()) == [(NEW_YEAR_EPOCH, 1)]
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in job.queries[0].recentProgress
        )
        == 2
    )


def test_late_readings_are_archived_by_event_date(spark, rig):
    archive_path = str(rig.folder / "archive")
    rejects = rig.table("rejects")
    batches = [
        [make_message(1, encode_payload(reading())), make_message(2, b"\x80")],
        [
            make_message(3, encode_payload(reading()), NEW_YEAR_EPOCH + 90 * HOUR),
            make_message(4, encode_payload(reading(datetime=-1))),
        ],
    ]
    rig.run_in_parts(
        lambda: delivery.start_archiving(
            spark, rig.topic, archive_path, rejects, rig.settings
        ),
        batches,
    )
    archive_df = spark.read.parquet(archive_path).select(
        "msg_id", col("reading_date").cast("string")
    )
    assert collect_sorted_rows(archive_df) == [
        (1, "2024-01-01"),
        (3, "2024-01-01"),
        (4, "1969-12-31"),
    ]
    assert collect_sorted_rows(rejects.read(), "msg_id", "value") == [(2, b"\x80")]


def make_recording_writer(log_dir, fails_to_open: bool = False):
    """Create a writer that raises on odd message IDs and logs open, write and close events to one file per partition."""

    class RecordingWriter:
        def note(self, event):
            with open(f"{log_dir}/journal-{self.partition_id}", "a") as log_file:
                print(event, file=log_file)

        def open(self, partition_id, batch_id):
            self.partition_id = partition_id
            self.note("open")
            if fails_to_open:
                raise ConnectionError("unreachable")

        def write(self, row):
            if row.msg_id % 2:
                raise ValueError(f"odd {row.msg_id}")
            self.note(row.msg_id)

        def close(self, error):
            self.note(f"close {type(error).__name__}")

    return RecordingWriter()


def test_row_delivery_logs_failed_rows_and_delivers_the_rest(spark, rig):
    rig.send([make_message(n, b"") for n in range(40)])
    failures = rig.table("failures")
    stream_df = rig.topic.read(spark, AVRO_MESSAGE_SCHEMA)
    delivery.start_row_delivery(
        stream_df, make_recording_writer(rig.folder), failures, rig.settings
    ).wait()
    logs = [path.read_text().splitlines() for path in rig.folder.glob("journal-*")]
    assert [(log[0], log[-1]) for log in logs] == [("open", "close NoneType")] * 3
    assert sorted(int(event) for log in logs for event in log[1:-1]) == list(
        range(0, 40, 2)
    )
    assert collect_sorted_rows(failures.read(), "msg_id", "error") == [
        (n, f"ValueError: odd {n}") for n in range(1, 40, 2)
    ]


def test_writer_is_closed_after_each_failed_attempt(spark, rig):
    rig.send([make_message(0, b"")])
    writer = make_recording_writer(rig.folder, fails_to_open=True)
    stream_df = rig.topic.read(spark, AVRO_MESSAGE_SCHEMA)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        delivery.start_row_delivery(
            stream_df, writer, rig.table("failures"), rig.settings, writers=1
        ).wait()
    assert (rig.folder / "journal-0").read_text().splitlines() == [
        "open",
        "close ConnectionError",
    ] * 2


def test_kafka_options():
    topic = KafkaTopic("broker:9092", "readings")
    default_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
    }
    assert topic.read_options(limit=5) == {
        **default_options,
        "maxOffsetsPerTrigger": "5",
    }
    resume_options = topic.starting_at({3: 70}).read_options()
    assert (resume_options["assign"], resume_options["startingOffsets"]) == (
        '{"readings": [3]}',
        '{"readings": {"3": 70}}',
    )
    assert "subscribe" not in resume_options


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    records_df = spark.createDataFrame(
        [(b"7", b"{}", 1, 5, epoch_to_datetime(NEW_YEAR_EPOCH))], schema
    )
    assert collect_sorted_rows(from_kafka_records(records_df, JSON_MESSAGE_SCHEMA)) == [
        (2**48 + 5, 1, 5, NEW_YEAR_EPOCH, "7", "{}")
    ]


def test_offsets_are_committed_once_and_never_decrease(spark, rig):
    commit_log = rig.table("commits")
    valid_json = json.dumps(reading())
    batches = [
        [
            make_message(5, valid_json),
            make_message(9, "{"),
            make_message(3, None, partition_no=1),
        ],
        [make_message(7, valid_json, NEW_YEAR_EPOCH + 24 * HOUR)],
    ]
    rig.run_in_parts(
        lambda: bridge.start_bridge_with_progress(
            spark, rig.topic, rig.output, commit_log, rig.settings, group="mirror"
        ),
        batches,
        "json_messages",
    )
    assert collect_sorted_rows(commit_log.read().drop("batch_date")) == [
        (0, 0, "mirror", 10, 2, 1),
        (0, 1, "mirror", 4, 1, 1),
        (1, 0, "mirror", 10, 1, 0),
        (1, 1, "mirror", 4, 0, 0),
    ]
    assert collect_sorted_rows(
        rig.output.published(spark, AVRO_MESSAGE_SCHEMA), "msg_id"
    ) == [(3,), (5,), (7,), (9,)]


def test_kafka_topic_sets_starting_offsets_and_derives_commit_client_settings():
    topic = KafkaTopic(
        "broker:9092", "json", {"kafka.security.protocol": "SSL", "minPartitions": "8"}
    )
    assert (
        topic.beginning_at("latest", record=None).read_options()["startingOffsets"]
        == "latest"
    )
    assert topic.client_settings() == {
        "bootstrap.servers": "broker:9092",
        "security.protocol": "SSL",
    }


def test_corrections_lower_maxima_and_remove_windows(spark, rig, derby_url):
    archived = [
        reading(temp=300),
        reading(temp=281, datetime=NEW_YEAR_EPOCH + 5),
        reading(id=2),
    ]
    rows = [
        dict(reading_id=n, arrived_at=epoch_to_datetime(NEW_YEAR_EPOCH + 10), **fields)
        for n, fields in enumerate(archived)
    ]
    batches = [
        [
            make_message(1, encode_payload(reading(temp=290)), NEW_YEAR_EPOCH + 10),
            make_message(2, encode_payload(reading(temp=270)), NEW_YEAR_EPOCH + 20),
            make_message(
                3,
                encode_payload(reading(temp=333, datetime=NEW_YEAR_EPOCH + 5)),
                NEW_YEAR_EPOCH + 9,
            ),
        ],
        [
            make_message(
                4, encode_payload(reading(id=2, temp=-9999)), NEW_YEAR_EPOCH + 30
            ),
            make_message(5, b"cut"),
        ],
    ]
    target = JdbcTable(spark, derby_url, "corrected")
    superseded = open_json_table(spark, str(rig.folder / "displaced"))
    tables = target, superseded, rig.table("versions")
    archive_df = make_dataframe(spark, "readings", rows)
    rig.run_in_parts(
        lambda: corrections.start_corrected_measures(
            spark, archive_df, rig.topic, *tables, rig.settings
        ),
        batches,
    )
    assert collect_sorted_rows(target.read()) == [
        (1, NEW_YEAR_EPOCH, 2, 1, 270, 281, 1000.0, 50.0)
    ]
    assert collect_sorted_rows(superseded.read(), "id", "temp", "from_stream") == [
        (1, 290, True),
        (1, 300, False),
        (2, 280, False),
    ]
