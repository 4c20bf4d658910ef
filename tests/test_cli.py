import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from skyledger import cli
from skyledger.locations import open_table, open_topic
from skyledger.plans.archive.derived_tables import measures_backfill
from skyledger.plans.series.episodes import reporting_gaps
from skyledger.plans.streams.json_topic import job_json_to_measures
from skyledger.schemas import AVRO_MESSAGE_SCHEMA
from skyledger.sinks.base import Table
from skyledger.sinks.batch_tables import DatedTable
from skyledger.sources.topics import KafkaTopic, Topic
from skyledger.streaming.runtime import RunSettings, start_foreach_batch
from tests.comparison import assert_matches_sql


def run(spark, command: str) -> None:
    cli.execute(spark, cli.build_parser().parse_args(command.split()))


def test_end_to_end_writes_to_catalog(spark, hostile_dir, tmp_path):
    run(
        spark,
        f"end-to-end --source {hostile_dir}/json_messages.parquet --encoded {tmp_path}/encoded --once --writers 2 "
        f"--target catalog:{tmp_path}/measures#from_cli --rejects {tmp_path}/rejects "
        f"--checkpoint {tmp_path}/checkpoint",
    )
    assert_matches_sql(
        spark.sql("SELECT * FROM from_cli"), job_json_to_measures, hostile_dir
    )


def test_backfill_in_two_date_ranges(spark, hostile_dir, tmp_path):
    for date_args in ("--last-date 2023-12-31", "--first-date 2024-01-01"):
        run(
            spark,
            f"backfill --readings {hostile_dir}/readings.parquet --target {tmp_path} {date_args}",
        )
    assert_matches_sql(
        DatedTable(spark, str(tmp_path), "window_date").read(),
        measures_backfill,
        hostile_dir,
    )


def test_run_command_executes_plan(spark, hostile_dir, tmp_path):
    run(spark, f"run reporting_gaps --data-dir {hostile_dir} --output {tmp_path}/gaps")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/gaps"), reporting_gaps, hostile_dir
    )


def test_list_and_help_do_not_require_spark_session(capsys):
    cli.main(["list"])
    assert "station_window_stats" in capsys.readouterr().out
    for name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])


def test_parses_topic_and_table_locations(spark, monkeypatch):
    assert open_topic("kafka://a:9092,b:9092/readings") == KafkaTopic(
        "a:9092,b:9092", "readings"
    )
    monkeypatch.setenv("SKYLEDGER_DB_USER", "made-up-user")
    table = open_table(spark, "jdbc:mysql://db/weather#measures")
    assert (table.url, table.name, table.writers) == (
        "jdbc:mysql://db/weather",
        "measures",
        3,
    )
    assert table.properties["user"] == "made-up-user"
    assert (
        open_table(spark, "mongodb://db#weather.measures").options["collection"]
        == "measures"
    )
    with pytest.raises(ValueError, match="#NAME"):
        open_table(spark, "jdbc:mysql://db/weather")


def test_options_are_passed_to_matching_connector(spark, monkeypatch):
    captured = {}

    def start_bridge(
        spark: SparkSession,
        source: Topic,
        target: Topic,
        table: Table,
        settings: RunSettings,
    ):
        """Stub job that captures its arguments."""
        captured.update(source=source, target=target, table=table, settings=settings)

    monkeypatch.setitem(cli.JOBS, "bridge", start_bridge)
    run(
        spark,
        "bridge --source kafka://a/in --target kafka://b/out --table jdbc:mysql://db/weather#measures --checkpoint c "
        "--source-option kafka.group.id=bridge --source-option startingOffsets=latest --target-option kafka.acks=all "
        "--jdbc-driver com.mysql.cj.jdbc.Driver --state-partitions 400",
    )
    assert (
        captured["source"].read_options().items()
        >= {"kafka.group.id": "bridge", "startingOffsets": "latest"}.items()
    )
    assert captured["target"].options == {"kafka.acks": "all"}
    assert (
        captured["table"].properties["driver"] == "com.mysql.cj.jdbc.Driver"
        and captured["settings"].state_partitions == 400
    )


def test_jdbc_driver_and_state_partitions_options_are_applied(
    spark, hostile_dir, tmp_path, derby_url
):
    run(
        spark,
        f"measures --source {hostile_dir}/avro_messages.parquet --target {derby_url}#named --once "
        f"--rejects {tmp_path}/rejects --checkpoint {tmp_path}/checkpoint --state-partitions 2 "
        "--jdbc-driver org.apache.derby.jdbc.EmbeddedDriver",
    )
    assert sorted(
        path.name for path in (tmp_path / "checkpoint/measures/state/0").glob("[0-9]*")
    ) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_bridge_output_can_be_consumed_with_batch_size_limit(
    spark, hostile_dir, tmp_path
):
    source = f"{hostile_dir}/json_messages.parquet"
    limit = spark.read.parquet(source).count() // 3
    run(
        spark,
        f"bridge --source {source} --target {tmp_path}/avro --checkpoint {tmp_path}/a --once --rows-per-file {limit}",
    )
    batch_sizes = []
    messages_df = open_topic(f"{tmp_path}/avro").read(spark, AVRO_MESSAGE_SCHEMA, limit)
    start_foreach_batch(
        messages_df,
        lambda batch: batch_sizes.append(batch.rows.count()),
        RunSettings(f"{tmp_path}/b", None),
    ).wait()
    assert (
        max(batch_sizes) <= limit
        and sum(batch_sizes) == spark.read.parquet(source).count()
    )

    with pytest.raises(StreamingQueryException, match="holds more than 10 messages"):
        command = f"change-feed --source {tmp_path}/avro --feed {tmp_path}/feed --checkpoint {tmp_path}/c"
        run(spark, f"{command} --once --limit 10 --rows-per-file 10")
