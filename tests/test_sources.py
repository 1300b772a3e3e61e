"""Test served tables, topics, object listings, the catalog and the shared working directory."""

import logging
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from spinlake.schemas import MESSAGES
from spinlake.session import build_object_store_settings
from spinlake.sources import catalog, served
from spinlake.sources.dataset import Dataset
from spinlake.sources.folders import Folder
from spinlake.sources.listing import list_objects
from spinlake.sources.served import UnmanagedFolderError, ServedTable, expect_row_count
from spinlake.sources.topics import FolderTopic, KafkaTopic
from spinlake.workspace import (
    run_concurrently,
    keeps_only_result,
    materialize,
    get_shared_folder,
    working_tables,
)
from tests.plain import collect_tuples
from tests.samples import create_df, message, millis_to_datetime

KEY_VALUE_SCHEMA = "key string, value int"


def pairs(spark, *rows):
    return spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_served_table_contains_only_rows_from_latest_run(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "served")
    for run in range(3):
        monkeypatch.setattr(served, "_RUN", f"run{run}")
        table = ServedTable(spark, path)
        for attempt in range(2):
            table.replace(pairs(spark, (f"run {run}", attempt)))
    for recursive in (False, True):
        assert collect_tuples(
            spark.read.parquet(path, recursiveFileLookup=recursive)
        ) == [("run 2", 1)]
    assert collect_tuples(spark.read.parquet(*table.expired()).orderBy("key")) == [
        ("run 0", 1),
        ("run 1", 1),
    ]


def test_failed_or_rejected_replace_preserves_table_and_rollback_works_once(
    spark, tmp_path, monkeypatch
):
    table = ServedTable(spark, str(tmp_path / "served"), undoable=True)
    for version in range(3):
        monkeypatch.setattr(served, "_RUN", f"run{version}")
        table.replace(pairs(spark, ("a", version)))
    with pytest.raises(PySparkException):
        table.replace(
            pairs(spark, ("a", 3)).withColumn(
                "value", raise_error(lit("lost")).cast("int")
            )
        )
    with pytest.raises(RuntimeError, match="has 1 rows"):
        table.replace(pairs(spark, ("a", 4)), expect_row_count(2))
    assert collect_tuples(table.read()) == [("a", 2)]
    table.roll_back()
    assert collect_tuples(table.read()) == [("a", 1)]
    with pytest.raises(FileNotFoundError):
        table.roll_back()


def test_replace_rejects_unmanaged_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(UnmanagedFolderError):
        ServedTable(spark, str(tmp_path)).replace(pairs(spark, ("a", 1)))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_kafka_source_starts_at_earliest_tolerates_data_loss_and_limits_batch_size():
    assert KafkaTopic("broker:9092", "events").source_options(5000) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5000",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "value binary, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(b"{}", partition, 9, millis_to_datetime(5)) for partition in (0, 1)], schema
    )
    messages_df = KafkaTopic.to_messages(records_df)
    assert messages_df.schema == MESSAGES and collect_tuples(messages_df) == [
        (9, millis_to_datetime(5), b"{}"),
        (2**48 + 9, millis_to_datetime(5), b"{}"),
    ]


def test_folder_topic_rejects_batch_cap_below_segment_size(spark, tmp_path):
    with pytest.raises(ValueError):
        FolderTopic(str(tmp_path), segment_messages=100).stream(spark, batch_cap=99)


def test_folder_topic_assigns_consecutive_offsets_across_publishes(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for values in ([b"a", b"b"], [b"c", b"d"]):
        topic.publish(
            create_df(
                spark, [message(2**33, values[1]), message(0, values[0])], MESSAGES
            )
        )
    assert sorted(collect_tuples(topic.read(spark).drop("msg_time"))) == [
        (0, b"a"),
        (1, b"b"),
        (2, b"c"),
        (3, b"d"),
    ]


def test_object_store_uses_tls_unless_endpoint_is_http():
    config_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert build_object_store_settings("http://store.example")[config_key] == "false"
    assert build_object_store_settings("store.example")[config_key] == "true"


def test_list_objects_returns_keys_relative_to_folder(spark, tmp_path):
    folder = tmp_path / "the lake"
    (folder / "day").mkdir(parents=True)
    (folder / "a.parquet").write_bytes(b"123")
    (folder / "day" / "b.parquet").write_bytes(b"1")
    objects_df = list_objects(spark, str(folder), "data").select(
        "object_key", "size_bytes"
    )
    assert sorted(collect_tuples(objects_df)) == [
        ("data/a.parquet", 3),
        ("data/day/b.parquet", 1),
    ]
    assert list_objects(spark, str(tmp_path / "missing"), "data").isEmpty()


def test_set_up_tables_is_idempotent_and_preserves_source_files(spark, awkward, caplog):
    caplog.set_level(logging.INFO, "spinlake")
    dataset = Dataset(spark, awkward)
    paths = [dataset.path("lake_events"), dataset.path("rec_snapshot")]
    original_contents = [Path(path).read_bytes() for path in paths]
    counts = [
        catalog.set_up_tables(spark, *paths, namespace="twice").count()
        for _ in range(2)
    ]
    assert counts == [dataset.events().count()] * 2
    _, logged_count, sample = caplog.records[-1].args
    assert logged_count == counts[0]
    assert [list(row.asDict()) for row in sample] == [
        ["ts", "artist", "song", "first_name"]
    ] * 5
    assert (
        spark.table("twice.recommendations").filter("artist IS NOT NULL").count()
        == dataset.recommendations().count()
    )
    assert [Path(path).read_bytes() for path in paths] == original_contents


def test_register_events_does_not_drop_managed_table_with_same_name(spark, awkward):
    spark.sql("CREATE NAMESPACE owned")
    spark.range(3).write.saveAsTable("owned.events_files")
    with pytest.raises(ValueError):
        catalog.register_events(
            spark, Dataset(spark, awkward).path("lake_events"), "owned"
        )
    assert spark.table("owned.events_files").count() == 3


def test_working_tables_are_deleted_on_context_exit(spark):
    def exists(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    outer_df = materialize(spark.range(1))
    with working_tables():
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [lambda: materialize(outer_df)]),
        ]
        assert all(map(exists, scoped_dfs))
    assert exists(outer_df) and not any(map(exists, scoped_dfs))


def test_keeps_only_result_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    @keeps_only_result
    def run_job():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert (
        run_job().count() == 2
        and not Folder(spark, intermediate_dfs[0].inputFiles()[0]).exists()
    )


def make_mock_session(master: str, configured_dir: str | None) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": configured_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError):
        get_shared_folder(make_mock_session("yarn", None))


def test_shared_folder_defaults_to_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_mock_session("local[2]", None)
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )
