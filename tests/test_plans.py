"""Test multi-step jobs: quality gates, retries, idempotency and output files."""

import logging
import os
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from spinlake.functions.clock import DAY_MS
from spinlake.plans import daily
from spinlake.plans.backfill import backfill
from spinlake.plans.compaction import compact_lake
from spinlake.plans.cycle import run_cycle
from spinlake.plans.daily import DailyRefresh
from spinlake.plans.erasure import get_cancelled_accounts, erase_accounts
from spinlake.plans.refresh import refresh_models
from spinlake.quality.gates import count_relation_rows
from spinlake.schemas import EVENTS, FEED_LINES, MESSAGES
from spinlake.sources.dataset import LAKE_END, Dataset, read_events
from spinlake.warehouse import marts
from tests.compare import diff_tables
from tests.plain import to_multiset, collect_tuples
from tests.samples import create_df, message, play, write_table


def make_daily_job(
    spark, base_dir: Path, events: list[dict], age=timedelta(hours=24), **options
) -> DailyRefresh:
    file = base_dir / "lake" / "part.parquet"
    write_table(file, events, EVENTS)
    os.utime(file, ((LAKE_END - age).timestamp(),) * 2)
    options.setdefault("retry_delay", timedelta(0))
    return DailyRefresh(
        spark,
        LAKE_END,
        str(file.parent),
        str(base_dir / "output"),
        namespace="daily",
        **options,
    )


@pytest.mark.parametrize(
    ("events", "age", "expected"),
    [
        ([play()] * 3, timedelta(hours=24, seconds=1), [(0, "failed")]),
        ([], timedelta(hours=24), [(1, "passed"), (0, "failed")]),
    ],
)
def test_daily_job_stops_before_writing_if_lake_is_stale_or_empty(
    spark, tmp_path, events, age, expected
):
    report = collect_tuples(
        make_daily_job(spark, tmp_path, events, age).run().select("observed", "status")
    )
    assert report == expected + [(None, "skipped")] * (6 - len(expected))
    assert not (tmp_path / "output").exists()


def test_daily_job_without_active_users_fails_last_gate_and_reports_all_counts(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "spinlake")
    report = collect_tuples(
        make_daily_job(spark, tmp_path, [play()] * 2).run().select("observed", "status")
    )
    assert report == [
        (1, "passed"),
        (2, "passed"),
        (2, "passed"),
        (1, "passed"),
        (0, "passed"),
        (0, "failed"),
    ]
    assert "2 events straight from the files" in caplog.text
    assert (
        caplog.text.count("Row(relation="),
        caplog.text.count("Row(sample_name="),
    ) == (6, 4)


def test_daily_job_retries_only_failed_step_after_five_minutes(
    spark, tmp_path, monkeypatch
):
    attempts = iter([Mock(side_effect=OSError), daily.train_and_publish])
    monkeypatch.setattr(daily, "train_and_publish", lambda *args: next(attempts)(*args))
    monkeypatch.setattr(daily, "refresh_models", Mock(wraps=refresh_models))
    monkeypatch.setattr(daily, "time", Mock())
    report_df = make_daily_job(
        spark, tmp_path, [play()] * 3, retry_delay=daily.RETRY_DELAY
    ).run()
    assert {row.status for row in report_df.collect()} == {"passed"}
    daily.time.sleep.assert_called_once_with(300)
    daily.refresh_models.assert_called_once()
    assert collect_tuples(spark.table("daily.recommendations").drop("score")) == [
        ("1", 1, "Song", "Artist")
    ]


def test_daily_job_raises_when_retry_fails(spark, tmp_path):
    mock_listing = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        make_daily_job(spark, tmp_path, [play()], bucket_listing=mock_listing).run()
    assert mock_listing.call_count == 2


def test_refresh_is_idempotent(spark, awkward, tmp_path):
    lake_path = Dataset(spark, awkward).path("lake_events")
    first, second = (
        to_multiset(
            count_relation_rows(refresh_models(spark, lake_path, str(tmp_path)))
        )
        for _ in range(2)
    )
    assert first == second and len({listen_count for _, _, listen_count in second}) == 1


def test_published_relations_are_readable_by_name_from_another_session(
    spark, awkward, tmp_path
):
    published = refresh_models(
        spark,
        Dataset(spark, awkward).path("lake_events"),
        str(tmp_path),
        namespace="shared",
    )
    other_session = spark.newSession()
    assert len(published) == 6
    for name, df in published.items():
        assert not diff_tables(
            other_session.table(f"shared.{name}").toArrow(), df.toArrow()
        )


def test_backfill_is_idempotent(spark, awkward, tmp_path):
    first, second = (
        collect_tuples(backfill(Dataset(spark, awkward).feed_lines(), str(tmp_path)))
        for _ in range(2)
    )
    assert first == second and len(first) == 10
    assert {path.name for path in (tmp_path / "marts").glob("[!_]*")} == set(
        marts.MARTS
    )


def test_backfill_appends_new_feed_capture(spark, tmp_path):
    for artist in ("first", "second"):
        line = {
            "line_id": 0,
            "line_text": message(0, play(artist=artist))["msg_value"].decode(),
        }
        result_df = backfill(create_df(spark, [line], FEED_LINES), str(tmp_path))
    assert collect_tuples(result_df.select("artist", "play_count")) == [
        ("first", 1),
        ("second", 1),
    ]


def test_backfill_without_events_builds_no_marts(spark, tmp_path):
    assert backfill(
        create_df(spark, [{"line_id": 1, "line_text": "starting up"}], FEED_LINES),
        str(tmp_path),
    ).isEmpty()
    assert not (tmp_path / "marts").exists()


def test_compaction_preserves_all_rows_and_is_idempotent(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward)
    for _ in range(2):
        compacted_df = compact_lake(spark, dataset.path("lake_events"), str(tmp_path))
    for df in (
        compacted_df,
        read_events(spark, str(tmp_path)),
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True),
    ):
        assert not diff_tables(
            df.drop("event_date").toArrow(), dataset.events().toArrow()
        )


def test_compaction_writes_few_files_of_bounded_size_even_for_identical_rows(
    spark, tmp_path
):
    for part in range(20):
        write_table(
            tmp_path / "lake" / f"{part}.parquet",
            [play(at=0)] * 100 + [play(at=DAY_MS), {}],
            EVENTS,
        )
    compact_lake(spark, str(tmp_path / "lake"), str(tmp_path / "copy"), file_rows=800)
    file_row_counts = {
        partition_dir.name.partition("=")[2]: [
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        ]
        for partition_dir in (tmp_path / "copy").glob("event_date=*")
    }
    skewed_date_counts = file_row_counts.pop("1970-01-01")
    assert (
        sum(skewed_date_counts) == 2000
        and len(skewed_date_counts) == 3
        and max(skewed_date_counts) <= 800
    )
    assert list(file_row_counts.values()) == [[20], [20]]


def test_compaction_writes_each_large_file_in_separate_task(spark, tmp_path):
    write_table(
        tmp_path / "lake.parquet",
        [play(at=day * DAY_MS) for day in range(30)] * 50,
        EVENTS,
    )
    compact_lake(
        spark, str(tmp_path / "lake.parquet"), str(tmp_path / "copy"), file_rows=80
    )
    task_ids = [
        file.name.split("-")[1]
        for file in (tmp_path / "copy").glob("event_date=*/*.parquet")
    ]
    assert len(task_ids) == len(set(task_ids)) == 30


def test_compaction_splits_date_partition_with_wide_rows_across_tasks(spark, tmp_path):
    events = [play(at=0, user_agent="x" * 4000), play(at=DAY_MS)] * 1000
    write_table(tmp_path / "lake.parquet", events, EVENTS)
    compact_lake(
        spark,
        str(tmp_path / "lake.parquet"),
        str(tmp_path / "copy"),
        file_bytes=1_000_000,
    )
    wide_files, narrow_files = (
        list((tmp_path / "copy").glob(f"event_date=1970-01-0{day}/*.parquet"))
        for day in (1, 2)
    )
    row_counts = [pq.read_metadata(file).num_rows for file in wide_files]
    assert sum(row_counts) == 1000 and max(row_counts) < 300
    assert (
        len({file.name.split("-")[1] for file in wide_files}) == len(wide_files) == 5
        and len(narrow_files) == 1
    )


def test_run_cycle_is_idempotent(spark, tmp_path):
    events_df = create_df(spark, [play()])
    messages_df = create_df(spark, [message(5, play("2", artist="Other"))], MESSAGES)
    first_df, second_df = (
        run_cycle(
            events_df, messages_df, f"{tmp_path}/lake", f"{tmp_path}/marts", "cycle"
        )
        for _ in range(2)
    )
    assert {
        ("landed", "fct_listens", 2, 2, 0),
        ("landed", marts.ARTISTS_MART, 1, 1, 1),
    } <= set(collect_tuples(first_df))
    assert {row[3:] for row in collect_tuples(second_df)} == {(2, 0)}
    assert (
        spark.read.parquet(
            f"{tmp_path}/marts/{marts.ARTISTS_MART}", recursiveFileLookup=True
        ).count()
        == 2
    )


def test_erasure_deletes_all_account_rows_and_rerun_removes_previous_output(
    spark, tmp_path
):
    rows = [
        play("1"),
        play("2"),
        play("2"),
        play("2", page="cancel"),
        play(None),
        play("", page="Cancel"),
    ]
    for cancellations in ([], [play("1", page="Cancel")] * 2):
        events_df = create_df(spark, rows + cancellations)
        report_df = erase_accounts(
            get_cancelled_accounts(events_df), {"events": events_df}, str(tmp_path)
        )
    assert collect_tuples(report_df) == [("events", 8, 3, 1, 5, 1)]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 5
    )
