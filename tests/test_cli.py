"""Test the CLI end to end, from a producer's text output to the dashboard."""

import pytest

from spinlake.cli import main
from tests.plain import collect_tuples
from tests.samples import message, play, write_folder


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a CLI runner that replaces @ with ``tmp_path``, checks the exit code and returns the printed table's rows."""

    def run_command(command: str, exit_code: int = 0) -> list[list[str]]:
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in command.split()])
            == exit_code
        )
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


@pytest.fixture
def feed(tmp_path):
    events = [
        message(0, play(user, location="Town, XY"))["msg_value"].decode()
        for user in "1112"
    ]
    (tmp_path / "feed.txt").write_text("\n".join(["starting up", *events]))


def test_end_to_end_from_producer_output_to_dashboard(run, feed):
    run("publish --feed @/feed.txt --topic @/topic")
    run("ingest --topic @/topic --lake @/lake --checkpoint @/checkpoint --catch-up")

    path_args = "--events @/lake/data --output @/output"
    assert {row[-1] for row in run(f"daily {path_args} --retry-seconds 0")} == {
        "passed"
    }
    assert run(f"page overview {path_args}") == [["4", "1", "1", "2", "1"]]
    assert run(f"page artists {path_args}") == [["Artist", "4", "2", "4.0"]]
    assert [row[1:] for row in run(f"page trends {path_args}")] == [["4", "2"]]
    assert run(f"page areas {path_args}") == [["Town, XY", "4", "2", "Town"]]
    assert run(f"page for-you {path_args}") == [["1"]]
    assert [row[:3] for row in run(f"page for-you --user 1 {path_args}")] == [
        ["1", "Song", "Artist"]
    ]

    play_counts = run(
        "live play-counts --topic @/topic --output @/counts --checkpoint @/counts-checkpoint --catch-up"
    )
    assert sorted((row[0], row[3]) for row in play_counts) == [("1", "3"), ("2", "1")]


def test_recommender_commands_run_on_backfilled_data(spark, run, feed):
    assert run("backfill --feed @/feed.txt --output @") == [["Artist", "4", "2", "4.0"]]
    play_counts_path = "@/marts/mart_user_play_counts"
    run(
        f"train --play-counts {play_counts_path} --snapshot @/snapshot --iterations 1 --blocks 1 --namespace trained"
    )
    assert collect_tuples(
        spark.newSession().table("trained.recommendations").select("user_id", "song")
    ) == [("1", "Song")]
    run(
        f"export --play-counts {play_counts_path} --model @/model --iterations 1 --rank 2"
    )
    assert [row[:3] for row in run("score --model @/model --output @/lists")] == [
        ["1", "1", "Song"]
    ]
    assert (
        run(f"score --model @/model --output @/lists --unheard-in {play_counts_path}")
        == []
    )

    uptake = run(
        "live-uptake --topic @/topic --snapshot @/snapshot --output @/a --checkpoint @/b --catch-up"
    )
    assert [row[1:] for row in uptake] == [["4", "3", "3", "1.0"]]
    recommendations = run(
        "live-lists --topic @/topic --model @/model --output @/c --checkpoint @/d --catch-up"
    )
    assert sorted(row[:3] for row in recommendations) == [
        ["1", "1", "Song"],
        ["2", "1", "Song"],
    ]


def test_release_enforces_max_turnover_and_supports_rollback(spark, run, tmp_path):
    old_snapshot, new_snapshot = (
        [{"user_id": "1", "rec_rank": 1, "song": song, "score": 1.0}]
        for song in ("old", "new")
    )
    write_folder(tmp_path, rec_snapshot_prev=old_snapshot, rec_snapshot=new_snapshot)
    for command, exit_code, expected_song in [
        ("release --snapshot-files @/rec_snapshot_prev.parquet", 0, "old"),
        ("release --snapshot-files @/rec_snapshot.parquet", 1, "old"),
        ("release --snapshot-files @/rec_snapshot.parquet --max-turnover 1", 0, "new"),
        ("roll-back", 0, "old"),
    ]:
        run(f"{command} --snapshot @/served", exit_code)
        assert collect_tuples(
            spark.read.parquet(str(tmp_path / "served")).select("song")
        ) == [(expected_song,)]


def test_failed_check_returns_exit_code_one(run):
    report = run(
        "daily --events @/missing --output @/output --retry-seconds 0", exit_code=1
    )
    assert report[0] == ["1", "check_freshness", "0", "failed"]


def test_query_saves_result_as_parquet(spark, run, awkward, tmp_path):
    run(f"query top_artists --data {awkward} --save @/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
