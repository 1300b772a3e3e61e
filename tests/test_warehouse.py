"""Test staging rules, materialized marts, dashboard sort order and scan pushdown."""

import pytest

from spinlake.sources.dataset import Dataset
from spinlake.warehouse import dashboard, marts, queries, staging
from tests.plain import collect_tuples
from tests.samples import create_df, millis_to_datetime, play


def test_fct_listens_derives_expected_event_id_and_time(spark):
    fact_df = staging.fct_listens(
        create_df(spark, [play("7", 1704067207179, session_id=3)] * 2)
    )
    expected = ("2618BFA8D6B355DBC5B51B6F88A2C142", millis_to_datetime(1704067207000))
    assert collect_tuples(fact_df.select("event_id", "event_time")) == [expected] * 2


@pytest.mark.parametrize(
    ("keep_anonymous", "expected"), [(False, (1, 1)), (True, (3, 2))]
)
def test_anonymous_plays_count_as_one_user_only_when_enabled(
    spark, keep_anonymous, expected
):
    events_df = create_df(
        spark, [play("1"), play(""), play(None), play("2", page="nextsong")]
    )
    totals = dashboard.overview(staging.fct_listens(events_df, keep_anonymous)).first()
    assert (totals.total_listens, totals.total_users) == expected


def test_views_are_published_without_materializing(spark, awkward):
    published_df = queries.fct_listens(spark, awkward)
    assert spark.catalog.getTable("fct_listens").isTemporary
    assert [path.rpartition("/")[2] for path in published_df.inputFiles()] == [
        "lake_events.parquet"
    ]


def test_mart_rebuild_overwrites_previous_rows(spark, tmp_path):
    for artist in ("old", "new"):
        fact_df = staging.fct_listens(
            create_df(spark, [play(artist=artist, length=7.5)])
        )
        marts.rebuild(marts.ARTISTS_MART, fact_df, str(tmp_path))
    expected = [("new", 1, 1, 0.12)]
    assert (
        collect_tuples(
            marts.get_mart_table(spark, str(tmp_path), marts.ARTISTS_MART).read()
        )
        == expected
    )
    assert collect_tuples(spark.table(marts.ARTISTS_MART)) == expected
    assert (
        collect_tuples(
            spark.read.parquet(
                f"{tmp_path}/{marts.ARTISTS_MART}", recursiveFileLookup=True
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("page", "order"),
    [
        (queries.top_artists, lambda row: (-row[1], row[0])),
        (queries.top_locations, lambda row: (-row[1], row[0])),
        (queries.hourly_series, lambda row: (row[0] is None, row[0])),
        (queries.hourly_trends_long, lambda row: (row[1], row[0] is None, row[0])),
        (queries.recommended_users, lambda row: row[0]),
        (queries.user_recommendations, lambda row: row[0]),
    ],
)
def test_dashboard_queries_return_sorted_rows(spark, awkward, page, order):
    rows = collect_tuples(page(spark, awkward))
    assert len(rows) > 1 and rows == sorted(rows, key=order)


def test_user_id_filter_prevents_sql_injection(spark, awkward):
    # The sample SQL injection payload must be treated as a literal value.
    assert dashboard.user_recommendations(
        Dataset(spark, awkward).recommendations(), "x' OR '1'='1"
    ).isEmpty()


def test_top_artists_uses_predicate_pushdown_and_column_pruning(
    spark, configure, typical
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = (
        queries.top_artists(spark, typical)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(page,NextSong)" in plan
    assert (
        "ReadSchema: struct<user_id:string,page:string,artist:string,length:float>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and "md5" not in plan
