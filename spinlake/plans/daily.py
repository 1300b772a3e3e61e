"""The daily job: check the lake, rebuild the models, retrain the recommender and validate its output."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.plans.refresh import refresh_models
from spinlake.quality import gates
from spinlake.recommend.snapshot import get_snapshot_table, train_and_publish
from spinlake.sources.catalog import NAMESPACE, register_recommendations
from spinlake.sources.listing import list_objects
from spinlake.sources.served import ServedTable
from spinlake.warehouse import marts
from spinlake.workspace import run_concurrently, create_small_df

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)
REPORT_SCHEMA = "step_no int, step string, observed bigint, status string"


@dataclass
class DailyRefresh:
    """A daily run at time ``clock`` that builds marts and recommendations in ``output`` from the events in ``lake``.

    Each step is a method that returns an observed count. ``bucket_listing`` reads an inventory of the lake's
    bucket; if it is omitted, the lake directory is listed instead.
    """

    spark: SparkSession
    clock: datetime
    lake: str
    output: str
    bucket_listing: Callable[[], DataFrame] | None = None
    retry_delay: timedelta = RETRY_DELAY
    namespace: str = NAMESPACE
    _relations: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def snapshot(self) -> ServedTable:
        """The table that recommendations are published to."""
        return get_snapshot_table(self.spark, f"{self.output}/{gates.SNAPSHOT_PREFIX}")

    def run(self) -> DataFrame:
        """Run the steps in order and return a status report. Steps after a failure are skipped.

        A failing step is retried once after ``retry_delay``. An exception raised by the retry is propagated.
        """
        steps = [
            (self.check_freshness, 1),
            (self.check_events, 1),
            (self.build_models, 0),
            (self.check_models, 0),
            (self.train, 0),
            (self.check_recommendations, 1),
        ]
        report, status = [], "passed"
        for step_no, (step, minimum) in enumerate(steps, start=1):
            if status == "passed":
                observed = self._with_retry(step, minimum)
                status = "passed" if observed >= minimum else "failed"
            else:
                observed, status = None, "skipped"
            log.info(
                "Step %d, %s: %s (observed %s)",
                step_no,
                step.__name__,
                status,
                observed,
            )
            report.append((step_no, step.__name__, observed, status))
        return create_small_df(self.spark, report, REPORT_SCHEMA)

    def check_freshness(self) -> int:
        """Count the lake files written in the last 24 hours."""
        get_listing = self.bucket_listing or (
            lambda: list_objects(self.spark, self.lake, gates.LAKE_PREFIX)
        )
        return gates.freshness(get_listing(), [self.clock]).first().fresh_files

    def check_events(self) -> int:
        """Count the events in the catalog table."""
        return gates.read_catalog_events(self.spark, self.lake, self.namespace).count()

    def build_models(self) -> int:
        """Publish the views, rebuild the marts and return the listen count."""
        self._relations = refresh_models(
            self.spark, self.lake, self.output, namespace=self.namespace
        )
        return (
            self._relations[marts.HOURLY_MART]
            .agg(F.sum(marts.LISTEN_COUNT_COLUMNS[marts.HOURLY_MART]))
            .first()[0]
            or 0
        )

    def check_models(self) -> int:
        """Log each model's row count and each mart's top rows, and return the play-count mart's row count."""
        reports = [
            gates.count_relation_rows(self._relations),
            gates.sample_marts(self._relations),
        ]
        counts, samples = run_concurrently(
            self.spark, [report.collect for report in reports]
        )
        for row in counts + samples:
            log.info("%s", row)
        return next(
            row.row_count for row in counts if row.relation == marts.PLAY_COUNTS
        )

    def train(self) -> int:
        """Retrain on the stored play counts, replace the snapshot and return the training row count."""
        return train_and_publish(self._relations[marts.PLAY_COUNTS], self.snapshot)

    def check_recommendations(self) -> int:
        """Register the snapshot table and count its distinct users, or return 0 if it has no Parquet files."""
        snapshot_path = self.snapshot.path
        files = list_objects(self.spark, snapshot_path, gates.SNAPSHOT_PREFIX)
        if files.filter(gates.is_parquet_under(gates.SNAPSHOT_PREFIX)).isEmpty():
            return 0
        return (
            register_recommendations(self.spark, snapshot_path, self.namespace)
            .select("user_id")
            .distinct()
            .count()
        )

    def _with_retry(self, step: Callable[[], int], minimum: int) -> int:
        try:
            observed = step()
            if observed >= minimum:
                return observed
            log.warning(
                "%s observed %d; trying again in %s",
                step.__name__,
                observed,
                self.retry_delay,
            )
        except Exception:
            log.exception(
                "%s failed; trying again in %s", step.__name__, self.retry_delay
            )
        time.sleep(self.retry_delay.total_seconds())
        return step()
