"""End-to-end backfill: replay captured producer output through the topic, lake and marts to the top artists page."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from spinlake.plans.refresh import refresh_models
from spinlake.sources.topics import FolderTopic, extract_feed_messages
from spinlake.streaming.control import CATCH_UP
from spinlake.streaming.ingest import Ingest
from spinlake.warehouse import dashboard, marts, staging

log = logging.getLogger(__name__)


def backfill(feed_lines: DataFrame, output_dir: str) -> DataFrame:
    """Build a topic, a lake and marts in ``output_dir`` from captured producer output, and return the top artists.

    The job is idempotent: rerunning the same capture resumes without duplicates. A different capture is appended.
    """
    spark = feed_lines.sparkSession
    topic = FolderTopic(f"{output_dir}/topic")
    line_count, checksum = feed_lines.agg(
        count("*"), F.sum(xxhash64("line_text").cast("decimal(38)"))
    ).first()
    topic.publish(
        extract_feed_messages(feed_lines),
        once_as=f"capture-{line_count}-{int(checksum or 0) % 2**64:016x}",
    )

    ingest = Ingest(
        spark, topic, f"{output_dir}/lake", f"{output_dir}/checkpoint", preview=None
    )
    ingest.run(CATCH_UP)
    events = ingest.landed()
    if events.isEmpty():
        log.warning(
            "No events landed in %s, so no marts are built.", ingest.data_folder
        )
        return marts.artist_stats(staging.fct_listens(events))
    return dashboard.top_artists(
        refresh_models(spark, ingest.data_folder, f"{output_dir}/marts")[
            marts.ARTISTS_MART
        ]
    )
