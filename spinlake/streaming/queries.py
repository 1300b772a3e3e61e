"""Queries that run the streaming jobs until a data directory's topic is fully consumed.

Each run gets a new output and checkpoint in the shared working directory, and returns the final output.
"""

from pyspark.sql import DataFrame, SparkSession

from spinlake.sources.dataset import Dataset
from spinlake.sources.topics import FolderTopic, extract_feed_messages
from spinlake.streaming.control import CATCH_UP, LIVE, TriggerSettings
from spinlake.workspace import new_folder


def _create_stream_paths(spark: SparkSession, job_name: str) -> tuple[str, str]:
    base_dir = new_folder(spark, job_name)
    return f"{base_dir}/output", f"{base_dir}/checkpoint"


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the producers' event lines to a topic and read them back.

    Producers write log lines to the same output, and those must not be published.
    """
    topic = FolderTopic(new_folder(spark, "topic"))
    topic.restore(extract_feed_messages(Dataset(spark, data_dir).feed_lines()))
    return topic.read(spark).selectExpr(
        "msg_offset AS line_id", "string(msg_value) AS message"
    )
