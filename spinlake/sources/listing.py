"""Directory listings as DataFrames, for deployments without a bucket inventory table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr

from spinlake.schemas import BUCKET_OBJECTS
from spinlake.sources.folders import Folder
from spinlake.workspace import create_small_df


def list_objects(spark: SparkSession, path: str, key_prefix: str) -> DataFrame:
    """List the data files under ``path`` as bucket objects, keyed by ``key_prefix`` plus their relative path.

    Only file metadata is read. Returns an empty DataFrame if the directory does not exist.
    """
    root = Folder(spark, path)
    if not root.exists():
        return create_small_df(spark, [], BUCKET_OBJECTS)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select(
        concat(lit(key_prefix), substr("path", lit(len(root.uri()) + 1))).alias(
            "object_key"
        ),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("last_modified"),
    )
