"""Scratch storage shared by all executors, and helpers for running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinlake.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_cleanup_handler: ContextVar[Callable[[Folder], None]] = ContextVar(
    "dispose_of", default=Folder.remove_on_exit
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on application exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = configured_dir or tempfile.mkdtemp(prefix="spinlake-")
        sc.setCheckpointDir(checkpoint_dir)
        if not configured_dir:
            Folder(spark, checkpoint_dir).remove_on_exit()
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/spinlake/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    The table is deleted when the enclosing ``working_tables`` block exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=compression)
    _cleanup_handler.get()(Folder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame. Using Arrow embeds the rows in the query plan, so reading needs no tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def working_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in the block. Use for jobs that persist their output."""
    created_folders: list[Folder] = []
    token = _cleanup_handler.set(created_folders.append)
    try:
        yield
    finally:
        _cleanup_handler.reset(token)
        for folder in created_folders:
            folder.remove()


def keeps_only_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate ``job`` to materialize its result, then clean up its intermediate tables and shuffle files."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_context = copy_context()
        with working_tables():
            result = outer_context.run(materialize, job(*args, **kwargs))
        release_shuffles(result.sparkSession)
        return result

    return wrapper


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark can delete finished jobs' shuffle files. By default it does this every 30 minutes."""
    spark.sparkContext._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], threads: int = 4
) -> list[Result]:
    """Run Spark actions concurrently, so that straggler tasks do not leave cores idle, and return their results."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
