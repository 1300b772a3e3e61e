"""Full-refresh serving tables, stored as plain Parquet directories.

Overwriting in place deletes the old data before the new data is written. Instead, new data is written to a staging
directory, validated and swapped in by rename, so the table directory holds a single version and a failed write leaves
it unchanged. Concurrent writers to the same table are not supported.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinlake.sources.folders import Folder
from spinlake.workspace import create_small_df

log = logging.getLogger(__name__)

# Each version has a marker file that identifies the directory as managed and records which run wrote it.
_MARKER_PREFIX = "_served-by-"
_RUN = uuid.uuid4().hex

_REPLACED_PREFIX = "replaced-"


class UnmanagedFolderError(RuntimeError):
    """Raised when a directory contains files that were not written by ``ServedTable``."""


def expect_row_count(expected: int) -> Callable[[DataFrame], None]:
    """Return a validator for ``ServedTable.replace`` that checks the row count of the staged data."""

    def validate(staged_df: DataFrame) -> None:
        if (actual := staged_df.count()) != expected:
            raise RuntimeError(
                f"The copy has {actual} rows, but its source has {expected}."
            )

    return validate


class ServedTable:
    """A serving table stored at ``path``. ``schema`` is required to read it before the first write.

    Replaced versions move to the hidden sibling directory ``_NAME.versions``. With ``undoable``, the most recent one
    is retained for ``roll_back``. The rest are deleted if this run wrote them, and otherwise listed by ``expired``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        undoable: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.undoable = undoable
        self._folder = Folder(spark, path)
        parent, _, name = self._folder.uri().rpartition("/")
        self._versions = f"{parent}/_{name}.versions"

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        # Between the two renames of a swap, or after a crash at that point, the last replaced version is still current.
        paths = [self.path] if self._folder.names() else self._replaced()[-1:]
        if not paths and self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return (
            self._read(*paths)
            if paths
            else create_small_df(self.spark, [], self.schema)
        )

    def replace(
        self,
        rows: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        **options: str | int,
    ) -> None:
        """Replace the table's contents with ``rows``. ``options`` are passed to the Parquet writer.

        ``verify`` is called on the staged data before it is published, and can raise to keep the current version.
        """
        self._refuse_foreign_files()
        self.schema = self.schema or rows.schema
        staging_dir = Folder(self.spark, f"{self._versions}/staged-{uuid.uuid4().hex}")
        try:
            rows.write.save(staging_dir.uri(), "parquet", **options)
            if verify:
                verify(self._read(staging_dir.uri()))
            staging_dir.mark(_MARKER_PREFIX + _RUN)
            version_number = (
                max(
                    (int(path.rpartition("-")[2]) for path in self._replaced()),
                    default=0,
                )
                + 1
            )
            self._swap_in(staging_dir, f"{_REPLACED_PREFIX}{version_number:08d}")
        finally:
            staging_dir.remove()

    def roll_back(self) -> None:
        """Restore the version from before the last ``replace``. Only one level of rollback is supported."""
        self._refuse_foreign_files()
        if not (rollback_path := self._kept()):
            raise FileNotFoundError(
                f"{self.path} has no earlier version to go back to."
            )
        self._swap_in(
            Folder(self.spark, rollback_path), f"withdrawn-{uuid.uuid4().hex}"
        )

    def expired(self) -> list[str]:
        """Return the paths of obsolete versions that a retention policy can delete."""
        rollback_path = self._kept()
        return [path for path in self._all_versions() if path != rollback_path]

    def _all_versions(self) -> list[str]:
        return [
            f"{self._versions}/{name}"
            for name in sorted(Folder(self.spark, self._versions).names())
        ]

    def _replaced(self) -> list[str]:
        return [
            path
            for path in self._all_versions()
            if path.startswith(f"{self._versions}/{_REPLACED_PREFIX}")
        ]

    def _kept(self) -> str | None:
        candidates = self._replaced()[-1:] if self.undoable else []
        return next(
            (
                path
                for path in candidates
                if not Folder(self.spark, path).holds("_expired")
            ),
            None,
        )

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        ).parquet(path)

    def _refuse_foreign_files(self) -> None:
        names = self._folder.names()
        if names and not any(name.startswith(_MARKER_PREFIX) for name in names):
            raise UnmanagedFolderError(
                f"{self.path} is not empty, and was not written by this job."
            )

    def _swap_in(self, version_dir: Folder, backup_name: str) -> None:
        backup_dir = Folder(self.spark, f"{self._versions}/{backup_name}")
        if self._folder.exists():
            self._folder.move_to(backup_dir)
        try:
            version_dir.move_to(self._folder)
        except BaseException:
            if backup_dir.exists():
                backup_dir.move_to(self._folder)
            raise
        for expired_dir in (Folder(self.spark, path) for path in self.expired()):
            if expired_dir.holds(_MARKER_PREFIX + _RUN):
                expired_dir.remove()
            elif expired_dir.names():
                expired_dir.mark("_expired")
                log.warning(
                    "%s is an earlier run's version of %s, and can be removed.",
                    expired_dir.uri(),
                    self.path,
                )
