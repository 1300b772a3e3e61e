"""Directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the files and subdirectories in this directory, non-recursively."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._system.exists(self._new_path(self._path, relative_path))

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory if it does not already exist."""
        self._system.createNewFile(self._new_path(self._path, name))

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must be on the same file system and must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri()} to {target.uri()}.")

    def date_files(self, mtime_ms: int) -> None:
        """Set the modification time of the files directly in this directory, if the file system supports it."""
        for status in self._system.listStatus(self._path):
            self._system.setTimes(status.getPath(), mtime_ms, -1)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this application."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories created by this application."""
        self._system.deleteOnExit(self._path)
