"""Helpers for small files and folders on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. It must not already exist."""
        staging_path = self._child(f".draft-{uuid4().hex}")
        stream = self._system.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(staging_path.toString(), name)

    def move_in(self, source: str, name: str) -> None:
        """Move a fully written file or folder into this folder. The destination must not already exist."""
        if self._system.exists(self._child(name)) or not self._system.rename(
            self._path(source), self._child(name)
        ):
            raise FileExistsError(
                f"cannot create {self.path}/{name}; is another run writing there?"
            )

    def swap_in(self, df: DataFrame, name: str) -> None:
        """Overwrite the subfolder ``name`` with ``df`` as plain Parquet, without exposing a partial write to readers.

        The data is written to a staging path and renamed into place. The previous version is kept in ``_retired``,
        which Parquet readers ignore, until its owner deletes it.
        """
        staging_path, backup_path = (
            self._child(f"_{purpose}/{uuid4().hex}")
            for purpose in ("drafts", "retired")
        )
        df.write.parquet(staging_path.toString())
        is_overwrite = self._system.exists(self._child(name))
        if is_overwrite:
            self._system.mkdirs(backup_path.getParent())
            self._system.rename(self._child(name), backup_path)
        try:
            self.move_in(staging_path.toString(), name)
        except BaseException:
            if is_overwrite and not self._system.exists(self._child(name)):
                self._system.rename(backup_path, self._child(name))
            raise

    def _child(self, name: str):
        return self._path(self._root, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._root)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._root)
        self._system.delete(self._root, True)
