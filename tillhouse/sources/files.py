"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the newest one it has seen. That
# would silently drop a late-arriving file that was moved into place with its original timestamp.
MAX_FILE_AGE = "36500d"


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        entries = self._system.listStatus(self._path(folder), self._glob(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/.{name}.{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def transient_folder(self, parent: str) -> str:
        """Create a temporary folder under ``parent`` that is deleted on application exit."""
        folder = self.absolute(f"{parent}/transient-{uuid4().hex}")
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
        return folder

    def release(self, folder: str) -> None:
        """Delete a :meth:`transient_folder` of this application early. Any other path raises ``ValueError``."""
        if not self._system.cancelDeleteOnExit(self._path(folder)):
            raise ValueError(f"{folder} is not a transient folder of this application")
        self._system.delete(self._path(folder), True)
