"""Basic file operations on any Hadoop-compatible file system (HDFS, object store or local disk)."""

from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper that resolves paths relative to a root location."""

    def __init__(self, spark: SparkSession, location: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._make_path(str(location))
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(path)
        self.location = self._root.toString()

    def resolve(self, path: str) -> str:
        """Resolve a relative path against the root. Fully qualified paths are returned unchanged."""
        return path if urlsplit(path).scheme else f"{self.location}/{path}"

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, path: str, target: str) -> bool:
        """Move a file or directory unless the target exists, and return whether it was moved.

        This is safe against concurrent writers to the same target only if rename refuses to overwrite, as on
        HDFS. On a local disk or an object store, the existence check and the move are not atomic.
        """
        self._system.mkdirs(self._path(target).getParent())
        return not self.exists(target) and self._system.rename(
            self._path(path), self._path(target)
        )

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def _path(self, path: str):
        return self._make_path(self._root, path)
