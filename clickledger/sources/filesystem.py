"""Minimal file operations for tables, on any file system that Spark can access."""

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new file, creating parent directories as needed. Fail if the file exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or directory to ``target_path``, which must not already exist."""
        if self.exists(target_path):
            raise FileExistsError(target_path)
        self._fs.mkdirs(self._path(target_path).getParent())
        if not self._fs.rename(self._path(staging_path), self._path(target_path)):
            raise OSError(f"could not rename {staging_path} to {target_path}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
        self._fs.cancelDeleteOnExit(self._path(path))

    def remove_on_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))
