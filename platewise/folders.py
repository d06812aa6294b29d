"""Directory operations on any Hadoop-compatible file system that Spark is configured for."""

from pyspark.sql import SparkSession


class Folder:
    """Wrapper around Hadoop's ``FileSystem`` for metadata operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._new_path(str(path))
        self.file_system = self.path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self.file_system.makeQualified(self.path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self.file_system.getFileStatus(self.path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.path)
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self.file_system.mkdirs(self.path)

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories that the caller created."""
        self.file_system.delete(self.path, True)

    def touch(self, name: str) -> None:
        """Create an empty file. This is atomic even on an object store."""
        self.file_system.create(self._new_path(self.path, name), False).close()

    def move(self, name: str, target: str) -> None:
        """Move the entry ``name`` to the path ``target``."""
        if not self.file_system.rename(
            self._new_path(self.path, name), self._new_path(target)
        ):
            raise OSError(f"Could not move {name} from {self.uri()} to {target}")
