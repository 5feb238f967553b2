"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Keys and titles have high cardinality. A small dictionary falls back to plain encoding early, cutting write cost by a third.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(64 * 1024)}
# Zstandard halves hex keys, which Snappy cannot compress. Small row groups split the denser files evenly across tasks.
DENSE_PARQUET_OPTIONS = {
    **PARQUET_OPTIONS,
    "compression": "zstd",
    # Higher levels waste time searching for repeated patterns, which hex keys do not have.
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024 * 1024),
}


class Files:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._settings)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths matching a pattern. All paths are fetched from the JVM in a single call."""
        matches = self._system.globStatus(self._path(pattern))
        if not matches:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        return sorted(
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def copy(self, path: str, target_fs: "Files", target_path: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._system,
            self._path(path),
            target_fs._system,
            self._path(target_path),
            False,
            False,
            self._settings,
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path, as Spark reports it for input files."""
        return (
            self._path(self._system.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")


class TemporaryFolder(Files):
    """A new, randomly named folder under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._folder = self._path(parent, f"trackwarden-{uuid4().hex}")
        if not self._system.mkdirs(self._folder):
            raise OSError(f"could not create a folder in {parent}")
        self._system.deleteOnExit(self._folder)
        self.path = self._folder.toString()

    def remove(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)
