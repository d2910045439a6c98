"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop `FileSystem` for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
        if not self.exists(folder):
            return []
        # Fetch the listing as a single "{path,path}" string, since iterating over it costs three Py4J calls per entry.
        statuses = self._system.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            f",{joined_paths[1:-1]}".split(f",{self.absolute(folder).rstrip('/')}/")[1:]
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> None:
        """Atomically write a small text file. The path must not already exist."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"cannot rename {source} to {target}; is another job writing there?"
            )

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only for folders that the caller created in this run."""
        self._system.delete(self._path(folder), True)

    def remove_on_exit(self, folder: str) -> None:
        """Delete a folder when the application exits. Use only for folders that the caller created in this run."""
        self._system.deleteOnExit(self._path(folder))
