"""Directory operations on the Hadoop file system that Spark is configured to use."""

from pyspark.sql import SparkSession


class Folder:
    """A path with the file system operations that Spark's readers and writers do not provide.

    Only the instance that created a directory can delete it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_own = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        return (
            [
                entry.getPath().getName()
                for entry in self._files.listStatus(self._location)
            ]
            if self.exists()
            else []
        )

    def holds(self, prefix: str) -> bool:
        """Return whether any direct child's name starts with ``prefix``, which must not contain wildcards."""
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
        return len(self._files.listStatus(self._location, glob_filter)) > 0

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._is_own = self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._require_own()
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._require_own()
        self._files.deleteOnExit(self._location)

    def _require_own(self) -> None:
        if not self._is_own:
            raise PermissionError(f"{self.path} was not created by this job.")
