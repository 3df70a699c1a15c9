"""Directory operations on any Hadoop-compatible file system that Spark is configured for."""

from pyspark.sql import SparkSession


class Folder:
    """A directory path and its Hadoop ``FileSystem``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def default_scratch(cls, spark: SparkSession) -> "Folder":
        """Return Hadoop's temporary directory (``hadoop.tmp.dir``) on the default file system."""
        return cls(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))

    def is_machine_local(self) -> bool:
        """Return whether the path is on the local file system, which other nodes may not be able to access."""
        return self.file_system.getUri().getScheme() == "file"

    def address(self) -> str:
        """Return the fully qualified URI, which does not depend on how the path was specified."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self.file_system.mkdirs(self.hadoop_path)

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.file_system.isDirectory(self.hadoop_path)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self.file_system.exists(self.hadoop_path.suffix(f"/{relative_path}"))

    def touch(self, name: str) -> bool:
        """Create an empty file in this directory. Return ``False`` if it already exists."""
        return self.file_system.createNewFile(self.hadoop_path.suffix(f"/{name}"))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory. ``new_name`` must not already exist."""
        if not self.file_system.rename(
            *(self.hadoop_path.suffix(f"/{entry}") for entry in (name, new_name))
        ):
            raise OSError(f"Could not rename {self.path}/{name}")

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )
