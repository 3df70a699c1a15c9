"""Stage intermediate tables in the cluster's shared checkpoint folder.

Staging materializes a DataFrame once for multiple consumers and truncates its lineage. Unlike cached blocks, a
staged table survives executor loss, gives the optimizer accurate size statistics and supports column pruning.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmill.folders import Folder
from jobmill.session import apply_settings_if_unset

# A staged table's shuffle files are never read again, but by default Spark keeps them until garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the scratch folder on the default file system."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    default_folder = Folder.default_scratch(spark)
    if (
        default_folder.is_machine_local()
        and context.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return default_folder.path


class Scratch:
    """A new, uniquely named folder below ``spark.checkpoint.dir``.

    It is removed when the application ends, or earlier on leaving a ``with`` block. Such folders are
    the only thing that the library ever removes.
    """

    def __init__(self, spark: SparkSession):
        self.path = f"{_get_shared_folder(spark)}/jobmill-{uuid.uuid4().hex}"
        self._spark = spark
        self._folder = Folder(spark, self.path)
        self._folder.create()
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the folder and all tables staged in it."""
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` to this folder as Parquet and return a DataFrame that reads them back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        applied_config_keys = apply_settings_if_unset(self._spark, _RELEASE_SHUFFLES)
        try:
            rows.write.partitionBy(*partition_by).parquet(path)
        finally:
            for key in applied_config_keys:
                self._spark.conf.unset(key)
        return self._spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stage ``rows`` for the lifetime of the application."""
    return Scratch(rows.sparkSession).stage(rows, partition_by)
