"""Restartable runs that can be interrupted at any point, even when the input and output folders are the same."""

from pyspark.sql import SparkSession

from jobmill.folders import Folder
from jobmill.staging import Scratch
from jobmill.warehouse import SUCCESS_MARKER, Warehouse, open_sink


class Run:
    """A job run that resumes the interrupted run in the same output folder, if there is one.

    Each step records the table versions it publishes in a journal under ``runs/<job>`` and excludes them
    from its input. A restarted step therefore reads the same tables as its first attempt. Runs are
    numbered, and a resumed run keeps its ``name``.
    """

    def __init__(self, spark: SparkSession, job_name: str, output_dir: str | None):
        self._sink = Warehouse(spark, output_dir or Scratch(spark).path)
        self._journal = Folder(spark, self._sink.unfinished_path(f"runs/{job_name}"))
        self.output_dir = self._sink.folder
        self.name = self._journal.path.rpartition("/")[2]

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self._journal.touch(SUCCESS_MARKER)

    def folders(self, input_dir: str, step: str = "all") -> tuple[Warehouse, Warehouse]:
        """Return the source and sink warehouses for a step."""
        spark = self._sink.spark
        journal = Folder(self._sink.spark, f"{self._journal.path}/{step}")
        return Warehouse(spark, input_dir, ignoring=journal), open_sink(
            spark, self.output_dir, journal
        )

    def finish(self, step: str) -> None:
        """Mark a step as complete so that a restart can skip it."""
        self._journal.touch(f"{step}/{SUCCESS_MARKER}")

    def has_finished(self, step: str) -> bool:
        """Return whether this run has completed the step."""
        return self._journal.holds(f"{step}/{SUCCESS_MARKER}")
