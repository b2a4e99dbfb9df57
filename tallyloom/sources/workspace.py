"""Storage for job checkpoints, outputs, run reports and progress markers."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyloom.concurrency import map_concurrently
from tallyloom.session import is_single_process
from tallyloom.sources import filesystem

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It comes from ``spark.checkpoint.dir`` or the context and must be accessible to all executors.
    Only a single-process session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_all(**frames: DataFrame) -> dict[str, DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    spark = next(iter(frames.values())).sparkSession
    get_checkpoint_dir(spark)
    return dict(zip(frames, map_concurrently(spark, materialize, frames.values())))


class JobFolder:
    """A job's output directory: ``output_dir``, or a new one under the checkpoint directory.

    Jobs write only to named child paths, leaving other contents untouched.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.root = output_dir or filesystem.join(
            get_checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}"
        )

    def path(self, *names: str) -> str:
        """Return a path under this directory."""
        return filesystem.join(self.root, *names)

    def child(self, name: str) -> "JobFolder":
        """Return a subdirectory for related artifacts, such as a model and its encoding."""
        return JobFolder(self.spark, self.job, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return filesystem.exists(self.spark, self.path(name))

    def has_table(self, name: str) -> bool:
        """Return whether the named table was fully written, based on its ``_SUCCESS`` marker."""
        return self.has(f"{name}/_SUCCESS")

    def store(self, name: str, frame: DataFrame) -> DataFrame:
        """Overwrite the named Parquet table and read it back."""
        frame.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(frame.schema).parquet(self.path(name))

    def load(self, name: str) -> DataFrame:
        """Read a table written by :meth:`store`."""
        filesystem.require_paths(self.spark, [self.path(name)])
        return self.spark.read.parquet(self.path(name))

    def store_json(self, name: str, content: object) -> None:
        """Write a small JSON file, such as a model configuration."""
        text = json.dumps(content, ensure_ascii=False, indent=2)
        filesystem.write_text(self.spark, self.path(name), text)

    def load_json(self, name: str):
        """Read a file written by :meth:`store_json`."""
        filesystem.require_paths(self.spark, [self.path(name)])
        return json.loads(filesystem.read_text(self.spark, self.path(name)))

    def report(self, **metrics: object) -> None:
        """Log the figures of a run and keep them in ``<job>.report.json``."""
        for name, value in metrics.items():
            log.info("%s: %s = %s", self.job, name, value)
        self.store_json(f"{self.job}.report.json", metrics)

    def run_stages(self, stages: Mapping[str, Callable[[], object]]) -> None:
        """Run stages in order, resuming an interrupted run after its last completed stage.

        Once all stages have completed, the next call starts a new run from the first stage.
        """
        completed_runs = filesystem.glob(
            self.spark, self.path("_progress", "*", list(stages)[-1])
        )
        for name, stage in stages.items():
            marker = f"_progress/{len(completed_runs):06d}/{name}"
            if self.has(marker):
                log.info("%s: stage %s is already finished", self.job, name)
                continue
            stage()
            filesystem.write_text(self.spark, self.path(marker), "")
