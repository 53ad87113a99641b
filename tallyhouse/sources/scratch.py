"""Working storage that outlives a lost executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.sources.files import HadoopFolder, write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, one is created in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise TallyhouseError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share."
            )
        checkpoint_dir = _create_temp_dir(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that lasts until the application exits."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark))


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and observe a sum in the same pass. Task retries can only inflate it."""
    observation = Observation()
    checkpointed_df = pin(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def stored(df: DataFrame) -> DataFrame:
    """Like ``pin``, but materialize as Parquet, which is smaller, columnar and of known size."""
    return write_table(df, f"{create_scratch_dir(df.sparkSession)}/table")


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but delete the table on exit so long-running jobs do not leak storage."""
    path = _generate_unique_path(get_checkpoint_dir(df.sparkSession))
    with HadoopFolder(df.sparkSession, path).made_meanwhile():
        yield write_table(df, f"{path}/table")


def _generate_unique_path(parent: str) -> str:
    return f"{parent}/tallyhouse-{uuid.uuid4().hex}"


def _create_temp_dir(spark: SparkSession, parent: str) -> str:
    path = _generate_unique_path(parent)
    HadoopFolder(spark, path).make_temporary()
    return path
