"""Scratch space on the cluster's shared storage, for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hireloom.support.files import locate

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hireloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below ``spark.checkpoint.dir``.

    All paths of one Spark application share a parent folder, which can be dropped once the
    application has ended. Only a local session falls back to a folder of the machine.
    """
    application = spark.sparkContext.applicationId
    parent = (
        _temporary_folder.get()
        or f"{_get_checkpoint_dir(spark)}/hireloom-{application}"
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Put the scratch results of a block into a new folder, and remove that folder afterwards.

    This is for work whose results are stored elsewhere by then, such as one micro-batch.
    """
    folder = new_scratch_path(spark, "temporary")
    file_system, location = locate(spark, folder)
    file_system.mkdirs(location)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        file_system.delete(location, True)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute the rows once into a new Parquet table, by default in scratch space, and read it.

    This cuts the lineage in a way that survives lost executors, and gives later steps column
    pruning and a true size to plan their joins with.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stores_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job on a table run at once, store its result and drop its intermediate tables."""

    @wraps(job)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, job.__name__.strip("_"))
        with temporary_scratch(rows.sparkSession):
            return materialize(job(rows, *args, **kwargs), path)

    return run
