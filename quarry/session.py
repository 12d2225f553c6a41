"""Session helpers: where jobs keep the intermediate tables they write.

Jobs that write intermediate results (exported files, batch stores, stream
checkpoints, lineage cuts) put them under the session's checkpoint folder,
``spark.checkpoint.dir``, which on a cluster names shared storage every
executor can reach.  A folder is only invented when the session has none and
runs in local mode, as in tests and single-machine runs.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    On a cluster an unset ``spark.checkpoint.dir`` is an error: a folder on the
    driver's local disk would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} to a shared folder; jobs write intermediate tables there."
            )
        configured = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """The folder in which job ``name`` keeps its progress over ``inputs``, the same in every session.

    Only ``spark.checkpoint.dir`` outlives a session; without it the folder is
    the session's own.
    """
    base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/quarry/{name}-{hashlib.md5(repr(inputs).encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return a plan reading it.

    Used where a result feeds several later steps (a count, a model fit and
    a scoring pass) and must neither be recomputed nor come out differently,
    and where lineage would otherwise grow long.  Unlike an eager
    ``Dataset.checkpoint`` of an unpersisted plan, this computes ``df`` once,
    and the re-read table gives adaptive execution real file sizes.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def side_by_side(run: Callable[[T], R], inputs: Iterable[T], threads: int = 4) -> list[R]:
    """``run`` on each input, several at a time: iterations of one small fit leave most of a cluster idle."""
    with ThreadPool(threads) as pool:
        return pool.map(run, inputs)


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Functions passed to ``applyInPandas`` and friends are normally pickled
    by reference, which needs this package installed on every executor.
    Pickling the module's functions by value lets a job run wherever the
    session's driver can import the package.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass  # already registered
