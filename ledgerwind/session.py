"""SparkSession configuration and the shared directory for checkpoints and temporary files."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This data compresses 10x or more in files and shuffles, so byte sizes underestimate the work per task.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches rerun many small plans, so keep codegen cheap and avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs.

    ``DEFAULT_SETTINGS`` apply only to keys not set by ``settings``, spark-submit or the cluster defaults.
    """
    overrides = list(
        {**(settings or {}), **({"spark.master": master} if master else {})}.items()
    )
    # SparkConf only picks up spark-submit settings once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName("ledgerwind").getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Override a Spark default on any session, unless the key has been set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerwind-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def bytes_per_micro_batch(spark: SparkSession) -> int:
    """Return the maximum input size of a streaming micro-batch: 1 GiB per core."""
    return spark.sparkContext.defaultParallelism << 30


@contextmanager
def meanwhile(
    spark: SparkSession, job: Callable[..., object], *args: object
) -> Iterator[None]:
    """Run a background job, such as a quarantine write, concurrently with the ``with`` block. Both must succeed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job), *args)
        yield
        future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
