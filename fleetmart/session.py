"""Session settings the jobs are tuned for, and the shared work folder.

The jobs never create a SparkSession themselves; the caller owns it.  These
helpers exist for entry points and tests that need one, and for jobs that
must write intermediate tables somewhere every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs assume.  Time zone UTC makes window bounds and extracts
# independent of the machine; ANSI mode makes malformed casts fail loudly, so
# every lenient parse in the library is an explicit ``try_`` form.  AQE
# coalesces small shuffles, splits skewed join partitions and turns a
# sort-merge join into a broadcast join only when the runtime size of the
# smaller side is below the broadcast threshold.  Streaming state lives in
# RocksDB (off the JVM heap, spilled to local disk and checkpointed), which
# keeps memory bounded when a long complete-mode run accumulates windows; the
# provider is fixed by a query's first run on a checkpoint.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "fleetmart",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # A reused session keeps its startup settings, static SQL settings among them;
    # the others can still be applied at runtime.
    for key, value in conf.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage by writing a table, or that keep streaming
    checkpoints, write below this folder so that every executor and a restarted
    driver see the same files.  Raises when the session names no such folder:
    a machine-local fallback would break on a cluster.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        found = None
    if not found:
        try:
            found = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            found = None
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for the "
            "session before running jobs that write intermediate tables"
        )
    return str(found).rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/fleetmart/{label}-{uuid.uuid4().hex[:12]}"


def run_together(actions: list[Callable[[], object]]) -> None:
    """Run independent Spark actions at the same time.

    Each action is its own Spark job; submitting them from separate driver
    threads lets the scheduler run their tasks side by side instead of
    leaving executors idle while a small job finishes.  The first failure is
    raised after all actions end.  The threads belong to the caller's job group, so
    that cancelling it, as stopping a stream does, also cancels their jobs.
    """
    target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(target(action)) for action in actions]
        for future in futures:
            future.result()
