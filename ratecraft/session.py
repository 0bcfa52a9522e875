"""Session settings and the shared work folder that jobs write their tables to.

Every job in this package writes its durable intermediate tables (cleaned
ratings, parsed catalogue, split labels, effect tables, tuned parameters)
under one folder per run, inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Reliable checkpoints go to the same place, so
lineage can be cut and a lost executor only costs a recomputation of the
last stage.
"""

from __future__ import annotations

import itertools
import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Rows of the largest table that a bucket holds about, so that a task groups and joins them in memory.
BUCKET_ROWS = 1_000_000


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC calendar arithmetic and AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Tasks that write one bucket need not sort their rows by bucket first.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running these jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="ratecraft-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


class Workspace:
    """A run folder under the shared checkpoint folder.

    Tables are written once per name and read back, so later stages start
    from files instead of a long lineage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = prepare_session(spark)
        base = root or checkpoint_root(spark)
        self.path = f"{base.rstrip('/')}/ratecraft-run-{uuid.uuid4().hex}"
        self._stages = itertools.count(1)
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return the read-back table."""
        path = self.table_path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def write_dealt(self, df: DataFrame, name: str, by: str) -> DataFrame:
        """Write ``df`` in buckets of ``by`` and return the read-back table.

        All rows with one value of ``by`` lie in one bucket, so that grouping by
        it or joining on it does not shuffle them again. Rows that already lie
        together by ``by`` (see ``deal``) make few files.
        """
        table = f"{os.path.basename(self.path)}_{name}".replace("-", "_")
        df.write.mode("overwrite").format("parquet").option("path", self.table_path(name)).bucketBy(self._buckets, by).saveAsTable(table)
        return self.spark.table(table)

    def deal(self, df: DataFrame, by: str) -> DataFrame:
        """``df`` with its rows shuffled into the buckets of ``by``."""
        return df.repartition(self._buckets, by)

    def make_room(self, rows: int) -> None:
        """Deal into more buckets from now on, if tables of ``rows`` rows need them."""
        self._buckets = max(self._buckets, rows // BUCKET_ROWS + 1)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Cut lineage by writing ``df`` once to the shared folder and reading it back.

        An eager ``DataFrame.checkpoint`` would compute the plan twice (once to
        count, once to save); a Parquet write computes it once, and the files
        outlive any executor.
        """
        return self.write(df, f"stage-{next(self._stages):04d}")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    return candidate


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps at once, each submitting its own Spark jobs; results in order.

    Spark schedules jobs from several threads side by side, so branches of a
    plan that share nothing but their inputs keep the cluster busy together
    instead of one after the other. An error in any step is raised here.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
