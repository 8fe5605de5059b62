"""Session helpers: where jobs write their tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.talentflow.outputDir"


def output_root(spark: SparkSession) -> str:
    """Shared folder for published tables.

    ``spark.talentflow.outputDir`` wins; otherwise tables go under the
    session's warehouse folder, which a cluster points at shared storage.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = root.rstrip("/") + "/talentflow"
    return root.rstrip("/")


def source_key(base_dir: str) -> str:
    """Folder name for what is kept between runs about the tables in ``base_dir``."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    Jobs keep streaming checkpoints below it.  When the session names none
    (a bare local session), one is placed under the output root and set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        root = output_root(spark) + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write the rows as Parquet below the checkpoint folder and read them back.

    Several readers then share one computation and see the same rows, and a
    lost executor costs only the tasks it ran.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_session(app: str = "talentflow", cores: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    master = f"local[{cores}]" if cores else "local[*]"
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores or os.cpu_count() or 8))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Listing pages travel to Python in Arrow batches; a bounded batch
        # keeps the worker's memory bounded however large pages get.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
