"""Where jobs write their tables.

Jobs that persist results write under the cluster's shared checkpoint folder,
read from the session's ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so runs never overwrite each other and nothing is deleted.  Only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="edgescore-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/edgescore/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Reading back cuts the lineage: later steps and retries start from the
    written files instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_keyed_table(df: DataFrame, path: str, key: str) -> DataFrame:
    """``write_table`` with the rows dealt by ``key``, so that grouping or joining by it moves none of them again.

    Spark reads such tables through its catalog; the entry goes at once, the files stay.
    """
    spark = df.sparkSession
    name = f"edgescore_{uuid.uuid4().hex}"
    (df.write.mode("errorifexists").format("parquet").option("path", path)
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name))
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return written
