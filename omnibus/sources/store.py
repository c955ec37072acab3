"""Result tables on shared storage.

Intermediate tables live under the folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder), and without
one in the warehouse folder. Named results that later applications find again
live in the warehouse folder. Nothing is written to a machine-local temporary
folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, or the warehouse folder when none is configured."""
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))


def named_output_dir(spark: SparkSession, name: str, *settings: object) -> str:
    """The warehouse folder of result ``name`` for these settings, the same in every application."""
    key = hashlib.sha256(repr(settings).encode()).hexdigest()[:12]
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "omnibus", f"{name}-{key}")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs of job ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), "omnibus", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite the Parquet table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is stored at ``path``; a store that cannot be read is an error."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed Parquet table is stored at ``path``."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def materialize(spark: SparkSession, compute, path: str, reuse: bool = False) -> DataFrame:
    """Store ``compute()`` as the named table at ``path`` and return it read back.

    With ``reuse`` and a stored table present, the stored table is returned
    and nothing is recomputed; otherwise the table is overwritten. Reading the
    written table back also cuts the lineage for later stages.
    """
    if not (reuse and table_exists(spark, path)):
        write_table(compute(), path)
    return spark.read.parquet(path)
