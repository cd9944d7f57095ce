"""Where jobs write: the shared folder that the session names.

Written tables and checkpoints go below ``spark.checkpoint.dir``, or below
``spark.sql.warehouse.dir`` (which every session has) where that is unset.
The rule is the same for every master; on a cluster both settings must name
storage that all executors reach.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "mercato"
#: Partition column of tables stored in buckets of their key.
PARTITION_COLUMN = "key_bucket"


def shared_root(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, else of ``spark.sql.warehouse.dir``."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def stable_dir(spark: SparkSession, job: str, source: str) -> str:
    """A fixed output folder for ``job`` over ``source``: reruns replace it."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return _join(shared_root(spark), APP_FOLDER, job, digest)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return _join(shared_root(spark), APP_FOLDER, job, uuid.uuid4().hex)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new Parquet table below the shared folder and read back.

    Cuts the plan's lineage: later steps read the table, so a lost executor
    costs no recomputation of what came before, and the rows stay the same
    however often they are read.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Successive:
    """A table that a loop writes anew in each round, from the one before; only the newest stays."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._round = spark, fresh_dir(spark, name), 0

    def _path(self, number: int) -> str:
        return _join(self._folder, str(number))

    def write(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back; the table that the last call returned is removed."""
        path = self._path(self._round)
        df.write.parquet(path)
        if self._round:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(self._path(self._round - 1))
            old.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(old, True)
        self._round += 1
        return self._spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table without its bucket column."""
    df = spark.read.parquet(path)
    return df.drop(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else df
