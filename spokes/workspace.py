"""Where jobs write their intermediate and final tables.

Jobs that materialize results (merged trip tables, report outputs, stream targets and
checkpoints) write below the shared folder that the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder so that concurrent or repeated
runs never see each other's files. Results stay; tables that only lead to them are kept in a
:class:`Scratch` and go once nothing reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/spokes/{job}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate tables of one run, in a fresh folder of their own.

    A table goes when ``release`` names it, and all go at the end of a ``with`` block, also
    after a failure. Tables that a returned DataFrame still has to read are left; Hadoop's file
    system deletes them when the session's process ends. Only the folder made here is ever
    deleted."""

    def __init__(self, spark: SparkSession, job: str):
        self.folder = run_folder(spark, job)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._path(self.folder))
        self._files.deleteOnExit(self._path(self.folder))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as the table ``name`` and read back."""
        return write_table(df, f"{self.folder}/{name}")

    def release(self, *names: str) -> None:
        """Deletes tables that nothing reads any more."""
        for name in names:
            self._files.delete(self._path(f"{self.folder}/{name}"), True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure) -> None:
        self._files.delete(self._path(self.folder), True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared folder and returns a DataFrame whose plan starts from those
    files, so lost executors never force a recompute of the whole history (iterative jobs).

    The files also tell Spark their real size. A checkpoint would carry on the size estimated for
    its plan, in which every join multiplies: over the rounds of an iteration, that number alone
    fills the driver's memory."""
    return Scratch(df.sparkSession, "step").write(df, "rows")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the table read back, so later
    steps start from the written files instead of recomputing ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
