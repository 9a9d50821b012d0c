"""Written stage tables: cut long lineages and let stopped runs resume.

A :class:`Workspace` is a folder in shared storage (by default under the
session's ``spark.checkpoint.dir``).  Each stage is written as Parquet into
its own attempt sub-folder and read back, so later stages scan a small
written table instead of re-deriving it, and the data survives executor
loss.  A stage with a committed attempt (``_SUCCESS`` marker) is reused when
the same workspace is opened again; nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from variantlab.session import new_run_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write into ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def finished_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of complete outputs of :func:`write_once`, one for each folder that
    matches ``pattern``; what stopped runs left behind is passed over."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/attempt=*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    attempts = sorted(str(s.getPath().getParent().toString()) for s in found or [])
    return list({a.rpartition("/")[0]: a for a in reversed(attempts)}.values())


def write_once(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` below ``path`` unless a finished write is there; returns the
    folder that holds it.  Each try has a folder of its own, so a run that was
    stopped while writing neither blocks the next one nor counts."""
    done = finished_attempts(spark, path)
    if done:
        return done[0]
    target = f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*(partition_by or [])).format(fmt).save(target)
    return target


class Workspace:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Workspace":
        return cls(spark, new_run_dir(spark, job))

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def committed(self, name: str) -> str | None:
        """Path of a complete attempt of stage ``name``, if any."""
        fs, pattern = self._fs(f"{self.root}/{name}/*/_SUCCESS")
        found = fs.globStatus(pattern)
        if not found:
            return None
        paths = sorted(str(s.getPath().getParent().toString()) for s in found)
        return paths[0]

    def table(self, name: str) -> DataFrame:
        path = self.committed(name)
        if path is None:
            raise FileNotFoundError(f"stage {name} has not been written in {self.root}")
        return self.spark.read.parquet(path)

    def materialize(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as stage ``name`` unless already committed; read it back."""
        path = self.committed(name)
        if path is None:
            path = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return self.spark.read.parquet(path)
