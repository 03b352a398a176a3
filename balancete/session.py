"""Session-level helpers: table paths and the shared working folder.

Jobs that write put their output under the cluster's shared checkpoint folder,
`spark.checkpoint.dir`: exports and intermediate results in a new directory per
run, tables and progress that later runs build on in one folder per job and data.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Where it is unset and Spark runs in this one process (`local` master), a temporary folder takes its place.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        d = tempfile.mkdtemp(prefix="balancete-")
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh directory path for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/balancete/{job}/run-{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str, data_dir: str, table: str | None = None) -> str:
    """The folder in which a job over a data folder keeps its state from one run to the next.

    A job that remembers a table's files by their names names the table: when one of its files is replaced, removed or
    added, the folder is another one, and the job begins anew.
    """
    known = data_dir.rstrip("/") + (_file_versions(spark, f"{data_dir.rstrip('/')}/{table}.parquet") if table else "")
    return f"{shared_dir(spark)}/balancete/{job}/state-{hashlib.sha256(known.encode()).hexdigest()[:16]}"


def _file_versions(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of change of all files at a path."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


class Stored(NamedTuple):
    """An intermediate result that is written, so that a lost executor costs no recomputation, and its folder."""

    frame: DataFrame
    path: str

    def discard(self) -> None:
        """Delete the files; nothing may read `frame` afterwards."""
        fs, p = _fs(self.frame.sparkSession, self.path)
        fs.delete(p, True)


def store(df: DataFrame, job: str) -> Stored:
    """Write a result as Parquet into a new folder below the shared one and read it back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return Stored(df.sparkSession.read.schema(df.schema).parquet(path), path)


def store_by(df: DataFrame, job: str, key: str, parts: int) -> Stored:
    """Like `store`, with the rows dealt into `parts` by a hash of `key`: grouping or joining by it later doesn't move them again."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    name = f"spark_catalog.default.balancete_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(parts, key).option("path", path).saveAsTable(name)
    frame = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its entry in the catalogue; a table with a path of its own keeps its files
    return Stored(frame, path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_within(spark: SparkSession, folder: str, path: Column) -> Column:
    """The part of a file's full path that lies within a folder, however its file system is written."""
    fs, p = _fs(spark, folder)
    root = fs.makeQualified(p).toUri().getPath()
    return F.substr(path, F.locate(root, path) + len(root) + 1)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
