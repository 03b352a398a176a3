"""Writers: ';'-separated UTF-8 CSV with compressed copies, and versioned Parquet tables.

A versioned table is a folder of immutable version directories plus a small
pointer file naming the current one. Publishing a version is one write of
the pointer, so readers never see a half-written table, and a failed load
leaves the previous version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from balancete.session import _fs, list_dirs, path_exists

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write `df` as ';'-separated CSV with a header; dot decimals, null as empty, '"' doubled in quotes."""
    w = df.write.mode("errorifexists").options(**CSV_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a file written by `write_csv` with the same options and an explicit schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a new Parquet table and return it as written."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv_twice(df: DataFrame, path: str) -> None:
    """Write `<path>.csv` and a compressed copy, `<path>.csv.gz`."""
    write_csv(df, f"{path}.csv")
    write_csv(df, f"{path}.csv.gz", compression="gzip")


POINTER = "_CURRENT"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file of one line."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The line of such a file, or None if there is no file."""
    if not path_exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


class VersionedTable:
    """A Parquet table published by pointer; every write goes to a new version directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def stage(self, df: DataFrame, partition_by: list[str] | None = None, label: str = "") -> str:
        """Write a new, unpublished version and return its path."""
        path = f"{self.root}/v-{label}{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def publish(self, version_path: str) -> None:
        write_text(self.spark, f"{self.root}/{POINTER}", version_path)

    def current(self) -> str | None:
        return read_text(self.spark, f"{self.root}/{POINTER}")

    def read(self) -> DataFrame:
        v = self.current()
        if v is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.option("basePath", v).parquet(v)


class BatchVersions:
    """Per-micro-batch versions of a table, for idempotent streaming upserts.

    Batch n writes `b<n>-<uuid>`; the state before batch n is the complete
    version of the highest batch below n. A batch replayed after a restart
    therefore starts from the same state and writes the same rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self) -> list[tuple[int, str]]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("b") and "-" in name and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append((int(name[1:].split("-")[0]), f"{self.root}/{name}"))
        return sorted(out)

    def before(self, batch_id: int) -> str | None:
        c = [p for b, p in self._complete() if b < batch_id]
        return c[-1] if c else None

    def latest(self) -> str | None:
        c = self._complete()
        return c[-1][1] if c else None

    def each(self) -> list[str]:
        """One complete version of every batch."""
        return list(dict(self._complete()).values())

    def write(self, df: DataFrame, batch_id: int) -> str:
        path = f"{self.root}/b{batch_id:010d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path
