"""Stored tables: Parquet directories addressed by path.

This is the only module that touches storage.  A table counts as present
once its ``_SUCCESS`` marker exists, checked through the Hadoop FileSystem
of the path, so the same code works on local disk, HDFS or an object store.

A table that the library writes lies in versions, ``<path>/_versions/<number>-<id>``,
each a plain Parquet directory.  The newest complete one is the table.  Nothing
is moved or changed in place, so readers see the old or the new version in full.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
VERSIONS = "_versions"
#: Rows that a task should hold at once, about, and the most parts that Spark deals rows to without holding them.
TASK_ROWS, MAX_PARTS = 500_000, 200


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_table(spark: SparkSession, data_dir: str, name: str, by: Sequence[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` for a job that sorts or groups whole rows.

    A scan task reads up to 128 MB of Parquet, which can be gigabytes once
    unpacked, and would hold it all.  So rows of a large table are first dealt
    to tasks of ``task_rows`` rows by the columns ``by``.
    """
    return spread(input_table(spark, data_dir, name), by, task_rows)


def spread(table: DataFrame, by: Sequence[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """Rows of a large stored table dealt to tasks of ``task_rows`` rows by the columns ``by``."""
    parts = min(MAX_PARTS, -(-table.count() // task_rows))
    return table.repartition(parts, *by) if parts > 1 else table


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions of the table at ``path``, oldest first."""
    fs, p = hadoop_path(spark, f"{path.rstrip('/')}/{VERSIONS}")
    found = fs.globStatus(p.suffix("/*/_SUCCESS")) or []
    return sorted(x.getPath().getParent().getName() for x in found)


def table_path(spark: SparkSession, path: str) -> str:
    """The plain Parquet directory that holds the current rows of a table, for
    readers outside this library."""
    path = path.rstrip("/")
    found = versions(spark, path)
    return f"{path}/{VERSIONS}/{found[-1]}" if found else path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed table is stored at ``path``.

    An empty or half-written directory does not count.
    """
    return path_exists(spark, f"{table_path(spark, path)}/_SUCCESS")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh temporary folder
    is taken and registered as the checkpoint directory; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the session's shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Scan the current rows of a stored table.

    ``mergeSchema`` lets a table that gained columns by appends read with the
    widest schema; older files read NULL in the new columns.
    """
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(table_path(spark, path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame that no longer depends on its inputs."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_if_absent(df: DataFrame, path: str) -> bool:
    """Create the table on the first run only; returns True if it wrote."""
    if table_exists(df.sparkSession, path):
        return False
    replace_table(df, path)
    return True


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back, for
    results that several steps use."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote in this run and needs no more."""
    _delete(spark, folder)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    It does so once nothing refers to them any more, but finds out only when the
    driver's garbage is collected, which can take half an hour."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


#: Versions that this process has written, by path; only these are ever deleted.
_written: dict[str, list[str]] = {}


class TableChanged(RuntimeError):
    """Another writer replaced the table meanwhile."""


def replace_table(df: DataFrame, path: str, notes: dict[str, DataFrame] | None = None) -> None:
    """Replace rows and schema of the table at ``path``.

    The rows become a new version, which is the table from the moment it is whole.  A
    write that fails or stops leaves the old version in place, also when ``df`` reads it.
    ``notes`` are small tables stored with the rows, in the same step (see :func:`read_note`).

    A write is taken back and raises :class:`TableChanged` if another one ended since
    it began.  The version before the new one stays for readers that still use it; still
    older ones are deleted if this process wrote them.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    before = versions(spark, path)
    name = f"{int(before[-1].split('-')[0]) + 1 if before else 1:09d}-{uuid.uuid4().hex[:12]}"
    new = f"{path}/{VERSIONS}/{name}"
    for title, note in (notes or {}).items():
        note.write.parquet(f"{new}/_notes/{title}")
    df.write.mode("append").parquet(new)  # its _SUCCESS marker comes last
    if set(versions(spark, path)) - {*before, name}:
        _delete(spark, new)
        raise TableChanged(f"{path} was replaced by another writer")
    own = _written.setdefault(path, [])
    own.append(name)
    while own[0] not in (name, before[-1] if before else name):
        _delete(spark, f"{path}/{VERSIONS}/{own.pop(0)}")


def _delete(spark: SparkSession, version: str) -> None:
    fs, p = hadoop_path(spark, version)
    fs.delete(p, True)


def read_note(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """A note stored with the current version of a table, if it has one."""
    note = f"{table_path(spark, path)}/_notes/{name}"
    return spark.read.parquet(note) if table_exists(spark, note) else None


def _schema_fields(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace rows but keep the stored schema.

    A write whose columns or types differ from the stored table is rejected.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = read_table(spark, path).schema
        if _schema_fields(stored) != _schema_fields(df.schema):
            raise ValueError(
                f"schema of write does not match stored table {path}: "
                f"{_schema_fields(df.schema)} != {_schema_fields(stored)}"
            )
    replace_table(df, path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows; new columns are allowed and read as NULL in old rows.

    A column whose type differs from the stored one is rejected, since
    Parquet would accept the conflicting files silently.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = {f.name: f.dataType for f in read_table(spark, path).schema.fields}
        for f in df.schema.fields:
            if f.name in stored and stored[f.name] != f.dataType:
                raise ValueError(
                    f"column {f.name} is {f.dataType.simpleString()}, "
                    f"stored as {stored[f.name].simpleString()}"
                )
        df.write.mode("append").parquet(table_path(spark, path))
    else:
        replace_table(df, path)


def sql_over_tables(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


__all__ = [
    "TableChanged",
    "append_table",
    "cut_lineage",
    "discard",
    "ensure_checkpoint_dir",
    "hadoop_path",
    "input_table",
    "overwrite_table",
    "path_exists",
    "read_note",
    "read_table",
    "release_shuffles",
    "replace_table",
    "shared_root",
    "spread",
    "spread_table",
    "sql_over_tables",
    "stored",
    "table_exists",
    "table_path",
    "work_dir",
    "write_if_absent",
]

