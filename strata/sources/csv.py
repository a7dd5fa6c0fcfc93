"""Delivered CSV files as raw sale lines.

Files of one feed differ in header: column order, case, padding and extra
columns vary.  A CSV schema binds by position, so all files are read in one
scan with an all-text schema of numbered columns, and each field is taken
from the place that the normalised header of its file gives it.  Every value
stays raw text: an empty unquoted field is NULL, an empty quoted one the
empty string, and padding is kept.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import retail
from ..operators.headers import normalize_name
from ..operators.ingest import add_source_file
from . import tables

# Text no delivered field holds; see read_delivered_files.
NULL_MARKER = "\u0000"
# The root of a file system, at the start of an absolute path.
ROOT = re.compile(r"(?:[A-Za-z][\w+.-]*:(?://[^/]+)?)?/")


def read_csv(spark: SparkSession, path, schema: StructType | None = None) -> DataFrame:
    """CSV with a header line; types inferred unless a schema is given
    (which skips the inference pass and binds columns by position)."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_batch(spark: SparkSession, incremental: str, fallback: str, schema: StructType | None = None) -> DataFrame:
    """The incremental file if it exists, otherwise the full file."""
    path = incremental if tables.path_exists(spark, incremental) else fallback
    return read_csv(spark, path, schema)


def read_delivered_files(spark: SparkSession, deliveries: DataFrame) -> DataFrame:
    """Lines of delivered files in the feed's columns, raw text.

    ``deliveries`` has one row per delivered file: ``file_id``, ``path``
    and ``header_text`` (the file's header line).  Files whose header lacks
    a required column or repeats a name cannot be mapped and are left out;
    the header check reports them.  Columns a file lacks (such as
    ``store_code``) are NULL.
    """
    fields = [c for c in retail.FEED_COLUMNS if c != "file_id"]
    qualify = _qualifier(spark)
    layouts, paths, found, width = {}, [], [], 0
    for file_id, path, header in deliveries.select("file_id", "path", "header_text").collect():
        if header not in layouts:
            names = [normalize_name(n) for n in header.split(",")]
            mappable = len(set(names)) == len(names) and all(c in names for c in retail.REQUIRED_COLUMNS)
            layouts[header] = [names.index(c) if c in names else None for c in fields] if mappable else None
            width = max(width, len(names))
        if layouts[header]:
            paths.append(path)
            found.append((qualify(path), file_id, layouts[header]))
    if not found:
        cols = ", ".join(f"{c} string" for c in retail.BUSINESS_FIELDS)
        return spark.createDataFrame([], f"transaction_id bigint, file_id bigint, {cols}, store_code string")
    by_path = spark.createDataFrame(found, "_path string, file_id long, _places array<int>")
    # One column more than any file has, and never read: Spark then takes the other
    # columns by position and does not treat the lines of narrower files as malformed.
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(width + 1)])
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        # An empty unquoted field reads as this marker and so as NULL,
        # while an empty quoted field stays the empty string.
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .schema(schema)
        .csv(paths)
    )
    values = F.array(*[F.col(f"_c{i}") for i in range(width)])
    lines = add_source_file(raw, "_path").join(F.broadcast(by_path), "_path")
    value = {c: F.get(values, F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(fields)}
    return lines.select(
        value["transaction_id"].try_cast("long").alias("transaction_id"),
        "file_id",
        *[value[c] for c in retail.BUSINESS_FIELDS],
        value["store_code"],
    )


def _qualifier(spark: SparkSession):
    """Paths in the form in which Spark reports them, with their file system.

    Hadoop is asked once for each file system, and for a path of its own only
    where that is relative or not in its shortest form."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    roots = {}

    def ask(path: str) -> str:
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).makeQualified(p).toString()

    def qualify(path: str) -> str:
        root = ROOT.match(path)
        if not root or {"", ".", ".."} & set(path[root.end():].split("/")):
            return ask(path)
        if root[0] not in roots:
            roots[root[0]] = ask(root[0])
        return roots[root[0]] + path[root.end():]

    return qualify
