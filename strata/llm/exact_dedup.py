"""Find equal texts by naming their blocks with integers.

A text is cut into blocks of a fixed size.  Distinct blocks are sorted and
named by integers, then distinct pairs of neighbouring names are, and so on,
until each text has one name.  Two texts of as many blocks have one name only
if they are equal: content is compared at every step, never a hash alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import input_table, work_dir
from .words import left_join_by_id

BLOCK_BYTES = 4096
#: A key that holds more than this share of all rows is named from a broadcast table of at most 1 / HOT_SHARE such keys.
HOT_SHARE = 1 / 512


def name_rows(rows: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` with a column ``name`` in place of ``keys``: equal keys get one
    integer, different keys different ones.

    Rows are dealt out and sorted by key, and a key's name is the place at
    which its run begins.  Frequent keys, which would fill one task, are
    found by counting and named from a broadcast table.
    """
    mark = F.xxhash64(*keys)
    hot = [r[0] for r in rows.groupBy(mark.alias("mark")).count().where(F.col("count") > max(1000, total * HOT_SHARE)).select("mark").collect()]
    dealt = (
        rows.where(~mark.isin(hot)) if hot else rows
    ).repartition(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    named = dealt.withColumn("name", F.min("at").over(Window.partitionBy(*keys))).drop("at", *keys)
    if not hot:
        return named
    frequent = rows.where(mark.isin(hot))
    names = frequent.select(*keys).distinct().withColumn("name", -F.row_number().over(Window.orderBy(*keys)).cast("long"))
    return named.unionByName(frequent.join(F.broadcast(names), keys).drop(*keys))


def text_names(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``mark``, ``n_blocks`` and ``name`` for each distinct pair of
    a doc_id and a text; (n_blocks, name) are equal for equal texts only.

    ``texts`` has the columns doc_id and text (not NULL).  ``mark``, a hash of
    the text, tells rows apart that share a doc_id.
    """
    spark = texts.sparkSession
    folder = work_dir(spark, "text-names")
    data = F.col("text").cast("binary")
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / block_bytes)).cast("int")
    total, most = texts.agg(F.sum(count), F.max(count)).first()
    blocks = texts.select(
        "doc_id", F.xxhash64("text").alias("mark"), count.alias("n_blocks"),
        F.posexplode(F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))).alias("pos", "block"),
    )
    name_rows(blocks, ["block"], total or 0).write.parquet(f"{folder}/0")
    done, level, left = None, 0, most or 1
    while True:
        names = spark.read.parquet(f"{folder}/{level}")
        reach = 1 << level
        whole = names.where(F.col("n_blocks") <= reach).where(F.col("n_blocks") > reach // 2)
        done = whole if done is None else done.unionByName(whole)
        if left <= reach:
            return done.select("doc_id", "mark", "n_blocks", "name").distinct()
        pairs = (
            names.where(F.col("n_blocks") > reach)
            .groupBy("doc_id", "mark", "n_blocks", F.expr("pos div 2").cast("int").alias("pos"))
            .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"), F.max(F.when(F.col("pos") % 2 == 1, F.struct("name"))).alias("second"))
            .select("doc_id", "mark", "n_blocks", "pos", "first", F.col("second").isNull().alias("alone"), F.coalesce("second.name", F.lit(0)).alias("second"))
        )
        level += 1
        name_rows(pairs, ["first", "alone", "second"], total).write.parquet(f"{folder}/{level}")


def group_equal_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: the group of equal texts it is in, and its survivor.

    Columns: doc_id, keep_id (largest doc_id of the group), group_size, kept,
    text_sha256.  A NULL text counts as empty.  A missing doc_id is the
    smallest.  Rows that repeat a doc_id count each; all rows with the id that
    stays are marked kept.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names = text_names(texts, block_bytes).select(F.struct("doc_id", "mark").alias("doc_id"), "n_blocks", "name")
    rows = texts.select(F.struct("doc_id", F.xxhash64("text").alias("mark")).alias("doc_id"), F.unhex(F.sha2("text", 256)).alias("digest"))
    rows = left_join_by_id(rows, names)
    groups = rows.groupBy("n_blocks", "name").agg(F.max("doc_id.doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, ["n_blocks", "name"]).select(
        "doc_id.doc_id", "keep_id", "group_size", F.col("doc_id.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return group_equal_texts(input_table(spark, data_dir, "documents"))
