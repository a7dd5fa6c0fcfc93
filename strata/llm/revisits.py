"""Give WARC records of unmodified pages the content that they refer to.

A crawler that is told "304 Not Modified" stores a revisit record without a
body.  It is resolved by the latest earlier full response for the same
canonical URL, if the validators (ETag, Last-Modified) agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import work_dir

#: Headers of a 304 response that never replace stored ones: they describe its own message or connection.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
#: Seconds whose captures of one URL are searched together.
BUCKET_SECONDS = 3600


def header(headers: Column, name: str) -> Column:
    """The first value of a header, by its lower-case name."""
    return F.get(F.filter(headers, lambda x: x["name"] == name), 0)["value"]


def header_lines(block: Column) -> Column:
    """Name (in lower case) and value of each header line of ``block``; others are skipped."""
    lines = F.filter(F.split(block, "\r?\n"), lambda x: F.locate(":", x) > 1)
    return F.transform(lines, lambda x: F.struct(F.lower(F.trim(F.substring_index(x, ":", 1))).alias("name"), F.trim(F.substring(x, F.locate(":", x) + 1, F.length(x))).alias("value")))


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, user, default port, fragment and last slash,
    with its host in lower case and its query parameters sorted."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def parse_records(records: DataFrame) -> DataFrame:
    """Fields of WARC records, of which each row holds one as text in ``record``.

    A record is its own headers, a blank line, the HTTP headers, a blank line
    and the body; lines end in CR LF.  Missing parts are NULL or empty.
    """
    head = F.substring_index("record", "\r\n\r\n", 2)
    part = F.split("head", "\r\n\r\n", 2)
    return records.select(head.alias("head"), F.substring("record", F.length(head) + 5, F.lit(2**31 - 1)).alias("payload")).select(
        header_lines(F.get(part, 0)).alias("own"), F.get(part, 1).alias("http"), "payload").select(
        header("own", "warc-record-id").alias("record_id"), F.lower(header("own", "warc-type")).alias("record_type"), header("own", "warc-target-uri").alias("url"),
        F.try_to_timestamp(header("own", "warc-date")).alias("captured_at"), F.regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        header_lines(F.col("http")).alias("headers"), "payload")


def earlier_responses(captures: DataFrame, bucket_seconds: int) -> DataFrame:
    """``record_id`` of each revisit with ``source_id``, that of the latest full
    response captured before it (of equal times, the greatest id).

    Captures of a URL are searched by buckets of time; a small table tells what
    was latest before each bucket.  So no task gets all captures of a busy URL.
    """
    light = captures.where("key is not null and at is not null").select("record_id", "key", "at", "is_full", F.floor(F.col("at") / (bucket_seconds * 1_000_000)).alias("bucket"))
    own = F.when(F.col("is_full"), F.struct("at", "record_id"))
    before = light.groupBy("key", "bucket").agg(F.max(own).alias("latest")).select(
        "key", "bucket", F.max("latest").over(Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    inside = F.max(own).over(Window.partitionBy("key", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    return (
        light.withColumn("inside", inside).where("not is_full").join(before, ["key", "bucket"])
        .select("record_id", F.coalesce("inside", "before")["record_id"].alias("source_id")).dropDuplicates(["record_id"])
    )


def resolve_revisits(records: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row for each revisit record (type ``revisit``, status 304).

    ``outcome`` is "resolved"; "changed" if an ETag or else Last-Modified is on
    both sides and differs; "unchecked" if no validator is on both sides;
    "missing" without an earlier full response (status 200).  Resolved rows have
    the source's payload, and its headers with those that the 304 may update.
    ETags compare weakly.  Records without an id, URL or date match nothing.
    Repeated record ids count once; each revisit without an id has its own row.
    """
    spark, folder = records.sparkSession, work_dir(records.sparkSession, "captures")
    parse_records(records).withColumn("key", canonical_url(F.col("url"))).withColumn("at", F.unix_micros("captured_at")) \
        .withColumn("is_full", (F.col("record_type") == "response") & (F.col("status") == 200)) \
        .where(F.col("is_full") | ((F.col("record_type") == "revisit") & (F.col("status") == 304))) \
        .write.parquet(folder)
    parsed = spark.read.parquet(folder)
    revisits = parsed.where("not is_full").drop("payload", "is_full", "at", "key")
    revisits = revisits.where("record_id is not null").dropDuplicates(["record_id"]).unionByName(revisits.where("record_id is null"))
    sources = parsed.where("is_full").select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), "payload").dropDuplicates(["source_id"])
    joined = revisits.join(earlier_responses(parsed, bucket_seconds), "record_id", "left").join(sources, "source_id", "left")

    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    same = F.coalesce(tag("headers") == tag("stored"), header("headers", "last-modified") == header("stored", "last-modified"))
    outcome = F.when(F.col("source_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    update = F.filter("headers", lambda x: ~x["name"].isin(*KEPT_HEADERS))
    merged = F.concat(F.filter("stored", lambda x: ~F.exists(update, lambda y: y["name"] == x["name"])), update)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "source_id",
        F.when(resolved, 200).otherwise(F.col("status")).alias("status"), F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"))
