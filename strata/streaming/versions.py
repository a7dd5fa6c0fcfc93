"""Batch-keyed table versions for exactly-once micro-batch commits.

Micro-batch N reads the newest complete version older than N and writes
version N in full.  Spark replays a batch after a failure with the same id,
so a replay overwrites version N with the same rows: each batch's effect is
committed exactly once, and readers only ever see complete versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables

_PREFIX = "v="


class VersionedTable:
    """A table stored as ``<root>/v=<batch id>`` versions."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._made: list[int] = []

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{batch_id:012d}"

    def _versions(self) -> list[int]:
        fs, p = tables.hadoop_path(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith(_PREFIX) and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def latest(self, before: int | None = None) -> str | None:
        vs = [v for v in self._versions() if before is None or v < before]
        return self.path(vs[-1]) if vs else None

    def read_latest(self, before: int | None = None, default: str | None = None) -> DataFrame | None:
        p = self.latest(before) or default
        return tables.read_table(self.spark, p) if p else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))
        if batch_id not in self._made:
            self._made.append(batch_id)
        # Remove only versions this object wrote, beyond the newest ``keep``.
        while len(self._made) > self.keep:
            old = self._made.pop(0)
            fs, p = tables.hadoop_path(self.spark, self.path(old))
            fs.delete(p, True)
