"""A keyed table kept as numbered Parquet snapshots, for idempotent upserts.

Each write produces a new snapshot folder ``v=<number>``; a snapshot counts
once Spark's job commit has written its ``_SUCCESS`` marker. Readers take the
newest committed snapshot. Writing the same number again (a batch replayed
after a failure) replaces that snapshot, so a replay repeats nothing as long
as the merge it writes is deterministic.

Old snapshots are left in place for time travel and for readers still on
them; retention is an operational choice outside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablefit.storage import list_dirs, path_exists


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _dir(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def versions(self) -> list[int]:
        """Committed snapshot numbers, ascending."""
        found = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, schema: StructType | None = None, before: int | None = None) -> DataFrame | None:
        """Newest committed snapshot (older than ``before`` if given); an empty frame of
        ``schema``, or None, when there is none."""
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._dir(v))

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as snapshot ``version``, replacing an earlier attempt at it."""
        df.write.mode("overwrite").parquet(self._dir(version))
