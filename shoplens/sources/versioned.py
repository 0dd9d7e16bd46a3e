"""Versioned, bucketed Parquet tables with atomic publication.

Rows are hashed on the key into a fixed number of buckets. A version is a manifest naming,
for every bucket, the folder that holds its current files. A refresh writes only the buckets
it touches into a new folder and then publishes a new manifest that points the untouched
buckets at their old folders. Readers always follow the newest manifest, which is written
last and under a name of its own, so they never see a half-written version. The manifest
also records the last applied batch, which makes replaying a batch harmless.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"


class VersionedTable:
    """A keyed table under ``root`` written in buckets and published by manifest."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id", buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets

    # -- file system access through the session's Hadoop configuration -------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def _versions(self) -> list[int]:
        fs = self._fs()
        d = self._path(self._manifest_dir())
        if not fs.exists(d):
            return []
        out = []
        for st in fs.listStatus(d):
            name = st.getPath().getName()
            if name.startswith("v") and name.endswith(".json"):
                out.append(int(name[1:-5]))
        return sorted(out)

    def manifest(self) -> dict | None:
        """The newest published manifest, or None before the first publication."""
        versions = self._versions()
        if not versions:
            return None
        fs = self._fs()
        stream = fs.open(self._path(f"{self._manifest_dir()}/v{versions[-1]:08d}.json"))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def _publish(self, manifest: dict) -> None:
        fs = self._fs()
        version = manifest["version"]
        final = self._path(f"{self._manifest_dir()}/v{version:08d}.json")
        tmp = self._path(f"{self._manifest_dir()}/.v{version:08d}.json.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"could not publish version {version} of {self.root}")

    # -- reading ----------------------------------------------------------------------------
    def read(self) -> DataFrame:
        """The published rows; an empty frame before the first publication."""
        m = self.manifest()
        paths = sorted(set(m["buckets"].values())) if m else []
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        full = [f"{self.root}/{p}" for p in paths]
        return self.spark.read.schema(self.schema).parquet(*full).select(*self.schema.fieldNames())

    def last_batch(self) -> int:
        m = self.manifest()
        return int(m.get("batch", -1)) if m else -1

    def bucket_of(self, key_col: str | None = None):
        return F.pmod(F.xxhash64(F.col(key_col or self.key)), F.lit(self.buckets)).cast("int")

    # -- writing ----------------------------------------------------------------------------
    def _write_buckets(self, rows: DataFrame, version: int, cluster: bool) -> dict[str, str]:
        # A name of its own for every attempt: what a failed one left behind is in no one's way.
        folder = f"data/v{version:08d}-{uuid.uuid4().hex}"
        out = rows.select(*self.schema.fieldNames()).withColumn(BUCKET, self.bucket_of())
        # A refresh touches few rows: one task per bucket keeps files few. A full write keeps
        # its partitioning and sorts by bucket, so no single task receives a whole bucket.
        out = out.repartition(BUCKET) if cluster else out.sortWithinPartitions(BUCKET)
        out.write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
        fs = self._fs()
        written = {}
        base = self._path(f"{self.root}/{folder}")
        for st in fs.listStatus(base):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{BUCKET}="):
                written[name.split("=", 1)[1]] = f"{folder}/{name}"
        return written

    def replace_all(self, rows: DataFrame, batch: int | None = None) -> int:
        """Publish ``rows`` as the whole table; the old version stays readable until then."""
        old = self.manifest()
        version = (old["version"] + 1) if old else 1
        buckets = self._write_buckets(rows, version, cluster=False)
        self._publish({"version": version, "buckets": buckets, "batch": batch if batch is not None else -1})
        return version

    def replace_buckets(self, rows: DataFrame, touched: list[int], batch: int | None = None) -> int:
        """Publish ``rows`` as the full content of the ``touched`` buckets; others stay.

        ``rows`` must hold every row that the touched buckets should contain afterwards. A
        touched bucket with no rows becomes empty.
        """
        old = self.manifest() or {"version": 0, "buckets": {}, "batch": -1}
        version = old["version"] + 1
        buckets = {b: p for b, p in old["buckets"].items() if int(b) not in set(touched)}
        buckets.update(self._write_buckets(rows, version, cluster=True))
        self._publish({"version": version, "buckets": buckets, "batch": batch if batch is not None else old.get("batch", -1)})
        return version

    def read_buckets(self, touched: list[int]) -> DataFrame:
        """Rows of the given buckets only."""
        m = self.manifest()
        if not m:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{p}" for b, p in m["buckets"].items() if int(b) in set(touched)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())


def touched_buckets(keys: DataFrame, table: VersionedTable, key_col: str = "id") -> list[int]:
    """Distinct bucket numbers of some keys; at most ``table.buckets`` values reach the driver."""
    return sorted(r[0] for r in keys.select(table.bucket_of(key_col).alias("b")).distinct().collect())


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a whole table to a new folder and return it read back with the same schema."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
