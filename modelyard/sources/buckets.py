"""Tables kept in key buckets, so that a small change rewrites only the buckets it touches.

A table lives under one root.  Every change writes a new folder with the rows of the touched buckets, then
publishes a small manifest that names each bucket's folder.  Readers follow the newest manifest, so a job that
stops halfway leaves the table as it was, and the files of all other buckets stay in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.session import fs_list, latest_version, publish_version

_BUCKET = "_bucket"


class BucketedTable:
    """Rows under ``root``, dealt by a hash of ``key`` over ``buckets`` folders.

    The number of buckets is fixed when the table is first written; size it so that one bucket's rows suit a few tasks.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self._buckets = spark, root.rstrip("/"), key, buckets

    def _manifest(self) -> dict | None:
        _, text = latest_version(self.spark, f"{self.root}/_manifests")
        return json.loads(text) if text else None

    @property
    def buckets(self) -> int:
        held = self._manifest()
        return held["buckets"] if held else self._buckets

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that hold a key of ``rows``; at most as many numbers as the table has buckets."""
        return sorted(r[0] for r in rows.select(self.bucket_of()).distinct().collect())

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None before the first write."""
        held = self._manifest()
        if held is None:
            return None
        wanted = held["folders"].items() if buckets is None else [(str(b), held["folders"].get(str(b))) for b in buckets]
        paths = [f"{self.root}/{folder}/{_BUCKET}={b}" for b, folder in wanted if folder]
        schema = StructType.fromJson(held["schema"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, buckets: Sequence[int]) -> None:
        """Make ``rows`` the whole content of ``buckets``; all other buckets keep their files."""
        held = self._manifest() or {"buckets": self.buckets, "folders": {}}
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        # Rebalancing joins small buckets into one task and splits large ones over several files.
        dealt = rows.withColumn(_BUCKET, self.bucket_of()).hint("rebalance", _BUCKET)
        dealt.write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}")
        written = {name.split("=")[1] for name in fs_list(self.spark, f"{self.root}/{folder}") if name.startswith(f"{_BUCKET}=")}
        kept = {b: f for b, f in held["folders"].items() if int(b) not in set(buckets)}
        manifest = {"buckets": held["buckets"], "schema": rows.schema.jsonValue(), "folders": kept | dict.fromkeys(written, folder)}
        publish_version(self.spark, f"{self.root}/_manifests", json.dumps(manifest))
