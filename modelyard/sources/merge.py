"""Merging load batches and change feeds into current tables.

All merges are order-independent and idempotent, so a batch can be re-applied
after a stop without losing or doubling anything:

* ``merge_current``: one current row per key out of loads that hold late rows,
  corrections and exact re-sends; a stored row is replaced only by a load that
  wins by the rule.  A side table of row digests counts the distinct versions.
* ``apply_changes``: field-level upserts from JSON messages; each field keeps
  the value of the latest message (by sent time, then message id) that carries
  it, and a log of applied message ids makes re-delivery a no-op.

* ``HistoryTable``: all past states of a key with the time in which each was valid; late
  loads are put in their place.

State is kept in key buckets (``sources.buckets``), of which a batch rewrites only those it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from modelyard.session import materialize
from modelyard.sources.buckets import BucketedTable


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of the row's JSON text: equal digests mean equal rows.

    Timestamps enter as microseconds, since JSON text would cut them to milliseconds.
    """
    exact = [F.unix_micros(F.col(c)).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


# ------------------------------------------------------------------ current rows

def merge_current(stored: DataFrame | None, versions: DataFrame | None, loads: DataFrame, key: str,
                  order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """New (current, versions) from stored state and a batch of loads.

    ``order`` ranks a key's rows, best first; the row digest breaks remaining ties.
    """
    cols = loads.columns
    incoming = loads.withColumn("_digest", row_digest(loads))
    new_versions = incoming.select(key, "_digest").distinct()
    if versions is not None:
        new_versions = versions.select(key, "_digest").unionByName(new_versions).distinct()
    candidates = incoming.select(*cols, "_digest")
    if stored is not None:
        candidates = stored.select(*cols, "_digest").unionByName(candidates)
    w = Window.partitionBy(key).orderBy(*order, F.col("_digest").asc())
    best = candidates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    counts = new_versions.groupBy(key).agg(F.count(F.lit(1)).alias("n_versions"))
    current = best.join(counts, key, "left")
    return current.select(*cols, "_digest", "n_versions"), new_versions


class CurrentTable:
    """A current-row table under ``root`` (``root/current``, ``root/versions``), merged bucket by bucket."""

    def __init__(self, spark: SparkSession, root: str, key: str, order: Sequence[Column]):
        self.key, self.order = key, list(order)
        self.current = BucketedTable(spark, f"{root.rstrip('/')}/current", key)
        self.versions = BucketedTable(spark, f"{root.rstrip('/')}/versions", key)

    def read(self) -> DataFrame | None:
        rows = self.current.read()
        return None if rows is None else rows.drop("_digest")

    def merge(self, loads: DataFrame) -> DataFrame:
        """Merge a batch of loads; only buckets for which it brings a new version are read as a whole and rewritten."""
        touched = self.current.touched(loads)
        known = self.versions.read(touched)
        if known is not None:
            fresh = loads.select(self.key, row_digest(loads).alias("_digest")).join(known, [self.key, "_digest"], "left_anti")
            touched = self.current.touched(fresh)
            if not touched:
                return self.read()
            loads, known = loads.filter(self.current.bucket_of().isin(touched)), self.versions.read(touched)
        current, versions = merge_current(self.current.read(touched), known, loads, self.key, self.order)
        # Versions count as merged, so they are stored last: a merge that stopped before can simply be repeated.
        self.current.replace(current, touched)
        self.versions.replace(versions, touched)
        return self.read()


# ------------------------------------------------------------------ history

class HistoryTable:
    """Every past state of a key, with the time in which it was valid.

    ``root/loads`` keeps the load that counts for each key and load time; ``root/history`` holds the versions made
    from them.  A late load is put in its place, and the versions of its buckets are made anew, so the order in which
    loads arrive doesn't matter and repeating one changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, tracked: Sequence[str], order: Sequence[Column],
                 loaded: str = "loaded_at"):
        self.key, self.tracked, self.order, self.loaded = key, list(tracked), list(order), loaded
        self.loads = BucketedTable(spark, f"{root.rstrip('/')}/loads", key)
        self.history = BucketedTable(spark, f"{root.rstrip('/')}/history", key)

    def merge(self, loads: DataFrame) -> DataFrame:
        touched = self.loads.touched(loads)
        stored = self.loads.read(touched)
        rows = loads if stored is None else stored.unionByName(loads)
        same_time = Window.partitionBy(self.key, self.loaded).orderBy(*self.order)
        counted = rows.withColumn("_rn", F.row_number().over(same_time)).filter("_rn = 1").drop("_rn")
        self.loads.replace(counted, touched)
        self.history.replace(versions_of(self.loads.read(touched), self.key, self.tracked, self.loaded), touched)
        return self.history.read()


def versions_of(loads: DataFrame, key: str, tracked: Sequence[str], loaded: str = "loaded_at") -> DataFrame:
    """A new version for each load that differs from the one before in a tracked column (null equals null).

    ``loads`` has one row per key and load time.  Columns: key, version (from 1), the tracked ones, valid_from, valid_to
    (null for the last version) and is_current.
    """
    in_time = Window.partitionBy(key).orderBy(loaded)
    state = F.struct(*tracked)
    opened = (loads.select(key, *tracked, loaded, F.lag(state).over(in_time).alias("_before"), F.row_number().over(in_time).alias("_n"))
              .filter((F.col("_n") == 1) | ~state.eqNullSafe(F.col("_before"))))
    until = F.lead(loaded).over(in_time)
    return opened.select(key, F.row_number().over(in_time).alias("version"), *tracked, F.col(loaded).alias("valid_from"),
                         until.alias("valid_to"), until.isNull().alias("is_current"))


# ------------------------------------------------------------------ JSON change feed

# Fields carried by change messages, with their types and stored column names.
CHANGE_FIELDS: list[tuple[str, str, object]] = [
    ("status", "status", StringType()),
    ("limit", "limit", DoubleType()),
    ("city", "city", StringType()),
    ("phone_verified", "phone_verified", BooleanType()),
    ("segment", "segment", LongType()),
    ("notes", "notes", StringType()),
    ("address.zip", "address_zip", StringType()),
    ("tags", "tags", ArrayType(StringType())),
]

CHANGE_SCHEMA = StructType([StructField(k, t) for k, _, t in CHANGE_FIELDS])


def parse_messages(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per message id with parsed fields and key presence; non-objects quarantined."""
    msgs = feed.dropDuplicates(["change_id"])
    keys = F.json_object_keys(F.col("raw_data"))
    tagged = msgs.withColumn("_keys", keys)
    bad = tagged.filter(F.col("_keys").isNull()).select(
        "change_id", "item_id", "sent_at", "raw_data", F.lit("not a JSON object").alias("reason"))
    good = tagged.filter(F.col("_keys").isNotNull()).withColumn(
        "_v", F.from_json(F.col("raw_data"), CHANGE_SCHEMA, {"mode": "PERMISSIVE"}))
    return good, bad


def _stamp() -> Column:
    return F.struct(F.col("sent_at"), F.col("change_id"))


def item_state(messages: DataFrame) -> DataFrame:
    """Per item: each field's latest supplied value with its stamp, first and last messages."""
    aggs = [F.min(F.struct(_stamp().alias("s"), F.coalesce("created_at", "sent_at").alias("created")))
            .alias("_first"),
            F.max(F.struct(_stamp().alias("s"), F.coalesce("updated_at", "sent_at").alias("updated")))
            .alias("_last")]
    for key, name, _ in CHANGE_FIELDS:
        present = F.array_contains(F.col("_keys"), F.lit(key))
        aggs.append(F.max(F.when(present, F.struct(_stamp().alias("s"),
                                                   F.col("_v").getField(key).alias("v")))).alias(f"_f_{name}"))
    return messages.groupBy("item_id").agg(*aggs)


def combine_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two item states: latest stamps win (idempotent, so overlaps do no harm)."""
    u = a.unionByName(b)
    aggs = [F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    aggs += [F.max(f"_f_{name}").alias(f"_f_{name}") for _, name, _ in CHANGE_FIELDS]
    return u.groupBy("item_id").agg(*aggs)


def items_from_state(state: DataFrame, applied: DataFrame) -> DataFrame:
    """Item rows; ``n_changes`` counts the distinct applied messages of the item."""
    counts = applied.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_changes"))
    return state.join(counts, "item_id", "left").select(
        "item_id", *[F.col(f"_f_{name}.v").alias(name) for _, name, _ in CHANGE_FIELDS],
        F.col("_first.created").alias("created_at"),
        F.when(F.col("n_changes") > 1, F.col("_last.updated")).alias("updated_at"),
        F.col("n_changes").cast("long").alias("n_changes"))


class ItemTable:
    """Item state under ``root``: ``state``, ``applied`` message ids and ``quarantine``, each in key buckets."""

    def __init__(self, spark: SparkSession, root: str):
        self.state, self.applied = (BucketedTable(spark, f"{root.rstrip('/')}/{name}", "item_id") for name in ("state", "applied"))
        self.quarantine = BucketedTable(spark, f"{root.rstrip('/')}/quarantine", "change_id")

    def read(self) -> DataFrame | None:
        state, applied = self.state.read(), self.applied.read()
        return None if state is None or applied is None else items_from_state(state, applied)

    def apply(self, feed: DataFrame) -> int:
        """Apply a batch of messages; already applied ids are skipped.  Returns messages applied.

        Only buckets that hold one of the batch's items are read and rewritten.
        """
        good, bad = parse_messages(feed)
        self._set_aside(materialize(bad))
        touched = self.state.touched(good)
        applied = self.applied.read(touched)
        if applied is not None:
            good = good.join(applied.select("change_id"), "change_id", "left_anti")
        good = materialize(good)
        n_new = good.count()
        if n_new == 0:
            return 0
        touched = self.state.touched(good)
        state, applied = self.state.read(touched), self.applied.read(touched)
        batch, ids = item_state(good), good.select("change_id", "item_id")
        self.state.replace(batch if state is None else combine_states(state, batch), touched)
        # the applied log goes last: after a stop in between, the batch is applied
        # again; state stamps combine by max / min and the log is a set, so
        # nothing is lost or counted twice
        self.applied.replace(ids if applied is None else applied.unionByName(ids).distinct(), touched)
        return n_new

    def _set_aside(self, bad: DataFrame) -> None:
        touched = self.quarantine.touched(bad)
        if touched:
            held = self.quarantine.read(touched)
            self.quarantine.replace(bad if held is None else held.unionByName(bad).dropDuplicates(["change_id"]), touched)
