"""URL filters: the longest rule that covers an address decides.

A rule names a host and the start of a path.  It covers that host and all its subdomains.  Hosts are written
backwards (``org.example``), followed by the path, so everything that a rule covers on one host lies in one
interval of the sorted keys, and rules with longer paths lie nested in it.

Addresses and rules are sorted together by range, and a sweep over each range keeps the stack of rules whose
intervals are still open: for each depth of nesting it remembers the last rule that began there.  The deepest
one that still covers an address is the longest.  A range starts with the rules that earlier ranges left open, so no
range depends on another.  Keys hold no more labels and characters than the longest rule, and equal ones
are swept once, however many pages share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.tables import saved

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Ends the host in a key.  It can occur neither in a host nor in a path.
_END = "?"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both are empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.coalesce(path, F.lit(""))


def _labels(host: Column) -> Column:
    """A host's labels, the last one first."""
    return F.reverse(F.split(host, "\\.", -1))


def _key(labels: Column, path: Column) -> Column:
    """Sorting key as bytes, so that their order is the same everywhere."""
    return F.encode(F.concat(F.concat_ws(".", labels), F.lit(_END), path), "utf-8")


def _usable_rules(rules: DataFrame) -> DataFrame:
    """Each host and path once as key, rule (its text), size (host's length) and verdict; a block beats an allow."""
    host, path = F.translate("host", _UPPER, _LOWER), F.coalesce("path", F.lit(""))
    return (rules.filter("host is not null and verdict is not null")
            .select(_key(_labels(host), path).alias("key"), F.concat(host, path).alias("rule"),
                    F.length(host).alias("size"), "verdict")
            .groupBy("key", "rule", "size").agg(F.max("verdict").alias("verdict")))


def _sorted_into_ranges(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Keys and rules dealt over ranges of the sort order, with each range's number as part."""
    both = keys.withColumn("is_key", F.lit(1)).unionByName(rules.withColumn("is_key", F.lit(0)), allowMissingColumns=True)
    dealt = both.repartitionByRange("key", "is_key", "near_host", "near_path")
    return saved(dealt.withColumn("part", F.spark_partition_id()), "url_ranges")


def _rules_by_range(ranges: DataFrame) -> DataFrame:
    """Every range's own rules and those that earlier ranges left open, with their depth of nesting."""
    columns = ["key", "rule", "size", "verdict"]
    own = ranges.filter("is_key = 0").select("part", *columns)
    starts = ranges.groupBy("part").agg(F.min("key").alias("least"))
    # A rule is open at a range's start if its key begins the range's least key.
    begins = starts.select(F.col("part").alias("later"), F.explode(F.sequence(F.lit(1), F.length("least"))).alias("n"), "least")
    begins = begins.select("later", F.substring("least", F.lit(1), F.col("n")).alias("key"))
    left_open = own.join(begins, "key").filter("part < later").select(F.col("later").alias("part"), *columns)
    rules = own.union(left_open)
    opened = rules.withColumn("step", F.lit(1))
    closed = rules.select("part", F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step"))
    depth = F.sum("step").over(Window.partitionBy("part").orderBy("key", "step").rowsBetween(Window.unboundedPreceding, 0))
    both = opened.unionByName(closed, allowMissingColumns=True).withColumn("depth", depth)
    return saved(both.filter("step = 1").drop("step"), "url_rules")


def _sweep(ranges: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest covering rule of each key: near_host, near_path, rule, size and verdict."""
    deepest = rules.agg(F.max("depth")).first()[0] or 0
    events = ranges.filter("is_key = 1").select("part", "key", "is_key", "near_host", "near_path").unionByName(
        rules.withColumn("is_key", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("part").orderBy("key", "is_key").rowsBetween(Window.unboundedPreceding, 0)
    began = F.struct("key", "rule", "size", "verdict")
    stack = [F.last(F.when(F.col("depth") == d, began), ignorenulls=True).over(so_far).alias(f"open_{d}")
             for d in range(deepest, 0, -1)]
    covering = [F.when(F.startswith(F.col("key"), F.col(f"open_{d}.key")), F.col(f"open_{d}")) for d in range(deepest, 0, -1)]
    if not stack:
        return events.select("near_host", "near_path", "rule", "size", "verdict").limit(0)
    return (events.select("key", "is_key", "near_host", "near_path", *stack).filter("is_key = 1")
            .select("near_host", "near_path", F.coalesce(*covering).alias("best")).filter("best is not null")
            .select("near_host", "near_path", "best.rule", "best.size", "best.verdict"))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    ``rules`` has host, path and verdict ("allow" or "block").  Of all rules that cover an address, the one with the
    longest text decides; of equally long ones, that with the longer host.  Where none does, rule is null, and the page
    is allowed if it has a host, else blocked, since no rule could ever reach it.

    Null addresses and those without ``://`` have an empty host and path.  A null path in a rule counts as empty; rules
    without a host or verdict are ignored; of a rule given twice, "block" counts.  Repeated pages each give one row.
    Other columns are ignored.
    """
    rules = saved(_usable_rules(rules), "rules")
    labels, chars = rules.agg(F.max(F.size(F.split(F.split_part(F.decode("key", "utf-8"), F.lit(_END), F.lit(1)), "\\."))),
                              F.max(F.length("rule") - F.col("size"))).first()
    host, path = host_and_path(F.col(f"`{url_col}`"))
    pages = pages.select(F.col(f"`{id_col}`"), host.alias("host"), path.alias("path"))
    near = [F.concat_ws(".", F.slice(_labels(F.col("host")), 1, labels or 1)).alias("near_host"),
            F.substring("path", 1, chars or 0).alias("near_path")]
    seen = pages.select(*near).distinct()
    parts = F.split("near_host", "\\.", -1)
    keys = seen.select("near_host", "near_path", F.explode(F.sequence(F.lit(1), F.size(parts))).alias("n"))
    keys = keys.select("near_host", "near_path", _key(F.slice(parts, 1, F.col("n")), F.col("near_path")).alias("key"))
    ranges = _sorted_into_ranges(keys, rules)
    found = _sweep(ranges, _rules_by_range(ranges))
    longest = F.max(F.struct(F.length("rule").alias("length"), "size", "rule", "verdict")).alias("best")
    found = saved(found.groupBy("near_host", "near_path").agg(longest), "judged_urls")
    fallback = F.when(F.col("host") == "", BLOCK).otherwise(ALLOW)
    return (pages.select("*", *near).join(found, ["near_host", "near_path"], "left")
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", fallback).alias("verdict")))
