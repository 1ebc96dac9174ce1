"""Bucketed tables, histories, line files and as-of joins on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from test_sql_references import assert_same, rows_of, run_duckdb

from modelyard.plans import history, ingest
from modelyard.sources.buckets import BucketedTable
from modelyard.sources.merge import CurrentTable, HistoryTable
from modelyard.tables import read_table, utc_date, utc_month, utc_quarter

LOADS = "app_id long, status string, amount double, loaded_at timestamp"


def loads(spark, rows):
    return spark.createDataFrame([(i, s, a, dt.datetime(2024, 1, day)) for i, s, a, day in rows], LOADS)


def files_below(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_small_load_leaves_other_buckets_alone(spark, scratch):
    table = CurrentTable(spark, scratch, "app_id", [F.desc("loaded_at")])
    table.merge(loads(spark, [(i, "new", 1.0, 1) for i in range(300)]))
    held = {f"{table.current.root}/{folder}/_bucket={b}" for b, folder in table.current._manifest()["folders"].items()}
    before = files_below(scratch)
    table.merge(loads(spark, [(7, "paid", 1.0, 2)]))
    after = {f"{table.current.root}/{folder}/_bucket={b}" for b, folder in table.current._manifest()["folders"].items()}
    assert len(held - after) == 1 == len(after - held) and before < files_below(scratch)
    got = {r.app_id: (r.status, r.n_versions) for r in table.read().collect()}
    assert got == {i: ("new", 1) for i in range(300)} | {7: ("paid", 2)}


def test_stopped_write_changes_nothing(spark, scratch, monkeypatch):
    table = BucketedTable(spark, scratch, "id", buckets=4)
    table.replace(spark.range(20), range(4))
    with monkeypatch.context() as m:
        m.setattr("modelyard.sources.buckets.publish_version", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.replace(spark.range(5), range(4))
    assert table.read().count() == 20
    table.replace(spark.range(0), table.touched(spark.range(1)))
    assert 0 not in [r.id for r in table.read().collect()] and table.read([]).count() == 0


def test_history_is_the_same_in_any_order_of_loads(spark, scratch):
    rows = [(1, "a", 1.0, 1), (1, "b", 1.0, 3), (1, "b", 1.0, 7), (1, "c", 1.0, 5), (1, "b", None, 9), (1, "b", 2.0, 9), (2, None, None, 4)]
    want = [(1, 1, "a", 1.0, 1, 3), (1, 2, "b", 1.0, 3, 5), (1, 3, "c", 1.0, 5, 7), (1, 4, "b", 1.0, 7, 9), (1, 5, "b", 2.0, 9, None),
            (2, 1, None, None, 4, None)]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        table = HistoryTable(spark, f"{scratch}/{seed}", "app_id", ["status", "amount"], [F.desc_nulls_last("amount")])
        for part in (rows[:3], rows[3:], rows[2:4]):
            found = table.merge(loads(spark, part))
        got = sorted((r.app_id, r.version, r.status, r.amount, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect())
        assert got == want
        assert {(r.app_id, r.version) for r in found.filter("is_current").collect()} == {(1, 5), (2, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_application_history_matches_sql(spark, data_dir, scratch, folder):
    sf_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} tables")
    rows = read_table(spark, sf_dir, "applications")
    table = history.application_history_table(spark, scratch, rows.columns)
    late = F.col("app_id") % 3 == F.second("loaded_at") % 3
    table.merge(rows.filter(~late))
    assert_same(rows_of(table.merge(rows.filter(late)).toPandas()), rows_of(run_duckdb(sf_dir, history.APPLICATION_HISTORY_SQL)))


def test_applications_get_the_latest_report_of_their_day(spark, scratch):
    head = "app_id;report_date;inq_6m;util_ratio;max_dpd;bureau_score;open_lines;region;ext_flag"
    files = {
        "b.csv": [head, "1;2024-01-05;1;0.5;0;600;2;X;NA", "1;2024-01-09;2;0.5;0;601;2;X;NA", "1;2024-01-10;3;0;0;1;1;Y;y", "2;oops;1;1;1;1;1;a;b"],
        "a.csv": [head, "1;2024-01-09;7;;0;602;2;X;NA", "2;2024-02-01;7;1e-1;0;603;2;X;NA", "NA;2024-01-01;1;1;1;1;1;a;b", "3;2024-01-01"],
    }
    os.makedirs(f"{scratch}/in")
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    apps = spark.createDataFrame([(1, dt.datetime(2024, 1, 9, 23, 59)), (2, dt.datetime(2024, 1, 9)), (3, dt.datetime(2024, 1, 9))],
                                 "app_id long, created_at timestamp")
    got = {r.app_id: r for r in ingest.enrich_applications(apps, f"{scratch}/in", f"{scratch}/out").collect()}
    assert (got[1].n_reports, got[1].days_old, got[1].inq_6m, got[1].util_ratio, got[1].bureau_score) == (3, 0, 2, 0.5, 601)
    assert got[2].n_reports == got[3].n_reports == 0 and got[2].report_date is None
    bad = ingest.read_published(spark, f"{scratch}/out/quarantine").collect()
    assert {(r.file_name, r.line_no, r.reason) for r in bad} == {("b.csv", 4, "bad report_date"), ("a.csv", 4, "expected 9 fields, got 2")}


def test_calendar_periods_are_in_utc(spark):
    row = spark.sql("select timestamp_micros(1711929599999999) as a, timestamp_micros(1711929600000000) as b, timestamp_micros(-1) as c")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = row.select(utc_date(F.col("a")), utc_month(F.col("a")), utc_quarter(F.col("b")), utc_date(F.col("c"))).first()
            assert [str(d) for d in got] == ["2024-03-31", "2024-03-01", "2024-04-01", "1969-12-31"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_loads_merged_before_rewrite_nothing(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    loads = spark.createDataFrame([(i, at, i % 3) for i in range(20)], "app_id long, loaded_at timestamp, amount int")
    table = CurrentTable(spark, f"{scratch}/loads", "app_id", [F.col("loaded_at").desc()])
    first = sorted(table.merge(loads).collect())
    written = table.current.read().inputFiles()
    assert sorted(table.merge(loads.filter("app_id < 9")).collect()) == first
    assert table.current.read().inputFiles() == written
    later = loads.filter("app_id = 4").withColumn("loaded_at", F.lit(at + dt.timedelta(days=1)))
    assert [r.n_versions for r in table.merge(loads.filter("app_id < 9").union(later)).filter("app_id = 4").collect()] == [2]
    assert table.read().count() == 20


def test_a_stopped_merge_can_be_repeated(spark, scratch, monkeypatch):
    at = dt.datetime(2024, 1, 1)
    loads = spark.createDataFrame([(i % 5, at + dt.timedelta(days=i)) for i in range(20)], "app_id long, loaded_at timestamp")
    table = CurrentTable(spark, f"{scratch}/stopped", "app_id", [F.col("loaded_at").desc()])
    table.merge(loads.limit(5))
    with monkeypatch.context() as patched:
        patched.setattr(table.versions, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(loads)
    assert {(r.app_id, r.n_versions, r.loaded_at) for r in table.merge(loads).collect()} == {
        (i, 4, at + dt.timedelta(days=15 + i)) for i in range(5)}
