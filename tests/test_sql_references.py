"""Queries compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from modelyard.plans import evaluation, grading, history, profiling, screening

CASES = [
    ("feature_auc", screening.feature_auc, screening.FEATURE_AUC_SQL),
    ("monthly_volume", profiling.monthly_volume, profiling.MONTHLY_VOLUME_SQL),
    ("target_rate_by_period", profiling.target_rate_by_period, profiling.TARGET_RATE_BY_PERIOD_SQL),
    ("value_frequencies", profiling.value_frequencies, profiling.VALUE_FREQUENCIES_SQL),
    ("group_summary", profiling.group_summary, profiling.GROUP_SUMMARY_SQL),
    ("target_balance", profiling.target_balance, profiling.TARGET_BALANCE_SQL),
    ("score_to_class", grading.score_to_class_table, grading.SCORE_TO_CLASS_SQL),
    ("model_disagreement", grading.model_disagreement, grading.MODEL_DISAGREEMENT_SQL),
    ("confusion_matrix", grading.confusion_matrix, grading.CONFUSION_MATRIX_SQL),
    ("quadratic_kappa", grading.quadratic_kappa_by_model, grading.QUADRATIC_KAPPA_SQL),
    ("weighted_mse", grading.weighted_mse, grading.WEIGHTED_MSE_SQL),
    ("log_loss", evaluation.log_loss, evaluation.LOG_LOSS_SQL),
    ("customer_history", history.customer_history, history.CUSTOMER_HISTORY_SQL),
    ("category_pivot", profiling.category_pivot, profiling.CATEGORY_PIVOT_SQL),
]


def run_duckdb(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    return con.execute(sql).df()


def _norm(v):
    """One comparable form per value: numbers as float, dates as ISO text, missing as None."""
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (bool, int, float)):
        return float(v)
    if hasattr(v, "isoformat"):
        text = v.isoformat().removesuffix("+00:00")
        return text[:10] if text[10:] in ("", "T00:00:00") else text
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, query, sql, folder):
    sf_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} tables")
    got = query(spark, sf_dir).toPandas()
    want = run_duckdb(sf_dir, sql)
    assert list(got.columns) == list(want.columns)
    assert_same(rows_of(got), rows_of(want))
