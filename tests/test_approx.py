"""Approximate profiles stay within their stated error."""

from __future__ import annotations

import math

import duckdb
import numpy as np

from leadflow.plans import leads


def _rank_ok(values: np.ndarray, got: float, p: float) -> bool:
    """An element of the data whose rank is within 0.01 n of ceil(p n)."""
    n = len(values)
    target = math.ceil(p * n)
    ranks = np.flatnonzero(np.sort(values) == got) + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= 0.01 * n


def test_quantile_ranks(spark, sf001):
    out = leads.approx_response_time_quantiles(spark, sf001).collect()
    values = duckdb.sql(f"SELECT response_time_hours FROM '{sf001}/crm_leads.parquet' "
                        "WHERE response_time_hours IS NOT NULL AND NOT isnan(response_time_hours)"
                        ).fetchnumpy()["response_time_hours"]
    assert [r.p for r in out] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in out:
        assert r.value_count == len(values) and _rank_ok(values, r.value, r.p)


def test_distinct_counts(spark, sf001):
    got = {r.column_name: r.distinct_values for r in leads.approx_distinct_counts(spark, sf001).collect()}
    cols = ["source", "city", "course_interest", "counselor_id", "lead_id"]
    exact = duckdb.sql("SELECT " + ", ".join(f"count(DISTINCT {c})" for c in cols)
                       + f" FROM '{sf001}/crm_leads.parquet'").fetchall()[0]
    for c, want in zip(cols, exact):
        if want <= 100:
            assert got[c] == want, c
        else:
            assert abs(got[c] - want) <= 0.05 * want, c


def test_counselor_medians(spark, sf001):
    out = leads.approx_counselor_median_response(spark, sf001).collect()
    rows = duckdb.sql(f"SELECT counselor_id, response_time_hours FROM '{sf001}/crm_leads.parquet'"
                      ).fetchdf()
    for r in out:
        group = rows[rows.counselor_id.isna()] if r.counselor_id is None else \
            rows[rows.counselor_id == r.counselor_id]
        values = group.response_time_hours.dropna().to_numpy(dtype=float)
        assert r.leads == len(group) and r.responded == len(values)
        assert _rank_ok(values, r.median_response, 0.5)
