"""Exact quantiles: the percentile path and the ranked path agree with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from leadflow.operators.quantiles import exact_quantiles
from leadflow.operators.split import class_quotas

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("limit", [0, 10**9], ids=["ranked", "percentile"])
def test_quantiles_match_numpy(spark, sf001, limit):
    df = spark.read.parquet(f"{sf001}/crm_leads.parquet")
    cols = ["response_time_hours", "conversion_probability", "total_calls", "days_to_convert"]
    got = exact_quantiles(df, cols, PROBS, buffer_limit=limit)
    pdf = df.select(*cols).toPandas()
    for c in cols:
        values = pdf[c].dropna().to_numpy(dtype=float)
        want = np.quantile(values, PROBS)
        assert np.allclose(got[c], want, rtol=0, atol=1e-9), c


def test_quantiles_of_hand_rows(spark):
    # Made-up values with ties, a NaN and NULLs.
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),), (2.0,)],
                               "x double")
    for limit in (0, 10**9):
        got = exact_quantiles(df, ["x"], [0.5, 0.25], buffer_limit=limit)["x"]
        assert got == [2.0, 2.0]
    empty = exact_quantiles(df.where("x > 100"), ["x"], [0.5], buffer_limit=0)
    assert empty == {"x": [None]}


def test_quota_sum_is_ceiling():
    for n0 in range(0, 12):
        for n1 in range(0, 12):
            sizes = {k: v for k, v in {0: n0, 1: n1}.items() if v}
            if not sizes:
                continue
            q = class_quotas(sizes, 0.2)
            from decimal import Decimal
            import math
            assert sum(q.values()) == math.ceil(Decimal("0.2") * (n0 + n1))
            assert all(0 <= q[k] <= sizes[k] for k in sizes)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_stage_dwell_matches_numpy(spark, seed):
    from leadflow.operators.reports import stage_dwell
    rng = np.random.default_rng(seed)
    n = 300
    cols = ["days_in_inquiry_stage", "days_in_engagement_stage"]
    # Random day counts with NULLs, negatives and a hot counselor holding a third of the rows.
    data = {c: [None if rng.random() < 0.2 else int(v) for v in rng.integers(-5, 60, n)]
            for c in cols}
    owners = ["C017" if rng.random() < 0.33 else f"C{int(rng.integers(1, 6)):03d}" for _ in range(n)]
    df = spark.createDataFrame(list(zip(owners, *data.values())),
                               "counselor_id string, " + ", ".join(f"{c} int" for c in cols))
    got = {(r.counselor_id, r.stage): r for r in stage_dwell(df, by="counselor_id").collect()}
    for owner in set(owners):
        for c, stage in zip(cols, ["inquiry", "engagement"]):
            values = np.array([v for o, v in zip(owners, data[c]) if o == owner and v is not None],
                              dtype=float)
            row = got[(owner, stage)]
            assert row.leads_with_days == len(values)
            assert row.over_threshold == int((values > 14).sum())
            if len(values):
                assert row.mean_days == pytest.approx(values.mean())
                assert [row.median_days, row.p90_days] == pytest.approx(
                    list(np.quantile(values, [0.5, 0.9])))
