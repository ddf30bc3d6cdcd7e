"""Regression outputs against a direct NumPy computation in matrix form."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from xsmom.plans import stock


def _hac(X, e, lags):
    xtx_inv = np.linalg.inv(X.T @ X)
    u = X * e[:, None]
    s = u.T @ u
    for lag in range(1, lags + 1):
        w = 1 - lag / (lags + 1)
        g = u[lag:].T @ u[:-lag]
        s += w * (g + g.T)
    return np.sqrt(np.diag(xtx_inv @ s @ xtx_inv))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def samples(spark, folder):
    series = stock.long_short_returns(spark, folder)
    factors = stock.ingest.clean_factor_series(stock.read_table(spark, folder, "factor_returns"))
    pdf = series.join(factors, ["universe_id", "period"]).where(F.col("mkt_rf").isNotNull()).toPandas()
    return {u: g.sort_values("period") for u, g in pdf.groupby("universe_id") if len(g) >= 3}


def test_coefficients_errors_and_fit(spark, folder, samples):
    coef = {(r.universe_id, r.term, r.cov): r for r in stock.regression_coefficients(spark, folder).collect()}
    fit = {r.universe_id: r for r in stock.regression_fit_summary(spark, folder).collect()}
    diag = {r.universe_id: r for r in stock.regression_residual_diagnostics(spark, folder).collect()}
    hac = {(r.universe_id, r.maxlags): r for r in stock.hac_lag_sensitivity(spark, folder).collect()}
    assert samples
    for u, g in samples.items():
        X = np.column_stack([np.ones(len(g)), g["mkt_rf"].to_numpy()])
        y = g["spread"].to_numpy()
        b, *_ = np.linalg.lstsq(X, y, rcond=None)
        e = y - X @ b
        n = len(y)
        s2 = e @ e / (n - 2)
        se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
        assert coef[(u, "const", "classical")].estimate == pytest.approx(b[0], rel=1e-9, abs=1e-12)
        assert coef[(u, "mkt_rf", "hac")].estimate == pytest.approx(b[1], rel=1e-9)
        assert coef[(u, "const", "classical")].std_error == pytest.approx(se[0], rel=1e-9)
        assert coef[(u, "mkt_rf", "classical")].std_error == pytest.approx(se[1], rel=1e-9)
        for lags in (0, 1, 6, 12):
            h = _hac(X, e, lags)
            assert hac[(u, lags)].hac_se_alpha == pytest.approx(h[0], rel=1e-9)
            assert hac[(u, lags)].hac_se_beta == pytest.approx(h[1], rel=1e-9)
        h6 = _hac(X, e, 6)
        assert coef[(u, "mkt_rf", "hac")].std_error == pytest.approx(h6[1], rel=1e-9)
        r2 = 1 - e @ e / np.sum((y - y.mean()) ** 2)
        assert fit[u].r2 == pytest.approx(r2, rel=1e-9)
        assert fit[u].df_resid == n - 2
        ll = -n / 2 * (math.log(2 * math.pi) + math.log(e @ e / n) + 1)
        assert fit[u].log_likelihood == pytest.approx(ll, rel=1e-9)
        assert diag[u].durbin_watson == pytest.approx(np.sum(np.diff(e) ** 2) / (e @ e), rel=1e-9)
        m2 = np.mean((e - e.mean()) ** 2)
        assert diag[u].skew == pytest.approx(np.mean((e - e.mean()) ** 3) / m2**1.5, rel=1e-7, abs=1e-12)
        assert diag[u].kurtosis == pytest.approx(np.mean((e - e.mean()) ** 4) / m2**2, rel=1e-9)
        sv = np.linalg.svd(X, compute_uv=False)
        assert diag[u].condition_number == pytest.approx(sv.max() / sv.min(), rel=1e-7)


def test_tail_probabilities_and_quantiles(spark):
    from xsmom.functions.stats import normal_two_sided_p, student_t_q975, student_t_two_sided_p

    row = spark.range(1).select(
        student_t_q975(F.lit(5)).alias("q5"),
        student_t_q975(F.lit(10)).alias("q10"),
        student_t_two_sided_p(F.lit(2.228138851986274), F.lit(10)).alias("p10"),
        normal_two_sided_p(F.lit(1.959963984540054)).alias("pn"),
    ).first()
    assert row.q5 == pytest.approx(2.570582, abs=1e-6)
    assert row.q10 == pytest.approx(2.228139, abs=1e-6)
    assert row.p10 == pytest.approx(0.05, abs=1e-9)
    assert row.pn == pytest.approx(0.05, abs=1e-9)


def test_newey_west_six_lags_is_the_study_value(spark, folder):
    study = {r.universe_id: r for r in stock.long_short_study(spark, folder).collect()}
    for r in stock.hac_lag_sensitivity(spark, folder).where("maxlags = 6").collect():
        assert r.hac_se_beta == pytest.approx(study[r.universe_id].hac_se_beta, rel=1e-12)
