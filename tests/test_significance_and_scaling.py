"""The rank and independence tests and the scaled model inputs against pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from txnguard.operators import features, reports, training


@pytest.fixture(scope="module")
def rows(odd_dir):
    return pd.read_parquet(f"{odd_dir}/card_transactions.parquet")


def test_mann_whitney(spark, odd_dir, rows):
    df = rows[rows.amt.notna()]
    ranks = df.amt.rank()
    legit = df.is_fraud == 0
    n1, n2 = int(legit.sum()), int((~legit).sum())
    n, ties = n1 + n2, df.amt.value_counts().to_numpy(float)
    u = ranks[legit].sum() - n1 * (n1 + 1) / 2
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma
    found = reports.mann_whitney(spark, odd_dir).first()
    assert (found.u_statistic, found.z) == pytest.approx((u, z))
    assert found.p_value == pytest.approx(math.erfc(z / math.sqrt(2))) and found.significant == (found.p_value < 0.05)


def test_chi_square(spark, odd_dir, rows):
    observed = pd.crosstab(rows.category.str.strip().str.lower(), rows.is_fraud).to_numpy(float)
    expected = observed.sum(1, keepdims=True) * observed.sum(0, keepdims=True) / observed.sum()
    chi2, dof = ((observed - expected) ** 2 / expected).sum(), (observed.shape[0] - 1) * (observed.shape[1] - 1)
    x = np.linspace(chi2, chi2 + 400, 400_001)
    density = np.exp((dof / 2 - 1) * np.log(x) - x / 2 - dof / 2 * math.log(2) - math.lgamma(dof / 2))
    found = reports.chi_square(spark, odd_dir).first()
    assert dof > 1 and found.dof == dof and found.chi2 == pytest.approx(chi2)
    assert found.p_value == pytest.approx(np.trapezoid(density, x), rel=1e-4, abs=1e-12)


@pytest.mark.parametrize("query", [training.minmax_scale, training.standard_scale])
def test_scaled_inputs(spark, odd_dir, rows, query):
    names = ["amt", "amt_log", "city_pop_log", "customer_merchant_distance", "hour", "day_of_week", "customer_age"]
    inputs = features.features_original(spark, odd_dir).toPandas().set_index("record_index")[names].astype(float)
    times = rows.drop_duplicates("record_index").set_index("record_index").trans_date_trans_time
    train = inputs[(pd.to_datetime(times, utc=True) < pd.Timestamp("2026-01-01", tz="UTC")).reindex(inputs.index)]
    low, size = (train.min(), train.max() - train.min()) if query is training.minmax_scale else (
        train.mean(), train.std(ddof=0))
    expected = ((inputs - low) / size).sort_index()
    found = query(spark, odd_dir).toPandas().pivot(index="record_index", columns="feature", values="value")
    pd.testing.assert_frame_equal(found[names].astype(float), expected, check_names=False, rtol=1e-9, atol=1e-9)
