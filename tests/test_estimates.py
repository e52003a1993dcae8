"""Tests that approximate and statistical jobs stay within their guaranteed bounds."""

import datetime
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from panelspark.operators.regression import fit_non_negative_least_squares
from panelspark.plans.forecast.model import death_forecast_model
from panelspark.plans.quality.state_checks import daily_count_outliers
from panelspark.plans.state.tracking import NEW_TESTS, TEST_COUNT_CORRECTIONS
from tests.support.tables import read_rows, run_sql, write_tables


def reference_nnls_error(x: np.ndarray, y: np.ndarray) -> float:
    errors = [y @ y]
    for size in range(1, x.shape[1] + 1):
        for subset in combinations(range(x.shape[1]), size):
            weights = np.linalg.lstsq(x[:, subset], y)[0]
            if (weights >= 0).all():
                errors.append(((x[:, subset] @ weights - y) ** 2).sum())
    return min(errors)


def assert_optimal_weights(
    weights: list[float], reported_error: float, x: np.ndarray, y: np.ndarray
) -> None:
    error = ((x @ weights - y) ** 2).sum()
    assert min(weights) >= 0
    assert reported_error == pytest.approx(error, abs=1e-9 * (y @ y))
    assert error <= reference_nnls_error(x, y) + 1e-9 * (y @ y)


@pytest.mark.job("approx_key_uniqueness")
def test_approx_distinct_key_count_is_close_to_exact_count(result, data_dir):
    exact_by_table = {
        row["table_name"]: row
        for row in run_sql(data_dir, "key_uniqueness").to_pylist()
    }
    assert sorted(result["table_name"].to_pylist()) == sorted(exact_by_table)
    for row in result.to_pylist():
        expected = exact_by_table[row["table_name"]]
        assert row["n_rows"] == expected["n_rows"]
        assert row["approx_keys"] == pytest.approx(expected["n_keys"], rel=0.03, abs=1)
        assert row["approx_share"] == (
            row["approx_keys"] / row["n_rows"] if row["n_rows"] else None
        )


@pytest.mark.job("approx_rate_quantiles")
def test_approx_quantiles_are_within_one_percent_rank_error(result, data_dir):
    rates_by_date = defaultdict(list)
    for row in (
        run_sql(data_dir, "coded_county_days")
        .select(["date", "cases", "pop"])
        .drop_null()
        .to_pylist()
    ):
        if row["pop"] > 0:
            rates_by_date[row["date"]].append(row["cases"] / row["pop"] * 1000)

    assert sorted(result["date"].to_pylist()) == sorted(rates_by_date)
    for row in result.to_pylist():
        sorted_rates = sorted(rates_by_date[row["date"]])
        n = len(sorted_rates)
        assert row["n_counties"] == n
        for name, quantile in {"q20": 0.2, "q40": 0.4, "q60": 0.6, "q80": 0.8}.items():
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert sorted_rates[min_rank - 1] <= row[name] <= sorted_rates[max_rank - 1]


def test_nnls_finds_optimal_weights_for_degenerate_groups(spark):
    rng = np.random.default_rng(3)
    base = rng.uniform(1, 1e6, 40)
    groups = {
        "one row": np.array([[2.0, 3.0, 4.0, 5.0]]),
        "all zero": np.zeros((5, 4)),
        "falling": np.column_stack([base, base * 2, base + 1, -base]),
        "identical": np.column_stack([base, base, base, base * 0.02]),
        "nearly identical": np.column_stack(
            [base, base + 1e-4, base * (1 + 1e-9), base + rng.normal(size=40)]
        ),
        "opposed": np.column_stack(
            [base, -base, rng.normal(size=40), rng.normal(size=40)]
        ),
        **{f"noise {n}": rng.normal(size=(n, 4)) for n in range(2, 30)},
    }
    rows = [(name, *row) for name, values in groups.items() for row in values.tolist()]
    df = spark.createDataFrame(
        rows, "name string, a double, b double, c double, y double"
    )
    fits = fit_non_negative_least_squares(
        df, ["name"], {"wa": "a", "wb": "b", "wc": "c"}, "y"
    ).collect()

    assert len(fits) == len(groups)
    for fit in fits:
        values = groups[fit.name]
        assert_optimal_weights(
            [fit.wa, fit.wb, fit.wc], fit.squared_error, values[:, :3], values[:, 3]
        )


def test_forecast_does_not_leak_future_data(spark, data_dirs, tmp_path, caplog):
    rows = read_rows(data_dirs["sample"], "tracking")
    cutoff_date = sorted({row["date"] for row in rows})[-40]
    spike = {"positive_increase": 10**6, "death_increase": 10**5}
    perturbed_dir = write_tables(
        tmp_path,
        tracking=[row | spike if row["date"] > cutoff_date else row for row in rows],
    )

    with caplog.at_level("INFO", logger="panelspark"):
        baseline_df, perturbed_df = (
            death_forecast_model(spark, folder)
            .where(f"date_format(date, 'yyyyMMdd') <= {cutoff_date}")
            .drop("outcome")
            for folder in (data_dirs["sample"], perturbed_dir)
        )
    assert sorted(baseline_df.collect()) == sorted(perturbed_df.collect()) != []
    assert "held-back rows" in caplog.text


def test_manually_corrected_test_counts_are_flagged_as_outliers(spark, data_dirs):
    outliers_df = daily_count_outliers(spark, data_dirs["sample"]).where(
        f"measure = '{NEW_TESTS}'"
    )
    outlier_keys = [
        row.asDict() for row in outliers_df.select("state_abb", "date").collect()
    ]
    assert all(
        correction.where in outlier_keys for correction in TEST_COUNT_CORRECTIONS
    )
    assert len(outlier_keys) < len(read_rows(data_dirs["sample"], "tracking")) / 100
