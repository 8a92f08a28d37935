"""Validate models and approximations against brute force, known parameters or held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import month

from tapehouse.models import (
    correlation,
    cross_section,
    kernels,
    line,
    risk_outlook,
    volatility,
)
from tapehouse.plans import audits, audits_sql, markets_sql, models, models_sql
from tapehouse.schemas import OBSERVATIONS, SERIES_KEY
from tapehouse.sources.revisions import SnapshotTable
from tapehouse.sources.tables import read_table
from tests.building import index_by_key, closes, records, to_sorted_tuples
from tests.comparing import run_sql

JUNE = date(2026, 6, 1)
PAIR_KEY = ["asset_a", "source_a", "asset_b", "source_b"]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_job_to_pandas(job, spark, data_dir, index_cols) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas().set_index(index_cols).sort_index()


def daily_returns(data_dir) -> pd.DataFrame:
    return (
        run_sql(data_dir, models_sql.ALL_DAILY_RETURNS)
        .to_pandas()
        .sort_values([*SERIES_KEY, "day"])
    )


def prices_from_returns(returns) -> list[float]:
    return (100 * np.cumprod([1, *(1 + np.asarray(returns))])).tolist()


def test_linear_model_scores_unseen_positions(spark):
    observations_df = closes(
        spark, four=[100, 105, 103, 110], flat=[5, ..., 5], one=[1]
    )
    model = line.train_linear_model(observations_df, "four", "feed")
    assert records(model.report())[0]["forecast_next_value"] == pytest.approx(111.5)
    [scored_row] = records(model.score(spark.range(10, 11).toDF("idx")))
    assert scored_row["prediction"] == pytest.approx(128.3)
    flat_report_df = line.train_linear_model(observations_df, "flat", "feed").report()
    assert to_sorted_tuples(
        flat_report_df, "model_slope", "forecast_next_value", "training_rmse"
    ) == [(0, 5, 0)]
    assert line.train_linear_model(observations_df, "one", "feed") is None


def test_market_factor_matches_first_singular_vector(spark, data_dir):
    returns_matrix = daily_returns(data_dir).pivot(
        index=SERIES_KEY, columns="day", values="daily_return"
    )
    returns_matrix = returns_matrix[returns_matrix.count(axis=1) >= 20]
    left_vectors, singular_values, _ = np.linalg.svd(
        returns_matrix.fillna(0), full_matrices=False
    )
    loadings = (
        left_vectors[:, 0] * singular_values[0] * np.sign(left_vectors[:, 0].sum())
    )
    factor = run_job_to_pandas(models.market_factor, spark, data_dir, SERIES_KEY)
    assert factor["days"].to_dict() == returns_matrix.count(axis=1).to_dict()
    np.testing.assert_allclose(factor["loading"], loadings, atol=1e-9)
    np.testing.assert_allclose(
        factor["explained_share"], singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_clusters_are_compact_and_converged(spark, data_dir):
    returns = daily_returns(data_dir).groupby(SERIES_KEY)["daily_return"]
    features = pd.DataFrame(
        {"mean_return": returns.mean(), "volatility": returns.std(ddof=0)}
    )
    features = features[returns.count() >= 20]
    clusters = run_job_to_pandas(models.series_clusters, spark, data_dir, SERIES_KEY)
    pd.testing.assert_frame_equal(clusters[features.columns], features)

    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(clusters["cluster"]).mean()
    sq_distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(z_scores)), clusters["cluster"]]
    assert list(centroids.index) == list(range(5))
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.45 * (z_scores**2).to_numpy().sum()


def test_pooled_model_matches_least_squares_fit_on_training_period(spark, data_dir):
    returns = daily_returns(data_dir).set_index([*SERIES_KEY, "day"])["daily_return"]
    design_matrix = pd.DataFrame(
        {lag: returns.groupby(SERIES_KEY).shift(lag) for lag in range(1, 6)}
    )
    design_matrix = design_matrix.dropna().assign(constant=1.0)
    actual = returns[design_matrix.index]
    is_test = design_matrix.index.get_level_values("day") >= JUNE
    predicted = (
        design_matrix @ np.linalg.lstsq(design_matrix[~is_test], actual[~is_test])[0]
    )

    scored = run_job_to_pandas(
        models.pooled_return_model, spark, data_dir, [*SERIES_KEY, "day"]
    )
    expected = pd.DataFrame({"actual": actual, "predicted": predicted})
    pd.testing.assert_frame_equal(scored, expected[is_test], atol=1e-12)
    model = cross_section.train_pooled_model(
        read_table(spark, data_dir, OBSERVATIONS), JUNE
    )
    expected_rmse = ((actual - predicted) ** 2).groupby(
        np.where(is_test, "test", "train")
    ).mean() ** 0.5
    assert dict(to_sorted_tuples(model.errors(), "period", "rmse")) == pytest.approx(
        expected_rmse.to_dict()
    )


def test_models_handle_zero_variance_series(spark):
    constant_price_df = closes(spark, flat=[5] * 170)
    assert to_sorted_tuples(
        cross_section.market_factor(constant_price_df), "loading", "explained_share"
    ) == [(0, 0)]
    assert to_sorted_tuples(
        cross_section.cluster_series(constant_price_df), "volatility", "cluster"
    ) == [(0, 0)]
    assert to_sorted_tuples(
        volatility.conditional_volatility(constant_price_df), "forecast_volatility"
    ) == [(0,)]
    assert to_sorted_tuples(
        risk_outlook.predict_risk(constant_price_df, JUNE), "predicted_risk"
    ) == [("low",)]
    constant_return_df = closes(spark, steady=prices_from_returns([0.01] * 170))
    assert (
        cross_section.train_pooled_model(constant_return_df, JUNE).held_out().isEmpty()
    )


def test_risk_outlook_beats_chance_on_held_out_month(spark, sample_dir):
    ratings = run_sql(sample_dir, markets_sql.MONTHLY_RATINGS).to_pandas()
    risk_by_month = ratings.pivot(index=SERIES_KEY, columns="month", values="risk")
    predictions_df = models.next_month_risk_model(spark, sample_dir)
    actual = {
        row[:2]: row[2]
        for row in to_sorted_tuples(predictions_df, *SERIES_KEY, "actual_risk")
    }
    assert actual == risk_by_month[[date(2026, 5, 1), JUNE]].dropna()[JUNE].to_dict()
    level_metrics = records(risk_outlook.accuracy_by_level(predictions_df))
    assert np.mean([level["right"] / level["series"] for level in level_metrics]) >= 0.5


def test_risk_outlook_has_no_leakage_from_target_month(spark, sample_dir):
    observations_df = read_table(spark, sample_dir, OBSERVATIONS)
    with_june, without_june = (
        to_sorted_tuples(
            risk_outlook.predict_risk(df, JUNE), *SERIES_KEY, "predicted_risk"
        )
        for df in (observations_df, observations_df.where(month("ts") < 6))
    )
    assert with_june == without_june


def test_risk_outlook_trains_on_ten_examples(spark):
    rng = np.random.default_rng(3)

    def simulate_prices(*volatilities):
        returns_by_month = [rng.normal(0, sigma, 30) for sigma in volatilities]
        return [...] * 90 + prices_from_returns(np.concatenate(returns_by_month))[1:]

    series = {f"calming{n}": simulate_prices(0.1, 0.001) for n in range(5)}
    series |= {f"rising{n}": simulate_prices(0.001, 0.1) for n in range(5)}
    predictions_df = risk_outlook.predict_risk(closes(spark, **series), JUNE)
    assert to_sorted_tuples(predictions_df, "asset_id", "predicted_risk", "method") == [
        (asset_id, "high" if asset_id.startswith("calming") else "low", "random_forest")
        for asset_id in series
    ]


def test_evaluation_metrics_are_published_as_tables(spark, sample_dir, tmp_path):
    models.pooled_return_model(spark, sample_dir, report_dir=f"{tmp_path}/errors")
    errors_df = SnapshotTable(spark, f"{tmp_path}/errors").read()
    assert to_sorted_tuples(errors_df, "period") == [("test",), ("train",)]
    num_predictions = models.next_month_risk_model(
        spark, sample_dir, report_dir=f"{tmp_path}/levels"
    ).count()
    level_metrics = records(SnapshotTable(spark, f"{tmp_path}/levels").read())
    assert sum(level["series"] for level in level_metrics) == num_predictions


def test_market_factor_does_not_skew_lsh_buckets():
    def evaluate_lsh(num_series: int) -> tuple[int, float]:
        """Return the comparison count and the recall for pairs near the correlation threshold."""
        rng = np.random.default_rng(num_series)
        idiosyncratic_returns = rng.normal(size=(num_series, 128))
        idiosyncratic_returns[1:400:2] = (
            0.6 * idiosyncratic_returns[:400:2] + 0.8 * idiosyncratic_returns[1:400:2]
        )
        vectors = kernels.to_unit_vectors(
            0.3**0.5 * rng.choice([-1, 1], 128) + 0.7**0.5 * idiosyncratic_returns
        )
        shift, similarity = correlation.compute_mean_shift(vectors.mean(axis=0), 0.72)
        banding_params = vars(
            correlation.Banding.for_recall(num_series, similarity, 0.97)
        ).values()
        buckets = np.stack(
            kernels.compute_lsh_signatures(vectors, shift, *banding_params, seed=1)[
                "buckets"
            ]
        )
        bucket_sizes = np.concatenate([np.bincount(band) for band in buckets.T])
        is_candidate = (buckets[:400:2] == buckets[1:400:2]).any(axis=1)
        return (bucket_sizes * (bucket_sizes - 1) // 2).sum(), is_candidate.mean()

    (comparisons_2k, recall_2k), (comparisons_20k, recall_20k) = evaluate_lsh(
        2_000
    ), evaluate_lsh(20_000)
    assert comparisons_20k < 22 * comparisons_2k and comparisons_20k < 10_000_000
    assert min(recall_2k, recall_20k) >= 0.9


def test_correlated_pairs_are_exact_with_high_recall(spark, sample_dir):
    expected = (
        run_sql(sample_dir, models_sql.ALL_CORRELATED_PAIRS)
        .to_pandas()
        .set_index(PAIR_KEY)
    )
    actual = run_job_to_pandas(models.correlated_series, spark, sample_dir, PAIR_KEY)
    pd.testing.assert_frame_equal(actual, expected.loc[actual.index])
    assert actual.index.is_unique
    assert len(actual) >= 0.9 * len(expected) > 0


def test_correlation_search_handles_duplicate_constant_and_borderline_series(
    spark, either_plan
):
    rng = np.random.default_rng(1)
    shared_returns = rng.normal(0, 0.01, 100)
    series = {f"copy{n:02}": prices_from_returns(shared_returns) for n in range(40)}
    series |= {
        "near": prices_from_returns(shared_returns * 2),
        "inverse": prices_from_returns(-shared_returns),
        "short": prices_from_returns(shared_returns[:70]),
    }
    series |= {"flat1": [3] * 100, "flat2": [4] * 100}
    for n in range(40):
        # Borderline pairs: just over 80% of their days overlap, with a correlation of about 0.93.
        base_returns = rng.normal(0, 0.01, 119)
        series[f"twin{n:02}a"] = prices_from_returns(base_returns[:100])
        series[f"twin{n:02}b"] = [...] * 19 + prices_from_returns(
            base_returns[19:] + rng.normal(0, 0.004, 100)
        )
    pairs_df = correlation.find_correlated_series(closes(spark, **series))

    prices = pd.DataFrame(
        {asset_id: pd.Series(values) for asset_id, values in series.items()}
    )
    prices = prices.map(lambda value: np.nan if value is ... else value)
    returns = (prices / prices.shift() - 1).sort_index(axis=1)
    overlap_days = returns.notna().T.astype(int) @ returns.notna()
    day_counts = returns.count()
    expected_pairs = {
        (a, b)
        for (a, b), corr in returns.corr().stack().items()
        if a < b
        and corr >= 0.9
        and overlap_days[a][b] >= 0.8 * max(day_counts[a], day_counts[b])
    }
    actual_pairs = to_sorted_tuples(pairs_df, "asset_a", "asset_b")
    missed_pairs = expected_pairs - set(actual_pairs)
    assert len(actual_pairs) == len(expected_pairs) - len(missed_pairs)
    assert all(a.startswith("twin") for a, _ in missed_pairs) and len(missed_pairs) <= 4


def test_garch_recovers_known_parameters_and_tracks_true_volatility(spark):
    rng, (omega, alpha, beta) = np.random.default_rng(2), (2e-5, 0.15, 0.8)
    series = {"too-short": [1, 1.1, 1.2]}
    true_volatility = {}
    for asset_id in map(str, range(12)):
        variance, returns = omega / (1 - alpha - beta), []
        for _ in range(1_500 + 20 * len(series)):
            returns.append(rng.normal(0, variance**0.5))
            variance = omega + alpha * returns[-1] ** 2 + beta * variance
        series[asset_id], true_volatility[asset_id] = (
            prices_from_returns(returns),
            variance**0.5,
        )
    fitted = pd.DataFrame(
        index_by_key(volatility.conditional_volatility(closes(spark, **series)))
    ).T
    assert set(fitted.index) == set(true_volatility)
    assert fitted["alpha"].mean() == pytest.approx(alpha, abs=0.02)
    assert fitted["beta"].mean() == pytest.approx(beta, abs=0.03)
    errors = fitted[["forecast_volatility", "long_run_volatility"]].sub(
        pd.Series(true_volatility), axis=0
    )
    forecast_error, long_run_error = errors.abs().mean()
    assert forecast_error < long_run_error / 3


def test_approx_source_coverage_is_within_tolerance(spark, data_dir):
    index_cols = ["level", "source_id", "month"]
    exact = (
        run_sql(data_dir, audits_sql.EXACT_SOURCE_COVERAGE)
        .to_pandas()
        .set_index(index_cols)
    )
    estimated = run_job_to_pandas(
        audits.approx_source_coverage, spark, data_dir, index_cols
    )
    assert estimated["points"].to_dict() == exact["points"].to_dict()
    expected_asset_counts = pytest.approx(exact["assets"].to_dict(), rel=0.05)
    assert estimated["approx_assets"].to_dict() == expected_asset_counts
