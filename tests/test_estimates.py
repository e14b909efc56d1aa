"""Test sketches against exact values, and ML models against brute force and held-out flights."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, timestamp_seconds, when

from apronlake.analytics import sketches
from apronlake.learning import delay_risk
from apronlake.learning.clusters import PROFILE_COLUMNS, cluster_profiles
from apronlake.learning.delay_risk import backtest_delay_risk
from apronlake.learning.effects import origin_airline_effects
from apronlake.learning.final_delay import backtest_final_delay
from apronlake.learning.forecast import backtest_forecast
from apronlake.operators.snapshots import latest, stage
from apronlake.queries import learning, reports
from apronlake.queries.learning import DEFAULT_CUTOFF
from apronlake.schemas import DOUBLE, FLIGHT_KEY, STRING, record
from apronlake.sources.dataset import Dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    run_reference_sql,
    connect_duckdb,
    make_df,
    collect_rows,
    make_snapshot,
)

CUTOFF = DEFAULT_CUTOFF.replace(tzinfo=None)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_latest_flights(data_dir) -> pd.DataFrame:
    return run_reference_sql(data_dir, "latest_arrivals").to_pandas()


def override_held_out(value, column: str):
    """Replace ``column`` with ``value`` for flights scheduled at or after the cutoff."""
    return when(col("scheduled_arrival_utc") >= DEFAULT_CUTOFF, value).otherwise(
        col(column)
    )


def test_approx_percentiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    flights_pdf = (
        load_latest_flights(data_dir)
        .dropna(subset="delay_minutes")
        .fillna({"origin_icao": "none"})
    )
    delays_by_origin = dict(list(flights_pdf.groupby("origin_icao").delay_minutes))
    for origin, count, *estimates in collect_rows(
        reports.approx_delay_percentiles(spark, data_dir)
    ):
        delays = delays_by_origin.pop("none" if origin is None else origin)
        assert count == len(delays) and estimates == sorted(estimates)
        for fraction, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays.to_numpy()
            assert (delays < estimate).sum() <= (fraction + 0.005) * count + 1
            assert (delays <= estimate).sum() >= (fraction - 0.005) * count - 1
    assert not delays_by_origin


def test_sketches_are_exact_at_low_cardinality(spark, data_dir):
    result_df = reports.approx_distinct_flights(spark, data_dir)
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(run_reference_sql(data_dir, "exact_distinct_flights")),
    )


def test_high_cardinality_sketches_have_bounded_error_and_size_and_ignore_duplicates(
    spark,
):
    snapshots_df = spark.range(300_000).select(
        (col("id") % 200_000).cast("string").alias("flight_number"),
        timestamp_seconds(lit(0)).alias("scheduled_arrival_utc"),
        timestamp_seconds("id").alias("ingested_at"),
        date_from_unix_date((col("id") / 86_400).cast("int")).alias("ingested_date"),
        lit("OR01").alias("origin_icao"),
    )
    daily_df = sketches.build_daily_flight_sketches(snapshots_df)
    duplicated_daily_df = sketches.build_daily_flight_sketches(
        snapshots_df.union(snapshots_df).repartition(9)
    )
    columns = ("grain", "period_start", "approx_flights")
    estimates = collect_rows(sketches.estimate_distinct_flights(daily_df), *columns)
    assert ("all", None, pytest.approx(200_000, rel=0.05)) in estimates
    assert_same_rows(
        collect_rows(sketches.estimate_distinct_flights(duplicated_daily_df), *columns),
        estimates,
    )
    assert (
        max(len(sketch) for (sketch,) in collect_rows(daily_df, "flights"))
        <= 8 * 2**14 + 24
    )


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    assert_matches_ridge_solution(
        learning.origin_airline_effects(spark, data_dir), data_dir
    )


def test_ridge_solver_scales_to_thousands_of_categories(spark):
    """Origin delays alternate between 1 and -1 minute, so each effect is delay / (1 + penalty)."""
    flights_df = spark.range(6000).selectExpr(
        "string(id) AS origin_icao",
        "'AL1' AS airline_icao",
        "1D - id % 2 * 2 AS delay_minutes",
    )
    effects = dict(
        collect_rows(origin_airline_effects(flights_df), "icao", "effect_minutes")
    )
    assert effects == pytest.approx(
        {"AL1": 0} | {str(n): (-1) ** n / 11 for n in range(6000)}
    )


def assert_matches_ridge_solution(effects_df, data_dir):
    flights_pdf = load_latest_flights(data_dir).dropna(
        subset=["origin_icao", "airline_icao", "delay_minutes"]
    )
    design_matrix = pd.get_dummies(
        flights_pdf[["origin_icao", "airline_icao"]], ["origin", "airline"]
    )
    x = design_matrix.to_numpy(float)
    mean = flights_pdf.delay_minutes.mean()
    coefficients = np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (flights_pdf.delay_minutes - mean)
    )
    actual = {
        f"{factor}_{icao}": values for factor, icao, *values in collect_rows(effects_df)
    }
    assert actual == {
        feature: pytest.approx([design_matrix[feature].sum(), mean, effect], abs=1e-4)
        for feature, effect in zip(design_matrix.columns, coefficients, strict=True)
    }


def test_profiles_match_reference_and_clusters_are_compact_converged_and_deterministic(
    spark, data_dir
):
    result_pdf, rerun_pdf = (
        learning.origin_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("origin_icao")
        for _ in range(2)
    )
    pd.testing.assert_frame_equal(result_pdf.sort_index(), rerun_pdf.sort_index())

    airport_codes = connect_duckdb(data_dir).sql("SELECT icao FROM airports").df().icao
    flights_pdf = load_latest_flights(data_dir).dropna(subset="scheduled_arrival_utc")
    flights_pdf = flights_pdf[flights_pdf.status_bucket.isin(["on_time", "delayed"])]
    expected = {}
    for origin, origin_pdf in flights_pdf[
        flights_pdf.origin_icao.isin(airport_codes)
    ].groupby("origin_icao"):
        is_delayed = origin_pdf.status_bucket == "delayed"
        shares = is_delayed.groupby(origin_pdf.scheduled_arrival_hour // 6).mean()
        if len(origin_pdf) >= 10:
            expected[origin] = pytest.approx(
                [shares.get(n, is_delayed.mean()) for n in range(4)]
            )
    points = result_pdf[list(PROFILE_COLUMNS)].to_numpy()
    cluster_ids = result_pdf.cluster_id.to_numpy()
    assert dict(zip(result_pdf.index, points.tolist(), strict=True)) == expected

    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array([points[cluster_ids == n].mean(axis=0) for n in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_one_cluster_per_distinct_profile_up_to_k(spark, distinct):
    profiles = [(f"O{n}", *[min(n, distinct - 1) / 4] * 4) for n in range(50)]
    schema = record(origin_icao=STRING, **dict.fromkeys(PROFILE_COLUMNS, DOUBLE))
    clustered_df = cluster_profiles(make_df(spark, profiles, schema))
    pairs = set(collect_rows(clustered_df, "cluster_id", "night_share"))
    assert sorted(cluster_id for cluster_id, _ in pairs) == list(range(distinct))


def test_delay_risk_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    result_df = learning.delay_risk_model(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("delay_probability"), sample_dir, "held_out_outcomes"
    )
    scored_pdf = result_df.toPandas()
    is_delayed = scored_pdf.is_delayed
    risk = scored_pdf.delay_probability
    auc = (risk.rank()[is_delayed].mean() - (is_delayed.sum() + 1) / 2) / (
        ~is_delayed
    ).sum()
    assert auc >= 0.8
    assert ((risk - is_delayed) ** 2).mean() < 0.75 * is_delayed.var(ddof=0)


def test_delay_risk_has_no_target_leakage(spark, messy_dir):
    flights_df = (
        Dataset(spark, messy_dir)
        .flights()
        .where("status_bucket IN ('on_time', 'delayed')")
    )
    altered_df = flights_df.withColumns(
        {
            "status_bucket": override_held_out("on_time", "status_bucket"),
            "delay_minutes": override_held_out(0.0, "delay_minutes"),
        }
    )
    risks, altered_risks = (
        collect_rows(
            backtest_delay_risk(df, DEFAULT_CUTOFF), *FLIGHT_KEY, "delay_probability"
        )
        for df in (flights_df, altered_df)
    )
    assert all(0 <= risk <= 1 for *_, risk in risks)
    assert_same_rows(altered_risks, risks)


@pytest.mark.parametrize(
    ("past", "risk"), [([], 0.5), (["on_time"], 0.0), (["delayed"], 1.0)]
)
def test_delay_risk_handles_minimal_training_data(spark, past, risk):
    held_out = make_snapshot(
        scheduled_arrival_utc=at("10:00", day=20), origin_icao=None
    )
    snapshots = [make_snapshot(status_bucket=bucket) for bucket in past] + [held_out]
    scored_df = backtest_delay_risk(
        latest(stage(make_df(spark, snapshots))), DEFAULT_CUTOFF
    )
    assert collect_rows(scored_df, "delay_probability") == [(risk,)]


def test_delay_risk_raises_when_model_does_not_converge(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(delay_risk, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        learning.delay_risk_model(spark, messy_dir)


def test_final_delay_model_learns_ten_hour_correction(spark):
    def make_flight_snapshots(number: int, day: int) -> list[dict]:
        key = {
            "flight_number": f"A {number}",
            "scheduled_arrival_utc": at("10:00", day),
        }
        return [
            make_snapshot(**key, ingested_at=at("09:55", day), delay_minutes=10.0),
            make_snapshot(
                **key,
                ingested_at=at("20:15", day),
                delay_minutes=610.0,
                status="arrived",
            ),
        ]

    training_rows = [
        snapshot
        for number in range(500)
        for snapshot in make_flight_snapshots(number, day=0)
    ]
    scored_df = backtest_final_delay(
        stage(make_df(spark, training_rows + make_flight_snapshots(0, day=20))),
        DEFAULT_CUTOFF,
    )
    assert collect_rows(scored_df, "predicted_delay_minutes") == [
        (pytest.approx(610, abs=0.5),)
    ]


def test_final_delay_model_outperforms_first_estimates(spark, sample_dir):
    result_df = learning.final_delay_model(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("predicted_delay_minutes"), sample_dir, "first_and_final_delays"
    )
    scored_pdf = result_df.toPandas()

    def compute_clipped_mae(column):
        return (
            (scored_pdf[column] - scored_pdf.final_delay_minutes)
            .abs()
            .clip(upper=60)
            .mean()
        )

    assert compute_clipped_mae("predicted_delay_minutes") <= 0.8 * compute_clipped_mae(
        "first_estimate_minutes"
    )


def test_final_delay_model_has_no_target_leakage(spark, messy_dir):
    staged_df = Dataset(spark, messy_dir).snapshots()
    altered_delay = col("delay_minutes") + when(
        col("status") == "arrived", 50
    ).otherwise(0)
    altered_df = staged_df.withColumn(
        "delay_minutes", override_held_out(altered_delay, "delay_minutes")
    )
    predictions, altered_predictions = (
        collect_rows(
            backtest_final_delay(df, DEFAULT_CUTOFF),
            *FLIGHT_KEY,
            "predicted_delay_minutes",
        )
        for df in (staged_df, altered_df)
    )
    assert predictions and all(np.isfinite(delay) for *_, delay in predictions)
    assert_same_rows(altered_predictions, predictions)


def test_forecast_outperforms_constant_baseline(spark, sample_dir):
    result_df = learning.hourly_delay_forecast(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("forecast_delayed_flights"), sample_dir, "held_out_hours"
    )
    hourly_pdf = result_df.toPandas()
    flights_pdf = load_latest_flights(sample_dir)
    is_recent = flights_pdf.scheduled_arrival_utc.between(
        CUTOFF - pd.Timedelta(weeks=4), CUTOFF, "left"
    )
    baseline = (flights_pdf[is_recent].status_bucket == "delayed").sum() / (4 * 168)

    def compute_rmse(forecast):
        return np.sqrt(((hourly_pdf.delayed_flights - forecast) ** 2).mean())

    assert compute_rmse(hourly_pdf.forecast_delayed_flights) <= 0.6 * compute_rmse(
        baseline
    )


def test_forecast_has_no_target_leakage(spark, messy_dir):
    flights_df = Dataset(spark, messy_dir).flights()
    forecast, training_only_forecast = (
        collect_rows(
            backtest_forecast(df, DEFAULT_CUTOFF),
            "hour_start",
            "forecast_delayed_flights",
        )
        for df in (
            flights_df,
            flights_df.where(col("scheduled_arrival_utc") < DEFAULT_CUTOFF),
        )
    )
    assert all(0 <= count < np.inf for _, count in forecast)
    assert_same_rows(training_only_forecast, forecast)
