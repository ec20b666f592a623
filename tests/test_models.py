"""Tests for jobs without a SQL definition, using brute-force reference implementations or holdout data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from homestock.models import (
    calibration,
    condos,
    gap_filling,
    outlook,
    profiles,
    regimes,
    uncertainty,
)
from homestock.sources.schemas import MARGIN_COLUMNS
from tests.support import (
    assert_same_rows,
    merge_feed_rows,
    day,
    run_sql_definition,
    make_df,
    reading,
    run_sql,
    collect_sorted_tuples,
    write_tables,
    zip_rows,
)

CONDO_COLUMNS = (
    "date date, zip_code string, house_value double, actual double, "
    "units_sf double, units_mf double, size_rank int, ruca1 int, region string"
)


@pytest.fixture(scope="module")
def sample(tables):
    """Return the path of a dataset with enough regions for meaningful holdout errors."""
    return str(tables / "sf0.01")


@pytest.fixture(scope="module")
def true_profiles(sample):
    zips_pdf = run_sql(
        sample, "SELECT region_id FROM regions WHERE region_type = 'zip'"
    ).to_pandas()
    values_pdf = (
        run_sql_definition(sample, "month_end_values")
        .to_pandas()
        .merge(zips_pdf)
        .query("indicator_id == 'ZSFH' and value > 0")
    )
    wide_pdf = values_pdf.pivot(index="region_id", columns="month", values="value")
    year_end_pdf = wide_pdf[
        [day(f"{year}-12-01") for year in range(2014, 2025)]
    ].dropna()
    return np.log(year_end_pdf).diff(axis=1).iloc[:, 1:].clip(-0.3, 0.3)


def median_error(predicted, actual):
    return np.log(predicted / actual).abs().median()


def make_smooth_prices(spark, multiplier_fn=lambda region, month: 1.0):
    """Build 30 five-year price series with distinct constant growth rates, plus a single-observation series."""
    months = pd.date_range("2020-01-01", "2024-12-01", freq="MS").date
    rows = [
        (
            "ZSFH",
            str(region),
            month,
            1e5 * np.exp(n * (region - 9.5) / 2000) * multiplier_fn(region, month),
        )
        for region in range(30)
        for n, month in enumerate(months)
    ]
    new_region_row = ("ZSFH", "new", day("2023-12-01"), 5e4)
    return make_df(
        spark,
        "indicator_id string, region_id string, month date, value double",
        [*rows, new_region_row],
    )


def rake_counts(counts, target_shares, iterations):
    row_totals = counts.sum(axis=1, keepdims=True)
    for _ in range(iterations):
        col_totals = counts.sum(axis=0)
        counts = counts * np.where(
            col_totals > 0,
            target_shares * row_totals.sum() / np.where(col_totals > 0, col_totals, 1),
            1,
        )
        counts = counts * row_totals / counts.sum(axis=1, keepdims=True)
    return counts


@pytest.mark.parametrize(
    "zips_per_task", [100, 2], ids=["within tasks", "across tasks"]
)
def test_rake(spark, zips_per_task):
    target_shares = np.array([0.4, 0.1, 0.3, 0.2])
    counties = {
        "hot": np.array([[5.0, 0, 1, 0], [1, 2, 3, 0], [0, 0, 9, 0]]),
        "tiny": np.array([[1.0, 1, 1, 1]]),
    }
    rows = [
        (f"{c}{n}", 2021, c, list(row), list(target_shares))
        for c in counties
        for n, row in enumerate(counties[c])
    ]
    schema = "geo_name string, survey_year int, county_code string, counts array<double>, mix array<double>"
    fitted = [
        row[3:]
        for row in collect_sorted_tuples(
            calibration.rake(make_df(spark, schema, rows), 3, zips_per_task)
        )
    ]
    np.testing.assert_allclose(
        fitted,
        np.vstack(
            [rake_counts(counts, target_shares, 3) for counts in counties.values()]
        ),
    )


def test_rake_tenure_counts(spark, source):
    tenure_columns = ["own_sf", "own_mf", "rent_sf", "rent_mf"]
    acs_pdf = run_sql_definition(source, "acs_counts").to_pandas()
    acs_pdf = acs_pdf[
        (acs_pdf[tenure_columns] >= 0).all(axis=1)
        & (acs_pdf[tenure_columns].sum(axis=1) > 0)
    ]
    targets_pdf = acs_pdf[
        (acs_pdf.geo_level == "county") & (acs_pdf[tenure_columns] > 0).all(axis=1)
    ]
    crosswalk_pdf = (
        run_sql_definition(source, "dominant_crosswalk")
        .to_pandas()
        .query("crosswalk_type == 2")
    )
    zips_pdf = acs_pdf.query("geo_level == 'zip'").merge(
        crosswalk_pdf, left_on="geo_code", right_on="zip"
    )
    expected = []
    for target, target_counts in zip(
        targets_pdf.itertuples(), targets_pdf[tenure_columns].to_numpy(), strict=True
    ):
        county_zips_pdf = zips_pdf[
            (zips_pdf.geoid == target.geo_code)
            & (zips_pdf.survey_year == target.survey_year)
        ]
        for name, counts in zip(
            county_zips_pdf.geo_name,
            rake_counts(
                county_zips_pdf[tenure_columns].to_numpy(),
                target_counts / target_counts.sum(),
                20,
            ),
            strict=True,
        ):
            expected.append(
                (name, target.survey_year, target.geo_code, *map(pytest.approx, counts))
            )
    assert expected and collect_sorted_tuples(
        calibration.rake_tenure_counts(spark, source)
    ) == sorted(expected)


def test_similar_markets(spark, sample, true_profiles):
    neighbours_pdf = profiles.similar_markets(spark, sample).toPandas()
    vectors = true_profiles.to_numpy()
    nearest_distances = np.sort(
        np.linalg.norm(vectors[:, None] - vectors, axis=2), axis=1
    )[:, 1:6]
    np.testing.assert_allclose(
        neighbours_pdf.pivot(index="region_id", columns="position", values="distance"),
        nearest_distances,
    )
    pair_vectors = [
        true_profiles.loc[neighbours_pdf[id_col]].to_numpy()
        for id_col in ("region_id", "neighbour_id")
    ]
    np.testing.assert_allclose(
        neighbours_pdf.distance,
        np.linalg.norm(pair_vectors[0] - pair_vectors[1], axis=1),
    )


def test_cluster_price_paths(spark, sample, true_profiles, tmp_path):
    clusters_pdf = (
        profiles.cluster_price_paths(spark, sample, str(tmp_path))
        .toPandas()
        .set_index("region_id")
        .sort_index()
    )
    centroids = true_profiles.groupby(clusters_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(true_profiles.to_numpy()[:, None] - centroids, axis=2)
    assert sorted(clusters_pdf.cluster.unique()) == list(range(5))
    np.testing.assert_allclose(clusters_pdf.distance, distances.min(axis=1))
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted_tuples(spark.read.parquet(str(tmp_path)))],
        centroids,
    )
    assert (clusters_pdf.distance**2).sum() <= 1.25 * min(
        lloyd_kmeans_cost(true_profiles, seed) for seed in range(30)
    )


def lloyd_kmeans_cost(points, seed):
    centroids = points.sample(5, random_state=seed).to_numpy()
    for _ in range(30):
        squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        centroids = points.groupby(squared_distances.argmin(axis=1)).mean().to_numpy()
    return squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("distinct", [0, 1, 5])
def test_assigns_one_cluster_per_distinct_profile_up_to_k(spark, distinct):
    rows = [
        (f"{n}-{copy}", [n**4 / 1000, 0.0])
        for n in range(distinct)
        for copy in range(200 if n % 2 == 0 else 1)
    ]
    clusters_df = profiles.assign_clusters(
        make_df(spark, "id string, vector array<double>", rows), 5
    )
    assert clusters_df.select("cluster").distinct().count() == distinct


def test_forecast_beats_last_value_baseline(spark, sample):
    forecast_pdf = outlook.forecast_values(spark, sample).toPandas()
    assert (forecast_pdf.groupby(["indicator_id", "region_id"]).size() == 12).all()
    assert np.isfinite(np.log(forecast_pdf.predicted)).all()
    assert median_error(
        forecast_pdf.predicted, forecast_pdf.actual
    ) < 0.5 * median_error(forecast_pdf.last_value, forecast_pdf.actual)


def test_decline_risk_ranks_declining_regions_higher(spark, sample, tmp_path):
    risk_pdf = outlook.decline_risk(spark, sample, str(tmp_path)).toPandas()
    positive_scores, negative_scores = (
        risk_pdf.risk[risk_pdf.declined == label].to_numpy() for label in (True, False)
    )
    assert risk_pdf.risk.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.8
    assert PipelineModel.load(f"{tmp_path}/model-1").stages


def test_future_months_do_not_leak_into_outlook_models(spark):
    origin = outlook.LAST_TRAINING_MONTH
    baseline_df = make_smooth_prices(spark)
    crash_df = make_smooth_prices(
        spark, lambda region, month: 0.85 if month > origin else 1
    )
    assert_same_rows(
        *(outlook.forecast(df, origin).drop("actual") for df in (baseline_df, crash_df))
    )
    assert_same_rows(
        *(
            outlook.score_decline(df, origin).drop("declined")
            for df in (baseline_df, crash_df)
        )
    )


def test_forecast_ignores_outlier_in_last_value(spark):
    origin = outlook.LAST_TRAINING_MONTH
    prices_df = make_smooth_prices(
        spark, lambda region, month: 10 if (region, month) == (3, origin) else 1
    )
    forecast_pdf = outlook.forecast(prices_df, origin).dropna().toPandas()
    np.testing.assert_allclose(forecast_pdf.predicted, forecast_pdf.actual, rtol=0.02)


def test_training_set_keeps_all_labelled_examples_and_downweights_only_outliers(spark):
    shocks = {(1, day("2023-06-01")): 0.55, (2, day("2023-06-01")): 10}
    history_df = outlook.with_momentum(
        make_smooth_prices(spark, lambda *key: shocks.get(key, 1))
    )
    weights = sorted(
        row.weight
        for row in outlook.build_training_examples(
            history_df, outlook.LAST_TRAINING_MONTH
        ).collect()
    )
    assert weights == [pytest.approx(0.1, abs=0.01), *[1] * (30 * 36 - 1)]


def test_outlook_models_fall_back_with_insufficient_training_data(spark):
    origin = outlook.LAST_TRAINING_MONTH
    prices_df = make_smooth_prices(spark)
    new_region_df = prices_df.where("region_id = 'new'")
    assert collect_sorted_tuples(
        outlook.forecast(new_region_df, origin), "predicted"
    ) == 12 * [(5e4,)]
    assert collect_sorted_tuples(
        outlook.score_decline(new_region_df, origin), "risk"
    ) == [(0.5,)]
    assert collect_sorted_tuples(
        outlook.score_decline(prices_df.where("region_id = '20'"), origin), "risk"
    ) == [(1 / 38,)]


def test_condo_model_fits_extreme_ratios(spark):
    rows = [
        (day("2020-01-31"), str(n), 1e5, 1e4, 1.0, 1.0, 1, 1, None) for n in range(10)
    ]
    assert condos.fit_predict_condo_values(
        make_df(spark, CONDO_COLUMNS, rows)
    ).toPandas().predicted.to_numpy() == pytest.approx(1e4)


def test_condo_model_beats_national_ratio_baseline(spark, sample):
    predictions_pdf = condos.predict_condo_values(spark, sample).toPandas()
    train_pdf = predictions_pdf.query("split == 'train'")
    test_pdf = predictions_pdf.query("split == 'test'")
    assert np.isfinite(np.log(predictions_pdf.predicted)).all()
    assert set(test_pdf.zip_code.str[-1]) == {"0", "5"} and not set(
        test_pdf.zip_code
    ) & set(train_pdf.zip_code)
    baseline = (
        test_pdf.house_value * (train_pdf.actual / train_pdf.house_value).median()
    )
    assert median_error(test_pdf.predicted, test_pdf.actual) < 0.6 * median_error(
        baseline, test_pdf.actual
    )


@pytest.mark.parametrize("zips", [40, 1], ids=["many ZIPs", "nothing to learn from"])
def test_holdout_values_do_not_leak_into_condo_predictions(spark, zips):
    def predict(holdout_ratio):
        ratios = [holdout_ratio if n % 5 == 0 else 0.5 + n / 100 for n in range(zips)]
        rows = [
            (day("2020-01-31"), str(n), 1e5, 1e5 * r, n, None, None, n % 3, None)
            for n, r in enumerate(ratios)
        ]
        return condos.fit_predict_condo_values(
            make_df(spark, CONDO_COLUMNS, rows)
        ).drop("actual")

    assert_same_rows(predict(0.5), predict(2))


def test_low_rank_fill_beats_month_and_region_means(spark, sample):
    imputed_pdf = gap_filling.low_rank_fill(spark, sample).toPandas()
    train_pdf = imputed_pdf.query("split == 'train'")
    test_pdf = imputed_pdf.query("split == 'test'")
    assert len(imputed_pdf) == train_pdf.region_id.nunique() * train_pdf.month.nunique()
    month_effects = np.log(train_pdf.actual).groupby(train_pdf.month).mean()
    region_effects = (
        (np.log(train_pdf.actual) - train_pdf.month.map(month_effects))
        .groupby(train_pdf.region_id)
        .mean()
    )
    baseline = np.exp(
        imputed_pdf.month.map(month_effects) + imputed_pdf.region_id.map(region_effects)
    )
    assert median_error(test_pdf.predicted, test_pdf.actual) < 0.2 * median_error(
        baseline[test_pdf.index], test_pdf.actual
    )
    assert (imputed_pdf.predicted / baseline).between(1 / 3, 3).all()


def test_holdout_values_do_not_leak_into_imputation(spark):
    def perturb_holdout(region, month):
        return (
            3
            if (ord(str(region)[-1]) + (month.year - 2020) * 12 + month.month - 1) % 10
            == 0
            else 1
        )

    price_dfs = (make_smooth_prices(spark), make_smooth_prices(spark, perturb_holdout))
    assert_same_rows(
        *(
            gap_filling.impute_from_factors(df, 2020, 2024).drop("actual")
            for df in price_dfs
        )
    )


def test_label_regimes_recovers_simulated_phases(spark):
    growth_rates = {"calm": 0.002, "boom": 0.012, "bust": -0.008}
    phases_by_metro = {
        "A": ["calm", "boom", "bust", "calm"],
        "B": ["bust", "calm", "calm", "boom"],
    }
    dates = pd.date_range("2015-01-31", periods=80, freq="ME").date
    rng = np.random.default_rng(1)
    true_regimes = {
        (metro, date): phases[n // 20]
        for metro, phases in phases_by_metro.items()
        for n, date in enumerate(dates)
    }
    rows = [
        (*key, 1.0, growth_rates[regime] + rng.normal(0, 0.001))
        for key, regime in true_regimes.items()
    ]
    rows[30] = (*rows[30][:3], None)
    labelled_df = regimes.label_regimes(
        make_df(spark, "metro string, date date, wealth double, growth double", rows)
    )
    assert {
        (row.metro, row.date): row.regime for row in labelled_df.collect()
    } == true_regimes
    turning_points = [
        ("A", dates[20]),
        ("A", dates[40]),
        ("A", dates[60]),
        ("B", dates[20]),
        ("B", dates[60]),
    ]
    assert (
        collect_sorted_tuples(
            labelled_df.where("turning_point"), "metro", "phase_start"
        )
        == turning_points
    )


def test_tighter_tolerance_does_not_change_regimes(spark, sample, caplog):
    default_df, strict_df = (
        regimes.boom_bust_regimes(spark, sample, tolerance=t)
        for t in (regimes.TOLERANCE, 1e-8)
    )
    assert_same_rows(default_df.drop("probability"), strict_df.drop("probability"))
    assert "converged" not in caplog.text


def test_sample_metros_grow_in_booms_and_shrink_in_busts(spark, source):
    regimes_pdf = regimes.boom_bust_regimes(spark, source).toPandas()
    growth = regimes_pdf.groupby("regime").growth.mean()
    assert growth.bust < min(0, growth.calm) and growth.boom > max(0, growth.calm)
    assert 0 < regimes_pdf.turning_point.mean() < 0.2


def test_wealth_bands_achieve_nominal_coverage(spark):
    rng = np.random.default_rng(5)
    rows = []
    true_wealth = defaultdict(float)
    variance_per_home = uncertainty.DESIGN_EFFECT * (1 / uncertainty.SAMPLING_RATE - 1)
    for state in map(str, range(400)):
        for county in "abcd":
            values = rng.lognormal(12 + rng.normal(0, 0.3), 0.2, 12)
            survey_counts = rng.normal(2000, np.sqrt(variance_per_home * 2000), 12)
            true_wealth[state] += 2000 * values.sum()
            panel_values = [("observed", value) for value in values[:7]] + [
                ("county", values[:7].mean())
            ] * 5
            for (value_source, value), home_count in zip(
                panel_values, survey_counts, strict=True
            ):
                measures = (value, value, home_count, None, value * home_count)
                rows.append(
                    (day("2020-01-31"), "ZSFH", state, county, value_source, *measures)
                )
    measures = ", ".join(
        f"{name} double"
        for name in ("value", "value_inf_adj", "units_sf", "units_mf", "avm_tot")
    )
    fact_df = make_df(
        spark,
        f"date date, indicator_id string, state string, county string, source string, {measures}",
        rows,
    )
    bands_pdf = uncertainty.wealth_bands(
        fact_df.selectExpr("*", "NULL AS homes_variance"), confidence=0.9
    ).toPandas()
    states_pdf = bands_pdf.query("level == 'state'")
    nation = bands_pdf.query("level == 'nation'").iloc[0]
    assert (
        0.86
        < states_pdf.state.map(true_wealth)
        .between(states_pdf.lower, states_pdf.upper)
        .mean()
        < 0.94
    )
    assert (nation.wealth, nation.fill_error) == pytest.approx(
        (states_pdf.wealth.sum(), np.linalg.norm(states_pdf.fill_error))
    )


@pytest.mark.parametrize(
    ("attached", "variance"),
    [("+/-3.29", 33.25), ("*****", 29.25), ("-222222222", 862.5)],
)
def test_survey_error_uses_published_margins_of_error(
    spark, tmp_path, attached, variance
):
    # Standard errors are 3 for detached and 10 for seasonal homes; 0.6 x 0.75 of seasonal homes count as own-use single-family.
    margins = {"b25032_003m": " 4.935", "b25032_004m": attached, "b25004_006m": "16.45"}
    margin_values = [margins.get(name, "0") for name in MARGIN_COLUMNS.values()]
    rows = {
        "acs_margins": 2 * [("ZCTA5 00001", "zip", "00001", 2021, *margin_values)],
        "observations": [reading("r00001", "2020-01-31", 1000.0)],
        "price_index": [("PCEPI", "2020-01-01", "100")],
    }
    bands_df = uncertainty.wealth_uncertainty_bands(
        spark, write_tables(tmp_path, merge_feed_rows(zip_rows("00001"), rows))
    )
    assert bands_df.first().survey_error == pytest.approx(1000 * variance**0.5)
