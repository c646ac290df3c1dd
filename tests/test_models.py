"""The models are accurate on held-out rows, free of target leakage, and well defined on edge-case data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from popstrata.catalogue import TableCatalog
from popstrata.models import forecast, popularity, segments, survival
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows, query_layer_rows, collect_rows


def test_popularity_factors_match_least_squares_fit(spark, data_dir):
    observations = query_layer_rows(
        data_dir,
        """WITH signed AS (SELECT *, trim(lower(company), (FROM blanks)) AS label FROM current_groups),
                sized AS (SELECT *, if(label IS NULL, 1, count(*) OVER (PARTITION BY label)) AS size FROM signed)
           SELECT 1, genre = 'Girl Group', members, ln(size), release_year - 2015,
                  release_kind IS NOT DISTINCT FROM 'Single', ln(vues)
           FROM sized JOIN dim_videos ON artist_nf = nom_du_groupe
           WHERE members IS NOT NULL AND release_year IS NOT NULL AND vues > 0""",
    )
    matrix = np.array(observations, dtype=float)
    coefficients = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0].tolist()
    terms = (
        "intercept",
        "girl_group",
        "members",
        "company_size",
        "release_year",
        "single",
    )
    expected = [
        (*entry, len(matrix)) for entry in zip(terms, coefficients, strict=True)
    ]
    assert_rows(popularity.popularity_factors(spark, data_dir), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0), (1.0, 5.0, 4.0)],
        [(n, 2.0 * n + 1, n % 2) for n in range(9)],
    ],
)
def test_rank_deficient_fit_returns_null_coefficients(spark, rows):
    fit = popularity.fit_least_squares(
        literal_table(spark, rows, "a double, b double, y double"), ["a", "b"], "y"
    )
    assert_rows(fit, [(term, None, len(rows)) for term in ("intercept", "a", "b")])


def test_predicted_views_beat_mean_baseline(spark, large_dir):
    labels = dict(
        query_layer_rows(
            large_dir, "SELECT id_video, if(vues > 0, ln(vues), NULL) FROM dim_videos"
        )
    )
    train_labels = {
        id_video: label
        for id_video, label in labels.items()
        if label is not None and id_video % 5
    }
    predictions = collect_rows(popularity.popularity_model(spark, large_dir))
    assert sorted(row[0] for row in predictions) == sorted(
        labels.keys() - train_labels.keys()
    )
    assert all(math.isfinite(row[2]) for row in predictions)
    actual, predicted = np.array(
        [row[1:] for row in predictions if row[1] is not None]
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(
        actual - np.mean(list(train_labels.values()))
    )


def test_view_predictions_have_no_target_leakage(spark, awkward_dir):
    catalog = TableCatalog(spark, awkward_dir)
    videos = catalog.numbered_videos
    altered = videos.withColumn(
        "vues", when(col("id_video") % 5 == 0, 42).otherwise(col("vues"))
    )
    before, after = (
        popularity.predict_views(df, catalog.groups).drop("log_vues")
        for df in (videos, altered)
    )
    assert_rows(after, collect_rows(before))


def test_surviving_groups_get_higher_probabilities(spark, large_dir):
    predictions = survival.longevity_model(spark, large_dir)
    holdout_sql = """SELECT genre, id_group, nom_du_groupe, coalesce(end_year >= debut_year + 5, true)
                  FROM current_groups WHERE debut_year <= 2019 AND id_group % 4 = 0"""
    assert_rows(
        predictions.drop("probability"), query_layer_rows(large_dir, holdout_sql)
    )
    survived, probability = map(
        np.array,
        zip(*collect_rows(predictions.select("lasted", "probability")), strict=True),
    )
    assert ((probability >= 0) & (probability <= 1)).all()
    area_under_roc = (
        np.sign(probability[survived, None] - probability[~survived]).mean() + 1
    ) / 2
    assert area_under_roc >= 0.57


def test_survival_predictions_have_no_target_leakage(spark, awkward_dir):
    catalog = TableCatalog(spark, awkward_dir)
    groups = catalog.numbered_groups
    altered = groups.withColumn(
        "end_year", when(col("id_group") % 4 == 0, 1900).otherwise(col("end_year"))
    )
    before, after = (
        survival.predict_survival(catalog.videos, df).drop("lasted")
        for df in (groups, altered)
    )
    assert before.count() > 0
    assert_rows(after, collect_rows(before))


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_segments_explain_at_least_half_of_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments_df = segments.group_segments(spark, data_dir)
    features_sql = """SELECT nom_du_groupe, ln(1 + count(*)), ln(1 + avg(vues)), ln((1 + sum(likes)) / sum(vues))
                  FROM named_facts GROUP BY 1"""
    assert_rows(segments_df.drop("segment"), query_layer_rows(data_dir, features_sql))
    matrix = np.array(collect_rows(segments_df.drop("nom_du_groupe")))
    points = (matrix[:, :3] - matrix[:, :3].mean(0)) / matrix[:, :3].std(0)
    labels = matrix[:, 3]
    assert set(labels) == {1, 2, 3, 4, 5}
    within_cluster_sse = sum(
        ((points[labels == n] - points[labels == n].mean(0)) ** 2).sum()
        for n in set(labels)
    )
    assert within_cluster_sse <= (points**2).sum() / 2


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_forecasts_cover_tracked_videos(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tracked_sql = """SELECT video_key, max(fetched_at),
                        last(views ORDER BY fetched_at, response_id) FILTER (fetch_day < DATE '2024-12-01'),
                        last(views ORDER BY fetched_at, response_id)
                 FROM readings GROUP BY 1
                 HAVING count(DISTINCT fetch_day) FILTER (fetch_day < DATE '2024-12-01') >= 3
                    AND max(fetch_day) >= DATE '2024-12-01'"""
    forecasts = forecast.view_forecast(spark, data_dir)
    assert_rows(
        forecasts.drop("predicted_views"), query_layer_rows(data_dir, tracked_sql)
    )
    assert all(
        0 <= predicted < math.inf
        for (predicted,) in collect_rows(forecasts.select("predicted_views"))
    )


def test_forecasts_halve_error_of_last_value_baseline(spark, large_dir):
    forecasts = forecast.view_forecast(spark, large_dir).drop("video_key", "target_at")
    baseline, actual, predicted = np.array(collect_rows(forecasts)).T
    assert (
        np.median(abs(predicted - actual) / (1 + actual))
        <= np.median(abs(baseline - actual) / (1 + actual)) / 2
    )


@pytest.mark.parametrize(
    "model",
    [popularity.popularity_model, survival.longevity_model, segments.group_segments],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, model):
    assert model(spark, empty_dir).count() == 0
