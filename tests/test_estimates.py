"""Approximate aggregations stay within their error bounds, on data large enough to make them inexact."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from popstrata.quality.profile import approx_column_cardinality
from popstrata.reports.dominance import approx_frequent_artists
from popstrata.reports.engagement import PERCENTS, approx_view_quantiles
from popstrata.reports.trends import approx_refresh_coverage
from tests.comparison import query_layer_rows, collect_rows


@pytest.fixture(params=["awkward", "large"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_column_cardinality_is_within_tolerance(spark, tables):
    exact_rows = query_layer_rows(
        tables,
        """SELECT dataset, column_name, count(value), count(DISTINCT value)
           FROM typed_columns JOIN bronze_cells USING (dataset, column_name)
           WHERE data_type = 'string' GROUP BY ALL""",
    )
    for actual, expected in zip(
        sorted(collect_rows(approx_column_cardinality(spark, tables))),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and is_close(actual[3], expected[3])


def test_approx_frequent_artists_are_within_tolerance(spark, tables):
    records = query_layer_rows(
        tables, "SELECT artist_nf FROM video_records WHERE artist IS NOT NULL"
    )
    exact_counts = Counter(artist for (artist,) in records)
    actual = collect_rows(approx_frequent_artists(spark, tables))
    assert {
        artist for artist, n in exact_counts.items() if n >= 0.01 * len(records)
    } <= {row[0] for row in actual}
    for artist, estimate, total in actual:
        assert total == len(records) and exact_counts[artist] >= 0.005 * total
        assert abs(estimate - exact_counts[artist]) <= 0.005 * total


def test_approx_quantiles_per_release_year_are_within_rank_error(spark, tables):
    values = defaultdict(list)
    for year, *measures in query_layer_rows(
        tables, "SELECT release_year, vues, likes, ratio_engagement FROM dim_videos"
    ):
        for measure, value in zip(
            ("vues", "likes", "ratio_engagement"), measures, strict=True
        ):
            if value is not None:
                values[year, measure].append(value)
    actual = collect_rows(approx_view_quantiles(spark, tables))
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, percent) for key in values for percent in PERCENTS
    )
    for year, measure, percent, n_values, estimate in actual:
        sorted_values = sorted(values[year, measure])
        ranks = range(
            bisect_left(sorted_values, estimate) + 1,
            bisect_right(sorted_values, estimate) + 1,
        )
        assert n_values == len(sorted_values)
        assert any(
            abs(rank - percent / 100 * n_values) <= 0.005 * n_values + 1
            for rank in ranks
        )


def test_approx_refresh_coverage_per_window_is_within_tolerance(spark, tables):
    keys_by_day = defaultdict(set)
    for day, key in query_layer_rows(
        tables, "SELECT fetch_day, video_key FROM readings"
    ):
        keys_by_day[day].add(key)
    actual = collect_rows(approx_refresh_coverage(spark, tables))
    assert sorted(row[0] for row in actual) == sorted(keys_by_day)
    for day, *estimates in actual:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            assert is_close(
                estimate,
                len(
                    set().union(
                        *(
                            keys_by_day[d]
                            for d in keys_by_day
                            if 0 <= (day - d).days < window_days
                        )
                    )
                ),
            )
