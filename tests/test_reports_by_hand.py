"""Test each report against hand-calculated results on a small synthetic catalogue.

The catalogue has ties, missing values, a duplicate record, an updated group, and the name Echo in both genres.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from popstrata.registry import queries
from popstrata.reports import trends
from popstrata.schemas import BOY_GROUP as BOYS
from popstrata.schemas import GIRL_GROUP as GIRLS
from tests.comparison import assert_rows, collect_rows
from tests.tables import START, body, link, records, make_response, write_tables


def table(columns: str, *rows: tuple) -> list[dict]:
    return records(*(dict(zip(columns.split(), row, strict=True)) for row in rows))


def readings(*rows: tuple) -> list[dict]:
    """Build stats responses from (video key, hours after START, views, likes) tuples."""
    return [
        make_response(n, key, body(view=views, like=likes), hours)
        for n, (key, hours, views, likes) in enumerate(rows, 1)
    ]


FIRST_READINGS = {
    "a": (400, 40),
    "b": (1000, 10),
    "c": (1400, 1000),
    "d": (600, 60),
    "e": (600, 6),
    "f": (100, 1),
}
FIRST_READINGS["g"] = (50, 5)

CATALOGUE = {
    "boy_groups": table(
        "name debut company end_year",
        ("Nova", "2018-03-01", "Big", None),
        ("Echo", "2020-01-01", "Old", 2021),
        (" echo", "2020-01-01", "big ", 2022),
        ("NA", None, "Big", None),
    ),
    "girl_groups": table(
        "name debut company end_year",
        ("Echo", "2022-06-01", "Small", None),
        ("Luna", "TBA", None, 2024),
    ),
    "idols": table(
        "group_name gender country birth_date",
        ("Nova", "M", "North", "2000-03-02"),
        ("nova", "M", " north", "1998-03-01"),
        ("Echo", "F", "South", "2004-06-01"),
        ("Echo", "M", None, None),
        (None, "F", "North", "2001-01-01"),
    ),
    "music_videos": table(
        "artist video release_date release_kind",
        ("nova", link("a"), "2022-01-10", "Single"),
        ("NOVA", link("b"), "2022-01-20", "Single"),
        ("Echo", link("c"), "2022-05-01", "Live"),
        ("echo", link("d"), "2024-09-10", "Single"),
        ("Luna", link("e"), "2024-01-01", "Single"),
        (None, link("f"), "TBA", None),
        ("Nova & Luna", link("g"), "2024-03-01", "Live"),
        ("nova", link("never asked"), "2022-01-30", "Live"),
        ("nova", link("a"), "2022-01-10", "Single"),
    ),
    # START is Friday, 20 September 2024. The latest (views, likes) are (1000, 100) for a and (2000, 1200) for c.
    "stats_responses": readings(
        ("a", 72, 1200, 90),
        ("a", 73, 1000, 100),
        ("c", 96, 2000, 1200),
        *((key, 0, *counts) for key, counts in FIRST_READINGS.items()),
    ),
}

ECHO_SCORECARD = (2, 1, 2, 2600, 1260, date(2022, 5, 1), date(2024, 9, 10), 3)

EXPECTED = {
    "yearly_engagement": [
        (2022, 4, 3, 4000, 1310, 0.3275, 0.71 / 3),
        (2024, 3, 3, 1250, 71, 0.0568, 0.07),
        (None, 1, 1, 100, 1, 0.01, 0.01),
    ],
    "videos_per_year": [(2022, 4, 2, None, 4), (2023, 0, 0, -4, 4), (2024, 3, 3, 3, 7)],
    "genre_comparison": [
        (BOYS, 2, 5, 4700, 1371, 940.0, 274.2, 1371 / 4700),
        (GIRLS, 2, 3, 3200, 1266, 3200 / 3, 422.0, 1266 / 3200),
    ],
    "top_groups": [
        (1, "echo", 2, 2600, 1260, 0.5),
        (2, "nova", 2, 2000, 110, 5 / 13),
        (3, "luna", 1, 600, 6, 3 / 26),
    ],
    "top_groups_per_year": [
        (2022, BOYS, 1, "echo", 2000, None),
        (2022, BOYS, 2, "nova", 2000, None),
        (2022, GIRLS, 1, "echo", 2000, None),
        (2024, BOYS, 1, "echo", 600, None),
        (2024, GIRLS, 1, "echo", 600, None),
        (2024, GIRLS, 2, "luna", 600, None),
    ],
    "top_videos_per_group": [
        ("nova", 1, 1, link("a"), 1000, 0.1, 0.5),
        ("nova", 2, 2, link("b"), 1000, 0.01, 0.5),
        ("echo", 1, 3, link("c"), 2000, 0.6, 10 / 13),
        ("echo", 2, 4, link("d"), 600, 0.1, 3 / 13),
        ("luna", 1, 5, link("e"), 600, 0.01, 1.0),
    ],
    "view_concentration": [(2022, 2, 4000, 1.0, 0.5, 1), (2024, 2, 1200, 1.0, 0.5, 1)],
    "company_ranking": [("big", 2, 1, 4, 4600, 1), ("small", 1, 1, 2, 2600, 2)],
    "group_scorecard": [
        (
            BOYS,
            "nova",
            1,
            "Big",
            2,
            1,
            3,
            2000,
            110,
            date(2022, 1, 10),
            date(2022, 1, 30),
            1,
        ),
        (BOYS, "echo", 3, "big ", *ECHO_SCORECARD),
        (GIRLS, "echo", 1, "Small", *ECHO_SCORECARD),
        (
            GIRLS,
            "luna",
            2,
            None,
            0,
            0,
            1,
            600,
            6,
            date(2024, 1, 1),
            date(2024, 1, 1),
            5,
        ),
    ],
    "idols_by_country": [
        ("north", 3, 1, 2, 1, 0.6),
        ("south", 1, 1, 0, 1, 0.2),
        (None, 1, 0, 1, 1, 0.2),
    ],
    "country_reach": [
        ("north", 2, 1, 2000.0),
        ("south", 1, 1, 1300.0),
        (None, 1, 1, 1300.0),
    ],
    "survival_by_debut_year": [
        (2018, 1, 1, 1.0),
        (2020, 1, 0, 0.0),
        (2022, 1, 1, 1.0),
        (None, 1, 1, 1.0),
    ],
    "survival_curve": [
        (BOYS, 2, 2, 1, 0, 0.5),
        (BOYS, 6, 1, 0, 1, 0.5),
        (GIRLS, 2, 1, 0, 1, 1.0),
    ],
    "active_groups_per_year": [
        (BOYS, 2018, 1, 1, 0, 1.0),
        (BOYS, 2020, 1, 2, 0, 1.0),
        (BOYS, 2021, 0, 2, 0, 1.0),
        (BOYS, 2022, 0, 2, 1, 0.5),
        *((BOYS, year, 0, 1, 0, 1.0) for year in (2019, 2023, 2024)),
        (GIRLS, 2022, 1, 1, 0, 1.0),
        *((GIRLS, year, 0, 1, 0, 1.0) for year in (2023, 2024)),
    ],
    "career_curve": [
        (BOYS, 2, 1, 1, 2000.0, 0.6),
        (BOYS, 4, 2, 3, 1000.0, 170 / 2600),
        (GIRLS, 0, 1, 1, 2000.0, 0.6),
        (GIRLS, 2, 1, 1, 600.0, 0.1),
    ],
    "debut_ages": [(BOYS, 2018, 2, 17, 18.5, 0.5), (GIRLS, 2022, 1, 18, 18.0, 0.0)],
    "joint_credits": [("nova", 1, 50, 1), ("luna", 1, 50, 1)],
    "release_gaps": [
        ("nova", 3, 10.0, 10, date(2022, 1, 10)),
        ("echo", 2, 863.0, 863, date(2022, 5, 1)),
    ],
    "engagement_outliers": [(2, 2022, 0.01, 0.1, "low"), (3, 2022, 0.6, 0.1, "high")],
    "counter_drops": [(2, "a", START + timedelta(hours=73), 1000, 1200, 1200)],
    "daily_view_gains": [
        *(
            (key, date(2024, 9, 20), *counts, None, None, None, None)
            for key, counts in FIRST_READINGS.items()
        ),
        ("a", date(2024, 9, 23), 1000, 100, 3, 600, 60, 200.0),
        ("c", date(2024, 9, 24), 2000, 1200, 4, 600, 200, 150.0),
    ],
    "weekly_trending": [
        (date(2024, 9, 23), 1, "a", "nova", 600),
        (date(2024, 9, 23), 2, "c", "echo", 600),
    ],
    "first_month_views": [(4, "d", START, 10, 600, 60)],
    "company_view_gains": [
        (date(2024, 9, 1), "big", "signed", 2, 1200),
        (date(2024, 9, 1), "small", "signed", 1, 600),
    ],
}


@pytest.fixture(scope="module")
def catalogue_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), **CATALOGUE)


@pytest.fixture(scope="module")
def results(spark, catalogue_dir) -> dict[str, Future]:
    def run_report(name: str):
        return queries()[name](spark, catalogue_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


def test_cube_avoids_double_counting_and_distinguishes_totals_from_nulls(
    spark, catalogue_dir
):
    cube = {
        row[:6]: row[6:9]
        for row in collect_rows(queries()["dashboard_cube"](spark, catalogue_dir))
    }
    assert cube[True, True, True, None, None, None] == (6, 5300, 1377)
    assert cube[True, False, True, None, BOYS, None] == (5, 4700, 1371)
    assert cube[True, False, True, None, GIRLS, None] == (3, 3200, 1266)
    assert cube[False, True, False, None, None, None] == (1, 100, 1)
    assert cube[False, True, False, 2024, None, "Single"] == (2, 1200, 66)


def test_new_group_with_same_name_does_not_reduce_other_company_views(spark, tmp_path):
    def make_groups(*rows: tuple) -> list[dict]:
        return table(
            "name company loaded_at",
            *((*row[:2], START + timedelta(row[2])) for row in rows),
        )

    data_dir = write_tables(
        tmp_path,
        boy_groups=make_groups(("Echo", "A", 2), ("Echo", None, 4)),
        girl_groups=make_groups(("Echo", "B", 3)),
        music_videos=table("artist video", ("Echo", link("a"))),
        stats_responses=readings(
            *(
                ("a", 24 * day, views, 0)
                for day, views in enumerate([0, 1, 11, 111, 1111])
            )
        ),
    )
    gains_df = trends.company_view_gains(spark, data_dir).select(
        "company", "standing", "views_gained"
    )
    expected = [
        (None, "not_yet_listed", 1),
        ("a", "signed", 110),
        ("b", "signed", 1100),
        (None, "no_company", 1000),
    ]
    assert_rows(gains_df, expected)
