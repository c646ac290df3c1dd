"""Input monitoring and star schema integrity checks detect deliberately injected faults."""

from datetime import date, timedelta
from pathlib import Path

from pyspark.sql.functions import col

from popstrata import star
from popstrata.cli import main
from popstrata.quality import monitoring, star_checks
from popstrata.session import checkpoint
from tests.comparison import assert_rows, query_layer_rows, collect_rows
from tests.tables import START, records, make_response, write_tables


def test_outage_lasts_until_an_hour_of_mostly_successful_calls(spark, tmp_path):
    calls = [
        ("a", 0, 200),
        ("a", 1, 403),
        ("b", 1.5, None),
        ("c", 5, 500),
        ("a", 6, 200),
        ("d", 6, 403),
        ("c", 7, 403),
    ]
    responses = [
        make_response(response_id, key, None, hours, status)
        for response_id, (key, hours, status) in enumerate(calls)
    ]
    outages = monitoring.service_outages(
        spark, write_tables(tmp_path, stats_responses=responses + responses[5:])
    )
    hour_1, hour_5, hour_7 = (START + timedelta(hours=hours) for hours in (1, 5, 7))
    assert_rows(outages, [(hour_1, hour_5, 3, 3, 3, 2), (hour_7, hour_7, 1, 1, 1, 1)])


def test_drift_is_flagged_only_for_week_when_column_goes_missing(spark, tmp_path):
    videos = [
        {
            "loaded_at": START + timedelta(weeks=week),
            "artist": "a",
            "director": "d" if n % 10 and week < 3 else "NA",
        }
        for week in range(4)
        for n in range(50)
    ]
    drift = monitoring.delivery_drift(
        spark, write_tables(tmp_path, music_videos=records(*videos))
    )
    flagged = drift.filter("drifted").select(
        "column_name", "week_start", "missing_share", "earlier_share"
    )
    assert_rows(flagged, [("director", date(2024, 10, 7), 1.0, 0.1)])


def test_integrity_checks_pass_on_valid_star_schema_and_fail_after_corruption(
    spark, awkward_dir, lake
):
    results = collect_rows(star_checks.gold_integrity_checks(spark, awkward_dir, lake))
    row_counts = dict(
        query_layer_rows(awkward_dir, "SELECT table_name, n_rows FROM layer_contents")
    )
    assert len(results) == 12
    assert all(
        (n_checked, n_failed) == (row_counts[table], 0)
        for table, _, n_checked, n_failed in results
    )

    idols, facts = (
        checkpoint(lake.read_table(spark, "gold", name))
        for name in (star.IDOLS, star.FACTS)
    )
    lake.write_table(idols.filter(col("id_idol") != 2), "gold", star.IDOLS)
    lake.write_table(facts.union(facts.limit(1)), "gold", star.FACTS)
    assert main(["verify", "--lake", str(Path(lake.gold).parent)]) == 1
    failed_checks = (
        lake.read_table(spark, "audit", "star_checks")
        .filter("n_failed > 0")
        .drop("n_checked")
    )
    assert_rows(
        failed_checks,
        [
            (star.IDOLS, "ids_dense", 1),
            (star.IDOLS, "matches_silver", 1),
            (star.IDOLS, "matches_export", 1),
            (star.FACTS, "matches_dimensions", 1),
            (star.FACTS, "matches_export", 1),
        ],
    )
