"""Tests for video availability, using synthetic request histories and hand-computed expected results."""

from datetime import timedelta

from popstrata.functions.responses import is_miss
from popstrata.quality.availability import video_availability
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows
from tests.tables import START, body, link, records, make_response, write_tables

NO_ITEMS_RESPONSE = '{"items":[]}'


def test_miss_requires_valid_response_with_empty_items(spark):
    misses = [
        NO_ITEMS_RESPONSE,
        ' {"kind": "videoList", "items": [\n ], "pageInfo": {}} ',
        '{"\\u0069tems":[],"seal":{}}',
    ]
    non_misses = [
        None,
        "",
        "[]",
        f"[{NO_ITEMS_RESPONSE}]",
        NO_ITEMS_RESPONSE[:-1],
        f"{NO_ITEMS_RESPONSE}x",
        f"{NO_ITEMS_RESPONSE},{NO_ITEMS_RESPONSE}",
        "{'items':[]}",
        '{"items":"[]"}',
    ]
    non_misses += [
        '{"items":[[]]}',
        '{"items":{},"a":[]}',
        '{"items":null,"a":[]}',
        '{"Items":[]}',
        f'{{"a":{NO_ITEMS_RESPONSE}}}',
    ]
    rows = [
        *((200, payload, payload in misses) for payload in misses + non_misses),
        (403, NO_ITEMS_RESPONSE, False),
        (None, NO_ITEMS_RESPONSE, False),
    ]
    responses_df = literal_table(
        spark, rows, "status int, body string, expected boolean"
    )
    assert_rows(responses_df.select("status", "body", is_miss("status", "body")), rows)


def test_reports_availability_states_and_recovery_counts(spark, tmp_path, cluster_like):
    # Each character is one hourly request: video seen (s), video missing (m) or request failed (f).
    histories = {
        "down": "ff",
        "typo": "fmm",
        "gone": "smsfmf",
        "flaky": "msfsf",
        "hot": "smfm" * 100 + "s",
        "x": "s",
    }
    calls = [
        (key, hour, outcome)
        for key, history in histories.items()
        for hour, outcome in enumerate(history)
    ]
    calls += [("tie", 0, "m"), ("tie", 0, "s")]
    responses = [
        make_response(
            response_id,
            key,
            body(view=hour) if outcome == "s" else NO_ITEMS_RESPONSE,
            hour,
            500 if outcome == "f" else 200,
        )
        for response_id, (key, hour, outcome) in enumerate(calls)
    ]
    catalog_keys = ("down", "typo", "gone", "gone", "flaky", "hot", "tie", "new", "")
    videos = records(*({"video": link(key)} for key in catalog_keys), {})
    timestamps = [START + timedelta(hours=hour) for hour in range(401)]
    assert_rows(
        video_availability(
            spark,
            write_tables(tmp_path, music_videos=videos, stats_responses=responses * 2),
        ),
        [
            ("new", "never_asked", None, None, 0, None, 0),
            ("down", "unanswered", None, None, 2, None, 0),
            ("typo", "never_found", None, None, 3, timestamps[1], 0),
            ("gone", "vanished", timestamps[2], 2, 3, timestamps[4], 1),
            ("flaky", "available", timestamps[3], 3, 1, None, 0),
            ("hot", "available", timestamps[400], 400, 0, None, 100),
            ("tie", "available", timestamps[0], 0, 0, None, 0),
        ],
    )
