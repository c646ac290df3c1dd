"""Tests for fetching from the statistics API. Clients, responses and secrets are fake; no network calls are made."""

import io
import json
from collections.abc import Sequence
from contextlib import closing
from datetime import date, timedelta
from itertools import pairwise
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PythonException

from popstrata.plans.fetch import (
    ABANDONED,
    ServiceLimits,
    fetch_outcomes,
    fetch_stats,
    run_daily_fetch,
)
from popstrata.sources.extracts import literal_table
from popstrata.sources.responses import read_landed_responses
from popstrata.sources.stats_service import (
    StatsResponse,
    HttpStatsClient,
    split_body_by_key,
)
from popstrata.streaming.statistics import FetchHealth
from tests.comparison import assert_rows, collect_rows
from tests.tables import link

DAY = date(2025, 1, 1)


def service(failing_keys: Sequence[str] = (), status: int = 200):
    """Return a fake client that reports key length as view count, omits ``gone`` and raises for ``failing_keys``."""

    def fake_client(keys: Sequence[str]) -> tuple:
        if set(keys) & set(failing_keys):
            raise TimeoutError("no answer")
        items = [
            {"id": key, "statistics": {"viewCount": len(key)}}
            for key in keys
            if key != "gone"
        ]
        return status, json.dumps({"items": items})

    return fake_client


def make_videos(spark, *keys: str):
    return literal_table(
        spark, [(link(key),) for key in keys] + [(None,)], "video string"
    )


def test_fetches_each_key_once_and_isolates_failures(spark, lake):
    outcomes = fetch_stats(
        make_videos(spark, "a", "a", "bad", "gone"),
        lake,
        service(["bad"]),
        keys_per_wave=2,
    )
    expected = [
        ("a", "ok", 1, 0, 0),
        ("bad", "error", None, None, None),
        ("gone", "not_found", None, None, None),
    ]
    assert_rows(outcomes, expected)

    rerun_outcomes = fetch_stats(
        make_videos(spark, "a", "bad", "gone", "new"), lake, service(["a", "gone"])
    )
    assert_rows(rerun_outcomes, [*expected, ("new", "ok", 3, 0, 0)])
    expected_errors = [
        ("a", None),
        ("bad", "TimeoutError: no answer"),
        ("gone", None),
        ("new", None),
    ]
    assert_rows(
        read_landed_responses(spark, lake).select("video_key", "error"), expected_errors
    )


def test_daily_fetch_respects_quota_and_resumes_next_day(spark, lake):
    videos = make_videos(spark, "gone", *(f"key{n}" for n in range(9)))
    limits = ServiceLimits(
        calls_per_day=2, calls_per_second=1000, keys_per_call=3, connections=2
    )
    n_requested = [
        run_daily_fetch(videos, lake, service(), limits, DAY, DAY + timedelta(n))
        for n in (0, 0, 1, 2)
    ]
    assert n_requested == [6, 0, 4, 0]
    outcomes = (
        fetch_outcomes(read_landed_responses(spark, lake))
        .groupBy("outcome", "views")
        .count()
    )
    assert_rows(outcomes, [("ok", 4, 9), ("not_found", None, 1)])


def test_daily_fetch_stops_on_403_and_abandons_key_after_max_attempts(spark, lake):
    videos = make_videos(spark, *"abc")
    limits = ServiceLimits(10, 1000, keys_per_call=1, connections=1, attempts_per_key=2)
    clients = [
        (0, service(status=403)),
        (0, service()),
        (1, service("a")),
        (2, service("a")),
        (3, service()),
    ]
    n_requested = [
        run_daily_fetch(videos, lake, client, limits, DAY, DAY + timedelta(n))
        for n, client in clients
    ]
    assert n_requested == [1, 0, 3, 1, 0]
    assert_rows(
        lake.read_table(spark, "audit", ABANDONED), [("a", 2, DAY + timedelta(2))]
    )


def test_single_403_does_not_abort_fetch(spark, lake):
    ok_client = service()
    forbidden_client = service(status=403)
    videos = make_videos(spark, *(f"key{n}" for n in range(200)))
    outcomes = fetch_stats(
        videos,
        lake,
        lambda keys: (forbidden_client if keys == ["key7"] else ok_client)(keys),
        connections=1,
    )
    assert_rows(outcomes.groupBy("outcome").count(), [("ok", 199), ("error", 1)])


def test_stream_consumes_landed_responses(spark, lake):
    fetch_stats(
        make_videos(spark, "a", "b", "bad", "gone"),
        lake,
        service(["bad"]),
        connections=1,
    )
    health = FetchHealth(spark, lake)
    health.catch_up(lake.bronze, state_partitions=1)
    assert_rows(
        health.result()
        .groupBy()
        .sum("n_calls", "n_timeouts", "n_bad_bodies", "n_usable"),
        [(4, 1, 1, 2)],
    )


def test_requests_are_rate_limited(spark, lake):
    limits = ServiceLimits(calls_per_second=20, keys_per_call=1, connections=1)
    run_daily_fetch(make_videos(spark, *"abcd"), lake, service(), limits, DAY, DAY)
    timestamps = sorted(
        ts
        for (ts,) in collect_rows(
            read_landed_responses(spark, lake).select("fetched_at")
        )
    )
    assert all(
        later - earlier >= timedelta(seconds=0.045)
        for earlier, later in pairwise(timestamps)
    )


def test_response_body_is_split_by_key():
    response = StatsResponse(200, '{"items":[{"id":"b","statistics":{}}]}')
    assert [json.loads(text) for text in split_body_by_key(["a", "b"], response)] == [
        {"items": []},
        json.loads(response.body),
    ]
    assert split_body_by_key(["a", "b"], StatsResponse(200, "<html>")) == ["<html>"] * 2


def test_missing_secret_fails_job_without_consuming_attempts(spark, lake):
    client = HttpStatsClient(
        "https://stats.example/videos", secret_variable="A_VARIABLE_THAT_IS_NOT_SET"
    )
    with pytest.raises(PythonException, match="A_VARIABLE_THAT_IS_NOT_SET"):
        fetch_stats(make_videos(spark, "a"), lake, client, connections=1)
    assert read_landed_responses(spark, lake).isEmpty()


def test_malformed_endpoint_is_rejected_before_errors_can_leak_secret():
    for endpoint in (
        "stats.example/videos",
        "https://stats.example/my videos",
        "https://stats.example/?a=1",
    ):
        with pytest.raises(ValueError, match="endpoint"):
            HttpStatsClient(endpoint)


def test_http_client_returns_http_errors_as_responses(monkeypatch):
    monkeypatch.setenv("STATS_API_KEY", "made-up-secret")

    def fake_open_url(url: str, timeout: float):
        query = parse_qs(urlsplit(url).query)
        if query["id"] == ["spent"]:
            raise HTTPError(url, 403, "Forbidden", {}, io.BytesIO(b"allowance used up"))
        response = io.BytesIO(json.dumps(query).encode())
        response.status = 200
        return closing(response)

    client = HttpStatsClient("https://stats.example/videos", open_url=fake_open_url)
    sent_params = json.loads(client(["a&t=3s", "b"]).body)
    assert sent_params == {
        "part": ["statistics"],
        "id": ["a&t=3s,b"],
        "key": ["made-up-secret"],
    }
    assert client(["spent"]) == (
        403,
        "allowance used up",
    ) and "made-up-secret" not in repr(client)
