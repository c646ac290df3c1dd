"""Call the video statistics service from Spark tasks through a pluggable client."""

import json
import os
import re
import sys
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from popstrata.functions.responses import HTTP_OK

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The status code that the service returns once the daily quota is exhausted.
HTTP_REFUSED = 403

_CALL_SCHEMA = pa.schema(
    {
        "call_id": pa.string(),
        "video_key": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


class ClientSetupError(RuntimeError):
    """The client can't make any calls. Unlike other client errors, this fails the job and isn't counted against any key."""


class StatsResponse(NamedTuple):
    """The HTTP status and body returned by one API call."""

    status: int
    body: str | None


# Fetches statistics for a batch of keys in one call. It must be picklable and may raise exceptions.
StatsClient = Callable[[Sequence[str]], StatsResponse]


@dataclass(frozen=True)
class HttpStatsClient:
    """HTTP client that calls ``GET <endpoint>?part=statistics&id=<keys>&key=<secret>``.

    The secret is read from an environment variable on the executor, so it never appears in a plan or serialized task.
    """

    endpoint: str
    secret_variable: str = "STATS_API_KEY"
    timeout_s: float = 30.0
    open_url: Callable = urlopen

    def __post_init__(self) -> None:
        # Validate early: errors are persisted, and a malformed URL error would leak the URL, including the secret.
        if not re.fullmatch(r"https?://[^\s?#]+", self.endpoint):
            raise ValueError(
                f"The endpoint must be an HTTP(S) URL without parameters, not {self.endpoint!r}."
            )

    def __call__(self, keys: Sequence[str]) -> StatsResponse:
        if not os.environ.get(self.secret_variable):
            raise ClientSetupError(
                f"Set {self.secret_variable} in the environment of the executors."
            )
        # An unescaped comma in a malformed key would be read as a key separator and could fail the whole call.
        ids = ",".join(key.replace(",", "%2C") for key in keys)
        query = urlencode(
            {"part": "statistics", "id": ids, "key": os.environ[self.secret_variable]}
        )
        try:
            with self.open_url(
                f"{self.endpoint}?{query}", timeout=self.timeout_s
            ) as response:
                return StatsResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            return StatsResponse(error.code, error.read().decode(errors="replace"))


def split_body_by_key(keys: Sequence[str], response: StatsResponse) -> list[str | None]:
    """Split a batch response into one single-key response body per key. An unparseable body is repeated for every key."""
    if len(keys) > 1 and response.status == HTTP_OK:
        try:
            items = {item["id"]: item for item in json.loads(response.body)["items"]}
        except (KeyError, TypeError, ValueError):
            return [response.body] * len(keys)
        return [
            json.dumps({"items": [items[key]] if key in items else []}) for key in keys
        ]
    return [response.body] * len(keys)


def _call(client: StatsClient, keys: Sequence[str]) -> list[dict]:
    call_metadata = {"call_id": uuid.uuid4().hex, "fetched_at": datetime.now(UTC)}
    try:
        response = StatsResponse(*client(keys))
    except ClientSetupError:
        raise
    except Exception as error:
        return [
            {
                **call_metadata,
                "video_key": key,
                "error": f"{type(error).__name__}: {error}",
            }
            for key in keys
        ]
    return [
        {
            **call_metadata,
            "video_key": key,
            "http_status": response.status,
            "body": body,
        }
        for key, body in zip(keys, split_body_by_key(keys, response), strict=True)
    ]


def call_service(
    requests_df: DataFrame,
    client: StatsClient,
    connections: int,
    calls_per_second: float | None = None,
    stop_at_refusal: bool = False,
) -> DataFrame:
    """Make one API call per row of ``video_keys`` and return one row per key with the response or error.

    The rate limit is split across ``connections`` tasks. With ``stop_at_refusal``, a task that hits the quota leaves
    its remaining keys for a later day. Every evaluation calls the service, so write the result once and don't reuse it.
    """
    interval_s = connections / calls_per_second if calls_per_second else 0.0

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_call_at = time.monotonic()
        should_stop = False
        for batch in batches:
            rows = []
            for keys in batch["video_keys"].to_pylist():
                if should_stop:
                    break
                if (wait_s := next_call_at - time.monotonic()) > 0:
                    time.sleep(wait_s)
                next_call_at = time.monotonic() + interval_s
                rows += _call(client, keys)
                should_stop = (
                    stop_at_refusal and rows[-1].get("http_status") == HTTP_REFUSED
                )
            yield pa.RecordBatch.from_pylist(rows, _CALL_SCHEMA)

    return requests_df.repartition(connections, "video_keys").mapInArrow(
        fetch_partition, from_arrow_schema(_CALL_SCHEMA)
    )
