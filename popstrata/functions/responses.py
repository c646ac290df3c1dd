"""Parse view, like and comment counts from video statistics API responses."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_contains_key,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from popstrata.functions.evaluation import let

HTTP_OK = 200

# Column name -> API field name.
COUNT_FIELDS = {"views": "viewCount", "likes": "likeCount", "comments": "commentCount"}
COUNTS = tuple(COUNT_FIELDS)

_COUNT_PATTERN = "[0-9]{1,15}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# A JSON string of printable ASCII that needs no escapes.
_PLAIN_STRING_PATTERN = r'"[#-\[\]-~]*"'
# Fast path: the layout used by about 90% of API responses, with one capture group for each of the three counts.
_METADATA_FIELDS_PATTERN = rf'(?:"(?:kind|etag|id)":{_PLAIN_STRING_PATTERN},)*+'
_FAST_PATH_BODY_PATTERN = (
    rf'\{{{_METADATA_FIELDS_PATTERN}"items":\[\{{{_METADATA_FIELDS_PATTERN}"statistics":\{{'
    rf'"viewCount":"({_COUNT_PATTERN})"(?:,"likeCount":"({_COUNT_PATTERN})")?+'
    rf'(?:,"favoriteCount":"{_COUNT_PATTERN}")?+(?:,"commentCount":"({_COUNT_PATTERN})")?+'
    r'\}\}\](?:,"pageInfo":\{"totalResults":1(?:,"resultsPerPage":1)?+\})?+\}'
)


def _parse_items(body: Column) -> Column:
    """Parse a response body's ``items`` into an array of JSON strings; return null unless the whole body is valid JSON.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped in an array
    whose second element must be a sentinel that the body can't forge: its own hash.
    """
    sentinel = xxhash64(body)
    # The parser would normalize -0 to 0, which would then pass as a valid count.
    sanitized = regexp_replace(body, "-0(?![0-9])", "-1")
    envelope = concat(
        lit('{"parts":['),
        sanitized,
        lit(',{"seal":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    schema = "parts array<struct<items: array<string>, seal: string>>, corrupt string"

    def extract_items_if_valid(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            get(parsed["parts"], 1)["seal"] == sentinel.cast("string")
        )
        return when(is_valid, get(parsed["parts"], 0)["items"])

    return let(
        from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_items_if_valid
    )


def _cast_counts(statistics: Column) -> Column:
    is_valid, counts = statistics.isNotNull(), []
    for field in COUNT_FIELDS.values():
        text = statistics[field]
        is_valid &= coalesce(
            text.rlike(rf"\A{_COUNT_PATTERN}\z"), ~map_contains_key(statistics, field)
        )
        counts.append(coalesce(text.try_cast("bigint"), lit(0)))
    return when(is_valid, array(*counts))


def _parse_counts(body: Column) -> Column:
    """Parse a response body in any layout into an array of `COUNTS`; return null if it has no valid statistics."""
    # Unlike a struct, a map distinguishes a missing key from a JSON null.
    item = from_json(get(_parse_items(body), 0), "statistics map<string, string>")
    # Read as a string, an object is indistinguishable from a JSON-encoded string; a JSON path only resolves the object.
    is_object = get_json_object(body, "$.items[0].statistics").isNotNull()
    return when(is_object, let(item["statistics"], _cast_counts))


@cache
def response_counts(http_status: str, body: str) -> Column:
    """Return an array of views, likes and comments from the named columns, or null if the response is invalid.

    Counts hidden by the video's owner are absent and default to 0. A failed request, a malformed body or a
    count that isn't plain digits invalidates the whole response. Bodies in the common layout take a regex
    fast path, which is several times cheaper than JSON parsing.
    """
    text = col(body)
    # A fast-path body is reduced to its three counts, with 0 for any absent. Otherwise the first count is empty.
    matched = regexp_replace(
        text, rf"\A(?:{_FAST_PATH_BODY_PATTERN}\z|(?s:.*))", "$1 0$2 0$3"
    )
    # JSON keys may contain Unicode escapes.
    may_have_statistics = text.contains("statistics") | text.contains("\\u")

    def extract_counts(counts_text: Column) -> Column:
        fast_path_counts = split(counts_text, " ").cast("array<bigint>")
        return when(~counts_text.startswith(" "), fast_path_counts).when(
            may_have_statistics, _parse_counts(text)
        )

    return when(col(http_status) == HTTP_OK, let(matched, extract_counts))


def is_miss(http_status: str, body: str) -> Column:
    """Check whether the API found no such video: HTTP 200 with a valid JSON object whose ``items`` array is empty."""
    should_parse = (col(http_status) == HTTP_OK) & col(body).rlike(r"\[\s*+\]")
    return when(should_parse, array_size(_parse_items(col(body)))).eqNullSafe(0)
