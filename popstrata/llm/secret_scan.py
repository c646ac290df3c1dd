"""Detect credentials in text and classify them by how many owners share them.

A value shared by many unrelated owners was copied from a tutorial or template. A random-looking value confined to
one owner, in any number of their repositories, may well be live. The scan uses only Spark expressions, and each
value is hashed in the task that finds it, so no plaintext secret is ever shuffled, stored or returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    char,
    col,
    concat,
    count,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from popstrata.functions.names import quoted
from popstrata.llm.documents import (
    DOCUMENT_KEY,
    select_with_document_key,
    text_or_empty,
)
from popstrata.operators.combine import lookup_join
from popstrata.session import stored

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of secret. Capture group ``group`` is the value and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Tokens with a known service prefix, signed JWTs, passwords in URLs, and PEM private key bodies.
EXTRA_DETECTORS = (
    Detector(
        "service",
        "(?=[gxsA])(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6),
    Detector("pem", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{63,}[A-Za-z0-9+/=])", 1),
)
DETECTORS = BASE_DETECTORS + EXTRA_DETECTORS

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|^passw(or)?d$|^[$<{%]"
_MIN_DISTINCT_CHARS = 6


def _is_plausible_secret(value: Column) -> Column:
    """Check that a value has enough character classes and distinct characters, and is not a known placeholder."""
    n_classes = sum(
        value.rlike(pattern).cast("int") for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )
    printable_codes = sequence(lit(0x21), lit(0x7E))
    n_distinct = size(
        F.filter(printable_codes, lambda code: value.contains(char(code)))
    )
    return (
        (n_classes >= 2)
        & (n_distinct >= _MIN_DISTINCT_CHARS)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _matches(detector: Detector, text: Column) -> Column:
    """Extract leftmost non-overlapping matches. ``advance`` is a match's end offset from the previous match's end."""
    pattern = lit(detector.pattern)
    raw_matches = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
    )
    match_structs = transform(
        raw_matches,
        lambda match, match_no: struct(
            lit(detector.kind).alias("kind"),
            match_no.alias("match_no"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("match_length"),
            match["value"].alias("value"),
            lit(detector.min_length).alias("min_length"),
        ),
    )
    return when(text.rlike(detector.pattern), match_structs).otherwise(array())


def find_candidates(
    documents: DataFrame, owner: str, repository: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Return the document key, owner, repository, ``kind``, offsets, hash and ``looks_live`` flag of each match."""
    ownership_cols = [
        col(quoted(owner)).alias("owner"),
        col(quoted(repository)).alias("repository"),
    ]
    texts = select_with_document_key(
        documents, *ownership_cols, text_or_empty().alias("text")
    )
    matches = concat(*(_matches(detector, col("text")) for detector in detectors))
    # An outer generator stops Spark from inferring a filter that would evaluate the regexes a second time.
    exploded = texts.select(
        *DOCUMENT_KEY, "owner", "repository", inline_outer(matches)
    ).filter("value IS NOT NULL")
    value = col("value")
    hashed = exploded.withColumns(
        {
            "length": length(value),
            "secret_sha256": sha2(value, 256),
            "looks_live": _is_plausible_secret(value),
        }
    ).drop("value")
    end = F.sum("advance").over(
        Window.partitionBy(*DOCUMENT_KEY, "owner", "repository", "kind").orderBy(
            "match_no"
        )
    )
    offsets = {
        "start": end - col("length"),
        "end": end,
        "match_start": end - col("match_length"),
    }
    with_offsets = hashed.distinct().withColumns(offsets)
    return with_offsets.filter("length >= min_length").drop(
        "match_no", "advance", "match_length", "length", "min_length"
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute the exact distinct counts ``n_owners`` and ``n_repositories`` for each ``secret_sha256``.

    Each aggregation drops one grouping column, so a hot key is pre-aggregated across many tasks before it reaches one.
    """
    occurrences = candidates.select("secret_sha256", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("secret_sha256", "owner").count()
    return per_owner.groupBy("secret_sha256").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def scan_secrets(
    documents: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    min_example_owners: int = 3,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return one row per secret in each document. ``owner`` and ``repository`` name the ownership columns.

    The result has the `DOCUMENT_KEY`, ``kind``, the value's ``start`` and ``end`` (zero-based code points, end
    exclusive), ``secret_sha256``, ``n_owners``, ``n_repositories`` and a ``verdict``: `EXAMPLE` if at least
    ``min_example_owners`` owners share the value, else `LIVE` if it looks random, else `PLACEHOLDER`.
    ``match_start`` is the start of the detector's full match, such as the variable name in an assignment.

    All null owners count as one owner, and an owner's null repositories as one repository. Secrets in duplicate rows
    are reported once. Null texts, empty texts and empty input produce no rows. Other columns are ignored.
    """
    candidates = stored(find_candidates(documents, owner, repository, detectors))
    spans = candidates.drop("owner", "repository").distinct()
    verdict = (
        when(col("n_owners") >= min_example_owners, EXAMPLE)
        .when(col("looks_live"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    classified = lookup_join(
        spans, count_owners_and_repositories(candidates), "secret_sha256"
    ).withColumn("verdict", verdict)
    return classified.select(
        *DOCUMENT_KEY,
        "kind",
        "start",
        "end",
        "secret_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
        "match_start"
    )
