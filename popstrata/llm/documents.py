"""Document keys, and helpers for filtering a corpus by keep/drop verdicts.

A corpus is any table with ``doc_id`` and ``text``. Every operator in the package follows these rules:

- Null text is treated as empty. Texts are never truncated.
- Ids may be duplicated or null. A document is identified by `DOCUMENT_KEY`, its id plus a hash of its text, so
  different texts with the same id are evaluated separately. Null ids sort last.
- A report has one row per input row, including duplicates, and is empty for an empty input.
- Other columns are never read, whatever their names. Reports omit them and filters pass them through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from popstrata.operators.combine import lookup_join, union_all
from popstrata.session import stored

DOCUMENT_KEY = ["doc_id", "text_hash"]

# Maximum size of the prefilter bitmap in 64-bit words, regardless of the number of documents.
SIEVE_WORDS = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def select_with_document_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns, followed by ``columns``."""
    return documents.select(
        col("doc_id").cast("bigint"),
        xxhash64(text_or_empty()).alias("text_hash"),
        *columns
    )


def materialize_with_row_no(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` with a unique ``row_no``, which distinguishes duplicates and is stable once written."""
    return stored(rows.withColumn("row_no", monotonically_increasing_id()), path)


def dedup_priority() -> Column:
    """Return a sort key whose minimum marks the row to keep: lowest id (nulls last), then lowest ``row_no``."""
    return struct(col("doc_id").isNull().alias("is_nameless"), "doc_id", "row_no")


def flag_candidate_matches(
    rows: DataFrame, keys: DataFrame, on: Sequence[str] = tuple(DOCUMENT_KEY)
) -> DataFrame:
    """Add ``is_suspect``: true for every row matching ``keys`` on the ``on`` columns, plus a few false positives.

    Uses a broadcast bitmap of bounded size (a single-hash Bloom filter) to avoid shuffling ``rows``. Only flagged
    rows need an exact join afterwards; a saturated bitmap just yields more false positives.
    """
    bit_index = pmod(xxhash64(*on), lit(64 * SIEVE_WORDS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    probed = rows.join(broadcast(bitmap), word_index == col("sieve_word"), "left")
    is_candidate = coalesce("sieve_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.withColumn("is_suspect", is_candidate).drop(*bitmap.columns)


def filter_by_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` rejected by ``verdicts`` (`DOCUMENT_KEY`, ``kept``), preserving all columns.

    Documents without a verdict are kept. If a key has both keep and drop verdicts, exactly one row is kept: the
    one whose JSON sorts first. Only rows flagged by the bitmap prefilter are shuffled.
    """
    key_verdicts = verdicts.groupBy(DOCUMENT_KEY).agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    keys_with_drops = stored(key_verdicts.filter("NOT all_stay").drop("all_stay"))
    rows = flag_candidate_matches(
        select_with_document_key(documents, struct("*").alias("row")), keys_with_drops
    )
    candidates = lookup_join(rows.filter("is_suspect"), keys_with_drops, DOCUMENT_KEY)
    parts = [
        rows.filter("NOT is_suspect"),
        candidates.filter("one_stays IS NULL"),
        candidates.filter("one_stays")
        .groupBy(DOCUMENT_KEY)
        .agg(min_by("row", to_json("row")).alias("row")),
    ]
    return union_all(part.select("row") for part in parts).select("row.*")
