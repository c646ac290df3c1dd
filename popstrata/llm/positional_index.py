"""A distributed positional inverted index with phrase and proximity search, built entirely from Spark expressions.

The index is partitioned by document, so building it needs no shuffle: each task writes the postings for its own
documents, sorted by term. A search subtracts each term's offset in the phrase from its positions, turning every
posting list into a list of candidate start positions. The rarest terms' lists are intersected first, and the long
lists of common terms are checked only at the remaining candidates. Each posting also stores one byte of the next
word's hash, which lets an exact search filter out most of a posting list in the task that reads it.

Terms are stored as 64-bit word hashes, which are several times cheaper to sort, write and join than strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    concat,
    explode,
    expr,
    first,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from popstrata.llm.documents import (
    DOCUMENT_KEY,
    select_with_document_key,
    flag_candidate_matches,
    text_or_empty,
)
from popstrata.llm.text import ascii_lower
from popstrata.operators.combine import lookup_join
from popstrata.session import scratch_folder, materialize_and_count, stored, work_folder

POSTINGS_SCHEMA = (
    "term bigint, doc_id bigint, text_hash bigint, position int, follower smallint"
)

# Number of rarest terms per phrase used for candidate generation.
N_RARE_TERMS = 3
# Row limit for broadcasting a table of search terms, whose rows have a small fixed size.
# Larger tables are joined to the postings with a shuffle.
MAX_BROADCAST_TERMS = 1 << 20
_N_FOLLOWER_CODES = 256

# List the characters individually: Java matches such a class with a lookup table, which is faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


def tokenize_words(text: Column) -> Column:
    """Split text into an ordered array of words on non-alphanumeric ASCII characters, lowercasing A to Z."""
    return regexp_extract_all(ascii_lower(text), lit(f"[^{_SEPARATORS}]+"), 0)


def _explode_terms(df: DataFrame, position_col: str) -> DataFrame:
    """Explode ``words`` into rows of ``term``, ``position_col`` and ``follower`` (one byte of the next word's hash)."""
    other_cols = df.drop("words").columns
    pairs = arrays_zip(
        col("words").alias("this"), F.slice("words", 2, size("words")).alias("next")
    )
    term, next_term = (
        when(word.isNotNull(), xxhash64(word))
        for word in (col("pair.this"), col("pair.next"))
    )
    follower = next_term.bitwiseAND(_N_FOLLOWER_CODES - 1).cast("smallint")
    # Use an outer generator so Spark doesn't infer a size filter that would tokenize each text twice.
    exploded = df.select(
        *other_cols, posexplode_outer(pairs).alias(position_col, "pair")
    )
    return exploded.select(
        term.alias("term"), *other_cols, position_col, follower.alias("follower")
    )


class PositionalIndex:
    """The stored postings of a corpus: ``term``, `DOCUMENT_KEY`, zero-based ``position`` and ``follower``.

    A sentinel posting with a null term follows each row's last word, so the index also records every row's length.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ):
        self.postings = spark.read.schema(POSTINGS_SCHEMA).parquet(path)
        self._max_broadcast_terms = max_broadcast_terms

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index every word of every document, writing to ``path`` (which must not exist) or a new shared folder."""
        path = path or work_folder(documents.sparkSession, "postings")
        words = concat(tokenize_words(text_or_empty()), array(lit(None).cast("string")))
        postings = _explode_terms(
            select_with_document_key(documents, words.alias("words")), "position"
        )
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls(documents.sparkSession, path)

    def lengths(self) -> DataFrame:
        """Return the `DOCUMENT_KEY` and ``n_words`` of each indexed row."""
        return self.postings.filter("term IS NULL").select(
            *DOCUMENT_KEY, col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, given as rows with a unique ``phrase_id`` and a ``words`` array.

        A phrase matches at ``start`` if every term is at its expected position or at most ``slop`` words later,
        and at least one term is exactly in position. ``slack`` is the largest displacement: 0 for an exact match,
        positive for a proximity match. Returns `DOCUMENT_KEY`, ``phrase_id``, ``start``, ``end`` (exclusive) and
        ``slack``. Matches in duplicate rows are reported once, and empty phrases never match.
        """
        delays = explode(sequence(lit(0), lit(slop)))
        terms = _explode_terms(
            phrases.select("phrase_id", size("words").alias("n_terms"), "words"),
            "offset",
        )
        query_terms = terms.withColumn(
            "wanted_follower", when(lit(slop == 0), col("follower"))
        ).drop("follower")
        with scratch_folder(phrases.sparkSession, "search") as scratch:
            query_terms = stored(query_terms, f"{scratch}/wanted")
            vocabulary = self._stored_terms(
                query_terms.select("term").distinct(), f"{scratch}/vocabulary"
            )
            query_postings = self.postings.join(vocabulary, "term", "left_semi")
            rare_terms = self._stored_terms(
                _select_rarest_terms(query_terms, query_postings), f"{scratch}/rare"
            )
            candidates = stored(
                _intersect_postings(self.postings.join(rare_terms, "term"), delays),
                f"{scratch}/candidates",
            )
            candidate_terms = candidates.join(query_terms, "phrase_id").withColumn(
                "delay", delays
            )
            return stored(
                _verify_candidates(
                    candidate_terms.withColumn(
                        "position", expr("start + offset + delay")
                    ),
                    query_postings,
                )
            )

    def _stored_terms(self, terms: DataFrame, path: str) -> DataFrame:
        """Materialize a table of terms and add a broadcast hint if its row count is within the limit."""
        terms, n_rows = materialize_and_count(terms, path=path)
        return broadcast(terms) if n_rows <= self._max_broadcast_terms else terms


def _select_rarest_terms(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Select the rarest terms of each phrase, dropping phrases with a term that is missing from the corpus."""
    term_counts = lookup_join(query_terms, postings.groupBy("term").count(), "term")
    n_expected = expr(f"count / IF(wanted_follower IS NULL, 1, {_N_FOLLOWER_CODES})")
    by_rarity = Window.partitionBy("phrase_id").orderBy(
        n_expected.asc_nulls_first(), "offset"
    )
    ranked = term_counts.withColumns(
        {"rank": row_number().over(by_rarity), "least": first("count").over(by_rarity)}
    )
    return ranked.filter(
        col("least").isNotNull() & (col("rank") <= N_RARE_TERMS)
    ).select(*query_terms.columns, "rank")


def _intersect_postings(rare_postings: DataFrame, delays: Column) -> DataFrame:
    """Intersect the offset-adjusted posting lists of each phrase's rare terms to get candidate start positions."""
    filtered_postings = rare_postings.filter(
        "wanted_follower IS NULL OR wanted_follower = follower"
    )
    starts = filtered_postings.withColumn("delay", delays).withColumn(
        "start", expr("position - offset - delay")
    )
    by_start = starts.filter("start >= 0").groupBy(
        *DOCUMENT_KEY, "phrase_id", "n_terms", "start"
    )
    match_counts = by_start.agg(
        expr("bit_count(bit_or(shiftleft(1, rank))) AS n_lists")
    )
    return match_counts.filter(
        col("n_lists") == least("n_terms", lit(N_RARE_TERMS))
    ).select(*DOCUMENT_KEY, "phrase_id", "start")


def _verify_candidates(allowed_positions: DataFrame, postings: DataFrame) -> DataFrame:
    """Keep the candidates for which ``postings`` contains every term at one of its ``allowed_positions``."""
    candidate_postings = flag_candidate_matches(
        postings, allowed_positions, [*DOCUMENT_KEY, "position"]
    ).filter("is_suspect")
    matched_terms = lookup_join(
        allowed_positions,
        candidate_postings,
        [*DOCUMENT_KEY, "position", "term"],
        "left_semi",
    )
    match_key = [*DOCUMENT_KEY, "phrase_id", "start", "n_terms"]
    min_delays = matched_terms.groupBy(*match_key, "offset").agg(
        F.min("delay").alias("delay")
    )
    matches = min_delays.groupBy(match_key).agg(
        expr("start + max(offset + delay) + 1 AS end"),
        F.max("delay").alias("slack"),
        expr("count(*) = n_terms AND min(delay) = 0 AS is_whole"),
    )
    return matches.filter("is_whole").drop("n_terms", "is_whole")
