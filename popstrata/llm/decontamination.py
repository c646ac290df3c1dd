"""Detect benchmark contamination in a training corpus, using a positional index of the corpus.

Each benchmark item (``item_id``, ``text``) is split into overlapping word n-grams. An item shorter than the window
yields one n-gram, and an item with no words yields none. N-grams shared by several items are searched only once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    unhex,
)

from popstrata.llm.documents import DOCUMENT_KEY, filter_by_verdicts, text_or_empty
from popstrata.llm.positional_index import PositionalIndex, tokenize_words
from popstrata.operators.combine import lookup_join
from popstrata.session import scratch_folder, stored

WINDOW_WORDS = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct n-grams as ``item_id``, ``words`` and ``phrase_id`` (a digest of the words)."""
    items = benchmark.select(
        "item_id", tokenize_words(text_or_empty()).alias("words")
    ).filter("size(words) > 0")
    start_positions = sequence(
        lit(1), greatest(size("words") - window_words + 1, lit(1))
    )
    ngrams = items.withColumn("first", explode(start_positions))
    ngrams = ngrams.select(
        "item_id", F.slice("words", "first", window_words).alias("words")
    )
    return ngrams.withColumn(
        "phrase_id", unhex(md5(array_join("words", " ")))
    ).distinct()


def build_contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return `DOCUMENT_KEY`, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``n_hit`` counts the words covered by any n-gram match, including proximity matches when ``slop`` is set.
    ``item_ids`` lists the distinct matching items, sorted as strings. Items with a null id count toward ``n_hit``
    but aren't listed, and benchmark rows that share an id count as one item. Null and empty texts have no words
    and are never contaminated. An empty benchmark flags nothing.
    """
    ngrams = build_benchmark_ngrams(benchmark, window_words)
    matches = index.search(ngrams.select("phrase_id", "words").distinct(), slop)

    preceding_window = (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hit_counts = (
        matches.withColumn("n_new", n_new_hits)
        .groupBy(DOCUMENT_KEY)
        .agg(F.sum("n_new").alias("n_hit"))
    )

    phrase_items = ngrams.select("phrase_id", col("item_id").cast("string"))
    matched_items = lookup_join(
        matches.select(*DOCUMENT_KEY, "phrase_id").distinct(), phrase_items, "phrase_id"
    )
    items_per_doc = matched_items.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    return lookup_join(
        lookup_join(index.lengths(), hit_counts, DOCUMENT_KEY),
        items_per_doc,
        DOCUMENT_KEY,
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Run `build_contamination_report` against a temporary index that is deleted afterwards.

    Duplicate rows each get a report row, an empty input gives an empty report, and other columns are ignored.
    """
    with scratch_folder(documents.sparkSession, "postings") as scratch:
        return stored(
            build_contamination_report(
                PositionalIndex.build(documents, scratch), benchmark, window_words, slop
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns and any uncontaminated duplicates."""
    report = find_contamination(documents, benchmark, window_words, slop)
    return filter_by_verdicts(
        documents, report.filter("contaminated").withColumn("kept", lit(False))
    )
