"""Queries that run each operator with production parameters on a directory of corpus tables.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from importlib.resources import files
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from popstrata.llm.decontamination import find_contamination
from popstrata.llm.documents import DOCUMENT_KEY, select_with_document_key
from popstrata.llm.exact_dedup import DigestIndex
from popstrata.llm.fixity import audit_replicas, list_replicas
from popstrata.llm.html_extraction import extract_main_text
from popstrata.llm.mixing import Mix, Source, Weights
from popstrata.llm.quality_classifier import THRESHOLD, QualityClassifier
from popstrata.llm.secret_scan import (
    BASE_DETECTORS,
    DETECTORS,
    EXAMPLE,
    LIVE,
    scan_secrets,
)
from popstrata.llm.simhash import group_near_duplicates
from popstrata.llm.token_counts import count_tokens
from popstrata.llm.url_filter import apply_url_rules
from popstrata.operators.combine import lookup_join
from popstrata.sources.storage import Location, MissingInputError

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Load the equivalent DuckDB statement for the named query from the ``sql`` directory."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the holdout set, the third of all ids used to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on ``documents``, excluding the held-out labels."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(documents, labels.filter(~is_held_out()))


def cycling_weights(sources: list[Source]) -> Weights:
    """Assign `SOURCE_WEIGHTS` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = read_table(spark, data_dir, "documents")
    scores = fit_quality_classifier(documents, data_dir).score(documents)
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_copies(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Pick the document to keep per distinct text. With ``index_path``, also deduplicate against earlier batches."""
    verdicts = DigestIndex(spark, index_path).add(
        read_table(spark, data_dir, "documents"), batch=data_dir
    )
    return verdicts.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets in each document, treating the document as a repository and its source as the owner.

    Base detectors report the full span of every match, so an assignment's span starts at the variable name. The
    extra detectors report only the span of the value, and only if it is classified as live.
    """
    documents = read_table(spark, data_dir, "documents")
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    is_base = col("kind").isin(base_kinds)
    verdict = col("verdict")
    secrets = scan_secrets(documents, owner="source", repository="doc_id").filter(
        is_base | (verdict == LIVE)
    )

    detector_position = array_position(
        lit([detector.kind for detector in DETECTORS]), col("kind")
    )
    start = when(is_base, col("match_start")).otherwise(col("start"))
    span = struct(
        start, detector_position, concat_ws(":", "kind", start, "end").alias("label")
    )
    count_conditions = {f"n_{kind}": col("kind") == kind for kind in base_kinds}
    count_conditions |= {"n_live": verdict == LIVE, "n_example": verdict == EXAMPLE}
    span_lists = {
        "base": collect_list(when(is_base, span)),
        "spans": collect_list(span),
    }
    summaries = secrets.groupBy(DOCUMENT_KEY).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(
            array_join(sort_array(spans)["label"], ",").alias(name)
            for name, spans in span_lists.items()
        ),
    )
    report = (
        lookup_join(select_with_document_key(documents), summaries, DOCUMENT_KEY)
        .fillna(0, list(count_conditions))
        .fillna("", list(span_lists))
    )
    base_sha256 = sha2("base", 256).alias("base_sha256")
    return report.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        base_sha256,
        "spans",
        "n_live",
        "n_example",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the same size as the corpus."""
    usage = Mix(read_table(spark, data_dir, "documents"), cycling_weights).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def tokens_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER_FILE)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def replica_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between WARC replicas. ``data_dir`` has one subdirectory per replica instead of tables."""
    replica_dirs = {
        name: f"{data_dir}/{name}"
        for name, n_bytes in Location(spark, data_dir).entries()
        if n_bytes is None
    }
    if not replica_dirs:
        raise MissingInputError(f"{data_dir} holds no folder of archives.")
    return audit_replicas(
        list_replicas(spark, replica_dirs), expected=list(replica_dirs)
    )
