"""Compute exact token counts without materializing token ids.

A tokenizer splits a pre-token into the same pieces regardless of context. Its model therefore runs once per distinct
pre-token in the corpus, and a document's token count is the sum of frequency times piece count over its pre-tokens.

The join to the piece counts has two tiers to avoid skew. The most common pre-tokens, which would be hot keys, are
broadcast and joined map-side in the task that reads the text. The rest go through a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, floor, lit, log2, octet_length

from popstrata.llm.documents import DOCUMENT_KEY, select_with_document_key, text_bytes
from popstrata.llm.pre_tokens import PreTokenizer, read_tokenizer_definition
from popstrata.llm.text import iter_python_values
from popstrata.operators.combine import lookup_join
from popstrata.session import scratch_folder, session_settings, stored

# Size limits for the broadcast tier.
MAX_COMMON_PRE_TOKENS = 500_000
MAX_COMMON_BYTES = 32
# A task aggregates and flushes its buffered per-chunk counts once they reach this many entries.
_MAX_BUFFERED_COUNTS = 1_000_000
# Keep Arrow batches small, since Python workers and the JVM retain the buffers of their largest batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_ENTRIES_SCHEMA = "doc_id bigint, text_hash bigint, pre_token string, frequency bigint, n_known bigint"


def _decode_texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (text.decode(errors="replace") for text in iter_python_values(batch["text"]))


def _aggregate_counts(counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    if counts:
        groups = pa.concat_tables(counts).group_by("pre_token", use_threads=False)
        yield from groups.aggregate([("n", "sum")]).to_batches()


def build_piece_table(
    documents: DataFrame, tokenizer_broadcast: Broadcast
) -> DataFrame:
    """Return each distinct ``pre_token`` with the number of text chunks containing it (``spread``) and ``n_pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer.load(tokenizer_broadcast.value)
        buffer = []
        for chunk in (
            chunk
            for batch in batches
            for chunk in pre_tokenizer.frequencies(_decode_texts(batch))
        ):
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from _aggregate_counts(buffer)
                buffer = []
            buffer.append(
                pa.table({"pre_token": chunk.vocabulary, "n": np.bincount(chunk.codes)})
            )
        yield from _aggregate_counts(buffer)

    @arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenizer = PreTokenizer.load(tokenizer_broadcast.value)
        for pre_tokens in batches:
            yield pa.array(
                map(pre_tokenizer.n_pieces, pre_tokens.to_pylist()), pa.int32()
            )

    partial_counts = documents.select(text_bytes().alias("text")).mapInArrow(
        count_pre_tokens, "pre_token string, n_sum bigint"
    )
    vocabulary = partial_counts.groupBy("pre_token").agg(F.sum("n_sum").alias("spread"))
    return vocabulary.withColumn("n_pieces", count_pieces("pre_token"))


def _collect_common_pieces(pieces: DataFrame, max_common: int) -> pa.Table:
    """Collect up to ``max_common`` of the most common short pre-tokens, using a histogram to avoid a global sort."""
    short_pre_tokens = pieces.filter(octet_length("pre_token") <= MAX_COMMON_BYTES)
    # With 16 bins per doubling, 64-bit counts need only about a thousand bins.
    binned = short_pre_tokens.withColumn("grade", floor(16 * log2("spread")))
    remaining_capacity, min_bin = max_common, None
    for bin_index, n_tokens in sorted(
        binned.groupBy("grade").count().collect(), reverse=True
    ):
        if (remaining_capacity := remaining_capacity - n_tokens) < 0:
            break
        min_bin = bin_index
    return (
        binned.filter(col("grade") >= lit(min_bin))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _build_frequency_entries(
    documents: DataFrame, tokenizer_broadcast: Broadcast, common_pieces: Broadcast
) -> DataFrame:
    """Per row, emit each rare pre-token's ``frequency`` and one token subtotal (``n_known``) for the common ones."""

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer.load(tokenizer_broadcast.value)
        for batch in batches:
            keys = batch.select(DOCUMENT_KEY)
            n_known = np.zeros(len(batch), np.int64)
            for vocabulary, text_indices, codes, counts in pre_tokenizer.frequencies(
                _decode_texts(batch)
            ):
                lookup_indices = pc.index_in(
                    vocabulary, common_pieces.value["pre_token"]
                )
                n_pieces = (
                    common_pieces.value["n_pieces"]
                    .take(lookup_indices)
                    .fill_null(0)
                    .to_numpy()[codes]
                )
                np.add.at(n_known, text_indices, n_pieces * counts)
                rare_indices = np.flatnonzero(n_pieces == 0)
                entries = [
                    vocabulary.take(codes[rare_indices]),
                    counts[rare_indices],
                    pa.nulls(len(rare_indices), pa.int64()),
                ]
                yield _to_entries_batch(keys.take(text_indices[rare_indices]), entries)
            # At frequency 0 the pre-token is irrelevant, so use the text hash as the join key to avoid skew.
            yield _to_entries_batch(
                keys,
                [keys["text_hash"].cast(pa.string()), np.zeros_like(n_known), n_known],
            )

    return select_with_document_key(documents, text_bytes().alias("text")).mapInArrow(
        emit_entries, _ENTRIES_SCHEMA
    )


def _to_entries_batch(keys: pa.RecordBatch, columns: list) -> pa.RecordBatch:
    return pa.record_batch(
        [*keys.columns, *columns], [*DOCUMENT_KEY, "pre_token", "frequency", "n_known"]
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    max_common: int = MAX_COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, UTF-8 size (``n_bytes``) and token count (``n_tokens``).

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece ``.model``. Counts match that library's output
    without BOS/EOS tokens, truncation or padding. A special token's string inside a text is one token for
    ``tokenizers`` and plain text for SentencePiece. ``max_common`` only shifts work between the broadcast and shuffle
    joins and never changes a count. Null and empty texts have 0 bytes and tokens. Duplicate rows are preserved, empty
    input produces no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_definition = read_tokenizer_definition(tokenizer_file, tokenizer_dir)
    PreTokenizer.load(
        tokenizer_definition
    )  # Fail fast on an unsupported tokenizer, before any job starts.
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_definition)
    with scratch_folder(spark, "pieces") as scratch_dir, session_settings(
        spark, _SMALL_BATCH_CONF
    ):
        pieces = stored(build_piece_table(documents, tokenizer_broadcast), scratch_dir)
        entries = _build_frequency_entries(
            documents,
            tokenizer_broadcast,
            spark.sparkContext.broadcast(_collect_common_pieces(pieces, max_common)),
        )
        joined = entries.join(
            pieces.select("pre_token", "n_pieces"), "pre_token", "left"
        )
        # Duplicate rows share a key, so divide their total by the number of rows.
        n_tokens = expr(
            "(sum(n_known) + coalesce(sum(frequency * n_pieces), 0)) DIV count(n_known)"
        )
        totals = stored(joined.groupBy(DOCUMENT_KEY).agg(n_tokens.alias("n_tokens")))
    return lookup_join(
        select_with_document_key(
            documents, octet_length(text_bytes()).cast("bigint").alias("n_bytes")
        ),
        totals,
        DOCUMENT_KEY,
    )
