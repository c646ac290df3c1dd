"""Mix the sources of a corpus to target weights, producing shards of fixed-length word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Each output shard samples a block
count per source, and a per-source permutation selects the blocks (`popstrata.llm.shard_draws`). Slots and blocks
are then joined by index. Planning uses only word counts; the text itself is shuffled only in `Mix.blocks`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from popstrata.llm.documents import (
    DOCUMENT_KEY,
    select_with_document_key,
    materialize_with_row_no,
    text_bytes,
)
from popstrata.llm.shard_draws import SLOTS_SCHEMA, ShardSampler
from popstrata.llm.text import iter_python_values
from popstrata.operators.combine import lookup_join
from popstrata.operators.ordered import OrderedGroups, sum_before
from popstrata.sources.extracts import literal_table

Source = str | None
Weights = Mapping[Source, float]

BLOCK_WORDS = 1024
SHARD_BLOCKS = 1024
MAX_PASSES = 3
# Sources are weighted by name, so the list is collected to the driver. Exceeding this raises rather than truncates.
MAX_SOURCES = 100_000

_TEXTS_PER_BATCH = 1024
_SOURCES_SCHEMA = "source string, source_no bigint, source_size bigint, target double"


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: int
) -> list[float]:
    """Allocate ``total`` by weight, capping sources at ``max_passes`` times their size and redistributing the excess."""
    weights, targets = [Fraction(weight) for weight in weights], [0.0] * len(sizes)
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    remaining_words = Fraction(total)
    remaining_weight = sum(weights)
    # The source with the lowest size-to-weight ratio reaches its cap first.
    for idx in sorted(
        filter(weights.__getitem__, range(len(sizes))),
        key=lambda i: sizes[i] / weights[i],
    ):
        share = min(
            remaining_words * weights[idx] / remaining_weight, max_passes * sizes[idx]
        )
        targets[idx], remaining_words, remaining_weight = (
            float(share),
            remaining_words - share,
            remaining_weight - weights[idx],
        )
    return targets


def _word_bounds(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of each word, splitting on ASCII whitespace."""
    codes = np.frombuffer(text, np.uint8)
    in_word = np.zeros(len(codes) + 2, bool)
    in_word[1:-1] = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)


def _word_count() -> Column:
    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(_word_bounds(text)) for text in iter_python_values(texts)], pa.int64()
        )

    return count_words(text_bytes())


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode rows of ``text`` and ``spans`` into one row per span, with the span's text as ``passage``."""
    chunks = (
        batch.slice(i, _TEXTS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _TEXTS_PER_BATCH)
    )
    for batch in chunks:
        spans = batch["spans"].flatten()
        word_ranges = zip(
            spans.field("first_word").to_pylist(), spans.field("n_words").to_pylist()
        )
        passages = []
        for text, n_spans in zip(
            iter_python_values(batch["text"]),
            batch["spans"].value_lengths().to_pylist(),
        ):
            bounds = _word_bounds(text)
            for _, (first_word, n_words) in zip(range(n_spans), word_ranges):
                passages.append(
                    text[bounds[first_word, 0] : bounds[first_word + n_words - 1, 1]]
                )
        yield pa.RecordBatch.from_struct_array(spans).append_column(
            "passage", pa.array(passages, pa.binary())
        )


class Mix:
    """A seeded, weighted mix of ``documents``, which need a ``source`` column in addition to their id and text.

    ``weights`` is a mapping from source to weight, or a function that builds one from the corpus's sources, passed
    in code point order with null last. Null is a valid source, and sources without a weight are excluded.
    ``total_words`` (default: the corpus word count) is allocated across sources, with at most ``max_passes``
    passes over any one. Each source contributes exactly its target word count. All blocks are full, except a
    source's last block and the block that completes its target.

    Words are delimited by ASCII whitespace. Null and empty texts have no words and are never sampled; long texts
    span as many blocks as needed. Duplicate rows count as separate documents. Empty input produces empty results,
    and extra columns are ignored. The mix is independent of row order and partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights | Callable[[list[Source]], Weights],
        total_words: int | None = None,
        max_passes: int = MAX_PASSES,
        block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS,
        seed: int = 0,
    ):
        self._documents = documents
        self._spark = documents.sparkSession
        doc_sizes = materialize_with_row_no(
            select_with_document_key(
                documents, col("source").cast("string"), _word_count().alias("size")
            )
        )
        size_by_source = dict(
            doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1)
        )
        if len(size_by_source) > MAX_SOURCES:
            raise ValueError(
                f"The corpus has more than {MAX_SOURCES} sources; group them before mixing."
            )

        names = sorted(size_by_source, key=lambda name: (name is None, name))
        weights = weights(names) if callable(weights) else weights
        sizes = [size_by_source[name] for name in names]
        total_words = sum(sizes) if total_words is None else total_words
        targets = allocate_capped_targets(
            sizes, [weights.get(name, 0) for name in names], total_words, max_passes
        )

        source_rows = list(zip(names, range(len(names)), sizes, targets))
        self.sources = broadcast(
            literal_table(self._spark, source_rows, _SOURCES_SCHEMA)
        )
        self._rows = lookup_join(doc_sizes, self.sources, "source")
        quotas = np.rint(targets).astype(np.int64)
        self._draws = ShardSampler(
            np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed
        )

    def slots(self) -> DataFrame:
        """Return the ``source_no``, ``block`` and ``n_words`` assigned to each ``shard`` and ``slot``."""
        sampler = self._draws

        def sample_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for series_no in batch["id"].to_pylist():
                    yield from sampler.series(series_no)

        n_partitions = min(
            sampler.n_series, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return self._spark.range(
            0, sampler.n_series, 1, max(n_partitions, 1)
        ).mapInArrow(sample_slots, SLOTS_SCHEMA)

    def spans(self) -> DataFrame:
        """Map word spans of the input documents to output slots.

        Each span takes ``n_words`` starting at ``first_word`` from the row identified by `DOCUMENT_KEY` and
        ``row_no``, and assigns them to a ``shard`` and ``slot`` at word offset ``place``.
        """
        block_words = self._draws.block_words
        non_empty_docs = self._rows.filter("size > 0").select(
            *DOCUMENT_KEY,
            "row_no",
            "source_no",
            "size",
            xxhash64(lit(self._draws.seed), *DOCUMENT_KEY).alias("lot"),
        )
        packed = OrderedGroups(
            non_empty_docs, ["source_no"], ["lot", *DOCUMENT_KEY, "row_no"]
        ).scan(begin=sum_before(col("size")))
        doc_blocks = packed.withColumn(
            "block",
            expr(
                f"explode(sequence(begin DIV {block_words}, (begin + size - 1) DIV {block_words}))"
            ),
        )
        block_start = col("block") * block_words
        start = greatest("begin", block_start)
        end = least(col("begin") + col("size"), block_start + col("n_words"))
        # Force a sort-merge join: slots expand from a short range of series ids, so Spark would wrongly broadcast them.
        assigned = doc_blocks.join(
            self.slots().hint("merge"), ["source_no", "block"]
        ).filter(start < end)
        return assigned.select(
            *DOCUMENT_KEY,
            "row_no",
            "source_no",
            "shard",
            "slot",
            (start - block_start).alias("place"),
            (start - col("begin")).alias("first_word"),
            (end - start).alias("n_words"),
        )

    def usage(self) -> DataFrame:
        """Return each row's `DOCUMENT_KEY`, ``source``, ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_counts = (
            self.spans().groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        )
        return self._rows.join(sampled_counts, "row_no", "left").selectExpr(
            *DOCUMENT_KEY,
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )

    def blocks(self) -> DataFrame:
        """Build the output blocks: ``shard``, ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``text``.

        Passages keep their original whitespace, and documents within a block are separated by a blank line.
        """
        spans = self.spans()
        span = struct(
            "source_no", "shard", "slot", "place", "doc_id", "first_word", "n_words"
        )
        key = struct(*DOCUMENT_KEY).alias("key")
        spans_by_doc = spans.groupBy(key, "row_no").agg(
            collect_list(span).alias("spans")
        )
        texts = (
            select_with_document_key(self._documents, text_bytes().alias("text"))
            .select(key, "text")
            .dropDuplicates(["key"])
        )
        schema = spans.select(inline(array(span))).schema.add("passage", "binary")
        passages = (
            texts.join(spans_by_doc, "key")
            .select("text", "spans")
            .mapInArrow(_extract_passages, schema)
        )
        passages_by_slot = passages.groupBy("shard", "slot", "source_no").agg(
            F.sum("n_words").alias("n_words"),
            expr(
                "sort_array(collect_list(struct(place, doc_id, string(passage) AS passage))) AS parts"
            ),
        )
        return passages_by_slot.join(self.sources, "source_no").select(
            "shard",
            "slot",
            "source",
            "n_words",
            col("parts.doc_id").alias("doc_ids"),
            array_join("parts.passage", "\n\n").alias("text"),
        )
