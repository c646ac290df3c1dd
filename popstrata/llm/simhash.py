"""Near-duplicate detection with SimHash fingerprints and a distributed Gray-order index.

Distinct fingerprints are globally sorted by Gray rank and split into pages of bounded size. A task searches each
page with `popstrata.llm.gray_index`. The index level above the pages is a table of masked bit patterns, and a
self-join on it determines which parts of different pages need to be compared.

With a single sort order, near-duplicates could differ in any of the leading bits, so each page would have to be
compared with thousands of others. The index is therefore built for ``max_distance + 1`` bit rotations.
Near-duplicates share the entire leading block of bits (the blocking key) in at least one rotation, so each index
can prune candidates whose keys differ.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    col,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)

from popstrata.llm.documents import (
    DOCUMENT_KEY,
    select_with_document_key,
    dedup_priority,
    materialize_with_row_no,
    filter_by_verdicts,
    text_bytes,
)
from popstrata.llm.gray_index import find_leaders, gray_ranks
from popstrata.llm.text import iter_python_values, iter_text_chunks
from popstrata.operators.combine import lookup_join
from popstrata.operators.graph import connected_components
from popstrata.session import scratch_folder, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
PAGE_SIZE = 1 << 20


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield a text's word shingles, one list per chunk."""
    words, is_short = [], True
    for chunk in iter_text_chunks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        is_short &= len(words) < shingle_words
        yield list(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        )
    if is_short and words:
        yield [b" ".join(words)]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(shingles)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: a bit is set if it is set in the XXH64 of over half the word shingles.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text, shingle_words)
                for text in iter_python_values(texts)
            ],
            pa.int64(),
        )

    return simhash(text_bytes())


def _rotate_left(bits_expr: str, shift_expr: str) -> Column:
    # Shift counts are taken modulo 64.
    return expr(
        f"shiftleft({bits_expr}, {shift_expr}) | shiftrightunsigned({bits_expr}, -({shift_expr}))"
    )


def sort_by_gray_rank(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    """Left-rotate each ``fingerprint`` by each rotation (``turn``) into ``bits``; sort by rotation and Gray rank."""
    exploded = fingerprints.select("fingerprint", explode(lit(rotations)).alias("turn"))
    ranked = exploded.select(
        "turn", _rotate_left("fingerprint", "turn").alias("bits")
    ).withColumn("rank", col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    # Flip the sign bit so that signed values sort in unsigned order.
    ranked = ranked.withColumn("rank", expr("rank ^ shiftleft(1L, 63)"))
    return ranked.repartitionByRange("turn", "rank").sortWithinPartitions(
        "turn", "rank"
    )


def _pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into pages of at most ``page_size`` rows, each covering a single rotation."""
    buffer, remaining_capacity = [], page_size
    for batch in batches:
        while len(batch):
            rotations = batch["turn"].to_numpy()
            if buffer and (
                not remaining_capacity or buffer[0]["turn"][0].as_py() != rotations[0]
            ):
                yield pa.concat_batches(buffer)
                buffer, remaining_capacity = [], page_size
            n_rows = min(
                remaining_capacity,
                int(np.searchsorted(rotations, rotations[0], side="right")),
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_capacity = remaining_capacity - n_rows
    if buffer:
        yield pa.concat_batches(buffer)


def _search_pages(
    sorted_fingerprints: DataFrame, max_distance: int, key_bits: int, page_size: int
) -> DataFrame:
    """Search each page, returning rows that link to a different ``leader`` or whose key may span a page boundary."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in _pages(batches, page_size):
            bits = page["bits"].to_numpy()
            leaders = bits[find_leaders(bits.view(np.uint64), max_distance, key_bits)]
            keys = bits >> 64 - key_bits
            is_boundary = (keys == keys[0]) | (keys == keys[-1])
            position_cols = {
                "turn": page["turn"],
                "page": np.full(len(bits), page["rank"][0].as_py()),
                "key": keys,
            }
            result = pa.record_batch(
                position_cols
                | {"bits": bits, "leader": leaders, "at_edge": is_boundary}
            )
            yield result.filter(is_boundary | (leaders != bits))

    return sorted_fingerprints.mapInArrow(
        search_partition,
        "turn int, page bigint, key bigint, bits bigint, leader bigint, at_edge boolean",
    )


def _search_across_pages(
    boundary_rows: DataFrame, max_distance: int, key_bits: int
) -> DataFrame:
    """Find links for keys that span multiple pages, pruning page pairs whose bit patterns rule out a match."""
    page_patterns = boundary_rows.groupBy("turn", "key", "page").agg(
        expr("~(bit_and(bits) ^ bit_or(bits)) AS mask"),
        bit_and("bits").alias("pattern"),
    )
    other_patterns = page_patterns.toDF(
        "turn", "key", "other_page", "other_mask", "other_pattern"
    )
    distance_lower_bound = expr(
        "bit_count((pattern ^ other_pattern) & mask & other_mask)"
    )
    candidate_pairs = (
        page_patterns.join(other_patterns, ["turn", "key"])
        .filter("page < other_page")
        .filter(distance_lower_bound <= max_distance)
    )
    exploded_pairs = candidate_pairs.selectExpr(
        "turn",
        "key",
        "page AS first_page",
        "other_page",
        "explode(array(page, other_page)) AS page",
    )

    def search_page_pair(page_pair: pa.Table) -> pa.Table:
        bits = page_pair["bits"].to_numpy().view(np.uint64)
        bits = bits[np.argsort(gray_ranks(bits))]
        split_index = np.count_nonzero(
            page_pair["page"].to_numpy() == page_pair["first_page"].to_numpy()
        )
        leaders = bits[find_leaders(bits, max_distance, key_bits, split_index)]
        result = pa.table(
            {
                "turn": page_pair["turn"],
                "bits": bits.view(np.int64),
                "leader": leaders.view(np.int64),
            }
        )
        return result.filter(leaders != bits)

    pair_rows = lookup_join(
        boundary_rows.select("turn", "key", "page", "bits"),
        exploded_pairs,
        ["turn", "key", "page"],
        "inner",
    )
    return pair_rows.groupBy("turn", "first_page", "other_page").applyInArrow(
        search_page_pair, "turn int, bits bigint, leader bigint"
    )


def connect_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Label rows of distinct ``fingerprint`` values with their connected ``component`` in the near-duplicate graph.

    The search is exact. It emits at most one link per fingerprint for each page or page pair searched, rather than
    all near-duplicate pairs, and no task holds more than two pages in memory.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    key_bits = 64 // (max_distance + 1)
    sorted_fingerprints = sort_by_gray_rank(
        fingerprints, [i * key_bits for i in range(max_distance + 1)]
    )
    with scratch_folder(fingerprints.sparkSession, "gray-index") as scratch_dir:
        page_results = stored(
            _search_pages(sorted_fingerprints, max_distance, key_bits, page_size),
            scratch_dir,
        )
        cross_page_links = _search_across_pages(
            page_results.filter("at_edge"), max_distance, key_bits
        )
        links = page_results.select(cross_page_links.columns).unionByName(
            cross_page_links
        )
        endpoint_cols = [
            _rotate_left("bits", "-turn").alias("node"),
            _rotate_left("leader", "-turn").alias("neighbour"),
        ]
        return connected_components(
            fingerprints, links.select(endpoint_cols), "fingerprint"
        )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` flag.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Exactly one row per component
    is kept, even if that id is duplicated. Null and empty texts have fingerprint 0 and are linked like any other.
    Empty input produces no rows, and other columns are ignored.
    """
    fingerprinted = materialize_with_row_no(
        select_with_document_key(
            documents, fingerprint(shingle_words).alias("fingerprint")
        )
    )
    with scratch_folder(documents.sparkSession, "fingerprints") as scratch_dir:
        distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
            F.min(dedup_priority()).alias("first"), count("*").alias("n_rows")
        )
        members = stored(
            connect_fingerprints(
                stored(distinct_fingerprints, scratch_dir), max_distance, page_size
            )
        )
    components = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    with_component = lookup_join(
        fingerprinted, members.select("fingerprint", "component"), "fingerprint"
    )
    return lookup_join(with_component, components, "component").selectExpr(
        *DOCUMENT_KEY,
        "fingerprint",
        "first.doc_id AS component_id",
        "n_rows AS component_size",
        "row_no = first.row_no AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component, as selected by `group_near_duplicates`, preserving all columns."""
    return filter_by_verdicts(
        documents, group_near_duplicates(documents, shingle_words, max_distance)
    )
