"""Assign a source block to each slot in the output shards of a data mix.

Shards are grouped into series that tasks sample independently. Each series is allocated a proportional share of every
source's slots, and each of its shards samples multinomial source counts in proportion to the remaining allocation.
The composition therefore varies from shard to shard, while the totals match the targets exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from popstrata.llm.permutation import permute, splitmix64

SLOTS_SCHEMA = (
    "shard bigint, slot bigint, source_no bigint, block bigint, n_words bigint"
)
SHARDS_PER_SERIES = 64


def sample_source_counts(
    rng: np.random.Generator, n_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``available``, resampling any excess over a source's capacity."""
    counts = np.zeros_like(available)
    while n_missing := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(n_missing, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class ShardSampler:
    """Samples a mix's slots, given each source's available (``sizes``) and target (``quotas``) word counts."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def n_slots(self) -> np.ndarray:
        """The slot count per source: all its blocks for each full epoch, plus enough for the rest of its quota."""
        n_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return n_epochs * self._blocks_for(self.sizes) + self._blocks_for(remainder)

    @property
    def n_shards(self) -> int:
        return -(-int(self.n_slots.sum()) // self.shard_blocks)

    @property
    def n_series(self) -> int:
        return -(-self.n_shards // SHARDS_PER_SERIES)

    def series(self, series_index: int) -> Iterator[pa.RecordBatch]:
        """Yield a `SLOTS_SCHEMA` batch per shard in a series. Deterministic given the fields and ``series_index``."""
        start_shard = series_index * SHARDS_PER_SERIES
        end_shard = min((series_index + 1) * SHARDS_PER_SERIES, self.n_shards)
        offsets = self._slots_before(start_shard)
        end_offsets = self._slots_before(end_shard)
        for shard in range(start_shard, end_shard):
            rng = np.random.default_rng([self.seed, shard])
            counts = sample_source_counts(
                rng,
                (end_offsets - offsets).sum() // (end_shard - shard),
                end_offsets - offsets,
            )
            sources = np.repeat(np.arange(len(counts)), counts)
            sample_indices = (
                np.arange(len(sources))
                + (offsets - (np.cumsum(counts) - counts))[sources]
            )
            blocks, n_words = self._blocks_at(sources, sample_indices)
            position_cols = {
                "shard": np.full(len(sources), shard),
                "slot": rng.permutation(len(sources)),
            }
            yield pa.record_batch(
                position_cols
                | {"source_no": sources, "block": blocks, "n_words": n_words}
            )
            offsets = offsets + counts

    def _blocks_for(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    def _slots_before(self, shard: int) -> np.ndarray:
        """Return each source's slot allocation before ``shard``. A phase offset spreads tiny sources over the mix."""
        n_shards = self.n_shards
        phases = (splitmix64(np.arange(len(self.sizes))) % np.uint64(n_shards)).astype(
            np.int64
        )
        per_shard, remainder = np.divmod(self.n_slots, n_shards)
        return per_shard * shard + (remainder * shard + phases) // n_shards

    def _blocks_at(
        self, sources: np.ndarray, sample_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each source and sample index to a block and the number of words to take from it.

        Each epoch over a source uses its own permutation of the full blocks. The partial block always comes last.
        """
        sizes = self.sizes[sources]
        epochs, indices = np.divmod(sample_indices, self._blocks_for(sizes))
        n_full_blocks = sizes // self.block_words
        permutation_keys = splitmix64(
            splitmix64(splitmix64(sources) ^ np.uint64(self.seed))
            ^ epochs.astype(np.uint64)
        )
        blocks = indices.copy()
        is_full = indices < n_full_blocks
        blocks[is_full] = permute(
            indices[is_full], n_full_blocks[is_full], permutation_keys[is_full]
        )
        remaining_words = (
            np.minimum(sizes, self.quotas[sources] - epochs * sizes)
            - indices * self.block_words
        )
        return blocks, np.minimum(remaining_words, self.block_words)
