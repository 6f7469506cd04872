"""Mix scheduling: per-source word targets and the assignment of blocks to output slots."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

# Each shard group has exact per-source quotas, so that groups can be sampled independently.
SHARDS_PER_GROUP = 16
SLOTS_DDL = "shard bigint, position bigint, source_no bigint, epoch bigint, block bigint, n_tokens bigint"

_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixOptions:
    """Mix settings.

    ``budget`` is the output size as a multiple of the input word count, and ``max_epochs`` caps the
    number of passes over any one source.
    """

    budget: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 512
    shard_blocks: int = 4096
    seed: int = 0


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], options: MixOptions
) -> list[float]:
    """Allocate the budget by weight. Any excess over a source's epoch cap is reallocated by weight."""
    limits = [Fraction(options.max_epochs) * size for size in sizes]
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(options.budget) * sum(sizes)
    remaining_weight = sum(active_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        target = min(
            limits[source], remaining_words * active_weights[source] / remaining_weight
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    The permutation is never materialized in memory.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = _splitmix64(key)
            left, right = right, left ^ (_splitmix64(right ^ key) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].astype(np.int64) >= sizes[pending]]
    return permuted.astype(np.int64)


class Schedule:
    """Assigns source blocks to the slots of all output shards.

    Each shard group can be computed independently and deterministically; ``deals`` is the number
    of groups. A source's slots visit its blocks once per epoch, in a different order each time. Its
    partial last block ends an epoch, and its final slot is truncated to meet the word target exactly.
    """

    def __init__(
        self, sizes: Sequence[int], targets: Sequence[float], options: MixOptions
    ):
        self.options = options
        self.sizes = np.array(sizes, np.int64)
        self.words = np.floor(targets).astype(np.int64)
        self.blocks = _ceil_div(self.sizes, options.block_words)
        epochs, remainder = np.divmod(self.words, np.maximum(self.sizes, 1))
        self.quotas = epochs * self.blocks + _ceil_div(remainder, options.block_words)
        self.shards = int(_ceil_div(self.quotas.sum(), options.shard_blocks))
        self.deals = _ceil_div(self.shards, SHARDS_PER_GROUP)

    def slots(self, group_id: int) -> list[pa.RecordBatch]:
        """Return the slots of each shard in a group, with source counts drawn from a multinomial."""
        shards = range(
            group_id * SHARDS_PER_GROUP,
            min((group_id + 1) * SHARDS_PER_GROUP, self.shards),
        )
        assigned = self.quotas * shards.start // self.shards
        quota_end = self.quotas * shards.stop // self.shards
        rng = np.random.default_rng([self.options.seed, group_id])
        batches = []
        for shard in shards:
            counts = _draw_counts(
                rng,
                quota_end - assigned,
                (quota_end - assigned).sum() // (shards.stop - shard),
            )
            sources = np.repeat(np.arange(len(counts)), counts)
            slot_indexes = (
                np.arange(len(sources))
                + (assigned - (counts.cumsum() - counts))[sources]
            )
            columns = {
                "shard": np.full(len(sources), shard),
                "position": rng.permutation(len(sources)),
                "source_no": sources,
            }
            batches.append(
                pa.record_batch(columns | self._blocks_of(sources, slot_indexes))
            )
            assigned = assigned + counts
        return batches

    def _blocks_of(
        self, sources: np.ndarray, slot_indexes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the epoch, block and token count of each slot, given its index within its source."""
        block_words = self.options.block_words
        sizes = self.sizes[sources]
        epochs, steps = np.divmod(slot_indexes, self.blocks[sources])
        keys = np.full(len(sources), self.options.seed, np.uint64)
        for key_part in (sources, epochs):
            keys = _splitmix64(keys) ^ key_part.astype(np.uint64)
        blocks = steps.copy()
        is_full = steps < sizes // block_words
        blocks[is_full] = permute(
            steps[is_full], sizes[is_full] // block_words, keys[is_full]
        )
        epoch_words = np.minimum(sizes, self.words[sources] - epochs * sizes)
        n_tokens = np.minimum(block_words, epoch_words - steps * block_words)
        return {"epoch": epochs, "block": blocks, "n_tokens": n_tokens}


def _draw_counts(
    rng: np.random.Generator, quotas: np.ndarray, num_slots: int
) -> np.ndarray:
    """Draw multinomial counts proportional to the remaining quotas, redrawing any excess."""
    counts = np.zeros_like(quotas)
    while unfilled := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _ceil_div(dividend, divisor: int):
    return (dividend + divisor - 1) // divisor
