"""Log-frequency Bloom filter (Talbot and Osborne, 2007) for compact approximate counts.

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level
up to that level. A lookup probes successive levels until the first miss. Levels are therefore
never underestimated, and each level of overestimation requires another false positive.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from firmscope.llm.batches import GOLDEN_RATIO, chain

# All bits of an entry are stored in one 64-bit word, so a probe costs one memory access.
BITS_SET_PER_ENTRY = 5


@dataclass(frozen=True)
class Quantizer:
    """Logarithmic quantizer where level n covers counts in ``[base ** (n - 1), base ** n)``."""

    base: int = 2

    @property
    def floors(self) -> np.ndarray:
        """Minimum count for each level, starting at level 1."""
        return np.array([self.base**n for n in range(63) if self.base**n < 1 << 62])

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize counts to levels. A count of 0 maps to level 0."""
        return np.searchsorted(self.floors, counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Dequantize each level to the midpoint of its count range."""
        return np.append(0, (self.floors * (1.0 + self.base) - 1) / 2)[levels]


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys map to ascending shard IDs."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int32
    )


def build_shard(keys: np.ndarray, levels: np.ndarray, bits_per_entry: int) -> bytes:
    """Build a shard's bit array from keys and their levels, sized for the number of entries."""
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_locate_bits(keys, level, np.uint64(len(words))))
    return words.tobytes()


class LogFrequencyFilter:
    """Bloom filter shards concatenated for lookups. Missing shards are treated as empty."""

    def __init__(
        self, bits: Mapping[int, bytes], num_shards: int, quantizer: Quantizer
    ):
        shard_buffers = [bits.get(shard_id, bytes(8)) for shard_id in range(num_shards)]
        self.sizes = np.array([len(buffer) // 8 for buffer in shard_buffers], np.uint64)
        self.starts = (np.cumsum(self.sizes) - self.sizes).astype(np.int64)
        self.bits = b"".join(shard_buffers)
        self.quantizer = quantizer

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the approximate count of each key."""
        return self.quantizer.counts(self.levels(keys))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level: the number of successful probes before the first miss."""
        words = np.frombuffer(self.bits, np.uint64)
        shard_ids = get_shard_ids(keys, len(self.sizes))
        levels = np.zeros(len(keys), np.int8)
        active_indices = np.arange(len(keys))
        for level in range(1, len(self.quantizer.floors) + 1):
            active_shards = shard_ids[active_indices]
            offsets, masks = _locate_bits(
                keys[active_indices], level, self.sizes[active_shards]
            )
            active_indices = active_indices[
                words[self.starts[active_shards] + offsets] & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def _locate_bits(
    keys: np.ndarray, level: int, num_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offset and bitmask for each key at the given level."""
    entry_hashes = chain(keys, np.uint64(level))
    offsets = ((entry_hashes >> np.uint64(32)) * num_words >> np.uint64(32)).astype(
        np.int64
    )
    bit_hashes = entry_hashes * GOLDEN_RATIO
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (bit_hashes >> np.uint64(58 - 6 * bit) & np.uint64(63))
    return offsets, masks
