"""A wavelet matrix: an id sequence stored as bit planes that can be queried without decoding.

Plane 0 stores the most significant bit of every id. Each later plane stores the next bit, after
stably partitioning the ids by the previous bit, zeros first (Claude, Navarro and Ordonez 2015).
Rank maps a position in one plane to the same id's position in the next, and select is the inverse.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starweave.llm.ragged import lengths_to_offsets

WORD_DTYPE = np.dtype("<u8")

# Words per block. The rank directory stores one count per block, a 12.5% space overhead.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


@dataclass(frozen=True)
class BitPlane:
    """A vector of ``size`` bits packed into ``blocks`` of words, LSB first and zero-padded."""

    blocks: np.ndarray
    size: int

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        )

    @cached_property
    def n_zeros(self) -> int:
        """The number of zero bits."""
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into an array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.size, bitorder="little"
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        n_bits = np.clip(offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64).astype(
            WORD_DTYPE
        )
        masked = self.blocks[block] & (
            (WORD_DTYPE.type(1) << n_bits) - WORD_DTYPE.type(1)
        )
        return self._ones_before[block] + np.bitwise_count(masked).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        ones = self._ones_before
        n_before = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        block = np.searchsorted(n_before, ranks, "right") - 1
        bits = np.unpackbits(
            self.blocks[block].view(np.uint8), axis=1, bitorder="little"
        )
        mask = (
            np.cumsum(bits == bit, axis=1, dtype=np.int16)
            > (ranks - n_before[block])[:, None]
        )
        return block * BLOCK_BITS + mask.argmax(axis=1)

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` ids stored in ``words`` of shape (planes, blocks, ``BLOCK_WORDS``)."""

    words: np.ndarray
    size: int

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        n_planes = max_id.bit_length()
        n_blocks = len(ids) // BLOCK_BITS + 1
        planes = np.zeros((n_planes, n_blocks * BLOCK_BITS // 8), np.uint8)
        for plane, shift in zip(planes, reversed(range(n_planes))):
            is_one = (ids & (1 << shift)) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(is_one, bitorder="little")
            ids = np.concatenate([ids.compress(~is_one), ids.compress(is_one)])
        return cls.from_bytes(planes.data, len(ids))

    @classmethod
    def from_bytes(cls, planes: memoryview, size: int) -> "WaveletMatrix":
        """Load a matrix of ``size`` ids from the raw bytes of its ``words``."""
        shape = (-1, size // BLOCK_BITS + 1, BLOCK_WORDS)
        return cls(np.frombuffer(planes, WORD_DTYPE).reshape(shape), size)

    @cached_property
    def planes(self) -> list[BitPlane]:
        """The bit planes, from most to least significant."""
        return [BitPlane(blocks, self.size) for blocks in self.words]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.follow(bits, positions)
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count occurrences of ``token`` in ``[start, stop)``, by default the whole sequence."""
        lo, hi = self._descend(token, start, self.size if stop is None else stop)
        return hi - lo

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token`` with the given zero-based ranks."""
        positions = self._descend(token, 0, 0)[0] + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = (token >> shift) & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids in order by inverting the partitioning; much faster than ``access``."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            is_one = plane.bits().view(bool)
            partitioned, ids = ids, np.empty_like(ids)
            ids[np.flatnonzero(~is_one)] = partitioned[: plane.n_zeros]
            ids[np.flatnonzero(is_one)] = partitioned[plane.n_zeros :] | (1 << shift)
        return ids

    def _descend(self, token: int, start: int, stop: int) -> list[int]:
        """Map a range through all planes to the contiguous range of its ``token`` occurrences."""
        if token >> len(self.planes):
            return [0, 0]
        bounds = np.array([start, stop])
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            bounds = plane.follow((token >> shift) & 1, bounds)
        return bounds.tolist()
