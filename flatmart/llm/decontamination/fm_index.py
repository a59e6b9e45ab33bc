"""An FM-index over integer symbols (Ferragina and Manzini, 2000), with vectorised phrase search."""

import numpy as np

# Suffix array sampling interval. Locating a match takes at most this many steps.
SAMPLE_RATE = 8


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        self.zeros = len(bits) - int(self._through[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_indices = positions >> 6
        shifted = self._words[word_indices] >> (positions & 63).astype(np.uint64)
        return (shifted & 1).astype(bool), self._through[
            word_indices
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude and Navarro's matrix layout).

    Levels partition by the least significant bit first, so symbols are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols, plus the equal symbols before each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, vector in enumerate(self._levels):
            bit, ones = vector.read(positions)
            if symbols is not None:
                bit = symbols >> level & 1
            positions = np.where(bit, vector.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive `symbols`, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search each `symbols[end - length : end]`; return its first row and count."""
        rows = np.tile([[0], [self._size]], len(ends))
        active = np.arange(len(ends))
        for num_matched in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > num_matched) & (rows[0, active] < rows[1, active])
            ]
            symbol = symbols[ends[active] - num_matched - 1]
            in_alphabet = (symbol > 0) & (symbol <= self._largest)
            rows[:, active] = (
                self._preceding.rank(rows[:, active], symbol) * in_alphabet
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[active[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.rank(rows[~is_sampled])
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling; the last symbol must be the unique minimum.

    Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    prefix_length = 2
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = rank[suffixes[tied]] << 32 | rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
