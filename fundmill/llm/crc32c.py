"""Vectorized CRC-32C (RFC 3720) for batches of messages. Neither the standard library nor Spark has this checksum.

A CRC is linear, so messages are split into blocks that are all processed at once. Each block's register is then
advanced by one zero byte for every byte that follows the block in its message.
"""

import numpy as np

from fundmill.llm.ragged import Ragged, sizes_to_bounds, ranges

POLYNOMIAL = 0x82F63B78
MASK_OFFSET = 0xA282EAD8
ALL_ONES = 0xFFFFFFFF

BLOCK_LEVEL = 4
BLOCK_BYTES = 4 * 2**BLOCK_LEVEL


class Crc32c:
    def __init__(self) -> None:
        half_words = np.arange(2**16, dtype=np.uint32)
        table = np.stack([half_words, half_words << 16])
        prefix = ALL_ONES
        for _ in range(32):
            table = (table >> 1) ^ (table & 1) * np.uint32(POLYNOMIAL)
            prefix = ((prefix ^ POLYNOMIAL) << 1 | 1) if prefix >> 31 else prefix << 1
        self._tables = [table]
        # This prefix takes a zeroed register to the CRC's initial value, so it can safely be left-padded with zeros.
        self._opening = prefix.to_bytes(4, "little")

    def _advance(self, registers: np.ndarray, level: int) -> np.ndarray:
        """Return the registers advanced by `4 * 2**level` zero bytes."""
        while len(self._tables) <= level:
            self._tables.append(self._advance(self._tables[-1], len(self._tables) - 1))
        low, high = self._tables[level]
        return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)

    def plain(self, messages: list[bytes]) -> np.ndarray:
        sizes = np.fromiter(map(len, messages), np.int64, len(messages)) + len(
            self._opening
        )
        block_counts = -(-sizes // BLOCK_BYTES)
        pads = (block_counts * BLOCK_BYTES - sizes).tolist()
        padded = b"".join(
            part
            for pad, message in zip(pads, messages)
            for part in (bytes(pad), self._opening, message)
        )

        registers = np.zeros(block_counts.sum(), np.uint32)
        for words in np.frombuffer(padded, "<u4").reshape(-1, BLOCK_BYTES // 4).T:
            registers = self._advance(registers ^ words, 0)

        remaining_blocks = -ranges(1 - block_counts, block_counts)
        for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
            indices = np.flatnonzero(remaining_blocks >> bit & 1)
            registers[indices] = self._advance(registers[indices], BLOCK_LEVEL + bit)
        return ~Ragged(registers, sizes_to_bounds(block_counts)).reduce(np.bitwise_xor)

    def masked(self, messages: list[bytes]) -> list[int]:
        """Return rotated and offset checksums, since the CRC of data that embeds its own unmasked CRC is constant."""
        checksums = self.plain(messages)
        return ((checksums >> 15 | checksums << 17) + np.uint32(MASK_OFFSET)).tolist()
