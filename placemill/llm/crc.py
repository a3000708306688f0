"""Vectorized CRC-32 over many byte strings, for use inside a Spark task.

Strings of equal length are stacked as matrix rows, and their CRC registers are updated one column
at a time. Long strings would produce very wide matrices with few rows, so they are split into
blocks of ``MAX_COLUMNS`` bytes instead. Because the CRC is linear, a string's register is the XOR
of its block registers, each advanced by the number of bytes that follow the block.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from placemill.llm.arrays import sizes_to_offsets, parent_indices, ranges, run_starts

MAX_COLUMNS = 64

# The reflected polynomial and initial value of the CRC-32 variant used by zlib and Spark.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)


def _build_lookup_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * _POLYNOMIAL
    return table


_CRC_TABLE = _build_lookup_table()


def crc32_of_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the unsigned CRC-32 of each ``data[start : start + length]``."""
    n_blocks, prefix_lengths = np.divmod(lengths, MAX_COLUMNS)
    registers = _crc_by_length(data, starts, prefix_lengths, _ALL_ONES)
    if len(long_indices := np.flatnonzero(n_blocks)):
        n_blocks = n_blocks[long_indices]
        string_index = parent_indices(n_blocks)
        block_index = ranges(0, n_blocks)
        block_starts = (starts + prefix_lengths)[long_indices][
            string_index
        ] + block_index * MAX_COLUMNS
        block_crcs = _crc_by_length(
            data, block_starts, np.full(len(block_index), MAX_COLUMNS), np.uint32(0)
        )
        block_crcs = _advance_registers(
            block_crcs, n_blocks[string_index] - 1 - block_index
        )
        suffix_crcs = np.bitwise_xor.reduceat(
            block_crcs, sizes_to_offsets(n_blocks)[:-1]
        )
        registers[long_indices] = (
            _advance_registers(registers[long_indices], n_blocks) ^ suffix_crcs
        )
    return registers ^ _ALL_ONES


def _crc_by_length(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, initial: np.uint32
) -> np.ndarray:
    """Compute CRC registers in batches of equal-length slices and return them in input order."""
    order = np.argsort(lengths.astype(np.uint8), kind="stable")
    registers = np.full(len(starts), initial)
    for indices in np.split(order, run_starts(lengths[order]))[1:]:
        matrix = sliding_window_view(data, lengths[indices[0]])[starts[indices]]
        registers[indices] = _update_registers(registers[indices], matrix)
    return registers


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        registers = (
            _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
        )
    return registers


def _advance_registers(registers: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Advance each register by ``n_blocks`` zero blocks, repeatedly squaring the one-block map."""

    def apply_linear_map(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [tables[i][values >> 8 * i & 255] for i in range(4)]
        )

    # Represent a linear map as four lookup tables, one for each byte of the register.
    identity_tables = np.array(
        [np.arange(256, dtype=np.uint32) << 8 * i for i in range(4)]
    )
    step_tables = _update_registers(
        identity_tables, np.zeros((1, MAX_COLUMNS), np.uint8)
    )
    while n_blocks.any():
        registers = np.where(
            n_blocks & 1, apply_linear_map(step_tables, registers), registers
        )
        step_tables = apply_linear_map(step_tables, step_tables)
        n_blocks = n_blocks >> 1
    return registers
