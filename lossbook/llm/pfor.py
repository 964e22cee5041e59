"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, as deltas from the block minimum. The block layout is little-endian::

    minimum (4 bytes) | width (1) | number of exceptions (1) | bytes per exception (1)
    the low ``width`` bits of all deltas, in planes: 128 bytes per whole byte, then 16 per remaining bit
    the positions of the exceptions (1 byte each) | their remaining high bits

``width`` is the smallest bit width that fits the chosen percentile of the deltas; wider deltas are exceptions.
The last block is padded with its last value. Each call is vectorised over its blocks, one matrix row per block.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_SIZE = 128
PERCENTILE = 90.0

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, returning the encoded blocks and the byte offset of each block."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER)
    header["minimum"] = blocks.min(axis=1)
    deltas = blocks - header["minimum"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    header["width"] = _bit_length(np.sort(deltas, axis=1)[:, rank])
    high_bits = deltas >> header["width"][:, None]
    header["exceptions"] = np.count_nonzero(high_bits, axis=1)
    header["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(header)
    layout.header[:] = header.view(np.uint8).reshape(len(blocks), -1)
    for byte, plane in enumerate(layout.byte_planes):
        plane[:] = deltas >> 8 * byte
    top_byte = (deltas >> layout.whole_bits).astype(np.uint8)
    for bit, plane in enumerate(layout.bit_planes):
        plane[:] = np.packbits(top_byte & 1 << bit, axis=1, bitorder="little")
    block_indices, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    layout.places[layout.listed] = positions
    layout.highs[layout.listed] = (
        high_bits[block_indices, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    sizes = np.count_nonzero(layout.used, axis=1)
    return layout.rows[layout.used].tobytes(), np.cumsum(sizes) - sizes


def unpack(
    encoded: bytes, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values in the non-empty index range [``start``, ``stop``), reading only the blocks that hold them."""
    data = np.frombuffer(encoded, np.uint8)
    selected_offsets = block_offsets[
        start // BLOCK_SIZE : (stop + BLOCK_SIZE - 1) // BLOCK_SIZE
    ]
    header = data[selected_offsets[:, None] + np.arange(_HEADER.itemsize)].view(
        _HEADER
    )[:, 0]
    layout = _BlockLayout(header)
    layout.rows[layout.used] = data[selected_offsets[0] :][
        : np.count_nonzero(layout.used)
    ]

    top_byte = np.zeros((len(header), BLOCK_SIZE), np.uint8)
    for plane in reversed(layout.bit_planes):
        top_byte += top_byte + np.unpackbits(plane, axis=1, bitorder="little")
    blocks = top_byte << layout.whole_bits
    for byte, plane in enumerate(layout.byte_planes):
        blocks |= plane.astype(np.uint32) << 8 * byte
    block_indices = np.nonzero(layout.listed)[0]
    high_bits = layout.highs[layout.listed].view("<u4")[:, 0]
    blocks[block_indices, layout.places[layout.listed]] |= (
        high_bits << header["width"][block_indices]
    )
    return (blocks + header["minimum"][:, None]).ravel()[start % BLOCK_SIZE :][
        : stop - start
    ]


class _BlockLayout:
    """Blocks padded to equal-length ``rows``, with a view of each section. ``used`` masks the bytes that are stored."""

    def __init__(self, header: np.ndarray) -> None:
        num_blocks = len(header)
        max_exceptions = int(header["exceptions"].max())
        whole_bytes, remaining_bits = np.divmod(header["width"][:, None], 8)
        self.whole_bits = whole_bytes * np.uint32(8)
        self.listed = np.arange(max_exceptions) < header["exceptions"][:, None]
        sections = [
            np.ones((num_blocks, _HEADER.itemsize), bool),
            np.repeat(np.arange(whole_bytes.max()) < whole_bytes, BLOCK_SIZE, axis=1),
            np.repeat(
                np.arange(remaining_bits.max()) < remaining_bits,
                BLOCK_SIZE // 8,
                axis=1,
            ),
            self.listed,
            (
                self.listed[:, :, None]
                & (np.arange(4) < header["high_bytes"][:, None, None])
            ).reshape(num_blocks, -1),
        ]
        self.used = np.hstack(sections)
        self.rows = np.zeros(self.used.shape, np.uint8)
        section_ends = np.cumsum([section.shape[1] for section in sections])
        self.header, low_bytes, low_bits, self.places, high_bytes = np.split(
            self.rows, section_ends[:-1], axis=1
        )
        self.byte_planes = _split_planes(low_bytes, BLOCK_SIZE)
        self.bit_planes = _split_planes(low_bits, BLOCK_SIZE // 8)
        self.highs = high_bytes.reshape(num_blocks, max_exceptions, 4)


def _split_planes(section: np.ndarray, plane_size: int) -> list[np.ndarray]:
    return [
        section[:, start : start + plane_size]
        for start in range(0, section.shape[1], plane_size)
    ]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
