"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

All numbers are little-endian. The segment layout is::

    magic "PFR1" | value count u32 | block offsets and final end offset, u32 | blocks

Each block holds 128 values::

    minimum u32 | width u8 | exception count u8 | bytes per exception u8 | planes | exceptions

Values are stored as deltas from the block minimum in ``width`` bit planes, where plane ``b`` holds
bit ``b`` of all 128 deltas. A delta that does not fit is an exception, stored as its one-byte
position in the block followed by its high bits. The last block is padded with its minimum.
"""

import math
import struct

import numpy as np

MAGIC = b"PFR1"
BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
PERCENTILE = 90
SEGMENT_HEADER = struct.Struct("<4sI")
BLOCK_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("size", "u1")]
)
EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])


def encode(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode a segment, using the smallest bit width that fits ``percentile``% of each block."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    tail = values[len(values) // BLOCK_SIZE * BLOCK_SIZE :]
    padding = np.full(-len(values) % BLOCK_SIZE, tail.min(initial=2**32 - 1), np.uint32)
    blocks = np.concatenate([values, padding], dtype=np.uint32).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    deltas = blocks - minimum[:, None]
    width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minimum
    )
    high_bits = deltas >> width[:, None]
    block, position = np.nonzero(high_bits)

    headers = np.empty(len(blocks), BLOCK_HEADER)
    headers["minimum"], headers["width"] = minimum, width
    headers["count"] = np.bincount(block, minlength=len(blocks))
    headers["size"] = 1 + (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8
    records, byte_mask = _block_layout(headers)
    for bit in range(records["planes"].shape[1]):
        is_set = (deltas & (1 << bit)).astype(bool)
        records["planes"][:, bit] = np.packbits(is_set).reshape(-1, PLANE_BYTES)
    slot = np.arange(len(block)) - np.searchsorted(block, block)
    records["exceptions"]["place"][block, slot] = position
    records["exceptions"]["high"][block, slot] = high_bits[block, position]

    index = np.concatenate(
        [[0], np.cumsum(np.count_nonzero(byte_mask, axis=1))]
    ).astype("<u4")
    body = records.view(np.uint8)[byte_mask.ravel()]
    return SEGMENT_HEADER.pack(MAGIC, len(values)) + index.tobytes() + body.tobytes()


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    magic, count = SEGMENT_HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("Not a patched frame-of-reference segment")
    start, stop, _ = slice(start, stop).indices(count)
    index = np.frombuffer(
        segment, "<u4", math.ceil(count / BLOCK_SIZE) + 1, SEGMENT_HEADER.size
    )
    body = np.frombuffer(segment, np.uint8)[SEGMENT_HEADER.size + index.nbytes :]
    if len(body) != index[-1]:
        raise ValueError("The segment is not as long as its index says")
    first_block = start // BLOCK_SIZE
    offsets = index[first_block : math.ceil(max(start, stop) / BLOCK_SIZE) + 1]

    header_bytes = body[offsets[:-1, None] + np.arange(BLOCK_HEADER.itemsize)]
    headers = header_bytes.ravel().view(BLOCK_HEADER)
    records, byte_mask = _block_layout(headers)
    records.view(np.uint8)[byte_mask.ravel()] = body[offsets[0] : offsets[-1]]
    values = np.repeat(headers["minimum"], BLOCK_SIZE)
    for bit in range(records["planes"].shape[1]):
        values += np.unpackbits(records["planes"][:, bit]) * np.uint32(1 << bit)
    block, slot = np.nonzero(records["exceptions"]["high"])
    patches = records["exceptions"][block, slot]
    values[block * BLOCK_SIZE + patches["place"]] += (
        patches["high"] << headers["width"][block]
    )
    return values[start - first_block * BLOCK_SIZE :][: max(stop - start, 0)]


def _block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per block, sized to fit the largest, and a mask of the bytes to store."""
    max_width = int(headers["width"].max(initial=0))
    max_exceptions = int(headers["count"].max(initial=0))
    fields = [
        ("header", BLOCK_HEADER),
        ("planes", np.uint8, (max_width, PLANE_BYTES)),
        ("exceptions", EXCEPTION_DTYPE, (max_exceptions,)),
    ]
    records = np.zeros(len(headers), fields)
    records["header"] = headers
    plane = np.arange(max_width, dtype=np.uint8).repeat(PLANE_BYTES)
    slot, byte = np.divmod(
        np.arange(max_exceptions * EXCEPTION_DTYPE.itemsize), EXCEPTION_DTYPE.itemsize
    )
    byte_masks = [
        np.ones((len(headers), BLOCK_HEADER.itemsize), bool),
        plane < headers["width"][:, None],
        (slot < headers["count"][:, None]) & (byte < headers["size"][:, None]),
    ]
    return records, np.hstack(byte_masks)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)
