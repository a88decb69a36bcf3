"""Byte-plane and bit-plane compression of token ids.

Ids are split into fixed-size blocks. Each block is transposed so that plane p holds byte (or bit) p
of every id, and each plane is compressed as one zstandard frame. With a small vocabulary the high planes
are all zero and compress to almost nothing, so 32-bit ids suit any vocabulary at negligible cost.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

ID_TYPE = np.dtype("<u4")
# Number of planes per block for each transpose unit.
PLANE_COUNTS = {"byte": 4, "bit": 32}


def pack(
    ids: np.ndarray, block_tokens: int, unit: str, level: int
) -> list[list[bytes]]:
    """Compress each block of `ids` into planes, least significant first. The last block may be partial."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    blocks = (
        ids[start : start + block_tokens].astype(ID_TYPE)
        for start in range(0, len(ids), block_tokens)
    )
    return [
        [compressor.compress(plane.tobytes()) for plane in _split_planes(block, unit)]
        for block in blocks
    ]


def unpack(blocks: Sequence[Sequence[bytes]], n_tokens: int) -> np.ndarray:
    """Decompress `n_tokens` ids from `blocks` produced by `pack`. A corrupt plane fails its checksum."""
    decompressor = zstandard.ZstdDecompressor()
    planes = (
        [np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in block]
        for block in blocks
    )
    return np.concatenate([_merge_planes(block) for block in planes])[:n_tokens]


def _split_planes(block: np.ndarray, unit: str) -> list[np.ndarray]:
    byte_planes = list(block.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T)
    if unit == "byte":
        return byte_planes
    return [
        np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)
    ]


def _merge_planes(planes: list[np.ndarray]) -> np.ndarray:
    if len(planes) == PLANE_COUNTS["bit"]:
        bits = [
            np.unpackbits(plane) << plane_idx % 8
            for plane_idx, plane in enumerate(planes)
        ]
        planes = [
            np.bitwise_or.reduce(bits[start : start + 8])
            for start in range(0, len(bits), 8)
        ]
    return np.column_stack(planes).view(ID_TYPE).ravel()
