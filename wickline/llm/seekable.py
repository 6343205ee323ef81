"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers, and struct formats for the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_CHECKSUM_FLAG = 0x80


def write_frames(file: pa.NativeFile, frames: Iterable[bytes], level: int = 3) -> None:
    """Compress each frame independently, with a checksum, and append the seek table."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    entries = [
        struct.pack(_ENTRY_FORMAT, file.write(compressor.compress(frame)), len(frame))
        for frame in frames
    ]
    seek_table = b"".join(entries) + struct.pack(
        _FOOTER_FORMAT, len(entries), 0, _SEEKABLE_MAGIC
    )
    file.write(
        struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
    )


def read_frame_offsets(file: pa.NativeFile) -> list[int]:
    """Return each frame's start offset, followed by the last frame's end offset. Only the seek table is read."""
    footer_size = struct.calcsize(_FOOTER_FORMAT)
    table_end = file.size() - footer_size
    num_frames, flags, magic = (
        struct.unpack(_FOOTER_FORMAT, file.read_at(footer_size, table_end))
        if table_end >= 0
        else (0, 0, 0)
    )
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the file does not end with a seek table")
    entry_size = struct.calcsize(_ENTRY_FORMAT) + (4 if flags & _CHECKSUM_FLAG else 0)
    seek_table = file.read_at(
        num_frames * entry_size, table_end - num_frames * entry_size
    )
    return [
        0,
        *accumulate(
            struct.unpack_from(_ENTRY_FORMAT, seek_table, index * entry_size)[0]
            for index in range(num_frames)
        ),
    ]


def read_frame(file: pa.NativeFile, offsets: list[int], frame_index: int) -> bytes:
    """Read and decompress a single frame."""
    return zstandard.decompress(
        file.read_at(
            offsets[frame_index + 1] - offsets[frame_index], offsets[frame_index]
        )
    )
