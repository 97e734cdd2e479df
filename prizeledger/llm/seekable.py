"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, flag and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class CorruptBundleError(ValueError):
    """Raised when a file's contents do not match its seek table or record headers."""


class FrameWriter:
    """Appends frames to a file and writes the seek table on :meth:`finish`."""

    def __init__(self, file: BinaryIO, level: int = 3):
        self.size = 0
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def append(self, content: bytes) -> int:
        """Compress ``content`` into one frame, write it and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self.size += len(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads frames by index, using the seek table at the end of the file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        table_end = file.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        if table_end < 0:
            raise CorruptBundleError("The file is too short for a seek table.")
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(table_end, struct.calcsize(_FOOTER_FORMAT))
        )
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or table_size > table_end:
            raise CorruptBundleError(
                "The file does not end in a seek table with checksums."
            )
        self._entries = list(
            struct.iter_unpack(
                _ENTRY_FORMAT, self._read(table_end - table_size, table_size)
            )
        )
        self._starts = [0, *accumulate(size for size, _, _ in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Decompress one frame and validate its size and checksum against the seek table."""
        compressed_size, content_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(
                f"Frame {index} cannot be decompressed."
            ) from error
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise CorruptBundleError(f"Frame {index} does not match the seek table.")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
