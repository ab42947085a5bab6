"""Zstandard framing for ``.warc.zst`` files: an optional dictionary, then one frame per record."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import zstandard

# Zstandard format constants (RFC 8878), plus the skippable frame WARC uses for the dictionary.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
_SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_RLE_BLOCK_TYPE = 1
_CHECKSUM_FLAG = 0x04

_READ_CHUNK_BYTES = 1 << 20
# A 4-byte RLE block can expand to 128 KB, so a chunk of this size decompresses to at most 64 MB.
_DECOMPRESS_CHUNK_BYTES = 1 << 11
MAX_SPARK_VALUE_BYTES = 2**31 - 1


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class FrameReader:
    """Sequential archive reader that holds one frame in memory at a time."""

    def __init__(
        self, stream: BinaryIO, max_content_bytes: int = MAX_SPARK_VALUE_BYTES
    ) -> None:
        self._stream = stream
        self._position = 0
        self._limit = max_content_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self.offset = 0

    def frames(self) -> Iterator[bytes]:
        """Yield each compressed frame, setting ``offset`` to its start position.

        Frame boundaries depend only on block headers, so corrupt data in one frame does not prevent
        reading the next. Skippable frames are ignored, except for a leading dictionary.
        """
        while magic := self._stream.read(4):
            self.offset, self._position = self._position, self._position + 4
            if magic == _FRAME_MAGIC:
                yield self._rest_of_frame()
            elif magic in _SKIPPABLE_MAGICS:
                content = self._take(int.from_bytes(self._take(4), "little"))
                if magic == _DICTIONARY_FRAME_MAGIC:
                    self._load_dictionary(content)
            else:
                raise ArchiveError("no Zstandard frame starts here")

    def decode(self, frame: bytes) -> bytes:
        """Decompress a frame and verify its declared size and checksum.

        The size limit is enforced after each chunk to guard against decompression bombs.
        """
        decoder = self._decompressor.decompressobj()
        chunks = []
        size = 0
        try:
            self._admit(zstandard.frame_content_size(frame))
            for start in range(0, len(frame), _DECOMPRESS_CHUNK_BYTES):
                chunks.append(
                    decoder.decompress(frame[start : start + _DECOMPRESS_CHUNK_BYTES])
                )
                self._admit(size := size + len(chunks[-1]))
        except zstandard.ZstdError as error:
            raise ArchiveError(str(error)) from error
        if not decoder.eof:
            raise ArchiveError("the frame is incomplete")
        return b"".join(chunks)

    def _admit(self, size: int) -> None:
        if size > self._limit:
            raise ArchiveError(f"the frame holds more than {self._limit} bytes")

    def _load_dictionary(self, content: bytes) -> None:
        if self.offset:
            raise ArchiveError(
                "a dictionary may only stand at the start of the archive"
            )
        if content.startswith(_FRAME_MAGIC):
            content = self.decode(content)
        if not content.startswith(_DICTIONARY_MAGIC):
            raise ArchiveError("the dictionary frame holds no dictionary")
        try:
            self._decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        except zstandard.ZstdError as error:
            raise ArchiveError(f"the dictionary is damaged: {error}") from error

    def _rest_of_frame(self) -> bytes:
        descriptor = self._take(1)
        header_size = zstandard.frame_header_size(_FRAME_MAGIC + descriptor)
        parts = [_FRAME_MAGIC, descriptor, self._take(header_size - 5)]
        is_last = False
        while not is_last:
            header = self._take(3)
            bits = int.from_bytes(header, "little")
            is_last = bits & 1
            block_type = bits >> 1 & 3
            block_size = bits >> 3
            parts += header, self._take(
                1 if block_type == _RLE_BLOCK_TYPE else block_size
            )
        if descriptor[0] & _CHECKSUM_FLAG:
            parts.append(self._take(4))
        return b"".join(parts)

    def _take(self, size: int) -> bytes:
        # Read in chunks so a corrupt length cannot force an allocation far beyond the file size.
        chunks, self._position = [], self._position + size
        while size:
            chunks.append(self._stream.read(min(size, _READ_CHUNK_BYTES)))
            if not chunks[-1]:
                raise ArchiveError("the archive ends inside a frame")
            size -= len(chunks[-1])
        return b"".join(chunks)


def start_archive(
    samples: Sequence[bytes], dictionary_bytes: int, level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's leading dictionary frame and the compressor for its records.

    The dictionary is trained on ``samples``. It is omitted if there are too few samples.
    """
    try:
        size = min(dictionary_bytes, sum(map(len, samples)) // 16)
        dictionary = zstandard.train_dictionary(
            size, list(samples), k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dictionary_frame = (
        _DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(content)) + content
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True
    )
