"""Read and write WARC 1.1 records in dictionary-compressed Zstandard files, per the IIPC spec.

A file starts with a skippable frame containing the dictionary. Each record is a separate frame,
which allows random access while common headers and markup are shared through the dictionary.
"""

import io
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 112 << 10

_FRAME_HEADER = "<II"
_SAMPLE_BYTES = 32 << 10
_MIN_SAMPLES = 16
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 20


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def serialise(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join((header.encode(), block, b"\r\n\r\n"))


def train_compressor(
    records: list[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``records``; return its frame and the compressor that uses it."""
    samples = [
        r[i : i + _SAMPLE_BYTES]
        for r in records
        for i in range(0, len(r), _SAMPLE_BYTES)
    ]
    target_size = sum(map(len, samples)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    # Repeat the samples to reach the trainer's minimum, since a file may have only one record.
    samples *= -(-_MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        max(1024, min(target_size, DICTIONARY_BYTES)), samples, k=256, d=8, level=level
    )
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = (
        struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
    )
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Stream records from the start of the file, or from the frame at ``offset``."""
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(file))
    if offset is not None:
        file.seek(offset)
    reader = decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    with io.BufferedReader(reader) as stream:
        yield from _parse_records(stream)


def read_frames(
    file: BinaryIO, frame_ranges: Iterable[tuple[int, int]]
) -> Iterator[Record]:
    """Yield the records in the given (offset, length) frames without reading other records."""
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(file))
    for offset, length in frame_ranges:
        file.seek(offset)
        yield from _parse_records(
            io.BytesIO(decompressor.decompress(file.read(length)))
        )


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record is cut short")
        yield Record(fields, block)


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the leading dictionary, decompressing it if needed; return None if there is none."""
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return None
    content = file.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)
