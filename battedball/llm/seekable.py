"""Read and write a single token file in the Zstandard seekable format.

A file contains independent frames of little-endian token ids, a skippable frame with the document
index, and a seek table with each frame's compressed size, uncompressed size and checksum.
Decompressing the whole file with any Zstandard tool yields the raw token ids.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from battedball.llm.text_arrays import lengths_to_offsets

# Magic numbers and record layouts of the seekable format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)

_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


class CorruptTokenFileError(ValueError):
    """Raised when a file is corrupt or is not a token file."""


class TokenFileWriter:
    """Appends documents to a stream, buffering less than one frame of token ids."""

    def __init__(self, stream: BinaryIO, bytes_per_id: int, frame_tokens: int):
        self._stream = stream
        self._frame_tokens = frame_tokens
        self._waiting = np.empty(0, f"<u{bytes_per_id}")
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._entries: list[tuple[int, int, int]] = []
        self._index: list[pa.RecordBatch] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._index.append(
            pa.record_batch(
                [doc_ids.to_pylist(), np.diff(offsets)], schema=_INDEX_SCHEMA
            )
        )
        self._waiting = np.concatenate(
            [self._waiting, token_ids.astype(self._waiting.dtype)]
        )
        while len(self._waiting) >= self._frame_tokens:
            self._write_ids()

    def finish(self) -> pa.Table:
        """Flush the last frame, write the index and seek table, and return the index."""
        if len(self._waiting):
            self._write_ids()
        index = pa.Table.from_batches(self._index, _INDEX_SCHEMA).combine_chunks()
        index_bytes = (
            bytes([self._waiting.itemsize])
            + index.to_batches()[0].serialize().to_pybytes()
        )
        self._write_frame(
            _build_skippable_frame(
                _INDEX_MAGIC, self._compressor.compress(index_bytes)
            ),
            b"",
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )
        return index

    def _write_ids(self) -> None:
        uncompressed = self._waiting[: self._frame_tokens].tobytes()
        self._waiting = self._waiting[self._frame_tokens :]
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Reads documents by their position in ``index``, decompressing only the frames they span."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptTokenFileError("the file does not end with a seek table")
        table_size = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(footer_offset - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._frame_places = lengths_to_offsets(self._entries["compressed"])
        index_bytes = self._decompress(
            self._read_frame(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        )
        self._id_type = np.dtype(f"<u{index_bytes[0]}")
        self._frame_starts = lengths_to_offsets(
            self._entries["plain"][:-1] // self._id_type.itemsize
        )
        self._open_frame, self._open_ids = None, None
        self.index = pa.ipc.read_record_batch(
            pa.py_buffer(index_bytes[1:]), _INDEX_SCHEMA
        )
        self.offsets = lengths_to_offsets(self.index["n_tokens"].to_numpy())

    def document(self, position: int) -> np.ndarray:
        return np.concatenate(list(self._parts(*self.offsets[position : position + 2])))

    def _parts(self, start: int, end: int) -> Iterator[np.ndarray]:
        frame_idx = self._frame_starts.searchsorted(start, "right") - 1
        while (frame_start := self._frame_starts[frame_idx]) < end:
            yield self._ids_of_frame(frame_idx)[
                max(start - frame_start, 0) : end - frame_start
            ]
            frame_idx += 1

    def _ids_of_frame(self, frame_idx: int) -> np.ndarray:
        if frame_idx != self._open_frame:
            uncompressed = self._decompress(self._read_frame(frame_idx))
            if _checksum(uncompressed) != self._entries["checksum"][frame_idx]:
                raise CorruptTokenFileError(
                    f"frame {frame_idx} does not match its checksum"
                )
            self._open_frame, self._open_ids = frame_idx, np.frombuffer(
                uncompressed, self._id_type
            )
        return self._open_ids

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(str(error)) from error

    def _read_frame(self, frame_idx: int) -> bytes:
        return self._read(
            self._frame_places[frame_idx], self._entries["compressed"][frame_idx]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFileError("the file is cut off")
        self._stream.seek(int(offset))
        return self._stream.read(int(size))


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
