"""Read a single gzip member (RFC 1952) in bounded memory, up to the point of any truncation or corruption."""

import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

_CHUNK_BYTES = 1 << 14


class GzipMember:
    """Reader for the decompressed content of the gzip member at file offset `start`.

    A read may begin at most `window` bytes before any previous read.

    `stop` is the file offset where the member ends, or where decompression failed. `problem` is None if the
    member passed its CRC and length checks, and otherwise `truncated` or `bad_gzip`.
    """

    def __init__(self, file: pa.NativeFile, start: int, window: int) -> None:
        self._file, self._window = file, window
        self.start = self.stop = start
        self.problem: str | None = None
        self._held = bytearray()
        self._origin = 0
        self._size = 0
        try:
            for chunk, position in self._pieces():
                self._size = self._size + len(chunk)
                self.stop = position
                if self._size <= window:
                    self._held += chunk
        except EOFError:
            self.problem = "truncated"
        except zlib.error:
            self.problem = "bad_gzip"
        # Content larger than the window is decompressed again, lazily, as it is read.
        self._coming = self._pieces()
        if self._size > window:
            self._held.clear()

    def size(self) -> int:
        return self._size

    def read_at(self, nbytes: int, offset: int) -> bytes:
        while self._origin + len(self._held) < min(offset + nbytes, self._size):
            self._held += next(self._coming)[0]
            bytes_to_evict = min(
                max(offset - self._window - self._origin, 0), len(self._held)
            )
            del self._held[:bytes_to_evict]
            self._origin += bytes_to_evict
        return bytes(self._held[offset - self._origin : offset - self._origin + nbytes])

    def position_after(self, length: int) -> int:
        """Return the file offset reached after decompressing the first `length` bytes of content."""
        return max(
            (position for _, position in self._pieces(length)), default=self.start
        )

    def _pieces(
        self, bytes_remaining: int = sys.maxsize
    ) -> Iterator[tuple[bytes, int]]:
        """Yield consecutive decompressed chunks, each paired with the file offset after it."""
        decompressor = zlib.decompressobj(wbits=31)
        position = self.start
        while bytes_remaining and not decompressor.eof:
            compressed = self._file.read_at(_CHUNK_BYTES, position)
            chunk = decompressor.decompress(
                compressed, min(bytes_remaining, _CHUNK_BYTES)
            )
            if not compressed and not chunk:
                raise EOFError
            position += len(compressed) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
            bytes_remaining -= len(chunk)
            yield chunk, position
