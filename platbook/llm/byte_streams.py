"""Stream raw file bytes sequentially through Spark's readers, without loading whole files into memory."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.operators.frames import union_all

# Any byte could be the separator. This one splits the byte order mark, which the text reader would otherwise strip.
_SEPARATOR = b"\xbb"
_FILE_METADATA_COLUMNS = ("_metadata.file_path AS path", "_metadata.file_size AS size")

_PASSTHROUGH_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "encoding": "ISO-8859-1",
}
# The shaded Hadoop client bundled with Spark reads this setting from the second key.
_PASSTHROUGH_EXTENSION_KEYS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


class ByteStream:
    """Buffered reader for a file of ``size`` bytes. Chunks are fetched lazily and buffered until discarded."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self.size = size
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._first = 0

    def read(self, start: int, length: int) -> bytes:
        """Read ``length`` bytes at offset ``start``. Returns fewer only at the end of the file."""
        while self._first + len(self._held) < start + length and self._fetch():
            pass
        return bytes(
            memoryview(self._held)[start - self._first : start + length - self._first]
        )

    def find(self, wanted: bytes, start: int, max_bytes: int) -> int | None:
        """Return the first offset of ``wanted`` that lies entirely within ``max_bytes`` after ``start``, or None."""
        end = start + max_bytes
        while (
            index := self._held.find(wanted, start - self._first, end - self._first)
        ) < 0:
            buffer_end = self._first + len(self._held)
            if buffer_end >= end or not self._fetch():
                return None
            start = max(start, buffer_end - len(wanted))
        return self._first + index

    def skip_to(
        self, pattern: re.Pattern[bytes], start: int, max_match_length: int
    ) -> int:
        """Discard everything before the next match and return its offset, or the file size if there is none.

        Matches are assumed to be at most ``max_match_length`` bytes long.
        """
        while not (match := pattern.search(self._held, max(start - self._first, 0))):
            self.forget(self._first + max(len(self._held) - max_match_length, 0))
            if not self._fetch():
                return self.size
        self.forget(self._first + match.start())
        return self._first

    def forget(self, end: int) -> None:
        """Discard the buffered bytes before ``end``. They must not be read again."""
        del self._held[: end - self._first]
        self._first = end

    def _fetch(self) -> bool:
        chunk = next(self._chunks, None)
        if chunk is not None:
            self._held += chunk
        return chunk is not None


def read_file_parts(
    spark: SparkSession, path: str, suffixes: Sequence[str]
) -> DataFrame:
    """Read files as rows of ``path``, ``size`` and a binary ``part``, keeping each file's parts in order in one task.

    Files with one of the ``suffixes`` are chunked by the text reader, with a passthrough codec that prevents
    decompression and input splitting. Any other file is read as a single part, and so must be under 2 GB.
    """
    file_name = F.col("_metadata.file_name")
    other_files = spark.read.format("binaryFile").load(path)
    part_dfs = []
    for suffix in suffixes:
        options = _PASSTHROUGH_OPTIONS | dict.fromkeys(
            _PASSTHROUGH_EXTENSION_KEYS, suffix
        )
        lines = spark.read.options(**options).text(
            path, lineSep=_SEPARATOR.decode("ISO-8859-1")
        )
        part_dfs.append(
            lines.filter(file_name.endswith(suffix)).selectExpr(
                *_FILE_METADATA_COLUMNS, "binary(value) AS part"
            )
        )
        other_files = other_files.filter(~file_name.endswith(suffix))
    return union_all(
        [*part_dfs, other_files.selectExpr(*_FILE_METADATA_COLUMNS, "content AS part")]
    )


def streamed_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, ByteStream]]:
    """Yield the path and stream of each file in a partition of :func:`read_file_parts`. Consume them in order."""
    for (path, size), chunks in groupby(
        _concat_file_parts(batches), key=lambda entry: entry[:2]
    ):
        yield path, ByteStream(
            _restore_separators(path, size, (chunk for _, _, chunk in chunks)), size
        )


def _concat_file_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield one chunk per file per batch by joining its parts with the separator."""
    for batch in batches:
        offsets = np.append(0, pc.run_end_encode(batch["path"]).run_ends)
        parts = pa.ListArray.from_arrays(offsets.astype(np.int32), batch["part"])
        for first_row, chunk in zip(
            offsets.tolist(),
            pc.binary_join(parts, pa.scalar(_SEPARATOR, batch["part"].type)),
        ):
            yield batch["path"][first_row].as_py(), batch["size"][
                first_row
            ].as_py(), chunk.as_buffer()


def _restore_separators(
    path: str, size: int, chunks: Iterable[pa.Buffer]
) -> Iterator[bytes]:
    """Reinsert the separator after each chunk, using the file size to detect a trailing separator.

    A size mismatch means the bytes read are not the stored bytes. It raises so it is not mistaken for a corrupt file.
    """
    remaining = size
    for chunk in chunks:
        remaining -= len(chunk)
        if remaining < 0:
            break
        yield memoryview(chunk)
        if remaining:
            remaining -= 1
            yield _SEPARATOR
    if remaining:
        raise OSError(f"{path} was changed or inflated while it was read")
