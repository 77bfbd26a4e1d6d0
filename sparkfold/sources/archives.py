"""Lines of text files inside ZIP archives, read by one task per archive (small ones share a task)."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkfold.sources.text import file_name

SCHEMA = "archive string, member string, line_no bigint, line string"
#: Lines that are handed to Spark at once.
LINES_AT_ONCE = 20_000


def _without_end(line: bytes) -> bytes:
    """A line without its line feed and one carriage return right before that."""
    return line[:-2] if line.endswith(b"\r\n") else line.removesuffix(b"\n")


def _member_lines(content: bytes, member: str | None, archive: str) -> Iterator[tuple[str, int, bytes]]:
    with zipfile.ZipFile(io.BytesIO(content)) as opened:
        chosen = [file for file in opened.infolist() if not file.is_dir() and member in (None, file.filename)]
        if member is not None and not chosen:
            raise FileNotFoundError(f"no member {member} in archive {archive}")
        for file in chosen:
            # Reading to the end also compares the checksum.
            for number, line in enumerate(io.BufferedReader(opened.open(file)), 1):
                yield file.filename, number, _without_end(line)


def read_archive_lines(
    spark: SparkSession, paths: str | Sequence[str], member: str | None = None, root: str | None = None
) -> DataFrame:
    """Rows ``(archive, member, line_no, line)`` for the lines of ZIP archives (files named ``*.zip``).

    ``paths`` are archives or folders, in any storage that Spark reads. All members are read, or only
    ``member``; an archive without it fails the job, as do a damaged archive, text that isn't UTF-8
    and a missing path. ``archive`` is the file name, or the path below ``root`` when given. Lines end
    at a line feed; one carriage return right before it belongs to the line end. Members unpack line
    by line, but an archive itself (at most 2 GB) is held in memory.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["archive"], batch["content"], strict=True):
                rows = []
                for row in _member_lines(content.as_py(), member, archive.as_py()):
                    rows.append(row)
                    if len(rows) == LINES_AT_ONCE:
                        yield packed(archive, rows)
                        rows = []
                yield packed(archive, rows)

    def packed(archive: pa.Scalar, rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
        members, numbers, lines = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [
            pa.repeat(archive, len(rows)),
            pa.array(members, pa.string()),
            pa.array(numbers, pa.int64()),
            pa.array(lines, pa.binary()).cast(pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["archive", "member", "line_no", "line"])

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load([paths] if isinstance(paths, str) else list(paths))
    )
    return files.select(file_name(root).alias("archive"), "content").mapInArrow(unpack, SCHEMA)
