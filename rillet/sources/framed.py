"""Access lines in length-prefixed files, the format in which log collectors exchange raw lines.

A file is a sequence of frames with nothing between them: the record's length in bytes as a decimal number, a space,
and the record, which is the line's number, a tab and the line in UTF-8. Lines may hold anything, line feeds included.

Register the format once in a session with ``spark.dataSource.register(FramedLines)``, then use it by the name
``framed_lines`` in ``spark.read`` and ``df.write.mode("append")``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

SUFFIX = ".frames"
#: Bytes read at once, and frames per batch.
CHUNK, BATCH_ROWS = 1 << 20, 10_000


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def frame(line_id: int, line: str) -> bytes:
    record = f"{line_id}\t{line}".encode()
    return b"%d %b" % (len(record), record)


def frames(stream: BinaryIO) -> Iterator[bytes]:
    """The records of a file; an error if it isn't made of whole frames."""
    held, at = b"", 0
    while True:
        missing, space = 0, held.find(b" ", at, at + 20)
        if space > at and held[at:space].isdigit():
            end = space + 1 + int(held[at:space])
            if end <= len(held):
                yield held[space + 1 : end]
                at = end
                continue
            missing = end - len(held)
        elif space >= 0 or len(held) - at >= 20:
            raise ValueError("no frame begins here")
        more = stream.read(max(CHUNK, missing))
        if not more and at < len(held):
            raise ValueError("the file ends within a frame")
        if not more:
            return
        held, at = held[at:] + more, 0


@dataclass
class FrameFile(InputPartition):
    """One file of an archive. Of an empty archive Spark reads a partition that is None."""

    path: str


class FramedReader(DataSourceReader):
    """Reads every file of the archive in a task of its own."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[FrameFile]:
        system, root = _file_system(self.path)
        files = system.get_file_info(fs.FileSelector(root))
        return [FrameFile(file.path) for file in files if file.base_name.endswith(SUFFIX) and not file.base_name.startswith("_")]

    def read(self, partition: FrameFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with _file_system(self.path)[0].open_input_stream(partition.path) as stream:
            rows: list[tuple[int, str, int]] = []
            for record in frames(stream):
                line_id, line = record.split(b"\t", 1)
                rows.append((int(line_id), line.decode(), len(record)))
                if len(rows) == BATCH_ROWS:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)


def _batch(rows: list[tuple[int, str, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64()))], names=["line_id", "line", "record_bytes"])


@dataclass
class Written(WriterCommitMessage):
    name: str


class FramedWriter(DataSourceArrowWriter):
    """Every task writes a file under a hidden name. Those of the attempts that count get their own names at the end."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _file_system(self.path)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}{SUFFIX}"
        with system.open_output_stream(f"{root}/_{name}") as out:
            for batch in iterator:
                for line_id, line in zip(batch.column("line_id").to_pylist(), batch.column("line").to_pylist()):
                    if line_id is None or line is None:
                        raise ValueError("a frame needs a line and its number")
                    out.write(frame(line_id, line))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _file_system(self.path)
        for message in filter(None, messages):
            system.move(f"{root}/_{message.name}", f"{root}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, root = _file_system(self.path)
        for message in filter(None, messages):
            system.delete_file(f"{root}/_{message.name}")


class FramedLines(DataSource):
    """``line_id, line`` rows in length-prefixed files; reading adds ``record_bytes``, the length that each frame states."""

    @classmethod
    def name(cls) -> str:
        return "framed_lines"

    def schema(self) -> str:
        return "line_id bigint, line string, record_bytes bigint"

    def reader(self, schema) -> FramedReader:
        return FramedReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> FramedWriter:
        if overwrite:
            raise ValueError("archives only grow; write with mode append")
        return FramedWriter(self.options["path"])
