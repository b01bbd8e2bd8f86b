"""A streaming source that follows growing text files.

`spark.readStream.format("tail_lines").option("path", root).load()` yields
(file_name, byte_offset, line) for every complete UTF-8 line of every file under `root`
(file_name relative to root). The offset is a byte position per file; a line is emitted
only once its terminating newline has been written, so an incomplete last line waits for
the next batch. Each micro-batch has one input partition per file that grew, read in
parallel by the executors, a few megabytes at a time. Lines keep every character, a carriage
return before the newline included. After a restart Spark hands back the last committed offsets,
so every file resumes exactly where it stopped.

Line numbers are assigned downstream from each file's line count so far (see the
log_tail_ingest streaming job), which keeps the driver from reading file contents.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "file_name string, byte_offset long, line string"
_TAIL_PROBE = 1 << 16
_READ_BYTES = 4 << 20


def _fs(root: str):
    from pyarrow import fs
    filesystem, base = fs.FileSystem.from_uri(root if "://" in root else "file://" + root)
    return filesystem, base


def _complete_end(filesystem, path: str, size: int, start: int) -> int:
    """Byte position just after the last newline in [start, size)."""
    pos = size
    with filesystem.open_input_file(path) as f:
        while pos > start:
            lo = max(start, pos - _TAIL_PROBE)
            f.seek(lo)
            chunk = f.read(pos - lo)
            nl = chunk.rfind(b"\n")
            if nl >= 0:
                return lo + nl + 1
            pos = lo
    return start


class _FileRange(InputPartition):
    def __init__(self, root: str, rel: str, start: int, end: int):
        self.root, self.rel, self.start, self.end = root, rel, start, end


class TailLinesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root = options["path"].rstrip("/")

    def _files(self) -> dict[str, int]:
        from pyarrow import fs
        filesystem, base = _fs(self.root)
        infos = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
        return {posixpath.relpath(i.path, base): i.size for i in infos if i.type == fs.FileType.File}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Per file, the position after its last complete line (found by reading the tail)."""
        return self._advance({})

    def _advance(self, start: dict) -> dict:
        filesystem, base = _fs(self.root)
        out = dict(start)
        for rel, size in self._files().items():
            begin = start.get(rel, 0)
            if size > begin:
                out[rel] = _complete_end(filesystem, posixpath.join(base, rel), size, begin)
        return out

    def partitions(self, start: dict, end: dict):
        return [_FileRange(self.root, rel, start.get(rel, 0), stop) for rel, stop in sorted(end.items())
                if stop > start.get(rel, 0)]

    def read(self, partition: _FileRange):
        filesystem, base = _fs(partition.root)
        with filesystem.open_input_file(posixpath.join(base, partition.rel)) as f:
            f.seek(partition.start)
            pos, read, rest = partition.start, partition.start, b""
            while read < partition.end:
                chunk = f.read(min(_READ_BYTES, partition.end - read))
                read += len(chunk)
                *lines, rest = (rest + chunk).split(b"\n")
                for line in lines:
                    yield (partition.rel, pos, line.decode("utf-8"))
                    pos += len(line) + 1

    def commit(self, end: dict) -> None:
        pass


class TailLinesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tail_lines"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return TailLinesReader(self.options)


def register(spark: SparkSession) -> None:
    from eventide.session import ship_package
    ship_package(spark)
    spark.dataSource.register(TailLinesSource)


def tail_lines(spark: SparkSession, root: str) -> DataFrame:
    register(spark)
    return spark.readStream.format("tail_lines").option("path", root).load()
