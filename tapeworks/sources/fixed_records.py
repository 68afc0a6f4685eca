"""A parallel Spark source for flat files of fixed-length records.

A tape file is an undelimited sequence of equal-length records whose order
carries meaning. Spark's ``binaryFile`` source reads a whole file as one row
(and stops at 2 GiB), so this source plans its own splits instead: each file
is cut at multiples of the record length, every split is read by one task,
and each record keeps its position as ``record_index = byte offset / record
length``. Records are handed to the JVM as Arrow batches, built from the file
buffer without a per-record Python loop.

Options:

* ``path``: a file or a folder of files (not recursive); any URI that
  ``pyarrow.fs`` understands. A path without a scheme is local, except through
  :func:`read_fixed_records`, which looks in the session's default file system;
* ``record_length``: bytes per record (required);
* ``split_bytes``: target bytes per task, rounded down to whole records
  (default 128 MiB);
* ``max_records``: read only records whose index is below this number, in
  every file, and plan only the splits that hold them;
* ``on_short_record``: ``keep`` (default) returns a final piece shorter than
  the record length as a shorter record; ``fail`` raises when planning;
  ``drop`` leaves it out.

Usage::

    spark.dataSource.register(FixedRecordSource)
    spark.read.format("fixed_records").option("record_length", 102).load(folder)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

SOURCE_NAME = "fixed_records"
SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("record_index", LongType(), False),
        StructField("record", BinaryType(), False),
    ]
)
DEFAULT_SPLIT_BYTES = 128 << 20
# Bytes read from storage per Arrow batch inside one split.
READ_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class RecordSplit(InputPartition):
    """Records ``[first, first + count)`` of one file, plus an optional short tail."""

    uri: str
    name: str
    first: int
    count: int
    tail_bytes: int


def filesystem(path: str):
    """A ``pyarrow.fs`` file system and the path within it, for a path or URI.

    ``file:`` URIs (as Spark writes them, ``file:/x`` or ``file:///x``) map to
    the local file system.
    """
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _list_files(path: str) -> list[tuple[str, str, int]]:
    """(uri, file name, size) of every file at ``path``, sorted by name."""
    import pyarrow.fs as pafs

    fs, root = filesystem(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(path)
    if info.type == pafs.FileType.File:
        infos = [info]
    else:
        infos = [i for i in fs.get_file_info(pafs.FileSelector(root)) if i.type == pafs.FileType.File]
    prefix = path[: len(path) - len(root)] if "://" in path and not path.startswith("file:") else ""
    return sorted(((prefix + i.path, i.base_name, i.size) for i in infos), key=lambda t: t[1])


def plan_splits(
    files: list[tuple[str, str, int]],
    record_length: int,
    split_bytes: int = DEFAULT_SPLIT_BYTES,
    max_records: int | None = None,
    on_short_record: str = "keep",
) -> list[RecordSplit]:
    """Cut files into record-aligned splits; pure planning, no data is read."""
    if record_length < 1:
        raise ValueError("record_length must be positive")
    per_split = max(1, split_bytes // record_length)
    splits: list[RecordSplit] = []
    for uri, name, size in files:
        full, tail = divmod(size, record_length)
        if tail and on_short_record == "fail":
            raise ValueError(f"{name}: {size} bytes is not a multiple of the record length {record_length}")
        if on_short_record == "drop":
            tail = 0
        if max_records is not None and full >= max_records:
            # The prefix ends inside the full records; the short tail lies beyond it.
            full, tail = max_records, 0
        start = 0
        while start < full:
            count = min(per_split, full - start)
            last = start + count == full
            splits.append(RecordSplit(uri, name, start, count, tail if last else 0))
            start += count
        if full == 0 and tail:
            splits.append(RecordSplit(uri, name, 0, 0, tail))
    if not splits:
        # Nothing to read; one empty split keeps the scan well formed.
        splits.append(RecordSplit("", "", 0, 0, 0))
    return splits


class FixedRecordReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.record_length = int(options["record_length"])
        self.split_bytes = int(options.get("split_bytes", DEFAULT_SPLIT_BYTES))
        self.max_records = int(options["max_records"]) if options.get("max_records") else None
        self.on_short_record = options.get("on_short_record", "keep")

    def partitions(self):
        return plan_splits(
            _list_files(self.path),
            self.record_length,
            self.split_bytes,
            self.max_records,
            self.on_short_record,
        )

    def read(self, partition: RecordSplit):
        import numpy as np
        import pyarrow as pa

        length = self.record_length
        if partition.count == 0 and partition.tail_bytes == 0:
            return
        fs, path = filesystem(partition.uri)
        per_chunk = max(1, READ_CHUNK_BYTES // length)
        with fs.open_input_file(path) as f:
            f.seek(partition.first * length)
            done = 0
            while done < partition.count:
                n = min(per_chunk, partition.count - done)
                data = f.read(n * length)
                if len(data) != n * length:
                    raise OSError(f"{partition.name}: file changed while reading")
                fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(length), n, [None, pa.py_buffer(data)])
                index = np.arange(partition.first + done, partition.first + done + n, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([partition.name] * n, pa.string()), pa.array(index), fixed.cast(pa.binary())],
                    names=["source_file", "record_index", "record"],
                )
                done += n
            if partition.tail_bytes:
                data = f.read(partition.tail_bytes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([partition.name], pa.string()),
                        pa.array([partition.first + partition.count], pa.int64()),
                        pa.array([data], pa.binary()),
                    ],
                    names=["source_file", "record_index", "record"],
                )


class FixedRecordSource(DataSource):
    """``spark.read.format("fixed_records")``: see the module documentation."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return FixedRecordReader(dict(self.options))


def qualified(spark, path: str) -> str:
    """``path`` with its scheme; one without lies in the session's default file system, as for Spark's own readers."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def read_fixed_records(spark, path: str, record_length: int, **options):
    """Read flat fixed-length record files at ``path`` as ``source_file, record_index, record``."""
    spark.dataSource.register(FixedRecordSource)
    reader = spark.read.format(SOURCE_NAME).option("record_length", record_length)
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, value)
    return reader.load(qualified(spark, path))
