"""List and read all files in a set of directories, including those that Spark's readers skip.

Spark ignores empty files and files whose name or directory starts with ``_`` or ``.``. These tasks use PyArrow
filesystems instead, which support mounted directories, HDFS, S3, Google Cloud Storage and Azure. Credentials
come from the executor environment, not from the Hadoop configuration.
"""

import codecs
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from popstrata.operators.combine import union_all
from popstrata.sources.extracts import literal_table
from popstrata.sources.storage import Location

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = (
    "container string, object_name string, n_bytes bigint, store string, path string"
)
_BLOCK_SCHEMA = "file_id bigint, container string, object_name string, n_bytes bigint, position array<bigint>, content binary"

_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 256 << 10
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
_SEARCH_BYTES = 16 << 10

# A file name suffix, or a tuple of accepted suffixes.
Suffix = str | tuple[str, ...]


def connect(store_uri: str) -> fs.FileSystem:
    """Return the filesystem for a `Location.store_uri`. It expects root-relative paths without a leading slash."""
    system, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", store_uri))
    return fs.SubTreeFileSystem(root or "/", system)


def _flat_map(
    df: DataFrame, func: Callable[[fs.FileSystem, dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's ``store`` filesystem. Output batches are bounded in size."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_connect = cache(connect)
        buffer = []
        n_bytes = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(cached_connect(row["store"]), row):
                buffer.append(result)
                n_bytes += len(result.get("content", b""))
                if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_partition, ddl)


def _list_entries(
    suffix: Suffix, system: fs.FileSystem, folder: dict
) -> Iterator[dict]:
    """Yield a directory's files that end in ``suffix`` and its subdirectories, which have a null size."""
    for entry in system.get_file_info(fs.FileSelector(folder["path"])):
        name = folder["object_name"] + entry.base_name
        if entry.type == fs.FileType.Directory:
            yield {**folder, "object_name": f"{name}/", "path": entry.path}
        elif entry.is_file and name.endswith(suffix):
            yield {
                **folder,
                "object_name": name,
                "path": entry.path,
                "n_bytes": entry.size,
            }


def list_files(
    spark: SparkSession,
    containers: Mapping[str, Location],
    suffix: Suffix,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per file ending in ``suffix``, with its ``container``, relative ``object_name`` and ``n_bytes``.

    Directories at the same depth are listed in parallel in one job, whose result is persisted by ``materialize``.
    """
    roots = [
        (name, "", None, root.store_uri(), root.absolute_path().lstrip("/"))
        for name, root in containers.items()
    ]
    folders_df = literal_table(spark, roots, _ENTRY_SCHEMA)
    level_dfs = []
    while not level_dfs or not folders_df.isEmpty():
        repartitioned_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        level_dfs.append(
            materialize(
                _flat_map(
                    repartitioned_df, partial(_list_entries, suffix), _ENTRY_SCHEMA
                )
            )
        )
        folders_df = level_dfs[-1].where(col("n_bytes").isNull())
    return (
        union_all(level_dfs)
        .dropna(subset="n_bytes")
        .withColumn("file_id", xxhash64("container", "object_name"))
    )


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, or ``limit`` if none starts before it."""
    if offset == 0:
        return 0
    for start in range(offset - 1, limit, _SEARCH_BYTES):
        if (
            newline_index := file.read_at(
                min(_SEARCH_BYTES, limit - start), start
            ).find(b"\n")
        ) >= 0:
            return start + newline_index + 1
    return limit


def _block(system: fs.FileSystem, stretch: dict) -> Iterator[dict]:
    """Yield a block of the complete lines that start in a byte range, if any. A file's first range always yields one."""
    offset = stretch["offset"]
    end = stretch["end"]
    size = stretch["n_bytes"]
    with system.open_input_file(stretch["path"]) as file:
        start = _find_line_start(file, offset, end)
        if offset and start == end:
            return
        content = file.read_at(
            (size if end == size else _find_line_start(file, end, size)) - start, start
        )
    yield {
        **stretch,
        "position": [offset],
        "content": content if offset else content.removeprefix(codecs.BOM_UTF8),
    }


def read_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Read the files from `list_files` as `popstrata.sources.large_files` blocks, stripping byte order marks.

    A file of at most ``block_bytes``, including an empty file, produces a single block. Larger files are read by
    multiple tasks. Only names and offsets are shuffled.
    """
    size = col("n_bytes")
    step = lit(block_bytes).cast("bigint")
    total_cost_bytes = files_df.agg(F.sum(size + _OPEN_COST_BYTES)).first()[0] or 0
    n_tasks = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_cost_bytes // _BYTES_PER_TASK,
    )
    offsets = sequence(lit(0).cast("bigint"), greatest(size - 1, lit(0)), step)
    ranges_df = files_df.withColumn("offset", explode(offsets)).withColumn(
        "end", least(col("offset") + step, size)
    )
    return _flat_map(
        ranges_df.repartition(n_tasks, "file_id", "offset"), _block, _BLOCK_SCHEMA
    )
