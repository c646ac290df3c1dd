"""Manage metadata files and directories on any filesystem that Spark can access."""

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Maximum input size of a micro-batch, which also bounds how much is reprocessed after a restart.
MAX_BATCH_BYTES = 256 << 30


class MissingInputError(FileNotFoundError):
    """A job requires input that no upstream job has written."""


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that accepts files of any age and splits a large backlog into micro-batches.

    By default, Spark skips files that are more than a week older than the newest file.
    """
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=MAX_BATCH_BYTES
    )


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def require(self) -> None:
        """Raise `MissingInputError` unless the location exists."""
        if not self.exists():
            raise MissingInputError(
                f"{self.uri} doesn't exist; run the job that writes it first."
            )

    def absolute_path(self) -> str:
        """Return the absolute path within the location's filesystem."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def store_uri(self) -> str:
        """Return the root URI of the location's filesystem, such as ``s3a://bucket/``."""
        uri = self._files.makeQualified(self._path).toUri()
        return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}/"

    def n_bytes(self) -> int:
        """Return the size in bytes of the file, or of all the directory's contents."""
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last directory entry, by name, that matches a glob pattern, if any."""
        matches = self._files.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def entries(self) -> Iterator[tuple[str, int | None]]:
        """Yield the name and size of each directory entry, including hidden ones. Subdirectories have size ``None``."""
        for status in self._files.listStatus(self._path):
            yield status.getPath().getName(), (
                None if status.isDirectory() else status.getLen()
            )

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each file in the directory."""
        for name, n_bytes in self.entries():
            if n_bytes is None:
                yield from (
                    (f"{name}/{path}", size) for path, size in (self / name).walk()
                )
            else:
                yield name, n_bytes

    def last_byte(self) -> bytes:
        """Return the last byte of a non-empty file."""
        stream = self._files.open(self._path)
        try:
            stream.seek(self.n_bytes() - 1)
            return bytes([stream.read()])
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. It must not already exist."""
        temp_file = (
            Location(self._spark, self._path.getParent().toString())
            / f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory without overwriting an existing target."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Can't move {self.uri} to {target.uri}.")


class TempFolder(Location):
    """A directory with a randomly generated name. This is the only type of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")

    @staticmethod
    def could_be_named(name: str, prefix: str) -> bool:
        """Return whether ``name`` matches the pattern of names generated for ``prefix``."""
        return bool(re.fullmatch(f"{prefix}-[0-9a-f]{{32}}", name))

    def remove(self) -> None:
        self._files.delete(self._path, True)


class Journal:
    """A single-writer log stored as a directory of numbered JSON entries, each written atomically."""

    def __init__(self, folder: Location):
        self._folder = folder

    def last(self) -> dict:
        """Return the latest entry, including its ``entry_no``, or an empty dict if there is none."""
        latest_file = self._folder.last_match("[0-9]*.json")
        return json.loads(latest_file.read_text()) if latest_file else {}

    def append(self, entry: dict, previous_entry: dict) -> dict:
        """Append ``entry`` after ``previous_entry``; raise `FileExistsError` if the next entry already exists."""
        entry = {**entry, "entry_no": previous_entry.get("entry_no", 0) + 1}
        (self._folder / f"{entry['entry_no']:012}.json").create_text(json.dumps(entry))
        return entry
