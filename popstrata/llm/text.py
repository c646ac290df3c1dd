"""Text helpers for column expressions and executor-side code."""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, when

# Whitespace that separates words, for use inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

STRETCH_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(f"[{ASCII_WHITESPACE}]".encode())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses the equivalent but much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def iter_python_values(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid copying the whole batch."""
    return (value.as_py() for value in values)


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split a text at whitespace into chunks small enough for their word lists to fit in memory."""
    start = 0
    while separator := _WHITESPACE_PATTERN.search(text, start + STRETCH_BYTES):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]
