"""Column expressions and byte helpers for splitting texts into words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"

# Bytes of letters, digits and non-ASCII characters stay (A-Z in lower
# case); every other byte becomes a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACES)
    return F.size(F.array_remove(parts, "")).cast("bigint")


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a batch; b"" for null."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def code_points(text: bytes, offsets: list[int]) -> dict[int, int]:
    """Code-point positions of some byte offsets."""
    if not offsets or text.isascii():
        return {at: at for at in offsets}
    starts = (np.frombuffer(text, dtype=np.int8) >= -64).cumsum()
    return {at: int(starts[at - 1]) if at else 0 for at in offsets}
