"""Helpers shared by the operators: written intermediate tables, free column names, words of long texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from haulmetrics.session import work_dir

# White space that separates words, as a byte pattern and inside a Spark (Java) pattern.
BLANKS = re.compile(rb"[\x20\x09-\x0D]")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written once as Parquet to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs only the tasks it ran.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def word_slices(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The blank-separated words of a text in lists of about ``size`` bytes, never cutting a word."""
    start = 0
    while start < len(text):
        blank = BLANKS.search(text, start + size) if start + size < len(text) else None
        end = blank.start() if blank else len(text)
        yield text[start:end].split()
        start = end
