"""Zip dumps: pull named members out of archives, in parallel across archives.

The input is a binary-file listing ``(path, modified_at, length, content)`` — what
``spark.read.format("binaryFile")`` returns (with ``modificationTime`` renamed).
A zip cannot be split, so each archive is opened by one task; Python only unzips
and cuts lines, and all parsing afterwards is JVM-side.  Each archive reports a
status per member: ``ok``, ``missing`` (not in the zip) or ``unreadable``.

Members are read in blocks, twice: a first pass checks that the member is whole, so
one that is damaged near its end adds no lines; the second cuts the lines.  Memory
does not grow with the member.
"""

from __future__ import annotations

import codecs
import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members of a dump and the short names used for them.
MEMBERS = {"ratings": "dump/ratings.dat", "items": "dump/movies.dat"}

EXTRACT_SCHEMA = ("path string, modified_at timestamp, length bigint, member string, "
                  "line_no bigint, line string, status string")

# Bytes of a member that are read at a time.
BLOCK = 8 << 20
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, ValueError, OSError, NotImplementedError,
           RuntimeError)


def _blocks(content: bytes, member: str) -> Iterator[bytes]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(member) as data:
        while block := data.read(BLOCK):
            yield block


def member_status(content: bytes, member: str) -> str:
    """Whether a member can be read to its end: ok, missing or unreadable."""
    try:
        for _ in _blocks(content, member):
            pass
    except KeyError:
        return "missing"
    except DAMAGED:
        return "unreadable"
    return "ok"


def member_lines(content: bytes, member: str) -> Iterator[list[str]]:
    """The lines of a readable member, some at a time; no line follows a closing line break."""
    decoder, rest = codecs.getincrementaldecoder("utf-8")(errors="replace"), ""
    for block in _blocks(content, member):
        *lines, rest = (rest + decoder.decode(block)).split("\n")
        yield lines
    rest += decoder.decode(b"", final=True)
    if rest:
        yield [rest]


def _extract(members: dict[str, str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, modified, length, content in zip(pdf["path"], pdf["modified_at"],
                                                       pdf["length"], pdf["content"]):
                for short, member in members.items():
                    status, done = member_status(content, member), 0
                    head = dict(path=path, modified_at=modified, length=length, member=short)
                    yield pd.DataFrame([{**head, "line_no": None, "line": None, "status": status}])
                    for lines in member_lines(content, member) if status == "ok" else ():
                        yield pd.DataFrame({**head, "line_no": range(done + 1, done + 1 + len(lines)),
                                            "line": lines, "status": "line"})
                        done += len(lines)
    return run


def extract_members(archives: DataFrame, members: dict[str, str] = MEMBERS,
                    spread: bool = True) -> DataFrame:
    """One row per member line (``status`` 'line') plus one status row per archive member.

    ``spread`` hash-partitions the listing by path first, so a listing stored in
    few files still unzips in parallel.
    """
    listing = archives.select("path", "modified_at", "length", "content")
    if spread:
        listing = listing.repartition(F.col("path"))
    return listing.mapInPandas(_extract(members), EXTRACT_SCHEMA)
