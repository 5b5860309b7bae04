"""Versions of a stored table: which files make up the table now, and which may go.

Versions lie under ``<root>/<name>.versions``, numbered by time.  A complete version is a
folder of Parquet files.  A partial one only holds what changed.  Named ``<number>-<column>``,
it has a folder for each value of that column whose rows it replaces; named
``<number>+<column>``, it replaces single rows by the key in that column.  The table is the
newest complete version with all that was put in its place since then.  A version counts
once it is finished, and nothing is changed in place, so readers see a replacement as a
whole or not at all.
"""

from __future__ import annotations

import re
import time
import urllib.parse
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

PART = "part=v"  # followed by the value: neither an empty value nor a number is taken for another
_HELD = "_held"
_made: dict[str, float] = {}  # folders that this process wrote, with the time


@dataclass
class Version:
    number: int
    path: str
    by: str | None = None
    key: str | None = None
    parts: dict[str, str] = field(default_factory=dict)


@dataclass
class State:
    """What a table consists of: its complete base, if any, and what replaces rows of it.

    That is either ``parts``, by value of the column ``by``, or ``rows``: folders of rows with a
    unique ``key``, of which later ones count.
    """

    number: int | None = None
    base: str | None = None
    by: str | None = None
    parts: dict[str, str] = field(default_factory=dict)
    key: str | None = None
    rows: list[str] = field(default_factory=list)

    def paths(self) -> set[str]:
        return {*self.parts.values(), *self.rows, *([self.base] if self.base else [])}

    def after(self, version: Version) -> State:
        if version.by:
            return State(version.number, self.base, version.by, self.parts | version.parts)
        if version.key:
            return State(version.number, self.base, key=version.key, rows=[*self.rows, version.path])
        return State(version.number, version.path)


def _files(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    folder, files = _files(spark, path)
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def folder_of(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.versions"


def finished(spark: SparkSession, root: str, name: str) -> list[Version]:
    """All finished versions, oldest first."""
    found, folder = [], folder_of(root, name)
    for entry in _names(spark, folder):
        number, kind, column = re.fullmatch(r"(\d*)([-+]?)(.*)", entry).groups()
        inside = _names(spark, f"{folder}/{entry}") if number else []
        if "_SUCCESS" in inside:
            parts = {urllib.parse.unquote(p.removeprefix(PART)): f"{folder}/{entry}/{p}" for p in inside if p.startswith(PART)}
            found.append(Version(int(number), f"{folder}/{entry}", by=column if kind == "-" else None,
                                 key=column if kind == "+" else None, parts=parts if kind == "-" else {}))
    return sorted(found, key=lambda v: v.number)


def states(versions: list[Version]) -> list[State]:
    """The table as each version left it."""
    found, state = [], State()
    for v in versions:
        state = state.after(v)
        found.append(state)
    return found


def current(spark: SparkSession, root: str, name: str) -> State:
    return (states(finished(spark, root, name)) or [State()])[-1]


def new_path(spark: SparkSession, root: str, name: str, suffix: str = "") -> str:
    """Folder for the next version; numbers follow the clock, so an unfinished one is never in the way."""
    newest = current(spark, root, name).number or 0
    path = f"{folder_of(root, name)}/{max(time.time_ns(), newest + 1)}{suffix}"
    _made[path] = time.time()
    return path


@contextmanager
def held(spark: SparkSession, root: str, name: str) -> Iterator[State]:
    """Keep the files of the table as it is now until the block ends, however often it is replaced."""
    state = current(spark, root, name)
    mark, files = _files(spark, f"{folder_of(root, name)}/{_HELD}/{state.number or 0}-{uuid.uuid4().hex}")
    files.create(mark).close()
    try:
        yield state
    finally:
        files.delete(mark, False)


def remove_old(spark: SparkSession, root: str, name: str, keep: int = 2, age_s: float = 3600) -> int:
    """Remove what this process wrote and the table no longer needs; returns the number of folders.

    The last ``keep`` versions stay whole, and so does every version that was current within the
    last ``age_s`` seconds or that a reader holds.  Versions written by other runs are left alone.
    """
    versions = finished(spark, root, name)
    held_now = {int(entry.partition("-")[0]) for entry in _names(spark, f"{folder_of(root, name)}/{_HELD}")}
    known, needed = states(versions), set()
    since = (time.time() - age_s) * 1e9
    for k, state in enumerate(known):
        replaced = known[k + 1].number if k + 1 < len(known) else None
        if k >= len(known) - max(keep, 1) or replaced > since or state.number in held_now:
            needed |= state.paths()
    removed = 0
    for version in versions:
        if version.path in _made:
            own = set(version.parts.values()) or {version.path}
            gone = [version.path] if not own & needed else sorted(own - needed)
            for path in gone:
                folder, files = _files(spark, path)
                removed += bool(files.delete(folder, True))
            if gone == [version.path]:
                del _made[version.path]
    return removed
