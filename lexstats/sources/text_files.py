"""Reading text inputs: line files, keyed line files and path lists.

A path list is a comma-separated string of files, folders or globs, as given
on a command line. Commas inside ``{a,b}`` glob alternatives do not split.
A file counts once for every listed path that holds it, so a path listed twice
contributes its lines twice. Spark reads a file once a scan, however many of
the scan's paths hold it; paths that cannot overlap therefore share a scan, and
only nested ones take further scans.

Lines end at LF, CR or CRLF; a leading UTF-8 byte-order mark of a file is
dropped by the line reader, and bytes that are not valid UTF-8 are replaced
with U+FFFD.
"""

from __future__ import annotations

import posixpath
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.operators.words import keyed_lines


def split_path_list(paths: str | Iterable[str]) -> list[str]:
    """Split a comma-separated path list, keeping ``{…}`` glob groups whole."""
    if not isinstance(paths, str):
        return [p for p in paths]
    out: list[str] = []
    depth = 0
    current: list[str] = []
    for ch in paths:
        if ch == "{":
            depth += 1
        elif ch == "}" and depth > 0:
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(current))
            current = []
        else:
            current.append(ch)
    out.append("".join(current))
    listed = [p.strip() for p in out if p.strip()]
    if not listed:
        raise ValueError("no input path given")
    return listed


def _folders(path: str) -> list[str]:
    """The folder or file a path names and all folders above it, without scheme, host and glob parts."""
    plain = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)
    fixed = re.split(r"[^/]*[*?\[{]", plain, maxsplit=1)[0]
    place = posixpath.normpath(fixed or ".")
    # normpath keeps two leading slashes apart from one.
    place = "/" + place.lstrip("/") if place.startswith("/") else posixpath.join(".", place)
    found = [place]
    while posixpath.dirname(found[-1]) not in ("", found[-1]):
        found.append(posixpath.dirname(found[-1]))
    return found


def scans_of_listed_paths(paths: str | Iterable[str]) -> list[tuple[list[str], int]]:
    """Listed paths in groups that one scan can read, each with how often its paths are listed.

    No path of a group lies inside another one's folder. Relative and absolute
    paths are kept apart, since they may name the same files.
    """
    scans: dict[tuple[int, bool], list[tuple[list[str], set[str], set[str]]]] = {}
    for path, times in Counter(split_path_list(paths)).items():
        place, *above = _folders(path)
        alike = scans.setdefault((times, place.startswith("/")), [])
        for members, places, parents in alike:
            if place not in places and place not in parents and places.isdisjoint(above):
                break
        else:
            members, places, parents = [], set(), set()
            alike.append((members, places, parents))
        members.append(path)
        places.add(place)
        parents.update(above)
    return [(members, times) for (times, _), alike in scans.items() for members, _, _ in alike]


def listed_lines(spark: SparkSession, paths: str | Iterable[str], *columns: Column) -> DataFrame:
    """``columns`` (over ``value`` and ``_metadata``) of every line, once for each listed path that holds it.

    Paths of one scan that hold ``name=value`` subfolders must agree on their names.
    """
    out = None
    for members, times in scans_of_listed_paths(paths):
        lines = spark.read.text(members).select(*columns)
        if times > 1:
            lines = lines.select("*", F.explode(F.array_repeat(F.lit(0), times)).alias("__copy")).drop("__copy")
        out = lines if out is None else out.unionByName(lines)
    return out


def read_text_lines(spark: SparkSession, paths: str | Iterable[str], with_file: bool = False) -> DataFrame:
    """One row per physical line of every listed path: ``text`` (and ``file_path``).

    Duplicated paths count once per listing.
    """
    columns = [F.make_valid_utf8(F.col("value")).alias("text")]
    if with_file:
        columns.insert(0, F.col("_metadata.file_path").alias("file_path"))
    return listed_lines(spark, paths, *columns)


def read_keyed_text(spark: SparkSession, paths: str | Iterable[str], sep: str = "\t") -> DataFrame:
    """Keyed lines of the listed files: ``key, text`` split at the first separator."""
    lines = read_text_lines(spark, paths).withColumnRenamed("text", "line")
    return keyed_lines(lines, "line", sep=sep)


def rows_of_listed_paths(table: DataFrame, listed_paths: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Rows of a line table for each listed path, with the list's multiplicity.

    ``listed_paths`` holds one row per listing (a path listed twice appears
    twice). The equi-join keeps every copy; at run time adaptive execution
    broadcasts the list when it is small or splits a path holding most rows.
    """
    return table.join(listed_paths.select(F.col(path_col)), on=path_col, how="inner")
