"""Zip archives of feed files: fetching them, and reading their lines.

`zip_scan` reads archives as binary files and unpacks each on an executor (one task per
archive, the unit the feed publishes), returning one row per line with the member
name and the line's 1-based position. Compressed bytes are never returned as text.
A damaged archive gives no lines and doesn't end the scan; `damaged_archives` lists them.

`listed_archives` and `read_archives` serve jobs that load archives file by file: what is there, and the
lines or the damage of those wanted.

`fetch_archives` downloads the archives a manifest names into a landing folder. The
manifest is spread over tasks, each fetching its share; every file gets a status row,
including files that do not exist.
"""

from __future__ import annotations

import hashlib
import io
import urllib.error
import urllib.request
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from feedlens.session import stage_table
from feedlens.sources.filesystem import write_atomically
from feedlens.sources.names import file_name

CONTENT_SCHEMA = "source_file string, whole boolean, line_no long, line string"
LINE_SCHEMA = "source_file string, line_ord long, line string"
STATUS_SCHEMA = ("table_name string, slot_ts timestamp, url string, file_name string, "
                 "status string, bytes long, md5 string, path string")


def _members(content: bytes) -> dict[str, bytes] | None:
    """Every member of an archive by name; None if any part of the archive is damaged."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return None


def _lines(data: bytes) -> list[str]:
    lines = data.decode("utf-8", errors="replace").split("\n")
    # A final line feed ends the last line; it does not start an empty one.
    return lines[:-1] if lines[-1] == "" else lines


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            for member, data in (_members(content) or {}).items():
                lines = _lines(data)
                yield pd.DataFrame({"source_file": member,
                                    "line_ord": range(1, len(lines) + 1),
                                    "line": lines})


def _damaged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.loc[[_members(x) is None for x in batch["content"]], ["path", "length"]]


def _archives(reader: DataFrameReader, path: str, pattern: str) -> DataFrame:
    return reader.format("binaryFile").option("pathGlobFilter", pattern).load(path)


def zip_scan(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """One row per line of every member of every whole archive under `path`."""
    return _archives(spark.read, path, pattern).select("content").mapInPandas(_unpack, LINE_SCHEMA)


def damaged_archives(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """(path, length) of every archive under `path` that can't be unpacked in full.

    Spark passes over files without any content, which are not listed.
    """
    return (_archives(spark.read, path, pattern).select("path", "length", "content")
            .mapInPandas(_damaged, "path string, length long"))


def _file_of(path: str) -> Column:
    """The feed file that an archive is named for."""
    return F.regexp_replace(file_name(path), r"\.zip\z", "")


def listed_archives(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """(source_file, path, length, modified) of every archive under `folder`, without reading any.

    An archive without any content isn't listed.
    """
    return _archives(spark.read.option("recursiveFileLookup", "true"), folder, pattern).select(
        _file_of("path").alias("source_file"), "path", "length", F.col("modificationTime").alias("modified"))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["source_file"], batch["content"]):
            data = (_members(content) or {}).get(name)
            yield pd.DataFrame({"source_file": [name], "whole": [data is not None], "line_no": pd.array([None], "Int64"), "line": [None]})
            if data:
                lines = _lines(data)
                yield pd.DataFrame({"source_file": name, "whole": True, "line_no": range(1, len(lines) + 1), "line": lines})


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """What the archives at `paths` hold: for each, a row without line_no that tells whether it is whole, and
    the lines of the feed file it is named for. Nothing of a damaged archive is returned."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(_file_of("path").alias("source_file"), "content").mapInPandas(_read, CONTENT_SCHEMA)


def _fetch(landing: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                target = f"{landing.rstrip('/')}/{rec.url.rsplit('/', 1)[-1]}"
                try:
                    with urllib.request.urlopen(rec.url, timeout=timeout) as response:
                        data = response.read()
                except (urllib.error.URLError, FileNotFoundError, OSError) as exc:
                    missing = isinstance(exc, (FileNotFoundError,)) or (
                        isinstance(exc, urllib.error.HTTPError) and exc.code == 404) or (
                        isinstance(getattr(exc, "reason", None), FileNotFoundError))
                    rows.append((rec.table_name, rec.slot_ts, rec.url, rec.file_name,
                                 "missing" if missing else "error", None, None, None))
                    continue
                write_atomically(target, data)
                rows.append((rec.table_name, rec.slot_ts, rec.url, rec.file_name, "fetched",
                             len(data), hashlib.md5(data).hexdigest(), target))
            yield pd.DataFrame(rows, columns=["table_name", "slot_ts", "url", "file_name",
                                              "status", "bytes", "md5", "path"])
    return run


def fetch_archives(manifest: DataFrame, landing: str, tasks: int | None = None,
                   timeout: float = 60.0) -> DataFrame:
    """Download every manifest URL into `landing`; one status row per file.

    A download is written under a temporary name and renamed when complete, so a
    lost task never leaves a partial archive under the real name; a retried task
    simply fetches again. The status rows are stored once, so reading them again
    downloads nothing.
    """
    spark = manifest.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    wanted = manifest.select("table_name", "slot_ts", "url", "file_name").repartition(n)
    return stage_table(wanted.mapInPandas(_fetch(landing, timeout), STATUS_SCHEMA), "fetch-status")


def pending_fetches(manifest: DataFrame, statuses: DataFrame) -> DataFrame:
    """Manifest rows not yet fetched successfully."""
    done = statuses.filter(F.col("status") == "fetched").select("url")
    return manifest.join(done, "url", "left_anti")
