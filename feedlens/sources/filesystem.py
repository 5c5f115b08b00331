"""File access from Python tasks, for any storage Spark names by URI.

Spark hands out folders as URIs (`file:/...`, `hdfs://...`, `s3://...`). Executor-side
Python that writes archives uses Arrow's file systems, which cover the same schemes.
"""

from __future__ import annotations

from pyarrow import fs as pafs


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a URI or a plain local path."""
    if uri.startswith("file:"):
        path = "/" + uri[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), path
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def write_atomically(uri: str, data: bytes) -> None:
    """Write under a temporary name, then rename, so readers never see a partial file."""
    fs, path = resolve(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    partial = path + ".part"
    with fs.open_output_stream(partial) as out:
        out.write(data)
    fs.move(partial, path)


def local_url(uri: str) -> str:
    """A `file://` URL for a local folder URI or path."""
    fs, path = resolve(uri)
    if not isinstance(fs, pafs.LocalFileSystem):
        raise ValueError(f"not a local folder: {uri}")
    return "file://" + path
