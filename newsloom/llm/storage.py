"""Filesystem access for Python tasks that read and write binary files."""

from __future__ import annotations

import os
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a local path or an unescaped Spark-style URI to a PyArrow filesystem and path."""
    if urlsplit(uri).scheme:
        return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
    return FileSystem.from_uri(os.path.abspath(uri))
