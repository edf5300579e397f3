"""Files that tasks write to and read from the folder shared by the cluster."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI (file, hdfs, s3, gs), and the path in it."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri)
