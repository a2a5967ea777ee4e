"""Binary file I/O for tasks, on a file system shared by all executors."""

from __future__ import annotations

import os
import posixpath
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_output_file(path: str) -> pa.NativeFile:
    """Open a file for writing, creating parent directories as needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme:
        return fs.FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe=":/@")
        )
    return fs.LocalFileSystem(), os.path.abspath(path)
