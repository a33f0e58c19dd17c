"""Binary files on shared storage, written and read inside tasks.

A task names each file it writes afresh and returns the name in its rows, and
only names in the committed manifest are ever read, so the leftovers of a lost
or repeated task attempt do no harm.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

import pyarrow.fs as pafs


def _resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI (``file:``, ``hdfs:``, ``s3:``, ...) or an absolute local path."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def create(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file of unique name in ``folder``: its path and the open stream."""
    system, where = _resolve(folder)
    system.create_dir(where, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{where}/{name}", compression=None)


def open_file(path: str):
    """A seekable stream over ``path``."""
    system, where = _resolve(path)
    return system.open_input_file(where)
