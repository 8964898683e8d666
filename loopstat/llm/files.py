"""Files that tasks write to and read from the cluster's shared folder, in formats Spark has no sink for.

A task writes under a name of its own and reports the finished file in its
output row. Readers open only reported files, so what a lost or repeated task
leaves behind is never read.
"""

from __future__ import annotations

import re
import uuid
from typing import BinaryIO

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and its path there; local paths and ``file:`` URIs, or any store pyarrow knows."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def create(folder: str, partition: int, ending: str) -> tuple[str, BinaryIO]:
    """A new file for one task's output: its URI and the open stream."""
    store, path = located(folder)
    store.create_dir(path, recursive=True)
    name = f"part-{partition:05d}-{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)
