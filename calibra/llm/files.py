"""Files that tasks write into a shared folder, in any store pyarrow can reach."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """A file that appears under its name only once it is complete.

    A task that runs again replaces the file by an equal one; what a lost task
    leaves behind begins with a dot, and readers pass over it.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, f"{path}/{name}")
