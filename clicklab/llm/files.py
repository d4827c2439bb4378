"""Binary files that tasks write to and read from any store that pyarrow opens by URI."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file that appears under ``uri`` once it is complete. A task that runs again
    replaces it with the same content; one that fails leaves nothing behind."""
    store, path = FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    try:
        with store.open_output_stream(part, compression=None) as out:
            yield out
        store.move(part, path)
    except BaseException:
        store.delete_file(part)
        raise


def open_file(uri: str) -> pa.NativeFile:
    store, path = FileSystem.from_uri(uri)
    return store.open_input_file(path)


def read_file(path: str) -> bytes:
    """A small file's content; a path without a scheme is one of this machine."""
    with open_file(path if "://" in path else f"file://{path}") as file:
        return file.read()
