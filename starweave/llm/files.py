"""I/O helpers for tasks that read and write custom file formats on a shared file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``uri`` on success.

    A failed task leaves at most a hidden temporary file, and its retry writes to a new one.
    """
    fs, path = FileSystem.from_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without decompression."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_stream(path, compression=None)


def read_file(uri: str) -> bytes:
    """Read an entire file as bytes. The file must fit in memory."""
    with open_file(uri) as stream:
        return stream.read()
