"""File access from Python tasks, where the Hadoop FileSystem API is unavailable."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile, fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :func:`reshapekit.storage.qualify_path` URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), to_local_path(uri)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def to_local_path(uri: str) -> str:
    """Convert a ``file:`` URI to a local path."""
    scheme, _, rest = uri.partition(":")
    if scheme != "file":
        raise ValueError(
            f"{uri} is not on a mounted file system. Give a folder that is."
        )
    return "/" + rest.lstrip("/")


@contextmanager
def write_then_rename(filesystem: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` once it is complete."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path, buffer_size=2**16) as stream:
        yield stream
    filesystem.move(temp_path, path)
