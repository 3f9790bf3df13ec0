"""Reaching shared storage from inside a task."""

import sys
import urllib.parse
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

# Executors receive these functions with each task, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path behind a qualified Hadoop path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{urllib.parse.quote(rest, safe='/:@')}")


@contextmanager
def atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden draft, which takes the file's place only if the block ends normally."""
    storage, path = resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    storage.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    sink = storage.open_output_stream(draft, compression=None)
    try:
        with sink:
            yield sink
    except BaseException:
        storage.delete_file(draft)
        raise
    storage.move(draft, path)
