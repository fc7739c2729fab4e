"""Files that tasks read and write themselves, on any file system that PyArrow can reach."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_input(path: str) -> pa.NativeFile:
    system, location = _resolve(path)
    return system.open_input_file(location)


@contextmanager
def open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    """A file that appears under its name only once it is complete, so a lost task leaves no half of it."""
    system, location = _resolve(path)
    parent = location.rpartition("/")[0]
    system.create_dir(parent)
    draft = f"{parent}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as file:
        yield file
    system.move(draft, location)


def _resolve(path: str) -> tuple[FileSystem, str]:
    """Hadoop leaves the special characters of a URI as they are, while PyArrow wants them escaped."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )
