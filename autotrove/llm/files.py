"""Files that tasks write and read themselves, in any store that PyArrow knows (file, s3, gs, hdfs).

A task writes to a name of its own, so a task that is repeated or runs twice
never touches another's file.  Its path travels with the task's rows; what a
failed attempt left is in no list and is never read.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def new_file(folder: str, ending: str) -> str:
    """A path in ``folder`` that no other task uses."""
    return f"{folder.rstrip('/')}/part-{uuid.uuid4().hex}{ending}"


@contextmanager
def writing(path: str):
    """A binary stream to a new file."""
    store, name = _open(path)
    if isinstance(store, (fs.LocalFileSystem, fs.HadoopFileSystem)):
        store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name, compression=None) as out:
        yield out


@contextmanager
def reading(path: str):
    """A file that can be read from any position."""
    store, name = _open(path)
    with store.open_input_file(name) as file:
        yield file
