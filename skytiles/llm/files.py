"""Files that tasks write and read themselves, in the shared folder of any file system that Arrow knows."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_for_writing(folder: str, suffix: str):
    """A new file in the folder and its path; a repeated task writes another file, so none is written twice."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(inner), path


def open_for_reading(path: str):
    """A file that can be read at any position."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)
