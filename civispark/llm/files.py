"""Binary files in a folder that all executors share."""

from __future__ import annotations

from pyarrow import fs


def place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or URI, and the path there."""
    return fs.FileSystem.from_uri(folder)


def create(folder: str, name: str):
    """Open a new file for writing; the folder is made if it is missing."""
    system, path = place(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}")
