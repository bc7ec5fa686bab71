"""Arrow files in a folder that all executors share."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and its name there; a path without a scheme is a local or mounted folder."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def write_table(table: pa.Table, folder: str, name: str) -> None:
    """Write ``table`` as one batch to a new file."""
    store, base = located(folder)
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/{name}") as sink, pa.ipc.new_file(sink, table.schema) as out:
        out.write_table(table)


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open an Arrow file; local and mounted files are mapped, not read."""
    store, name = located(path)
    return pa.ipc.open_file(pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name))
