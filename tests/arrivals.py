"""Test helper: deliver a table as several files arriving one after another."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_into_files(table_file: str, parts: int, folder: str | None = None, start: int = 0, stop: int | None = None) -> str:
    """Write row ranges of ``table_file`` as files part-000.. with increasing modification times.

    ``start``/``stop`` choose which of the ``parts`` slices to write, so a
    test can deliver the first slices, run a stream, then deliver the rest.
    """
    folder = folder or scratch()
    table = pq.read_table(table_file)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(start, parts if stop is None else stop):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = 1_700_000_000 + i * 60
        os.utime(path, (stamp, stamp))
    return folder
