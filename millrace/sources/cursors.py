"""Small durable job state (poll cursors) kept as JSON files on shared storage.

A cursor is written to a temporary name and then renamed over the old one, so
a reader sees either the old or the new cursor, never a partial file.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from millrace.sources.storage import open_store, qualified


def _fs(path: str):
    return open_store(qualified(SparkSession.active(), path))


def save_state(path: str, state: dict) -> None:
    filesystem, where = _fs(path)
    parent = where.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temp = f"{parent}/.state-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp) as out:
        out.write(json.dumps(state).encode("utf-8"))
    filesystem.move(temp, where)


def load_state(path: str) -> dict | None:
    from pyarrow import fs as pafs

    filesystem, where = _fs(path)
    if filesystem.get_file_info(where).type == pafs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(where) as src:
        return json.loads(src.read().decode("utf-8"))
