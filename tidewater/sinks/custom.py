"""User writers opened once per task, called for every row, and closed.

A writer follows Spark's ``ForeachWriter`` protocol (``open(partition_id, epoch_id)``,
``process(row)``, ``close(error)``), so one class serves batch jobs through ``write_with``
and streaming queries through ``writeStream.foreach``.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame


def write_with(df: DataFrame, make_writer: Callable[[], object], epoch_id: int = 0) -> None:
    """Run one writer per task over ``df``: open before the first row, close after the last.

    ``close`` also runs when the task fails, with the error.
    """
    def per_partition(rows):
        writer = make_writer()
        pid = TaskContext.get().partitionId()
        opened = False
        try:
            for row in rows:
                if not opened:
                    if writer.open(pid, epoch_id) is False:
                        return
                    opened = True
                writer.process(row)
        except Exception as err:
            if opened:
                writer.close(err)
            raise
        if opened:
            writer.close(None)
    df.foreachPartition(per_partition)


def _plain(value):
    """JSON form of values json cannot write itself: ISO text for times, base64 for bytes."""
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        import base64
        return base64.b64encode(bytes(value)).decode("ascii")
    return str(value)


class JsonLinesWriter:
    """A writer recording rows as JSON lines, one file per task and epoch, under ``folder``.

    It uses ``pyarrow.fs`` so the folder may be local or on shared storage. The first line of
    a file records the open (task index) and the last one the close, for auditing. Rows go to a
    hidden file that gets its fixed name, one for each task and epoch, when the task succeeds. A
    failed attempt leaves nothing and a repeated one replaces the file, so each row is there once.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.stream = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs
        folder = self.folder.replace("s3a://", "s3://", 1)
        self.files, base = fs.FileSystem.from_uri(folder) if "://" in folder else (
            fs.LocalFileSystem(), folder.removeprefix("file:"))
        self.files.create_dir(base, recursive=True)
        self.name = f"{base}/part-{partition_id:05d}-{epoch_id}.jsonl"
        self.hidden = f"{base}/.part-{partition_id:05d}-{epoch_id}-{uuid.uuid4().hex}"
        self.stream = self.files.open_output_stream(self.hidden)
        self._emit({"_event": "open", "_task": partition_id})
        self.task = partition_id
        return True

    def _emit(self, obj) -> None:
        line = json.dumps(obj, ensure_ascii=False, default=_plain)
        self.stream.write((line + "\n").encode("utf-8"))

    def process(self, row) -> None:
        self._emit({"_event": "row", **row.asDict()})

    def close(self, error) -> None:
        if self.stream is not None:
            self._emit({"_event": "close", "_task": self.task, "_error": None if error is None else str(error)})
            self.stream.close()
            self.stream = None
            if error is None:
                self.files.move(self.hidden, self.name)
            else:
                self.files.delete_file(self.hidden)
