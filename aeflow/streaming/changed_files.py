"""Follow folders in which a new release overwrites the old file under the same name.

Spark's own file stream takes each path once.  This source remembers the time and
size of every file, so a file that was overwritten comes again, whether it grew or
shrank.  The offset is that memory: Spark keeps it in the checkpoint, so a restarted
query knows what it has handled, and a batch that was cut off is run again.  It holds
one small entry per release file, and the stream carries paths, never file contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow.fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from aeflow.session import local_path
from aeflow.sources.store import Store
from aeflow.streaming.release_files import apply_files


class ChangedFile(InputPartition):
    """One new or changed file."""

    def __init__(self, path: str, nanoseconds: int):
        self.path = path
        self.nanoseconds = nanoseconds


class ChangedFilesReader(DataSourceStreamReader):
    def __init__(self, folder: str, suffix: str):
        self.folder = folder
        self.suffix = suffix

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Time of change, in nanoseconds, and size of every file below the folder."""
        files, root = ((pyarrow.fs.LocalFileSystem(), local_path(self.folder)) if "://" not in local_path(self.folder)
                       else pyarrow.fs.FileSystem.from_uri(self.folder))
        found = files.get_file_info(pyarrow.fs.FileSelector(root, recursive=True, allow_not_found=True))
        base = self.folder.rstrip("/")
        return {base + f.path[len(root.rstrip("/")):]: [f.mtime_ns, f.size]
                for f in sorted(found, key=lambda f: f.path) if f.is_file and f.base_name.endswith(self.suffix)}

    def partitions(self, start: dict, end: dict) -> list[ChangedFile]:
        return [ChangedFile(path, state[0]) for path, state in end.items() if start.get(path) != state]

    def read(self, partition: ChangedFile) -> Iterator[tuple]:
        yield partition.path, partition.nanoseconds

    def commit(self, end: dict) -> None:
        pass


class ChangedFiles(DataSource):
    """A stream of (path, modificationTime) of files below ``path`` that are new or were overwritten."""

    @classmethod
    def name(cls) -> str:
        return "changed_files"

    def schema(self) -> str:
        return "path string, modificationTime long"

    def streamReader(self, schema) -> ChangedFilesReader:
        return ChangedFilesReader(self.options["path"], self.options.get("suffix", ""))


def start_changed_ingest(spark: SparkSession, watch_dir: str, store: Store, current_year: int,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Load every new or overwritten release file below ``watch_dir`` into the store.

    Files of one batch are applied in order of their time of change and appear in the
    store together.  With ``available_now`` the query handles what is there and
    stops; otherwise it keeps polling.
    """
    spark.dataSource.register(ChangedFiles)
    stream = spark.readStream.format("changed_files").option("suffix", ".csv").load(watch_dir)
    writer = (stream.writeStream.foreachBatch(lambda batch, _id: apply_files(batch, store, current_year))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
