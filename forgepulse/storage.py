"""File utilities and scratch storage on Spark's Hadoop-compatible file systems."""

import tempfile
import time
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forgepulse.session import session_settings

CLEANER_WAIT_SECONDS = 0.1
# One bucket per task plus a spare concurrent writer lets Spark skip sorting rows by bucket.
BUCKET_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}
# Maps each DataFrame returned by `materialize` to its backing directory.
_SNAPSHOTS = weakref.WeakKeyDictionary()


class Location:
    """A file or directory accessed with the session's Hadoop connectors and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def glob(self, pattern: str = "") -> dict[str, int | None]:
        """Map each path matching `pattern` in this directory to its size (None for directories).

        If `pattern` is omitted, this path itself is used as the glob pattern.
        """
        entries = self._fs.globStatus((self / pattern)._path) or []
        return {
            e.getPath().toString(): e.getLen() if e.isFile() else None for e in entries
        }

    def files(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files in this directory."""
        for entry in self._fs.listStatus(self._path):
            name = entry.getPath().getName()
            if entry.isFile():
                yield name
            else:
                yield from (f"{name}/{path}" for path in (self / name).files())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file, creating parent directories as needed. Fails if the file exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class WorkFolder(Location):
    """A uniquely named directory created by this run. The library deletes no other kind."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def checkpoint_root(spark: SparkSession) -> Location:
    """The shared folder named by spark.checkpoint.dir; only a local session may do without."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="forgepulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return Location(spark, root)


def create_scratch_folder(spark: SparkSession, prefix: str) -> WorkFolder:
    """Create a directory on shared storage that is deleted when the application exits."""
    folder = WorkFolder(checkpoint_root(spark), prefix)
    folder.remove_at_exit()
    return folder


def materialize(
    rows: DataFrame, compression: str | None = None, grouped_by: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet on shared storage and read the snapshot back.

    This truncates lineage, survives executor loss and gives the planner an accurate size. If the
    rows were just grouped by a column, pass it as `grouped_by` to preserve that partitioning and
    avoid a shuffle when joining on it.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "snapshot")
    if grouped_by:
        snapshot = _materialize_bucketed(
            rows, grouped_by, f"{folder}/rows", compression
        )
    else:
        rows.write.parquet(f"{folder}/rows", compression=compression)
        snapshot = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _SNAPSHOTS[snapshot] = folder
    return snapshot


def _materialize_bucketed(
    rows: DataFrame, key: str, path: str, compression: str | None
) -> DataFrame:
    """Write each shuffle partition as a bucket and read the result back.

    Bucketing requires a catalog table. It is dropped immediately, leaving its files in place.
    """
    spark = rows.sparkSession
    name = f"snapshot_{uuid.uuid4().hex}"
    buckets = spark.conf.get("spark.sql.shuffle.partitions")
    buckets = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", buckets
    )
    options = {"compression": compression} if compression else {}
    with session_settings(
        spark, BUCKET_SETTINGS | {"spark.sql.shuffle.partitions": buckets}
    ):
        rows.write.bucketBy(int(buckets), key).saveAsTable(
            name, "parquet", path=path, **options
        )
    snapshot = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return snapshot


def release_snapshots(*snapshots: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed.

    Other DataFrames are ignored, including those derived from a snapshot.
    """
    for snapshot in snapshots:
        if folder := _SNAPSHOTS.pop(snapshot, None):
            folder.remove()


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of finished queries' shuffle files ahead of Spark's 30-minute periodic GC.

    Spark only detects unused shuffles when the driver JVM runs garbage collection. The first GC
    lets the cleaner drop remaining references to the latest query; the second collects that query.
    """
    spark._jvm.System.gc()
    time.sleep(CLEANER_WAIT_SECONDS)
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a `with` block and unpersist on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
