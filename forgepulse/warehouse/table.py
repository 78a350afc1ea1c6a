"""Partition-level reads and writes for catalog tables."""

import json
import secrets
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.rows import create_literal_table
from forgepulse.operators.skew import apply_bloom_filter
from forgepulse.session import session_settings
from forgepulse.storage import Location, WorkFolder
from forgepulse.warehouse.catalog import WRITE_SETTINGS, Check, sql_string, table_folder

# Placeholder for a null partition value in the catalog and in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A partitioned catalog table, created if missing. An existing table keeps its own layout.

    Partition columns are dates or integers, and a partition is identified by its relative path,
    such as `source_date=2015-01-02/event_date=2015-01-01`. Only one writer at a time is supported.
    Every method first completes any interrupted commit, so use `read` or call `finish_pending`
    before `spark.table(name)`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        partition_by: Sequence[str],
        file_format: str = "parquet",
        **options: str,
    ):
        self.spark, self.name = spark, name
        if not spark.catalog.tableExists(name):
            self._create(schema, partition_by, file_format, options)
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        self.partition_by = metadata.get("partition_columns", [])
        self.location = Location(
            spark, metadata.get("location") or table_folder(spark, name)
        )
        self._rewrites = self.location / "_rewrites"
        properties = {
            key.lower(): value
            for key, value in metadata.get("storage_properties", {}).items()
        }
        self._format = metadata.get("provider")
        self._options = {
            key: value for key, value in properties.items() if key != "path"
        }
        self._replaceable = (
            self.partition_by == list(partition_by)
            and properties.get("partitionoverwritemode", "dynamic") == "dynamic"
        )
        self._learn_columns()

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> "Table":
        """Open an existing catalog table or view for reading."""
        if not spark.catalog.tableExists(name):
            raise ValueError(f"there is no table {name}")
        return cls(spark, name, schema="", partition_by=())

    @classmethod
    def for_rows(cls, df: DataFrame, name: str, *partition_by: str) -> "Table":
        """Open the named table, creating it with the schema of `df` if it does not exist."""
        schema_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in df.dtypes
        )
        return cls(df.sparkSession, name, schema_ddl, partition_by)

    @property
    def partition_name(self) -> Column:
        """Expression for a row's partition name. Filtering on it enables partition pruning."""
        segments = [
            F.concat(
                F.lit(f"{key}="),
                F.ifnull(F.col(key).cast("string"), F.lit(NULL_PARTITION)),
            )
            for key in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def partitions(self, under: str | None = None) -> set[str]:
        """All partitions, or only those in one folder, such as `source_date=2015-01-02`."""
        if not self.partition_by or (
            under and not under.startswith(f"{self.partition_by[0]}=")
        ):
            return set()
        self.finish_pending()
        spec = _partition_spec(under) if under else ""
        return {
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name} {spec}").collect()
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        names_df = df.select(*self.partition_by).distinct().select(self.partition_name)
        return {row[0] for row in names_df.collect()}

    def files(self, folders: Collection[str] | None = None) -> DataFrame:
        """List each data file's `partition`, `path` and `bytes`, optionally only in `folders`."""
        if not (self.partitions() if folders is None else folders):
            return create_literal_table(
                self.spark, [], "partition string, path string, bytes bigint"
            )
        depth = len(self.partition_by)
        partition = F.substring_index(
            F.substring_index("path", "/", -depth - 1), "/", depth
        )
        roots = [f"{self.location}/{folder}" for folder in folders or [""]]
        files_df = self.spark.read.load(roots, "binaryFile", recursiveFileLookup=True)
        return files_df.select(
            partition.alias("partition"), "path", F.col("length").alias("bytes")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        self.finish_pending()
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        return df.where(self.partition_name.isin(sorted(partitions)))

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name."""
        self.finish_pending()
        self._insert("INTO", self._balanced(self._conformed(df)))

    def append_whole(self, df: DataFrame, commit_markers: Mapping[str, str]) -> None:
        """Atomically append `df` and write `commit_markers`, even if the job is interrupted.

        A commit marker is a small file, keyed by its path relative to the table directory, that
        tells a retried job its rows are already committed. Files are written once to a staging
        directory, marked complete, and then moved into the table.
        """
        self.finish_pending()
        with self._work("append") as staging_dir:
            self._write_files(
                self._balanced(self._conformed(df).to(self.schema)),
                staging_dir / "rows",
            )
            for path, text in commit_markers.items():
                (staging_dir / f"rows/{path}").write_text(text)
        (staging_dir / "whole").write_text("")
        self._move_in(staging_dir)
        staging_dir.remove()

    def has_receipt(self, path: str) -> bool:
        self.finish_pending()
        return (self.location / path).exists()

    def add_columns(self, column_types: Mapping[str, str]) -> None:
        """Add the columns in `column_types` that are missing from the table.

        No files are rewritten, and rows without the columns read as null. Additions are recorded
        in the table directory so that a session without a persistent metastore can restore them.
        """
        for name in (name for name in column_types if name not in self.schema.names):
            marker_path = f"_columns/{len(self._added):03}.{name}.{column_types[name]}"
            (self.location / marker_path).write_text("")
            self._learn_columns()

    def append_missing(self, df: DataFrame) -> None:
        """Append distinct rows that are not already in the table. Evaluates `df` several times."""
        df = self._conformed(df)
        partitions = self.partitions_of(df)
        # A job killed while committing may have left files in unregistered partitions.
        self._register(partitions)
        existing_df = apply_bloom_filter(self.read(partitions), df, df.columns)
        self.append(df.distinct().subtract(existing_df))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `updates_df`, replacing rows with the same keys. Evaluates `updates_df` twice.

        The keys may be null and must determine a row's partition.
        """
        existing_df = self.read(self.partitions_of(updates_df))
        join_condition = [existing_df[key].eqNullSafe(updates_df[key]) for key in keys]
        self.replace_partitions(
            existing_df.join(updates_df, join_condition, "anti").unionByName(updates_df)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        check: Check | None = None,
        write_once: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any others listed in `replacing`.

        No other partition is written. `df` may be derived from this table. `arrange` overrides
        how rows are distributed across write tasks; the default yields a few evenly sized files.
        If `check` raises on the staged rows, the table is left unchanged.

        Spark swaps partitions by deleting the old directory and renaming the new one, so a crash
        in between loses data. To prevent this, rows are first staged and marked ready; from then
        on, the next job to access the table can complete the swap.

        With `write_once`, rows are staged as final data files and moved into place instead of
        being read and written again. This costs one statement per partition, so it suits large
        partitions.
        """
        if not self._replaceable:
            raise ValueError(
                f"{self.name} has other partition columns than this job needs, "
                "or a partitionOverwriteMode other than 'dynamic'"
            )
        self.finish_pending()
        df = self._conformed(df).to(self.schema)
        arrange = arrange or self._balanced
        with self._work("rewrite") as staging_dir:
            if write_once:
                self._write_files(arrange(df), staging_dir / "files")
            else:
                df.write.parquet(f"{staging_dir}/rows")
            if check:
                check(self._saved_rows(staging_dir))
            staged_partitions = (
                self.partitions_of(self._saved_rows(staging_dir))
                if replacing
                else set()
            )
            (staging_dir / "emptied").write_text(
                "\n".join(sorted(set(replacing) - staged_partitions))
            )
        (staging_dir / "emptied").rename(staging_dir / "ready")
        self._swap(staging_dir, arrange)
        staging_dir.remove()

    def finish_pending(self) -> None:
        """Commit any fully staged overwrite or append left by an interrupted job."""
        for name in self._rewrites.names():
            if (self._rewrites / f"{name}/ready").exists():
                self._swap(self._rewrites / name, self._balanced)
            elif (self._rewrites / f"{name}/whole").exists():
                self._move_in(self._rewrites / name)

    def recover_partitions(self) -> None:
        """Register partition directories from an interrupted load in the catalog."""
        self.finish_pending()
        if self.location.exists():
            self.spark.catalog.recoverPartitions(self.name)

    def abandoned_work(self) -> list[Location]:
        """List orphaned staging directories left by killed jobs. They are safe to delete."""
        self.finish_pending()
        return [self._rewrites / name for name in self._rewrites.names()]

    @contextmanager
    def _work(self, operation: str) -> Iterator[WorkFolder]:
        """Yield a new staging directory under the table, removing it if staging fails."""
        staging_dir = WorkFolder(self._rewrites, operation)
        try:
            yield staging_dir
        except Exception:
            staging_dir.remove()
            raise

    def _learn_columns(self) -> None:
        self._added = dict(
            marker.split(".")[1:] for marker in (self.location / "_columns").names()
        )
        for name, data_type in self._added.items():
            if name not in self.spark.table(self.name).columns:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({name} {data_type})"
                )
        self.schema = self.spark.table(self.name).schema

    def _conformed(self, df: DataFrame) -> DataFrame:
        for name in self._added.keys() - set(df.columns):
            df = df.withColumn(name, F.lit(None).cast(self._added[name]))
        return df.select(*self.schema.names)

    def _register(self, partitions: Collection[str]) -> None:
        if partitions:
            specs = " ".join(map(_partition_spec, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def _create(
        self,
        schema: str,
        partition_by: Sequence[str],
        file_format: str,
        options: dict[str, str],
    ) -> None:
        table_dir = table_folder(self.spark, self.name)
        options_sql = _options({**options, "path": table_dir})
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema}) USING {file_format} OPTIONS {options_sql} "
            f"PARTITIONED BY ({', '.join(partition_by)})"
        )
        if Location(self.spark, table_dir).exists():
            self.spark.catalog.recoverPartitions(self.name)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance to one task per small partition; adaptive execution splits the large ones."""
        return df.hint("rebalance", *self.partition_by)

    def _write_files(self, df: DataFrame, output_dir: Location) -> None:
        """Write files in the table's format and partition layout, ready to be moved into it."""
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            writer = df.write.options(**self._options)
            writer.save(str(output_dir), self._format, partitionBy=self.partition_by)

    def _saved_rows(self, staging_dir: Location) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if (staging_dir / "files").exists():
            return reader.options(**self._options).load(
                f"{staging_dir}/files", self._format
            )
        return reader.parquet(f"{staging_dir}/rows")

    def _move_in(self, staging_dir: Location) -> None:
        """Commit a fully staged append. Every step is idempotent."""
        paths = [path for path in (staging_dir / "rows").files() if "/" in path]
        self._register({path.rpartition("/")[0] for path in paths if "=" in path})
        for path in paths:
            (staging_dir / f"rows/{path}").rename(self.location / path)
        self.spark.catalog.refreshTable(self.name)
        (staging_dir / "whole").rename(staging_dir / "done")

    def _swap(
        self, staging_dir: Location, arrange: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Commit a fully staged overwrite. Every step is idempotent."""
        if (staging_dir / "files").exists():
            self._move_over(staging_dir)
        else:
            self._insert("OVERWRITE", arrange(self._saved_rows(staging_dir)))
        for partition in (staging_dir / "ready").read_text().split():
            self._empty(partition)
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {_partition_spec(partition)}"
            )
        (staging_dir / "ready").rename(staging_dir / "done")

    def _move_over(self, staging_dir: Location) -> None:
        """Replace partition contents with the staged files, one partition at a time."""
        paths = sorted(path for path in (staging_dir / "files").files() if "/" in path)
        self._register({path.rpartition("/")[0] for path in paths})
        for path in paths:
            partition = path.rpartition("/")[0]
            # Truncate each partition only once, or a retry would delete the files already moved.
            if not (truncated_marker := staging_dir / f"begun/{partition}").exists():
                self._empty(partition)
                truncated_marker.write_text("")
            (staging_dir / f"files/{path}").rename(self.location / path)
        self.spark.catalog.refreshTable(self.name)

    def _empty(self, partition: str) -> None:
        empty_df = self.spark.range(0).select().to(self.schema).drop(*self.partition_by)
        self._insert("OVERWRITE", empty_df, _partition_spec(partition))

    def _insert(self, mode: str, df: DataFrame, spec: str = "") -> None:
        """Insert into the static partition in `spec`, or dynamically into the partitions of `df`.

        Uses SQL because DataFrameWriter.insertInto ignores options. The random attempt id prevents
        Hadoop from committing a killed job's leftover files along with this job's output.
        """
        options = {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
        if mode == "OVERWRITE":
            options["partitionOverwriteMode"] = "dynamic"
        target = f"{self.name} WITH {_options(options)} {spec}"
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            df.sparkSession.sql(
                f"INSERT {mode} {target} SELECT * FROM {{rows}}", rows=df
            )
        # A streaming micro-batch runs in a separate session with its own file listing cache.
        self.spark.catalog.refreshTable(self.name)


def _options(options: dict[str, str]) -> str:
    pairs = (
        f"{sql_string(key)} = {sql_string(value)}" for key, value in options.items()
    )
    return f"({', '.join(pairs)})"


def _partition_spec(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    assignments = (
        f"{key} = {'NULL' if value == NULL_PARTITION else sql_string(value)}"
        for key, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
