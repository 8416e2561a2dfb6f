"""Versioned tables: data folders written by Spark, plus a commit log that records which are current.

An in-place overwrite exposes partial data to readers while it runs, and loses the table if it fails.
Instead, every load writes a new folder and then commits one small version file::

    <table>/data/_load=<id>/_outcome=accepted/...   rows
    <table>/data/_load=<id>/_outcome=rejected/...   quarantine
    <table>/versions/<number>.json                  folders, schema, field notes, load report

A version references whole loads or their partition folders, never individual files. Nothing is overwritten
or deleted, so earlier versions remain available for rollback. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portalworks.fields import Field, build_data_dictionary
from portalworks.files import Folder, generate_unique_name
from portalworks.frames import with_columns
from portalworks.functions.sql import quote_column_list, quoted
from portalworks.operators.fingerprint import content_hash
from portalworks.operators.quarantine import (
    PROBLEMS,
    QUARANTINE_COLUMNS,
    RAW_VALUES,
    select_with_quarantine_columns,
)
from portalworks.session import checkpoint_with_metrics, scratch_folder

log = logging.getLogger(__name__)

# Named SQL aggregates computed over a load's input and added to its report.
MetricExprs = Mapping[str, str] | None

# Options that let any string round-trip losslessly through a write and a read.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}
# Spark reads a quoted empty CSV field as null unless nullValue is overridden, here with a Unicode noncharacter.
_READ_OPTIONS = FORMAT_OPTIONS | {
    "csv": FORMAT_OPTIONS["csv"] | {"nullValue": chr(0xFDD0)}
}

# The first partition column of a table that is upserted by key. Hidden from readers.
BUCKET_COLUMN = "_bucket"
# Row group size (the minimum a lookup reads), and the expected distinct values per row group for its Bloom filter.
LOOKUP_GROUP_BYTES = 16 << 20
LOOKUP_GROUP_VALUES = 50_000


class TableNotFound(LookupError):
    """The table has never been loaded."""


@dataclass(frozen=True)
class Content:
    """Metadata for a set of rows: schema, data folders, row count and fingerprint."""

    schema: dict | None = None
    folders: Sequence[str] = ()
    row_count: int | None = 0
    fingerprint: str | None = None

    def plus(self, other: "Content") -> "Content":
        """Return this content with ``other`` appended."""
        total_rows = (
            None if self.row_count is None else self.row_count + other.row_count
        )
        return Content(
            other.schema or self.schema, [*self.folders, *other.folders], total_rows
        )


@dataclass(frozen=True)
class LoadBatch:
    """The input of one load, split into accepted and rejected rows, with any requested metrics."""

    rows: Content = Content()
    rejects: Content = Content()
    figures: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A commit log entry: the table's state after one run, and that run's load report."""

    number: int = 0
    action: str | None = None
    written_at: str | None = None
    rows_read: int = 0
    rows_rejected: int = 0
    figures: Mapping[str, object] = field(default_factory=dict)
    rows: Content = Content()
    rejects: Content = Content()
    format: str = "parquet"
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    buckets: int = 0
    lookup_by: str | None = None
    dictionary: Sequence[Mapping[str, str | None]] = ()
    bookmarks: Mapping[str, object] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.rows.schema is not None


@dataclass(frozen=True)
class Table:
    """A versioned table at ``root``. Readers need only the root; the other settings control writes.

    ``buckets`` is the number of hash partitions on the key, and is chosen by ``upsert``. With
    ``lookup_by``, rows are clustered by that column and each row group gets a Bloom filter on it,
    so that point lookups can skip row groups that don't contain the requested values.
    """

    spark: SparkSession
    root: str
    fields: Sequence[Field] = ()
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    buckets: int = 0
    lookup_by: str | None = None

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.root)

    @property
    def folder_columns(self) -> list[str]:
        return (
            [BUCKET_COLUMN, *self.partition_by]
            if self.buckets
            else list(self.partition_by)
        )

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Add ``BUCKET_COLUMN`` and repartition to one task per bucket, regardless of the shuffle partition setting."""
        return with_columns(
            rows, **{BUCKET_COLUMN: key_bucket_expr(self.key, self.buckets)}
        ).repartitionById(self.buckets, BUCKET_COLUMN)

    def version(self, number: int) -> Version:
        metadata = json.loads(self.folder.read_text(_version_file_path(number)))
        return Version(
            **metadata
            | {name: Content(**metadata[name]) for name in ("rows", "rejects")}
        )

    def current(self) -> Version:
        """Return the latest version, or an empty one if there is none. Binary search keeps this cheap on a long log."""
        low, high = 0, 1
        while self.folder.exists(_version_file_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high)
                if self.folder.exists(_version_file_path(mid))
                else (low, mid)
            )
        return self.version(low) if low else Version()

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number + 1) for number in range(self.current().number)]

    def exists(self) -> bool:
        return self.current().exists

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.current()
        return self.described_by(version).scan(version.rows)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table or, if it was never loaded, return an empty DataFrame with ``template_df``'s published schema."""
        version = self.current()
        return (
            self.read(version)
            if version.exists
            else self.scan(Content(get_published_schema(template_df).jsonValue()))
        )

    def partitions(self, version: Version) -> Iterator[tuple[str, str]]:
        """Yield a version's (value, folder) pairs for the first partition column, using only directory listings."""
        prefix = f"{self.folder_columns[0]}="
        for folder in version.rows.folders:
            is_whole_load = folder.count("/") == 1
            paths = (
                [f"{folder}/{name}" for name in self.folder.names(f"data/{folder}")]
                if is_whole_load
                else [folder]
            )
            for path in paths:
                if (name := unquote(path.split("/")[2])).startswith(prefix):
                    yield name.removeprefix(prefix), path

    def partition_values(self) -> set[str]:
        return {value for value, _ in self.partitions(self.current())}

    def quarantine(self, version: Version | None = None) -> DataFrame:
        """Read the quarantined rows with their validation errors."""
        version = version or self.current()
        return self.described_by(version).scan(version.rejects)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data folders not referenced by the last ``keep_versions`` versions, for a retention job to delete.

        Do not call this while a load is running, as its uncommitted folder would be reported as unused.
        """
        latest_number = self.current().number
        retained_versions = (
            self.version(number)
            for number in range(
                max(latest_number - keep_versions, 0) + 1, latest_number + 1
            )
        )
        referenced_folders = {
            folder.split("/")[0]
            for version in retained_versions
            for folder in (*version.rows.folders, *version.rejects.folders)
        }
        return [
            f"{self.root}/data/{name}"
            for name in self.folder.names("data")
            if name not in referenced_folders
        ]

    def described_by(self, version: Version) -> "Table":
        """Return a copy of this table with the layout, key and field notes recorded in ``version``."""
        fields = [
            Field(entry["id"], entry["type"], notes=entry["notes"])
            for entry in version.dictionary
        ]
        return replace(self, fields=fields, **_get_layout(version))

    def scan(self, content: Content) -> DataFrame:
        if content.schema is None:
            raise TableNotFound(self.root)
        schema = StructType.fromJson(content.schema)
        reader = (
            self.spark.read.schema(schema)
            .format(self.format)
            .options(**_READ_OPTIONS[self.format])
        )
        paths = [f"{self.root}/data/{folder}" for folder in content.folders]
        if not self.partition_by or not paths or PROBLEMS in schema.names:
            return reader.load(paths, recursiveFileLookup=True)
        return (
            reader.option("basePath", f"{self.root}/data")
            .load(paths)
            .selectExpr(*map(quoted, schema.names))
        )

    def stage(
        self,
        rows: DataFrame,
        figures: MetricExprs = None,
        *,
        fingerprinted: bool = True,
        gathered: bool = False,
    ) -> LoadBatch:
        """Write accepted and rejected rows to a new folder that is invisible to readers until ``commit``.

        Row counts, fingerprints and the metrics in ``figures`` are collected in the same pass. For a bucketed table,
        apply ``in_buckets`` first. Set ``gathered`` to skip the shuffle if rows are already clustered by ``lookup_by``.
        """
        rows = select_with_quarantine_columns(
            rows,
            *(quoted(name) for name in rows.columns if name not in QUARANTINE_COLUMNS),
        )
        if self.lookup_by and not gathered:
            rows = rows.hint("rebalance", self.lookup_by)
        observation = Observation()
        metric_exprs = _build_metric_exprs(rows, figures, fingerprinted)
        observed_df = rows.observe(
            observation,
            *(
                F.expr(f"{expr} AS {quoted(name)}")
                for name, expr in metric_exprs.items()
            ),
        )
        load_folder = f"_load={generate_unique_name()}"
        if PROBLEMS in rows.columns:
            # Null out the partition columns of rejected rows so that they are all written to one folder.
            partition_exprs = {
                name: f"IF({PROBLEMS} IS NULL, {quoted(name)}, NULL)"
                for name in self.folder_columns
            }
            observed_df = with_columns(
                observed_df,
                _outcome=f"IF({PROBLEMS} IS NULL, 'accepted', 'rejected')",
                **partition_exprs,
            )
            folder = load_folder
            partition_by = ["_outcome", *self.folder_columns]
        else:
            folder = f"{load_folder}/_outcome=accepted"
            partition_by = self.folder_columns
        if self.lookup_by:
            observed_df = observed_df.sortWithinPartitions(
                *partition_by, self.lookup_by
            )
        path = f"{self.root}/data/{folder}"
        observed_df.write.save(
            path, self.format, partitionBy=partition_by or None, **self._write_options()
        )
        return _build_load_batch(rows, observation.get, load_folder)

    def commit(
        self,
        base: Version,
        action: str,
        batch: LoadBatch = LoadBatch(),
        **changes: object,
    ) -> Version:
        """Commit ``base`` with ``changes`` applied as the next version. Fails if another writer committed first."""
        version = replace(
            base,
            number=base.number + 1,
            action=action,
            written_at=datetime.now(UTC).isoformat(),
            rows_read=batch.rows.row_count + batch.rejects.row_count,
            rows_rejected=batch.rejects.row_count,
            figures=batch.figures,
            **self._description(batch) | changes,
        )
        self.folder.create(
            _version_file_path(version.number), json.dumps(asdict(version), default=str)
        )
        log.info(
            "%s %s: %d rows read, %d rejected %s",
            self.root,
            action,
            version.rows_read,
            version.rows_rejected,
            dict(version.figures) or "",
        )
        return version

    def _description(self, batch: LoadBatch) -> dict[str, object]:
        if batch.rows.schema is None:
            return {}
        data_dictionary = build_data_dictionary(
            StructType.fromJson(batch.rows.schema), self.fields
        )
        return _get_layout(self) | {"dictionary": data_dictionary}

    def _write_options(self) -> dict[str, str]:
        if not self.lookup_by:
            return FORMAT_OPTIONS[self.format]
        return {
            "parquet.block.size": str(LOOKUP_GROUP_BYTES),
            f"parquet.bloom.filter.enabled#{self.lookup_by}": "true",
            f"parquet.bloom.filter.expected.ndv#{self.lookup_by}": str(
                LOOKUP_GROUP_VALUES
            ),
            # Parquet omits the Bloom filter for dictionary-encoded columns, and the dictionary costs far more to read.
            f"parquet.enable.dictionary#{self.lookup_by}": "false",
        }


class Store:
    """A directory of tables. Defaults to a new, empty scratch directory under the session's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_folder(spark)

    def table(self, name: str, fields: Sequence[Field] = (), **layout: object) -> Table:
        return Table(self.spark, f"{self.root}/{name}", fields, **layout)

    def substore(self, name: str) -> "Store":
        return Store(self.spark, f"{self.root}/{name}")


def checkpoint_and_profile(
    rows: DataFrame, figures: MetricExprs = None
) -> tuple[DataFrame, LoadBatch]:
    """Checkpoint the rows and return them with the counts, fingerprints and metrics ``Table.stage`` would report."""
    rows, metrics = checkpoint_with_metrics(rows, **_build_metric_exprs(rows, figures))
    return rows, _build_load_batch(rows, metrics)


def key_bucket_expr(key: Sequence[str], bucket_count: int) -> str:
    return f"int(pmod(xxhash64({quote_column_list(key)}), {bucket_count}))"


def _get_layout(source: Table | Version) -> dict[str, object]:
    return {
        name: getattr(source, name)
        for name in ("format", "key", "partition_by", "buckets", "lookup_by")
    }


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


def get_published_schema(rows: DataFrame) -> StructType:
    return StructType(
        [
            column
            for column in rows.schema
            if column.name not in (*QUARANTINE_COLUMNS, BUCKET_COLUMN)
        ]
    )


def _build_metric_exprs(
    rows: DataFrame, figures: MetricExprs, fingerprinted: bool = True
) -> dict[str, str]:
    error_columns = [
        column for column in rows.schema if column.name in (PROBLEMS, RAW_VALUES)
    ]
    outcomes = {
        "accepted": (
            get_published_schema(rows),
            f"{PROBLEMS} IS NULL" if error_columns else "TRUE",
        )
    }
    if error_columns:
        outcomes["rejected"] = (error_columns, f"{PROBLEMS} IS NOT NULL")
    metric_exprs = dict(figures or {})
    for outcome, (columns, condition) in outcomes.items():
        metric_exprs[f"_{outcome}_rows"] = f"count_if({condition})"
        if fingerprinted:
            metric_exprs[f"_{outcome}_hash"] = content_hash(
                columns, condition, hashes=1
            )
    return metric_exprs


def _build_load_batch(
    rows: DataFrame, observed_metrics: dict[str, object], load_folder: str | None = None
) -> LoadBatch:
    metrics = dict(observed_metrics)

    def build_content(outcome: str, schema: StructType) -> Content:
        row_count = metrics.pop(f"_{outcome}_rows", 0)
        folders = (
            [f"{load_folder}/_outcome={outcome}"] if load_folder and row_count else []
        )
        return Content(
            schema.jsonValue(),
            folders,
            row_count,
            metrics.pop(f"_{outcome}_hash", None),
        )

    rejects = build_content("rejected", rows.drop(BUCKET_COLUMN).schema)
    return LoadBatch(
        build_content("accepted", get_published_schema(rows)), rejects, metrics
    )
