"""Export any number of stored tables as CSV and JSON downloads in a single job.

Each table has its own directories, and each file is self-contained::

    <store>/downloads/<run>/shard=<n>/format=csv/download=<id>/part-...     header, then records
    <store>/downloads/<run>/shard=<n>/format=json/download=<id>/part-...    one object per line

File systems serialize entry creation within a directory, so each write task has its own shard.

The ``export_index`` table tracks the location, content and export time of each table's current
downloads. It is replaced last, so an interrupted run leaves the previous downloads active.
Tables are identified by package and resource id, so reordering a package's resources triggers no re-export.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame

from portalworks.files import Folder, generate_unique_name
from portalworks.frames import with_columns, select_with_aliases, summarise, union_all
from portalworks.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    parse_csv_header,
)
from portalworks.functions.sql import literal
from portalworks.operators.fingerprint import content_hash, seeded_hash
from portalworks.operators.joins import (
    broadcast_if_within_limit,
    join_aggregated,
    key_bytes,
    prefilter_by_keys,
)
from portalworks.session import checkpoint_with_metrics
from portalworks.sinks.loads import publish
from portalworks.sinks.table import Store, TableNotFound
from portalworks.sinks.text_folders import (
    is_visible_to_arrow,
    read_folders,
    write_folders,
)

TABLE_KEY = ("package", "resource_no")
FORMATS = ("csv", "json")
EXPORTED = "exported"
BYTES_PER_FILE = 32 << 20
# Larger catalogues scale out to more shards (and tasks) instead of larger shards.
TABLES_PER_SHARD = 4_000

_PARTITION_COLUMNS = ("shard", "format", "download")


def _csv_line_expr(cells: str) -> str:
    """Return SQL that formats an array as a CSV line.

    Non-null values are always quoted to distinguish empty strings from nulls. A blank line is
    replaced with a quoted empty string so that it still parses as a record.
    """
    line = f"""array_join(transform({cells}, cell -> concat('"', replace(cell, '"', '""'), '"')), ',', '')"""
    return f"""coalesce(nullif({line}, ''), '""')"""


# SQL expressions for the file header and the record line, by format.
_LINE_EXPRS = {
    "csv": (_csv_line_expr("columns"), _csv_line_expr("cells")),
    "json": ("string(NULL)", "to_json(map_from_arrays(columns, cells))"),
}


class Downloads:
    def __init__(self, store: Store, bytes_per_file: int = BYTES_PER_FILE) -> None:
        self.spark = store.spark
        self.root = f"{store.root}/downloads"
        self.bytes_per_file = bytes_per_file
        self.index = store.table("export_index")

    def refresh(
        self,
        tables: DataFrame,
        records: DataFrame,
        as_of: datetime,
        wanted: str = "TRUE",
    ) -> DataFrame:
        """Export the changed tables matching ``wanted`` and return the index rows of all matching tables.

        ``tables`` must list every table, with package, resource_no, resource_id and ``fields``; unlisted
        tables are removed from the index. ``records`` has resource_id and a ``record`` map. The exported
        columns are the distinct field ids. If a table's written row count differs from its count during
        change detection, its package's ``status`` is 'failed' and the export is retried on the next run.
        """
        # This window is safe: each partition is bounded by one package's resource list.
        occurrence = (
            "row_number() OVER (PARTITION BY package, resource_id ORDER BY resource_no)"
        )
        all_tables = select_with_aliases(
            tables,
            *TABLE_KEY,
            "resource_id",
            columns="array_distinct(filter(coalesce(fields.id, array()), id -> id != ''))",
            download=f"md5(to_json(struct(package, resource_id, {occurrence} AS occurrence)))",
            is_wanted=wanted,
        )
        all_tables, request_metrics = checkpoint_with_metrics(
            all_tables, asked="count_if(is_wanted)"
        )
        requested = all_tables.filter("is_wanted").drop("is_wanted")
        changed, change_metrics = checkpoint_with_metrics(
            self._changed(requested, records),
            tables="count(*)",
            size=key_bytes(["resource_id"]),
            files="max(files)",
        )
        index_parts = []
        if change_metrics["tables"] or not self.index.exists():
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            num_tasks = max(
                shuffle_partitions,
                change_metrics["files"] or 1,
                math.ceil(change_metrics["tables"] / TABLES_PER_SHARD),
            )
            skewed_keys = self._heavy(changed, change_metrics["tables"], num_tasks)
            sharded = _assign_table_shards(changed, skewed_keys, num_tasks)
            run_id = generate_unique_name()
            export_records = prefilter_by_keys(
                records,
                changed,
                ["resource_id"],
                (change_metrics["tables"], change_metrics["size"]),
            )
            line_counts = self._write(
                sharded,
                _assign_record_shards(export_records, skewed_keys, num_tasks),
                run_id,
                num_tasks,
            )
            index_parts.append(
                _build_index_entries(
                    sharded.drop("size", "pieces"),
                    line_counts,
                    f"{self.root}/{run_id}",
                    as_of,
                )
            )
        if self.index.exists():
            retained_entries = self.index.read().join(changed, "download", "left_anti")
            positions = all_tables.select("download", "resource_no")
            index_parts.append(
                retained_entries.drop("resource_no")
                .join(positions, "download")
                .select(self.index.read().columns)
            )
        metric_exprs = {"failed_tables": "count_if(status = 'failed')"}
        version = publish(
            self.index,
            union_all(index_parts),
            force=change_metrics["tables"] > 0,
            figures=metric_exprs,
        )
        index = self.index.read(version)
        # Every requested table now has exactly one index row, so the semi join can be skipped if the counts match.
        return (
            index
            if version.rows.row_count == request_metrics["asked"]
            else index.join(requested, "download", "left_semi")
        )

    def read(self, entries: DataFrame) -> DataFrame:
        """Read the downloads for the given index rows: ``export_format``, CSV ``header`` and ``cells`` per record.

        An empty download yields a single row with no cells.
        """
        root = Folder(self.spark, self.root)
        if not is_visible_to_arrow(root):
            return _parse_records(
                self._scanned(
                    entries,
                    [
                        run_path
                        for (run_path,) in entries.select("run").distinct().collect()
                    ],
                )
            )
        return _parse_records(
            read_folders(_explode_export_folders(entries), root, is_small="files = 1")
        )

    def read_one(self, package: str, resource_no: int) -> DataFrame:
        """Like ``read``, but for a single table, without listing or opening any other table's files."""
        entries = self.index.read().filter(
            f"package = {literal(package)} AND resource_no = {literal(resource_no)}"
        )
        if (entry := entries.first()) is None:
            raise TableNotFound(f"{package}/{resource_no}")
        return _parse_records(
            self._scanned(entries, [entry[f"{fmt}_location"] for fmt in FORMATS])
        )

    def _changed(self, tables: DataFrame, records: DataFrame) -> DataFrame:
        """Return tables with no successful export of their current content, with estimated ``size`` and ``files``."""
        content_stats = summarise(
            prefilter_by_keys(records, tables, ["resource_id"]),
            "resource_id",
            row_count="count(*)",
            size="sum(octet_length(concat_ws('', map_keys(record), map_values(record))))",
            records_hash=content_hash([records.schema["record"]]),
        )
        # Add per-row overhead for quotes, separators and the column names of missing values.
        size_expr = "size + row_count * octet_length(to_json(columns))"
        with_stats = with_columns(
            join_aggregated(tables, content_stats, ["resource_id"]),
            row_count="coalesce(row_count, 0)",
            size=size_expr,
            files=f"coalesce(int(least(row_count, ceil(({size_expr}) / {self.bytes_per_file}))), 1)",
            fingerprint="md5(to_json(struct(resource_id, columns, records_hash)))",
        ).drop("records_hash")
        if not self.index.exists():
            return with_stats
        exported = self.index.read().filter(f"status = '{EXPORTED}'")
        return with_stats.join(
            exported, ["download", "fingerprint"], "left_anti"
        ).select(with_stats.columns)

    def _heavy(self, tables: DataFrame, num_tables: int, num_tasks: int) -> DataFrame:
        """Find skewed resource ids: those that span several files or are shared by too many tables for one task.

        Their records are salted into ``pieces`` and replicated to each of the ``groups`` their tables are split into.
        The result is bounded by one id per task plus one per full file.
        """
        key_stats = summarise(
            tables.filter("row_count > 0"),
            "resource_id",
            size="sum(size)",
            tables="count(*)",
            pieces="max(files)",
        )
        skewed_keys = key_stats.filter(
            f"size > {self.bytes_per_file} OR tables > {math.ceil(num_tables / num_tasks)}"
        )
        skewed_keys, metrics = checkpoint_with_metrics(
            select_with_aliases(
                skewed_keys,
                "resource_id",
                "pieces",
                groups=f"int(least(tables, {num_tasks}))",
            ),
            size=key_bytes(["resource_id"]),
        )
        return broadcast_if_within_limit(skewed_keys, metrics["size"])

    def _write(
        self, tables: DataFrame, records: DataFrame, run_id: str, num_tasks: int
    ) -> DataFrame:
        """Co-partition table pieces and records by write task, then write each file with its header, if any.

        Returns the number of ``lines`` written to each ``folder``: one per record, or one for an empty table.
        """

        def repartition_by_task(df: DataFrame) -> DataFrame:
            return (
                with_columns(df, task=f"int(pmod(shard + piece, {num_tasks}))")
                .drop("piece")
                .repartitionById(num_tasks, "task")
            )

        pieces = repartition_by_task(
            with_columns(tables, piece="explode(sequence(0, pieces - 1))")
        )
        with_headers = with_columns(
            pieces,
            **{f"{fmt}_heading": header for fmt, (header, _) in _LINE_EXPRS.items()},
        )
        # Both sides are co-partitioned, so the join adds no shuffle. A task holds at most about TABLES_PER_SHARD tables.
        joined = with_headers.hint("shuffle_hash").join(
            with_columns(repartition_by_task(records), is_record="TRUE"),
            ["task", "shard", "resource_id"],
            "left",
        )
        with_cells = with_columns(
            joined.filter("is_record OR row_count = 0"),
            cells="transform(columns, name -> record[name])",
        )
        stack_args = (
            f"'{fmt}', {fmt}_heading, IF(is_record, {line}, NULL)"
            for fmt, (_, line) in _LINE_EXPRS.items()
        )
        lines = with_cells.selectExpr(
            "task",
            "shard",
            "download",
            f"stack({len(_LINE_EXPRS)}, {', '.join(stack_args)}) AS (format, heading, line)",
        )
        # This window is safe: each partition is one file's lines. It also keeps them contiguous for the writer.
        is_first = (
            "row_number() OVER (PARTITION BY download, format, task ORDER BY task) = 1"
        )
        output_lines = with_columns(
            lines, line=rf"concat_ws('\n', IF({is_first}, heading, NULL), line)"
        )
        root = Folder(self.spark, self.root)
        root.make()
        return write_folders(output_lines, _PARTITION_COLUMNS, root, run_id)

    def _scanned(self, entries: DataFrame, paths: list[str]) -> DataFrame:
        """Scan ``paths`` with Spark and join each file's ``text`` to the export folders of the index rows."""
        file_contents = self.spark.read.text(
            paths, wholetext=True, recursiveFileLookup=True
        )
        folder_expr = "regexp_extract(_metadata.file_path, '.*/downloads/(.*)/')"
        return select_with_aliases(
            file_contents, folder=folder_expr, text="value"
        ).join(_explode_export_folders(entries), "folder")


def _assign_table_shards(
    tables: DataFrame, skewed_keys: DataFrame, num_tasks: int
) -> DataFrame:
    """Add each table's ``shard`` and number of ``pieces``. Empty tables can go to any shard."""
    group_expr = (
        "IF(row_count = 0, hash(download), pmod(hash(download), coalesce(groups, 1)))"
    )
    joined = tables.join(skewed_keys, "resource_id", "left")
    return select_with_aliases(
        joined,
        *tables.columns,
        shard=_shard_expr(group_expr, num_tasks),
        pieces="coalesce(pieces, 1)",
    )


def _assign_record_shards(
    records: DataFrame, skewed_keys: DataFrame, num_tasks: int
) -> DataFrame:
    """Assign each record a ``piece`` and replicate it to every ``shard`` that may contain its tables."""
    # Hashing the other columns includes the store's row key, if any, which spreads duplicate records across pieces.
    other_columns_hash = seeded_hash(
        (column for column in records.schema if column.name != "record"), 0
    )
    salted = select_with_aliases(
        records,
        "resource_id",
        "record",
        spread=f"xxhash64(map_values(record), {other_columns_hash})",
    )
    replicated = with_columns(
        salted.join(skewed_keys, "resource_id", "left"),
        group="explode(sequence(0, coalesce(groups, 1) - 1))",
    )
    piece_expr = "pmod(spread, coalesce(pieces, 1))"
    return select_with_aliases(
        replicated,
        "resource_id",
        "record",
        shard=_shard_expr("group", num_tasks),
        piece=piece_expr,
    )


def _shard_expr(group_expr: str, num_tasks: int) -> str:
    """Return SQL that derives the shard from the resource id, so records can be routed without joining to tables."""
    return f"int(pmod(bigint(hash(resource_id)) + {group_expr}, {num_tasks}))"


def _explode_export_folders(entries: DataFrame) -> DataFrame:
    """Explode index rows by ``export_format``, adding the ``folder`` path relative to the downloads root."""
    locations = ", ".join(f"'{fmt}', {fmt}_location" for fmt in FORMATS)
    exploded = entries.selectExpr(
        "*", f"explode(map({locations})) AS (export_format, location)"
    )
    folder_expr = (
        "concat(substring_index(run, '/', -1), substr(location, length(run) + 1))"
    )
    return select_with_aliases(
        exploded,
        *TABLE_KEY,
        "resource_id",
        "export_format",
        "files",
        folder=folder_expr,
    )


def _build_index_entries(
    tables: DataFrame, line_counts: DataFrame, run_path: str, as_of: datetime
) -> DataFrame:
    """Build the index rows for a run, reconciling written and expected row counts."""
    actual_counts = with_columns(
        line_counts,
        **{
            name: f"str_to_map(folder, '/', '=')['{name}']"
            for name in ("format", "download")
        },
    )
    sum_exprs = {fmt: f"sum(lines) FILTER (WHERE format = '{fmt}')" for fmt in FORMATS}
    with_counts = tables.join(
        summarise(actual_counts, "download", **sum_exprs), "download", "left"
    )
    row_count_exprs = {f"{fmt}_rows": f"{fmt} - int(row_count = 0)" for fmt in FORMATS}
    is_complete = " AND ".join(
        f"{count} <=> row_count" for count in row_count_exprs.values()
    )
    status = (
        f"IF(every({is_complete}) OVER (PARTITION BY package), '{EXPORTED}', 'failed')"
    )

    # Reconciliation shuffles only ids and counts. Full rows go through the join and window only on a mismatch.
    expected_lines = "greatest(row_count, 1)"
    negated_expected = select_with_aliases(
        tables,
        "download",
        format=f"explode({literal(FORMATS)})",
        lines=f"-{expected_lines}",
    )
    count_diffs = summarise(
        negated_expected.union(actual_counts.select(negated_expected.columns)),
        "download",
        **sum_exprs,
    )
    if count_diffs.filter(" OR ".join(f"{fmt} != 0" for fmt in FORMATS)).isEmpty():
        with_counts = with_columns(
            tables, **dict.fromkeys(FORMATS, expected_lines)
        ).select(with_counts.columns)
        status = literal(EXPORTED)

    shard_path = f"concat({literal(run_path)}, '/shard=', shard)"
    return with_columns(
        with_counts,
        run=literal(run_path),
        **row_count_exprs,
        **{
            f"{fmt}_location": f"concat({shard_path}, '/format={fmt}/download=', download)"
            for fmt in FORMATS
        },
        exported_at=literal(as_of),
        status=status,
    ).drop("shard", *FORMATS)


def _parse_records(files: DataFrame) -> DataFrame:
    is_csv = "export_format = 'csv'"
    with_lines = with_columns(
        files,
        lines=rf"IF({is_csv}, {split_csv_records('text')}, array_remove(split(text, '\n'), ''))",
    )
    records = with_columns(
        with_lines,
        header=f"IF({is_csv}, {parse_csv_header('get(lines, 0)')}, NULL)",
        records=f"IF({is_csv}, slice(lines, 2, array_size(lines)), lines)",
    ).selectExpr("*", "explode_outer(records) AS record")
    json_values = "map_values(from_json(record, 'MAP<STRING, STRING>'))"
    cells_expr = f"IF({is_csv}, {split_csv_fields('record')}, {json_values})"
    return select_with_aliases(
        records, *TABLE_KEY, "resource_id", "export_format", "header", cells=cells_expr
    )
