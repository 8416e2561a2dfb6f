"""Shared logic used by all file readers to explode files into records."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from portalworks.frames import with_columns
from portalworks.functions.sql import size_or_zero, quoted
from portalworks.operators.quarantine import PROBLEMS

# File columns that readers consume and drop. All other columns are copied to each record.
FILE_CONTENT_COLUMNS = ("size_bytes", "body")
# Casting and writing cost far more than splitting, so records from larger files are repartitioned in chunks.
LARGE_FILE_BYTES = 8 << 20
RECORDS_PER_CHUNK = 2_000


def chunk_records(files: DataFrame, size: int) -> DataFrame:
    """Split ``records`` into chunks starting at ``first_record_no`` and rebalance them across tasks.

    A file with no records still produces one chunk.
    """
    chunks_expr = f"""transform(sequence(1, greatest({size_or_zero("records")}, 1), {size}),
        start -> struct(start, slice(records, start, {size})))"""
    return files.selectExpr(
        "* EXCEPT (records)", f"inline({chunks_expr}) AS (first_record_no, records)"
    ).hint("rebalance")


def explode_records(
    files: DataFrame, split: Callable[[DataFrame], DataFrame], number: str
) -> DataFrame:
    """Explode the ``records`` array produced by ``split`` into one ``record`` per row, numbered from 1 in ``number``.

    Only records from large files are shuffled; the rest stay in the task that read them. If ``size_bytes``
    is present, the large-file scan skips small files without reading them; a wrong size does not affect results.
    A flagged file produces a single row with a null record, to be quarantined downstream.
    """
    size_expr = "size_bytes" if "size_bytes" in files.columns else "octet_length(body)"
    small_files_df, large_files_df = (
        with_columns(
            split(files.filter(size_filter)),
            records=f"IF({PROBLEMS} IS NULL, records, NULL)",
        ).drop(*FILE_CONTENT_COLUMNS)
        for size_filter in (
            f"{size_expr} IS NULL OR {size_expr} <= {LARGE_FILE_BYTES}",
            f"{size_expr} > {LARGE_FILE_BYTES}",
        )
    )
    passthrough_columns = [
        quoted(name) for name in small_files_df.columns if name != "records"
    ]
    chunks_df = with_columns(small_files_df, first_record_no="1").unionByName(
        chunk_records(large_files_df, RECORDS_PER_CHUNK)
    )
    exploded_df = chunks_df.selectExpr(
        *passthrough_columns,
        "first_record_no",
        "posexplode_outer(records) AS (_index, record)",
    )
    return exploded_df.filter(
        f"_index IS NOT NULL OR {PROBLEMS} IS NOT NULL"
    ).selectExpr(
        *passthrough_columns, f"first_record_no + _index AS {quoted(number)}", "record"
    )
