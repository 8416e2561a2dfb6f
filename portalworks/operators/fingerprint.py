"""Order-independent fingerprints for checking whether two tables hold the same rows without sorting.

Independent 64-bit row hashes are summed in exact arithmetic. The sums ignore row order and partitioning,
account for duplicates, and are partially aggregated before any shuffle. They detect accidental changes
but are not secure against deliberately crafted collisions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, types

from portalworks.frames import summarise
from portalworks.functions.sql import literal, quoted


def _hash_inputs(column: types.StructField) -> str:
    """Build a column's hash arguments, encoding nulls and maps explicitly as Spark skips nulls and rejects maps."""
    value = quoted(column.name)
    if isinstance(column.dataType, types.MapType):
        value = f"sort_array(filter(map_entries({value}), entry -> entry.value IS NOT NULL))"
    elif isinstance(
        column.dataType, (types.ArrayType, types.StructType, types.VariantType)
    ):
        value = f"to_json({value})"
    return f"{quoted(column.name)} IS NULL, {value}"


def seeded_hash(columns: Iterable[types.StructField], seed: int) -> str:
    """Build a 64-bit row hash expression. Different seeds give independent hashes."""
    return f"xxhash64({', '.join([str(seed), *map(_hash_inputs, columns)])})"


def row_hash(columns: Sequence[types.StructField]) -> str:
    """Build a 128-bit row hash expression for change detection."""
    return f"array({seeded_hash(columns, 0)}, {seeded_hash(columns, 1)})"


def content_hash(
    columns: Iterable[types.StructField], where: str = "TRUE", hashes: int = 2
) -> str:
    """Build an aggregate expression that fingerprints ``columns`` over the rows matching ``where``.

    Map key order is ignored, and a null map value is equivalent to a missing key. One hash is enough
    to compare two versions of a table; two avoid collisions across billions of tables.
    """
    columns = list(columns)
    schema_literal = literal(",".join(column.simpleString() for column in columns))
    hash_args = ", ".join(map(_hash_inputs, columns))
    sums = (
        f"sum(CAST(IF({where}, xxhash64({seed}, {hash_args}), 0) AS DECIMAL(20, 0)))"
        for seed in range(hashes)
    )
    return f"md5(concat_ws(':', {schema_literal}, {', '.join(f'CAST(coalesce({total}, 0) AS STRING)' for total in sums)}))"


def compute_fingerprints(
    df: DataFrame, by: Sequence[str] = (), ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``fingerprint`` of the whole table, or of each group if ``by`` is given."""
    content_columns = [
        column for column in df.schema if column.name not in (*by, *ignore)
    ]
    return summarise(
        df, *by, row_count="count(*)", fingerprint=content_hash(content_columns)
    )


def fingerprint(df: DataFrame, ignore: Sequence[str] = ()) -> str:
    return compute_fingerprints(df, ignore=ignore).first().fingerprint
