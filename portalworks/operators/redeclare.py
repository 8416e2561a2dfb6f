"""Schema evolution for stored rows. All loads follow the same rules.

An overwrite simply writes the new schema. An upsert retains existing rows, which are migrated to
the new schema by column name:

- New columns are null, and columns that are no longer declared are dropped.
- Dates and timestamps are cast to each other. Any other value whose type has changed is parsed again
  from its string form, as if newly ingested.
- The load is rejected if a retained row has an incompatible value or lacks the new key, or if two stored
  rows have the same new key. No data is lost: the rows stay readable under the previous schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portalworks.fields import SPARK_TYPES, TIME_TYPES, Field, declared_type
from portalworks.frames import with_columns
from portalworks.functions.sql import quoted
from portalworks.operators.clean import cast_and_validate, flag_missing_keys
from portalworks.operators.project import add_missing_columns
from portalworks.operators.quarantine import (
    PROBLEMS,
    QUARANTINE_COLUMNS,
    REPEATED_KEY,
    flag_problems,
    problem,
)


def migrate_schema(
    stored_df: DataFrame, fields: Sequence[Field], key_columns: Sequence[str]
) -> DataFrame:
    """Migrate stored rows to ``fields``, flagging incompatible values and missing keys."""
    field_names = [field.name for field in fields]
    projected_df = stored_df.selectExpr(
        *(quoted(name) for name in field_names if name in stored_df.columns)
    )
    aligned_df = add_missing_columns(projected_df, dict.fromkeys(field_names, "STRING"))
    temporal_casts = {
        field.name: f"CAST({quoted(field.name)} AS {SPARK_TYPES[field.type]})"
        for field in fields
        if field.type in TIME_TYPES
        and declared_type(aligned_df.schema[field.name].dataType) in TIME_TYPES
    }
    other_fields = [field for field in fields if field.name not in temporal_casts]
    return flag_missing_keys(
        cast_and_validate(with_columns(aligned_df, **temporal_casts), other_fields),
        key_columns,
    )


def fail_on_invalid_rows(df: DataFrame, is_duplicate: str) -> DataFrame:
    """Fail the query on any row that has problems or matches the duplicate-key condition ``is_duplicate``."""
    flagged_df = flag_problems(df, {problem(REPEATED_KEY): is_duplicate})
    error_expr = f"raise_error(concat('A stored row does not fit the new declaration: ', to_json({PROBLEMS})))"
    return flagged_df.filter(f"IF({PROBLEMS} IS NULL, TRUE, {error_expr})").drop(
        *QUARANTINE_COLUMNS
    )
