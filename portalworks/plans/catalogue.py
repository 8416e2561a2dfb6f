"""Shared views of the catalogue and the job configurations."""

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import summarise
from portalworks.functions.sql import is_in, literal
from portalworks.functions.text import ascii_lower, is_true
from portalworks.functions.values import empty_to_null, is_null_or_empty
from portalworks.operators.nested import unnest, drop_nested_field
from portalworks.sources.tables import read_table

RESOURCE_KEY = ("package", "resource_no")
RESOURCE_NAME_KEY = ("package", "resource_name")

# Maximum number of days between refreshes for each declared refresh rate.
REFRESH_DAYS = {
    "daily": 1,
    "weekly": 7,
    "monthly": 30,
    "quarterly": 91,
    "semi-annually": 182,
    "annually": 365,
}

NEW_RESOURCE_ID = "md5(concat(package, '/', resource_name))"
REFRESH_RATE = ascii_lower("refresh_rate")
IS_ACTIVE = f"NOT {is_true('is_retired')}"
IS_FILE_DATASET = is_in("dataset_category", ("Document", "Website"))


def last_modified_expr(prefix: str = "") -> str:
    """Build an expression for a resource's last-modified time as a string, falling back to its creation time."""
    return f"coalesce({empty_to_null(f'{prefix}last_modified')}, {prefix}created)"


def is_datastore_table(prefix: str = "") -> str:
    """Build a predicate that matches resources that are datastore tables rather than files."""
    return is_true(f"{prefix}datastore_active")


def has_stale_export(prefix: str = "") -> str:
    """Build a predicate that matches resources never exported, or modified since their export (to the second)."""
    is_older = (
        f"left({prefix}cache_updated, 19) < left({last_modified_expr(prefix)}, 19)"
    )
    return f"({is_null_or_empty(f'{prefix}cache_updated')} OR ({is_older}) IS TRUE)"


def read_public_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the public portal's packages, renaming ``name`` to ``package``."""
    return (
        read_table(spark, data_dir, "packages")
        .filter("portal = 'public'")
        .withColumnRenamed("name", "package")
    )


def explode_resources(
    packages_df: DataFrame, *, with_fields: bool = False
) -> DataFrame:
    """Return one row per resource, with resource_no, resource_id, resource_name and its package's columns."""
    pruned_df = (
        packages_df
        if with_fields
        else drop_nested_field(packages_df, "resources", "fields")
    )
    resources_df = unnest(pruned_df, "resources", "resource_no")
    return resources_df.withColumnsRenamed(
        {"id": "resource_id", "name": "resource_name"}
    )


def nest_resources(packages_df: DataFrame, resources_df: DataFrame) -> DataFrame:
    """Nest edited resources back into packages, reversing ``explode_resources``. Null resource_no sorts last."""
    field_to_column = {"id": "resource_id", "name": "resource_name"}
    field_names = packages_df.schema["resources"].dataType.elementType.names
    field_exprs = ", ".join(
        f"{field_to_column.get(name, name)} AS {name}" for name in field_names
    )
    # Each array has to fit in its package's row anyway, so collect_list adds no memory pressure on a task.
    entries_expr = f"collect_list(struct(resource_no IS NULL, resource_no, resource_name, struct({field_exprs}) AS resource))"
    nested_df = summarise(
        resources_df, "package", resources=f"sort_array({entries_expr}).resource"
    )
    return packages_df.drop("resources").join(nested_df, "package", "left")


def get_datastore_tables(
    packages_df: DataFrame, *, with_fields: bool = False
) -> DataFrame:
    return explode_resources(packages_df, with_fields=with_fields).filter(
        is_datastore_table()
    )


def explode_config_entries(
    configs_df: DataFrame, engine: str | None = None, *, with_attributes: bool = False
) -> DataFrame:
    """Return one row per configured resource, with entry_no, package, resource_name and its job's columns."""
    jobs_df = configs_df.filter(f"engine = {literal(engine)}") if engine else configs_df
    pruned_df = (
        jobs_df
        if with_attributes
        else drop_nested_field(jobs_df, "resources", "attributes")
    )
    entries_df = unnest(pruned_df, "resources", "entry_no")
    return entries_df.withColumnsRenamed(
        {"package_name": "package", "name": "resource_name"}
    )
