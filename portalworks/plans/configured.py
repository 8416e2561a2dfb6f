"""Config-driven resource loads that need no dataset-specific code."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import (
    with_columns,
    with_columns_no_pushdown,
    select_with_aliases,
    summarise,
)
from portalworks.functions.csv_text import (
    column_index,
    split_csv_fields,
    split_csv_records,
    parse_csv_header,
    extract_csv_header,
)
from portalworks.functions.geometry import (
    GEOMETRY_COLUMN,
    LATITUDE_NAMES,
    LONGITUDE_NAMES,
    find_last_matching_column,
    make_point,
    point_coordinates,
)
from portalworks.functions.sql import literal
from portalworks.functions.values import read_float
from portalworks.operators.project import add_missing_columns
from portalworks.operators.quarantine import explode_problems
from portalworks.plans import AS_OF
from portalworks.plans.catalogue import explode_config_entries
from portalworks.plans.config_checks import read_csv_resources, join_landed_files
from portalworks.session import clone_session
from portalworks.sinks.resources import LOADED, ResourceStore
from portalworks.sinks.table import Store, Table
from portalworks.sources.configured import (
    cell_values,
    csv_cell_values,
    key_of,
    typed_records,
)
from portalworks.sources.deliveries import OPTIONS, PAGES, SETTINGS, TEMPLATE
from portalworks.sources.folders import landed_bytes
from portalworks.sources.tables import read_feed, read_table

# Splits a URL into a base path and a name template, which starts at the first segment containing 'yyyy'.
_SERIES_URL_PATTERN = literal(r"(?s)\A(.+?)/([^/]*yyyy.*)")
_URL_SCHEME_PATTERN = literal(r"\A[a-z]+://")
# Spark's default open cost of 4 MB per file would pack only a few small files into each task, and every task
# initialises all parsers. Even in an object store, opening a file costs about as much as parsing tens of kilobytes.
_SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def read_configs(
    spark: SparkSession, data_dir: str, configs_table: str | None = None
) -> DataFrame:
    """Read job configurations from the published table at ``configs_table`` if given, else from ``job_configs``."""
    return (
        Table(spark, configs_table).read()
        if configs_table
        else read_table(spark, data_dir, "job_configs")
    )


def get_declared_resources(configs: DataFrame) -> DataFrame:
    """Return the declared resources in the schema that ``ResourceStore`` expects.

    The resource key combines the config ID, the name (or URL if unnamed) and the occurrence number among
    duplicate names, e.g. '12/Trees/1', so inserting, moving or removing one entry does not affect the others.
    The URL of a ``feature_service`` is a folder of pages, and that of a ``multi`` resource ends in a name template.
    An entry may also set any of the ``OPTIONS``, such as primary_key, row_filter and encoding.
    """
    with_names = with_columns(
        configs,
        names="zip_with(resources.name, resources.url, (name, url) -> coalesce(name, url, ''))",
    )
    entries = with_columns(
        add_missing_columns(
            explode_config_entries(with_names, "declared", with_attributes=True),
            OPTIONS,
        ),
        known_as="element_at(names, entry_no)",
        is_series=f"multi AND feature_service IS NOT TRUE AND name_template IS NULL AND url RLIKE {_SERIES_URL_PATTERN}",
    )
    resolved_entries = with_columns(
        entries,
        url=f"IF(is_series, regexp_extract(url, {_SERIES_URL_PATTERN}, 1), url)",
        name_template=f"IF(is_series, regexp_extract(url, {_SERIES_URL_PATTERN}, 2), name_template)",
        reader=f"""coalesce(reader, CASE WHEN feature_service THEN '{PAGES}'
            WHEN is_series OR name_template IS NOT NULL THEN '{TEMPLATE}' END)""",
    )
    occurrence_expr = (
        "array_size(filter(slice(names, 1, entry_no), name -> name = known_as))"
    )
    return select_with_aliases(
        resolved_entries,
        "config_id",
        "entry_no",
        "package",
        "resource_name",
        *SETTINGS,
        resource_key=f"concat_ws('/', config_id, known_as, {occurrence_expr})",
    )


def get_load_statuses(state: DataFrame) -> DataFrame:
    """Return the status of each resource's latest load, with its row count if the load succeeded."""
    row_count_expr = f"IF(status = '{LOADED}', content.row_count, NULL)"
    return select_with_aliases(
        state,
        "config_id",
        "entry_no AS resource_no",
        "status",
        row_count=row_count_expr,
    )


def _load_all(
    store: Store,
    data_dir: str,
    as_of: datetime,
    configs_table: str | None = None,
    trust_file_times: bool = False,
) -> DataFrame:
    entries = get_declared_resources(read_configs(store.spark, data_dir, configs_table))
    files = read_table(store.spark, data_dir, "landed_files")
    return ResourceStore(store).load(
        entries, files, as_of, trust_file_times=trust_file_times
    )


def configured_resources_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    configs_table: str | None = None,
    trust_file_times: bool = False,
) -> DataFrame:
    """Load every configured resource from its landed file and report each load status.

    Each resource is loaded atomically. A failed resource keeps its previous content and does not affect
    the others; the cause is recorded in ``ResourceStore.quarantine``. Configurations are read from the
    published table at ``configs_table`` if given, else from ``job_configs``.
    """
    return get_load_statuses(
        _load_all(
            Store(spark, store_dir), data_dir, as_of, configs_table, trust_file_times
        )
    )


def get_record_lineage(resource_store: ResourceStore, state: DataFrame) -> DataFrame:
    """Return each resource in ``state`` with its status and the source file, position and key of each stored record."""
    return select_with_aliases(
        resource_store.records_of(state, keep_empty=True),
        "resource_key AS resource",
        "status",
        "path",
        "record_no",
        key_text=f"IF(cells IS NULL, NULL, array_join({key_of('cells', 'content.key_places')}, '|'))",
    )


def configured_feeds_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    configs_table: str | None = None,
) -> DataFrame:
    """Load single-file, paginated, multi-file and keyed resources in one run and return record-level lineage."""
    store = Store(spark, store_dir)
    return get_record_lineage(
        ResourceStore(store), _load_all(store, data_dir, as_of, configs_table)
    )


def reload_and_report(
    resource_store: ResourceStore, entries: DataFrame, files: DataFrame, as_of: datetime
) -> DataFrame:
    """Reload resources and report each one's old and new status, ``changed`` flag, and current schema and size."""
    previous_version = resource_store.state.current()
    state = resource_store.load(entries, files, as_of)
    if previous_version.exists:
        previous_statuses = resource_store.state.read(previous_version).selectExpr(
            "resource_key", "status AS first_status"
        )
        state = state.join(previous_statuses, "resource_key", "left")
    non_null_count_expr = "sum(array_size(array_compact(cells)))"
    counts = summarise(
        resource_store.current_records(),
        "resource_key",
        rows="count(*)",
        cells=non_null_count_expr,
    )
    field_expr = "concat(coalesce(it.target_name, it.id, ''), ':', it.type)"
    return select_with_aliases(
        add_missing_columns(state, {"first_status": "STRING"}).join(
            counts, "resource_key", "left"
        ),
        "config_id",
        "entry_no AS resource_no",
        "first_status",
        "status AS second_status",
        changed="action IN ('created', 'replaced')",
        fields=f"array_join(transform(content.attributes, it -> {field_expr}), '|')",
        row_count="IF(content IS NULL, NULL, coalesce(rows, 0))",
        filled_cells="IF(content IS NULL, NULL, coalesce(cells, 0))",
    )


def changed_declarations_reload(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    configs_table: str | None = None,
) -> DataFrame:
    """Reload a store after a configuration change and report the effect on each resource.

    A resource that fails validation against its new declaration stays readable with its previous schema.
    """
    entries = get_declared_resources(read_configs(spark, data_dir, configs_table))
    files = read_table(spark, data_dir, "landed_files")
    return reload_and_report(
        ResourceStore(Store(spark, store_dir)), entries, files, as_of
    )


def load_landing_folder(
    store: Store, entries: DataFrame, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load resources from raw files in a landing folder and return each stored record's text values as ``texts``.

    URLs are resolved relative to the folder, with web URLs mapped to their host and path. Each file is decoded
    with its resource's ``encoding`` (UTF-8 by default). An invalid byte marks the resource as 'undecodable'.
    """
    entries = add_missing_columns(entries, OPTIONS)
    resolved_entries = with_columns(
        entries,
        url=f"regexp_replace(url, {_URL_SCHEME_PATTERN}, '')",
        declared_encoding="coalesce(encoding, 'utf-8')",
    )
    resource_store = ResourceStore(store)
    state = resource_store.load(
        resolved_entries,
        landed_bytes(clone_session(store.spark, _SMALL_FILE_CONF), folder),
        as_of,
    )
    is_text = f"attribute.type = 'text' AND NOT attribute.id <=> '{GEOMETRY_COLUMN}'"
    text_values_expr = f"zip_with(content.attributes, cells, (attribute, cell) -> IF({is_text}, coalesce(cell, ''), NULL))"
    return select_with_aliases(
        resource_store.records_of(state, keep_empty=True),
        "config_id",
        "entry_no AS resource_no",
        "declared_encoding AS encoding",
        "status",
        "record_no",
        texts=f"array_join({text_values_expr}, '|')",
    )


def landing_folder_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    configs_table: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the configured resources from a folder of raw files, using each resource's declared encoding.

    ``folder`` defaults to the 'landing' subdirectory of ``data_dir``.
    """
    entries = get_declared_resources(read_configs(spark, data_dir, configs_table))
    return load_landing_folder(
        Store(spark, store_dir), entries, folder or f"{data_dir}/landing", as_of
    )


def configured_resource_records(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the configured load and return the typed cells and geometry stored for each loaded resource."""
    store = Store(spark, store_dir)
    loaded_resources = _load_all(store, data_dir, as_of).filter(f"status = '{LOADED}'")
    loaded_resources = loaded_resources.selectExpr(
        "resource_key", "config_id", "entry_no", "content.load_id", "content.attributes"
    )
    records = (
        ResourceStore(store)
        .records.read()
        .join(loaded_resources, ["resource_key", "load_id"])
    )
    cells = records.selectExpr(
        "*", "posexplode(arrays_zip(attributes, cells)) AS (index, it)"
    )
    is_geometry = f"it.attributes.id <=> '{GEOMETRY_COLUMN}'"
    typed_cells = select_with_aliases(
        cells,
        "config_id",
        "entry_no AS resource_no",
        "record_no",
        "index + 1 AS attribute_no",
        column_name="coalesce(it.attributes.target_name, it.attributes.id)",
        **cell_values("it.cells", f"IF({is_geometry}, NULL, it.attributes.type)"),
        geometry=f"IF({is_geometry}, it.cells, NULL)",
    )
    return with_columns(typed_cells, **point_coordinates(GEOMETRY_COLUMN))


def configured_resource_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and summarise validation errors by resource, reason and column, with a count and an example."""
    configs = read_table(spark, data_dir, "job_configs")
    files = read_table(spark, data_dir, "landed_files")
    key_columns = ("config_id", "resource_no")
    resources = join_landed_files(get_declared_resources(configs), files, body="body")
    records = typed_records(
        resources.withColumnRenamed("entry_no", "resource_no"), *key_columns
    )
    return summarise(
        explode_problems(records, *key_columns, "record_no"),
        *key_columns,
        "reason",
        "column_name",
        occurrences="count(*)",
        first_record_no="min(record_no)",
        first_value="min_by(raw_value, record_no)",
    )


def configured_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the values of all CSV resources together, using each resource's declared attributes."""
    resources = read_csv_resources(spark, data_dir, body="body").withColumnRenamed(
        "entry_no", "resource_no"
    )
    return csv_cell_values(resources, "config_id", "resource_no")


def detect_csv_points(files: DataFrame) -> DataFrame:
    """Build a Point for each record in CSV files that have coordinate columns but no geometry column."""
    with_headers = with_columns_no_pushdown(
        with_columns(files, header=extract_csv_header("body")),
        header=parse_csv_header("header"),
    )
    with_coordinate_names = with_columns(
        with_headers.filter(f"NOT array_contains(header, '{GEOMETRY_COLUMN}')"),
        latitude_column=find_last_matching_column("header", LATITUDE_NAMES),
        longitude_column=find_last_matching_column("header", LONGITUDE_NAMES),
    )
    with_coordinate_indexes = with_columns(
        with_coordinate_names.filter(
            "latitude_column IS NOT NULL AND longitude_column IS NOT NULL"
        ),
        x_index=column_index("header", "longitude_column"),
        y_index=column_index("header", "latitude_column"),
    )
    lines = with_coordinate_indexes.selectExpr(
        "*", f"posexplode({split_csv_records('body')}) AS (record_no, line)"
    ).filter("record_no > 0")
    records = with_columns(lines, cells=split_csv_fields("line"))
    return select_with_aliases(
        with_columns(
            records,
            x=read_float("get(cells, x_index)"),
            y=read_float("get(cells, y_index)"),
        ),
        "path",
        "record_no",
        "latitude_column",
        "longitude_column",
        longitude="IF(y IS NULL, NULL, x)",
        latitude="IF(x IS NULL, NULL, y)",
        geometry=make_point("x", "y"),
    )


def detected_point_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point geometry for CSV sources, auto-detecting their coordinate columns by name."""
    return detect_csv_points(
        read_feed(spark, data_dir, "sources").filter("endswith(path, '.csv')")
    )
