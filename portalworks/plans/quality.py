"""Data quality: five scores from 0 to 1 for each resource, a weighted total and a grade.

Every score comes with a code of '~'-separated findings that tells the owner what to improve.
"""

import calendar
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.dates import age_in_days, parse_iso_timestamp
from portalworks.functions.geometry import GEOMETRY_COLUMN
from portalworks.functions.sql import (
    size_or_zero,
    is_in,
    is_subset,
    literal,
    map_lookup,
)
from portalworks.functions.text import equals_ignore_case, join_array, split_column_name
from portalworks.functions.values import is_null_or_empty
from portalworks.operators.joins import flag_matches, join_aggregated, prefilter_by_keys
from portalworks.operators.profile import compute_field_variation
from portalworks.operators.quarantine import (
    filter_valid_rows,
    select_with_quarantine_columns,
    flag_problems,
    problem,
)
from portalworks.plans import AS_OF
from portalworks.plans.catalogue import (
    IS_FILE_DATASET,
    IS_ACTIVE,
    REFRESH_RATE,
    REFRESH_DAYS,
    RESOURCE_KEY,
    RESOURCE_NAME_KEY,
    explode_config_entries,
    is_datastore_table,
    read_public_packages,
    explode_resources,
    get_datastore_tables,
)
from portalworks.session import checkpointed
from portalworks.sinks.loads import append
from portalworks.sinks.table import Store, Table
from portalworks.sources.tables import read_feed, read_table

# Weight of each dimension in the total score, for datastore tables and for files.
TABLE_WEIGHTS = {
    "metadata": 0.35,
    "freshness": 0.35,
    "accessibility": 0.15,
    "completeness": 0.1,
    "usability": 0.05,
}
FILE_WEIGHTS = {"metadata": 0.41, "freshness": 0.41, "accessibility": 0.18}
# Inclusive upper bound on the total score for each grade below the best.
GRADE_THRESHOLDS = {"Bronze": 0.6, "Silver": 0.8}
BEST_GRADE = "Gold"

# Required dataset metadata, and the generic email address that does not identify a real owner.
DESCRIPTIVE_COLUMNS = ("notes", "topics", "owner_email", "information_url")
GENERIC_OWNER_EMAIL = "portal@city.example"

# Per refresh rate: the period in days, and the number of overdue periods at which the period score reaches zero.
SCORED_REFRESH_DAYS = REFRESH_DAYS | {"bi-weekly": 14}
MAX_OVERDUE_PERIODS = {
    "daily": 7,
    "weekly": 4,
    "bi-weekly": 4,
    "monthly": 2,
    "quarterly": 2,
    "semi-annually": 2,
    "annually": 0.5,
}
UNSCHEDULED_RATES = ("as available", "will not be refreshed")
# Regardless of refresh rate, the age score drops after the first threshold and reaches zero at the second.
STALE_DAYS, WORTHLESS_DAYS = 730, 1095

# Formats that could have been loaded as tables; file datasets with only these score zero for accessibility.
TABULAR_FORMATS = ("CSV", "XLSX", "XLS", "ZIP")

FULL_RUN_WEEKDAY = calendar.TUESDAY

SCORE_FIELDS = (
    Field("package", notes="Name of the dataset"),
    Field("resource_no", "int", notes="Place of the resource in the dataset"),
    Field("resource_name", notes="Name of the resource"),
    Field("store_type", notes="'datastore' for a stored table, 'filestore' for a file"),
    Field("division", notes="Division that owns the dataset"),
    Field("metadata", "float", notes="How well dataset and columns are described"),
    Field("metadata_code", notes="What is undescribed"),
    Field("freshness", "float", notes="How well the promised refresh rate is kept"),
    Field("freshness_code", notes="How far the dataset is behind"),
    Field("accessibility", "float", notes="How easy the resource is to find and fetch"),
    Field("accessibility_code", notes="What makes it harder"),
    Field("completeness", "float", notes="How few cells are missing"),
    Field(
        "completeness_code", notes="Whether about half of the cells or more are missing"
    ),
    Field(
        "usability",
        "float",
        notes="How clear the column names are, and how few columns are constant",
    ),
    Field("usability_code", notes="Unclear names and constant columns"),
    Field("score", "float", notes="Weighted total of the five scores"),
    Field("grade", notes="Bronze, Silver or Gold"),
    Field("recorded_at", "timestamp", notes="Time of the scoring run"),
)


def _concat_findings(conditions: Mapping[str, str], separator: str = "") -> str:
    """Build SQL that concatenates the findings (the keys, as SQL expressions) whose condition is true."""
    parts = ", ".join(
        f"IF({condition}, {finding}, NULL)" for finding, condition in conditions.items()
    )
    return f"concat_ws({literal(separator)}, {parts})"


def score_to_grade(score: str) -> str:
    """Build SQL that maps a score to a grade, rounding first so floating-point error cannot push it over a threshold."""
    when_clauses = " ".join(
        f"WHEN round({score}, 9) <= {literal(threshold)} THEN '{grade}'"
        for grade, threshold in GRADE_THRESHOLDS.items()
    )
    return f"CASE {when_clauses} WHEN {score} IS NOT NULL THEN '{BEST_GRADE}' END"


def with_metadata_score(resources: DataFrame) -> DataFrame:
    """Score the completeness of the dataset metadata and, for tables, the fraction of columns with notes."""
    metrics = with_columns(
        resources,
        blanks=_concat_findings(
            {literal(name): is_null_or_empty(name) for name in DESCRIPTIVE_COLUMNS}, ","
        ),
        filled=" + ".join(
            f"IF({is_null_or_empty(name)}, 0, 1)" for name in DESCRIPTIVE_COLUMNS
        ),
        is_generic=f"contains(owner_email, {literal(GENERIC_OWNER_EMAIL)}) IS TRUE",
        has_columns=f"{size_or_zero('fields')} > 0 AND NOT {IS_FILE_DATASET}",
        has_notes=f"exists(fields, field -> NOT {is_null_or_empty('field.notes')})",
        bare=f"filter(fields, field -> {is_null_or_empty('field.notes')} AND NOT field.id <=> '{GEOMETRY_COLUMN}').id",
    )
    dataset_score = f"(filled - IF(is_generic, 1, 0)) / {len(DESCRIPTIVE_COLUMNS)}"
    column_score = "(1 - array_size(bare) / array_size(fields))"
    finding_conditions = {
        "'~metadata_missing:' || blanks": "blanks != ''",
        "'~owner_is_opendata'": "is_generic",
        "'~all_data_def_missing'": "has_columns AND NOT has_notes",
        f"'~missing_def_cols:' || {join_array('bare')}": "has_columns AND has_notes AND array_size(bare) > 0",
    }
    return select_with_aliases(
        metrics,
        *resources.columns,
        metadata=f"IF(has_columns, ({dataset_score} + {column_score}) / 2, {dataset_score})",
        metadata_code=_concat_findings(finding_conditions),
    )


def with_freshness_score(packages: DataFrame, as_of: datetime) -> DataFrame:
    """Score the ``days`` since the last refresh, both against the declared refresh rate and as absolute age."""
    packages_with_age = with_columns(
        packages,
        days=age_in_days(parse_iso_timestamp("last_refreshed"), as_of),
        rate=REFRESH_RATE,
    )
    period_days = map_lookup("rate", SCORED_REFRESH_DAYS)
    metrics = with_columns(
        packages_with_age,
        is_exempt="days IS NULL OR rate <=> 'real-time'",
        is_unscheduled=is_in("rate", UNSCHEDULED_RATES),
        behind=f"greatest(days - {period_days}, 0) / {period_days}",
        age_score=f"IF(days > {STALE_DAYS}, greatest(1 - pow(days / {WORTHLESS_DAYS}, 2), 0), 1)",
    )
    period_score = f"""CASE WHEN is_unscheduled THEN 1
        WHEN behind IS NOT NULL THEN greatest(1 - pow(behind / {map_lookup("rate", MAX_OVERDUE_PERIODS)}, 2), 0) END"""
    rounded_periods_behind = "CAST(behind AS DECIMAL(12, 1))"
    return select_with_aliases(
        metrics,
        *packages.columns,
        "days",
        freshness=f"IF(is_exempt, 1, coalesce(({period_score} + age_score) / 2, age_score))",
        freshness_code=f"""CASE WHEN is_exempt THEN ''
            WHEN {rounded_periods_behind} > 0 THEN concat('~refresh_rate:', rate, '~periods_behind:', {rounded_periods_behind})
            WHEN is_unscheduled AND days > {STALE_DAYS} THEN concat('~refresh_rate:', rate, '~stale')
            ELSE '' END""",
    )


def with_accessibility_score(resources: DataFrame, configs: DataFrame) -> DataFrame:
    """Score whether a resource is tagged, stored as a table and loaded by a job (``automated``)."""
    flagged = flag_matches(
        resources,
        explode_config_entries(configs.filter("engine != ''")),
        RESOURCE_NAME_KEY,
        "automated",
    )
    is_tagged = f"{size_or_zero('tags')} > 0"
    formats = "array_remove(transform(split(formats, ','), piece -> trim(piece)), '')"
    load_score = (
        f"CASE WHEN NOT automated THEN 0.5D WHEN {IS_FILE_DATASET} THEN 0.8D ELSE 1 END"
    )
    finding_conditions = {
        "'~no_pipeline_found'": "NOT automated",
        "'~no_tags'": f"NOT {is_tagged}",
        "'~filestore_resource'": IS_FILE_DATASET,
    }
    return with_columns(
        flagged,
        accessibility=f"""IF({IS_FILE_DATASET} AND {is_subset(formats, TABULAR_FORMATS)},
            0, (IF({is_tagged}, 1, 0.5D) + {load_score}) / 2)""",
        accessibility_code=f"IF({equals_ignore_case('refresh_rate', 'real-time')}, '', {_concat_findings(finding_conditions)})",
    )


def profile_table_columns(tables: DataFrame, records: DataFrame) -> DataFrame:
    """Return row_count, filled_count and is_constant for each field of every non-empty table."""
    # Prepend a sentinel entry to each table's fields so the same join also fetches its row count.
    explode_fields_expr = (
        "posexplode(array_prepend(fields.id, '')) AS (place, field_id)"
    )
    field_keys = with_columns(
        tables.selectExpr(*RESOURCE_KEY, "resource_id", explode_fields_expr),
        is_field="place > 0",
    )
    # A window is safe here: each partition holds only one table's field list.
    field_stats = with_columns(
        join_aggregated(
            field_keys,
            compute_field_variation(records),
            ["resource_id", "is_field", "field_id"],
        ),
        row_count=f"max(IF(is_field, NULL, filled_count)) OVER (PARTITION BY {', '.join(RESOURCE_KEY)})",
    )
    return select_with_aliases(
        field_stats.filter("is_field AND row_count IS NOT NULL"),
        *RESOURCE_KEY,
        "row_count",
        "place",
        "field_id",
        filled_count="coalesce(filled_count, 0)",
        is_constant=f"vary IS NOT TRUE AND NOT field_id <=> '{GEOMETRY_COLUMN}'",
    )


def find_readable_column_names(packages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the column names that have more than 20% of their words in the lexicon.

    Names recur across tables, so they are deduplicated before the lookup.
    """
    field_ids = packages.selectExpr("explode(resources.fields) AS fields").selectExpr(
        "explode(fields.id) AS field_id"
    )
    words = select_with_aliases(
        field_ids.distinct(),
        "field_id",
        word=f"explode({split_column_name('field_id')})",
    )
    flagged_words = flag_matches(words, lexicon, ["word"], "is_known")
    return summarise(
        flagged_words, "field_id", is_clear="count_if(is_known) * 5 > count(*)"
    ).filter("is_clear")


def _flag_readable_names(
    column_profiles: DataFrame, packages: DataFrame, lexicon: DataFrame
) -> DataFrame:
    return flag_matches(
        column_profiles,
        find_readable_column_names(packages, lexicon),
        ["field_id"],
        "is_clear",
    )


# Per-table aggregate expressions over the output of ``profile_table_columns``.
_MISSING_RATE = "sum(row_count - filled_count) / sum(row_count)"
_COMPLETENESS_AGGREGATES = {
    "completeness": f"IF({_MISSING_RATE} < 0.5D, 1, 1 - {_MISSING_RATE})",
    "completeness_code": f"IF({_MISSING_RATE} >= 0.495D, '~significant_missing_data', '')",
}
_READABLE_NAME_RATIO = "count_if(is_clear) / count(*)"
_CONSTANT_FIELD_IDS = (
    "sort_array(collect_list(IF(is_constant, struct(place, field_id), NULL))).field_id"
)
_USABILITY_AGGREGATES = {
    "usability": f"(IF({_READABLE_NAME_RATIO} <= 0.5D, {_READABLE_NAME_RATIO}, 1) + count_if(NOT is_constant) / count(*)) / 2",
    "usability_code": _concat_findings(
        {
            "'~colnames_unclear'": f"{_READABLE_NAME_RATIO} <= 0.5D",
            f"'~constant_cols:' || {join_array(_CONSTANT_FIELD_IDS)}": "bool_or(is_constant)",
        }
    ),
}


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "words").selectExpr(
        r"explode(split(body, '\r?\n')) AS word"
    )


def is_full_run(
    as_of: datetime, weekday: int = FULL_RUN_WEEKDAY, force: bool = False
) -> bool:
    return force or as_of.weekday() == weekday


def filter_due_packages(packages: DataFrame, full_run: bool) -> DataFrame:
    """Return all active packages on a full run, otherwise only the active ones refreshed daily."""
    return packages.filter(
        IS_ACTIVE if full_run else f"{IS_ACTIVE} AND refresh_rate = 'Daily'"
    )


def filter_due_records(
    records: DataFrame, packages: DataFrame, full_run: bool
) -> DataFrame:
    """Prefilter records to the due packages before exploding them. A full run needs nearly all, so it skips the filter."""
    return (
        records
        if full_run
        else prefilter_by_keys(records, get_datastore_tables(packages), ["resource_id"])
    )


def score_resources(
    packages: DataFrame,
    records: DataFrame,
    configs: DataFrame,
    lexicon: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Score every file and datastore table. Tables without fields or records are flagged for quarantine."""
    column_profiles = profile_table_columns(
        get_datastore_tables(
            packages.filter(f"NOT {IS_FILE_DATASET}"), with_fields=True
        ),
        records,
    )
    content_scores = summarise(
        _flag_readable_names(column_profiles, packages, lexicon),
        *RESOURCE_KEY,
        **_COMPLETENESS_AGGREGATES,
        **_USABILITY_AGGREGATES,
    )
    resources = explode_resources(
        with_freshness_score(packages, as_of), with_fields=True
    ).filter(f"{IS_FILE_DATASET} OR {is_datastore_table()}")
    scored_resources = with_accessibility_score(
        with_metadata_score(resources), configs
    ).join(content_scores, list(RESOURCE_KEY), "left")

    table_only_dimensions = TABLE_WEIGHTS.keys() - FILE_WEIGHTS.keys()
    dimension_scores = with_columns(
        scored_resources,
        store_type=f"IF({IS_FILE_DATASET}, 'filestore', 'datastore')",
        division="owner_division",
        recorded_at=literal(as_of),
        **{name: f"IF({IS_FILE_DATASET}, 0, {name})" for name in table_only_dimensions},
        **{
            f"{name}_code": f"IF({IS_FILE_DATASET}, 'Not Applicable', {name}_code)"
            for name in table_only_dimensions
        },
    )
    file_score, table_score = (
        " + ".join(f"{literal(weight)} * {name}" for name, weight in weights.items())
        for weights in (FILE_WEIGHTS, TABLE_WEIGHTS)
    )
    graded = with_columns(
        with_columns(
            dimension_scores,
            score=f"IF({IS_FILE_DATASET}, {file_score}, {table_score})",
        ),
        grade=score_to_grade("score"),
    )
    return select_with_quarantine_columns(
        flag_problems(graded, {problem("no_fields_or_records"): "score IS NULL"}),
        *(f.name for f in SCORE_FIELDS),
    )


def append_score_history(
    history: Table, scores: DataFrame, as_of: datetime
) -> DataFrame:
    """Append a run's scores to the history, rounded to three decimals, and return the valid rows unrounded.

    The append is skipped if the history's bookmark already matches ``as_of``, so retries are idempotent.
    """
    scores = checkpointed(scores)
    if history.current().bookmarks.get("scored_at") != as_of.isoformat():
        totals = summarise(
            filter_valid_rows(scores),
            packages="count(DISTINCT package)",
            resources="count(*)",
        ).first()
        rounded = with_columns(
            scores, **{name: f"round({name}, 3)" for name in (*TABLE_WEIGHTS, "score")}
        )
        metrics = {name: literal(total) for name, total in totals.asDict().items()}
        append(
            history,
            rounded,
            figures=metrics,
            bookmarks={"scored_at": as_of.isoformat()},
        )
    return filter_valid_rows(scores)


def _compute_scores(
    spark: SparkSession, data_dir: str, as_of: datetime, full_run: bool
) -> DataFrame:
    packages = filter_due_packages(read_public_packages(spark, data_dir), full_run)
    records = read_table(spark, data_dir, "store_records")
    configs = read_table(spark, data_dir, "job_configs")
    records = filter_due_records(records, packages, full_run)
    return score_resources(
        packages, records, configs, read_lexicon(spark, data_dir), as_of
    )


def quality_scores_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    full_run_weekday: int = FULL_RUN_WEEKDAY,
    force: bool = False,
) -> DataFrame:
    """Score and grade the catalogue, and append the result to the score history.

    A full run happens once a week or when forced; on other days, only datasets refreshed daily are scored.
    """
    scores = _compute_scores(
        spark, data_dir, as_of, is_full_run(as_of, full_run_weekday, force)
    )
    return append_score_history(
        Store(spark, store_dir).table("quality_scores", SCORE_FIELDS), scores, as_of
    )


def quality_by_division(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate a full scoring run by owning division: package, resource and grade counts, and the mean score."""
    return summarise(
        _compute_scores(spark, data_dir, as_of, full_run=True),
        "division",
        packages="count(DISTINCT package) FILTER (WHERE score IS NOT NULL)",
        scored="count(score)",
        not_scored="count_if(score IS NULL)",
        **{
            grade.lower(): f"count_if(grade = '{grade}')"
            for grade in (*GRADE_THRESHOLDS, BEST_GRADE)
        },
        mean_score="avg(score)",
    )


def quality_run_schedule(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    full_run_weekday: int = FULL_RUN_WEEKDAY,
    force: bool = False,
) -> DataFrame:
    """Count the packages and resources to score on each day of the week starting at ``as_of``."""
    scorable_count = size_or_zero(
        f"filter(resources.datastore_active, datastore_active -> {IS_FILE_DATASET} OR {is_datastore_table()})"
    )
    packages = with_columns(
        read_public_packages(spark, data_dir), to_score=scorable_count
    )
    week = [as_of + timedelta(offset) for offset in range(7)]

    def build_schedule(full_run: bool) -> DataFrame:
        run_days = [
            day.date()
            for day in week
            if is_full_run(day, full_run_weekday, force) == full_run
        ]
        counts = summarise(
            filter_due_packages(packages, full_run),
            mode=literal("all" if full_run else "daily"),
            package_count="count_if(to_score > 0)",
            resource_count="coalesce(sum(to_score), 0)",
        )
        return counts.selectExpr(
            f"explode(CAST({literal(run_days)} AS ARRAY<DATE>)) AS run_day", "*"
        )

    return build_schedule(full_run=True).unionByName(build_schedule(full_run=False))


def metadata_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each resource and its dataset are documented, and list the missing metadata."""
    scored = with_metadata_score(
        explode_resources(read_public_packages(spark, data_dir), with_fields=True)
    )
    return scored.selectExpr(*RESOURCE_KEY, "metadata", "metadata_code")


def freshness_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score how up to date each dataset is against its declared refresh rate."""
    scored = with_freshness_score(read_public_packages(spark, data_dir), as_of)
    return scored.selectExpr("package", "days", "freshness", "freshness_code")


def accessibility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how easy each resource is to find and fetch, based on tags, storage type and automation."""
    resources = explode_resources(read_public_packages(spark, data_dir))
    scored = with_accessibility_score(
        resources, read_table(spark, data_dir, "job_configs")
    )
    return scored.selectExpr(
        *RESOURCE_KEY, "automated", "accessibility", "accessibility_code"
    )


def _read_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = get_datastore_tables(
        read_public_packages(spark, data_dir), with_fields=True
    )
    return profile_table_columns(tables, read_table(spark, data_dir, "store_records"))


def completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each datastore table by its fraction of missing values."""
    return summarise(
        _read_column_profiles(spark, data_dir),
        *RESOURCE_KEY,
        "row_count",
        missing_cells="sum(row_count - filled_count)",
        missing_rate=_MISSING_RATE,
        **_COMPLETENESS_AGGREGATES,
    )


def usability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each datastore table by the readability of its column names and its fraction of constant columns."""
    packages = read_public_packages(spark, data_dir)
    lexicon = read_lexicon(spark, data_dir)
    column_profiles = _flag_readable_names(
        _read_column_profiles(spark, data_dir), packages, lexicon
    )
    return summarise(column_profiles, *RESOURCE_KEY, **_USABILITY_AGGREGATES)
