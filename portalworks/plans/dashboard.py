"""Pipelines for the city dashboard's indicator values, targets and commentary."""

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.frames import with_columns_no_pushdown, select_with_aliases
from portalworks.functions.dates import MONTHS
from portalworks.functions.sql import size_or_zero, literal, map_lookup
from portalworks.functions.text import (
    decode_ampersands,
    equals_ignore_case,
    replace_all,
    replace_newlines,
    trim_ascii,
)
from portalworks.functions.values import nan_to_null, read_float, read_int
from portalworks.operators.joins import join_facts_with_goals, unmatched
from portalworks.operators.nested import unnest, unnest_map
from portalworks.session import run_in_parallel
from portalworks.sinks.loads import publish
from portalworks.sinks.table import Store
from portalworks.sources.tables import read_table

DATA_POINT_KEY = ("measure_id", "year", "period")
INDICATOR_FIELDS = (
    Field("measure_id", "float", notes="Number of the indicator"),
    Field("measure_name", notes="Name of the indicator"),
    Field(
        "interval_type",
        notes="Whether it is reported by month, quarter, season or year",
    ),
    Field("value_type", notes="Whether values are numbers, percentages or money"),
    Field("decimal_accuracy", "int", notes="Decimals to show"),
    Field("desired_direction", notes="Whether higher or lower is better"),
    Field("category", notes="Theme that the indicator belongs to"),
    Field("data_source_notes", notes="Where the values come from"),
    Field("city_perspective_note", notes="The city's comment on the indicator"),
    Field(
        "year_to_date_variance",
        "float",
        notes="Change against the same part of the year before",
    ),
    Field("budget_variance", "float", notes="Difference from the budget"),
    Field("year", "int", notes="Year of the value"),
    Field(
        "period",
        "int",
        notes="Month, quarter or season of the value; the year itself if yearly",
    ),
    Field(
        "measure_value",
        "float",
        notes="The value; empty if there is only a target so far",
    ),
    Field("target", "float", notes="The target for this period"),
    Field("note", notes="Commentary on this period"),
)

# Maps note labels to period numbers. 'Annual' notes use the year as their period.
SEASONS = ("Winter", "Spring", "Summer", "Fall")
PERIOD_LABELS = {
    **{f"Quarter {digit}": digit for digit in range(10)},
    **{month: number for number, month in enumerate(MONTHS, 1)},
    **{season: number for number, season in enumerate(SEASONS, 1)},
}
_NOTE_PATTERN = literal(
    rf"\A\[(Annual|{'|'.join(PERIOD_LABELS)}) ([0-9]{{4}})\]([^\n]+)\z"
)
_HAS_ONE_CATEGORY = f"{size_or_zero('c')} = 1"


def _explode_measures(pages: DataFrame) -> DataFrame:
    return unnest(pages.selectExpr("page_id", "measures"), "measures", "measure_no")


def miscategorised_measures(pages: DataFrame) -> DataFrame:
    """Return the measures that cannot be published because they do not have exactly one category."""
    measures = _explode_measures(pages).filter(f"NOT {_HAS_ONE_CATEGORY}")
    return select_with_aliases(
        measures,
        "page_id",
        "measure_no",
        measure_id="id",
        measure_name="m",
        categories="c",
    )


def extract_data_points(pages: DataFrame) -> DataFrame:
    """Return one row per data point of each measure. Point-level variances override measure-level ones."""
    measures = select_with_aliases(
        _explode_measures(pages).filter(_HAS_ONE_CATEGORY),
        "yv",
        "bv",
        "vs",
        measure_id="id",
        measure_name=replace_newlines(decode_ampersands("m")),
        interval_type="it",
        value_type="vt",
        decimal_accuracy=read_int("da"),
        desired_direction="dd",
        category=decode_ampersands("get(c, 0)"),
        data_source_notes=decode_ampersands("ds"),
        city_perspective_note="cp",
    )
    return select_with_aliases(
        unnest(measures, "vs"),
        "* EXCEPT (yv, bv, y, p, v)",
        year_to_date_variance=read_float("yv"),
        budget_variance=read_float("bv"),
        year="y",
        period="p",
        measure_value=nan_to_null("v"),
    )


def extract_targets(pages: DataFrame) -> DataFrame:
    """Return one row per target whose map key parses as a numeric measure ID, however it is formatted."""
    entries = unnest_map(pages.selectExpr("page_id", "targets"), "targets", "key")
    targets = with_columns_no_pushdown(entries, measure_id=read_float("key")).filter(
        "measure_id IS NOT NULL"
    )
    return select_with_aliases(
        targets, "page_id", "measure_id", year="y", period="p", target=nan_to_null("v")
    )


def extract_notes(pages: DataFrame) -> DataFrame:
    """Return one row per commentary paragraph that starts with a period label such as '[Quarter 2 2024]'."""
    narratives = pages.selectExpr("explode(narratives) AS (key, text)").filter(
        "length(text) > 10"
    )
    paragraphs = with_columns_no_pushdown(
        narratives.selectExpr("key", "explode(split(text, '<br /><br />')) AS piece"),
        measure_id=read_float("key"),
        piece=decode_ampersands(trim_ascii(replace_all("piece", {"<br />": ""}))),
    )
    parsed_notes = select_with_aliases(
        paragraphs.filter(f"measure_id IS NOT NULL AND piece RLIKE {_NOTE_PATTERN}"),
        "measure_id",
        label=f"regexp_extract(piece, {_NOTE_PATTERN}, 1)",
        year=f"try_cast(regexp_extract(piece, {_NOTE_PATTERN}, 2) AS INT)",
        note=f"regexp_extract(piece, {_NOTE_PATTERN}, 3)",
    )
    return parsed_notes.selectExpr(
        "measure_id",
        "year",
        f"coalesce({map_lookup('label', PERIOD_LABELS)}, year) AS period",
        "note",
    )


def build_indicators(pages: DataFrame) -> DataFrame:
    """Join indicator values to their targets and notes, including periods that have a target but no value yet."""
    data_points = extract_data_points(pages)
    measures = data_points.drop("year", "period", "measure_value").distinct()
    with_targets = join_facts_with_goals(
        data_points, extract_targets(pages).drop("page_id"), DATA_POINT_KEY, measures
    )
    with_notes = with_targets.join(extract_notes(pages), list(DATA_POINT_KEY), "left")
    return with_notes.selectExpr(*(field.name for field in INDICATOR_FIELDS))


def dashboard_indicators_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish indicator values, targets and notes from all pages of the feed as one table."""
    store = Store(spark, store_dir)
    pages = read_table(spark, data_dir, "dashboards")
    table = store.table("dashboard_indicators", INDICATOR_FIELDS)
    run_in_parallel(
        spark,
        lambda: publish(table, build_indicators(pages)),
        lambda: publish(
            store.table("miscategorised_measures"), miscategorised_measures(pages)
        ),
    )
    return table.read()


def measure_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each indicator into its data points, keeping rows with unparseable numbers."""
    return extract_data_points(read_table(spark, data_dir, "dashboards"))


def narrative_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each indicator's commentary into notes, parsing the year and period from their bracketed labels."""
    return extract_notes(read_table(spark, data_dir, "dashboards"))


def unmatched_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets that have no matching data point in any indicator, regardless of category."""
    pages = read_table(spark, data_dir, "dashboards")
    data_points = unnest(_explode_measures(pages).selectExpr("id", "vs"), "vs")
    reported_keys = select_with_aliases(
        data_points, measure_id="id", year="y", period="p"
    )
    return unmatched(extract_targets(pages), reported_keys, DATA_POINT_KEY).selectExpr(
        "page_id", *DATA_POINT_KEY, "target"
    )


def category_measures(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    category: str = "Streets &amp; Transit",
) -> DataFrame:
    """Filter indicators by category (case-insensitive) and report those without exactly one category."""
    pages = read_table(spark, data_dir, "dashboards")
    publish(
        Store(spark, store_dir).table("miscategorised_measures"),
        miscategorised_measures(pages),
    )
    matching_measures = _explode_measures(pages).filter(
        f"{_HAS_ONE_CATEGORY} AND {equals_ignore_case('get(c, 0)', category)}"
    )
    return select_with_aliases(
        matching_measures,
        "page_id",
        "measure_no",
        measure_id="id",
        measure_name="m",
        point_count=size_or_zero("vs"),
    )
