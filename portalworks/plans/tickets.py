"""Jobs for the intake queue: data request tickets, including publishing requests.

Each ticket row contains its full changelog, so status history is derived per row without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalworks.fields import Field
from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.dates import parse_timestamp_ignoring_offset
from portalworks.functions.sql import literal
from portalworks.functions.text import join_array, trim_ascii
from portalworks.functions.values import empty_to_null, is_null_or_empty
from portalworks.operators.components import connected_components
from portalworks.operators.joins import join_aggregated
from portalworks.operators.nested import unnest
from portalworks.sinks.loads import publish_and_read
from portalworks.sinks.table import Store
from portalworks.sources.tables import read_table

INTAKE_FIELDS = (
    Field("ticket_key", notes="Key of the ticket"),
    Field("step_no", "int", notes="Place of this status in the ticket's history"),
    Field("created", "timestamp", notes="Local time at which the ticket was opened"),
    Field("resolved", notes="Whether the ticket has been resolved"),
    Field("from_status", notes="Status before this step"),
    Field("to_status", notes="Status after this step"),
    Field("status_at", "timestamp", notes="Local time of this step"),
    Field("ticket_name", notes="Title of the ticket"),
    Field("inquiry_source", notes="Who asked"),
    Field("division", notes="Divisions that own the data"),
    Field("request_type", notes="Kind of request"),
    Field("first_response", "timestamp", notes="Local time of the first reply"),
    Field("public_description", notes="Description that was cleared for publication"),
    Field("linked_tickets", notes="Tickets that led to this one"),
)


def _filter_changelog(field: str) -> str:
    """Return SQL for the changelog entries whose first item changes ``field``, newest first."""
    return f"filter(coalesce(histories, array()), entry -> get(entry.items, 0).field = {literal(field)})"


def _transition_struct(from_status: str, to_status: str, changed_at: str) -> str:
    return f"named_struct('from_status', {from_status}, 'to_status', {to_status}, 'stamp', {changed_at})"


def _trim_and_join(array_expr: str) -> str:
    trimmed = f"transform({array_expr}, entry -> {trim_ascii('entry')})"
    return f"IF(exists({array_expr}, entry -> entry IS NOT NULL), {join_array(trimmed, ', ')}, NULL)"


_LOGGED_TRANSITIONS = f"""concat(
    array({_transition_struct("CAST(NULL AS STRING)", "'Created'", "created")}),
    transform(reverse({_filter_changelog("status")}),
        change -> {_transition_struct("change.items[0].from_text", "change.items[0].to_text", "change.created")}))"""

PUBLIC_DESCRIPTION = (
    f"get({_filter_changelog('Public Description')}, 0).items[0].to_text"
)

_PUBLIC_COLUMNS = {
    "ticket_name": trim_ascii("summary"),
    "inquiry_source": _trim_and_join("inquiry_sources"),
    "division": _trim_and_join("divisions"),
    "request_type": "coalesce(request_type, 'Unknown')",
    "first_response": parse_timestamp_ignoring_offset("get(responses, 0)"),
    "public_description": PUBLIC_DESCRIPTION,
    "linked_tickets": join_array("links.inward"),
}

# Job settings derived from a publishing request, keyed by config field name.
DRAFT_COLUMNS = {
    "package_name": "translate(lower(summary), '/ ', '--')",
    "dataset_category": "IF(form.geospatial = 'Yes', 'Map', 'Table')",
    "schedule": "'@once'",
    "refresh_rate": "form.refresh_rate",
    "owner_email": trim_ascii("form.owner_email"),
    "job_owner": "form.assignee.name",
}

# Convert an attached data dictionary to attributes. If the first entry has both names, all entries are renames.
_HAS_RENAMES = (
    "get(dictionary, 0).source_name != '' AND get(dictionary, 0).desired_name != ''"
)
_SOURCE = empty_to_null("listed.source_name")
_DESIRED = empty_to_null("listed.desired_name")
DICTIONARY_ATTRIBUTES = f"""transform(dictionary, listed -> named_struct(
    'id', IF({_HAS_RENAMES}, NULL, coalesce({_SOURCE}, {_DESIRED})),
    'source_name', IF({_HAS_RENAMES}, {_SOURCE}, NULL),
    'target_name', IF({_HAS_RENAMES}, {_DESIRED}, NULL),
    'type', listed.type,
    'notes', listed.description))"""


def ticket_public_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ticket's public fields, taking the description from its changelog."""
    return select_with_aliases(
        read_table(spark, data_dir, "tickets"), "ticket_key", **_PUBLIC_COLUMNS
    )


def build_status_history(tickets: DataFrame) -> DataFrame:
    """Return one row per status transition, with the ticket's public fields.

    If the last logged status change differs from the current status, a final transition is appended.
    """
    with_transitions = with_columns(
        tickets, steps=_LOGGED_TRANSITIONS, status="current_status.status"
    )
    last_status = "element_at(steps, -1).to_status"
    is_log_stale = (
        f"array_size(steps) > 1 AND status IS NOT NULL AND NOT status <=> {last_status}"
    )
    histories = select_with_aliases(
        with_transitions,
        "ticket_key",
        created=parse_timestamp_ignoring_offset("created"),
        resolved="resolution IS NOT NULL",
        steps=f"IF({is_log_stale}, concat(steps, array({_transition_struct(last_status, 'status', 'current_status.changed')})), steps)",
        **_PUBLIC_COLUMNS,
    )
    steps = with_columns(
        unnest(histories, "steps", "step_no"),
        status_at=parse_timestamp_ignoring_offset("stamp"),
    )
    return steps.selectExpr(*(field.name for field in INTAKE_FIELDS))


def ticket_status_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the intake queue with one row per ticket status transition, newest first."""
    # Range partitioning samples its input, so repartition before exploding to avoid exploding twice.
    range_keys = (
        F.expr(parse_timestamp_ignoring_offset("created")).desc(),
        F.desc("ticket_key"),
    )
    history = build_status_history(
        read_table(spark, data_dir, "tickets").repartitionByRange(*range_keys)
    )
    sorted_history = history.sortWithinPartitions(
        "created", "ticket_key", "status_at", ascending=False
    )
    return publish_and_read(
        Store(spark, store_dir).table("intake", INTAKE_FIELDS), sorted_history
    ).drop(*_PUBLIC_COLUMNS)


def ticket_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert status changes to periods, each with its previous status and wall-clock duration."""
    steps_expr = f"transform({_LOGGED_TRANSITIONS}, step -> struct(step.to_status AS status, {parse_timestamp_ignoring_offset('step.stamp')} AS at))"
    periods = select_with_aliases(
        with_columns(read_table(spark, data_dir, "tickets"), steps=steps_expr),
        "ticket_key",
        periods="""transform(steps, (step, index) -> named_struct(
            'status', step.status, 'previous_status', get(steps, index - 1).status,
            'started_at', step.at, 'ended_at', get(steps, index + 1).at))""",
    )
    return with_columns(
        unnest(periods, "periods", "step_no"),
        seconds="CAST(ended_at - started_at AS BIGINT)",
    )


def get_publishing_requests(tickets: DataFrame) -> DataFrame:
    """Filter tickets to publishing requests and add each request's resource ``kind``."""
    return with_columns(
        tickets.filter("form IS NOT NULL AND summary IS NOT NULL"),
        kind="""CASE WHEN form.geospatial = 'Yes' AND form.data_url != '' THEN 'feature_service'
            WHEN dictionary IS NOT NULL THEN 'attachment' ELSE 'none' END""",
    )


def ticket_config_drafts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Draft a load config for each publishing request and list its missing settings in ``issues``."""
    drafts = select_with_aliases(
        get_publishing_requests(read_table(spark, data_dir, "tickets")),
        "ticket_key",
        **DRAFT_COLUMNS,
        data_url="form.data_url",
        resource_kind="kind",
        issues=f"""CASE kind WHEN 'feature_service' THEN '' WHEN 'none' THEN 'no_resources'
            ELSE concat_ws(',', 'no_format',
                IF({is_null_or_empty("form.data_url")}, 'no_source', NULL),
                IF(array_size(dictionary) = 0, 'no_attributes', NULL)) END""",
    )
    return publish_and_read(Store(spark, store_dir).table("config_drafts"), drafts)


def dictionary_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the data dictionaries attached to tickets into one row per declared attribute."""
    dictionaries = select_with_aliases(
        read_table(spark, data_dir, "tickets"),
        "ticket_key",
        attributes=DICTIONARY_ATTRIBUTES,
    )
    return unnest(dictionaries, "attributes", "field_no").withColumnsRenamed(
        {"id": "field_id", "type": "field_type"}
    )


def group_linked_tickets(tickets: DataFrame) -> DataFrame:
    """Return each ticket with the earliest ticket, size and open ticket count of its connected component."""
    candidate_edges = tickets.selectExpr(
        "ticket_key AS a", "explode(concat(links.inward, links.outward)) AS b"
    )
    edges = candidate_edges.join(
        tickets.selectExpr("ticket_key AS b"), "b", "left_semi"
    )
    components = connected_components(edges).withColumnRenamed("node", "ticket_key")
    members = with_columns(
        tickets.join(components, "ticket_key", "left"),
        component="coalesce(component, ticket_key)",
    )
    component_stats = summarise(
        members,
        "component",
        origin_key="min(struct(created, ticket_key)).ticket_key",
        family_size="count(*)",
        open_tickets="count_if(resolution IS NULL)",
    )
    return join_aggregated(
        members.selectExpr("ticket_key", "component"), component_stats, ["component"]
    ).drop("component")


def linked_ticket_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively linked tickets to trace each request from first inquiry to publication."""
    return group_linked_tickets(read_table(spark, data_dir, "tickets"))
