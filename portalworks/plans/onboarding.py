"""Generate load configs from publishing requests, so they can be validated and run like hand-written ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.geometry import GEOMETRY_COLUMN
from portalworks.functions.text import join_array, trim_ascii
from portalworks.operators.nested import unnest
from portalworks.plans.config_checks import find_rule_violations
from portalworks.plans.tickets import (
    DICTIONARY_ATTRIBUTES,
    DRAFT_COLUMNS,
    PUBLIC_DESCRIPTION,
    get_publishing_requests,
)
from portalworks.sinks.loads import publish_and_read
from portalworks.sinks.table import Store
from portalworks.sources.tables import SCHEMAS, read_table

ONBOARDED_CONFIGS = "onboarded_configs"

# Deterministic across runs, and always negative to avoid collisions with hand-written config IDs.
_CONFIG_ID = "xxhash64(ticket_key) | shiftleft(1L, 63)"
_GEOMETRY_ONLY_ATTRIBUTES = f"""array(named_struct('id', '{GEOMETRY_COLUMN}', 'source_name', NULL, 'target_name', NULL,
    'type', 'text', 'notes', NULL))"""


def build_configs_from_tickets(tickets: DataFrame) -> DataFrame:
    """Build one row in the ``job_configs`` schema for each publishing request."""
    is_feature_service = "kind = 'feature_service'"
    entry_expr = f"""named_struct(
        'name', summary,
        'format', IF({is_feature_service}, 'geojson', ''),
        'url', form.data_url,
        'feature_service', IF({is_feature_service}, TRUE, NULL),
        'attributes', IF({is_feature_service}, {_GEOMETRY_ONLY_ATTRIBUTES}, {DICTIONARY_ATTRIBUTES}))"""
    configs = select_with_aliases(
        get_publishing_requests(tickets),
        **DRAFT_COLUMNS,
        config_id=_CONFIG_ID,
        engine="'declared'",
        title="summary",
        owner_division=trim_ascii("get(divisions, 0)"),
        notes=PUBLIC_DESCRIPTION,
        resources=f"IF(kind = 'none', NULL, array({entry_expr}))",
    )
    return configs.to(StructType.fromDDL(SCHEMAS["job_configs"]))


def ticket_configs_onboarding(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert publishing requests into complete load configs and report each config's rule violations.

    The configs are written to ``onboarded_configs``, which can be passed to ``configured_resources_load`` as its
    ``configs_table``. Returns one row per ticket and attribute.
    """
    store = Store(spark, store_dir)
    tickets = read_table(spark, data_dir, "tickets")
    configs = publish_and_read(
        store.table(ONBOARDED_CONFIGS), build_configs_from_tickets(tickets)
    )
    violations = summarise(
        find_rule_violations(configs),
        "config_id",
        violations=join_array("sort_array(collect_set(rule))"),
    )
    ticket_config_ids = select_with_aliases(
        get_publishing_requests(tickets), "ticket_key", config_id=_CONFIG_ID
    )
    validation_results = publish_and_read(
        store.table("onboarded_tickets"),
        ticket_config_ids.join(violations, "config_id", "left").fillna(""),
    )

    entries = with_columns(
        configs.join(validation_results, "config_id"), entry="get(resources, 0)"
    ).drop("notes")
    return unnest(
        with_columns(entries, listed="entry.attributes"),
        "listed",
        "attribute_no",
        keep_childless=True,
    ).selectExpr(
        "ticket_key",
        "coalesce(attribute_no, 0) AS attribute_no",
        "package_name",
        "title",
        "owner_division",
        "entry.name AS resource_name",
        "entry.format",
        "entry.url",
        "entry.feature_service",
        "id AS field_id",
        "source_name",
        "target_name",
        "type AS field_type",
        "violations",
    )
