"""Procurement: open solicitations and awarded contracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field, text_fields
from portalworks.frames import with_columns
from portalworks.functions.dates import ISO_DATE_FORMAT
from portalworks.functions.sql import literal
from portalworks.functions.text import join_non_empty
from portalworks.operators.clean import cast_and_validate
from portalworks.operators.nested import unnest
from portalworks.operators.project import map_fields
from portalworks.sinks.loads import publish_and_read
from portalworks.sinks.table import Store
from portalworks.sources.tables import read_table

ADDRESS_PARTS = ("street", "city", "province", "country", "postal_code")

OPEN_TENDER_FIELDS = (
    *text_fields("document_number", "document_type", "category"),
    Field(
        "issue_date",
        "date",
        pattern=ISO_DATE_FORMAT,
        notes="Day on which the call was issued",
    ),
    Field(
        "submission_deadline",
        "date",
        "closing_date",
        ISO_DATE_FORMAT,
        notes="Last day for bids",
    ),
    *text_fields("description", "divisions", "wards", "buyer_name"),
)
AWARD_FIELDS = (
    *text_fields("document_number", "category", "description"),
    Field("supplier", source="bidder", notes="The successful bidder"),
    Field("award", source="amount", notes="Amount awarded, as written"),
    Field(
        "date_awarded",
        "date",
        pattern=ISO_DATE_FORMAT,
        notes="Day of the award to this supplier",
    ),
    *text_fields("supplier_address", "divisions", "wards"),
)
NON_COMPETITIVE_FIELDS = (
    Field("workspace_number", source="document_number"),
    Field("reason", notes="Why there was no competition"),
    Field(
        "contract_date",
        source="tender_awarded",
        notes="Day of the contract, as written",
    ),
    Field("supplier", source="bidder"),
    Field(
        "contract_amount", source="amount", notes="Amount of the contract, as written"
    ),
    *text_fields("supplier_address", "divisions", "wards"),
)

# Fields that each supplier row inherits from its parent tender.
_INHERITED_TENDER_FIELDS = (
    *text_fields(
        "document_number", "category", "description", "reason", "divisions", "wards"
    ),
    Field("tender_awarded", source="date_awarded"),
)


def _filter_posted_tenders(tenders: DataFrame, kind: str, status: str) -> DataFrame:
    return tenders.filter(
        f"kind = {literal(kind)} AND ready_for_posting = 'Yes' AND status = {literal(status)}"
    )


def build_open_tenders(
    tenders: DataFrame, mapping: Sequence[Field] = OPEN_TENDER_FIELDS
) -> DataFrame:
    return cast_and_validate(
        map_fields(_filter_posted_tenders(tenders, "solicitation", "Open"), mapping),
        mapping,
    )


def _build_contracts(
    tenders: DataFrame, kind: str, fields: Sequence[Field]
) -> DataFrame:
    """Explode awarded tenders into one row per supplier; missing date and address values fall back to the tender's."""
    awarded_tenders = _filter_posted_tenders(tenders, kind, "Awarded")
    parent_tenders = map_fields(
        awarded_tenders,
        _INHERITED_TENDER_FIELDS,
        keep=["suppliers", "date_awarded", *ADDRESS_PARTS],
    )
    suppliers = with_columns(
        unnest(parent_tenders, "suppliers", "supplier_no"),
        supplier_address=join_non_empty(
            (f"trim({part})" for part in ADDRESS_PARTS), ", "
        ),
    )
    document_number_expr, *other_exprs = (
        f"{field.source_name} AS {field.name}" for field in fields
    )
    return cast_and_validate(
        suppliers.selectExpr(document_number_expr, "supplier_no", *other_exprs), fields
    )


def build_awarded_contracts(tenders: DataFrame) -> DataFrame:
    return _build_contracts(tenders, "solicitation", AWARD_FIELDS)


def build_non_competitive_contracts(tenders: DataFrame) -> DataFrame:
    return _build_contracts(tenders, "non_competitive", NON_COMPETITIVE_FIELDS)


def open_tenders_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mapping: Sequence[Field] = OPEN_TENDER_FIELDS,
) -> DataFrame:
    """Publish the open solicitations, using ``mapping`` to map source fields to published fields."""
    open_tenders = build_open_tenders(read_table(spark, data_dir, "tenders"), mapping)
    return publish_and_read(
        Store(spark, store_dir).table("open_tenders", mapping), open_tenders
    )


def awarded_contracts_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish one row per winning supplier of each awarded solicitation."""
    contracts = build_awarded_contracts(read_table(spark, data_dir, "tenders"))
    return publish_and_read(
        Store(spark, store_dir).table("awarded_contracts", AWARD_FIELDS), contracts
    )


def non_competitive_contracts_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the contracts awarded without competition, one row per supplier, with the reason."""
    contracts = build_non_competitive_contracts(read_table(spark, data_dir, "tenders"))
    return publish_and_read(
        Store(spark, store_dir).table(
            "non_competitive_contracts", NON_COMPETITIVE_FIELDS
        ),
        contracts,
    )
