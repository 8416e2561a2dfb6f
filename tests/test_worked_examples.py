"""Tests for dashboard, tender and ticket jobs using small synthetic inputs and hand-computed results."""

from datetime import date, datetime

from portalworks.operators.quarantine import explode_problems
from portalworks.plans import audits, dashboard, inspections, tenders, tickets
from portalworks.plans.configured import configured_resources_load
from portalworks.plans.onboarding import ONBOARDED_CONFIGS, ticket_configs_onboarding
from portalworks.sources.tables import SCHEMAS
from tests.rows import make_file_row, package
from tests.support import make_df, write_input_file, values

CREATED_AT = "2025-02-01T08:00:00.900-0500"


def test_indicators_are_joined_with_targets_and_notes(spark, store, tmp_path):
    points = [
        {"y": 2024, "p": 1, "v": 5.0, "yv": "0.5"},
        {"y": 2024, "p": 2, "v": float("nan"), "yv": "0.5"},
    ]
    measures = [
        {"id": 6.1, "m": "Buses &amp; trams", "c": ["Transit"], "vs": points},
        {"id": 7.0, "c": ["A", "B"]},
    ]
    targets = [("6.10", [{"y": 2024, "p": 1, "v": 6.0}, {"y": 2025, "p": 1, "v": 9.0}])]
    notes = [("6.1", "[Quarter 2 2024]Strike<br /><br />[Someday 2024]Ignored")]
    write_input_file(
        tmp_path, "dashboards", (1, measures, None, notes), (2, None, targets, None)
    )
    indicators_df = dashboard.dashboard_indicators_load(spark, tmp_path, store.root)
    assert values(
        indicators_df, "year", "period", "measure_value", "target", "note"
    ) == [
        (2024, 1, 5, 6, None),
        (2024, 2, None, None, "Strike"),
        (2025, 1, None, 9, None),
    ]
    assert set(values(indicators_df, "measure_name", "year_to_date_variance")) == {
        ("Buses & trams", 0.5)
    }
    assert values(store.table("miscategorised_measures").read()) == [
        (1, 2, 7, None, ["A", "B"])
    ]


def test_tenders_are_published_by_status_and_supplier(spark, tmp_path):
    base_tender = {
        "kind": "solicitation",
        "ready_for_posting": "Yes",
        "status": "Awarded",
        "divisions": ["Parks", "Water"],
    }
    suppliers = [
        {"bidder": "Ash", "amount": "$5", "city": "Elm"},
        {"bidder": "Oak", "date_awarded": "2025-03-04"},
    ]
    awarded_tender = base_tender | {
        "date_awarded": "2025-01-02",
        "street": " 1 Quay ",
        "city": "Fen",
        "suppliers": suppliers,
    }
    open_tender = base_tender | {
        "status": "Open",
        "closing_date": "2026/9/30",
        "description": "Two\nlines",
    }
    write_input_file(
        tmp_path,
        "tenders",
        awarded_tender,
        awarded_tender | {"ready_for_posting": "No"},
        awarded_tender | {"kind": "non_competitive", "reason": "Urgent"},
        open_tender,
        open_tender | {"issue_date": "soon"},
    )
    assert values(
        tenders.open_tenders_load(spark, tmp_path),
        "submission_deadline",
        "description",
        "divisions",
    ) == [(date(2026, 9, 30), "Two lines", "Parks,Water")]
    assert values(
        tenders.awarded_contracts_load(spark, tmp_path),
        "supplier",
        "date_awarded",
        "supplier_address",
    ) == [
        ("Ash", date(2025, 1, 2), "1 Quay, Elm"),
        ("Oak", date(2025, 3, 4), "1 Quay, Fen"),
    ]
    contracts_df = tenders.non_competitive_contracts_load(spark, tmp_path)
    assert values(contracts_df, "supplier_no", "reason", "contract_date") == [
        (1, "Urgent", "2025-01-02"),
        (2, "Urgent", "2025-01-02"),
    ]


def test_ticket_changelog_produces_status_history_and_durations(spark, tmp_path):
    histories = [
        {
            "created": "2025-02-03T08:00:00.000-0500",
            "items": [("Public Description", None, "Tree counts")],
        },
        {
            "created": "2025-02-01T09:30:00.000-0500",
            "items": [("status", "New", "Review")],
        },
    ]
    ticket = {
        "ticket_key": "T-1",
        "summary": " Trees ",
        "created": CREATED_AT,
        "histories": histories,
    }
    write_input_file(
        tmp_path,
        "tickets",
        ticket | {"current_status": ("Done", "2025-02-05T00:00:00.000-0500")},
    )
    history_df = tickets.ticket_status_history(spark, tmp_path)
    assert values(history_df, "step_no", "from_status", "to_status", "status_at") == [
        (1, None, "Created", datetime(2025, 2, 1, 8)),
        (2, "New", "Review", datetime(2025, 2, 1, 9, 30)),
        (3, "Review", "Done", datetime(2025, 2, 5)),
    ]
    durations_df = tickets.ticket_status_durations(spark, tmp_path)
    assert values(durations_df, "status", "seconds") == [
        ("Created", 5400),
        ("Review", None),
    ]
    public_fields_df = tickets.ticket_public_fields(spark, tmp_path)
    assert values(
        public_fields_df, "ticket_name", "request_type", "public_description"
    ) == [("Trees", "Unknown", "Tree counts")]


def test_onboarding_tickets_produce_configs_for_resource_load(spark, store, tmp_path):
    form = {
        "refresh_rate": "Daily",
        "owner_email": "owner@city.example",
        "assignee": {"name": "Jo"},
    }
    histories = [
        {"created": CREATED_AT, "items": [("Public Description", None, "All trees")]}
    ]
    base_ticket = {
        "summary": "Street Trees",
        "created": CREATED_AT,
        "divisions": [" Parks "],
        "histories": histories,
    }
    columns = [("N", "n", "int", "Count"), ("", "day", "date", None)]
    write_input_file(
        tmp_path,
        "tickets",
        base_ticket
        | {
            "ticket_key": "A",
            "form": form | {"geospatial": "Yes", "data_url": "sources/trees"},
        },
        base_ticket | {"ticket_key": "B", "form": form, "dictionary": columns},
        base_ticket | {"ticket_key": "C", "form": form | {"refresh_rate": "Often"}},
        base_ticket | {"ticket_key": "D"},
    )
    for _ in range(2):
        onboarding_df = ticket_configs_onboarding(spark, tmp_path, store.root)
    assert values(
        onboarding_df,
        "ticket_key",
        "attribute_no",
        "feature_service",
        "field_id",
        "target_name",
        "violations",
    ) == [
        ("A", 1, True, "geometry", None, ""),
        ("B", 1, None, None, "n", "bad_format,no_date_format"),
        ("B", 2, None, None, "day", "bad_format,no_date_format"),
        ("C", 0, None, None, None, "bad_refresh_rate,no_resources"),
    ]
    assert set(values(onboarding_df, "package_name", "title", "owner_division")) == {
        ("street-trees", "Street Trees", "Parks")
    }
    configs_table = store.table(ONBOARDED_CONFIGS)
    assert configs_table.read().dtypes == make_df(spark, SCHEMAS["job_configs"]).dtypes
    assert values(
        configs_table.read(), "get(get(resources, 0).attributes, 0).notes"
    ) == [None, None, "Count"]
    write_input_file(
        tmp_path, "landed_files", make_file_row("sources/trees", '{"features": [{}]}')
    )
    load_results_df = configured_resources_load(
        spark, tmp_path, configs_table=configs_table.root
    )
    assert values(load_results_df, "status", "row_count") == [("loaded", 1)]


def test_latest_personal_inspections_are_published_and_all_invalid_rows_quarantined(
    spark, store, tmp_path
):
    services = [
        {
            "inspections": [
                {"inspection_date": "2026-01-01"},
                {"inspection_date": "never"},
            ]
        }
    ]
    snapshots = (
        {"record_id": day, "program": "personal", "fetched_on": date(2026, 2, day)}
        for day in (1, 2)
    )
    write_input_file(
        tmp_path,
        "establishments",
        *(snapshot | {"services": services} for snapshot in snapshots)
    )
    assert values(
        inspections.personal_service_inspections_load(spark, tmp_path, store.root),
        "record_id",
    ) == [1, 2]
    table = store.table("personal_service_inspections")
    assert values(table.read(), "record_id", "inspection_date") == [
        (2, date(2026, 1, 1))
    ]
    problems_df = explode_problems(table.quarantine(), "record_id")
    assert values(problems_df, "record_id", "raw_value") == [(1, "never"), (2, "never")]


def test_all_overdue_packages_are_recorded_and_stalest_reported(spark, store, tmp_path):
    refresh_dates = {"a": "2026-08-01", "b": "2026-08-20", "c": "2026-08-30"}
    weekly_fields = {"refresh_rate": "Weekly", "is_retired": "false"}
    write_input_file(
        tmp_path,
        "packages",
        *(
            package(name, last_refreshed=day, **weekly_fields)
            for name, day in refresh_dates.items()
        )
    )
    assert values(
        audits.stalest_packages(spark, tmp_path, store.root, limit=1), "package"
    ) == ["a"]
    assert values(
        store.table("overdue_packages").read(), "package", "due_day", "days"
    ) == [("a", date(2026, 8, 8), 31), ("b", date(2026, 8, 27), 12)]
