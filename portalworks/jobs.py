"""Registry of all jobs, keyed by name."""

from portalworks.plans import (
    assets,
    audits,
    config_checks,
    configured,
    custom_sources,
    dashboard,
    declared_feeds,
    extracts,
    feeds,
    inspections,
    layers,
    logs,
    mirror,
    nightly,
    onboarding,
    permits,
    profiles,
    quality,
    rainfall,
    stale_exports,
    tenders,
    tickets,
    traffic,
    usage,
)
from portalworks.streaming import jobs as streams

JOBS = {
    job.__name__: job
    for job in (
        assets.asset_feature_pages_load,
        assets.facility_status_join,
        assets.service_field_types,
        audits.catalogue_health_report,
        audits.empty_tables_audit,
        audits.empty_tables_transition,
        audits.job_inventory,
        audits.newest_yearly_resource,
        audits.portal_sync_compare,
        audits.stalest_packages,
        config_checks.config_violations,
        config_checks.declared_columns_check,
        config_checks.reader_dispatch,
        config_checks.row_count_consistency,
        configured.changed_declarations_reload,
        configured.configured_csv_cells,
        configured.configured_feeds_load,
        configured.configured_resource_problems,
        configured.configured_resource_records,
        configured.configured_resources_load,
        configured.detected_point_geometry,
        configured.landing_folder_load,
        custom_sources.registered_sources_run,
        dashboard.category_measures,
        dashboard.dashboard_indicators_load,
        dashboard.measure_points,
        dashboard.narrative_notes,
        dashboard.unmatched_targets,
        declared_feeds.declared_feeds_load,
        extracts.change_aware_load,
        extracts.content_addressed_snapshots,
        extracts.extract_keyed_diff,
        extracts.extract_row_diff,
        extracts.permit_upsert,
        feeds.beach_samples_load,
        feeds.bylaw_details_search,
        feeds.bylaw_json_load,
        feeds.centre_registry_load,
        feeds.council_votes_csv_load,
        feeds.hazard_cases_upsert,
        feeds.occupancy_templated_load,
        feeds.program_events_jsonl_load,
        feeds.zone_geojson_load,
        inspections.establishments_dedupe_last,
        inspections.food_inspections_upsert,
        inspections.food_prosecutions_flatten,
        inspections.personal_service_inspections_load,
        inspections.pool_inspections_upsert,
        layers.layer_fields_load,
        logs.check_results_pivot,
        logs.expired_log_folders,
        mirror.remote_file_sync,
        nightly.nightly_portal_refresh,
        onboarding.ticket_configs_onboarding,
        permits.any_format_dates,
        permits.description_text_repair,
        permits.eco_roof_permit_flags,
        permits.export_formats_round_trip,
        permits.permit_lenient_clean,
        permits.permit_rejects,
        permits.permit_typed_load,
        profiles.approximate_table_profile,
        profiles.stored_column_profile,
        profiles.table_fingerprints,
        profiles.typed_table_profile,
        quality.accessibility_scores,
        quality.completeness_scores,
        quality.freshness_scores,
        quality.metadata_scores,
        quality.quality_by_division,
        quality.quality_run_schedule,
        quality.quality_scores_run,
        quality.usability_scores,
        rainfall.late_readings_audit,
        rainfall.rainfall_incremental_append,
        rainfall.readings_dedupe_first,
        rainfall.readings_truncate_reload,
        rainfall.readings_yearly_republish,
        stale_exports.resource_downloads_publish,
        stale_exports.stale_exports_refresh,
        streams.stream_configured_resources_load,
        streams.stream_inspection_dedupe,
        streams.stream_landed_votes_ingest,
        streams.stream_permit_quarantine,
        streams.stream_permit_upsert,
        streams.stream_rainfall_ingest,
        streams.stream_readings_bounded_dedupe,
        tenders.awarded_contracts_load,
        tenders.non_competitive_contracts_load,
        tenders.open_tenders_load,
        tickets.dictionary_fields,
        tickets.linked_ticket_families,
        tickets.ticket_config_drafts,
        tickets.ticket_public_fields,
        tickets.ticket_status_durations,
        tickets.ticket_status_history,
        traffic.missing_report_periods,
        traffic.page_views_archive_refresh,
        usage.api_calls_by_package,
        usage.api_usage_incremental_load,
        usage.download_clicks_monthly_load,
    )
}
