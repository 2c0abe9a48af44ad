"""Every named job of the library, for tests and the command line: name -> function(spark, source_dir)."""

from __future__ import annotations

from vaultline.plans import business_vault, checks, debts, gated_load, increments, ingest, load_log, loads
from vaultline.plans import raw_vault, reports, revenue_cube, score_history, star, stored_audit
from vaultline.streaming import vault_stream

JOBS = {
    "pit_taxpayer": business_vault.pit_taxpayer,
    "pit_declaration": business_vault.pit_declaration,
    "pit_payment": business_vault.pit_payment,
    "pit_taxpayer_series": business_vault.pit_taxpayer_series,
    "bridge_taxpayer_owner": business_vault.bridge_taxpayer_owner,
    "compliance_score": business_vault.compliance_score,
    "monthly_metrics": business_vault.monthly_metrics,
    "open_tax_balances": debts.open_tax_balances,
    "declaration_processing_times": debts.declaration_processing_times,
    "revenue_cube": revenue_cube.revenue_cube,
    "gated_full_load": gated_load.gated_full_load,
    "compliance_score_report": business_vault.compliance_score_report,
    "stage_full_extract": ingest.stage_full_extract,
    "stage_incremental_extract": ingest.stage_incremental_extract,
    "read_watermarks": ingest.read_watermarks,
    "advance_watermarks": ingest.advance_watermarks,
    "source_profile": ingest.source_profile,
    "collapse_change_batch": raw_vault.collapse_change_batch,
    "quarantine_declarations": ingest.quarantine_declarations,
    "full_load_run": loads.full_load_run,
    "stored_vault_audit": stored_audit.stored_vault_audit,
    "risk_band_migration": score_history.risk_band_migration,
    "snapshot_load_series": loads.snapshot_load_series,
    "incremental_load_series": increments.incremental_load_series,
    "incremental_load_run": increments.incremental_load_run,
    "stream_vault_ingest": vault_stream.stream_vault_ingest,
    "batch_step_rollup": load_log.batch_step_rollup,
    "process_performance": load_log.process_performance,
    "error_summary": load_log.error_summary,
    "recent_batches": load_log.recent_batches,
    "batch_step_metric_check": load_log.batch_step_metric_check,
    "batch_health": load_log.batch_health,
    "batch_comparison": load_log.batch_comparison,
    "step_delta_vs_previous": load_log.step_delta_vs_previous,
    "watermark_freshness": load_log.watermark_freshness,
    "latest_batch_listing": load_log.latest_batch_listing,
    "hub_staging_reconciliation": checks.hub_staging_reconciliation,
    "satellite_hub_reconciliation": checks.satellite_hub_reconciliation,
    "dimension_hub_reconciliation": checks.dimension_hub_reconciliation,
    "fact_key_checks": checks.fact_key_checks,
    "orphan_counts": checks.orphan_counts,
    "critical_null_counts": checks.critical_null_counts,
    "key_uniqueness_check": checks.key_uniqueness_check,
    "satellite_version_counts": checks.satellite_version_counts,
    "scd2_version_counts": checks.scd2_version_counts,
    "source_rule_violations": checks.source_rule_violations,
    "declarative_rule_checks": checks.declarative_rule_checks,
    "load_verdict": load_log.load_verdict,
    "load_hub_taxpayer": raw_vault.load_hub_taxpayer,
    "load_hub_officer": raw_vault.load_hub_officer,
    "load_hub_owner": raw_vault.load_hub_owner,
    "load_hub_declaration": raw_vault.load_hub_declaration,
    "load_hub_annual_declaration": raw_vault.load_hub_annual_declaration,
    "load_hub_payment": raw_vault.load_hub_payment,
    "load_hub_codes": raw_vault.load_hub_codes,
    "load_link_taxpayer_declaration": raw_vault.load_link_taxpayer_declaration,
    "load_link_taxpayer_owner": raw_vault.load_link_taxpayer_owner,
    "load_link_taxpayer_annual_declaration": raw_vault.load_link_taxpayer_annual_declaration,
    "load_link_declaration_payment": raw_vault.load_link_declaration_payment,
    "load_link_taxpayer_officer": raw_vault.load_link_taxpayer_officer,
    "declaration_dashboard": reports.declaration_dashboard,
    "taxpayer_executive_summary": reports.taxpayer_executive_summary,
    "raw_vault_entity_counts": reports.raw_vault_entity_counts,
    "category_distribution": reports.category_distribution,
    "yearly_declaration_coverage": reports.yearly_declaration_coverage,
    "monthly_declaration_distribution": reports.monthly_declaration_distribution,
    "payment_method_distribution": reports.payment_method_distribution,
    "declaration_status_distribution": reports.declaration_status_distribution,
    "revenue_band_distribution": reports.revenue_band_distribution,
    "source_summary": reports.source_summary,
    "entity_activity_overview": reports.entity_activity_overview,
    "revenue_trends": reports.revenue_trends,
    "revenue_trends_raw_vault": reports.revenue_trends_raw_vault,
    "load_sat_taxpayer": raw_vault.load_sat_taxpayer,
    "load_sat_officer": raw_vault.load_sat_officer,
    "load_sat_owner": raw_vault.load_sat_owner,
    "load_sat_declaration": raw_vault.load_sat_declaration,
    "load_sat_annual_declaration": raw_vault.load_sat_annual_declaration,
    "load_sat_payment": raw_vault.load_sat_payment,
    "load_sat_codes": raw_vault.load_sat_codes,
    "current_taxpayer_view": raw_vault.current_taxpayer_view,
    "taxpayer_version_history": raw_vault.taxpayer_version_history,
    "taxpayer_as_of": raw_vault.taxpayer_as_of,
    "classify_satellite_delta": raw_vault.classify_satellite_delta,
    "add_taxpayer_registration_satellite": raw_vault.add_taxpayer_registration_satellite,
    "dim_category": star.dim_category,
    "dim_structure": star.dim_structure,
    "dim_activity": star.dim_activity,
    "dim_taxpayer": star.dim_taxpayer,
    "dim_officer": star.dim_officer,
    "dim_payment_method": star.dim_payment_method,
    "dim_status": star.dim_status,
    "fact_monthly_declaration": star.fact_monthly_declaration,
    "fact_payment": star.fact_payment,
    "fact_monthly_snapshot": star.fact_monthly_snapshot,
    "fact_declaration_lifecycle": star.fact_declaration_lifecycle,
    "taxpayer_dimension_history": star.taxpayer_dimension_history,
    "initialise_watermarks": ingest.initialise_watermarks,
    "pit_declaration_series": business_vault.pit_declaration_series,
    "failed_step_recovery": load_log.failed_step_recovery,
    "category_revenue_history": gated_load.category_revenue_history,
    "gated_declaration_load": gated_load.gated_declaration_load,
    "field_change_audit": raw_vault.field_change_audit,
}
