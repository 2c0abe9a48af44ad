"""Explicit schemas of the source change feeds and the load-control tables.

Every source row is one version of a record as it landed: ``updated_date`` is the source change
time, ``landed_at`` when the row reached the warehouse. Sources are read with these schemas, never
inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_AUDIT = (("is_active", T.BooleanType()), ("created_date", _TS), ("updated_date", _TS))

TAX_CODE = _schema(
    ("code_kind", T.StringType()), ("code_id", T.IntegerType()), ("code_name", T.StringType()),
    ("code_description", T.StringType()), *_AUDIT, ("landed_at", _TS))

TAX_OFFICER = _schema(
    ("officer_id", T.LongType()), ("officer_code", T.StringType()), ("first_name", T.StringType()),
    ("last_name", T.StringType()), ("department", T.StringType()), *_AUDIT,
    ("source_system", T.StringType()), ("landed_at", _TS))

TAXPAYER = _schema(
    ("taxpayer_id", T.LongType()), ("tax_id", T.StringType()), ("legal_business_name", T.StringType()),
    ("trading_name", T.StringType()), ("category_id", T.IntegerType()), ("structure_id", T.IntegerType()),
    ("registration_date", T.DateType()), ("estimated_annual_revenue", _MONEY), *_AUDIT,
    ("source_system", T.StringType()), ("landed_at", _TS))

TAXPAYER_OWNER = _schema(
    ("owner_id", T.LongType()), ("taxpayer_id", T.LongType()), ("owner_name", T.StringType()),
    ("owner_type", T.StringType()), ("ownership_percentage", T.DecimalType(5, 2)), *_AUDIT,
    ("source_system", T.StringType()), ("landed_at", _TS))

_DECLARATION_AMOUNTS = (
    ("gross_revenue", _MONEY), ("taxable_revenue", _MONEY), ("tax_amount", _MONEY),
    ("penalty_amount", _MONEY), ("interest_amount", _MONEY), ("total_amount", _MONEY),
    ("declaration_date", T.DateType()), ("due_date", T.DateType()), ("status", T.StringType()),
    ("officer_id", T.LongType()))

MONTHLY_DECLARATION = _schema(
    ("declaration_id", T.LongType()), ("taxpayer_id", T.LongType()), ("declaration_month", T.IntegerType()),
    ("declaration_year", T.IntegerType()), *_DECLARATION_AMOUNTS, *_AUDIT,
    ("source_system", T.StringType()), ("landed_at", _TS))

ANNUAL_DECLARATION = _schema(
    ("annual_declaration_id", T.LongType()), ("taxpayer_id", T.LongType()),
    ("declaration_year", T.IntegerType()), *_DECLARATION_AMOUNTS, *_AUDIT,
    ("source_system", T.StringType()), ("landed_at", _TS))

TAX_PAYMENT = _schema(
    ("payment_id", T.LongType()), ("taxpayer_id", T.LongType()), ("declaration_id", T.LongType()),
    ("annual_declaration_id", T.LongType()), ("payment_amount", _MONEY), ("payment_date", T.DateType()),
    ("payment_method", T.StringType()), ("reference_number", T.StringType()), ("status", T.StringType()),
    *_AUDIT, ("source_system", T.StringType()), ("landed_at", _TS))

ETL_WATERMARK = _schema(
    ("watermark_id", T.LongType()), ("process_name", T.StringType()), ("table_name", T.StringType()),
    ("column_name", T.StringType()), ("last_value", T.StringType()), ("last_load_date", _TS),
    ("is_active", T.BooleanType()), ("created_date", _TS), ("updated_date", _TS))

ETL_BATCH_LOG = _schema(
    ("batch_id", T.LongType()), ("process_name", T.StringType()), ("load_type", T.StringType()),
    ("batch_start_time", _TS), ("batch_end_time", _TS), ("batch_status", T.StringType()),
    ("records_processed", T.LongType()), ("records_inserted", T.LongType()),
    ("records_updated", T.LongType()), ("records_deleted", T.LongType()), ("error_count", T.IntegerType()),
    ("created_by", T.StringType()), ("server_name", T.StringType()))

ETL_STEP_LOG = _schema(
    ("step_log_id", T.LongType()), ("batch_id", T.LongType()), ("step_name", T.StringType()),
    ("step_start_time", _TS), ("step_end_time", _TS), ("step_status", T.StringType()),
    ("records_processed", T.LongType()), ("records_inserted", T.LongType()),
    ("records_updated", T.LongType()), ("records_deleted", T.LongType()),
    ("error_message", T.StringType()), ("retry_attempt", T.IntegerType()))

ETL_ERROR_LOG = _schema(
    ("error_id", T.LongType()), ("batch_id", T.LongType()), ("step_log_id", T.LongType()),
    ("error_time", _TS), ("error_severity", T.StringType()), ("error_source", T.StringType()),
    ("error_message", T.StringType()), ("error_details", T.StringType()), ("is_resolved", T.BooleanType()),
    ("resolved_by", T.StringType()), ("resolved_date", _TS), ("resolution_notes", T.StringType()))

SCHEMAS: dict[str, T.StructType] = {
    "tax_code": TAX_CODE,
    "tax_officer": TAX_OFFICER,
    "taxpayer": TAXPAYER,
    "taxpayer_owner": TAXPAYER_OWNER,
    "monthly_declaration": MONTHLY_DECLARATION,
    "annual_declaration": ANNUAL_DECLARATION,
    "tax_payment": TAX_PAYMENT,
    "etl_watermark": ETL_WATERMARK,
    "etl_batch_log": ETL_BATCH_LOG,
    "etl_step_log": ETL_STEP_LOG,
    "etl_error_log": ETL_ERROR_LOG,
}

# The seven source feeds in load order (reference codes first, transactions last).
SOURCE_TABLES = ("tax_code", "tax_officer", "taxpayer", "taxpayer_owner",
                 "monthly_declaration", "annual_declaration", "tax_payment")

# Record-source labels stamped on staged and vault rows, one per source table.
RECORD_SOURCES = {
    "tax_code": "RevenueCore.dbo.TaxCode",
    "tax_officer": "RevenueCore.dbo.Officer",
    "taxpayer": "RevenueCore.dbo.Taxpayer",
    "taxpayer_owner": "RevenueCore.dbo.Owner",
    "monthly_declaration": "RevenueCore.dbo.MonthlyDeclaration",
    "annual_declaration": "RevenueCore.dbo.AnnualDeclaration",
    "tax_payment": "RevenueCore.dbo.Payment",
}
