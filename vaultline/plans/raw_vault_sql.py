"""DuckDB SQL restating the raw-vault jobs over the source tables (default parameters)."""

from __future__ import annotations

from vaultline.plans import sql_forms as f

LOAD_TS = "2024-08-31 00:00:00+00"


def _hub(table, key, source):
    return f"SELECT * FROM {f.hub(table, key, source, LOAD_TS)}".replace("TIMESTAMP '", "TIMESTAMPTZ '")


def _tlink(child, key, out_hk, source):
    return f"SELECT * FROM {f.taxpayer_link(child, key, out_hk, source, LOAD_TS)}".replace("TIMESTAMP '", "TIMESTAMPTZ '")


LOAD_HUB_TAXPAYER_SQL = _hub("taxpayer", "tax_id", "RevenueCore.dbo.Taxpayer")
LOAD_HUB_OFFICER_SQL = _hub("tax_officer", "officer_code", "RevenueCore.dbo.Officer")
LOAD_HUB_OWNER_SQL = _hub("taxpayer_owner", "owner_id", "RevenueCore.dbo.Owner")
LOAD_HUB_DECLARATION_SQL = _hub("monthly_declaration", "declaration_id", "RevenueCore.dbo.MonthlyDeclaration")
LOAD_HUB_ANNUAL_DECLARATION_SQL = _hub("annual_declaration", "annual_declaration_id", "RevenueCore.dbo.AnnualDeclaration")
LOAD_HUB_PAYMENT_SQL = _hub("tax_payment", "payment_id", "RevenueCore.dbo.Payment")

LOAD_HUB_CODES_SQL = f"""
SELECT hub, {f.sha_utf16('bk')} AS hk, bk AS business_key, TIMESTAMPTZ '{LOAD_TS}' AS load_date,
       'RevenueCore.dbo.' || upper(hub[1]) || hub[2:] AS record_source
FROM (SELECT DISTINCT lower(trim(code_kind)) AS hub, {f.canon('code_id')} AS bk FROM tax_code)
WHERE hub IN ('category', 'structure', 'activity') AND bk IS NOT NULL AND bk <> ''"""

LOAD_LINK_TAXPAYER_DECLARATION_SQL = _tlink("monthly_declaration", "declaration_id", "declaration_hk",
                                            "RevenueCore.dbo.MonthlyDeclaration")
LOAD_LINK_TAXPAYER_OWNER_SQL = _tlink("taxpayer_owner", "owner_id", "owner_hk", "RevenueCore.dbo.Owner")
LOAD_LINK_TAXPAYER_ANNUAL_DECLARATION_SQL = _tlink("annual_declaration", "annual_declaration_id",
                                                   "annual_declaration_hk", "RevenueCore.dbo.AnnualDeclaration")

LOAD_LINK_DECLARATION_PAYMENT_SQL = f"""
SELECT {f.link_hk('d', 'p')} AS link_hk, {f.hk('d')} AS declaration_hk, {f.hk('p')} AS payment_hk,
       TIMESTAMPTZ '{LOAD_TS}' AS load_date, 'RevenueCore.dbo.Payment' AS record_source
FROM (SELECT DISTINCT {f.canon('declaration_id')} AS d, {f.canon('payment_id')} AS p FROM tax_payment
      WHERE declaration_id IS NOT NULL AND payment_id IS NOT NULL)"""

OFFICER_MAP = f"""
    (SELECT DISTINCT officer_id AS _id, {f.canon('officer_code')} AS _bk FROM tax_officer
     WHERE officer_id IS NOT NULL AND {f.canon('officer_code')} IS NOT NULL AND {f.canon('officer_code')} <> '')"""

LOAD_LINK_TAXPAYER_OFFICER_SQL = f"""
SELECT {f.link_hk('t', 'o')} AS link_hk, {f.hk('t')} AS taxpayer_hk, {f.hk('o')} AS officer_hk,
       TIMESTAMPTZ '{LOAD_TS}' AS load_date, 'RevenueCore.dbo.MonthlyDeclaration' AS record_source
FROM (SELECT DISTINCT tm._bk AS t, om._bk AS o
      FROM monthly_declaration d
      JOIN {f.TAXPAYER_MAP} tm ON d.taxpayer_id = tm._id
      JOIN {OFFICER_MAP} om ON d.officer_id = om._id
      WHERE d.officer_id IS NOT NULL)"""

LOAD_SAT_TAXPAYER_SQL = f"SELECT * FROM {f.SAT_TAXPAYER}"
LOAD_SAT_OFFICER_SQL = f"SELECT * FROM {f.SAT_OFFICER}"
LOAD_SAT_OWNER_SQL = f"SELECT * FROM {f.SAT_OWNER}"
LOAD_SAT_DECLARATION_SQL = f"SELECT * FROM {f.SAT_DECLARATION}"
LOAD_SAT_ANNUAL_DECLARATION_SQL = f"SELECT * FROM {f.SAT_ANNUAL}"
LOAD_SAT_PAYMENT_SQL = f"SELECT * FROM {f.SAT_PAYMENT}"
LOAD_SAT_CODES_SQL = f"SELECT * FROM {f.SAT_CODES}"

ADD_TAXPAYER_REGISTRATION_SATELLITE_SQL = "SELECT * FROM " + f.satellite(
    "taxpayer", "tax_id", [("registration_date", "date"), ("structure_id", "int"), ("source_system", "text")])

CURRENT_TAXPAYER_VIEW_SQL = f"""
SELECT s.hk, h.business_key, s.load_date, s.hash_diff, s.legal_business_name, s.trading_name, s.category_id,
       s.structure_id, s.registration_date, s.estimated_annual_revenue, s.is_active
FROM {f.SAT_TAXPAYER} s JOIN ({LOAD_HUB_TAXPAYER_SQL}) h ON s.hk = h.hk
WHERE s.end_date IS NULL"""

TAXPAYER_VERSION_HISTORY_SQL = f"""
SELECT business_key, version_no, version_label, legal_business_name, load_date, end_date, name_changed FROM (
  SELECT h.business_key,
         CAST(row_number() OVER (PARTITION BY s.hk ORDER BY s.load_date) AS INTEGER) AS version_no,
         CASE WHEN s.end_date IS NULL THEN 'CURRENT' ELSE 'HISTORICAL' END AS version_label,
         s.legal_business_name, s.load_date, s.end_date,
         CASE WHEN row_number() OVER (PARTITION BY s.hk ORDER BY s.load_date) = 1 THEN false
              ELSE s.legal_business_name IS DISTINCT FROM lag(s.legal_business_name) OVER (PARTITION BY s.hk ORDER BY s.load_date)
         END AS name_changed,
         count(*) OVER (PARTITION BY s.hk) AS n
  FROM {f.SAT_TAXPAYER} s JOIN ({LOAD_HUB_TAXPAYER_SQL}) h ON s.hk = h.hk)
WHERE n >= 2"""

TAXPAYER_AS_OF_SQL = f"""
SELECT h.business_key, s.load_date, s.legal_business_name, s.trading_name, s.category_id, s.structure_id,
       s.registration_date, s.estimated_annual_revenue, s.is_active
FROM {f.SAT_TAXPAYER} s JOIN ({LOAD_HUB_TAXPAYER_SQL}) h ON s.hk = h.hk
WHERE s.load_date <= TIMESTAMPTZ '2022-06-30 00:00:00+00'
  AND (s.end_date IS NULL OR s.end_date > TIMESTAMPTZ '2022-06-30 00:00:00+00')"""

_TP_ATTRS = "legal_business_name, trading_name, category_id, structure_id, registration_date, estimated_annual_revenue, is_active"
_TP_SAME = " AND ".join(f"{a} IS NOT DISTINCT FROM lag({a}) OVER w" for a in _TP_ATTRS.split(", "))

COLLAPSE_CHANGE_BATCH_SQL = f"""
SELECT tax_id, CAST(row_number() OVER (PARTITION BY tax_id ORDER BY updated_date, landed) AS INTEGER) AS version,
       updated_date, {_TP_ATTRS}
FROM (
  SELECT *, row_number() OVER w = 1 AS first_row, {_TP_SAME} AS same
  FROM (SELECT {f.canon('tax_id')} AS tax_id, updated_date, {_TP_ATTRS}, min(landed_at) AS landed
        FROM taxpayer
        WHERE updated_date IS NOT NULL AND {f.canon('tax_id')} IS NOT NULL AND {f.canon('tax_id')} <> ''
        GROUP BY ALL)
  WINDOW w AS (PARTITION BY tax_id ORDER BY updated_date, landed))
WHERE first_row OR NOT same"""

CLASSIFY_SATELLITE_DELTA_SQL = f"""
WITH state AS (
  SELECT * FROM {f.satellite('taxpayer', 'tax_id', f.TAXPAYER_ATTRS, where="landed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")}
), batch AS (
  SELECT {f.canon('tax_id')} AS business_key, {f.hk('tax_id')} AS hk, {f.hash_diff(f.TAXPAYER_ATTRS)} AS hash_diff,
         row_number() OVER (PARTITION BY {f.canon('tax_id')} ORDER BY updated_date DESC, landed_at DESC) AS rn
  FROM taxpayer
  WHERE landed_at > TIMESTAMPTZ '2024-01-01 00:00:00+00' AND updated_date IS NOT NULL
    AND {f.canon('tax_id')} IS NOT NULL AND {f.canon('tax_id')} <> ''
)
SELECT b.business_key, b.hash_diff,
       CASE WHEN s.hk IS NULL THEN 'NEW' WHEN s.hash_diff <> b.hash_diff THEN 'CHANGED' ELSE 'UNCHANGED' END AS delta
FROM batch b LEFT JOIN (SELECT hk, hash_diff FROM state WHERE end_date IS NULL) s ON b.hk = s.hk
WHERE b.rn = 1"""

STATEMENTS = {
    "load_hub_taxpayer": LOAD_HUB_TAXPAYER_SQL,
    "load_hub_officer": LOAD_HUB_OFFICER_SQL,
    "load_hub_owner": LOAD_HUB_OWNER_SQL,
    "load_hub_declaration": LOAD_HUB_DECLARATION_SQL,
    "load_hub_annual_declaration": LOAD_HUB_ANNUAL_DECLARATION_SQL,
    "load_hub_payment": LOAD_HUB_PAYMENT_SQL,
    "load_hub_codes": LOAD_HUB_CODES_SQL,
    "load_link_taxpayer_declaration": LOAD_LINK_TAXPAYER_DECLARATION_SQL,
    "load_link_taxpayer_owner": LOAD_LINK_TAXPAYER_OWNER_SQL,
    "load_link_taxpayer_annual_declaration": LOAD_LINK_TAXPAYER_ANNUAL_DECLARATION_SQL,
    "load_link_declaration_payment": LOAD_LINK_DECLARATION_PAYMENT_SQL,
    "load_link_taxpayer_officer": LOAD_LINK_TAXPAYER_OFFICER_SQL,
    "load_sat_taxpayer": LOAD_SAT_TAXPAYER_SQL,
    "load_sat_officer": LOAD_SAT_OFFICER_SQL,
    "load_sat_owner": LOAD_SAT_OWNER_SQL,
    "load_sat_declaration": LOAD_SAT_DECLARATION_SQL,
    "load_sat_annual_declaration": LOAD_SAT_ANNUAL_DECLARATION_SQL,
    "load_sat_payment": LOAD_SAT_PAYMENT_SQL,
    "load_sat_codes": LOAD_SAT_CODES_SQL,
    "add_taxpayer_registration_satellite": ADD_TAXPAYER_REGISTRATION_SATELLITE_SQL,
    "current_taxpayer_view": CURRENT_TAXPAYER_VIEW_SQL,
    "taxpayer_version_history": TAXPAYER_VERSION_HISTORY_SQL,
    "taxpayer_as_of": TAXPAYER_AS_OF_SQL,
    "collapse_change_batch": COLLAPSE_CHANGE_BATCH_SQL,
    "classify_satellite_delta": CLASSIFY_SATELLITE_DELTA_SQL,
}
