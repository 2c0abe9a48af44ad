"""DuckDB SQL fragments for the independent SQL statements of the vault rules.

The statements beside each job (``*_sql.py``) restate in plain SQL what the job computes, over the
source tables registered as views under their names. They share these fragments: canonical keys,
the UTF-16LE SHA-256 hash, attribute text forms and the satellite version rule written row by row
(``lag`` over every landed row), which is a different formulation from the change-point plan the
jobs run.
"""

from __future__ import annotations


def canon(x: str) -> str:
    return f"upper(trim(CAST({x} AS VARCHAR)))"


def sha_utf16(text: str) -> str:
    """Lowercase hex SHA-256 of the UTF-16LE bytes of ``text`` (characters of the basic plane)."""
    units = (f"list_transform(string_split({text}, ''), lambda c: "
             f"printf('%02x%02x', unicode(c) % 256, unicode(c) // 256))")
    return (f"(CASE WHEN {text} = '' THEN sha256(''::BLOB) "
            f"ELSE sha256(from_hex(array_to_string({units}, ''))) END)")


def hk(x: str) -> str:
    return sha_utf16(canon(x))


def link_hk(a: str, b: str) -> str:
    return sha_utf16(f"({canon(a)} || '|' || {canon(b)})")


def text_form(col: str, kind: str) -> str:
    if kind == "bool":
        return f"(CASE WHEN {col} THEN '1' WHEN NOT {col} THEN '0' END)"
    if kind == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    return f"CAST({col} AS VARCHAR)"


def hash_diff(attrs: list[tuple[str, str]]) -> str:
    parts = " || '|' || ".join(f"coalesce({text_form(c, k)}, '')" for c, k in attrs)
    return sha_utf16(f"({parts})")


def satellite(table: str, key: str, attrs: list[tuple[str, str]], where: str = "TRUE",
              group: str | None = None) -> str:
    """Versions of a satellite, row by row: a landed row opens a version when its hash differs
    from the previous row's; the last version per load date stays; ``lead`` ends it."""
    names = ", ".join(c for c, _ in attrs)
    g = f"{group}, " if group else ""
    gsel = f"{group} AS hub, " if group else ""
    gp = "hub, " if group else ""
    return f"""
    (WITH r AS (
        SELECT {gsel}{hk(key)} AS hk, updated_date AS load_date, landed_at,
               {hash_diff(attrs)} AS hash_diff, {names}
        FROM {table}
        WHERE updated_date IS NOT NULL AND {canon(key)} IS NOT NULL AND {canon(key)} <> '' AND ({where})
    ), o AS (
        SELECT *, lag(hash_diff) OVER (PARTITION BY {gp}hk ORDER BY load_date, landed_at, hash_diff) AS prev
        FROM r
    ), v AS (
        SELECT * FROM o WHERE prev IS NULL OR prev <> hash_diff
    ), l AS (
        SELECT *, row_number() OVER (PARTITION BY {gp}hk, load_date ORDER BY landed_at DESC, hash_diff DESC) AS rn
        FROM v
    )
    SELECT {gp}hk, load_date,
           lead(load_date) OVER (PARTITION BY {gp}hk ORDER BY load_date) AS end_date,
           hash_diff, {names}
    FROM l WHERE rn = 1)"""


def current_rows(table: str, keys: list[str]) -> str:
    """Newest row per record key: greatest updated_date (NULL lowest), then landed_at."""
    k = ", ".join(keys)
    return f"""
    (SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {k}
                                     ORDER BY updated_date DESC NULLS LAST, landed_at DESC NULLS LAST) AS _rn
        FROM {table}) WHERE _rn = 1)"""


TAXPAYER_ATTRS = [("legal_business_name", "text"), ("trading_name", "text"), ("category_id", "int"),
                  ("structure_id", "int"), ("registration_date", "date"),
                  ("estimated_annual_revenue", "dec"), ("is_active", "bool")]
OFFICER_ATTRS = [("first_name", "text"), ("last_name", "text"), ("department", "text"), ("is_active", "bool")]
OWNER_ATTRS = [("owner_name", "text"), ("owner_type", "text"), ("ownership_percentage", "dec"),
               ("is_active", "bool")]
_AMOUNTS = [("gross_revenue", "dec"), ("taxable_revenue", "dec"), ("tax_amount", "dec"),
            ("penalty_amount", "dec"), ("interest_amount", "dec"), ("total_amount", "dec"),
            ("declaration_date", "date"), ("due_date", "date"), ("status", "text"), ("is_active", "bool")]
DECLARATION_ATTRS = [("declaration_month", "int"), ("declaration_year", "int")] + _AMOUNTS
ANNUAL_ATTRS = [("declaration_year", "int")] + _AMOUNTS
PAYMENT_ATTRS = [("payment_amount", "dec"), ("payment_date", "date"), ("payment_method", "text"),
                 ("reference_number", "text"), ("status", "text"), ("is_active", "bool")]
CODE_ATTRS = [("code_name", "text"), ("code_description", "text"), ("is_active", "bool")]

SAT_TAXPAYER = satellite("taxpayer", "tax_id", TAXPAYER_ATTRS)
SAT_OFFICER = satellite("tax_officer", "officer_code", OFFICER_ATTRS)
SAT_OWNER = satellite("taxpayer_owner", "owner_id", OWNER_ATTRS)
SAT_DECLARATION = satellite("monthly_declaration", "declaration_id", DECLARATION_ATTRS)
SAT_ANNUAL = satellite("annual_declaration", "annual_declaration_id", ANNUAL_ATTRS)
SAT_PAYMENT = satellite("tax_payment", "payment_id", PAYMENT_ATTRS)
SAT_CODES = satellite("tax_code", "code_id", CODE_ATTRS,
                      where="lower(trim(code_kind)) IN ('category', 'structure', 'activity')",
                      group="lower(trim(code_kind))")

# Distinct (taxpayer_id, canonical tax_id) pairs of every taxpayer row, for resolving child rows.
TAXPAYER_MAP = f"""
    (SELECT DISTINCT taxpayer_id AS _id, {canon('tax_id')} AS _bk FROM taxpayer
     WHERE taxpayer_id IS NOT NULL AND {canon('tax_id')} IS NOT NULL AND {canon('tax_id')} <> '')"""


def hub(table: str, key: str, record_source: str, load_ts: str) -> str:
    return f"""
    (SELECT {sha_utf16('bk')} AS hk, bk AS business_key, TIMESTAMP '{load_ts}' AS load_date,
            '{record_source}' AS record_source
     FROM (SELECT DISTINCT {canon(key)} AS bk FROM {table}) WHERE bk IS NOT NULL AND bk <> '')"""


def taxpayer_link(child: str, child_key: str, out_hk: str, record_source: str, load_ts: str) -> str:
    """Child -> taxpayer link: taxpayer_id resolved through every taxpayer row's tax_id."""
    return f"""
    (SELECT {link_hk('p.tk', 'p.ck')} AS link_hk, {hk('p.tk')} AS taxpayer_hk, {hk('p.ck')} AS {out_hk},
            TIMESTAMP '{load_ts}' AS load_date, '{record_source}' AS record_source
     FROM (SELECT DISTINCT m._bk AS tk, {canon('c.' + child_key)} AS ck
           FROM {child} c JOIN {TAXPAYER_MAP} m ON c.taxpayer_id = m._id
           WHERE c.{child_key} IS NOT NULL) p)"""
