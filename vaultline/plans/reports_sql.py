"""DuckDB SQL restating the yearly coverage report over the current source rows (default parameters)."""

from __future__ import annotations


def current(table: str, key: str) -> str:
    """Newest row per record key: greatest change time, then greatest landing time (NULLs lowest)."""
    return f"""(SELECT * FROM {table} QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY updated_date DESC NULLS LAST, landed_at DESC NULLS LAST) = 1)"""


YEARLY_DECLARATION_COVERAGE_SQL = f"""
WITH md AS {current('monthly_declaration', 'declaration_id')},
     tp AS {current('taxpayer', 'taxpayer_id')}
SELECT declaration_year, count(*) AS declarations, count(DISTINCT taxpayer_id) AS taxpayers,
       CASE WHEN w.n <> 0 THEN 100.0 * count(DISTINCT taxpayer_id) / w.n END AS coverage_pct,
       sum(total_amount) AS total_amount
FROM md, (SELECT count(DISTINCT taxpayer_id) AS n FROM tp) w
GROUP BY declaration_year, w.n"""

STATEMENTS = {
    "yearly_declaration_coverage": YEARLY_DECLARATION_COVERAGE_SQL,
}
