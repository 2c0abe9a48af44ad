"""DuckDB SQL restating open balances and processing times (default parameters)."""

from __future__ import annotations


def newest(table: str, keys: str, order: str, columns: tuple[str, ...]) -> str:
    """Newest rows by ``order``; tied rows give each column's greatest non-null value."""
    values = ", ".join(f"max({c}) AS {c}" for c in columns)
    return f"""(SELECT {keys}, {values} FROM (SELECT * FROM {table} WHERE updated_date <= TIMESTAMP '2024-07-01'
        QUALIFY rank() OVER (PARTITION BY {keys} ORDER BY {order}) = 1) GROUP BY {keys})"""


_LATEST = "updated_date DESC, landed_at DESC NULLS LAST"

OPEN_TAX_BALANCES_SQL = f"""
WITH d AS (
  SELECT 'annual' AS kind, annual_declaration_id AS id, taxpayer_id, due_date, total_amount
  FROM {newest('annual_declaration', 'annual_declaration_id', _LATEST, ('taxpayer_id', 'due_date', 'total_amount'))}
  UNION ALL SELECT 'monthly', declaration_id, taxpayer_id, due_date, total_amount
  FROM {newest('monthly_declaration', 'declaration_id', _LATEST, ('taxpayer_id', 'due_date', 'total_amount'))}),
p AS (
  SELECT CASE WHEN declaration_id IS NOT NULL THEN 'monthly' WHEN annual_declaration_id IS NOT NULL THEN 'annual' END AS kind,
         coalesce(declaration_id, annual_declaration_id) AS id, taxpayer_id, payment_amount
  FROM {newest('tax_payment', 'payment_id', _LATEST, ('taxpayer_id', 'declaration_id', 'annual_declaration_id', 'payment_amount', 'status'))}
  WHERE payment_amount > 0 AND upper(trim(status)) = 'COMPLETED'),
b AS (SELECT d.*, coalesce((SELECT sum(payment_amount) FROM p WHERE p.kind = d.kind AND p.id = d.id), 0) AS paid FROM d),
c AS (
  SELECT taxpayer_id, sum(credit) AS credit FROM (
    SELECT taxpayer_id, payment_amount AS credit FROM p WHERE NOT EXISTS (SELECT 1 FROM d WHERE p.kind = d.kind AND p.id = d.id)
    UNION ALL SELECT taxpayer_id, greatest(paid - greatest(total_amount, 0), 0) FROM b) GROUP BY taxpayer_id),
o AS (
  SELECT b.*, total_amount - paid AS debt, coalesce(credit, 0) AS credit,
         sum(total_amount - paid) OVER (PARTITION BY b.taxpayer_id ORDER BY due_date, kind, id) - (total_amount - paid) AS before
  FROM b LEFT JOIN c USING (taxpayer_id) WHERE total_amount > paid),
s AS (SELECT *, greatest(least(credit - before, debt), 0) AS credited FROM o)
SELECT kind, id, taxpayer_id, due_date, date_diff('day', due_date, DATE '2024-07-01'), total_amount, paid, credited, debt - credited
FROM s WHERE debt > credited"""

DECLARATION_PROCESSING_TIMES_SQL = f"""
WITH r AS (SELECT declaration_id, updated_date AS since, coalesce(upper(trim(status)), 'UNKNOWN') AS status, officer_id
           FROM {newest('monthly_declaration', 'declaration_id, updated_date', 'landed_at DESC NULLS LAST', ('status', 'officer_id'))}),
m AS (SELECT *, lag(status) OVER (PARTITION BY declaration_id ORDER BY since) AS before,
             last_value(officer_id) OVER (PARTITION BY declaration_id ORDER BY since
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS officer FROM r),
t AS (SELECT officer, since, status, lead(status) OVER w AS next_status, coalesce(lead(since) OVER w, TIMESTAMP '2024-07-01') AS until
      FROM m WHERE before IS DISTINCT FROM status WINDOW w AS (PARTITION BY declaration_id ORDER BY since)),
q AS (SELECT officer_id, updated_date AS since, upper(trim(department)) AS department
      FROM {newest('tax_officer', 'officer_id, updated_date', 'landed_at DESC NULLS LAST', ('department',))}),
l AS (SELECT (SELECT department FROM q WHERE q.officer_id = t.officer
              ORDER BY q.since <= t.since DESC, CASE WHEN q.since <= t.since THEN -epoch_us(q.since) ELSE epoch_us(q.since) END LIMIT 1) AS department,
             status, next_status, (epoch_us(until) - epoch_us(since)) / 86400000000.0 AS days FROM t)
SELECT department, status, next_status, count(*), median(days), max(days) FROM l GROUP BY ALL"""

STATEMENTS = {
    "open_tax_balances": OPEN_TAX_BALANCES_SQL,
    "declaration_processing_times": DECLARATION_PROCESSING_TIMES_SQL,
}
