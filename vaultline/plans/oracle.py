"""SQL restatements of the jobs for DuckDB, keyed by job name (each module keeps its own beside its job)."""

from vaultline.plans import debts_sql, load_log_sql, raw_vault_sql, reports_sql

STATEMENTS: dict[str, str] = {**raw_vault_sql.STATEMENTS, **load_log_sql.STATEMENTS, **reports_sql.STATEMENTS,
                              **debts_sql.STATEMENTS}
