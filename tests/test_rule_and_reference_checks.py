"""Rules counted together, and references without a parent."""

from __future__ import annotations

import datetime as dt
import os

from vaultline.plans import checks
from vaultline.sources.schemas import SCHEMAS, SOURCE_TABLES
from vaultline.sources.store import TableStore


def test_failing_rules_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (0, None), (2, "b")], "n int, name string")
    # The second rule divides by zero in one row, the fourth names no column.
    found = checks.violations(rows, ["n > 0", "1 / n > 0", "name is not null", "missing = 1", "n < 5"])
    assert found == [1, None, 1, None, 0]


def test_orphans_and_stored_rule_results(spark, scratch_dir):
    first, second = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    given = {"taxpayer": [{"taxpayer_id": 1}, {"taxpayer_id": 1}, {"taxpayer_id": None}],
             "tax_officer": [{"officer_id": 5}],
             # Declaration 10 named a lost taxpayer first; only its newest row counts. An officer's id isn't a taxpayer's.
             "monthly_declaration": [{"declaration_id": 10, "taxpayer_id": 9}, {"declaration_id": 10, "taxpayer_id": 1, "updated_date": second},
                                     {"declaration_id": 11, "taxpayer_id": 5, "officer_id": 5}, {"declaration_id": 12, "officer_id": 1}],
             "tax_payment": [{"payment_id": i, "declaration_id": 13, "taxpayer_id": 1} for i in (1, 2, 2)]}
    for table in SOURCE_TABLES:
        rows = [tuple(({"updated_date": first, "landed_at": first} | r).get(c) for c in SCHEMAS[table].names) for r in given.get(table, [])]
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(f"{scratch_dir}/{table}.parquet")
    found = {r["relationship"]: r["orphans"] for r in checks.orphan_counts(spark, scratch_dir).collect()}
    assert len(found) == 7 and {k: n for k, n in found.items() if n} == {
        "monthly_declaration.taxpayer_id": 1, "monthly_declaration.officer_id": 1, "tax_payment.declaration_id": 2}
    warehouse = os.path.join(scratch_dir, "results")
    for _ in range(2):
        results = checks.declarative_rule_checks(spark, scratch_dir, warehouse=warehouse)
    assert TableStore(spark, warehouse).read("rule_results").count() == 2 * results.count()
