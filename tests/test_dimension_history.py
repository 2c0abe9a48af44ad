"""A type 2 dimension refreshed with late and corrected versions equals one built anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultline.operators.dimensions import scd2_merge, scd2_rows

SCHEMA = "hk string, code string, name string, load_date timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def history(frame):
    return sorted((r["code"], r["name"], r["effective_date"], r["expiry_date"], r["is_current"]) for r in frame.collect())


def test_late_and_corrected_versions_leave_no_stale_row(spark):
    def rows(versions):
        return scd2_rows(spark.createDataFrame(versions, SCHEMA), ["code"], ["name"])

    first = [("h1", "c1", "A", day(1)), ("h1", "c1", "B", day(3)), ("h2", "c2", "X", day(1)), ("h3", "c3", None, day(2))]
    stored = scd2_merge(rows(first), None, "code", "sk").cache()
    # B turns out to hold from day 2 on, and X was Y all along; c3 isn't delivered again.
    later = [("h1", "c1", "A", day(1)), ("h1", "c1", "B", day(2)), ("h1", "c1", "B", day(3)), ("h2", "c2", "Y", day(1)),
             ("h2", "c2", "Z", day(4))]
    merged = scd2_merge(rows(later), stored, "code", "sk")
    assert history(merged.where("code != 'c3'")) == history(rows(later))
    assert history(merged.where("code = 'c3'")) == history(stored.where("code = 'c3'"))
    keys = {(r["code"], r["effective_date"]): r["sk"] for r in stored.collect()}
    after = {(r["code"], r["effective_date"]): r["sk"] for r in merged.collect()}
    assert all(after[k] == keys[k] for k in keys if k in after)
    assert len(set(after.values())) == len(after)
    again = scd2_merge(rows(later), merged, "code", "sk")
    assert sorted(map(tuple, again.select(*merged.columns).collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    assert merged.agg(F.max("sk")).first()[0] == max(keys.values()) + 2
