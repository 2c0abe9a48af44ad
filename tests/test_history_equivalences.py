"""Jobs without a SQL restatement, checked against an equivalent computation that is plainly right.

* the streaming ingest, fed in chunks with a restart after each chunk and one re-delivered chunk,
  ends with the same hub and satellite as the batch loads over the whole table;
* the PIT series over several snapshots equals the union of single-snapshot PIT tables.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_dir
from vaultline.plans import business_vault, raw_vault
from vaultline.sources.store import TableStore
from vaultline.streaming import vault_stream

FOLDERS = ("sf0.001", "odd")


def _chunks(folder: str, parts: int) -> list:
    table = pq.read_table(os.path.join(data_dir(folder), "taxpayer.parquet")).sort_by("landed_at")
    step = -(-table.num_rows // parts)
    return [table.slice(i, step) for i in range(0, table.num_rows, step)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_in_chunks_with_restarts_matches_batch(spark, folder):
    scratch = tempfile.mkdtemp(prefix="vaultline-stream-")
    feed, wh, ck = (os.path.join(scratch, n) for n in ("feed", "tables", "checkpoint"))
    os.makedirs(feed)
    chunks = _chunks(folder, 4)
    deliveries = chunks + [chunks[0]]  # the first chunk arrives a second time
    for i, chunk in enumerate(deliveries):
        pq.write_table(chunk, os.path.join(feed, f"part-{i:03d}.parquet"))
        query = vault_stream.run_stream(spark, vault_stream.read_feed(spark, feed), wh, ck)
        query.awaitTermination()
    sat = vault_stream.satellite_result(spark, wh)
    expected_sat = raw_vault.load_sat_taxpayer(spark, data_dir(folder))
    # the stream names the hash key after its hub; the other columns are those of the batch satellite
    assert sat.columns == ["hub_taxpayer_hk"] + expected_sat.columns[1:]
    assert_same_rows(sat, [tuple(r) for r in expected_sat.collect()])
    hub = TableStore(spark, wh).read(vault_stream.HUB)
    expected_hub = raw_vault.load_hub_taxpayer(spark, data_dir(folder))
    common = [c for c in expected_hub.columns if c in hub.columns]
    assert_same_rows(hub.select(*common), [tuple(r) for r in expected_hub.select(*common).collect()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_pit_series_is_union_of_single_snapshots(spark, folder):
    snapshots = ["2021-06-30 00:00:00", "2022-12-31 00:00:00", "2023-12-31 00:00:00", "2022-12-31 00:00:00"]
    series = business_vault.pit_taxpayer_series(spark, data_dir(folder), snapshots)
    cols = ["hk", "snapshot_date", "sat_load_date"]
    expected = []
    for s in sorted(set(snapshots)):
        one = business_vault.pit_taxpayer(spark, data_dir(folder), s)
        expected += [tuple(r) for r in one.select(*cols).collect()]
    assert expected, "the snapshots should find satellite versions"
    assert_same_rows(series.select(*cols), expected)
