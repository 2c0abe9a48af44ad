"""Increment after increment into one stored vault, with the result of a single full load.

An increment is what landed since the last one. Hubs and links get only keys that they lack. Satellites and type 2
dimensions are stored in buckets of hash keys, and an increment replaces only the buckets it touches. A child can land
before its parent: its reference then waits in a table of its own and is tried again with every increment.

Every step gives the same result if it runs twice over the same rows, and the watermarks move only once all steps have
succeeded. So an increment that failed at any point is simply run again.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import ts
from vaultline.functions.hashing import hash_key, packed
from vaultline.operators import dimensions as dims
from vaultline.operators import links as link_ops
from vaultline.operators import satellites as sat_ops
from vaultline.plans import business_vault as bv
from vaultline.plans.loads import STEP_PARALLELISM, YEARLY, RunLog, _next_batch_id
from vaultline.plans.model import (CODE_KINDS, DEFAULT_BATCH_ID, DEFAULT_LOAD_TS, DEFAULT_SNAPSHOT, HUBS, LINKS,
                                   SATELLITE_TABLES, SATELLITES, Vault)
from vaultline.plans.star import OFFICER_TRACKED, TAXPAYER_TRACKED, Star
from vaultline.plans.stored import SATELLITE_NAMES, stored_vault
from vaultline.session import brief_shuffles, run_dir, written_once
from vaultline.sources import staging, watermarks
from vaultline.sources.schemas import ETL_WATERMARK, SOURCE_TABLES
from vaultline.sources.store import TableStore, time_part
from vaultline.sources.tables import Sources

#: Parts of a stored satellite. An increment's cost grows with the buckets it touches, not with the history.
BUCKETS = 32
#: Parents that children name by their source id: source table, id and business key.
PARENTS = {"taxpayer": ("taxpayer", "taxpayer_id", "tax_id"), "officer": ("tax_officer", "officer_id", "officer_code")}
DIMENSIONS = {"taxpayer": ("tax_id", "taxpayer_sk", TAXPAYER_TRACKED), "officer": ("officer_code", "officer_sk", OFFICER_TRACKED)}


def bucket(hk: str | Column = "hk") -> Column:
    return F.pmod(F.xxhash64(hk), F.lit(BUCKETS))


def absent(rows: DataFrame, stored: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """The rows whose keys aren't stored yet.

    Only the keys of ``rows`` are looked up, so a small increment is sent to the stored table and not the other way.
    """
    if stored is None:
        return rows
    short = [packed(k).alias(k) if k.endswith("hk") else F.col(k) for k in keys]
    known = stored.select(*short).join(rows.select(*short), list(keys), "left_semi").toDF(*[f"_{k}" for k in keys])
    same = [(packed(k) if k.endswith("hk") else F.col(k)) == F.col(f"_{k}") for k in keys]
    return rows.join(known, reduce(lambda a, b: a & b, same), "left_anti")


def merge_versions(store: TableStore, rows: DataFrame, spec: sat_ops.SatelliteSpec, state: str,
                   table: str) -> tuple[DataFrame | None, DataFrame, list[int]]:
    """Merge landed source rows into the stored states ``state`` and the satellite ``table``.

    Only the buckets that the rows touch are read and replaced. Returns their versions before (None in a new table) and
    after, and their numbers.
    """
    states, number = sat_ops.landed_states(rows, spec), bucket(hash_key("business_key"))
    touched = [r[0] for r in sat_ops.landed_keys(rows, spec).select(number).distinct().collect()]
    before = store.read(table, touched) if store.has(table) else None
    if store.has(state):
        states = sat_ops.merge_states(store.read(state, touched), states, spec, number)
    else:
        states = states.repartition(number)
    states = store.replace_parts(state, states, number, touched, together=True)
    versions = sat_ops.versions_from_states(states, spec, number)
    return before, store.replace_parts(table, versions, bucket(), touched, together=True), touched


class Increment:
    """One increment on its way into the stored tables."""

    def __init__(self, store: TableStore, source: Sources, lows: dict, highs: dict, load_ts):
        """``lows`` and ``highs`` bound the landing times of each source table; a low of None takes all earlier rows."""
        self.store, self.load_ts, self.highs = store, load_ts, highs
        landed = F.col("landed_at")
        self.landed = {t: source[t].where(landed <= ts(highs[t])) for t in SOURCE_TABLES}
        self.rows = {t: self.landed[t] if lows[t] is None else self.landed[t].where(landed > ts(lows[t])) for t in SOURCE_TABLES}
        self.vault = Vault(store.spark, None, load_ts, sources=self.rows)

    def _stored(self, name: str) -> DataFrame | None:
        return self.store.read(name) if self.store.has(name) else None

    def _add(self, name: str, rows: DataFrame, keys: tuple[str, ...]) -> tuple[int, int]:
        self.store.append(name, absent(rows, self._stored(name), keys))
        return self.store.last_written(name).count(), 0

    def stage(self, table: str) -> tuple[int, int]:
        """Keep the rows as they landed; running again replaces them."""
        part = time_part(self.highs[table])
        rows = staging.stage_full(self.rows[table], table, self.load_ts)
        return self.store.replace_parts(f"staging.{table}", rows, F.lit(part), [part]).count(), 0

    def add_hub(self, name: str) -> tuple[int, int]:
        rows = self.vault.code_hubs() if name == "codes" else self.vault.hub(name)
        return self._add(f"load_hub_{name}", rows, ("hub", "hk") if name == "codes" else ("hk",))

    def add_parents(self, name: str) -> tuple[int, int]:
        """Remember which source id stands for which business key."""
        table, id_column, key = PARENTS[name]
        return self._add(f"state.keys.{name}", link_ops.key_map(self.rows[table], id_column, key), ("_id", "_bk"))

    def add_versions(self, name: str) -> tuple[int, int]:
        """Merge the rows into the satellite and, if it has one, the type 2 dimension; counts new and changed versions."""
        counts = self._merge(name)
        for table in (f"state.landed.{name}", f"load_sat_{name}"):
            self.store.drop_replaced(table)
        return counts

    def _merge(self, name: str) -> tuple[int, int]:
        spec = SATELLITES[name]
        before, versions, touched = merge_versions(self.store, self.vault.sat_source(name), spec, f"state.landed.{name}", f"load_sat_{name}")
        if name in DIMENSIONS:
            self._refresh_dimension(name, versions, touched)
        if before is None:
            return versions.count(), 0
        keys = [*spec.group_cols, "hk", "load_date"]
        new, old = (x.select(*spec.group_cols, packed("hk").alias("hk"), "load_date", "end_date", packed("hash_diff").alias("hash_diff"))
                    for x in (versions, before))
        old = old.select(*keys, F.col("end_date").alias("_end"), F.col("hash_diff").alias("_hash"), F.lit(True).alias("_old"))
        same = F.col("end_date").eqNullSafe(F.col("_end")) & (F.col("hash_diff") == F.col("_hash"))
        return tuple(new.join(old, keys, "left").agg(
            F.count_if(F.col("_old").isNull()), F.count_if(F.col("_old") & ~same)).first())

    def _refresh_dimension(self, name: str, versions: DataFrame, touched: list[int]) -> None:
        key, number, tracked = DIMENSIONS[name]
        dimension, store = f"dim_{name}", self.store
        hub = store.read(f"load_hub_{name}").select("hk", F.col("business_key").alias(key))
        rows = dims.scd2_rows(versions.join(hub, "hk"), [key], tracked)
        known = store.has(dimension)
        merged = dims.scd2_merge(rows, store.read(dimension, touched) if known else None, key, number,
                                 store.read(dimension) if known else None)
        store.replace_parts(dimension, merged.select(number, key, "hk", *tracked, "effective_date", "expiry_date", "is_current"),
                            bucket(), touched)

    def add_links(self, name: str) -> tuple[int, int]:
        """Add the pairs whose parents are known, of this increment and of those waiting; the others wait on."""
        link = LINKS[name]
        parents = {} if name == "declaration_payment" else {"taxpayer_id": "taxpayer"}
        child = "payment_id" if name == "declaration_payment" else HUBS[link.right_hub].key
        columns = ["declaration_id" if name == "declaration_payment" else "taxpayer_id", child]
        if name == "taxpayer_officer":
            parents["officer_id"] = "officer"
            columns[1] = "officer_id"

        def references(rows: dict[str, DataFrame]) -> DataFrame:
            return rows[link.child_table].select(*columns).dropna()

        pairs, waiting = references(self.rows), self._stored(f"state.waiting.{name}")
        if waiting is not None:
            pairs = pairs.union(waiting)
        for column, parent in parents.items():
            # An id that has come to stand for another business key too concerns all its children, early ones included.
            renamed = self._renamed(parent)
            if not renamed.isEmpty():
                pairs = pairs.union(references(self.landed).join(renamed.toDF(column), column, "left_semi").select(*columns))
        pairs = written_once(pairs.distinct())
        resolved = Vault(self.store.spark, None, self.load_ts, sources={link.child_table: pairs})
        keys = {p: self.store.read(f"state.keys.{p}") for p in parents.values()}
        resolved._cache.update({f"map:{p}": k for p, k in keys.items()})
        counts = self._add(f"load_link_{name}", resolved.link(name), ("link_hk",))
        if parents:
            self.store.write(f"state.waiting.{name}", reduce(DataFrame.union, [
                pairs.join(keys[p].select(F.col("_id").alias(c)), c, "left_anti").select(*columns)
                for c, p in parents.items()]).distinct())
        return counts

    def _renamed(self, parent: str) -> DataFrame:
        """Ids of this increment's parents that stand for several business keys."""
        table, id_column, _ = PARENTS[parent]
        ids = self.rows[table].select(F.col(id_column).alias("_id"))
        return (self.store.read(f"state.keys.{parent}").join(ids, "_id", "left_semi")
                .groupBy("_id").count().where("count > 1").select("_id"))

    def run(self, log: RunLog) -> None:
        """Run all steps, those of one stage side by side; the first failure is logged and raised."""
        self.run_stage(log, [(f"stage_incremental_extract.{t}", lambda t=t: self.stage(t)) for t in SOURCE_TABLES]
                       + [(f"load_hub_{n}", lambda n=n: self.add_hub(n)) for n in SATELLITE_NAMES]
                       + [(f"state.keys.{p}", lambda p=p: self.add_parents(p)) for p in PARENTS])
        self.run_stage(log, [(f"load_sat_{n}", lambda n=n: self.add_versions(n)) for n in SATELLITE_NAMES]
                       + [(f"load_link_{n}", lambda n=n: self.add_links(n)) for n in LINKS])

    @staticmethod
    def run_stage(log: RunLog, steps: list[tuple[str, Callable[[], tuple[int, int]]]]) -> None:
        lock, failures = threading.Lock(), []

        def run(step) -> None:
            name, work = step
            start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            try:
                counts, error = work(), None
            except Exception as exc:
                counts, error = (0, 0), f"{type(exc).__name__}: {exc}"
                failures.append(exc)
            with lock:
                log.step(name, "Failed" if error else "Success", start, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                         counts[0], error, counts[1])

        with ThreadPoolExecutor(max_workers=STEP_PARALLELISM) as pool:
            list(pool.map(run, steps))
        if failures:
            raise failures[0]


def _marks(store: TableStore, process: str) -> dict[str, dt.datetime | None]:
    """The stored watermark of each source table, None where there is none."""
    if not store.has("state.watermarks"):
        return dict.fromkeys(SOURCE_TABLES)
    rows = watermarks.read_marks(store.read("state.watermarks"), SOURCE_TABLES, process).select(
        "table_name", "has_watermark", F.date_format("low_mark", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("mark")).collect()
    return {r["table_name"]: r["mark"] if r["has_watermark"] else None for r in rows}


def load_increment(store: TableStore, source: Sources, high, load_ts=DEFAULT_LOAD_TS, process: str = "vault_series",
                   also: Callable[[Increment, RunLog], None] | None = None) -> bool:
    """Load what has landed since the stored watermarks up to ``high``, then advance them; False if there was nothing to do.

    ``high`` is a time, or a time for each table. ``also`` adds steps that must succeed before the watermarks advance.
    """
    highs = high if isinstance(high, dict) else dict.fromkeys(SOURCE_TABLES, str(high))
    lows = _marks(store, process)
    if all(lows[t] is not None and dt.datetime.fromisoformat(lows[t]) >= dt.datetime.fromisoformat(str(highs[t]))
           for t in SOURCE_TABLES):
        return False
    log = RunLog(store, _next_batch_id(store), process, "INCREMENTAL")
    try:
        with brief_shuffles(store.spark):
            increment = Increment(store, source, lows, highs, load_ts)
            increment.run(log)
            if also:
                also(increment, log)
    except Exception:
        log.close("Failed")
        raise
    marks = (store.read("state.watermarks") if store.has("state.watermarks")
             else store.spark.createDataFrame([], ETL_WATERMARK))
    store.write("state.watermarks", watermarks.advance_marks(marks, [(process, t, str(highs[t])) for t in SOURCE_TABLES], load_ts))
    log.close("Success")
    return True


def vault_ledger(store: TableStore, high) -> DataFrame:
    """Rows and keys of every hub, link, satellite and type 2 dimension as stored.

    A key has one row in its hub or link, and one current version.
    """
    every, current = F.count(F.lit(1)), F.count_if(F.col("end_date").isNull())
    tables = [(f"load_hub_{n}", every) for n in SATELLITE_NAMES] + [(f"load_link_{n}", every) for n in LINKS]
    tables += [(f"load_sat_{n}", current) for n in SATELLITE_NAMES]
    tables += [(f"dim_{n}", F.count_if(F.col("is_current"))) for n in DIMENSIONS]
    return reduce(DataFrame.unionByName, [
        store.read(name).agg(every.alias("row_count"), keys.alias("key_count"))
        .select(ts(high).alias("high"), F.lit(name).alias("table_name"), "row_count", "key_count") for name, keys in tables])


def incremental_load_series(spark: SparkSession, source_dir: str, highs=YEARLY, load_ts=DEFAULT_LOAD_TS,
                            warehouse: str | None = None) -> DataFrame:
    """Load what landed up to the first of ``highs``, then increment after increment; rows and keys of each table after each.

    Without a ``warehouse`` a new folder in the shared folder is used. With one, the series goes on where it stopped:
    increments that it holds already are not loaded again.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "incremental_load_series", source_dir, uuid.uuid4()))
    source = Sources(spark, source_dir)

    def note(increment: Increment, log: RunLog) -> None:
        high = increment.highs[SOURCE_TABLES[0]]
        store.replace_parts("state.ledger", vault_ledger(store, high), F.lit(time_part(high)), [time_part(high)])

    for high in highs:
        load_increment(store, source, high, load_ts, also=note)
    return store.read("state.ledger", [time_part(high) for high in highs])


# -- the nightly load: vault, business vault and star ---------------------------------------------

def refresh_marts(store: TableStore, snapshot, batch_id: int, load_ts, log: RunLog) -> None:
    """Build the business vault and the star for ``snapshot`` from the stored vault."""
    vault = stored_vault(store, load_ts)
    star = Star(vault, batch_id, store)
    star._cache.update({f"dim:{n}": store.read(f"dim_{n}") for n in DIMENSIONS})
    part = time_part(snapshot)

    def by_snapshot(name: str, build: Callable[[], DataFrame]):
        return name, lambda: (store.replace_parts(name, build(), F.lit(part), [part]).count(), 0)

    def dimension(name: str, build: Callable[[], DataFrame]):
        def work() -> tuple[int, int]:
            star._cache[f"dim:{name}"] = store.write(f"dim_{name}", build())
            return star._cache[f"dim:{name}"].count(), 0
        return f"dim_{name}", work

    Increment.run_stage(log, [
        *[dimension(kind, lambda kind=kind: star.code_dimension(kind)) for kind in CODE_KINDS],
        dimension("payment_method", star.dim_payment_method), dimension("status", star.dim_status),
        *[by_snapshot(f"pit_{n}", lambda n=n: bv.build_pit_for(vault, n, snapshot, batch_id))
          for n in ("taxpayer", "declaration", "payment")],
        by_snapshot("bridge_taxpayer_owner", lambda: bv.bridge_frame(vault, snapshot)),
        by_snapshot("compliance_score", lambda: bv.compliance_frame(vault, snapshot)),
        by_snapshot("monthly_metrics", lambda: bv.metrics_frame(vault, snapshot))])
    star._cache[f"metrics:{snapshot}"] = store.read("monthly_metrics", [part])
    Increment.run_stage(log, [by_snapshot(name, lambda name=name: getattr(star, name)(snapshot)) for name in (
        "fact_monthly_declaration", "fact_payment", "fact_monthly_snapshot", "fact_declaration_lifecycle")])


def incremental_load_run(spark: SparkSession, source_dir: str, high="2024-07-01 00:00:00", load_ts=DEFAULT_LOAD_TS,
                         snapshot=DEFAULT_SNAPSHOT, warehouse: str | None = None, batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Load what landed after the watermarks up to ``high`` into vault, business vault and star; returns the warehouse's ledger.

    A fresh warehouse first takes what had landed by each table's watermark in the source's control table.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "incremental_load", source_dir, high, load_ts, snapshot))
    source, process = Sources(spark, source_dir), watermarks.DEFAULT_PROCESS
    if not store.has("state.watermarks"):
        marks = watermarks.read_marks(source.etl_watermark, SOURCE_TABLES, process).select(
            "table_name", F.date_format("low_mark", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("mark")).collect()
        load_increment(store, source, {r["table_name"]: r["mark"] for r in marks}, load_ts, process)
    load_increment(store, source, high, load_ts, process,
                   lambda increment, log: refresh_marts(store, snapshot, batch_id, load_ts, log))
    layers = {"staging": "staging", "load": "raw_vault", "dim": "star", "fact": "star"}
    return reduce(DataFrame.unionByName, [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layers.get(name.replace(".", "_").split("_")[0], "business_vault")).alias("layer"),
            F.lit(name).alias("table_name"), "row_count")
        for name in store.list_dir("") if not name.startswith(("etl_", "state.", "load_verdict", "runs"))])
