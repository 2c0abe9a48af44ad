"""The full load of every layer into one warehouse, again and again if need be.

Each step writes one table to a ``TableStore`` and the next steps read the written table back, so
lineage is cut at every layer boundary and a lost executor only recomputes the step it was in.
A run keeps its own batch, step and error logs and its verdict beside the tables. It is known by its parameters:
running it again skips the steps that it completed, while another run loads every table anew. A failed step stops
the steps that depend on it. Tables by snapshot keep the rows of all other snapshots.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import traceback
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import ts
from vaultline.plans import business_vault as bv
from vaultline.plans.model import (CODE_KINDS, DEFAULT_BATCH_ID, DEFAULT_LOAD_TS, DEFAULT_SNAPSHOT, HUBS, LINKS,
                                   SATELLITE_TABLES, Vault)
from vaultline.plans.star import Star
from vaultline.plans.load_log import load_verdict_frame
from vaultline.session import brief_shuffles, run_dir
from vaultline.sources import staging
from vaultline.sources.schemas import ETL_BATCH_LOG, ETL_ERROR_LOG, ETL_STEP_LOG, SOURCE_TABLES
from vaultline.sources.store import TableStore, time_part

# Steps submitted side by side once their inputs are written; each is a whole distributed job.
STEP_PARALLELISM = 4


@dataclass
class Step:
    name: str
    layer: str
    deps: tuple[str, ...]
    build: object
    cache_key: tuple[str, str] | None = None  # (owner, key) to repoint at the written table
    snapshot: bool = False


@dataclass
class RunLog:
    store: TableStore
    batch_id: int
    process_name: str
    load_type: str
    start: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    steps: list = field(default_factory=list)
    errors: list = field(default_factory=list)

    def step(self, name, status, start, end, inserted, error=None, updated=0):
        sid = self.batch_id * 1000 + len(self.steps) + 1
        self.steps.append((sid, self.batch_id, name, start, end, status, inserted + updated, inserted, updated, 0, error, 0))
        if error:
            self.errors.append((self.batch_id * 1000 + len(self.errors) + 1, self.batch_id, sid, end, "High",
                                name, error, None, False, None, None, None))

    def warn(self, source: str, message: str) -> None:
        """Log something that needs attention but doesn't stop the run."""
        self.errors.append((self.batch_id * 1000 + len(self.errors) + 1, self.batch_id, None, self.start, "Low", source, message,
                            None, False, None, None, None))

    def close(self, status: str, empty_tables: int = 0) -> str:
        """Store the logs and the verdict on the run; returns the verdict."""
        totals = [sum(s[i] or 0 for s in self.steps) for i in (6, 7, 8)]
        spark = self.store.spark
        end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        failed = sum(1 for s in self.steps if s[5] == "Failed")
        batch = [(self.batch_id, self.process_name, self.load_type, self.start, end, status, *totals, 0,
                  failed, "vaultline", "spark")]
        self.store.append("etl_batch_log", spark.createDataFrame(batch, ETL_BATCH_LOG))
        if self.steps:
            self.store.append("etl_step_log", spark.createDataFrame(self.steps, ETL_STEP_LOG))
        if self.errors:
            self.store.append("etl_error_log", spark.createDataFrame(self.errors, ETL_ERROR_LOG))
        own = [spark.createDataFrame(rows, schema) for rows, schema in (
            (batch, ETL_BATCH_LOG), (self.steps, ETL_STEP_LOG), (self.errors, ETL_ERROR_LOG))]
        verdict = load_verdict_frame(*own, self.batch_id, empty_tables).collect()
        self.store.append("load_verdict", spark.createDataFrame(verdict, "batch_id long, batch_status string, failed_steps long, "
                                                                "errors long, empty_tables long, verdict string"))
        return verdict[0]["verdict"]


def _next_batch_id(store: TableStore) -> int:
    if not store.has("etl_batch_log"):
        return 1
    return int(store.read("etl_batch_log").agg(F.max("batch_id")).first()[0] or 0) + 1


def full_load_steps(v: Vault, star: Star, load_ts, snapshot, batch_id) -> list[Step]:
    steps: list[Step] = []
    for t in SOURCE_TABLES:
        steps.append(Step(f"stage_full_extract.{t}", "staging", (), lambda t=t: staging.stage_full(v.table(t), t, load_ts),
                          ("source", t)))
    for name, d in HUBS.items():
        steps.append(Step(f"load_hub_{name}", "raw_vault", (f"stage_full_extract.{d.table}",),
                          lambda name=name: v.hub(name), ("vault", f"hub:{name}")))
    steps.append(Step("load_hub_codes", "raw_vault", ("stage_full_extract.tax_code",), v.code_hubs, ("vault", "hub:codes")))
    for name, d in LINKS.items():
        deps = {f"stage_full_extract.{d.child_table}", "stage_full_extract.taxpayer"}
        if name == "taxpayer_officer":
            deps.add("stage_full_extract.tax_officer")
        if name == "declaration_payment":
            deps = {"stage_full_extract.tax_payment"}
        steps.append(Step(f"load_link_{name}", "raw_vault", tuple(sorted(deps)), lambda name=name: v.link(name),
                          ("vault", f"link:{name}")))
    sat_query = {"taxpayer": "load_sat_taxpayer", "officer": "load_sat_officer", "owner": "load_sat_owner",
                 "declaration": "load_sat_declaration", "annual_declaration": "load_sat_annual_declaration",
                 "payment": "load_sat_payment", "codes": "load_sat_codes"}
    for name, q in sat_query.items():
        steps.append(Step(q, "raw_vault", (f"stage_full_extract.{SATELLITE_TABLES[name]}",),
                          lambda name=name: v.sat(name), ("vault", f"sat:{name}")))
    for name in ("taxpayer", "declaration", "payment"):
        steps.append(Step(f"pit_{name}", "business_vault", (sat_query[name],),
                          lambda name=name: bv.build_pit_for(v, name, snapshot, batch_id), snapshot=True))
    steps.append(Step("bridge_taxpayer_owner", "business_vault",
                      ("load_link_taxpayer_owner", "load_hub_taxpayer", "load_hub_owner", "load_sat_owner"),
                      lambda: bv.bridge_frame(v, snapshot), snapshot=True))
    biz_deps = ("load_link_taxpayer_declaration", "load_link_declaration_payment", "load_sat_declaration",
                "load_sat_payment", "load_hub_taxpayer")
    steps.append(Step("compliance_score", "business_vault", biz_deps, lambda: bv.compliance_frame(v, snapshot), snapshot=True))
    steps.append(Step("monthly_metrics", "business_vault", biz_deps, lambda: bv.metrics_frame(v, snapshot),
                      ("star", f"metrics:{snapshot}"), snapshot=True))
    for kind in CODE_KINDS:
        steps.append(Step(f"dim_{kind}", "star", ("load_hub_codes", "load_sat_codes"),
                          lambda kind=kind: star.code_dimension(kind), ("star", f"dim:{kind}")))
    steps.append(Step("dim_taxpayer", "star", ("load_hub_taxpayer", "load_sat_taxpayer"), star.dim_taxpayer,
                      ("star", "dim:taxpayer")))
    steps.append(Step("dim_officer", "star", ("load_hub_officer", "load_sat_officer"), star.dim_officer,
                      ("star", "dim:officer")))
    steps.append(Step("dim_payment_method", "star", ("load_sat_payment",), star.dim_payment_method,
                      ("star", "dim:payment_method")))
    steps.append(Step("dim_status", "star", ("load_sat_declaration", "load_sat_annual_declaration", "load_sat_payment"),
                      star.dim_status, ("star", "dim:status")))
    fact_deps = ("dim_taxpayer", "dim_category", "dim_status", "load_sat_declaration", "load_hub_declaration",
                 "load_sat_taxpayer", "stage_full_extract.monthly_declaration")
    steps.append(Step("fact_monthly_declaration", "star", fact_deps,
                      lambda: star.fact_monthly_declaration(snapshot), snapshot=True))
    steps.append(Step("fact_payment", "star", ("dim_taxpayer", "dim_payment_method", "dim_status", "load_sat_payment",
                                               "stage_full_extract.tax_payment", "stage_full_extract.monthly_declaration"),
                      lambda: star.fact_payment(snapshot), snapshot=True))
    steps.append(Step("fact_monthly_snapshot", "star", ("dim_taxpayer", "monthly_metrics"),
                      lambda: star.fact_monthly_snapshot(snapshot), snapshot=True))
    steps.append(Step("fact_declaration_lifecycle", "star", ("dim_taxpayer", "dim_status", "load_sat_declaration",
                                                             "load_hub_declaration"),
                      lambda: star.fact_declaration_lifecycle(snapshot), snapshot=True))
    return steps


def with_inputs(steps: list[Step], names: set[str]) -> list[Step]:
    """The steps of the given names and all steps that they depend on."""
    by_name, wanted, open_names = {s.name: s for s in steps}, set(), set(names)
    while open_names:
        wanted |= open_names
        open_names = {d for name in open_names for d in by_name[name].deps} - wanted
    return [s for s in steps if s.name in wanted]


def _repoint(v: Vault, star: Star, key: tuple[str, str] | None, df: DataFrame) -> None:
    if key is None:
        return
    owner, k = key
    if owner == "source":
        v.overrides[k] = df
    elif owner == "vault":
        v._cache[k] = df
    else:
        star._cache[k] = df


@dataclass
class LoadResult:
    ledger: DataFrame
    batch_id: int
    status: str
    verdict: str
    failed: list[str]
    skipped: list[str]


def run_steps(store: TableStore, steps: list[Step], v: Vault, star: Star, log: RunLog, run: str, snapshot,
              parallel: int = STEP_PARALLELISM) -> tuple[list[str], list[str]]:
    """Run the steps in dependency order; steps whose inputs are all written run side by side.

    Independent steps (the hubs, the links, the satellites, the dimensions) are small jobs each, so
    submitting them together keeps the executors busy instead of waiting on one step at a time.
    A step that ``run`` has completed before is skipped, and a failed step stops every step that depends on it.
    """
    failed: list[str] = []
    blocked: list[str] = []
    bad: set[str] = set()
    done: set[str] = set()
    names = {s.name for s in steps}
    lock = threading.Lock()

    def now():
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run_one(step: Step) -> bool:
        start = now()
        try:
            df = step.build()
            part = time_part(snapshot)
            written = store.replace_parts(step.name, df, F.lit(part), [part]) if step.snapshot else store.write(step.name, df)
            _repoint(v, star, step.cache_key, written)
            rows = written.count()
            store.mark(f"{run}/{step.name}")
            store.drop_replaced(step.name)
            with lock:
                log.step(step.name, "Success", start, now(), rows)
            return True
        except Exception as exc:  # a failed step is logged and stops its dependants
            msg = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}"
            with lock:
                log.step(step.name, "Failed", start, now(), 0, msg)
            return False

    pending = list(steps)
    while pending:
        ready = [s for s in pending if all(d in done or d in bad or d not in names for d in s.deps)]
        ready_names = {s.name for s in ready}
        pending = [s for s in pending if s.name not in ready_names]
        to_run = []
        for step in ready:
            if store.exists(f"{run}/{step.name}"):
                _repoint(v, star, step.cache_key, store.read(step.name, [time_part(snapshot)] if step.snapshot else None))
                done.add(step.name)
            elif any(d in bad for d in step.deps):
                bad.add(step.name)
                blocked.append(step.name)
                log.step(step.name, "Skipped", now(), now(), 0)
            else:
                to_run.append(step)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            outcomes = list(pool.map(run_one, to_run))
        for step, ok in zip(to_run, outcomes):
            if ok:
                done.add(step.name)
            else:
                bad.add(step.name)
                failed.append(step.name)
    return failed, blocked


def ledger_frame(store: TableStore, steps: list[Step]) -> DataFrame:
    parts = [store.read(s.name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(s.layer).alias("layer"), F.lit(s.name).alias("table_name"), "row_count")
             for s in steps if store.has(s.name)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_full_load(spark: SparkSession, source_dir: str | None, warehouse: str, load_ts=DEFAULT_LOAD_TS,
                  snapshot=DEFAULT_SNAPSHOT, batch_id: int = DEFAULT_BATCH_ID, landed_until=None, tables: set[str] | None = None,
                  sources: dict[str, DataFrame] | None = None, content: str = "", warnings: dict[str, str] | None = None,
                  store: TableStore | None = None) -> LoadResult:
    """Run (or resume) the full load into ``warehouse``, of all source rows or of those landed by ``landed_until``.

    ``tables`` limits the load to some tables and their inputs. ``sources`` replaces the feeds; ``content`` then tells one
    content from another, so that changed rows make a new run. ``warnings`` (source to message) go to the error log.
    Loads that share a ``store`` of the warehouse keep only the last of the tables that they replace.
    """
    store = store or TableStore(spark, warehouse)
    v = Vault(spark, source_dir, load_ts, sources)
    if landed_until is not None:
        v.overrides = {t: v.table(t).where(F.col("landed_at") <= ts(landed_until)) for t in SOURCE_TABLES}
    star = Star(v, batch_id, store)
    steps = full_load_steps(v, star, load_ts, snapshot, batch_id)
    if tables is not None:
        steps = with_inputs(steps, tables)
    known_by = [str(x) for x in (load_ts, snapshot, batch_id, landed_until)] + ([content] if content else [])
    run = "runs/" + hashlib.sha256(repr(known_by).encode()).hexdigest()[:16]
    log = RunLog(store, _next_batch_id(store), "full_reload", "FULL")
    for source, message in (warnings or {}).items():
        log.warn(source, message)
    with brief_shuffles(spark):
        failed, blocked = run_steps(store, steps, v, star, log, run, snapshot)
    status = "Failed" if failed else "Success"
    rows = ledger_frame(store, steps).collect()  # one for each table
    verdict = log.close(status, sum(r["row_count"] == 0 for r in rows))
    ledger = spark.createDataFrame(rows, "layer string, table_name string, row_count long")
    return LoadResult(ledger, log.batch_id, status, verdict, failed, blocked)


def full_load_run(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS, snapshot=DEFAULT_SNAPSHOT,
                  warehouse: str | None = None) -> DataFrame:
    """Full load of every layer; returns the per-table row ledger (layer, table_name, row_count).

    The warehouse defaults to a folder under the cluster's shared checkpoint location keyed by the
    source folder and parameters, so a rerun resumes the same run and skips completed tables.
    """
    wh = warehouse or run_dir(spark, "full_load", source_dir, load_ts, snapshot)
    return run_full_load(spark, source_dir, wh, load_ts, snapshot).ledger


#: Tables that keep rows of every snapshot, with the amount that sums them up.
SNAPSHOT_TABLES = {
    "pit_taxpayer": None, "pit_declaration": None, "pit_payment": None, "bridge_taxpayer_owner": None,
    "compliance_score": None, "monthly_metrics": "total_gross", "fact_monthly_declaration": "gross_revenue",
    "fact_payment": "payment_amount", "fact_monthly_snapshot": "total_gross_revenue", "fact_declaration_lifecycle": None}
YEARLY = tuple(f"{year}-01-01 00:00:00" for year in (2022, 2023, 2024, 2025))


def snapshot_load_series(spark: SparkSession, source_dir: str, snapshots=YEARLY, load_ts=DEFAULT_LOAD_TS,
                         warehouse: str | None = None) -> DataFrame:
    """Load everything landed by each snapshot in turn into one warehouse that keeps the rows of all snapshots.

    Returns rows and amounts of each snapshot and table, as stored after the last load. Without a ``warehouse`` a new
    folder in the shared folder is used; with one, loads that it completed before are skipped.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "snapshot_load_series", source_dir, uuid.uuid4()))
    for snapshot in snapshots:
        done = run_full_load(spark, source_dir, store.root, load_ts, snapshot, landed_until=snapshot, store=store)
        if done.failed:
            raise RuntimeError(f"the load of {snapshot} failed in {', '.join(done.failed)}; its error log tells why")
    return reduce(DataFrame.unionByName, [
        store.read(table, [time_part(snapshot)]).agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.sum(amount) if amount else F.lit(None)).cast("decimal(28,2)").alias("amount"))
        .select(ts(snapshot).alias("snapshot_date"), F.lit(table).alias("table_name"), "row_count", "amount")
        for snapshot in snapshots for table, amount in SNAPSHOT_TABLES.items()])
