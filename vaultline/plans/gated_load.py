"""Loads behind a gate: rows that break a source rule, or lack a parent, never reach the vault."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.loads import run_full_load
from vaultline.plans.model import CODE_KINDS, DEFAULT_BATCH_ID, DEFAULT_LOAD_TS, DEFAULT_SNAPSHOT, Vault, code_rows
from vaultline.session import run_dir
from vaultline.sources import staging
from vaultline.sources.schemas import ETL_ERROR_LOG
from vaultline.sources.store import TableStore
from vaultline.sources.tables import Sources


def declaration_outcomes(rows: DataFrame) -> DataFrame:
    """What became of each declaration, from its rows with their sorted ``reasons`` (empty: accepted).

    A declaration is "held" when no row was accepted, "outdated" when its newest rows are held back and the vault
    keeps an older state, "recovered" when a held row was followed by a good one, and else "loaded".
    """
    accepted = F.size("reasons") == 0
    # Rows tied on both times count as newest together, so their reasons are joined first.
    moments = rows.groupBy("declaration_id", "updated_date", "landed_at").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~accepted).alias("held"),
        F.max(F.when(accepted, F.col("updated_date"))).alias("accepted_at"), F.count_if(accepted).alias("good"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"))
    out = moments.groupBy("declaration_id").agg(
        F.sum("n").alias("rows_in"), F.sum("held").alias("rows_held"), F.max("accepted_at").alias("last_accepted"),
        F.sum("good").alias("_good"), F.max(F.struct("updated_date", "landed_at", "reasons")).alias("_newest"))
    open_reasons = F.col("_newest.reasons")
    outcome = (F.when(F.col("_good") == 0, "held").when(F.size(open_reasons) > 0, "outdated")
               .when(F.col("rows_held") > 0, "recovered").otherwise("loaded"))
    return out.select("declaration_id", "rows_in", "rows_held", "last_accepted", open_reasons.alias("open_reasons"),
                      outcome.alias("outcome"))


def gated_declaration_load(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                           batch_id: int = DEFAULT_BATCH_ID, warehouse: str | None = None) -> DataFrame:
    """Load the accepted declaration rows, keep the others in quarantine, and tell the outcome of each declaration.

    Writes quarantine, staging, hub, satellite and a warning with the held count to ``warehouse``, by default a new
    folder in the shared folder. Running again replaces the tables by equal ones and logs its own warning.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "gated_declaration_load", source_dir, uuid.uuid4()))
    source = Sources(spark, source_dir).monthly_declaration
    accepted, held = staging.split_declarations(source)
    quarantined = store.write("quarantine.monthly_declaration", held)
    staged = store.write("staging.monthly_declaration", staging.stage_full(accepted, "monthly_declaration", load_ts))
    vault = Vault(spark, None, load_ts, sources={"monthly_declaration": staged})
    store.write("load_hub_declaration", vault.hub("declaration"))
    store.write("load_sat_declaration", vault.sat("declaration"))
    count = quarantined.count()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    first = 1 + (store.read("etl_error_log").agg(F.max("error_id")).first()[0] or 0 if store.has("etl_error_log") else 0)
    warning = [(first, batch_id, None, now, "Low", "gated_declaration_load", f"{count} declaration rows held back", None,
                False, None, None, None)] if count else []
    store.append("etl_error_log", spark.createDataFrame(warning, ETL_ERROR_LOG))
    return declaration_outcomes(staging.with_rule_breaks(source))


#: Columns that name a parent, with the table (or the kind of code) and the column that hold it; parents come first.
PARENTS = {
    "tax_code": {}, "tax_officer": {},
    "taxpayer": {"category_id": ("category", "code_id"), "structure_id": ("structure", "code_id")},
    "taxpayer_owner": {"taxpayer_id": ("taxpayer", "taxpayer_id")},
    "monthly_declaration": {"taxpayer_id": ("taxpayer", "taxpayer_id"), "officer_id": ("tax_officer", "officer_id")},
    "annual_declaration": {"taxpayer_id": ("taxpayer", "taxpayer_id"), "officer_id": ("tax_officer", "officer_id")},
    "tax_payment": {"taxpayer_id": ("taxpayer", "taxpayer_id"), "declaration_id": ("monthly_declaration", "declaration_id"),
                    "annual_declaration_id": ("annual_declaration", "annual_declaration_id")}}


def gate(store: TableStore, source: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Judge the rows of every source table and return the accepted ones; ``quarantine`` keeps the others with reasons.

    Tables come after their parents, so a row is held if all rows of a parent are, however far up the cause lies.
    """
    accepted, held = {}, []
    for table, parents in PARENTS.items():
        rows, columns, breaks = source[table], source[table].columns, staging.rule_breaks(table)
        missing = F.lit(False)
        for column, (parent, key) in parents.items():
            codes = parent in CODE_KINDS
            known = code_rows(accepted["tax_code"]).where(F.col("hub") == parent) if codes else accepted[parent]
            found = f"_{column}"
            rows = rows.join(known.select(F.col(key).alias(found)).distinct(), F.col(column) == F.col(found), "left")
            missing |= F.col(column).isNotNull() & F.col(found).isNull()
        judged = rows.select(*columns, staging.reasons([*breaks, ("missing_parent", missing)]).alias("reasons"))
        store.write(f"gate.{table}", judged, F.when(F.size("reasons") == 0, "accepted").otherwise("held"), together=True)
        accepted[table] = store.read(f"gate.{table}", ["accepted"]).drop("reasons")
        held.append(store.read(f"gate.{table}", ["held"]).select(
            F.lit(table).alias("table_name"), F.col(columns[0] if table != "tax_code" else "code_id").cast("long").alias("record_id"),
            "updated_date", "landed_at", "reasons"))
    store.write("quarantine", reduce(DataFrame.unionByName, held), F.col("table_name"))
    return accepted


def gated_full_load(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS, snapshot=DEFAULT_SNAPSHOT,
                    warehouse: str | None = None) -> DataFrame:
    """Full load of accepted rows only; returns every row held back, with the rules that it breaks.

    The number of held rows of each table goes to the error log as a warning. Every run judges all source rows anew, so a
    row is loaded once its parent is accepted. A run over unchanged rows into the same ``warehouse`` loads nothing.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "gated_full_load", source_dir, uuid.uuid4()))
    accepted = gate(store, {t: Sources(spark, source_dir)[t] for t in PARENTS})
    quarantine = store.read("quarantine")
    held = {r["table_name"]: f"{r['count']} rows held back" for r in quarantine.groupBy("table_name").count().collect()}
    content = [tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first())
               for rows in accepted.values()]
    done = run_full_load(spark, None, store.root, load_ts, snapshot, sources=accepted, content=repr(content), warnings=held)
    if done.failed:
        raise RuntimeError(f"the load failed in {', '.join(done.failed)}; the error log in {store.root} tells why")
    return quarantine


def revenue_by_category(declarations: DataFrame, links: DataFrame, taxpayers: DataFrame) -> DataFrame:
    """Declared revenue and tax per year and category: the one held when filing beside today's.

    Takes the declaration satellite, its links to taxpayers and the taxpayer satellite.
    """
    current = declarations.where("end_date is null").select(
        F.col("hk").alias("declaration_hk"), "declaration_year", "declaration_date", "gross_revenue", "tax_amount")
    # A taxpayer's few versions travel as one list, so each declaration meets its taxpayer once.
    versions = taxpayers.groupBy(F.col("hk").alias("taxpayer_hk")).agg(
        F.array_sort(F.collect_list(F.struct("load_date", "category_id"))).alias("versions"))
    filed = F.col("declaration_date").cast("timestamp")
    past = F.filter("versions", lambda v: v["load_date"] <= filed)
    then = F.when(F.size(past) > 0, F.element_at(past, -1)).otherwise(F.element_at("versions", 1))
    sides = F.array(F.struct(F.lit(True).alias("past"), then["category_id"].alias("category_id")),
                    F.struct(F.lit(False).alias("past"), F.element_at("versions", -1)["category_id"].alias("category_id")))
    rows = (current.join(links.select("declaration_hk", "taxpayer_hk"), "declaration_hk").join(versions, "taxpayer_hk")
            .select("declaration_year", "gross_revenue", "tax_amount", F.explode(sides).alias("side"))
            .select("declaration_year", "side.category_id", "side.past", "gross_revenue", "tax_amount"))

    def total(column: str, past: bool):
        return F.coalesce(F.sum(F.when(F.col("past") == past, F.col(column))), F.lit(0)).cast("decimal(28,2)")

    columns = []
    for suffix, past in (("then", True), ("now", False)):
        columns += [F.count_if(F.col("past") == past).alias(f"declarations_{suffix}"),
                    total("gross_revenue", past).alias(f"gross_{suffix}"), total("tax_amount", past).alias(f"tax_{suffix}")]
    return rows.groupBy("declaration_year", "category_id").agg(*columns)


def category_revenue_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Revenue and tax per year and taxpayer category, then and now, answered from stored vault tables.

    ``warehouse`` is a folder that a full load wrote; without one, the three tables needed are loaded into a new
    folder first.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "category_revenue_history", source_dir, uuid.uuid4()))
    if warehouse is None:
        vault = Vault(spark, source_dir)
        store.write("load_sat_declaration", vault.sat("declaration"))
        store.write("load_link_taxpayer_declaration", vault.link("taxpayer_declaration"))
        store.write("load_sat_taxpayer", vault.sat("taxpayer"))
    return revenue_by_category(*[store.read(name) for name in (
        "load_sat_declaration", "load_link_taxpayer_declaration", "load_sat_taxpayer")])
