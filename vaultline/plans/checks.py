"""Data-quality and reconciliation checks over the sources and the loaded vault and star.

Every check is a handful of one-pass aggregates unioned into a small report; nothing is counted on
the Spark driver to decide control flow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import PySparkException

from vaultline.functions.columns import trimmed_upper
from vaultline.operators.current import RECORD_KEYS, record_key_columns
from vaultline.plans.model import ALL_HUBS, CODE_KINDS, DEFAULT_LOAD_TS, DEFAULT_SNAPSHOT, HUBS, Vault, code_rows
from vaultline.functions.hashing import canon
from vaultline.plans.star import Star
from vaultline.session import run_dir
from vaultline.sources.schemas import SOURCE_TABLES
from vaultline.sources.store import TableStore


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _verdict(ok) -> F.Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _hub_frame(v: Vault, hub: str) -> DataFrame:
    return v.hub(hub)


def _sat_frame(v: Vault, hub: str) -> DataFrame:
    if hub in CODE_KINDS:
        return v.sat("codes").where(F.col("hub") == hub).drop("hub")
    return v.sat(hub)


def _staged_keys(v: Vault, hub: str) -> DataFrame:
    if hub in CODE_KINDS:
        src, key = code_rows(v.table("tax_code")).where(F.col("hub") == hub), "code_id"
    else:
        src, key = v.table(HUBS[hub].table), HUBS[hub].key
    bk = canon(key)
    return src.select(bk.alias("bk")).where(F.col("bk").isNotNull() & (F.col("bk") != ""))


def hub_staging_reconciliation(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Each hub holds exactly one row per distinct canonical business key of its staged source."""
    v = Vault(spark, source_dir, load_ts)
    rows = []
    for hub in ALL_HUBS:
        staged = _staged_keys(v, hub).agg(F.countDistinct("bk").alias("staged_keys"))
        loaded = _hub_frame(v, hub).agg(F.count(F.lit(1)).alias("hub_rows"))
        rows.append(staged.crossJoin(loaded).select(F.lit(hub).alias("hub"), "staged_keys", "hub_rows"))
    return _union(rows).withColumn("result", _verdict(F.col("staged_keys") == F.col("hub_rows")))


def satellite_hub_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hub key has exactly one current satellite version.

    Hub keys and versions lie together by business key as they are built, so they meet without another shuffle.
    """
    v = Vault(spark, source_dir)
    rows = []
    for hub in ALL_HUBS:
        versions = v.versions("codes").where(F.col("hub") == hub) if hub in CODE_KINDS else v.versions(hub)
        current = versions.groupBy(*(["hub"] if hub in CODE_KINDS else []), "business_key").agg(
            F.count_if(F.col("end_date").isNull()).alias("n"))
        keys = _hub_frame(v, hub).select("business_key", F.lit(True).alias("in_hub"))
        rows.append(keys.join(current, "business_key", "full").agg(
            F.count("in_hub").alias("hub_rows"), F.coalesce(F.sum("n"), F.lit(0)).alias("current_rows"),
            F.count_if(F.col("in_hub") & (F.coalesce("n", F.lit(0)) == 0)).alias("keys_without_current")).select(
            F.lit(hub).alias("satellite"), "hub_rows", "current_rows", "keys_without_current"))
    out = _union(rows)
    return out.withColumn("result", _verdict((F.col("current_rows") == F.col("hub_rows"))
                                             & (F.col("keys_without_current") == 0)))


def dimension_hub_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension sizes against their hubs: all rows of type 1, current rows of type 2."""
    v = Vault(spark, source_dir)
    star = Star(v)
    pairs = [(k, star.code_dimension(k), v.hub(k)) for k in CODE_KINDS]
    pairs += [("taxpayer", star.dim_taxpayer().where("is_current"), v.hub("taxpayer")),
              ("officer", star.dim_officer().where("is_current"), v.hub("officer"))]
    rows = [d.agg(F.count(F.lit(1)).alias("dim_rows")).crossJoin(h.agg(F.count(F.lit(1)).alias("hub_rows")))
            .select(F.lit(name).alias("dimension"), "dim_rows", "hub_rows") for name, d, h in pairs]
    return _union(rows).withColumn("result", _verdict(F.col("dim_rows") == F.col("hub_rows")))


FACT_KEYS = (("fact_monthly_declaration", ("taxpayer_sk", "category_sk", "status_sk")),
             ("fact_payment", ("taxpayer_sk", "payment_method_sk", "status_sk")),
             ("fact_monthly_snapshot", ("taxpayer_sk",)),
             ("fact_declaration_lifecycle", ("taxpayer_sk", "status_sk")))


def fact_key_checks_frame(facts: dict[str, DataFrame]) -> DataFrame:
    """One row for each key column; all columns of a fact are counted in one pass."""
    rows = []
    for fact, keys in FACT_KEYS:
        agg = facts[fact].agg(F.count(F.lit(1)).alias("fact_rows"), *[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
        empty = F.lit("WARN") if fact == "fact_monthly_snapshot" else F.lit("FAIL")
        each = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("null_keys")) for k in keys])
        rows.append(agg.select("fact_rows", F.inline(each)).select(
            F.lit(fact).alias("fact"), "key_column", "fact_rows", "null_keys",
            F.when(F.col("fact_rows") == 0, empty).otherwise(F.lit("PASS")).alias("result")))
    return _union(rows)


def fact_key_checks(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Per fact and surrogate-key column: rows, NULL keys and an emptiness verdict."""
    star = Star(Vault(spark, source_dir, keep=True))
    facts = {"fact_monthly_declaration": star.fact_monthly_declaration(snapshot),
             "fact_payment": star.fact_payment(snapshot),
             "fact_monthly_snapshot": star.fact_monthly_snapshot(snapshot),
             "fact_declaration_lifecycle": star.fact_declaration_lifecycle(snapshot)}
    return fact_key_checks_frame(facts)


ORPHAN_RELATIONSHIPS = (
    ("taxpayer_owner", "taxpayer_id", "taxpayer", "taxpayer_id"),
    ("monthly_declaration", "taxpayer_id", "taxpayer", "taxpayer_id"),
    ("annual_declaration", "taxpayer_id", "taxpayer", "taxpayer_id"),
    ("tax_payment", "taxpayer_id", "taxpayer", "taxpayer_id"),
    ("tax_payment", "declaration_id", "monthly_declaration", "declaration_id"),
    ("tax_payment", "annual_declaration_id", "annual_declaration", "annual_declaration_id"),
    ("monthly_declaration", "officer_id", "tax_officer", "officer_id"),
)


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current child rows whose non-null parent reference matches no parent row.

    References and parents of all relationships meet in one shuffle, each id once with its counts.
    """
    v = Vault(spark, source_dir)
    names = [f"{child}.{column}" for child, column, _, _ in ORPHAN_RELATIONSHIPS]
    tagged = []
    for table in dict.fromkeys(child for child, *_ in ORPHAN_RELATIONSHIPS):
        own = [(i, column, parent) for i, (child, column, parent, _) in enumerate(ORPHAN_RELATIONSHIPS) if child == table]
        references = F.array(*[F.struct(F.lit(parent).alias("parent"), F.col(column).cast("long").alias("id"), F.lit(i).alias("from"))
                               for i, column, parent in own])
        tagged.append(v.current_source(table, *[column for _, column, _ in own]).select(F.inline(references)))
    for parent, key in dict.fromkeys((parent, key) for *_, parent, key in ORPHAN_RELATIONSHIPS):
        tagged.append(v.table(parent).select(F.lit(parent).alias("parent"), F.col(key).cast("long").alias("id"), F.lit(-1).alias("from")))
    each = _union(tagged).where("id is not null").groupBy("parent", "id").agg(
        F.bool_or(F.col("from") == -1).alias("known"), *[F.count_if(F.col("from") == i).alias(f"n{i}") for i in range(len(names))])
    found = each.where(~F.col("known")).agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(len(names))])
    return found.select(F.inline(F.array(*[F.struct(F.lit(name).alias("relationship"), F.col(f"n{i}").alias("orphans"))
                                           for i, name in enumerate(names)])))


CRITICAL_COLUMNS = (("taxpayer", ("tax_id", "legal_business_name", "category_id")),
                    ("taxpayer_owner", ("taxpayer_id", "ownership_percentage")),
                    ("monthly_declaration", ("taxpayer_id", "status", "total_amount")),
                    ("tax_payment", ("taxpayer_id", "payment_amount", "payment_method")))


def critical_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the columns the vault and star depend on, over current rows (one pass per table)."""
    v = Vault(spark, source_dir)
    rows = []
    for table, cols in CRITICAL_COLUMNS:
        agg = v.current_source(table, *cols).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{table}.{c}', `{c}`" for c in cols)
        rows.append(agg.select(F.expr(f"stack({len(cols)}, {stack}) AS (column_name, null_count)")))
    return _union(rows)


def key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source feed: rows, distinct keys, exact repeats and key-time collisions (rows sharing key
    and change time but differing in more than their landing time)."""
    v = Vault(spark, source_dir)
    rows = []
    for table in SOURCE_TABLES:
        df = v.table(table)
        keys = record_key_columns(table)
        knames = [f"_k{i}" for i in range(len(keys))]
        keyed = df.select(*keys, *df.columns)
        total = df.agg(F.count(F.lit(1)).alias("total_rows"))
        distinct_keys = keyed.select(*knames).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
        repeats = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("exact_repeats")))
        others = [c for c in df.columns if c != "landed_at"]
        collisions = (keyed.select(*knames, *others).distinct()
                      .groupBy(*knames, "updated_date").agg(F.count(F.lit(1)).alias("_n"))
                      .agg(F.count_if(F.col("_n") > 1).alias("key_time_collisions")))
        rows.append(total.crossJoin(distinct_keys).crossJoin(repeats).crossJoin(collisions).select(
            F.lit(table).alias("table_name"), "total_rows", "distinct_keys",
            F.col("exact_repeats").cast("bigint").alias("exact_repeats"),
            F.col("key_time_collisions").cast("bigint").alias("key_time_collisions")))
    return _union(rows).withColumn("result", _verdict(F.col("key_time_collisions") == 0))


def satellite_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per satellite: total, current and historic versions and keys with several versions."""
    v = Vault(spark, source_dir)
    rows = []
    for hub in ALL_HUBS:
        per_key = _sat_frame(v, hub).groupBy("hk").agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(F.col("end_date").isNull()).alias("_cur"))
        rows.append(per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("total_versions"),
            F.coalesce(F.sum("_cur"), F.lit(0)).alias("current_versions"),
            F.count_if(F.col("_n") >= 2).alias("multi_version_keys"),
            F.count(F.lit(1)).alias("_keys")).select(
            F.lit(hub).alias("satellite"), F.col("total_versions").cast("bigint"),
            F.col("current_versions").cast("bigint"),
            (F.col("total_versions") - F.col("current_versions")).cast("bigint").alias("historic_versions"),
            "multi_version_keys", _verdict(F.col("current_versions") == F.col("_keys")).alias("result")))
    return _union(rows)


def scd2_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type 2 dimension: current and expired rows and keys with history."""
    star = Star(Vault(spark, source_dir))
    rows = []
    for name, dim, key in (("taxpayer", star.dim_taxpayer(), "tax_id"), ("officer", star.dim_officer(), "officer_code")):
        per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_current").alias("_cur"))
        rows.append(per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum("_cur"), F.lit(0)).cast("bigint").alias("current_rows"),
            F.count_if(F.col("_n") >= 2).alias("keys_with_history"),
            F.count(F.lit(1)).alias("_keys")).select(
            F.lit(name).alias("dimension"), "total_rows", "current_rows",
            (F.col("total_rows") - F.col("current_rows")).alias("expired_rows"), "keys_with_history",
            _verdict(F.col("current_rows") == F.col("_keys")).alias("result")))
    return _union(rows)


_AMOUNT_COLS = ("gross_revenue", "taxable_revenue", "tax_amount", "penalty_amount", "interest_amount", "total_amount")


def _total_mismatch():
    return F.coalesce(F.col("total_amount") != (F.col("tax_amount") + F.col("penalty_amount") + F.col("interest_amount")),
                      F.lit(False))


def _any_negative():
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in _AMOUNT_COLS])


def out_of(c: str, lo, hi) -> F.Column:
    """True when a non-null value lies outside ``[lo, hi]``."""
    return F.coalesce(~F.col(c).between(lo, hi), F.lit(False))


def source_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the source system's integrity rules, counted over current rows."""
    v = Vault(spark, source_dir)
    md = v.current_source("monthly_declaration", "declaration_month", "declaration_year", *_AMOUNT_COLS)
    ad = v.current_source("annual_declaration", "declaration_year", *_AMOUNT_COLS)
    pay = v.current_source("tax_payment", "payment_amount", "declaration_id", "annual_declaration_id")
    own = v.current_source("taxpayer_owner", "ownership_percentage")
    m = md.agg(F.count_if(out_of("declaration_month", 1, 12)).alias("month_range"),
               F.count_if(out_of("declaration_year", 1900, 2100)).alias("_y"),
               F.count_if(_any_negative()).alias("_neg"), F.count_if(_total_mismatch()).alias("_tot"))
    a = ad.agg(F.count_if(out_of("declaration_year", 1900, 2100)).alias("_ay"),
               F.count_if(_any_negative()).alias("_aneg"), F.count_if(_total_mismatch()).alias("_atot"))
    p = pay.agg(F.count_if(F.coalesce(F.col("payment_amount") <= 0, F.lit(False))).alias("payment_not_positive"),
                F.count_if(F.col("declaration_id").isNotNull() & F.col("annual_declaration_id").isNotNull())
                .alias("payment_two_kinds"))
    o = own.agg(F.count_if(out_of("ownership_percentage", 0, 100)).alias("ownership_range"))
    one = m.crossJoin(a).crossJoin(p).crossJoin(o)
    return one.select(F.expr(
        "stack(7, 'month_range', month_range, 'year_range', _y + _ay, 'negative_amount', _neg + _aneg, "
        "'total_mismatch', _tot + _atot, 'payment_not_positive', payment_not_positive, "
        "'payment_two_kinds', payment_two_kinds, 'ownership_range', ownership_range) AS (rule, violations)"))


# Rules shipped with the library, as data: (rule_name, table, condition that must hold, expected
# violations, severity).
DEFAULT_RULES = (
    ("declaration_month_range", "monthly_declaration", "declaration_month BETWEEN 1 AND 12", 0, "High"),
    ("declaration_total_balances", "monthly_declaration",
     "total_amount = tax_amount + coalesce(penalty_amount, 0) + coalesce(interest_amount, 0)", 0, "Medium"),
    ("payment_positive", "tax_payment", "payment_amount > 0", 0, "High"),
    ("payment_one_kind", "tax_payment", "NOT (declaration_id IS NOT NULL AND annual_declaration_id IS NOT NULL)", 0, "Medium"),
    ("taxpayer_has_name", "taxpayer", "legal_business_name IS NOT NULL", 0, "Low"),
    ("owner_share_range", "taxpayer_owner", "ownership_percentage BETWEEN 0 AND 100", 0, "Medium"),
    ("officer_department_known", "tax_officer", "department IS NOT NULL", 5, "Low"),
    ("code_name_trimmed", "tax_code", "code_name = trim(code_name)", 0, "Low"),
    ("annual_status_known", "annual_declaration", "status IS NOT NULL", 0, "Medium"),
)


def violations(rows: DataFrame, conditions: list[str]) -> list[int | None]:
    """How many rows break each condition, counted in one scan; None for a condition that can't be evaluated.

    If the scan fails, each half of the conditions is tried on its own until those at fault stand alone.
    """
    try:
        return list(rows.agg(*[F.count_if(~F.coalesce(F.expr(c), F.lit(False))).alias(f"n{i}") for i, c in enumerate(conditions)]).first())
    except PySparkException:
        half = len(conditions) // 2
        return violations(rows, conditions[:half]) + violations(rows, conditions[half:]) if half else [None]


def evaluate_rules(tables: dict[str, DataFrame], rules) -> DataFrame:
    """Evaluate rules given as data, all rules of a table together. A rule that cannot be evaluated (unknown table or
    invalid condition) reports NULL actual and fails, without stopping the others."""
    spark = next(iter(tables.values())).sparkSession
    rules, actual = list(rules), {}
    for table in {rule[1] for rule in rules} & set(tables):
        own = [i for i, rule in enumerate(rules) if rule[1] == table]
        actual |= zip(own, violations(tables[table], [rules[i][2] for i in own]))
    rows = [(name, severity, int(expected), actual.get(i)) for i, (name, _, _, expected, severity) in enumerate(rules)]
    out = spark.createDataFrame(rows, "rule_name string, severity string, expected_violations long, actual long")
    return out.withColumn("passed", F.coalesce(F.col("actual") <= F.col("expected_violations"), F.lit(False)))


def declarative_rule_checks(spark: SparkSession, source_dir: str, rules=DEFAULT_RULES, warehouse: str | None = None) -> DataFrame:
    """Data-quality rules supplied as data, evaluated against all rows of their table.

    The results are added to the table ``rule_results`` of ``warehouse``, by default that of a folder for this source.
    """
    v = Vault(spark, source_dir)
    results = evaluate_rules({t: v.table(t) for t in SOURCE_TABLES}, rules)
    store = TableStore(spark, warehouse or run_dir(spark, "declarative_rule_checks", source_dir))
    store.append("rule_results", results.withColumn("checked_at", F.current_timestamp()))
    return results
