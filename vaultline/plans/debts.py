"""What taxpayers owe, and how long their declarations wait in each status."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.columns import trimmed_upper, ts
from vaultline.operators.current import newest_values
from vaultline.session import written_once
from vaultline.sources.tables import Sources

MIDYEAR = "2024-07-01 00:00:00"
_MONEY = "decimal(28,2)"


def settle(debts: DataFrame, credit: DataFrame) -> DataFrame:
    """Adds ``credited``: what each debt gets when a taxpayer's credit pays its debts one after another.

    ``debts`` holds taxpayer_id, due_date, kind, declaration_id and ``debt``; the earliest due come first. ``credit`` holds
    taxpayer_id and ``credit``. Sums over whole months come first, so that no task sees all debts of a taxpayer.
    """
    month = F.coalesce(F.trunc("due_date", "month"), F.lit("0001-01-01").cast("date"))
    debts = debts.withColumn("_month", month)
    earlier = Window.partitionBy("taxpayer_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = debts.groupBy("taxpayer_id", "_month").agg(F.sum("debt").alias("_debt")).join(credit, "taxpayer_id")
    months = months.select("taxpayer_id", "_month", (F.col("credit") - F.coalesce(F.sum("_debt").over(earlier), F.lit(0))).alias("_left"))
    before = Window.partitionBy("taxpayer_id", "_month").orderBy("due_date", "kind", "declaration_id").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("_left") - F.coalesce(F.sum("debt").over(before), F.lit(0))
    part = F.greatest(F.least(F.coalesce(left, F.lit(0)), F.col("debt")), F.lit(0))
    return (debts.join(months.where("_left > 0"), ["taxpayer_id", "_month"], "left")
            .withColumn("credited", part.cast(_MONEY)).drop("_month", "_left"))


def balances(monthly: DataFrame, annual: DataFrame, payments: DataFrame, snapshot) -> DataFrame:
    """Unpaid declarations at ``snapshot``, from the rows of both kinds of declarations and of payments."""
    def at_snapshot(rows: DataFrame, key: str, *columns: str) -> DataFrame:
        known = rows.select(key, "updated_date", "landed_at", *columns).where(F.col("updated_date") <= ts(snapshot))
        return newest_values(known.dropna(subset=[key]), [key])

    declarations = reduce(DataFrame.unionByName, [
        at_snapshot(rows, key, "taxpayer_id", "due_date", "total_amount").select(
            F.lit(kind).alias("kind"), F.col(key).alias("declaration_id"), "taxpayer_id", "due_date", "total_amount")
        for kind, rows, key in (("annual", annual, "annual_declaration_id"), ("monthly", monthly, "declaration_id"))])
    monthly_id, annual_id = F.col("declaration_id"), F.col("annual_declaration_id")
    received = (at_snapshot(payments, "payment_id", "taxpayer_id", "declaration_id", "annual_declaration_id", "payment_amount", "status")
                .where((F.col("payment_amount") > 0) & (trimmed_upper("status") == "COMPLETED"))
                .groupBy(F.when(monthly_id.isNotNull(), "monthly").when(annual_id.isNotNull(), "annual").alias("kind"),
                         F.coalesce(monthly_id, annual_id).alias("declaration_id"), F.col("taxpayer_id").alias("payer"))
                .agg(F.sum("payment_amount").cast(_MONEY).alias("paid")))
    # One row for each declaration and payer; payments without a known declaration stand alone.
    declarations, received = written_once(declarations), written_once(received)
    key = ["kind", "declaration_id"]
    advance = received.join(declarations.select(*key), key, "left_anti").select(F.col("payer").alias("taxpayer_id"), F.col("paid").alias("credit"))
    paid = received.groupBy(*key).agg(F.sum("paid").cast(_MONEY).alias("paid"))
    known = declarations.join(paid, key, "left").withColumn("paid", F.coalesce("paid", F.lit(0).cast(_MONEY)))
    excess = known.select("taxpayer_id", (F.col("paid") - F.greatest("total_amount", F.lit(0))).cast(_MONEY).alias("credit")).where(
        "total_amount is not null and credit > 0")
    credit = advance.unionByName(excess).groupBy("taxpayer_id").agg(F.sum("credit").alias("credit"))
    debts = known.withColumn("debt", F.col("total_amount") - F.col("paid")).where("debt > 0")
    return settle(debts, credit).where("debt > credited").select(
        *key, "taxpayer_id", "due_date", F.datediff(ts(snapshot).cast("date"), "due_date").alias("days_overdue"), "total_amount",
        "paid", "credited", (F.col("debt") - F.col("credited")).cast(_MONEY).alias("open_amount"))


def open_tax_balances(spark: SparkSession, source_dir: str, snapshot=MIDYEAR) -> DataFrame:
    """Every declaration with an amount still open at ``snapshot``, and its age.

    Only completed payments count. What a taxpayer paid in advance or in excess settles its oldest debts first. A
    declaration without a total owes nothing and gives no credit.
    """
    source = Sources(spark, source_dir)
    return balances(source.monthly_declaration, source.annual_declaration, source.tax_payment, snapshot)


def same(left: str, right: str, columns: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """Per group, the count, the exact median and the largest of a whole-number ``value``, however large a group is.

    Counts by ranges of ``width`` tell which ranges hold the middle values; only their rows are put in order.
    """
    each = rows.groupBy(*keys, F.floor(F.col(value) / width).alias("range"), value).agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*keys).orderBy("range")
    ranges = each.groupBy(*keys, "range").agg(F.sum("n").alias("n"), F.max(value).alias("largest")).select(
        *keys, "range", "largest", (F.sum("n").over(in_order) - F.col("n")).alias("before"), F.sum("n").over(in_order).alias("upto"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("count"))
    low, high = F.floor((F.col("count") + 1) / 2), F.floor(F.col("count") / 2) + 1
    totals = ranges.groupBy(*keys).agg(F.max("count").alias("count"), F.max("largest").alias("largest"))
    middle = ranges.where((F.col("before") < high) & (F.col("upto") >= low))
    within = Window.partitionBy(*[F.col(f"m.{k}") for k in keys], F.col("m.range")).orderBy(F.col(f"e.{value}"))
    placed = each.alias("e").join(middle.alias("m"), same("e", "m", [*keys, "range"])).select(
        *[F.col(f"m.{k}").alias(k) for k in keys], F.col(f"e.{value}").alias(value), "count",
        (F.col("before") + F.sum("e.n").over(within)).alias("upto"))
    medians = placed.groupBy(*keys).agg(((F.min(F.when(F.col("upto") >= low, F.col(value)))
                                          + F.min(F.when(F.col("upto") >= high, F.col(value)))) / 2).alias("median"))
    return totals.alias("t").join(medians.alias("m"), same("t", "m", keys)).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], "count", "median", "largest")


def status_stays(declarations: DataFrame, officers: DataFrame, as_of) -> DataFrame:
    """Each stay of a declaration in one status: department, status, next_status and its length in microseconds."""
    def changes(rows: DataFrame, key: str, *columns: str) -> DataFrame:
        known = rows.select(key, "updated_date", "landed_at", *columns).where(F.col("updated_date") <= ts(as_of))
        return newest_values(known.dropna(subset=[key]), [key, "updated_date"], ("landed_at",))

    record = Window.partitionBy("declaration_id")
    in_time = record.orderBy("updated_date")
    rows = changes(declarations, "declaration_id", "status", "officer_id").select(
        "declaration_id", F.col("updated_date").alias("start"), F.coalesce(trimmed_upper("status"), F.lit("UNKNOWN")).alias("status"),
        F.max_by("officer_id", "updated_date").over(record).alias("officer_id"), F.lag(
            F.coalesce(trimmed_upper("status"), F.lit("UNKNOWN"))).over(in_time).alias("before"))
    in_time = record.orderBy("start")
    stays = rows.where(~F.col("before").eqNullSafe(F.col("status"))).select(
        "officer_id", "start", "status", F.lead("status").over(in_time).alias("next_status"),
        (F.unix_micros(F.coalesce(F.lead("start").over(in_time), ts(as_of))) - F.unix_micros("start")).alias("length"))
    # An officer's few changes travel as one list, so each stay meets its officer once.
    posts = changes(officers, "officer_id", "department").groupBy("officer_id").agg(F.array_sort(F.collect_list(
        F.struct("updated_date", trimmed_upper("department").alias("department")))).alias("posts"))
    held = F.filter("posts", lambda p: p["updated_date"] <= F.col("start"))
    post = F.when(F.size(held) > 0, F.element_at(held, -1)).when(F.size("posts") > 0, F.element_at("posts", 1))
    return stays.join(posts, "officer_id", "left").select(post["department"].alias("department"), "status", "next_status", "length")


def declaration_processing_times(spark: SparkSession, source_dir: str, as_of=MIDYEAR) -> DataFrame:
    """How long monthly declarations stay in a status before the next one, per department of the officer in charge.

    A stay that is still open at ``as_of`` counts up to then and has no next status.
    """
    source, day = Sources(spark, source_dir), 86_400_000_000
    stays = written_once(status_stays(source.monthly_declaration, source.tax_officer, as_of))
    found = exact_medians(stays, ["department", "status", "next_status"], "length", day // 24)
    return found.select("department", "status", "next_status", F.col("count").alias("stays"),
                        (F.col("median") / day).alias("median_days"), (F.col("largest") / day).alias("longest_days"))
