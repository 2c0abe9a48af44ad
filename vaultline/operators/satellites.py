"""Satellites: insert-only change history per hub key, end-dated by the successor version.

Version rule. Per hash key, rows are ordered by ``updated_date`` then ``landed_at``; a row opens a
version when its hash diff differs from the previous row's (the version then in force). A version's
``load_date`` is its ``updated_date``; of versions sharing a load date only the last stays; the
``end_date`` of a version is the next version's load date, NULL for the current one. Repeats add
nothing, and a return to an earlier value (A, B, A) makes a third version because each row is
compared with the version in force, never with "any hash seen before".

Distributed form. Hashes don't compress, so they are made only where they are needed and never shuffled:

1. ``landed_states`` reduces the landed rows to the distinct states of each key and change time, with the first and last
   landing of each. States of two batches merge with ``merge_states``, which is commutative and idempotent: batches may
   arrive in any order or twice. A satellite built in one batch needs no such states: ``build_satellite`` takes each
   landed row for one, so that every row is shuffled once.
2. ``versions_from_states`` brings the states of a key together and hashes them there. One change point for each key and
   change time remains, with the first state's hash, the last state's hash and attributes, and whether several distinct
   hashes arrived for that instant. A window per key, ordered by load date, keeps a change
   point when it had several hashes or its first hash differs from the previous point's last hash,
   then ends each kept version with ``lead``. The sequence per key is the number of distinct change
   instants of one entity, not the number of landed rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import canon, hash_diff, hash_key

@dataclass(frozen=True)
class SatelliteSpec:
    """What a satellite tracks: the business key of its hub, its attributes, and optional partition
    columns (``hub`` for the shared code satellite)."""
    name: str
    key: str
    attrs: tuple[str, ...]
    order_col: str = "updated_date"
    landed_col: str = "landed_at"
    group_cols: tuple[str, ...] = field(default_factory=tuple)


def satellite_rows(df: DataFrame, spec: SatelliteSpec, hk: Column | None = None) -> DataFrame:
    """Per landed row: hash key, load date, landing time, hash diff and attributes.

    Rows with a NULL change time or a NULL/blank key are dropped.
    """
    key_text = canon(spec.key)
    hk_col = hk if hk is not None else hash_key(spec.key)
    attrs = list(spec.attrs)
    return (df.where(F.col(spec.order_col).isNotNull() & key_text.isNotNull() & (key_text != ""))
            .select(*[F.col(g) for g in spec.group_cols],
                    hk_col.alias("hk"),
                    F.col(spec.order_col).alias("load_date"),
                    F.col(spec.landed_col).alias("landed_at"),
                    hash_diff(df, attrs).alias("hash_diff"),
                    *[F.col(a) for a in attrs]))


def _landed_rows(df: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Landed source rows with their ``business_key`` and ``load_date``, without those that lack either."""
    key = canon(spec.key)
    return (df.where(F.col(spec.order_col).isNotNull() & key.isNotNull() & (key != ""))
            .select(*spec.group_cols, key.alias("business_key"), F.col(spec.order_col).alias("load_date"), *spec.attrs,
                    F.col(spec.landed_col).alias("_landed")))


def landed_keys(df: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """The ``business_key`` of each landed row that ``landed_states`` takes."""
    return _landed_rows(df, spec).select("business_key")


def landed_states(df: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Distinct attributes per ``business_key`` and ``load_date`` of landed source rows, with their landing times.

    Rows with a NULL change time or a NULL/blank key are dropped.
    """
    return (_landed_rows(df, spec).groupBy(*spec.group_cols, "business_key", "load_date", *spec.attrs)
            .agg(F.min("_landed").alias("first_landed"), F.max("_landed").alias("last_landed"),
                 F.bool_or(F.col("_landed").isNull()).alias("unknown_landing")))


def merge_states(stored: DataFrame, landed: DataFrame, spec: SatelliteSpec, together: Column) -> DataFrame:
    """Merge the states of two batches (commutative and idempotent).

    ``together`` follows from the key; rows that agree in it come out side by side.
    """
    both = stored.unionByName(landed).withColumn("_together", together).repartition("_together")
    return both.groupBy("_together", *spec.group_cols, "business_key", "load_date", *spec.attrs).agg(
        F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"),
        F.bool_or("unknown_landing").alias("unknown_landing")).drop("_together")


def versions_from_states(states: DataFrame, spec: SatelliteSpec, together: Column) -> DataFrame:
    """Satellite versions ``(hk, load_date, end_date, hash_diff, attrs...)`` from landed states.

    ``together`` follows from the key; rows that agree in it come out side by side.
    """
    states = states.withColumn("_together", together).repartition("_together")
    return with_hashes(_versions(states, spec, ["_together", *spec.group_cols, "business_key"]), spec)


def _versions(states: DataFrame, spec: SatelliteSpec, keys: list[str]) -> DataFrame:
    """Versions by business key, without hashes, from states that lie together by ``keys`` already.

    Ties on landing time are broken by the hash diff so the result does not depend on row order.
    """
    attrs = list(spec.attrs)
    hashed = states.withColumn("hash_diff", hash_diff(states, attrs))
    # A row without a landing time counts as the first to land.
    first = F.struct(F.when(~F.col("unknown_landing"), F.col("first_landed")), F.col("hash_diff"))
    points = hashed.groupBy(*keys, "load_date").agg(
        F.min_by("hash_diff", first).alias("first_hash"),
        F.max_by(F.struct("hash_diff", *attrs), F.struct("last_landed", "hash_diff")).alias("last"),
        (F.min("hash_diff") != F.max("hash_diff")).alias("multi"))
    w = Window.partitionBy(*keys).orderBy("load_date")
    previous = F.lag("last.hash_diff").over(w)
    opened = (points.withColumn("_prev", previous)
              .where(F.col("_prev").isNull() | F.col("multi") | (F.col("first_hash") != F.col("_prev"))))
    ended = opened.withColumn("end_date", F.lead("load_date").over(w))
    return ended.select(*spec.group_cols, "business_key", "load_date", "end_date", *[F.col(f"last.{a}").alias(a) for a in attrs])


def with_hashes(versions: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Satellite rows from versions by business key. Both hashes follow from the other columns."""
    attrs = list(spec.attrs)
    return versions.select(*spec.group_cols, hash_key("business_key").alias("hk"), "load_date", "end_date",
                           hash_diff(versions, attrs).alias("hash_diff"), *attrs)


def plain_versions(df: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Whole history of a source feed by business key, without hashes; each landed row is shuffled once."""
    keys = [*spec.group_cols, "business_key"]
    landed = F.col("_landed")
    states = _landed_rows(df, spec).repartition(*keys).select(
        *keys, "load_date", *spec.attrs, landed.alias("first_landed"), landed.alias("last_landed"),
        landed.isNull().alias("unknown_landing"))
    return _versions(states, spec, keys)


def build_satellite(df: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Whole-history satellite of a source feed in one batch."""
    return with_hashes(plain_versions(df, spec), spec)


def current_versions(sat: DataFrame) -> DataFrame:
    """The version in force now: NULL end date."""
    return sat.where(F.col("end_date").isNull())


def in_force_at(sat: DataFrame, at) -> DataFrame:
    """Versions in force at ``at``: ``load_date <= at`` and (``end_date`` NULL or ``> at``)."""
    from vaultline.functions.columns import ts
    t = ts(at)
    return sat.where((F.col("load_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t)))


def classify_delta(batch_latest: DataFrame, state_current: DataFrame) -> DataFrame:
    """Label each batch row NEW (no state version), CHANGED (hash differs from the current version)
    or UNCHANGED. Comparison is with the current version only."""
    s = state_current.select("hk", F.col("hash_diff").alias("_state_hash"))
    return (batch_latest.join(s, "hk", "left")
            .withColumn("delta", F.when(F.col("_state_hash").isNull(), "NEW")
                        .when(F.col("_state_hash") != F.col("hash_diff"), "CHANGED")
                        .otherwise("UNCHANGED"))
            .drop("_state_hash"))
