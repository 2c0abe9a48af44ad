"""Removing benchmark passages from training documents.

Words are runs of digits, a-z and characters beyond ASCII, after lower-casing A-Z. Every ten consecutive words of a
benchmark item form a window, and an item of fewer words is one window. A document word that lies inside an
occurrence of a window is hit. All of it runs in built-in expressions on the document's own row.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WIDTH = 10
#: Windows up to which the benchmark travels with the plan as a hash set; more are joined.
MOST_SHARED = 20_000
#: Separates the listed windows and items; no word holds it.
_MARK = "|"


def words(text: Column) -> Column:
    """The words of a text; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def _folded_words(text: Column) -> Column:
    """As ``words``, but folding all letters: quicker on ASCII texts, and equal wherever ``words`` are equal."""
    return F.array_remove(F.split(F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ")),
                                  SEPARATORS), "")


def _runs(of: Column, width: Column | int, step: int = 1) -> Column:
    """All ``width`` consecutive words, or those at every ``step``-th place, joined by blanks."""
    last = F.size(of) - width + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last, F.lit(step)),
                                         lambda i: F.array_join(F.slice(of, i, width), " "))).otherwise(
        F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows with their number of words and the items that hold them; items without words have none."""
    listed = benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("w")).where("size(w) > 0")
    width = F.least(F.size("w"), F.lit(WIDTH))
    return (listed.select("item", width.alias("width"), F.explode(_runs(F.col("w"), width)).alias("window"))
            .groupBy("window", "width").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _probes(rows: list) -> list[tuple[int, int, set[str]]]:
    """Short runs that any document with a hit must hold at some multiple of a step: (words, step, runs)."""
    found = []
    for width in sorted({r["width"] for r in rows}):
        run = (width + 1) // 2
        runs = set()
        for r in rows:
            if r["width"] == width:
                w = r["folded"]
                runs |= {" ".join(w[i:i + run]) for i in range(width - run + 1)}
        found.append((run, width - run + 1, runs))
    return found


def _one_of(runs: set[str]) -> Callable[[Column], Column]:
    listed = sorted(runs)
    return lambda r: r.isin(listed)


def _placed_runs(own: Column, width: int) -> Column:
    """All runs of ``width`` words with their places, from 1."""
    return F.transform(_runs(own, width), lambda w, i: F.struct((i + 1).alias("at"), F.lit(width).alias("width"),
                                                                w.alias("window")))


def _hits(own: Column, width: int, windows: list[str]) -> Column:
    """Places and texts of the windows of ``width`` words that occur."""
    return F.filter(_placed_runs(own, width), lambda r: r["window"].isin(windows))


def _covered(hits: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.transform(
        hits, lambda h: F.sequence(h["at"], h["at"] + h["width"] - 1)))))


_RESULT = "struct<hit:array<int>,items:array<string>>"


def _with_shared_windows(docs: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    rows = windows.withColumn("folded", _folded_words(F.col("window"))).collect()
    clean = F.lit(None).cast(_RESULT)
    if not rows:
        return docs.withColumn("_n", F.size(_folded_words(F.col(text)))).withColumn("_found", clean)
    quick = F.col("_quick")
    suspect = F.lit(False)
    for run, step, runs in _probes(rows):
        suspect |= F.exists(_runs(quick, run, step), _one_of(runs))
    hits = F.concat(*[_hits(F.col("_own"), width, sorted(r["window"] for r in rows if r["width"] == width))
                      for width in sorted({r["width"] for r in rows})])
    # Only hits look up their items, in one map from window to the items that hold it.
    keys = F.split(F.lit(_MARK.join(r["window"] for r in rows)), r"\|")
    groups = F.split(F.lit(_MARK.join(",".join(x.encode().hex() for x in r["items"]) for r in rows)), r"\|")
    items = F.array_distinct(F.flatten(F.transform(
        F.array_distinct(F.transform("_hits", lambda h: h["window"])),
        lambda w: F.split(F.element_at(F.map_from_arrays(keys, groups), w), ","))))
    items = F.transform(items, lambda x: F.decode(F.unhex(x), "UTF-8"))
    return (docs.withColumn("_quick", _folded_words(F.col(text)))
            .withColumn("_own", F.when(suspect, words(F.col(text))))
            .withColumn("_hits", F.when(F.col("_own").isNotNull(), hits))
            .withColumn("_n", F.size("_quick"))
            .withColumn("_found", F.when(F.size("_hits") > 0, F.struct(
                _covered(F.col("_hits")).alias("hit"), items.alias("items"))))
            .drop("_quick", "_own", "_hits"))


def _with_joined_windows(docs: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    """For benchmarks of any size: each distinct text's windows meet the benchmark's in a join."""
    keyed = docs.withColumn("_text_key", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    widths = [r[0] for r in windows.select("width").distinct().collect()]
    texts = keyed.groupBy("_text_key").agg(F.first(text).alias("t")).select("_text_key", words(F.col("t")).alias("w"))
    runs = F.concat(*[_placed_runs(F.col("w"), n) for n in widths])
    hits = (texts.select("_text_key", F.explode(runs).alias("r")).select("_text_key", "r.*")
            .join(windows, ["window", "width"]))
    found = hits.groupBy("_text_key").agg(
        F.collect_list(F.struct("at", "width")).alias("h"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")).select(
        "_text_key", F.struct(_covered(F.col("h")).alias("hit"), "items").alias("_found"))
    return keyed.withColumn("_n", F.size(_folded_words(F.col(text)))).join(found, "_text_key", "left").drop("_text_key")


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                         item_text: str = "text", most_shared: int = MOST_SHARED) -> DataFrame:
    """Adds ``overlap``: n_words, hit (places of hit words, from 1) and items (ids, sorted as strings).

    Null and empty texts have no words. Rows stay as they are, repeated ones too.
    """
    windows = benchmark_windows(benchmark, item, item_text)
    if len(windows.limit(most_shared + 1).select("width").collect()) <= most_shared:
        found = _with_shared_windows(docs, windows, text)
    else:
        found = _with_joined_windows(docs, windows, text)
    return found.withColumn("overlap", F.struct(
        F.col("_n").cast("long").alias("n_words"),
        F.coalesce(F.col("_found.hit"), F.array().cast("array<int>")).alias("hit"),
        F.coalesce(F.array_sort("_found.items"), F.array().cast("array<string>")).alias("items"))).drop("_n", "_found")


def without_words(text: Column, places: Column) -> Column:
    """The text without the words at ``places`` (from 1) and what separates them from the next word."""
    parts = F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    lead = F.regexp_extract(text, r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    left = F.filter(F.transform(parts, lambda p, i: F.when(~F.array_contains(places, i + 1), p)),
                    lambda p: p.isNotNull())
    return F.concat(lead, F.array_join(left, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", remove: str = "documents") -> DataFrame:
    """Documents without benchmark passages; columns stay as they were.

    ``remove`` says what goes: whole "documents" with a hit, or only the hit words ("spans").
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is either documents or spans")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].alias("_body"))
    found = find_benchmark_words(packed, benchmark, "_body", item, item_text)
    # A generated column keeps the optimiser from copying the whole search into the filter, once for each use.
    found = found.select("row", "_body", F.explode_outer(F.array("overlap")).alias("overlap"))
    if remove == "documents":
        return found.where(F.size("overlap.hit") == 0).select("row.*")
    cut = F.when(F.size("overlap.hit") > 0, without_words(F.col("_body"), F.col("overlap.hit"))).otherwise(F.col("_body"))
    return found.select(*[cut.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
