"""Information-theoretic sanitisation of personal data.

Patterns find addresses and numbers that identify people outright. Words can give the same people away: the share of a
word's occurrences that stand next to one person's data estimates how much the word reveals. Words that leave
little doubt are removed or generalised wherever they occur. Everything runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.running import settled, shared_if_few

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = r"[A-Za-z0-9._%+-]"
_PART = r"0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Patterns with the condition under which a text can match at all. Possessive quantifiers and the looks at the
#: character before keep the search linear in texts of any length, without a change of what matches: an address begins
#: where its run of characters or the search begins, a number only where its digits do.
_PATTERNS = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda t: F.contains(t, F.lit("@"))),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda t: t.rlike(r"[0-9]\.[0-9]")),
    # Digits with at most one blank or hyphen between two of them, taken whole; 12 to 19 digits can be a card.
    "card": (r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", lambda t: t.rlike(r"[0-9](?:[ -]?[0-9]){11}")),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: F.contains(t, F.lit("+"))),
}
#: In the order by which spans are sorted.
_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _bound(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _located(text: Column, pattern: Column, kind: int) -> Column:
    """All matches with their places in code points, from 0; the end is exclusive.

    What lies between the matches tells where they are. It is added up block by block, as a list that grows by one
    match at a time would be copied for each.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["value"].alias("value")))

    def joined(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins")),
                             lambda a, b: F.struct((a["at"] + b["at"]).alias("at"),
                                                   F.concat(a["begins"], F.array(a["at"])).alias("begins")), lambda a: a["begins"])
        return F.flatten(F.zip_with(blocks, begins, moved))

    def placed(found: Column) -> Column:
        size = F.greatest(F.lit(64), F.ceil(F.sqrt(F.size(found))).cast("int"))
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(found)), size),
                             lambda i: F.aggregate(F.slice(found, i, size), start, step))
        return _bound(blocks, joined)

    between = F.split(text, pattern, -1)
    found = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    # The last gap has no match after it.
    return _bound(F.filter(found, lambda x: x["value"].isNotNull()), placed)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(d == "", 0).otherwise(
        F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                                                 d.cast("int") + 1))))
    return F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": lambda v: _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _valid(kind: str):
    return lambda s: _VALID[kind](s["value"])


def pattern_spans(text: Column) -> Column:
    """Spans (start, kind, end, value) of e-mail and IP addresses, payment cards and phone numbers, by start and kind.

    ``kind`` is a place in ``KINDS``. Kinds may overlap. Null texts have no spans.
    """
    body = F.coalesce(text, F.lit(""))
    found = [F.when(possible(body), F.filter(_located(body, F.lit(pattern), KINDS.index(kind)), _valid(kind)))
             .otherwise(F.array().cast(_SPAN)) for kind, (pattern, possible) in _PATTERNS.items()]
    return F.array_sort(F.concat(*found))


_WORD = r"\p{L}{3,}"


def revealing_terms(docs: DataFrame, text: str = "text", spans: str = "spans", reach: int = 60, support: int = 3,
                    generalise_bits: float = 1.0, remove_bits: float = 0.15) -> DataFrame:
    """Words that give away a person: columns term, bits and removed.

    ``bits`` is the doubt left about whose data stands nearby once the word is read: minus the logarithm of the share of
    the word's occurrences within ``reach`` characters of one and the same value. A word must do so in at least
    ``support`` different surroundings, which copies of a text don't add to. All occurrences in all documents count.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    near = docs.where(F.size(spans) > 0).select(body.alias("body"), F.explode(spans).alias("s")).select(
        F.when(F.col("s.kind") == 0, F.lower("s.value")).when(F.col("s.kind") == 1, F.col("s.value"))
        .otherwise(_digits(F.col("s.value"))).alias("entity"),
        F.expr(f"substring(body, greatest(1, s.start - {reach} + 1), least(s.start, {reach}))").alias("left"),
        F.expr(f"substring(body, s.end + 1, {reach})").alias("right"))
    # Words that the reach cuts are left out, and so is everything beyond the nearest line ends.
    words = F.array_distinct(F.concat(
        F.regexp_extract_all(F.lower(F.substring_index("left", "\n", -1)), F.lit(rf"(?<=\P{{L}}){_WORD}"), F.lit(0)),
        F.regexp_extract_all(F.lower(F.substring_index("right", "\n", 1)), F.lit(rf"{_WORD}(?=\P{{L}})"), F.lit(0))))
    together = (near.select("entity", F.xxhash64("left", "right").alias("place"), F.explode(words).alias("term"))
                .groupBy("term", "entity", "place").agg(F.count("*").alias("n"))
                .groupBy("term", "entity").agg(F.sum("n").alias("n"), F.count("*").alias("places"))
                .where(F.col("places") >= support).groupBy("term").agg(F.max("n").alias("near")))
    together = shared_if_few(settled(together))
    everywhere = (docs.select(F.explode(F.regexp_extract_all(F.lower(body), F.lit(_WORD), F.lit(0))).alias("term"))
                  .join(together.select("term"), "term").groupBy("term").agg(F.count("*").alias("total")))
    return (together.join(everywhere, "term")
            .select("term", (-F.log2(F.least(F.lit(1.0), F.col("near") / F.col("total")))).alias("bits"))
            .where(F.col("bits") <= generalise_bits).withColumn("removed", F.col("bits") <= remove_bits))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", **thresholds: float) -> DataFrame:
    """Adds ``spans`` (start, kind, end, value), sorted by start and kind: those of the patterns, and the revealing terms.

    The value of a term tells what to do with it: "" removes it, anything else takes its place. Rows that agree in key
    and text have the same spans. A null text has none.
    """
    base = docs.withColumn("spans", pattern_spans(F.col(text)))
    terms = shared_if_few(settled(revealing_terms(base, text, **thresholds)))
    body = F.coalesce(F.col(text), F.lit(""))
    mine = (F.coalesce(F.col(key).cast("string"), F.lit("")), F.xxhash64(F.col(text)))
    holders = (docs.select(mine[0].alias("_key"), mine[1].alias("_text"),
                           F.explode(F.array_distinct(F.regexp_extract_all(F.lower(body), F.lit(_WORD), F.lit(0)))).alias("term"))
               .join(terms, "term").groupBy("_key", "_text")
               .agg(F.collect_set("term").alias("_terms"), F.collect_set(F.when(F.col("removed"), F.col("term"))).alias("_gone")))
    holders = shared_if_few(settled(holders))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    extra = F.transform(_located(body, pattern, KINDS.index("term")), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.when(F.array_contains("_gone", F.lower(s["value"])), "").otherwise("[TERM]").alias("value")))
    # A term inside an address goes with the address.
    outside = F.filter(extra, lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return (base.withColumn("_key", mine[0]).withColumn("_text", mine[1]).join(holders, ["_key", "_text"], "left")
            .withColumn("spans", F.when(F.col("_terms").isNull(), F.col("spans")).otherwise(
                F.array_sort(F.concat("spans", outside))))
            .drop("_key", "_text", "_terms", "_gone"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; terms that must go leave nothing behind."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        new = F.when((s["kind"] == KINDS.index("term")) & (s["value"] == ""), "").otherwise(F.element_at(names, s["kind"] + 1))
        # Of two spans that overlap, the later one only extends the first.
        own = F.when(s["start"] >= state["at"], F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), new))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["parts"], F.coalesce(own, F.array().cast("array<string>"))).alias("parts"))

    return F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
