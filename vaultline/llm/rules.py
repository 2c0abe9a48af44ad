"""Line-first cleaning: bad lines go first, then documents that lost too much of their text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
_NOT_WORDS = b" \t\n\v\f\r"
_SENTENCE_END = re.compile(rb"[.!?:;\"'\)\]\xbb]$|\xe2\x80[\x9d\x99\xa6]$|\xe3\x80\x82$")

# Phrases of page furniture, in lower case; a short line that holds one is boilerplate.
BOILERPLATE = (b"all rights reserved", b"cookie policy", b"privacy policy", b"terms of use", b"terms of service",
               b"enable javascript", b"accept cookies", b"sign up for our newsletter", b"click here to",
               b"log in to", b"share on facebook", b"share on twitter")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of what a document may lose.

    A line fails when more than ``max_symbols`` of its characters are symbols, when more than ``max_marks``
    of its words end in an exclamation or question mark, when it has at most ``menu_words`` words beside a
    separator and ends in no sentence mark (navigation), when it is a short line holding a boilerplate
    phrase, or when it repeats an earlier line. A document is kept if at least ``min_words`` words remain
    and at most ``max_lost`` of its word characters are gone.
    """

    max_symbols: float = 0.08
    max_marks: float = 0.5
    menu_words: int = 8
    boilerplate_words: int = 30
    max_lost: float = 0.5
    min_words: int = 50


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def failed_rule(line: bytes, words: list[bytes], rules: LineRules) -> str | None:
    """The first rule that the line breaks, or None."""
    if len(line) - len(line.translate(None, SYMBOLS)) > rules.max_symbols * len(line):
        return "symbols"
    if len(words) >= 3 and sum(w[-1:] in b"!?" for w in words) > rules.max_marks * len(words):
        return "punctuation"
    if len(words) <= rules.menu_words and any(s in line for s in (b"|", b"\xc2\xbb", b"\xe2\x80\xba", b" > ")) \
            and not _SENTENCE_END.search(line.rstrip()):
        return "navigation"
    if len(words) <= rules.boilerplate_words:
        lower = line.lower()
        if any(phrase in lower for phrase in BOILERPLATE):
            return "boilerplate"
    return None


def clean_text(text: bytes, rules: LineRules) -> dict:
    """Measures of one text, the lines that stay, and whether the document does."""
    words = text.split()
    seen: set[bytes] = set()
    kept, duplicates, lost = [], 0, 0
    for line in text.split(b"\n"):
        own = line.split()
        if not own:
            kept.append(line)
        elif line in seen:
            duplicates += 1
            lost += sum(map(len, own))
        else:
            seen.add(line)
            if failed_rule(line, own, rules):
                lost += sum(map(len, own))
            else:
                kept.append(line)
    size = sum(map(len, words))
    clean = b"\n".join(kept)
    repeats = repeated_window_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return {
        "n_words": len(words),
        # Bytes 0x80 to 0xBF continue a character, so the others count code points.
        "word_chars": len(text.translate(None, _NOT_WORDS + bytes(range(0x80, 0xC0)))),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeats,
        "base_failed": failed,
        "lost_share": lost / size if size else 0.0,
        "clean_text": clean.decode("utf-8", "replace"),
        "kept": not failed and lost <= rules.max_lost * size and len(clean.split()) >= rules.min_words,
    }


_RESULT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("lost_share", pa.float64()),
    ("clean_text", pa.string()), ("kept", pa.bool_())])
_RESULT_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, lost_share double, clean_text string, kept boolean")


def line_quality(text: Column, rules: LineRules = LineRules(), with_text: bool = True) -> Column:
    """A struct of the measures of each text, its cleaned text and the verdict ``kept``.

    A null text counts as empty: no words, not kept. With ``with_text`` false, ``clean_text`` is null.
    """
    @F.arrow_udf(_RESULT_DDL)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                row = clean_text(value.as_py() or b"", rules)
                rows.append(row if with_text else row | {"clean_text": None})
            yield pa.array(rows, _RESULT)

    return judge(F.coalesce(text, F.lit("")).cast("binary"))


def clean_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that stay, with failed lines taken out of ``text``; other columns are as before."""
    judged = "__line_quality"
    return (docs.withColumn(judged, line_quality(F.col(text), rules))
            .where(F.col(judged)["kept"]).withColumn(text, F.col(judged)["clean_text"]).drop(judged))
