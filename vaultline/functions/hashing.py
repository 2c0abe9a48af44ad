"""Canonical business keys, hash keys and hash diffs as Spark column expressions.

* ``canon(x)``: the text of x with leading and trailing spaces removed, upper-cased, so case and
  outer-space variants of one key meet.
* ``hash_key(x, ...)``: lowercase hex SHA-256 of the UTF-16LE bytes of canon(x); several keys are
  canonicalised and joined with ``'|'`` first (link keys).
* ``hash_diff(df, attrs)``: lowercase hex SHA-256 of the UTF-16LE bytes of the attribute texts
  joined with ``'|'``: NULL as ``''``, booleans ``1``/``0``, decimals with two places, dates
  ``yyyy-MM-dd``, text unchanged (not trimmed or recased). NULL and ``''`` therefore collide, as do
  values containing a pipe; that is the rule, not an accident.

All of it stays JVM-side (``sha2`` over ``encode``), inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_ENCODING = "UTF-16LE"
KEY_SEPARATOR = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon(c: str | Column) -> Column:
    """Trimmed, upper-cased text of a key (integers as decimal text)."""
    return F.upper(F.trim(_col(c).cast("string")))


def sha256_hex(text: Column, encoding: str = HASH_ENCODING) -> Column:
    """Lowercase hex SHA-256 of the text's bytes in ``encoding``."""
    return F.sha2(F.encode(text, encoding), 256)


def hash_key(*cols: str | Column, encoding: str = HASH_ENCODING) -> Column:
    """Hub hash key of one business key, or link hash key of several (NULL if any part is NULL)."""
    parts = [canon(c) for c in cols]
    if len(parts) == 1:
        text = parts[0]
    else:
        pieces: list[Column] = []
        for i, part in enumerate(parts):
            if i:
                pieces.append(F.lit(KEY_SEPARATOR))
            pieces.append(part)
        text = F.concat(*pieces)
    return sha256_hex(text, encoding)


def packed(hash_text: str | Column) -> Column:
    """The first 128 bits of a hash, for joins and groups: a quarter of what its hexadecimal text takes in a shuffle.

    They tell keys apart as surely as the whole: among a billion keys, two agree with a chance of one to 10**20. They
    sort as the text does.
    """
    return F.unhex(F.substring(_col(hash_text), 1, 32))


def text_form(c: str | Column, dtype: T.DataType) -> Column:
    """The text of one attribute as hashed: booleans 1/0, decimals with two places, ISO dates."""
    col = _col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("1")).when(~col, F.lit("0"))
    if isinstance(dtype, T.DecimalType):
        return col.cast(T.DecimalType(38, 2)).cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def attribute_text(df: DataFrame, attrs: list[str]) -> Column:
    """Pipe-joined text forms of ``attrs`` with NULL as the empty string."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(text_form(a, types[a]), F.lit("")) for a in attrs])


def hash_diff(df: DataFrame, attrs: list[str], encoding: str = HASH_ENCODING) -> Column:
    """Change-detection hash over the descriptive attributes of a satellite."""
    return sha256_hex(attribute_text(df, attrs), encoding)
