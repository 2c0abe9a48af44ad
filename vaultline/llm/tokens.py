"""Exact token counts without moving words between tasks.

White space ends every token of the tokenizer, so a text has as many tokens as its pieces between white space.
Lengths of frequent pieces come from one table that all tasks share; each worker encodes the others once and
remembers them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Pieces that a worker remembers beyond the shared table, and the longest piece worth remembering.
REMEMBERED, LONGEST = 300_000, 48


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded_lengths(tokenizer: Tokenizer, pieces: list[bytes]) -> dict[bytes, int]:
    found = tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
    return dict(zip(pieces, map(len, found)))


def frequent_lengths(tokenizer: Tokenizer, suffix: str = "</w>") -> dict[bytes, int]:
    """Lengths of the words that have a token of their own, as they are, capitalised and before a comma or stop.

    The vocabulary lists the most frequent words of its language, so no pass over the documents is needed. Its
    size bounds the table.
    """
    words = [w.removesuffix(suffix) for w in tokenizer.get_vocab() if w.endswith(suffix) and w.isascii()]
    words = [w for w in words if w.isalpha()]
    pieces = {form.encode() for w in words for form in (w, w.capitalize(), w + ",", w + ".")}
    return encoded_lengths(tokenizer, sorted(pieces))


class PieceLengths(dict):
    """Lengths of pieces; ``learn`` encodes those of a batch that are missing."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[bytes, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def learn(self, pieces: set[bytes]) -> None:
        missing = [p for p in pieces if p not in self]
        if len(self) + len(missing) > len(self.frequent) + REMEMBERED:
            self.clear()
            self.update(self.frequent)
            missing = [p for p in pieces if p not in self]
        for i in range(0, len(missing), 4096):
            self.update(encoded_lengths(self.tokenizer, missing[i:i + 4096]))

    def count(self, text: bytes) -> int:
        """Tokens of a whole text. Bytes split at ASCII white space only, which is white space to every tokenizer."""
        total = 0
        for pieces in _parts(text):
            distinct = set(pieces)
            if not distinct <= self.keys():
                rare = {p for p in distinct if len(p) > LONGEST}
                self.learn(distinct - rare)
                if rare:
                    long = encoded_lengths(self.tokenizer, sorted(rare))
                    total += sum(long[p] for p in pieces if p in rare)
                    pieces = [p for p in pieces if p not in rare]
            total += sum(map(self.__getitem__, pieces))
        return total


def _parts(text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The pieces of a text, some megabytes at a time."""
    at = 0
    while at < len(text):
        end = at + size
        if end < len(text):
            end = next((i for i in range(end, len(text)) if text[i] in b" \t\n\r\v\f"), len(text))
        yield text[at:end].split()
        at = end


def token_count(text: Column, path: str) -> Column:
    """Number of tokens that the tokenizer file ``path`` gives for each text, without special tokens; 0 for null.

    The file is read once, by the driver program; tasks get its content.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    frequent = frequent_lengths(load_tokenizer(definition))
    shared = SparkSession.active().sparkContext.broadcast((definition, frequent))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        definition, frequent = shared.value
        lengths = PieceLengths(load_tokenizer(definition), frequent)
        for batch in batches:
            yield pa.array([lengths.count(t.as_py() or b"") for t in batch], pa.int64())

    return count(text.cast("binary"))


def count_tokens(docs: DataFrame, path: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Adds n_bytes, n_tokens and over_limit (more than ``limit`` tokens) to the documents."""
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"))
            .withColumn("n_tokens", token_count(F.col(text), path))
            .withColumn("over_limit", F.col("n_tokens") > limit))
