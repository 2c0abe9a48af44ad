"""Language identification by prediction by partial matching over byte contexts.

Each language has a tree of byte contexts of up to two symbols. A symbol that a context has not seen costs an
escape and is then coded by the next shorter context, down to a uniform code. The trees are frozen after
training, so the exact code length of every (context, symbol) fits one table, and scoring a text is a sum of
table entries. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.tables import sample_by_class
from vaultline.llm.text_bytes import byte_view, row_chunks

UNKNOWN = "und"


def _fold_table() -> np.ndarray:
    """Bytes as the models see them: lower case, one digit, one mark, one blank, and bytes from 0x80 as they are."""
    fold = np.arange(256, dtype=np.uint8)
    for b in range(128):
        c = chr(b)
        fold[b] = ord(c.lower() if c.isalpha() else "0" if c.isdigit() else " " if c.isspace() or b < 32 else ".")
    return fold


_FOLD = _fold_table()


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits: ``costs[(a * size + b) * size + c, k]`` codes c after a, b in language k."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol number
    size: int
    costs: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for each row, as an array of rows by languages."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for first, last in row_chunks(offsets):
            low, high = offsets[first], offsets[last]
            for at in range(low, high, 1 << 20):  # only a text above that size takes several steps
                end = min(high, at + (1 << 20))
                keys = _context_keys(self.symbols[data[max(low, at - 2):end]], self.size)[at - max(low, at - 2):]
                starts = offsets[first:last + 1]
                for back in (0, 1):  # contexts begin anew with each text
                    own = starts[:-1] + back
                    own = own[(own >= at) & (own < end) & (own < starts[1:])]
                    keys[own - at] = keys[own - at] % (self.size ** (1 + back))
                inside = np.clip(starts, at, end) - at
                rows = np.flatnonzero(inside[1:] > inside[:-1])
                if len(rows):
                    total[first + rows] += np.add.reduceat(self.costs[keys], inside[rows], axis=0)
        return total


def _context_keys(symbols: np.ndarray, size: int) -> np.ndarray:
    keys = symbols.astype(np.int32)
    keys[1:] += symbols[:-1].astype(np.int32) * size
    keys[2:] += symbols[:-2].astype(np.int32) * size * size
    return keys


def code_table(counts: np.ndarray) -> np.ndarray:
    """Bits for each (a, b, c) from the counts of one language's symbol triples."""
    size = counts.shape[0]
    chance = np.full(size, 1.0 / size)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        scale = np.maximum(total + kinds, 1)
        chance = np.where(seen > 0, seen / scale, np.where(total > 0, kinds / scale, 1.0) * chance)
    return -np.log2(chance)


def fit_language_model(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                       per_language: int = 1000) -> LanguageModel:
    """Train on about ``per_language`` labelled texts of each language; rows without label or text are left out.

    Tasks count the symbol triples; the driver gets one summed row per language and triple seen.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sample = sample_by_class(labelled.select(F.col(key).alias("key"), F.col(language).alias("label"),
                                             F.col(text).cast("binary").alias("body")), "label", "key", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.asarray(batch.column("label").to_pylist(), dtype=object)
            for label in dict.fromkeys(labels):
                data, offsets = byte_view(batch.column("body").filter(pa.array(labels == label)))
                # Two blanks before every text stand for its beginning.
                data = np.insert(_FOLD[data], np.repeat(offsets[:-1], 2), 32).astype(np.int64)
                grams, n = np.unique((data[:-2] << 16) | (data[1:-1] << 8) | data[2:], return_counts=True)
                yield pa.RecordBatch.from_pydict({"label": pa.array([label] * len(grams), pa.string()),
                                                  "gram": pa.array(grams, pa.int64()), "n": pa.array(n, pa.int64())})

    rows = (sample.select("label", "body").mapInArrow(count, "label string, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow())
    names, grams, n = (rows.column(c).to_pylist() for c in ("label", "gram", "n"))
    languages = sorted(set(names))
    grams, n = np.array(grams, np.int64), np.array(n, np.int64)
    used = np.union1d(np.unique(grams & 255), [32])
    symbols = np.full(256, len(used), np.int32)  # one more symbol for all bytes that training never saw
    symbols[used] = np.arange(len(used))
    blank = symbols[32]
    symbols = np.where(symbols == 0, blank, np.where(symbols == blank, 0, symbols))  # blank is 0: see code_lengths
    size = len(used) + 1
    costs = np.zeros((size ** 3, len(languages)), np.float32)
    for k, name in enumerate(languages):
        own = np.array([x == name for x in names])
        counts = np.zeros((size, size, size))
        g = grams[own]
        counts[symbols[g >> 16], symbols[(g >> 8) & 255], symbols[g & 255]] = n[own]
        costs[:, k] = code_table(counts).ravel()
    return LanguageModel(languages, symbols[_FOLD].astype(np.uint8), size, costs)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each row holds a letter; only texts without an ASCII letter are decoded."""
    letters = np.concatenate([[0], np.cumsum((data | 32) - np.uint8(97) < 26)])
    found = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, the probability of that language among those learned.

    ``und`` with score 0 stands for a null text, a text without letters, and a model without languages.
    Equally short codes go to the first language in alphabetical order.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], dtype=object)
        for batch in batches:
            data, offsets = byte_view(batch)
            known = _has_letter(data, offsets) & bool(own.languages)
            best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
            if own.languages:
                bits = own.code_lengths(data, offsets)
                best = np.where(known, bits.argmin(1), best)
                score = np.where(known, 1 / np.exp2(np.minimum(bits.min(1, keepdims=True) - bits, 0)).sum(1), 0.0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)],
                                             ["lang_pred", "score"])

    return predict(text.cast("binary"))
