"""A folder of Parquet tables that grow and change without being rewritten.

Plain Parquet has no transactions, so a table is a stack of layers, each a folder of its own. A layer holds the whole table,
rows added to those below, or the new content of some parts of the table. It counts once Spark's file committer has marked
it as complete, so a table changes in one step, readers never see half a write, and a plan may read the table that it
replaces. A long stack is merged into one layer by the next write. Loads may drop replaced layers that they wrote
themselves, so that a series of them takes little more room than its last state.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.session import COMPRESSION

#: Layers that are read side by side before a write merges them.
MOST_LAYERS = 12
PART = "_part"
_WHOLE, _ADDED, _PARTS = "whole", "added", "parts"


def time_part(value) -> str:
    """The name of the part that holds the rows of one point in time."""
    return dt.datetime.fromisoformat(str(value)).strftime("%Y%m%dT%H%M%S")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()  # layers that this object wrote
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- files ---------------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}" if name else self.root

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def list_dir(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(name)))

    def mark(self, name: str) -> None:
        """Leave an empty file, as a sign that a step is done."""
        self._fs.create(self._path(name)).close()

    # -- layers --------------------------------------------------------------------------------
    def _entries(self, name: str) -> list[tuple[int, str]]:
        found = [re.fullmatch(r"v=(\d+)-(\w+)", e) for e in self.list_dir(name)]
        return sorted((int(m[1]), m[2]) for m in found if m)

    def _layers(self, name: str) -> list[tuple[str, str]]:
        """Folder and kind of the complete layers that make up the table, newest first."""
        out = []
        for number, kind in reversed(self._entries(name)):
            folder = f"{name}/v={number}-{kind}"
            if self.exists(f"{folder}/_SUCCESS"):
                out.append((folder, kind))
                if kind == _WHOLE:
                    return out
        return []

    def _schema(self, folder: str) -> T.StructType:
        stream = self._fs.open(self._path(f"{folder}/_schema.json"))
        try:
            return T.StructType.fromJson(json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def has(self, name: str) -> bool:
        return bool(self._layers(name))

    def read(self, name: str, parts: list | None = None) -> DataFrame:
        """The table, or only some ``parts`` of it."""
        layers = self._layers(name)
        if not layers:
            raise FileNotFoundError(f"table {name} has no complete layer under {self.root}")
        frames, replaced = [], set()
        for folder, kind in layers:
            frames.append(self._read_layer(folder, replaced, parts))
            if kind == _PARTS:
                replaced |= self._parts_of(folder)
        return reduce(DataFrame.unionByName, frames)

    def _read_layer(self, folder: str, without: set[str] = frozenset(), parts: list | None = None) -> DataFrame:
        schema = self._schema(folder)
        rows = self.spark.read.schema(schema).parquet(self.path(folder))
        if PART not in schema.names:
            return rows
        if without:
            rows = rows.where(~F.col(PART).isin(sorted(without)))
        if parts is not None:
            rows = rows.where(F.col(PART).isin([str(p) for p in parts]))
        return rows.drop(PART)

    def _parts_of(self, folder: str) -> set[str]:
        return {e[len(PART) + 1:] for e in self.list_dir(folder) if e.startswith(f"{PART}=")}

    def _write_layer(self, name: str, kind: str, df: DataFrame, part: Column | None, parts: list = (),
                     together: bool = False) -> str:
        """Write a new layer beside the others; folders that a failed write left are never used again."""
        number = max((n for n, _ in self._entries(name)), default=0) + 1
        folder = f"{name}/v={number}-{kind}"
        if part is not None:
            df = df.withColumn(PART, part.cast("string"))
        self._fs.mkdirs(self._path(folder))
        for p in parts:  # also those that end up empty
            self._fs.mkdirs(self._path(f"{folder}/{PART}={p}"))
        stream = self._fs.create(self._path(f"{folder}/_schema.json"))
        stream.write(bytearray(df.schema.json().encode()))
        stream.close()
        if len(parts) != 1 and part is not None and not together:
            df = df.hint("rebalance", PART)
        writer = df.write.mode("append").option("compression", COMPRESSION)
        (writer if part is None else writer.partitionBy(PART)).parquet(self.path(folder))
        self._made.add(folder)
        return folder

    # -- writes --------------------------------------------------------------------------------
    def write(self, name: str, df: DataFrame, part: Column | None = None, together: bool = False) -> DataFrame:
        """Replace the whole table and return it as written, which also cuts the lineage of what follows.

        ``part`` says which part of the table each row belongs to. It must have the form of a plain file name. If the rows
        of a part lie ``together`` already, or there are only a few parts, they are written without another shuffle.
        """
        return self._read_layer(self._write_layer(name, _WHOLE, df, part, together=together))

    def append(self, name: str, df: DataFrame, part: Column | None = None) -> DataFrame:
        """Add rows to the table; returns the whole table."""
        layers = self._layers(name)
        if not layers or len(layers) >= MOST_LAYERS:
            return self.write(name, self.read(name).unionByName(df) if layers else df, part)
        self._write_layer(name, _ADDED, df, part)
        return self.read(name)

    def replace_parts(self, name: str, df: DataFrame, part: Column, parts: list, together: bool = False) -> DataFrame:
        """Replace the content of ``parts`` by ``df``, whose rows all belong to them; the rest stays. Returns the parts.

        If the rows of a part lie ``together`` already, they are written without another shuffle.
        """
        layers = self._layers(name)
        names = [str(p) for p in parts]
        if not layers:
            self._write_layer(name, _WHOLE, df, part, names, together)
        elif len(layers) >= MOST_LAYERS:
            rest = reduce(DataFrame.unionByName, [df, self._without(name, names)])
            self._write_layer(name, _WHOLE, rest, part, names)
        else:
            self._write_layer(name, _PARTS, df, part, names, together)
        return self.read(name, names)

    def parts(self, name: str) -> set[str]:
        """The names of the parts that the table has; none if it doesn't exist."""
        return set().union(*(self._parts_of(folder) for folder, _ in self._layers(name)))

    def _without(self, name: str, parts: list[str]) -> DataFrame:
        return self.read(name, sorted(self.parts(name) - set(parts)))

    def drop_replaced(self, name: str) -> None:
        """Remove what newer layers have replaced in the layers that this object wrote; those of other runs stay.

        Frames that were read from the table before its last write can't be computed any more.
        """
        replaced, whole = set(), False
        for number, kind in reversed(self._entries(name)):
            folder = f"{name}/v={number}-{kind}"
            if not self.exists(f"{folder}/_SUCCESS"):
                continue
            parts = self._parts_of(folder)
            if folder in self._made:
                for old in [folder] if whole else [f"{folder}/{PART}={p}" for p in parts & replaced]:
                    self._fs.delete(self._path(old), True)
            replaced |= parts if kind == _PARTS else set()
            whole = whole or kind == _WHOLE

    def last_written(self, name: str) -> DataFrame:
        """The rows of the newest layer; counting them reads only file footers."""
        return self._read_layer(self._layers(name)[0][0])
