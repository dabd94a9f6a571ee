"""A table of current rows that takes many small commits and stays quick to read.

Every commit writes its rows as they are, as one run, and never reads older ones.
Once a level holds ``RUNS_PER_LEVEL`` runs, they are merged into one run of the
next level, which keeps the current rows only, so the number of runs grows with
the logarithm of the number of commits. A state
file names the runs that count; it is written last. A commit or a merge that
stops half-way leaves files that no state names, and the next commit goes on from
the last state. One job writes to a store at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import list_folder

RUNS_PER_LEVEL = 8


@dataclass
class State:
    """The runs that count, with their level, and what the writer noted about its commits."""

    runs: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class CompactStore:
    """Per ``keys``, the row with the largest ``order`` of all committed ones; ``schema`` declares all columns.

    Rows equal in ``keys`` and ``order`` count as copies, so committing rows again
    changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str], order: list[str]):
        self.spark, self.folder, self.schema, self.keys, self.order = spark, folder, schema, keys, order

    def _states(self) -> list[str]:
        return sorted(list_folder(self.spark, os.path.join(self.folder, "states")))

    def state(self) -> State:
        """The last complete state; empty before the first commit."""
        for name in reversed(self._states()):
            written = self.spark.read.text(os.path.join(self.folder, "states", name)).collect()
            if written:  # a state that was not written to its end is empty
                return State(**json.loads(written[0].value))
        return State()

    def current(self, rows: DataFrame) -> DataFrame:
        """One row per key; every task keeps one candidate per key before the shuffle."""
        columns = rows.columns
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), F.struct(*self.order)).alias("row"))
        return best.select([F.col("row")[c].alias(c) for c in columns])

    def _read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.folder, "runs", r) for r in runs])

    def read(self) -> DataFrame:
        """The current rows."""
        return self.current(self.committed())

    def committed(self) -> DataFrame:
        """All rows that are still held, current or replaced: cheaper to read where only the largest ``order`` counts."""
        return self._read(list(self.state().runs))

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.write.parquet(os.path.join(self.folder, "runs", name))
        return name

    def commit(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Add rows, and replace the notes if given; both become visible together."""
        state = self.state()
        # Adaptive execution sizes the files: one for a small run, many for a large one.
        state.runs[self._write(rows.hint("rebalance"))] = 0
        state.notes = state.notes if notes is None else notes
        levels = defaultdict(list)
        for run, level in state.runs.items():
            levels[level].append(run)
        level = 0
        while len(levels[level]) >= RUNS_PER_LEVEL:
            merged = self._write(self.current(self._read(levels[level])))
            for run in levels[level]:
                del state.runs[run]
            level += 1
            state.runs[merged] = level
            levels[level].append(merged)
        number = int((self._states() or ["0"])[-1]) + 1
        text = json.dumps({"runs": state.runs, "notes": state.notes})
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(
            os.path.join(self.folder, "states", f"{number:012d}"))
