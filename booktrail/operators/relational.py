"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a join side may hold to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000

# DataFrames persisted by the operators, so a job can release them when done.
_persisted: list[DataFrame] = []


def persist_tracked(df: DataFrame) -> DataFrame:
    """Persist (memory and disk) and remember the DataFrame for ``release_persisted``."""
    df = df.persist()
    _persisted.append(df)
    return df


def release_persisted() -> None:
    """Unpersist everything the operators persisted; used between loads of a long job."""
    while _persisted:
        _persisted.pop().unpersist()


def spread_out(table: DataFrame) -> DataFrame:
    """Deal a table out to all cores when it is stored in so few pieces that most would idle.

    Larger tables are read in many pieces and stay as they are.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores) if table.rdd.getNumPartitions() * 4 <= cores else table


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, otherwise: str | None = None) -> DataFrame:
    """Broadcast ``df`` when it measures at most ``max_rows`` rows, else leave it to a shuffle join.

    The side is persisted and counted once (only up to ``max_rows + 1``
    rows), so the size check does not compute it twice. A side past the
    bound is joined with a sort-merge or shuffled hash join as usual, or as the
    join hint ``otherwise`` says.
    """
    df = persist_tracked(df)
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    return df.hint(otherwise) if otherwise else df
