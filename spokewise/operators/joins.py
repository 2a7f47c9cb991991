"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      bound: DataFrame | None = None) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    The count is an action on the small side only, stopped after
    ``max_rows + 1`` rows.  ``bound`` may name a plain scan with at least as
    many rows as ``small`` (e.g. the table a de-duplicated key list comes
    from); counting it proves the bound without computing ``small``.
    Beyond the bound the frame is returned unmarked and the join shuffles
    both sides (AQE may still switch to a broadcast from measured sizes).
    """
    n = (bound if bound is not None else small).limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Join a large frame to one expected to be small, broadcasting only a
    side of proven size."""
    return big.join(checked_broadcast(small, max_rows, bound), on, how)
