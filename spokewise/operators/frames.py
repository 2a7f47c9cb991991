"""Small frame utilities: input checks and repeatable previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` naming every required column ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")


def preview(df: DataFrame, n: int = 5, order_by: Iterable[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is a total order."""
    if order_by is not None:
        df = df.orderBy(*order_by)
    return df.limit(n)
