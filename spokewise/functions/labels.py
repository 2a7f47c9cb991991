"""String labels built from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def itemset_label(items: Column | str) -> Column:
    """Items of an itemset, sorted, joined by ', '."""
    return F.array_join(F.sort_array(_col(items).cast("array<string>")), ", ")


def rfm_code(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Score code such as '4-2-3'."""
    return F.concat_ws("-", _col(r).cast("string"), _col(f).cast("string"),
                       _col(m).cast("string"))


def staged_name(schema: Column | str, table: Column | str) -> Column:
    """Staging table name: schema, '_' and table, with dots turned into '_'."""
    return F.translate(F.concat_ws("_", _col(schema), _col(table)), ".", "_")


def describe_rule(antecedents: Column | str, consequents: Column | str,
                  support: Column | str, confidence: Column | str,
                  lift: Column | str) -> Column:
    """'A → B, C (Support: 0.40, Confidence: 0.50, Lift: 1.25)'."""
    return F.format_string(
        "%s → %s (Support: %.2f, Confidence: %.2f, Lift: %.2f)",
        itemset_label(antecedents), itemset_label(consequents),
        _col(support), _col(confidence), _col(lift))
