"""Column expressions shared by the operators: all built-in Spark functions,
so they stay inside whole-stage code generation."""

from spokewise.functions.dates import (calendar_parts, date_key, month_diff,
                                       quarter_start, quarters_between,
                                       utc_wall_clock)
from spokewise.functions.labels import (describe_rule, itemset_label,
                                        rfm_code, staged_name)
from spokewise.functions.money import gross_amount, sales_amount

__all__ = ["calendar_parts", "date_key", "month_diff", "quarter_start",
           "quarters_between", "utc_wall_clock", "describe_rule",
           "itemset_label", "rfm_code", "staged_name", "gross_amount",
           "sales_amount"]
