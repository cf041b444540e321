"""Column expressions and frame helpers shared by the operators."""

from premia.functions.text import clean_text, is_blank_policy, file_extension, nullif_blank
from premia.functions.money import r5, to_money, exact_decimal
from premia.functions.lookup import first_per_key, last_per_key, exists_flag
from premia.functions.numbering import sequence_numbers, number_within, number_within_spread, running_sums, running_totals_within

__all__ = [
    "clean_text",
    "is_blank_policy",
    "file_extension",
    "nullif_blank",
    "r5",
    "to_money",
    "exact_decimal",
    "first_per_key",
    "last_per_key",
    "exists_flag",
    "sequence_numbers",
    "number_within",
    "running_sums",
    "running_totals_within",
    "number_within_spread",
]
