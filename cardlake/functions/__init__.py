"""Column expressions. Every function takes and returns ``Column`` objects and stays
inside Spark's generated code: no Python runs per row."""

from cardlake.functions.money import money_sum, money_sum_or_zero
from cardlake.functions.text import (
    canonical_type, capitalize_first, default_zip, demographic_label, digits_to_int, fold_case, format_phone7,
    format_phone10, format_timeid, full_name, is_blank, locality_line, make_timeid, mask_ssn, month_key,
    norm_text, parse_timestamp, street_address, timeid_to_date, title_case, zero_pad,
)

__all__ = [
    "money_sum", "money_sum_or_zero",
    "canonical_type", "capitalize_first", "default_zip", "demographic_label", "digits_to_int", "fold_case",
    "format_phone7", "format_phone10", "format_timeid", "full_name", "is_blank", "locality_line", "make_timeid",
    "mask_ssn", "month_key", "norm_text", "parse_timestamp", "street_address", "timeid_to_date", "title_case",
    "zero_pad",
    
]
