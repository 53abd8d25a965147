"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from feira.functions.text import clean_text, fill_label, utrim
from feira.functions.parse import (
    classify_stock,
    extract_price,
    extract_price_decimal,
    parse_flag,
    parse_locale_amount,
    parse_utc_date,
    parse_utc_timestamp,
    strip_amount,
)
from feira.functions.money import line_amount, round_money, safe_ratio, to_decimal9

__all__ = [
    "clean_text", "fill_label", "utrim", "classify_stock", "extract_price",
    "extract_price_decimal", "parse_flag", "parse_locale_amount", "parse_utc_date",
    "parse_utc_timestamp", "strip_amount", "line_amount", "round_money", "safe_ratio",
    "to_decimal9",
]
