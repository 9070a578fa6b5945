"""Column expressions for sales rows.

Every function here returns a Spark ``Column`` built from built-in SQL
expressions, so it runs inside whole-stage code generation on the executors
and never calls back into Python.
"""

from ledgerline.functions.columns import (
    DATE_PATTERN,
    NULL_TOKENS,
    SALES_COLUMNS,
    has_null,
    line_amount,
    mean_amount,
    null_columns,
    nullify_tokens,
    number_guard,
    parse_price,
    parse_quantity,
    price_from_valid_text,
    price_is_valid,
    quantity_from_valid_text,
    quantity_is_valid,
    round_money,
    sale_date,
    sale_month,
    sale_year,
    total_amount,
)

__all__ = [
    "DATE_PATTERN",
    "NULL_TOKENS",
    "SALES_COLUMNS",
    "has_null",
    "line_amount",
    "mean_amount",
    "null_columns",
    "nullify_tokens",
    "number_guard",
    "parse_price",
    "parse_quantity",
    "price_from_valid_text",
    "price_is_valid",
    "quantity_from_valid_text",
    "quantity_is_valid",
    "round_money",
    "sale_date",
    "sale_month",
    "sale_year",
    "total_amount",
]
