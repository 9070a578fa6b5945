"""Binding raw sales text to the typed sales schema, and the not-null check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    NULL_TOKENS,
    SALES_COLUMNS,
    nullify_tokens,
    number_guard,
    parse_price,
    parse_quantity,
    price_from_valid_text,
    quantity_from_valid_text,
)

# Typed schema of a conformed sales row.
SALES_SCHEMA = "fecha string, region string, producto string, cantidad bigint, precio_unitario double"


class MissingColumnError(ValueError):
    """The input lacks a required sales column."""


def conform_schema(raw: DataFrame, keep=("row_pos",), tokens=NULL_TOKENS, strict: bool = True) -> DataFrame:
    """Bind the five sales fields by name and convert them to their types.

    ``raw`` holds the fields as text, in any column order and with any extra
    columns; the extras are dropped except those named in ``keep`` (when
    present). Null tokens become null, ``cantidad`` becomes a whole number and
    ``precio_unitario`` the nearest double. A quantity or price that is not a
    plain number fails the job with an error naming the column. The result is
    lazy and keeps one row per input row.

    ``strict=False`` turns such text into null instead. Use it only for rows
    whose numbers were validated already (such as files that passed the
    landing check): the failing conversion must not be evaluated on rows a
    later join or filter would remove, and Catalyst may push predicates on
    the converted columns below such joins.
    """
    present = set(raw.columns)
    missing = [c for c in SALES_COLUMNS if c not in present]
    if missing:
        raise MissingColumnError(f"required column(s) missing from input: {', '.join(missing)}")
    kept = [F.col(c) for c in keep if c in present]
    fecha, region, producto, cantidad, precio = (nullify_tokens(F.col(c).cast("string"), tokens) for c in SALES_COLUMNS)
    if strict:
        # Validate every row once, in a filter that stays below any predicate
        # later pushed through this projection; the projection then converts
        # with plain casts.
        checked = raw.filter(number_guard(cantidad, precio))
        quantity, price = quantity_from_valid_text(cantidad), price_from_valid_text(precio)
    else:
        checked = raw
        quantity = parse_quantity(cantidad, "cantidad", strict=False)
        price = parse_price(precio, "precio_unitario", strict=False)
    return checked.select(
        *kept,
        fecha.alias("fecha"),
        region.alias("region"),
        producto.alias("producto"),
        quantity.alias("cantidad"),
        price.alias("precio_unitario"),
    )


def null_counts(conformed: DataFrame, cols=SALES_COLUMNS) -> DataFrame:
    """Number of null values per required column: one row per column, zeros included.

    One global aggregate (partial counts per partition, then a single merge)
    followed by an unpivot of its single row.
    """
    wide = conformed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "null_rows").select(
        "column_name", F.col("null_rows").cast("bigint").alias("null_rows")
    )


class NullValuesError(ValueError):
    """Required values are missing; ``counts`` maps column name to null rows."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        bad = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"required values are missing: {bad}")


def require_not_null(conformed: DataFrame, cols=SALES_COLUMNS) -> DataFrame:
    """Fail with ``NullValuesError`` when any required value is null.

    Runs one aggregate job and returns the per-column counts (all zero) when
    the check passes, so callers can log them.
    """
    counts = null_counts(conformed, cols)
    found = {r["column_name"]: int(r["null_rows"]) for r in counts.collect()}
    if any(found.values()):
        raise NullValuesError(found)
    return counts
