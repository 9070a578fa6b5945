"""Scalar building blocks: null tokens, number parsing, sale dates and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five required sales columns, in the order reports and checks name them.
SALES_COLUMNS = ("fecha", "region", "producto", "cantidad", "precio_unitario")

# Texts that mean "missing" in a sales field: the default NA markers of the
# pandas CSV reader, matched exactly (case and white space matter).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A whole quantity: optional sign, digits, and a fraction that is absent or all zeros.
QUANTITY_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# A plain decimal price: optional sign, digits with an optional fraction.
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A sale date: YYYY-MM-DD, optionally followed by a time of day and a UTC offset.
DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)

# Below the first, amounts are summed with ten decimal places; below the second, as whole numbers.
USUAL_AMOUNT, LARGE_AMOUNT = 1e18, 1e27


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_tokens(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """The text itself, or null when it is null or one of ``tokens``."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def _invalid(name: str, text: Column, strict: bool = True) -> Column:
    if not strict:
        return F.lit(None)
    return F.raise_error(F.concat(F.lit(f"invalid number in column {name}: '"), text, F.lit("'")))


def parse_quantity(c: str | Column, name: str = "cantidad", strict: bool = True) -> Column:
    """Whole number from text such as ``3``, ``3.0`` or ``-2``.

    Null stays null. Any other text, or a value beyond the 64-bit range, makes
    the running job fail with an error naming ``name``; the check is part of
    the same scan, so validation costs no extra pass over the data. With
    ``strict=False`` such text gives null instead.
    """
    c = _col(c)
    whole = quantity_from_valid_text(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(c.rlike(QUANTITY_PATTERN), F.coalesce(whole, _invalid(name, c, strict).cast("bigint")))
        .otherwise(_invalid(name, c, strict).cast("bigint"))
    )


def quantity_is_valid(c: str | Column) -> Column:
    """True when non-null text is a quantity ``parse_quantity`` accepts."""
    c = _col(c)
    return c.rlike(QUANTITY_PATTERN) & quantity_from_valid_text(c).isNotNull()


def quantity_from_valid_text(c: str | Column) -> Column:
    """The whole number of a quantity text already known to be valid (its
    integer part; the fraction is all zeros). No regular expression."""
    return F.substring_index(_col(c), ".", 1).try_cast("bigint")


def price_from_valid_text(c: str | Column) -> Column:
    """The double of a price text already known to be valid."""
    return _col(c).try_cast("double")


def number_guard(quantity: str | Column, price: str | Column) -> Column:
    """True for every row, after failing the job on an invalid quantity or
    price text (nulls pass). Used as a filter so that the check runs once per
    row, before any other predicate, whatever Catalyst pushes below it."""
    q, p = _col(quantity), _col(price)
    return (
        F.when(q.isNotNull() & ~quantity_is_valid(q), _invalid("cantidad", q).cast("boolean"))
        .when(p.isNotNull() & ~price_is_valid(p), _invalid("precio_unitario", p).cast("boolean"))
        .otherwise(F.lit(True))
    )


def price_is_valid(c: str | Column) -> Column:
    """True when non-null text is a price ``parse_price`` accepts."""
    return _col(c).rlike(PRICE_PATTERN)


def parse_price(c: str | Column, name: str = "precio_unitario", strict: bool = True) -> Column:
    """Nearest double to a plain decimal text, so ``10.5`` equals ``10.50``.

    Null stays null; any other text fails the job with an error naming
    ``name`` (or gives null with ``strict=False``).
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c.rlike(PRICE_PATTERN), c.try_cast("double"))
        .otherwise(_invalid(name, c, strict).cast("double"))
    )


def sale_date(c: str | Column) -> Column:
    """UTC calendar date of a sale date text, or null when it is not a valid date.

    Accepts ``YYYY-MM-DD`` naming a real day, optionally followed by a space or
    ``T``, a time of day and a zone (``Z`` or ``+hh:mm``/``-hh:mm``). With a
    zone the instant is moved to UTC first, which can change the day.
    """
    c = _col(c)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    has_time = F.length(c) > 10
    minute_of_day = F.when(
        has_time,
        F.substring(c, 12, 2).try_cast("int") * 60 + F.substring(c, 15, 2).try_cast("int"),
    ).otherwise(F.lit(0))
    has_offset = (F.length(c) > 16) & F.substring(c, -6, 1).isin("+", "-")
    offset = F.when(
        has_offset,
        F.when(F.substring(c, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(c, -5, 2).try_cast("int") * 60 + F.substring(c, -2, 2).try_cast("int")),
    ).otherwise(F.lit(0))
    utc_minutes = F.unix_date(day).cast("bigint") * 1440 + minute_of_day - offset
    return F.when(
        c.rlike(DATE_PATTERN),
        F.date_from_unix_date(F.floor(utc_minutes / 1440).cast("int")),
    )


def sale_year(c: str | Column) -> Column:
    """Calendar year (UTC) of a sale date text, or null."""
    return F.year(sale_date(c))


def sale_month(c: str | Column) -> Column:
    """Calendar month 1 to 12 (UTC) of a sale date text, or null."""
    return F.month(sale_date(c))


def line_amount(quantity: str | Column = "cantidad", price: str | Column = "precio_unitario") -> Column:
    """Amount of a sale line: quantity times unit price, as a double, unrounded."""
    return _col(quantity).cast("double") * _col(price)


def total_amount(c: str | Column) -> Column:
    """Aggregate: the sum of double amounts, the same whatever order the rows come in.

    Amounts are added as decimals and become doubles once, at the end: those
    below 10**18 with ten places, larger ones as the whole numbers they are.
    From 10**27, more than any sale amounts to, they are added as doubles, so
    such a sum may depend on the order in its last digits.
    """
    c = _col(c)
    size = F.abs(c)
    usual = F.when(size < USUAL_AMOUNT, c.try_cast("decimal(28,10)")).when(c.isNotNull(), F.lit(0).cast("decimal(28,10)"))
    large = F.when((size >= USUAL_AMOUNT) & (size < LARGE_AMOUNT), c.try_cast("decimal(28,0)"))
    beyond = F.when(size >= LARGE_AMOUNT, c)
    return F.sum(usual).cast("double") + F.coalesce(F.sum(large).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(beyond), F.lit(0.0))


def mean_amount(c: str | Column) -> Column:
    """Aggregate: the mean of double amounts, the same whatever order the rows come in."""
    return total_amount(c) / F.count(_col(c))


def round_money(c: str | Column) -> Column:
    """Round to cents with halves to even, in double arithmetic (x * 100, rint, / 100)."""
    return F.rint(_col(c) * 100) / 100


def has_null(cols=SALES_COLUMNS) -> Column:
    """True when any of ``cols`` is null."""
    out = F.lit(False)
    for c in cols:
        out = out | _col(c).isNull()
    return out


def null_columns(cols=SALES_COLUMNS) -> Column:
    """Names of the null columns among ``cols``, in the given order."""
    return F.array_compact(F.array(*[F.when(_col(c).isNull(), F.lit(c)) for c in cols]))
