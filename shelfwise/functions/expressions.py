"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Tokens of a normalised yes/no flag, after trimming and lower-casing.
TRUE_TOKENS = ("1", "true", "y", "yes")
FALSE_TOKENS = ("0", "false", "n", "no")

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, white space around it.
# Anything else -- NaN, n/a, "1,5", "12a", "-", empty -- is missing.
NUMBER_TEXT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# What Spark can read as a whole number and as a decimal.  A failed cast costs many
# times a match, so columns full of junk are matched first.
WHOLE_TEXT_PATTERN = r"^[\x00-\x20\x7f]*[+-]?[0-9]+[\x00-\x20\x7f]*\z"
DECIMAL_TEXT_PATTERN = (r"^[\x00-\x20]*[+-]?(\p{Nd}+(\.\p{Nd}*)?|\.\p{Nd}+)"
                        r"([eE][+-]?\p{Nd}+)?[\x00-\x20]*\z")

# Reliability bands: left-closed edges 0.80 and 0.90; the top band's label
# reads ">0.90" but includes 0.90 itself.
BAND_LOW = "<0.80"
BAND_MID = "0.80–0.90"
BAND_HIGH = ">0.90"
BAND_UNKNOWN = "Unknown"
BAND_ORDER = (BAND_LOW, BAND_MID, BAND_HIGH, BAND_UNKNOWN)

# Flow types of a goods movement, in the order they are tested.
SUPPLIER_TO_DC = "Supplier_to_DC"
DC_TO_STORE = "DC_to_Store"
STORE_TO_DC = "Store_to_DC"
STORE_TO_STORE = "Store_to_Store"
OTHER_FLOW = "Other"

MONEY = DecimalType(28, 2)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.btrim(col_(c), F.lit(" \t\n\x0b\f\r"))


def nan_to_null(c: str | Column) -> Column:
    """NaN is the missing value of a double column; make it a real null."""
    return F.nanvl(col_(c).cast("double"), F.lit(None).cast("double"))


def sum0(c: str | Column) -> Column:
    """Sum that gives 0, not null, when every value is missing."""
    return F.coalesce(F.sum(col_(c)), F.lit(0))


def number_from_text(c: str | Column) -> Column:
    """Parse a number sent as text; anything not a plain decimal is null."""
    return F.when(col_(c).rlike(NUMBER_TEXT_PATTERN), col_(c).try_cast("double"))


def coerce_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date in one fixed format; anything else is null (no guessing)."""
    return F.try_to_date(col_(c).cast("string"), fmt)


def normalize_flag(c: str | Column) -> Column:
    """Three-valued flag: 1, 0, or null for anything unrecognised."""
    token = F.lower(strip(col_(c).cast("string")))
    return (F.when(token.isin(*TRUE_TOKENS), F.lit(1))
            .when(token.isin(*FALSE_TOKENS), F.lit(0))
            .cast("int"))


def truthy_flag(c: str | Column) -> Column:
    """Two-valued flag: 1 for a true token, 0 for everything else and null."""
    token = F.lower(strip(col_(c).cast("string")))
    return F.when(token.isin(*TRUE_TOKENS), F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that gives null for a zero or null divisor."""
    return F.try_divide(col_(numerator), col_(denominator))


def ratio_double(numerator: str | Column, denominator: str | Column) -> Column:
    return safe_ratio(col_(numerator).cast("double"), col_(denominator).cast("double"))


def year_month_label(year: str | Column, month: str | Column) -> Column:
    """``YYYYMM`` from a year and a month number; null if either is null."""
    return F.concat(col_(year).cast("int").cast("string"),
                    F.lpad(col_(month).cast("int").cast("string"), 2, "0"))


def reliability_band(score: str | Column) -> Column:
    s = nan_to_null(score)
    return (F.when(s.isNull(), F.lit(BAND_UNKNOWN))
            .when(s < 0.80, F.lit(BAND_LOW))
            .when(s < 0.90, F.lit(BAND_MID))
            .otherwise(F.lit(BAND_HIGH)))


def band_rank(band: str | Column) -> Column:
    """Sort position of a reliability band label."""
    expr = F.when(F.lit(False), F.lit(None))
    for i, label in enumerate(BAND_ORDER):
        expr = expr.when(col_(band) == label, F.lit(i))
    return expr


def classify_flow(from_id: str | Column, from_is_store: Column, from_is_dc: Column,
                  to_is_store: Column, to_is_dc: Column) -> Column:
    """Flow type of a movement; the first matching rule wins.

    Role flags count only when they equal numeric 1, so unknown locations
    and null flags fall through to ``Other``.
    """
    return (F.when(col_(from_id).isNull() & (to_is_dc == 1), F.lit(SUPPLIER_TO_DC))
            .when((from_is_dc == 1) & (to_is_store == 1), F.lit(DC_TO_STORE))
            .when((from_is_store == 1) & (to_is_dc == 1), F.lit(STORE_TO_DC))
            .when((from_is_store == 1) & (to_is_store == 1), F.lit(STORE_TO_STORE))
            .otherwise(F.lit(OTHER_FLOW)))


def is_true(c: Column) -> Column:
    """A predicate where null counts as false."""
    return F.coalesce(c, F.lit(False))


def share_of(condition: Column) -> Column:
    """Share of rows meeting a condition; null rows stay in the denominator."""
    return F.avg(is_true(condition).cast("int"))


def key_text(*cols: str | Column, sep: str = "|") -> Column:
    """Keys joined as text, nulls written ``null`` (for report examples)."""
    return F.concat_ws(sep, *[F.coalesce(col_(c).cast("string"), F.lit("null")) for c in cols])
