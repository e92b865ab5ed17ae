"""Column expressions used across the jobs. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str methods see it: Unicode White_Space plus the
# information separators U+001C..U+001F, which Java's \s leaves out.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS = "(?U)" + WHITESPACE_CLASS

# Characters a cleaned vendor name may keep: ASCII letters, digits, whitespace, '-' and '&'.
_NAME_DROP = r"(?U)[^A-Za-z0-9\s\x{1c}-\x{1f}\-&]"

# Plain decimal with at least one fraction digit and no exponent; Java's formatter
# emits the shortest digits that read back as the same double.
PLAIN_DECIMAL_PATTERN = "0.0###################"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_divide(numerator, denominator) -> Column:
    """``numerator / denominator`` as doubles, with IEEE results for a zero divisor.

    A zero divisor gives +infinity or -infinity by the numerator's sign and NULL for
    0/0; Spark's own division raises under ANSI mode instead. NULL in, NULL out.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def guarded_divide(numerator, denominator, default: float = 0.0) -> Column:
    """``numerator / denominator`` when the divisor is positive, else ``default``."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d > 0, n / d).otherwise(F.lit(default))


def strip_text(c) -> Column:
    """Remove leading and trailing whitespace (any Unicode whitespace); keep case and inner text."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def clean_vendor_name(c) -> Column:
    """Normalise a raw vendor name for display and grouping.

    Deletes every character other than ASCII letters, digits, whitespace, '-' and
    '&'; collapses whitespace runs to one space and trims; then upper-cases a
    letter that starts the text or follows any non-letter and lower-cases the rest
    ('BROWN-FORMAN a&b 3rd' becomes 'Brown-Forman A&B 3Rd'). NULL or an empty
    result becomes 'Unknown'.
    """
    kept = F.regexp_replace(_col(c), _NAME_DROP, "")
    squeezed = F.regexp_replace(kept, f"{_WS}+", " ")
    trimmed = F.regexp_replace(squeezed, "^ | $", "")
    # A new word starts after every non-letter, so split there and capitalise each piece.
    pieces = F.split(trimmed, "(?<=[^A-Za-z])")
    titled = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.coalesce(F.nullif(titled, F.lit("")), F.lit("Unknown"))


def format_pattern(c, pattern: str) -> Column:
    """``format_number`` with a decimal pattern (no grouping separators unless asked)."""
    return F.call_function("format_number", _col(c).cast("double"), F.lit(pattern))


def plain_decimal(c) -> Column:
    """Shortest decimal text of a double with at least one fraction digit and no exponent."""
    return format_pattern(c, PLAIN_DECIMAL_PATTERN)


def compact_amount(c) -> Column:
    """Dollar label: millions as '2.50M', thousands as '1.12K', anything else plain.

    Two-decimal rounding is half-to-even on the exact binary value, so 1125.0
    gives '1.12K'. Negative amounts always take the plain form ('-5000.0').
    """
    x = _col(c).cast("double")
    return (
        F.when(x >= 1_000_000, F.concat(format_pattern(x / 1_000_000, "0.00"), F.lit("M")))
        .when(x >= 1_000, F.concat(format_pattern(x / 1_000, "0.00"), F.lit("K")))
        .otherwise(plain_decimal(x))
    )


def nan_to_null(c) -> Column:
    """Treat NaN as missing, as the rest of the package does."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
