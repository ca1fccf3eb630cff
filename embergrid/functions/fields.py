"""Parse raw text fields into typed values. Each parser returns NULL for invalid input.

Spark's casts alone are too lenient: they parse `2015` as 2015-01-01 and accept `1d` or `inf` as numbers.
"""

# Year-first date, optionally followed by a time of day.
TIME_PATTERN = (
    r"\A(?!0000)\d{4}[-/]\d{1,2}[-/]\d{1,2}(?:[ T]\d{1,2}:\d\d(?::\d\d(?:\.\d++)?)?)?\z"
)
# Decimal number with an optional exponent, or NaN.
NUMBER_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"


def parse_time(text: str) -> str:
    """Parse a TIMESTAMP_NTZ. Missing time fields default to zero; fractions are truncated to microseconds."""
    return f"if({text} RLIKE r'{TIME_PATTERN}', try_cast(replace({text}, '/', '-') AS TIMESTAMP_NTZ), NULL)"


def parse_number(text: str) -> str:
    """Parse a number to the nearest DOUBLE."""
    return f"if({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def is_finite(number: str) -> str:
    """Return a predicate that is false for NULL, NaN and infinite values."""
    return f"coalesce(abs({number}) < double('Infinity'), false)"
