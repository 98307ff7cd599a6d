"""Validate lines of input files and parse them into typed fields.

Spark's CSV reader accepts padded, signed and scientific-notation numbers and repairs stray quotes.
Input files must follow a stricter format, so the full line is validated before any field is cast.
The field expressions return null instead of raising an error for lines that fail validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.schemas import PASSENGERS, RATINGS, Layout

LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0

# Number formats accepted in input files. The digit limits prevent integer overflow.
NUMBER_PATTERNS = {
    "int": "[0-9]{1,9}",
    "bigint": "[0-9]{1,18}",
    "double": r"[0-9]+(?:\.[0-9]+)?",
}
PRICE_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]{1,2})?"
# Any CSV field: either fully quoted with inner quotes doubled, or without quotes and commas.
FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
# A CSV field and its trailing comma. The capture group excludes the enclosing quotes.
FIELD_CONTENT_PATTERN = '"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'
# Candidate types for CSV type inference, from narrowest to widest.
SUPPORTED_TYPES = ("int", "bigint", "double", "string")
PLAIN_DOUBLE_PATTERN = f"-?{NUMBER_PATTERNS['double']}|NaN"
ANY_DOUBLE_PATTERN = (
    r"-?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|[+-]?Inf(?:inity)?"
)


def is_rating(line: Column) -> Column:
    """Check that the line is four unquoted, unsigned numbers and the rating is in range."""
    well_formed = _is_full_match(
        line, ",".join(NUMBER_PATTERNS[field.type] for field in RATINGS.fields)
    )
    rating = _extract_unquoted_field(line, RATINGS.names.index("rating"))
    return well_formed & rating.try_cast("double").between(
        LOWEST_RATING, HIGHEST_RATING
    )


def rating_fields(line: Column) -> list[Column]:
    """Parse a valid rating line into typed columns."""
    raw_fields = F.split(line, ",")
    return _cast_fields(
        [F.get(raw_fields, i) for i in range(len(RATINGS.fields))], RATINGS
    )


def rating_fault(line: Column) -> Column:
    """Return the rejection reason: ``header``, ``bad_shape`` (not four fields) or ``bad_value``."""
    return _get_rejection_reason(line, RATINGS, "[^,]*+")


def is_passenger(line: Column) -> Column:
    """Check that the line has 12 CSV fields, an id, and valid or empty numeric fields."""
    patterns = []
    for field in PASSENGERS.fields:
        number_pattern = NUMBER_PATTERNS.get(field.type)
        if number_pattern is None:
            patterns.append(FIELD_PATTERN)
        elif field.name == "passenger_id":
            patterns.append(f'(?:{number_pattern}|"{number_pattern}")')
        else:
            patterns.append(f'(?:{number_pattern}|"{number_pattern}"|"")?')
    return _is_full_match(line, ",".join(patterns))


def passenger_fields(line: Column) -> list[Column]:
    """Parse a valid passenger line into typed columns: unquoted, untrimmed, and null if empty."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_CONTENT_PATTERN), 1
    )
    values = [
        F.nullif(F.replace(F.get(raw_fields, i), F.lit('""'), F.lit('"')), F.lit(""))
        for i in range(len(PASSENGERS.fields))
    ]
    return _cast_fields(values, PASSENGERS)


def passenger_fault(line: Column) -> Column:
    """Return the rejection reason: ``header``, ``bad_shape`` (not 12 fields) or ``bad_value``."""
    return _get_rejection_reason(line, PASSENGERS, FIELD_PATTERN)


def is_sale(line: Column) -> Column:
    """Check that a POS line is ``transaction, product, price``; spaces and ``$`` are optional."""
    return _is_full_match(line, rf"[^,]*+, *+[^,]++, *+{PRICE_PATTERN}\$? *+")


def extract_sale_product(line: Column) -> Column:
    """Extract the trimmed product name from a sale line."""
    return F.trim(_extract_unquoted_field(line, 1))


def extract_sale_price(line: Column) -> Column:
    """Extract the price from a sale line as a decimal that widens to precision 24 when summed."""
    return F.btrim(F.substring_index(line, ",", -1), F.lit(" $")).try_cast(
        "decimal(14,2)"
    )


def value_type(text: Column, double_pattern: str = PLAIN_DOUBLE_PATTERN) -> Column:
    """Infer a CSV value's narrowest type as an index into ``SUPPORTED_TYPES``; null if empty."""
    integer_value = F.when(_is_full_match(text, "-?[0-9]+"), text.try_cast("bigint"))
    return (
        F.when(integer_value.between(-(2**31), 2**31 - 1), SUPPORTED_TYPES.index("int"))
        .when(integer_value.isNotNull(), SUPPORTED_TYPES.index("bigint"))
        .when(_is_full_match(text, double_pattern), SUPPORTED_TYPES.index("double"))
        .when(text != "", SUPPORTED_TYPES.index("string"))
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _get_rejection_reason(line: Column, layout: Layout, field_pattern: str) -> Column:
    has_all_fields = _is_full_match(
        line, ",".join([field_pattern] * len(layout.fields))
    )
    return (
        F.when(line == ",".join(layout.headers), "header")
        .when(has_all_fields, "bad_value")
        .otherwise("bad_shape")
    )


def _extract_unquoted_field(line: Column, index: int) -> Column:
    """Extract one field without splitting the whole line. Assumes the field exists."""
    return F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)


def _cast_fields(values: list[Column], layout: Layout) -> list[Column]:
    return [
        value.try_cast(field.type).alias(field.name)
        for value, field in zip(values, layout.fields)
    ]
