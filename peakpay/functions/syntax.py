"""Regular expressions for validating text in a strict load.

Spark's casts are too permissive: they accept padded integers and parse ``inf`` as a number. These patterns
also enforce integer ranges, so a single match validates a whole line without splitting or casting it.
"""

from pyspark.sql.types import StructType

from peakpay.schemas import get_type_name

#: Matches an integer of any size.
INTEGER_PATTERN = r"\A[+-]?\d++\z"

# Floating-point text follows Java's syntax, which allows padding and a type suffix.
_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HEX_FLOAT_PATTERN = r"0[xX](?:\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"
_FLOAT_PATTERN = rf"[\x00-\x20]*+[+-]?(?:(?:{_DECIMAL_PATTERN}|{_HEX_FLOAT_PATTERN})[fFdD]?|NaN|Infinity)[\x00-\x20]*+"
_TEXT_PATTERN = "[^,]++"


def _bounded_number_pattern(limit: int) -> str:
    """Build a regex for 0 to ``limit``: fewer digits, a lower digit after a shared prefix, or the limit itself."""
    digits = str(limit)
    shorter_pattern = rf"\d{{1,{len(digits) - 1}}}+"
    lower_digit_patterns = (
        rf"{digits[:position]}[0-{int(digit) - 1}]\d{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    )
    return f"0*(?:{'|'.join([shorter_pattern, *lower_digit_patterns, digits])})"


def _integer_pattern(bits: int) -> str:
    """Build a regex for signed integers of this bit width. The first branch is a fast path for short digit strings."""
    max_value = 2 ** (bits - 1) - 1
    return rf"\d{{1,{len(str(max_value)) - 1}}}+|\+?{_bounded_number_pattern(max_value)}|-{_bounded_number_pattern(max_value + 1)}"


#: Patterns for types whose text can be malformed. Booleans, strings and bytes accept any text.
NUMBER_PATTERNS = {
    "int": _integer_pattern(32),
    "long": _integer_pattern(64),
    "float": _FLOAT_PATTERN,
    "double": _FLOAT_PATTERN,
}


def field_pattern(type_name: str) -> str:
    """Build a regex matching a valid, non-empty field of the given type."""
    return rf"\A{_atomic_value_pattern(type_name)}\z"


def line_pattern(schema: StructType) -> str:
    """Build a regex for lines matching ``schema``. Trailing empty fields are ignored, so the last must be non-empty."""
    field_patterns = (
        _atomic_value_pattern(get_type_name(field))
        + ("?" if field.nullable and position < len(schema) else "")
        for position, field in enumerate(schema, 1)
    )
    return rf"\A{','.join(field_patterns)},*+\z"


def _atomic_value_pattern(type_name: str) -> str:
    """Build a regex matching an entire field. The atomic group prevents backtracking when a later field is invalid."""
    return f"(?>(?:{NUMBER_PATTERNS.get(type_name, _TEXT_PATTERN)})(?![^,]))"
