"""Column expressions shared by every step."""

from sedimento.functions.numeric import NUMBER_PATTERN, is_number_text, parse_bigint, parse_double, to_bigint, to_double
from sedimento.functions.text import WHITESPACE, clean_code, packed_texts, unpacked_texts, utrim

__all__ = [
    "NUMBER_PATTERN",
    "WHITESPACE",
    "clean_code",
    "is_number_text",
    "packed_texts",
    "parse_bigint",
    "parse_double",
    "to_bigint",
    "to_double",
    "unpacked_texts",
    "utrim",
]
