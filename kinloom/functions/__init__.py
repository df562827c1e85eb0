"""Column expressions used across the library."""

from kinloom.functions.text import (
    clean_digits,
    clean_text,
    full_name,
    non_empty,
    strip_space,
    suffixes,
    surrogate_key,
)

__all__ = [
    "clean_digits",
    "clean_text",
    "full_name",
    "non_empty",
    "strip_space",
    "suffixes",
    "surrogate_key",
]
