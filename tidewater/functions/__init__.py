"""Column expressions shared by the operators, and SQL functions registered on a session."""

from tidewater.functions.text import (
    java_string_hash, split_fields, strict_int, strict_long, tokens, utf16_length, utf8_text,
)
from tidewater.functions.time import epoch_ms, utc_format

__all__ = ["epoch_ms", "java_string_hash", "split_fields", "strict_int", "strict_long", "tokens",
           "utc_format", "utf16_length", "utf8_text"]
