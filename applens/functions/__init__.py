"""Column expressions shared by every job: number parsing, key checks, UTC time buckets."""

from applens.functions.keys import key_is_well_formed, key_is_short, key_is_spaced, key_is_zero, plain_key
from applens.functions.number import NUMBER_PATTERN, number

__all__ = [
    "NUMBER_PATTERN",
    "number",
    "key_is_well_formed",
    "key_is_short",
    "key_is_spaced",
    "key_is_zero",
    "plain_key",
]
