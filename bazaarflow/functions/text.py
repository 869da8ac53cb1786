"""Text and byte cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a strict store accepts: whitespace controls U+0009-U+000D, printable ASCII
# U+0020-U+007E and the Russian alphabet а-я, А-Я, ё, Ё. Everything else is removed.
WHITELIST_REMOVE_PATTERN = "[^\\x{0009}-\\x{000D}\\x{0020}-\\x{007E}а-яА-ЯёЁ]"

# One well-formed UTF-8 sequence, written over the upper-case hex text of the bytes
# (Unicode Table 3-7). Surrogates (ED A0-BF ..) and overlong forms (C0, C1, E0 80-9F, F0 80-8F)
# are not well formed.
_WELL_FORMED_UTF8_HEX = "|".join(
    [
        "[0-7][0-9A-F]",
        "(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]",
        "E0[AB][0-9A-F][89AB][0-9A-F]",
        "(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]",
        "ED[89][0-9A-F][89AB][0-9A-F]",
        "F0(?:9[0-9A-F]|[AB][0-9A-F])(?:[89AB][0-9A-F]){2}",
        "F[1-3](?:[89AB][0-9A-F]){3}",
        "F48[0-9A-F](?:[89AB][0-9A-F]){2}",
    ]
)
# Scanning left to right, each step consumes either one well-formed sequence (kept through the
# group) or exactly one byte (dropped), so matches stay aligned on byte boundaries.
_SCRUB_HEX_PATTERN = f"({_WELL_FORMED_UTF8_HEX})|[0-9A-F]{{2}}"


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8; null for null."""
    return F.is_valid_utf8(value.cast("string"))


def scrub_invalid_utf8(value: Column) -> Column:
    """Keep exactly the bytes of well-formed UTF-8 sequences, in order; drop all others.

    Valid input is returned untouched (even with a genuine U+FFFD); only invalid values go
    through the byte-level rewrite, which runs on the JVM over the hex text of the value.
    """
    repaired = F.unhex(F.regexp_replace(F.hex(value), _SCRUB_HEX_PATTERN, "$1"))
    return F.when(is_valid_utf8(value), value).otherwise(repaired)


def whitelist_chars(text: Column) -> Column:
    """Remove every character a strict store rejects; null stays null."""
    return F.regexp_replace(text, WHITELIST_REMOVE_PATTERN, "")


def nonempty(text: Column) -> Column:
    """The text unless it is null or the empty string (spaces count as content)."""
    return F.when(text != F.lit(""), text)


def routing_key(marketplace: Column, product_id: Column) -> Column:
    """Message key: the marketplace, else the product id, else none; only '' counts as missing."""
    return F.coalesce(nonempty(marketplace), nonempty(product_id))
