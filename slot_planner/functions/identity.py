"""Normalized matching keys for people, phones, names and locations. Null means no valid key."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    length,
    lit,
    lower,
    nullifzero,
    octet_length,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

PHONE_DIGITS = 10
ZIP_DIGITS = 5

# Maps precomposed lowercase accented Latin letters to their base letters via NFD decomposition.
ACCENT_FOLDING_MAP = {
    letter: parts[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def person_key(email: Column | str = "email") -> Column:
    """Return the trimmed, lowercased email, the best available identifier for a person."""
    trimmed = trim(email)
    return when(trimmed != "", lower(trimmed))


def phone_key(phone: Column | str) -> Column:
    """Return the phone digits as a long, or null unless there are exactly ten, not all zero."""
    # Prefixing ten digits with 1 gives a value in [10**10, 2 * 10**10). Any other digit count is
    # clamped to one of the bounds, so the modulo yields 0. This runs the expensive regex only once.
    prefixed_number = concat(lit("1"), regexp_replace(phone, "[^0-9]+", "")).try_cast(
        "long"
    )
    lower_bound = 10**PHONE_DIGITS
    return nullifzero(
        least(greatest(prefixed_number, lit(lower_bound)), lit(2 * lower_bound))
        % lower_bound
    )


def city_key(city: Column | str = "city") -> Column:
    """Return the trimmed, lowercased city with repeated spaces collapsed."""
    trimmed = trim(city)
    return when(trimmed != "", regexp_replace(lower(trimmed), " {2,}", " "))


def zip_key(zip_code: Column | str = "zip") -> Column:
    """Return the ZIP code without its suffix as an int, so codes missing leading zeros match."""
    return regexp_extract(zip_code, f"[0-9]{{1,{ZIP_DIGITS}}}", 0).try_cast("int")


def address_key(address: Column | str = "address") -> Column:
    """Return the trimmed, lowercased street address."""
    trimmed = trim(address)
    return when(trimmed != "", lower(trimmed))


def household_key(
    address: Column | str = "address", zip_code: Column | str = "zip"
) -> Column:
    """Return a composite key of ``address_key`` and ``zip_key``."""
    return concat(address_key(address), lit("/"), zip_key(zip_code))


def plain_text(text: Column | str) -> Column:
    """Lowercase text and strip accents and non-alphanumeric characters. The result may be empty."""
    lowercased = lower(text)
    translated = translate(
        lowercased, "".join(ACCENT_FOLDING_MAP), "".join(ACCENT_FOLDING_MAP.values())
    )
    unaccented = when(octet_length(text) == length(text), lowercased).otherwise(
        translated
    )
    return regexp_replace(
        unaccented, r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}", ""
    )
