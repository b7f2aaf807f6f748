"""Text comparison and normalization."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
)

# Transliterations for letters that Unicode does not decompose, such as those with a stroke.
_LETTER_TRANSLITERATIONS = {
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ħ": "h",
    "ı": "i",
    "ł": "l",
    "ß": "s",
    "ς": "σ",
}

# Latin and Greek code point ranges that contain accented letters.
_ACCENTED_RANGES = (range(0x00C0, 0x0250), range(0x0386, 0x03CF), range(0x1E00, 0x1F00))

# Maps letters that usually sound alike in names to a canonical letter.
_PHONETIC_SUBSTITUTIONS = {"c": "k", "q": "k", "w": "v", "y": "i", "z": "s"}


def is_one_of(column: str, values: Iterable | str | int) -> Column:
    """Check that the column exactly matches one of the values. Also accepts a single value."""
    return col(column).isin([values] if isinstance(values, str | int) else list(values))


def normalize_integer_text(text: str | int, label: str) -> str:
    """Strip whitespace from user input, raising ``ValueError`` if it is not an integer."""
    digits = str(text).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", digits):
        raise ValueError(f"{label} {text!r} is not an integer")
    return digits


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces from the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_campus_id(campus_id: Column | str) -> Column:
    """Trim spaces from a campus id and uppercase its ASCII letters; null if empty."""
    return translate(
        trim_to_null(campus_id), string.ascii_lowercase, string.ascii_uppercase
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove accents and non-letter characters; null if no letters remain."""
    char_map = _build_unaccent_map() | _LETTER_TRANSLITERATIONS
    unaccented = translate(lower(name), "".join(char_map), "".join(char_map.values()))
    return nullif(regexp_replace(unaccented, r"\P{L}+", ""), lit(""))


def spelling_key(normalized_name: Column | str) -> Column:
    """Build a phonetic key that common spelling variants share from :func:`normalize_name` output."""
    without_ph = replace(normalized_name, lit("ph"), lit("f"))
    phonetic = translate(
        without_ph,
        "".join(_PHONETIC_SUBSTITUTIONS),
        "".join(_PHONETIC_SUBSTITUTIONS.values()),
    )
    silent_h_or_double = r"(?<=[kt])h|(.)(?=\1)"
    return regexp_replace(phonetic, silent_h_or_double, "")


def _build_unaccent_map() -> dict[str, str]:
    letters = (chr(code_point) for block in _ACCENTED_RANGES for code_point in block)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if letter.islower() and base != letter
    }
