"""Normalised match keys for names and addresses."""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
    trim,
    when,
)

# ASCII transliteration tables for Latin letters with no Unicode decomposition and for the Russian alphabet.
_STROKED = "đħıłøŧ"
_UNSTROKED = "dhilot"
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщыэюя"
_ROMANISED = "abvgdeezzijklmnoprstufhccssyeua"

_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))

# Matches from the house number to the end of the line or the comma before the region.
_STREET_LINE_PATTERN = r"\d+(?:/\d+)? [^,\n]+"


def fold(text: Column) -> Column:
    """Lowercase text, strip accents and transliterate Cyrillic letter by letter, for input in any Unicode form."""
    char_map = dict(zip(_STROKED + _CYRILLIC, _UNSTROKED + _ROMANISED, strict=True))
    for letter in map(chr, chain(*_LATIN_BLOCKS)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and letter.islower():
            char_map[letter] = char_map.get(base, base)
    stripped = regexp_replace(lower(text), r"\p{M}", "")
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(stripped, "".join(char_map), "".join(char_map.values()))
    )


def tokenize_name(name: Column) -> Column:
    """Split a name into normalised alphanumeric tokens, reordering 'Family, Given' to 'Given Family'."""
    reordered = regexp_replace(name, r"\A([^,]+),([^,]+)\z", "$2 $1")
    return regexp_extract_all(fold(reordered), lit(r"[\p{L}\p{N}]+"), 0)


def name_key(name: Column) -> Column:
    """Concatenate the tokens from :func:`tokenize_name` without a separator."""
    return array_join(tokenize_name(name), "")


def district_key(address: Column) -> Column:
    """Extract the lowercase region and postcode from an address. Return null if they are missing."""
    return nullif(regexp_extract(lower(address), r", ([a-z]{2,3} \d{4})\b", 1), lit(""))


def address_key(address: Column) -> Column:
    """Extract the normalised street line, excluding surrounding notes and region. Return null for a blank address.

    Falls back to the full address if there is no house number.
    """
    normalised = regexp_replace(fold(address), r"\h+", " ")
    street_line = nullif(regexp_extract(normalised, _STREET_LINE_PATTERN, 0), lit(""))
    return nullif(trim(coalesce(street_line, normalised)), lit(""))


def typo_variants(key: Column) -> Column:
    """Return the key and all of its single-letter deletions.

    Two keys share a variant if they differ by one deleted, inserted, substituted or moved letter. Digits are
    never deleted, so that numbers differing by one digit stay distinct.
    """
    positions = sequence(lit(1), length(key) + 1)
    non_digit_positions = F.filter(
        positions, lambda pos: ~key.substr(pos, lit(1)).between("0", "9")
    )
    return array_distinct(
        transform(non_digit_positions, lambda pos: overlay(key, lit(""), pos, 1))
    )
