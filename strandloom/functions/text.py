"""String helpers shared by all formats. A blank is a space or a tab, and case conversion affects only ASCII letters."""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    btrim,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    substring_index,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

BLANKS = " \t"

WIDE_HASH_COLUMNS = ["hash_0", "hash_1"]


def char_count(text: Column | str) -> Column:
    """Return the number of characters as a long."""
    return length(text).cast("long")


def _is_ascii(text: Column | str) -> Column:
    return octet_length(text) == length(text)


def ascii_upper(text: Column | str) -> Column:
    """Convert only ASCII letters to upper case. `upper` would turn some Unicode look-alikes into valid residues."""
    return when(_is_ascii(text), upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def ascii_lower(text: Column | str) -> Column:
    """Convert only ASCII letters to lower case."""
    return when(_is_ascii(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def trim_blanks(text: Column | str) -> Column:
    return btrim(text, lit(BLANKS))


def first_word(text: Column | str) -> Column:
    """Return the text up to the first space or tab."""
    return substring_index(substring_index(text, " ", 1), "\t", 1)


def first_line(text: Column | str) -> Column:
    return substring_index(text, "\n", 1)


def remove_chars(text: Column | str, chars: str) -> Column:
    """Remove a small set of characters from the text. Each `replace` is a byte scan, much faster than `translate`."""
    for char in chars:
        text = replace(text, lit(char))
    return text


def remove_rare_chars(text: Column, chars: str) -> Column:
    """Like `remove_chars`, but optimized for rare characters: `contains` is several times faster than `replace`."""
    has_any = reduce(or_, (text.contains(char) for char in chars))
    return when(has_any, remove_chars(text, chars)).otherwise(text)


def count_occurrences(text: Column | str, chars: str) -> Column:
    """Count the total occurrences of a small set of ASCII characters."""
    return (octet_length(text) - octet_length(remove_chars(text, chars))).cast("long")


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def chunks(text: Column | str, width: int, overlap: int = 0) -> Column:
    """Split the text into an array of chunks that start every `width` characters and overlap by `overlap` characters.

    Uses a single regex pass. Spark's `substring` scans from the start of the text on every call, which would take
    quadratic time on a chromosome.
    """
    if width < 1 or overlap < 0:
        raise ValueError(
            f"width must be positive and overlap not negative, got {width} and {overlap}"
        )
    chunk_pattern = f".{{1,{width}}}+"
    if overlap:
        return regexp_extract_all(
            text, lit(f"(?s)(?=(.{{1,{width + overlap}}}+)){chunk_pattern}"), 1
        )
    return regexp_extract_all(text, lit(f"(?s){chunk_pattern}"), 0)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a long text, for use as a compact grouping or join key."""
    return unhex(sha2(text, 256))


def wide_hash(value: Column | str) -> list[Column]:
    """Return a 128-bit hash as the two long columns `WIDE_HASH_COLUMNS`.

    These are cheaper keys than a `digest`, and in practice just as safe against accidental collisions.
    """
    return [xxhash64(lit(name), value).alias(name) for name in WIDE_HASH_COLUMNS]


def set_hash(member: Column | str) -> list[Column]:
    """Return the aggregates `WIDE_HASH_COLUMNS`, which fingerprint a group of distinct members without collecting it."""
    return [
        bit_xor(hash_column).alias(name)
        for hash_column, name in zip(wide_hash(member), WIDE_HASH_COLUMNS, strict=True)
    ]


def map_values(value: Column, mapping: Mapping[str, str | Column]) -> Column:
    """Look up `value` in `mapping`, returning null if no key matches."""
    (key, mapped_value), *remaining_items = mapping.items()
    result = when(value == key, mapped_value)
    for key, mapped_value in remaining_items:
        result = result.when(value == key, mapped_value)
    return result
