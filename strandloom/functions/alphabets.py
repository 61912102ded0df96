"""DNA, RNA and protein alphabets: names, valid residues, case normalization and complements."""

import re
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, reverse, translate, when

from strandloom.functions.text import ascii_lower, ascii_upper, map_values

# Valid residues in normalized case: bases or amino acids, IUPAC ambiguity codes, and the stop and gap symbols.
RESIDUES = {
    "DNA": "acgtryswkmbdhvn-",
    "RNA": "acguryswkmbdhvn-",
    "PROTEIN": ascii_uppercase + "*-",
}
ALPHABETS = tuple(RESIDUES)

# Maps the alphabet names in parsed records to labels. Protein has variants with and without a terminator symbol.
ALPHABET_LABELS = {
    "DNA": "DNA",
    "RNA": "RNA",
    "PROTEIN": "PROTEIN",
    "PROTEIN-TERM": "PROTEIN",
}

# Complementary pairs of bases and ambiguity codes; s, w, n and the gap are their own complements.
COMPLEMENTS = {
    "DNA": ("at", "cg", "ry", "km", "bv", "dh"),
    "RNA": ("au", "cg", "ry", "km", "bv", "dh"),
}


def alphabet_column(alphabet: str | Column) -> Column:
    """Validate an alphabet label and return it as a literal column. A column is returned unchanged."""
    if isinstance(alphabet, Column):
        return alphabet
    if alphabet not in ALPHABETS:
        raise ValueError(
            f"alphabet must be one of {', '.join(ALPHABETS)}, got {alphabet!r}"
        )
    return lit(alphabet)


def is_valid_sequence(
    residues: Column, alphabet: Column, ignoring: str = "", t_as_u: bool = False
) -> Column:
    """Return whether every character is a residue of the alphabet (case-insensitive) or is listed in `ignoring`.

    Returns null if the sequence is null or the alphabet is unknown. With `t_as_u`, RNA may use t in place of u.
    """

    def matches_alphabet(label: str) -> Column:
        letters = RESIDUES[label] + ("t" if t_as_u else "")
        allowed_chars = "".join(
            sorted(set(letters.lower() + letters.upper() + ignoring))
        )
        return residues.rlike(rf"\A[{re.escape(allowed_chars)}]*\z")

    return map_values(alphabet, {label: matches_alphabet(label) for label in ALPHABETS})


def normalize_case(
    residues: Column | str, alphabet: Column, checked: bool = False
) -> Column:
    """Convert protein to upper case, and DNA and RNA to lower case.

    Set `checked` to use a faster path when the residues are known to be ASCII.
    """
    upper, lower = (F.upper, F.lower) if checked else (ascii_upper, ascii_lower)
    return when(alphabet == "PROTEIN", upper(residues)).otherwise(lower(residues))


def reverse_complement(residues: Column | str, alphabet: str = "DNA") -> Column:
    """Return the reverse complement, preserving case. Characters without a complement are not substituted."""
    pairs = [
        convert_case(pair)
        for convert_case in (str.lower, str.upper)
        for pair in COMPLEMENTS[alphabet]
    ]
    return reverse(
        translate(residues, "".join(pairs), "".join(pair[::-1] for pair in pairs))
    )


def mask_ambiguous_bases(residues: Column | str) -> Column:
    """Convert the sequence to upper case and replace everything except A, C, G and T with N."""
    return F.upper(regexp_replace(residues, "[^ACGTNacgtn]", "N"))
