"""Word extraction from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: blank, tab, newline, carriage return, form feed.
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def normalize_word(piece: Column) -> Column:
    """Keep ASCII letters and apostrophes, strip outer apostrophes, lower-case.

    Every other character is deleted, not treated as a separator, so
    ``doubled-up`` becomes ``doubledup``.
    """
    letters = F.regexp_replace(piece, r"[^A-Za-z']", "")
    return F.lower(F.regexp_replace(letters, r"^'+|'+$", ""))


def words_of(text: Column) -> Column:
    """Array of the normalised, non-empty words of a text column."""
    pieces = F.split(text, WORD_SEPARATORS)
    return F.filter(F.transform(pieces, normalize_word), lambda w: w != F.lit(""))
