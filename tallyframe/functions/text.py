"""Text expressions behind word counting.

Words are the pieces of a lower-cased line between runs of delimiters.  The
delimiters are whitespace (space, tab, newline, vertical tab, form feed,
carriage return) and the punctuation ``. , ; " -``.  Apostrophes stay inside
words, so ``cat's`` and ``cats'`` are words of their own; ``!``, ``?``,
digits, non-breaking spaces and non-ASCII letters stay inside words too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one run of word delimiters: space, tab,
# newline, vertical tab, form feed, carriage return, period, comma,
# semicolon, double quote and hyphen-minus.
WORD_DELIMITERS = r'[ \t\n\x0B\f\r.,;"-]+'

# A stricter choice for noisy text: anything but letters, digits and
# apostrophes separates words.
LETTER_DELIMITERS = r"[^\p{L}\p{N}']+"

# Every character from U+0000 to U+0020: what a line reader strips from the
# ends of a line (the JVM's String.trim rule).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def lowercase(col: Column) -> Column:
    """Fold case with the default Unicode mapping, so ``It`` equals ``it``."""
    return F.lower(col)


def tokenize(col: Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """Lower-case ``col`` and split it at every run of ``delimiters``.

    The result keeps an empty piece where a line starts or ends with a run,
    and an empty line gives one empty piece, as a plain regex split does.
    """
    return F.split(lowercase(col), delimiters, -1)


def non_empty(tokens: Column) -> Column:
    """The pieces of a token array that are not the empty string."""
    return F.filter(tokens, lambda t: t != F.lit(""))


def word_tokens(col: Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """The words of a line: its non-empty lower-cased pieces."""
    return non_empty(tokenize(col, delimiters))


def trim_control(col: Column) -> Column:
    """Strip every character up to U+0020 from both ends of a string.

    Plain ``trim`` strips only spaces; line readers also drop tabs, carriage
    returns and other control characters.  Characters above U+0020, such as
    the non-breaking space, are kept.
    """
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def word_count_line(word: Column, count: Column) -> Column:
    """Render one count as ``word,count`` with no quotes or spaces."""
    return F.concat(word, F.lit(","), count.cast("string"))
