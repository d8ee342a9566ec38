"""Text expressions over log lines.

All are plain ``Column`` builders, so they stay inside whole-stage code generation
and run in the scan stage of a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields joined into a line's event string, in this order.
EVENT_FIELDS = ("logtype", "system", "keywname", "keywvalue", "logtext")

# Tokens that are never a command name when they follow the word "command".
COMMAND_STOP_WORDS = ("...", "done.", "to")

# Characters that separate command tokens: Unicode white space (which includes the
# no-break space) plus the information separators U+001C..U+001F.
TOKEN_SEPARATORS = r"(?U)[\s\x1c-\x1f]+"



def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_text(*fields) -> Column:
    """Each field preceded by one space, null fields taken as empty, nothing trimmed.

    ``concat_ws`` is not used: it drops the separator together with a null field.
    """
    parts = []
    for f in fields or EVENT_FIELDS:
        parts += [F.lit(" "), F.coalesce(_c(f), F.lit(""))]
    return F.concat(*parts)


def strip_digits(col) -> Column:
    """Delete the ASCII digits 0-9; signs, points and non-ASCII digits stay."""
    return F.regexp_replace(_c(col), "[0-9]+", "")


def command_tokens(col="logtext") -> Column:
    """Colons, commas and single quotes become spaces; split on white-space runs; no empty tokens."""
    spaced = F.translate(_c(col), ":,'", "   ")
    return F.array_remove(F.split(spaced, TOKEN_SEPARATORS), "")


def extract_command(tokens: Column) -> Column:
    """The token after the first token equal to ``command``; null if there is none,
    if ``command`` is the last token, or if the next token is a stop word."""
    pos = F.array_position(tokens, "command")
    nxt = F.when(pos > 0, F.try_element_at(tokens, (pos + 1).cast("int")))
    return F.when(~nxt.isin(*COMMAND_STOP_WORDS), nxt)


# The only non-ASCII characters whose lower case contains a letter a-z: LATIN
# CAPITAL LETTER I WITH DOT ABOVE (lower case "i" + combining dot) and KELVIN SIGN ("k").
LOWER_TO_ASCII = ("\u0130", "\u212a")


def word_pieces(event: Column) -> Column:
    """The word tokens of an event string, before lower-casing: lower-case each piece
    (after exploding them, which keeps the work in generated code) to get the tokens.

    The tokens are defined as: delete the digits, put a break between a lower-case
    ASCII letter and a following upper-case one (``issalignERR`` -> ``issalign ERR``),
    lower-case the text and take every maximal run of ``a-z``.

    For text without the characters of ``LOWER_TO_ASCII`` the same tokens are the
    matches of ``[A-Z]+[a-z]*|[a-z]+`` in the digit-free text, lower-cased: one
    regular-expression pass instead of three, and no lower-casing of the whole string.
    Text with those characters takes the literal steps (its pieces are already lower
    case).
    """
    text = strip_digits(event)
    fast = F.regexp_extract_all(text, F.lit("([A-Z]+[a-z]*|[a-z]+)"), 1)
    split_case = F.regexp_replace(text, r"([a-z])([A-Z])", "$1 $2")
    literal = F.regexp_extract_all(F.lower(split_case), F.lit("([a-z]+)"), 1)
    exotic = text.contains(LOWER_TO_ASCII[0]) | text.contains(LOWER_TO_ASCII[1])
    return F.when(exotic, literal).otherwise(fast)


def word_tokens(event: Column) -> Column:
    """The word tokens of an event string as one array (see :func:`word_pieces`)."""
    return F.transform(word_pieces(event), F.lower)


def mentions_timeout(col="logtext") -> Column:
    """True when the text contains ``timeout`` in any letter case; false for null text."""
    return F.coalesce(F.lower(_c(col)).contains("timeout"), F.lit(False))
