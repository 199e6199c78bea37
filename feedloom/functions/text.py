"""Text column functions: byte decoding, blank tests, entity unescaping, words.

All are built-in Spark expressions, so they run inside whole-stage code
generation on the executors and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, marks, numbers and underscore.
WORD_CLASS = r"[\p{L}\p{M}\p{N}_]"
# A word, optionally carrying the '#' or '@' sign written right before it.
SIGNED_WORD = r"[#@]?" + WORD_CLASS + "+"
# White space that makes a message blank (a keep-alive).
BLANK_PATTERN = r"^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary message bytes as text, repairing invalid UTF-8.

    Every maximal ill-formed subpart becomes one U+FFFD, Unicode's recommended
    practice; a plain cast would keep the bad bytes and ``decode`` would fail.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return (a CRLF file's line)."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or all-white-space text."""
    c = _col(text)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def unescape_entities(text: Column | str) -> Column:
    """Unescape ``&lt;``, ``&gt;`` and then ``&amp;``, once.

    ``&amp;`` goes last so that ``&amp;lt;`` becomes ``&lt;`` and not ``<``.
    """
    c = _col(text)
    return F.replace(F.replace(F.replace(c, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def text_words(text: Column | str) -> Column:
    """The set of words of a text, for term matching.

    The text is lower-cased. Each word counts bare, and a word written right
    after '#' or '@' also counts with that sign ('#rain' gives '#rain' and
    'rain'). NULL text gives NULL.
    """
    signed = F.regexp_extract_all(F.lower(_col(text)), F.lit(SIGNED_WORD), 0)
    both = F.transform(
        signed,
        lambda w: F.when(w.rlike("^[#@]"), F.array(w, w.substr(F.lit(2), F.length(w)))).otherwise(F.array(w)),
    )
    return F.array_distinct(F.flatten(both))


def word_score(text: Column | str, positive: Sequence[str], negative: Sequence[str]) -> Column:
    """Number of a text's words in ``positive`` minus those in ``negative``, repeats counted.

    Words are lower-cased and bare: '#Love' counts as 'love'.
    """
    words = F.regexp_extract_all(F.lower(_col(text)), F.lit(f"{WORD_CLASS}+"), 0)

    def hits(wanted: Sequence[str]) -> Column:
        return F.size(F.filter(words, lambda w: w.isin(*wanted)))

    return hits(positive) - hits(negative)


def phrase_words(piece: Column | str) -> Column:
    """Words of one phrase of a track term, lower-cased, repeats kept once.

    A word keeps a leading '#' or '@', which it must then carry in the post.
    """
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(piece)), F.lit(SIGNED_WORD), 0))
