"""Text expressions: tokenizing, printable-ASCII folding and symbol cleaning.

All run as JVM regular expressions inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, functions as F

# White space that separates words: space, tab, line feed, carriage return, form feed.
WHITESPACE_RUN = r"[ \t\n\r\f]+"
NON_PRINTABLE_ASCII = r"[^\x20-\x7E]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text, sep_regex: str = WHITESPACE_RUN) -> Column:
    """Array of the non-empty pieces of `text` split at `sep_regex` (null text gives null)."""
    return F.filter(F.split(col_of(text), sep_regex), lambda t: t != F.lit(""))


def printable_ascii(text) -> Column:
    """Every character outside U+0020..U+007E replaced by a space."""
    return F.regexp_replace(col_of(text), NON_PRINTABLE_ASCII, " ")


def java_split(text, sep: str = ",") -> Column:
    """Split like Java's String.split: trailing empty pieces dropped, leading and inner kept.

    The empty text gives one empty piece and a text made only of separators gives none.
    """
    t = col_of(text)
    esc = "".join("\\" + ch if ch in r".[]{}()*+?^$|\\" else ch for ch in sep)
    stripped = F.regexp_replace(t, f"(?:{esc})+\\z", "")
    return (F.when(t == "", F.array(F.lit("")))
            .when(t.rlike(f"\\A(?:{esc})+\\z"), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def _python_removable(cp: int) -> bool:
    cat = unicodedata.category(chr(cp))
    return cat.startswith("C") or cat == "So"


def _ranges(cps: list[int]) -> str:
    """Character-class body for a sorted list of code points."""
    out, start, prev = [], None, None
    for cp in cps + [None]:
        if cp is not None and prev is not None and cp == prev + 1:
            prev = cp
            continue
        if start is not None:
            out.append(f"\\x{{{start:04X}}}" if start == prev else f"\\x{{{start:04X}}}-\\x{{{prev:04X}}}")
        start = prev = cp
    return "".join(out)


_PATTERNS: tuple[str, str | None] | None = None
_JVM_CLASS = r"[\p{C}\p{So}\x{FE00}-\x{FE0F}"


def _patterns() -> tuple[str, str | None]:
    """The removal class: the JVM's fast category classes, corrected where the JVM's
    Unicode tables disagree with the Unicode database of this runtime.

    The disagreements are found once by testing every BMP code point with the JVM's own
    regular expression (a fixed 63,488-row job) and comparing with `unicodedata`.
    """
    global _PATTERNS
    if _PATTERNS is None:
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        cps = spark.range(0, 0x10000).filter((F.col("id") < 0xD800) | (F.col("id") > 0xDFFF))
        ch = F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE")
        jvm = {r["id"] for r in cps.filter(ch.rlike(_JVM_CLASS + "]")).select("id").collect()}
        keep = sorted(cp for cp in jvm if not _python_removable(cp) and not 0xFE00 <= cp <= 0xFE0F)
        extra = sorted(cp for cp in range(0x10000)
                       if not 0xD800 <= cp <= 0xDFFF and cp not in jvm and _python_removable(cp))
        main = _JVM_CLASS + (f"&&[^{_ranges(keep)}]" if keep else "") + "]"
        _PATTERNS = (main, f"[{_ranges(extra)}]" if extra else None)
    return _PATTERNS


def clean_text(text) -> Column:
    """Remove non-BMP code points, control/format/private/unassigned characters, other
    symbols (So, such as emoji) and variation selectors U+FE00..U+FE0F, then collapse runs
    of spaces to one. Nothing is trimmed."""
    main, extra = _patterns()
    t = col_of(text)
    out = F.regexp_replace(t, r"[\x{10000}-\x{10FFFF}]", "")
    if extra:
        out = F.regexp_replace(out, extra, "")
    out = F.regexp_replace(out, main, "")
    return F.regexp_replace(out, " {2,}", " ")
