"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``btrim`` with the White_Space set is a plain character loop, several times cheaper per
    row than the equivalent regular expression; ``trim()`` alone would keep tabs and no-break
    spaces.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def fold(c: str | Column) -> Column:
    """Strip, then upper-case: the comparison form of codes, names and keys."""
    return F.upper(strip(c))


def contains_any(c: Column, words: tuple[str, ...]) -> Column:
    """True when the text contains any of the words (case-sensitive)."""
    cond = None
    for w in words:
        part = c.contains(w)
        cond = part if cond is None else (cond | part)
    return cond


def first_keyword_rule(c: Column, rules: tuple[tuple[tuple[str, ...], str], ...],
                       default: str = "UNDEFINED") -> Column:
    """Label of the first rule whose keywords occur in the text; the default otherwise (null too)."""
    expr = None
    for words, label in rules:
        cond = contains_any(c, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
