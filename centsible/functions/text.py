"""Text folding for matching names typed in different ways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters grouped by the base letter they fold to (precomposed
# forms; decomposed forms lose their combining marks instead).
ACCENT_GROUPS = {
    "a": "àáâãäåāăą",
    "c": "çćč",
    "d": "ď",
    "e": "èéêëēėęě",
    "i": "ìíîïīį",
    "l": "ł",
    "n": "ñńň",
    "o": "òóôõöøōő",
    "r": "ř",
    "s": "śšş",
    "t": "ť",
    "u": "ùúûüūůűų",
    "y": "ýÿ",
    "z": "žźż",
}
ACCENTED = "".join(ACCENT_GROUPS.values())
BASE = "".join(b * len(v) for b, v in ACCENT_GROUPS.items())


def fold_text(c: Column) -> Column:
    """Lower-case, accents folded, blanks collapsed and trimmed; NULL stays NULL."""
    lowered = F.lower(c)
    no_marks = F.regexp_replace(lowered, r"\p{M}", "")
    based = F.translate(no_marks, ACCENTED, BASE)
    return F.trim(F.regexp_replace(based, r"\s+", " "))


def plain_name(c: Column) -> Column:
    """Lower case, with single blanks between words and none around them; NULL stays NULL."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def name_key(c: Column) -> Column:
    """A key equal for names that differ only in case, blanks or Unicode composition.

    The collation compares composed and decomposed letters alike and keeps accents apart. Characters
    that show nothing, such as zero-width spaces, don't count.
    """
    return F.collate(plain_name(c), "UNICODE")
