"""String folding: trimmed, accent-free, lower-case text.

Spark has no ``unaccent``; the fold is a ``translate`` whose table is built
from Unicode decomposition, so it stays a JVM expression inside whole-stage
codegen.  Letters that do not decompose but are folded by convention are
mapped explicitly.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters without a canonical decomposition that are folded as well, and the
# text they become.
EXTRA_FOLDS = {"ß": "ss", "ẞ": "SS", "ł": "l", "Ł": "L", "ø": "o", "Ø": "O", "æ": "ae", "Æ": "AE"}

# Code-point ranges scanned for decomposable letters: Latin-1 Supplement
# through Latin Extended-B, Greek and Cyrillic, Latin Extended Additional, and
# the Kelvin and Angstrom signs.
_RANGES = [(0x00C0, 0x0250), (0x0370, 0x0530), (0x1E00, 0x1F00), (0x212A, 0x212C)]


@functools.lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each accented letter to its base.

    Combining marks (U+0300-U+036F) come last in ``from`` with no partner in
    ``to``, so ``translate`` deletes them from already decomposed text.
    """
    src, dst = [], []
    for lo, hi in _RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            if ch in EXTRA_FOLDS:
                continue
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    marks = [chr(cp) for cp in range(0x0300, 0x0370)]
    return "".join(src) + "".join(marks), "".join(dst)


def strip_accents(col: Column) -> Column:
    """Remove accents: decompose and drop combining marks, plus ``EXTRA_FOLDS``."""
    src, dst = accent_table()
    col = F.translate(col, src, dst)  # first, since an accented ø or æ leaves one of the extra letters
    for ch, rep in EXTRA_FOLDS.items():
        col = F.replace(col, F.lit(ch), F.lit(rep))
    return col


def fold(col: Column) -> Column:
    """Trim spaces (U+0020 only) at both ends, strip accents, lower-case.

    NULL stays NULL.  Folding is idempotent.
    """
    return F.lower(strip_accents(F.trim(col)))


def fold_element(col: Column) -> Column:
    """Fold one preference-list element: unaccent, lower-case, drop double quotes, trim."""
    return F.trim(F.replace(F.lower(strip_accents(col.cast("string"))), F.lit('"'), F.lit("")))


def fold_array(col: Column) -> Column:
    """Fold every element of an array, keeping order and repeats."""
    return F.transform(col, fold_element)
