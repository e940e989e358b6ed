"""Title case as the cleaning step applies it to city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters; everything else is kept as it is.
WORD_OR_GAP = r"\p{L}+|\P{L}+"


def _cap(run: Column) -> Column:
    # Non-letter runs have no case, so upper/lower leave them unchanged.
    return F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30)))


def title_case(col: str | Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Unlike ``initcap``, a letter after an apostrophe, hyphen, slash or digit
    starts a word (``d'oeste`` gives ``D'Oeste``).  Null stays null, the empty
    string stays empty and spaces are kept.  Applying it twice changes nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(WORD_OR_GAP), 0)
    return F.array_join(F.transform(runs, _cap), "")
