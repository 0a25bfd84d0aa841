"""Names of places and stations in a form that spelling habits don't change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character that Unicode calls white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def fold_name(name: Column | str) -> Column:
    """Trim surrounding white space (any Unicode space) and lower-case."""
    return F.lower(F.trim(name, F.lit(WHITE_SPACE)))
