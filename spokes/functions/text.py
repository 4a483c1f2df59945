"""Text Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of letters and digits; everything else separates words.
_RUNS = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"
_WORD = r"^[\p{L}\p{Nd}]"


def title_case(c: str | Column) -> Column:
    """Each run of letters and digits gets its first character upper-cased and the rest
    lower-cased; other characters are kept. ``O'HARE`` gives ``O'Hare``, ``SHARED-LANE``
    gives ``Shared-Lane`` and ``63RD ST`` gives ``63rd St``. NULL stays NULL.

    Spark's ``initcap`` only splits on white space, so words are tokenized here.
    """
    col = F.col(c) if isinstance(c, str) else c
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_WORD), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
