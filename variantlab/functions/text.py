"""Text helpers: header folding and title case."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def fold_name(name: str | None) -> str | None:
    """Fold a column header: NFKD, drop non-ASCII, trim, lower-case, runs of
    characters outside a-z0-9 become '_', and '_' is trimmed at both ends."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    text = text.strip().lower()
    return _NON_ALNUM.sub("_", text).strip("_")


@pandas_udf(StringType())
def fold_header(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_name`; Spark SQL has no Unicode normalisation.
    It runs once per header field (a few per file), never per data row."""
    return names.map(fold_name)


def title_case(col: Column) -> Column:
    """In each maximal run of letters, upper-case the first letter and
    lower-case the rest; everything else is kept (``a1b x-y`` -> ``A1B X-Y``)."""
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def strip_space(col: Column) -> Column:
    """Trim Unicode white space (including the no-break space) at both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def plain_label(label: Column) -> Column:
    """Label in lower case, trimmed, with one space for each inner run of white space."""
    return F.regexp_replace(strip_space(F.lower(label)), r"(?U)\s+", " ")


def partner_key(partner: Column) -> Column:
    """Partner in lower case without white space, as names are typed freely."""
    return F.regexp_replace(F.lower(partner), r"(?U)\s+", "")


# Ship this module's code with each task, so Python workers need no install
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
