"""Column expressions that turn delivered categories into join-ready text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a category that was not stated, used in margins and the fitted table.
MARGIN_UNKNOWN = "Unknown or not available"
# Label for a missing value in a dimension table.
DIMENSION_UNKNOWN = "Unknown or not applicable"


def flag_label(col: Column | str, unknown: str = MARGIN_UNKNOWN) -> Column:
    """A nullable boolean as 'TRUE' / 'FALSE', or ``unknown`` when null.

    Spark's own cast gives lower-case text, which would not match margins published with
    upper-case labels, so the spelling is written out here.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(unknown)).when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))


def fill_unknown(col: Column | str, unknown: str = MARGIN_UNKNOWN) -> Column:
    """A text column with nulls replaced by ``unknown``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(unknown))


def replace_zero(col: Column | str, pseudo_count: float) -> Column:
    """A count of exactly zero replaced by ``pseudo_count``; every other count kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 0, F.lit(float(pseudo_count))).otherwise(c.cast("double"))


def checked_count(col: Column | str, what: str = "count") -> Column:
    """The count itself, failing the job on a null or negative value.

    The check is part of the expression, so it runs on the executors while the data is read
    instead of in an extra pass.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c < 0), F.raise_error(F.lit(f"null or negative {what}"))).otherwise(c)
