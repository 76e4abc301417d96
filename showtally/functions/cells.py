"""Parse spreadsheet cells into typed values. Malformed cells never fail the job."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, month, regexp_extract

from showtally.functions.dates import ISO_DATE
from showtally.functions.text import clean_text, fold

# Values parsed as true in a flag cell, and the Korean "month" suffix in labels such as 7월.
TRUE_VALUES = ("1", "true", "y", "yes")
MONTH_SUFFIX = "월"


def as_bool(cell: Column | str) -> Column:
    """Check whether the trimmed cell is in `TRUE_VALUES`, ignoring case. Never returns null."""
    return fold(cell).isin(*TRUE_VALUES)


def strict_int(cell: Column | str) -> Column:
    """Parse a cell of ASCII digits as an int. Return null for other input or on overflow."""
    return regexp_extract(clean_text(cell), r"^[0-9]+\z", 0).try_cast("int")


def leading_int(cell: Column | str) -> Column:
    """Parse the cell's leading signed integer ('3위' gives 3), defaulting to 0."""
    digits = regexp_extract(clean_text(cell), r"^[+-]?[0-9]+", 0)
    return coalesce(digits.try_cast("int"), lit(0))


def strict_date(cell: Column | str) -> Column:
    """Parse the trimmed cell as a strict yyyy-MM-dd date. Return null if it is invalid."""
    return regexp_extract(clean_text(cell), rf"^{ISO_DATE}\z", 0).try_cast("date")


def month_label(cell: Column | str) -> Column:
    """Return a full date's month label ('5월'), an existing label as is ('07월'), or ''."""
    label_from_date = concat(month(strict_date(cell)).cast("string"), lit(MONTH_SUFFIX))
    existing_label = regexp_extract(
        clean_text(cell), rf"^[0-9]{{1,2}}{MONTH_SUFFIX}\z", 0
    )
    return coalesce(label_from_date, existing_label)
