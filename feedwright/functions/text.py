"""Column expressions for names, blanks, counts and check results in the control tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a dataset, table, column or type name for case-insensitive matching."""
    return F.upper(F.trim(text))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def parse_count(text: Column | str) -> Column:
    """Parse trimmed text of 1 to 18 ASCII digits as a bigint. Return null for any other text."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def check_status(passed: Column) -> Column:
    """Return the status of a single check. A null result counts as a failure."""
    return F.when(passed, "Success").otherwise("Failure")


def verdict(passed: Column) -> Column:
    """Return the overall status of a load's checks. A null result counts as a failure."""
    return F.when(passed, "PASS").otherwise("FAIL")
