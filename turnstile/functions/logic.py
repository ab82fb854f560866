"""Column helpers for predicates and conditional labels."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def get_struct_fields(struct_col: str, field_names: Iterable[str]) -> dict[str, Column]:
    """Return the given fields of a struct column by name, for use as update assignments."""
    return {name: F.col(struct_col)[name] for name in field_names}


def first_match(otherwise: Column | str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    (name, condition), *rest = conditions.items()
    label = F.when(condition, name)
    for name, condition in rest:
        label = label.when(condition, name)
    return label.otherwise(otherwise)


def is_accepted() -> Column:
    """Return whether a request's ``status`` is ``ACCEPTED``."""
    return F.col("status") == "ACCEPTED"


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(column) for column in columns)
