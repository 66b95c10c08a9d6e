"""General-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as built-in Spark functions do."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct column, using the keyword names as field names."""
    return F.struct(*[as_column(value).alias(name) for name, value in fields.items()])


def first_matching_label(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the key of the first true condition, or `default` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default))
