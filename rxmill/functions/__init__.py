"""Column expressions. All use built-in Spark functions, so no rows are serialized to Python."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column for either a column or its name, as built-in Spark functions accept."""
    return F.col(value) if isinstance(value, str) else value
