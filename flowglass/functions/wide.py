"""Multi-column expressions for wide DataFrames.

These are built as SQL strings because every ``Column`` call is a Python-to-JVM round trip, which adds
up to seconds for 78 measures. Put per-value logic in a higher-order function over the array, not in
the template: repeated 78 times, it makes the generated method too large for the JVM to compile.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_of(columns: Sequence[str], template: str = "double({0})") -> Column:
    """Build an array by applying the SQL ``template`` to each column."""
    return F.expr(
        f"array({', '.join(template.format(quoted(name)) for name in columns)})"
    )


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite."""
    return F.expr(
        " AND ".join(
            f"abs(double({quoted(name)})) < double('Infinity')" for name in columns
        )
    )


def name_at(names: Sequence[str], index: Column) -> Column:
    """Look up a name by zero-based index, so queries can shuffle the index and resolve the name afterwards."""
    return F.split(F.lit("\n".join(names)), "\n")[index]
