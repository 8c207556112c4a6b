"""Names for columns that an operator adds to tables of any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores behind it as make it new to the table."""
    taken = {column.lower() for column in table.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
