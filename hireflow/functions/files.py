"""Which uploaded files are admitted for loading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def admitted_file(name: Column | str) -> Column:
    """True when the file name has a '.' and the text after the last '.' is 'csv' in any case."""
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce((F.instr(c, ".") > 0) & (F.lower(F.substring_index(c, ".", -1)) == "csv"), F.lit(False))


def admitted_file_name(name: str | None) -> bool:
    """The same rule for a single file name on the client side."""
    return bool(name) and "." in name and name.rsplit(".", 1)[1].lower() == "csv"
