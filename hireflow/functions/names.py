"""Name rules: normalised person or label names, and safe backup names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), as one character class.
WHITE_SPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Characters that may not appear in a backup name, and the parent-folder marker.
UNSAFE_NAME_PARTS = ("/", "\\", "..")


def normalised_name(col: Column | str) -> Column:
    """Trim, collapse inner white space to one space and lower-case (Unicode rules).

    NULL and names that are empty after trimming give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(F.regexp_replace(c, WHITE_SPACE + "+", " "))
    return F.when(trimmed != "", F.lower(trimmed))


def unsafe_backup_name(col: Column | str) -> Column:
    """True for a backup name that must be refused before any I/O."""
    c = F.col(col) if isinstance(col, str) else col
    bad = c.isNull() | (c == "")
    for part in UNSAFE_NAME_PARTS:
        bad = bad | F.coalesce(F.instr(c, part) > 0, F.lit(False))
    return bad


def check_backup_name(name: str | None) -> str:
    """Raise ``ValueError`` for an unsafe backup name, else return it unchanged."""
    if name is None or name == "" or any(p in name for p in UNSAFE_NAME_PARTS):
        raise ValueError(f"unsafe backup name: {name!r}")
    return name
