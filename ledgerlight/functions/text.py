"""String cleaning and comparison helpers."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(*columns: Column | str) -> Column:
    """Return whether all the columns are null, empty or whitespace-only. Never null."""
    starts_with_visible_ascii = F.coalesce(*columns, F.lit("")).between("!", "~")
    return ~(
        starts_with_visible_ascii | F.concat_ws("", *columns).rlike(f"[^{WHITE_SPACE}]")
    )


def trim_to_null(name: str) -> Column:
    """Trim whitespace from the named column and convert empty strings to null.

    This runs on about sixty columns per row, so it has two optimisations. Values that start and end with visible
    ASCII skip the expensive character-list trim. ``filter`` is used instead of ``nullif`` because Spark compiles a
    projection containing a lambda into small methods, rather than one that is too large for the JVM to optimise.
    """
    column = quoted(name)
    last_byte = f"substring(CAST({column} AS BINARY), -1)"
    already_trimmed = f"{column} >= '!' AND {column} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    trimmed = (
        f"get(filter(array(btrim({column}, '{WHITE_SPACE}')), rest -> rest != ''), 0)"
    )
    return F.expr(f"IF({column} IS NULL OR {already_trimmed}, {column}, {trimmed})")


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a-z, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def letters_and_digits(text: Column | str) -> Column:
    """Normalise text to A-Z and 0-9 for matching. Null if no characters remain."""
    return F.nullif(ascii_upper(F.regexp_replace(text, "[^A-Za-z0-9]+", "")), F.lit(""))


def is_in_ignore_case(text: Column | str, *values: str) -> Column:
    """Return whether the text equals any of the values, ignoring case. Never null."""
    pattern = rf"(?i)\A(?:{'|'.join(map(re.escape, values))})\z"
    return F.coalesce(F.rlike(text, F.lit(pattern)), F.lit(False))


def safe_partition_value(name: str) -> Column:
    """Return a partition value safe on any file system: codes of 1-8 letters A-Z are kept, others are hashed."""
    return F.when(F.col(name).rlike(r"\A[A-Z]{1,8}\z"), F.col(name)).otherwise(
        F.concat(F.lit("x"), F.md5(name))
    )
