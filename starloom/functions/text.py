"""String helpers for matching source database collation and handling names, email addresses and binary fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, as_column

# Match an '@' with a '.' somewhere after it; the second pattern also requires a local part. Neither can backtrack.
EMAIL_PATTERN = "^[^@]*+@[^.]*+[.]"
PERSONAL_EMAIL_PATTERN = "(?s)^.[^@]*+@[^.]*+[.]"

# The well-formed UTF-8 sequences of two, three and four bytes (Unicode standard, table 3-7).
_MULTI_BYTE_SEQUENCE = "|".join(
    [
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)


def folded(text: ColumnOrName) -> Column:
    """Normalize a code or name for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def valid_text(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, dropping any byte that is not part of a well-formed sequence.

    Latin-1 maps each byte to one character, which lets a regular expression work on bytes. Repairing the
    text and then stripping the replacement characters would also remove those present in the original data.
    """
    raw_text = as_column(data).cast("string")
    sanitized = F.regexp_replace(
        F.decode(data, "ISO-8859-1"), rf"({_MULTI_BYTE_SEQUENCE})|[\x80-\xFF]", "$1"
    )
    return F.when(F.is_valid_utf8(raw_text), raw_text).otherwise(
        F.encode(sanitized, "ISO-8859-1").cast("string")
    )


def prefix_id(prefix: str, id_col: ColumnOrName) -> Column:
    """Format an id as a prefixed string, such as ``CUST:17``."""
    return F.concat(F.lit(prefix), as_column(id_col).cast("string"))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the non-null name parts with a space, returning null if both are null."""
    return F.when(
        F.coalesce(first_name, last_name).isNotNull(),
        F.concat_ws(" ", first_name, last_name),
    )


def split_name(name: ColumnOrName) -> tuple[Column, Column]:
    """Split a name on the first space, treating null as empty. The second part is null if there is no space."""
    parts = F.split(F.coalesce(name, F.lit("")), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)
