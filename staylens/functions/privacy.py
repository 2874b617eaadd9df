"""Privacy expressions: salted pseudonyms for identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(col: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``salt + "_" + value``.

    Integer ids are written as plain decimals (a BIGINT cast to text has no
    sign for positive values, no fraction and no leading zeros). A NULL value
    gives a NULL pseudonym. The salt is required: an unsalted digest of a
    small id space can be reversed by enumeration.
    """
    if not salt:
        raise ValueError("a non-empty salt is required for pseudonyms")
    value = F.col(col) if isinstance(col, str) else col
    return F.sha2(F.concat(F.lit(f"{salt}_"), value.cast("string")), 256)
