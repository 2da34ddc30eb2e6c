"""Column expressions that hide personal data: salted hashes and display masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_sha256(c: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of salt + value as text; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(salt), c.cast("string")), 256)


def _never_equal(masked: Column, original: Column) -> Column:
    # A mask must not reproduce a non-empty input (e.g. an input already made of '*').
    return F.when((masked == original) & (F.length(original) > 0), F.concat(masked, F.lit("*"))).otherwise(masked)


def mask_tail(c: Column, keep: int = 4) -> Column:
    """Every character but the last `keep` replaced by '*'; values of `keep` characters or
    fewer are fully hidden."""
    s = c.cast("string")
    n = F.length(s)
    masked = F.when(n > keep, F.concat(F.repeat(F.lit("*"), n - keep), F.substring(s, -keep, keep))) \
              .otherwise(F.repeat(F.lit("*"), n))
    return _never_equal(masked, s)


def mask_email(c: Column) -> Column:
    """First character of the local part and the domain kept: 'ana@mail.test' -> 'a***@mail.test'.
    Text without '@' is fully hidden."""
    at = F.instr(c, "@")
    local_first = F.substring(c, 1, 1)
    domain = F.substring_index(c, "@", -1)
    masked = F.when(at > 1, F.concat(local_first, F.lit("***@"), domain)) \
              .otherwise(F.repeat(F.lit("*"), F.length(c)))
    return _never_equal(masked, c)
