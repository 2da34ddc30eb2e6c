"""Privacy transforms of the people table for export and display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.privacy import mask_email, mask_tail, salted_sha256
from hearthbook.model import Ledger


def hash_sensitive(ledger: Ledger, salt: str) -> DataFrame:
    """National id, email, phone and account replaced by salted SHA-256 hashes.

    Equal values give equal hashes under one salt, so hashed columns still join; apply this at
    export, as hashed values can no longer be summed or searched.
    """
    p = ledger.people
    return p.select(
        salted_sha256(F.col("person_id"), salt).alias("person_hash"),
        "first_name", "last_name",
        salted_sha256(F.col("email"), salt).alias("email_hash"),
        salted_sha256(F.col("phone"), salt).alias("phone_hash"),
        salted_sha256(F.col("account"), salt).alias("account_hash"),
        "person_type",
    )


def mask_sensitive(ledger: Ledger) -> DataFrame:
    """National id, email, phone and account masked for display; person_id stays as the key."""
    p = ledger.people
    return p.select(
        "person_id",
        mask_tail(F.col("person_id").cast("string")).alias("masked_id"),
        mask_email(F.col("email")).alias("masked_email"),
        mask_tail(F.col("phone")).alias("masked_phone"),
        mask_tail(F.col("account")).alias("masked_account"),
        "first_name", "last_name", "person_type",
    )
