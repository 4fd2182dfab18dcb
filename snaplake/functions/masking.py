"""Pseudonymization of personally identifiable information (PII)."""

import os

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2

# The salt can come from the environment, which keeps it out of process lists and shell history.
SALT_ENV_VAR = "SNAPLAKE_SALT"


def resolve_salt(salt: str | None) -> str:
    """Return the given salt, falling back to the environment variable. There is no default."""
    salt = os.environ.get(SALT_ENV_VAR) if salt is None else salt
    require_salt(salt)
    return salt


def require_salt(salt: str | None) -> None:
    """Reject a missing or blank salt, as unsalted name hashes are vulnerable to lookup attacks."""
    if not salt or not salt.strip():
        raise ValueError("Masking needs a non-empty salt")


def mask_value(value: Column, salt: str) -> Column:
    """Return the hex SHA-256 digest of the salt followed by the value. Nulls are preserved.

    Masking is deterministic, so joins and distinct counts work on masked data.
    """
    require_salt(salt)
    return sha2(concat(lit(salt), value.cast("string")), 256)
