"""Deterministic, content-based row ids, so that reloading the same data matches the same rows."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.expressions import ColumnOrName, apply_sql, as_column

_DIGEST_AS_UUID5 = """hex -> substr(hex, 1, 8) || '-' || substr(hex, 9, 4)
    || '-5' || substr(hex, 14, 3)
    || '-' || translate(substr(hex, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')
    || substr(hex, 18, 3) || '-' || substr(hex, 21, 12)"""


def uuid5(namespace: uuid.UUID, name: ColumnOrName) -> Column:
    """Generate a lowercase RFC 4122 version 5 (name-based) UUID."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), as_column(name).cast("binary")))
    return apply_sql(digest, _DIGEST_AS_UUID5)


def fingerprint(*values: ColumnOrName) -> Column:
    """Hash values to an MD5 hex digest, distinguishing null, empty strings and field boundaries."""
    return F.md5(
        F.to_json(F.array(*(as_column(value).cast("string") for value in values)))
    )
