"""Content fingerprints of landed payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(content: Column) -> Column:
    """First 16 lowercase hex digits of the SHA-256 of the exact bytes."""
    return F.substring(F.sha2(content, 256), 1, 16)


def byte_size(content: Column) -> Column:
    """Payload length in bytes."""
    return F.octet_length(content).cast("int")
