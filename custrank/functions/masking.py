"""Display masking of contact details as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_email(email: Column) -> Column:
    """First two characters before the first '@', then '***@' and everything after that '@';
    null or text without '@' gives 'N/A'."""
    at = F.instr(email, "@")
    head = F.substr(F.substring_index(email, "@", 1), F.lit(1), F.lit(2))
    domain = F.substr(email, at + 1, F.length(email))
    masked = F.concat(head, F.lit("***@"), domain)
    return F.when(email.isNull() | (at == 0), F.lit("N/A")).otherwise(masked)


def mask_phone(phone: Column) -> Column:
    """'******' and the last four characters; null or fewer than four characters gives 'N/A'."""
    return F.when(phone.isNull() | (F.length(phone) < 4), F.lit("N/A")).otherwise(
        F.concat(F.lit("******"), F.substr(phone, F.lit(-4), F.lit(4)))
    )
