"""Decision inputs derived from CVSS vectors.

The vector used is the first present of the version 3, 4 and 2 vectors.
Vectors are split at '/' into whole tokens, so 'MAV:N' never counts as 'AV:N'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that make exploitation automatable, per CVSS version.
AUTOMATABLE_TOKENS = {
    "cvss3": ["AV:N", "AC:L", "PR:N", "UI:N"],
    "cvss4": ["AV:N", "AC:L", "AT:N", "PR:N", "UI:N"],
    "cvss2": ["AV:N", "AC:L", "Au:N"],
}
# Tokens that mean total control of the system, per CVSS version.
TOTAL_IMPACT_TOKENS = {
    "cvss3": ["C:H", "I:H"],
    "cvss4": ["VC:H", "VI:H"],
    "cvss2": ["C:C", "I:C"],
}


def has_all(vector: Column, tokens: list[str]) -> Column:
    """Every token appears as a whole '/'-separated part of the vector."""
    parts = F.split(vector, "/")
    cond = F.lit(True)
    for t in tokens:
        cond = cond & F.array_contains(parts, t)
    return cond


def vector_source(v3: Column, v4: Column, v2: Column) -> Column:
    return F.when(v3.isNotNull(), "cvss3").when(v4.isNotNull(), "cvss4").when(v2.isNotNull(), "cvss2")


def _derive(v3: Column, v4: Column, v2: Column, table: dict) -> Column:
    return (
        F.when(v3.isNotNull(), has_all(v3, table["cvss3"]))
        .when(v4.isNotNull(), has_all(v4, table["cvss4"]))
        .when(v2.isNotNull(), has_all(v2, table["cvss2"]))
    )


def automatable(v3: Column, v4: Column, v2: Column) -> Column:
    """True/false from the first vector present; NULL without vector."""
    return _derive(v3, v4, v2, AUTOMATABLE_TOKENS)


def total_impact(v3: Column, v4: Column, v2: Column) -> Column:
    """True/false from the first vector present; NULL without vector."""
    return _derive(v3, v4, v2, TOTAL_IMPACT_TOKENS)
