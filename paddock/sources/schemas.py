"""Declared schemas of the six delivered feeds.

Every field is nullable.  Field names keep the provider's camelCase; JSON
field matching is case-sensitive, so ``familyName`` must be spelt exactly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CIRCUITS = _s(
    ("circuitId", StringType()),
    ("url", StringType()),
    ("circuitName", StringType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
    ("locality", StringType()),
    ("country", StringType()),
)

RACES = _s(
    ("season", IntegerType()),
    ("round", IntegerType()),
    ("url", StringType()),
    ("raceName", StringType()),
    ("date", DateType()),
    ("circuitId", StringType()),
)

CONSTRUCTORS = _s(
    ("constructorId", StringType()),
    ("url", StringType()),
    ("name", StringType()),
    ("nationality", StringType()),
)

DRIVER_NAME = _s(("givenName", StringType()), ("familyName", StringType()))

DRIVERS = _s(
    ("driverId", StringType()),
    ("name", DRIVER_NAME),
    ("url", StringType()),
    ("dateOfBirth", StringType()),
    ("nationality", StringType()),
)


def _session_results(date_type) -> StructType:
    return _s(
        ("date", date_type),
        ("raceName", StringType()),
        ("round", IntegerType()),
        ("season", IntegerType()),
        ("url", StringType()),
        ("constructorId", StringType()),
        ("driverId", StringType()),
        ("grid", IntegerType()),
        ("laps", IntegerType()),
        ("number", IntegerType()),
        ("points", FloatType()),
        ("position", IntegerType()),
        ("positionText", StringType()),
        ("status", StringType()),
    )


RESULTS = _session_results(DateType())
# Sprint files deliver the date as text (mostly YYYY-MM-DD, some DD/MM/YYYY).
SPRINTS = _session_results(StringType())
