"""Column expressions for distances, elapsed time and average speed.

Speeds are compared exactly. A pair of sightings is faster than a limit L
when ``distance * 3,600,000,000 > L * elapsed_microseconds``; both sides are
exact decimals, so a pair at the limit never counts and one a microsecond
faster always does. Doubles are only used for the displayed ``mph``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-free timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def distance(marker1: Column, marker2: Column) -> Column:
    """Miles between two mile markers in either direction, ``decimal(5,1)``."""
    return F.abs(marker2 - marker1)


def hours(micros: Column) -> Column:
    return micros.cast("double") / F.lit(float(MICROS_PER_HOUR))


def mph(dist: Column, hrs: Column) -> Column:
    """Average speed as a double; null when the distance is unknown."""
    return dist.cast("double") / hrs


def faster_than(dist: Column, micros: Column, limit: Column) -> Column:
    """Exact test ``dist / hours > limit`` for a positive elapsed time.

    A zero distance never counts, whatever the limit.
    """
    lhs = dist.cast("decimal(6,1)") * F.lit(MICROS_PER_HOUR).cast("decimal(10,0)")
    rhs = limit.cast("decimal(12,0)") * micros.cast("decimal(20,0)")
    return (dist > 0) & (lhs > rhs)


def at_least(dist: Column, micros: Column, speed: Column) -> Column:
    """Exact test ``dist / hours >= speed``."""
    lhs = dist.cast("decimal(6,1)") * F.lit(MICROS_PER_HOUR).cast("decimal(10,0)")
    rhs = speed.cast("decimal(12,0)") * micros.cast("decimal(20,0)")
    return lhs >= rhs
