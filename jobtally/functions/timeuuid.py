"""Version-1 (time-based) UUID time as native column expressions.

A version-1 UUID stores a 60-bit count of 100 ns ticks since the start of
the Gregorian calendar (1582-10-15 00:00:00 UTC), split over three text
fields: time_low (characters 1-8), time_mid (10-13) and time_hi (16-18,
after the version digit). Decoding reassembles time_hi + time_mid +
time_low as hex and turns the ticks into a UTC timestamp cut to whole
seconds. Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a version-1 UUID: 8-4-4-4-12 hex digits in any case, version
# digit 1, and an RFC variant nibble of 8, 9, a or b.
TIMEUUID_TEXT = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}"
# The whole text and no more: $ would let a line break follow.
TIMEUUID_PATTERN = rf"^{TIMEUUID_TEXT}\z"

# Seconds from the Gregorian epoch (1582-10-15) to the Unix epoch (1970-01-01).
GREGORIAN_OFFSET_SECONDS = 12219292800
TICKS_PER_SECOND = 10_000_000
TICKS_PER_MICROSECOND = 10

_UNIX_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timeuuid(c: Column | str) -> Column:
    """True for version-1 UUID text, false otherwise (NULL stays NULL)."""
    return _col(c).rlike(TIMEUUID_PATTERN)


def timeuuid_ticks(c: Column | str, prevalidated: bool = False) -> Column:
    """The 60-bit tick count of a version-1 UUID, or NULL when invalid.

    ``prevalidated`` skips the pattern test for rows already filtered by
    :func:`is_timeuuid`.
    """
    c = _col(c)
    hex_ticks = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    ticks = F.conv(hex_ticks, 16, 10).cast("bigint")
    return ticks if prevalidated else F.when(is_timeuuid(c), ticks)


def timeuuid_to_timestamp(c: Column | str, prevalidated: bool = False) -> Column:
    """UTC event time of a version-1 UUID as TIMESTAMP_NTZ, cut to whole seconds.

    Integer division keeps all 60 bits exact (a double holds only 53), and
    because ticks are never negative the division floors, so times before
    1970 round down to their second as well.
    """
    seconds = F.call_function("div", timeuuid_ticks(c, prevalidated), F.lit(TICKS_PER_SECOND))
    unix_seconds = seconds - F.lit(GREGORIAN_OFFSET_SECONDS)
    return F.timestamp_add("SECOND", unix_seconds, F.expr(_UNIX_EPOCH_NTZ))


def timestamp_to_ticks(ts: Column | str) -> Column:
    """100 ns ticks since 1582-10-15 of a TIMESTAMP_NTZ (microsecond precision)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_UNIX_EPOCH_NTZ), _col(ts))
    return micros * F.lit(TICKS_PER_MICROSECOND) + F.lit(GREGORIAN_OFFSET_SECONDS * TICKS_PER_SECOND)


def ticks_to_timeuuid(ticks: Column, clock_seq: Column, node: Column) -> Column:
    """Lower-case version-1 UUID text from a tick count, a 14-bit clock sequence and a 48-bit node.

    Distinct (ticks, clock_seq, node) triples give distinct UUIDs, so a unique
    node per row (for example a row number) makes every UUID unique.
    """
    time_low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    time_mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    time_hi = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF)).bitwiseOR(F.lit(0x1000))
    clock = clock_seq.bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    node48 = node.bitwiseAND(F.lit(0xFFFFFFFFFFFF))
    text = F.format_string("%08x-%04x-%04x-%04x-%012x", time_low, time_mid, time_hi, clock, node48)
    return F.when(ticks.isNotNull(), text)


# The same decoding in portable SQL (DuckDB dialect), for expected-result queries.
# Yields NULL for text that is not a version-1 UUID.
def timeuuid_time_sql(column: str = "create_time") -> str:
    return (f"CASE WHEN regexp_full_match({column}, '{TIMEUUID_TEXT}') THEN "
            f"make_timestamp((((('0x' || substr({column}, 16, 3) || substr({column}, 10, 4) || "
            f"substr({column}, 1, 8))::BIGINT) // {TICKS_PER_SECOND}) - {GREGORIAN_OFFSET_SECONDS})"
            f" * 1000000) END")
