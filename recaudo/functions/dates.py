"""Decoding of the ledger's integer dates.

The ledger stores dates as ``YYYYMMDD`` integers and the snapshot as separate
year, month and day columns.  Anything that is not a real calendar date decodes
to NULL; nothing is shifted to a neighbouring valid date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_valid_date(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d, or NULL when it is not a real calendar date.

    ``try_make_timestamp_ntz`` validates the fields and returns NULL instead
    of failing; it is a single compact expression, so it stays inside
    whole-stage generated code (a hand-written validity check nested several
    times in one query grows past the generated-method size limit).
    """
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date")


def decode_yyyymmdd(c: Column) -> Column:
    """An integer read as a zero-padded ``YYYYMMDD`` date; NULL if invalid.

    Values outside 0..99999999 (more than 8 digits, or negative) and
    impossible dates such as month 00 or 30 February give NULL.
    """
    v = F.when((c >= 0) & (c <= 99999999), c)
    y = F.floor(v / F.lit(10000)).cast("int")
    m = (F.floor(v / F.lit(100)) % 100).cast("int")
    d = (v % 100).cast("int")
    return make_valid_date(y, m, d)


def creation_date() -> Column:
    """``fecha_creacion`` from ``f_creacion``."""
    return decode_yyyymmdd(F.col("f_creacion"))


def last_payment_date() -> Column:
    """``fecha_ultimo_pago``: decoded only when something was paid, else NULL."""
    return F.when(F.col("vlr_pagado") > 0, decode_yyyymmdd(F.col("f_ultimo_pago")))


def snapshot_date() -> Column:
    """``fecha_corte`` from year, month and day; NULL if not a real date."""
    return make_valid_date(F.col("year"), F.col("month"), F.col("day"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def weekday_sunday_zero(d: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(d) - F.lit(1)
