"""Payment status, label, flags and recovery rate of a receivable.

A comparison with NULL is false, so a NULL outstanding amount never makes a
receivable paid.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from recaudo.functions.exact import round_ratio, rounded_units

# Payment statuses in their fixed reporting order.
STATUSES = ["PAGADO", "PARCIAL", "PENDIENTE"]


def is_fully_paid() -> Column:
    """Outstanding <= 0, NULL counting as false."""
    return F.coalesce(F.col("vlr_pendiente_pago") <= 0, F.lit(False))


def has_payment() -> Column:
    return F.coalesce(F.col("vlr_pagado") > 0, F.lit(False))


@cache
def payment_status() -> Column:
    """``estado_pago``: first match of PAGADO, PARCIAL, PENDIENTE."""
    return (F.when(is_fully_paid(), F.lit(STATUSES[0]))
            .when(has_payment(), F.lit(STATUSES[1]))
            .otherwise(F.lit(STATUSES[2])))


@cache
def paid_label() -> Column:
    """``pagado_total``: the model's label, 1 when fully paid."""
    return is_fully_paid().cast("int")


@cache
def any_payment_flag() -> Column:
    """``con_algun_pago``: 1 when something was paid."""
    return has_payment().cast("int")


@cache
def recovery_rate_units() -> Column:
    """Recovery rate paid / billed rounded to 4 places, as an integer of 1e-4 units.

    NULL when an amount is NULL or billed is 0.  Kept as an exact integer so
    that account means and leave-one-out sums stay exact.
    """
    return rounded_units(F.col("vlr_pagado"), F.col("vlr_original"), 4).cast("long")


@cache
def recovery_rate() -> Column:
    """``tasa_recuperacion`` = round(paid / billed, 4), not clamped."""
    return round_ratio(F.col("vlr_pagado"), F.col("vlr_original"), 4)
