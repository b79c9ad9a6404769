"""Fixed bands of the ledger and one helper that builds any of them.

Edges and labels are the ledger's data contract.  A band is a list of
``(edge, label)`` pairs tried in order, plus the label of the last band, which
also takes NULL inputs.  ``inclusive`` chooses ``<=`` or ``<`` at the edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount bands on vlr_original: strict "<" edges at 1,000 / 5,000 / 20,000.
AMOUNT_EDGES = [1000, 5000, 20000]
AMOUNT_LABELS = ["1. BAJO (<1K)", "2. MEDIO (1K-5K)", "3. ALTO (5K-20K)", "4. MUY ALTO (>20K)"]

# Age bands in days: inclusive "<=" edges at 30 / 60 / 90 / 180.  The
# payment-speed band reuses them and labels a missing payment "SIN PAGO".
AGE_EDGES = [30, 60, 90, 180]
AGE_LABELS = ["1. 0-30 dias", "2. 31-60 dias", "3. 61-90 dias", "4. 91-180 dias", "5. >180 dias"]
NO_PAYMENT_LABEL = "SIN PAGO"

# Probability bands on prob_pago: strict "<" edges at 0.2 / 0.4 / 0.6 / 0.8.
PROBABILITY_EDGES = [0.2, 0.4, 0.6, 0.8]
PROBABILITY_LABELS = ["1. MUY BAJA (<20%)", "2. BAJA (20-40%)", "3. MEDIA (40-60%)",
                      "4. ALTA (60-80%)", "5. MUY ALTA (>80%)"]

# Short column names for the product x amount-band matrix, in band order.
AMOUNT_BAND_KEYS = ["bajo", "medio", "alto", "muy_alto"]


def band(value: Column, edges: Sequence[float], labels: Sequence[str],
         inclusive: bool, null_label: str | None = None) -> Column:
    """Label of the first band whose edge ``value`` is below (or at)."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        cond = value <= F.lit(edge) if inclusive else value < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def amount_band(c: Column | None = None, labels: Sequence[str] = AMOUNT_LABELS) -> Column:
    return band(F.col("vlr_original") if c is None else c, AMOUNT_EDGES, labels, inclusive=False)


def age_band(c: Column | None = None) -> Column:
    return band(F.col("antiguedad_dias") if c is None else c, AGE_EDGES, AGE_LABELS, inclusive=True)


def payment_speed_band(c: Column | None = None) -> Column:
    return band(F.col("dias_creacion_a_pago") if c is None else c, AGE_EDGES, AGE_LABELS,
                inclusive=True, null_label=NO_PAYMENT_LABEL)


def probability_band(c: Column | None = None) -> Column:
    return band(F.col("prob_pago") if c is None else c, PROBABILITY_EDGES, PROBABILITY_LABELS,
                inclusive=False)
