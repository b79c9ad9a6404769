"""Build small ledgers by hand for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from recaudo.sources.schema import LEDGER_SCHEMA


def ledger_row(id_, acct, billed, paid, owed, created, last_paid, cut=(2025, 10, 31), product="S",
               trn=1, trn_name="TRN 01", loaded=None):
    def money(v):
        return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))
    y, m, d = cut
    loaded = loaded or dt.datetime(y, m, d, 23, 0, 0)
    return (id_, product, "AHORRO" if product == "S" else "CORRIENTE", acct, trn, trn_name,
            money(billed), money(paid), money(owed), created, last_paid, y, m, d, loaded)


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


# Boundary rows: every band edge, a rounding tie (1/32), a single-row account,
# an unpaid row with a placeholder date of 0.
BOUNDARY = [
    ledger_row(1, 1, 999.99, 999.99, 0, 20251001, 20251031),
    ledger_row(2, 1, 1000, 250, 750, 20250930, 20251031),
    ledger_row(3, 1, 4999.99, 0, 4999.99, 20250901, 20251031),
    ledger_row(4, 2, 5000, 5000, 0, 20250831, 20250831),
    ledger_row(5, 2, 19999.99, 19999.99, 0, 20250802, 20251031),
    ledger_row(6, 3, 20000, 0, 20000, 20250801, 0),
    ledger_row(7, 4, 32, 1, 31, 20250504, 20251031),
    ledger_row(8, 4, 300, 100, 200, 20250503, 20251031),
]
