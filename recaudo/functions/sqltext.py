"""SQL text shared by the reference queries kept beside each operator.

The reference queries state, in plain SQL over the delivered tables
(``receivables``, ``payment_scores``, ``trn_catalog``), what each operator
returns; the tests run them in an embedded SQL engine and compare.  This
module holds the common parts: the deduplicated ledger with its decoded
dates, status and label, the current score per id, and exact rounding of a
ratio with integer arithmetic (the same rule as ``functions.exact``).
"""

from __future__ import annotations


def _int(x: str) -> str:
    return f"CAST(CAST(({x}) AS DECIMAL(38,4)) * 10000 AS HUGEINT)"


def units(num: str, den: str, places: int, factor: int = 1, half_even: bool = False) -> str:
    """round(factor * num / den, places) * 10^places as an exact integer."""
    a = f"({_int(num)} * {factor * 10 ** places})"
    b = _int(den)
    if half_even:
        q = f"(abs({a}) // abs({b}))"
        r2 = f"(2 * (abs({a}) - {q} * abs({b})))"
        mag = (f"({q} + CASE WHEN {r2} > abs({b}) THEN 1 "
               f"WHEN {r2} = abs({b}) AND {q} % 2 = 1 THEN 1 ELSE 0 END)")
    else:
        mag = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return (f"(CASE WHEN {a} IS NULL OR {b} IS NULL OR {b} = 0 THEN NULL "
            f"WHEN ({a} < 0) <> ({b} < 0) THEN -{mag} ELSE {mag} END)")


def ratio(num: str, den: str, places: int, factor: int = 1, half_even: bool = False) -> str:
    """round(factor * num / den, places) as a double, computed exactly."""
    return f"(CAST({units(num, den, places, factor, half_even)} AS DOUBLE) / {float(10 ** places)!r})"


def pct(num: str, den: str) -> str:
    """100 * num / den as an unrounded double; NULL on an empty denominator."""
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) * 100.0 / CAST({den} AS DOUBLE) END)"


def decode(col: str) -> str:
    return f"CAST(try_strptime(printf('%08d', {col}), '%Y%m%d') AS DATE)"


def measures() -> str:
    """The recovery measure set as select items over ``e``."""
    return (f"count(*) AS n_cxc, sum(vlr_original) AS vlr_original, sum(vlr_pagado) AS vlr_pagado, "
            f"sum(vlr_pendiente_pago) AS vlr_pendiente, "
            f"{ratio('sum(vlr_pagado)', 'sum(vlr_original)', 2, 100)} AS pct_recuperacion_valor, "
            f"{ratio('sum(lbl)', 'count(*)', 2, 100)} AS pct_cxc_pagadas")


def money_round_even(x: str, places: int = 2) -> str:
    """An exact decimal rounded to ``places``, halves to even, as DECIMAL(38, places)."""
    scaled = f"(CAST(({x}) AS DECIMAL(38,12)) * {10 ** places})"
    whole = f"CAST(floor(abs({scaled})) AS HUGEINT)"
    frac = f"(abs({scaled}) - {whole})"
    mag = (f"({whole} + CASE WHEN {frac} > 0.5 THEN 1 WHEN {frac} = 0.5 AND {whole} % 2 = 1 "
           f"THEN 1 ELSE 0 END)")
    return (f"CAST(CAST(CASE WHEN ({x}) < 0 THEN -{mag} ELSE {mag} END AS DECIMAL(38,0)) "
            f"/ {10 ** places} AS DECIMAL(38,{places}))")


def prob(col: str = "prob_pago") -> str:
    """A double probability as the decimal it was written as."""
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(20,12))"


RATE_UNITS = units("vlr_pagado", "vlr_original", 4)

# The ledger, each receivable once, with decoded dates, status, label and the
# rounded recovery rate (as 1e-4 units and as a double).
LEDGER_ROWS = f"""
d AS (
  SELECT r.*,
    {decode('f_creacion')} AS fc,
    CASE WHEN vlr_pagado > 0 THEN {decode('f_ultimo_pago')} END AS fp,
    try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS fk,
    CASE WHEN vlr_pendiente_pago <= 0 THEN 1 ELSE 0 END AS lbl,
    CASE WHEN vlr_pagado > 0 THEN 1 ELSE 0 END AS anypay,
    CASE WHEN vlr_pendiente_pago <= 0 THEN 'PAGADO' WHEN vlr_pagado > 0 THEN 'PARCIAL'
         ELSE 'PENDIENTE' END AS st,
    {RATE_UNITS} AS q,
    CAST({RATE_UNITS} AS DOUBLE) / 10000.0 AS rate
  FROM r),
e AS (
  SELECT d.*, date_diff('day', fc, fp) AS dpay, date_diff('day', fc, fk) AS age
  FROM d)"""
LEDGER = "\nr AS (SELECT DISTINCT * FROM receivables)," + LEDGER_ROWS
DELIVERED = "\nr AS (SELECT * FROM receivables)," + LEDGER_ROWS

# Current score per id: latest ts_score, then higher prob_pago (NULL lowest).
SCORES = """
s AS (
  SELECT id_cxc, prob_pago, modelo, ts_score FROM (
    SELECT *, row_number() OVER (PARTITION BY id_cxc
      ORDER BY ts_score DESC, prob_pago DESC NULLS LAST, modelo DESC) AS rn
    FROM (SELECT DISTINCT * FROM payment_scores)) WHERE rn = 1)"""


def amount_band(col: str = "vlr_original", labels=None) -> str:
    labels = labels or ["1. BAJO (<1K)", "2. MEDIO (1K-5K)", "3. ALTO (5K-20K)", "4. MUY ALTO (>20K)"]
    return (f"CASE WHEN {col} < 1000 THEN '{labels[0]}' WHEN {col} < 5000 THEN '{labels[1]}' "
            f"WHEN {col} < 20000 THEN '{labels[2]}' ELSE '{labels[3]}' END")


def age_band(col: str) -> str:
    return (f"CASE WHEN {col} <= 30 THEN '1. 0-30 dias' WHEN {col} <= 60 THEN '2. 31-60 dias' "
            f"WHEN {col} <= 90 THEN '3. 61-90 dias' WHEN {col} <= 180 THEN '4. 91-180 dias' "
            f"ELSE '5. >180 dias' END")


def probability_band(col: str = "prob_pago") -> str:
    return (f"CASE WHEN {col} < 0.2 THEN '1. MUY BAJA (<20%)' WHEN {col} < 0.4 THEN '2. BAJA (20-40%)' "
            f"WHEN {col} < 0.6 THEN '3. MEDIA (40-60%)' WHEN {col} < 0.8 THEN '4. ALTA (60-80%)' "
            f"ELSE '5. MUY ALTA (>80%)' END")


def query(body: str, scores: bool = False, delivered: bool = False) -> str:
    """A full statement: the shared CTEs followed by ``body``'s CTEs/select.

    ``body`` starts either with ``SELECT`` or with further CTE definitions
    (``name AS (...), ... SELECT ...``).
    """
    ctes = (DELIVERED if delivered else LEDGER) + ("," + SCORES if scores else "")
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {ctes}\n{body}"
    return f"WITH {ctes},\n{body}"
