"""Recovery summaries of the receivables.

All inputs are frames of receivables (ledger columns, each ``source_row_id``
once).  Every summary is a single ``groupBy`` whose partial aggregation runs
map-side, so a dominant group costs no more than any other; the few
"share of all rows" figures are taken from the grouped rows, never from a
second pass over the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recaudo.functions import bands, dates, sqltext, status
from recaudo.functions.exact import round_ratio


def _label() -> Column:
    return status.paid_label()


def _days_to_payment() -> Column:
    return F.datediff(dates.last_payment_date(), dates.creation_date())


def measure_aggs() -> list[Column]:
    """Raw aggregates behind the recovery measure set."""
    return [
        F.count(F.lit(1)).alias("n_cxc"),
        F.sum("vlr_original").alias("vlr_original"),
        F.sum("vlr_pagado").alias("vlr_pagado"),
        F.sum("vlr_pendiente_pago").alias("vlr_pendiente"),
        F.sum(_label()).alias("_paid_rows"),
    ]


def measure_columns() -> list[Column]:
    """The rounded recovery measures, from ``measure_aggs``' columns."""
    return [
        F.col("n_cxc"), F.col("vlr_original"), F.col("vlr_pagado"), F.col("vlr_pendiente"),
        round_ratio(F.col("vlr_pagado"), F.col("vlr_original"), 2, factor=100)
        .alias("pct_recuperacion_valor"),
        round_ratio(F.col("_paid_rows"), F.col("n_cxc"), 2, factor=100).alias("pct_cxc_pagadas"),
    ]


def recovery_by_transaction(rows: DataFrame) -> DataFrame:
    """Measure set per (code, name), mean ticket and mean days to payment."""
    days = F.when(F.col("vlr_pagado") > 0, _days_to_payment())
    g = (rows.withColumn("tipo_transaccion", F.col("descri_cod_trn"))
         .groupBy("cod_trn", "tipo_transaccion")
         .agg(*measure_aggs(),
              F.sum("vlr_original").alias("_ticket_sum"), F.count("vlr_original").alias("_ticket_n"),
              F.sum(days).alias("_days_sum"), F.count(days).alias("_days_n")))
    return (g.select("cod_trn", "tipo_transaccion", *measure_columns(),
                     round_ratio(F.col("_ticket_sum"), F.col("_ticket_n"), 2).alias("ticket_promedio"),
                     round_ratio(F.col("_days_sum"), F.col("_days_n"), 1).alias("dias_promedio_pago"))
            .orderBy(F.desc_nulls_last("vlr_original"), F.asc_nulls_last("cod_trn"),
                     F.asc_nulls_last("tipo_transaccion")))


def recovery_by_product(rows: DataFrame) -> DataFrame:
    """Measure set and mean ticket per (product code, product name)."""
    g = (rows.withColumn("producto", F.col("descri_cod_apli_prod"))
         .groupBy("cod_apli_prod", "producto")
         .agg(*measure_aggs(),
              F.sum("vlr_original").alias("_ticket_sum"), F.count("vlr_original").alias("_ticket_n")))
    return (g.select("cod_apli_prod", "producto", *measure_columns(),
                     round_ratio(F.col("_ticket_sum"), F.col("_ticket_n"), 2).alias("ticket_promedio"))
            .orderBy(F.desc_nulls_last("vlr_original"), F.asc_nulls_last("cod_apli_prod"),
                     F.asc_nulls_last("producto")))


def recovery_by_amount_band(rows: DataFrame) -> DataFrame:
    g = rows.withColumn("rango_monto", bands.amount_band()).groupBy("rango_monto").agg(*measure_aggs())
    return g.select("rango_monto", *measure_columns()).orderBy("rango_monto")


def recovery_by_period(rows: DataFrame) -> DataFrame:
    period = F.date_format(dates.creation_date(), "yyyy-MM")
    g = rows.withColumn("periodo_creacion", period).groupBy("periodo_creacion").agg(*measure_aggs())
    return g.select("periodo_creacion", *measure_columns()).orderBy(F.asc_nulls_last("periodo_creacion"))


def status_distribution(rows: DataFrame) -> DataFrame:
    """Count, share of all rows and amount sums per status; the share's total
    comes from the (at most three) grouped rows."""
    g = rows.withColumn("estado_pago", status.payment_status()).groupBy("estado_pago").agg(
        F.count(F.lit(1)).alias("n_cxc"),
        F.sum("vlr_original").alias("vlr_original"),
        F.sum("vlr_pagado").alias("vlr_pagado"),
        F.sum("vlr_pendiente_pago").alias("vlr_pendiente"))
    total = F.sum("n_cxc").over(Window.partitionBy())
    return (g.withColumn("_total", total)
            .select("estado_pago", "n_cxc",
                    round_ratio(F.col("n_cxc"), F.col("_total"), 2, factor=100).alias("pct_cxc"),
                    "vlr_original", "vlr_pagado", "vlr_pendiente")
            .orderBy(F.desc("n_cxc"), "estado_pago"))


def status_totals(rows: DataFrame) -> DataFrame:
    """Count and billed sum per status, always the three statuses in order."""
    spark = rows.sparkSession
    domain = spark.createDataFrame([(i + 1, s) for i, s in enumerate(status.STATUSES)],
                                   "orden int, estado_pago string")
    g = rows.withColumn("estado_pago", status.payment_status()).groupBy("estado_pago").agg(
        F.count(F.lit(1)).alias("n_cxc"), F.sum("vlr_original").alias("vlr_original"))
    return (F.broadcast(domain).join(g, "estado_pago", "left")
            .select("orden", "estado_pago", "n_cxc", "vlr_original").orderBy("orden"))


def amount_band_rates(rows: DataFrame) -> DataFrame:
    """Unrounded % fully paid and % of value recovered per amount band."""
    g = rows.withColumn("rango_monto", bands.amount_band()).groupBy("rango_monto").agg(
        F.avg(_label()).alias("_paid_share"),
        F.sum("vlr_pagado").alias("_paid"), F.sum("vlr_original").alias("_billed"))
    return g.select("rango_monto",
                    (F.col("_paid_share") * 100).cast("double").alias("pct_pagadas"),
                    _pct(F.col("_paid"), F.col("_billed")).alias("pct_valor")).orderBy("rango_monto")


def _pct(num: Column, den: Column) -> Column:
    """100 * num / den as an unrounded double, NULL on an empty denominator."""
    return F.when(den != 0, num.cast("double") * 100.0 / den.cast("double"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def cohort_recovery(rows: DataFrame) -> DataFrame:
    created = dates.creation_date()
    g = (rows.withColumn("_created", created).filter(F.col("_created").isNotNull())
         .groupBy(F.date_format("_created", "yyyy-MM").alias("periodo_creacion"))
         .agg(F.count(F.lit(1)).alias("n_cxc"), F.sum("vlr_original").alias("vlr"),
              F.sum("vlr_pagado").alias("pagado")))
    return (g.select("periodo_creacion", "n_cxc", "vlr", "pagado",
                     _pct(F.col("pagado"), F.col("vlr")).alias("pct_recuperado"))
            .orderBy("periodo_creacion"))


def paid_rate_by_age(rows: DataFrame) -> DataFrame:
    age = F.datediff(dates.snapshot_date(), dates.creation_date())
    g = rows.withColumn("rango_antiguedad", bands.age_band(age)).groupBy("rango_antiguedad") \
        .agg(F.avg(_label()).alias("_share"))
    return g.select("rango_antiguedad", (F.col("_share") * 100).cast("double").alias("pct_pagadas")) \
        .orderBy("rango_antiguedad")


def label_base_rate(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(_label()).cast("double").alias("tasa_pagadas"))


def top_outstanding_types(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` transaction names with most outstanding value, smallest first.

    The top-k is a ``TakeOrderedAndProject`` over the grouped names, so only
    ``top_n`` rows per partition reach the final step.
    """
    g = (rows.filter(F.col("descri_cod_trn").isNotNull())
         .groupBy(F.col("descri_cod_trn").alias("tipo_transaccion"))
         .agg(F.coalesce(F.sum("vlr_pendiente_pago"), F.lit(0).cast("decimal(28,2)")).alias("pendiente"),
              F.avg(_label()).cast("double").alias("pct_pagadas")))
    top = g.orderBy(F.desc("pendiente"), F.asc("tipo_transaccion")).limit(top_n)
    return top.orderBy(F.asc("pendiente"), F.desc("tipo_transaccion"))


def portfolio_kpis(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Headline measures, overall or per ``keys``; ratios and means unrounded."""
    days = F.when(F.col("vlr_pagado") > 0, _days_to_payment())
    aggs = [F.count(F.lit(1)).alias("n_cxc"),
            F.sum("vlr_original").alias("vlr_original"),
            F.sum("vlr_pagado").alias("vlr_pagado"),
            F.sum("vlr_pendiente_pago").alias("vlr_pendiente"),
            F.avg(_label()).alias("_share"),
            F.avg(F.col("vlr_original").cast("double")).alias("ticket_promedio"),
            F.avg(days.cast("double")).alias("dias_promedio_pago")]
    g = rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)
    return g.select(*(keys or []), "n_cxc", "vlr_original", "vlr_pagado", "vlr_pendiente",
                    _pct(F.col("vlr_pagado"), F.col("vlr_original")).alias("pct_recuperado"),
                    (F.col("_share") * 100).cast("double").alias("pct_pagadas"),
                    "ticket_promedio", "dias_promedio_pago")


def product_amount_matrix(rows: DataFrame) -> DataFrame:
    """% fully paid per product (rows) and amount band (columns).

    The pivot values are listed, so Spark does not scan the data to find them.
    """
    band_key = bands.amount_band(labels=bands.AMOUNT_BAND_KEYS)
    g = (rows.withColumn("_band", band_key)
         .groupBy(F.col("descri_cod_apli_prod").alias("producto"))
         .pivot("_band", bands.AMOUNT_BAND_KEYS)
         .agg(F.avg(_label())))
    return g.select("producto", *[(F.col(k) * 100).cast("double").alias(k)
                                  for k in bands.AMOUNT_BAND_KEYS]).orderBy(F.asc_nulls_last("producto"))


def account_segments(rows: DataFrame, umbral: float = 0.1) -> DataFrame:
    """Share of accounts that pay everything, almost nothing, or a mix.

    Two aggregations: per account (partial aggregation absorbs a huge
    account), then per segment over the account rows.
    """
    spark = rows.sparkSession
    per_account = (rows.filter(F.col("num_cta").isNotNull()).groupBy("num_cta")
                   .agg(F.sum(_label()).alias("_paid"), F.count(F.lit(1)).alias("_n")))
    seg = (F.when(F.col("_paid") == F.col("_n"), F.lit("todo"))
           .when(F.col("_paid") / F.col("_n") <= F.lit(float(umbral)), F.lit("casi_nada"))
           .otherwise(F.lit("mixto")))
    counts = per_account.groupBy(seg.alias("segmento")).agg(F.count(F.lit(1)).alias("cuentas"))
    domain = spark.createDataFrame([(0, "todo"), (1, "casi_nada"), (2, "mixto")],
                                   "_ord int, segmento string")
    full = F.broadcast(domain).join(counts, "segmento", "left") \
        .withColumn("cuentas", F.coalesce("cuentas", F.lit(0).cast("long")))
    total = F.sum("cuentas").over(Window.partitionBy())
    return (full.withColumn("_total", total)
            .select("segmento", "cuentas", _pct(F.col("cuentas"), F.col("_total")).alias("pct_cuentas"),
                    "_ord")
            .orderBy("_ord").drop("_ord"))


def recovery_by_account_segment(rows: DataFrame, umbral: float = 0.1) -> DataFrame:
    """Recovery measures of the accounts that pay everything, almost nothing, or a mix.

    Sums per account first, then per segment, so no receivable is read twice.
    """
    accounts = rows.filter(F.col("num_cta").isNotNull()).groupBy("num_cta").agg(*measure_aggs())
    segment = (F.when(F.col("_paid_rows") == F.col("n_cxc"), F.lit("todo"))
               .when(F.col("_paid_rows") / F.col("n_cxc") <= F.lit(float(umbral)), F.lit("casi_nada"))
               .otherwise(F.lit("mixto")))
    sums = [F.sum(c).cast("decimal(28,2)").alias(c) for c in ("vlr_original", "vlr_pagado", "vlr_pendiente")]
    counts = [F.sum(c).alias(c) for c in ("n_cxc", "_paid_rows")]
    return (accounts.groupBy(segment.alias("segmento")).agg(*counts, *sums)
            .select("segmento", *measure_columns()).orderBy("segmento"))


def transaction_spread(rows: DataFrame, minimo: int = 100) -> DataFrame:
    """Lowest and highest % fully paid among types with more than ``minimo`` rows."""
    g = rows.groupBy("cod_trn", "descri_cod_trn").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_label()).alias("_paid"))
    pct = round_ratio(F.col("_paid"), F.col("n"), 2, factor=100)
    return (g.filter(F.col("n") > minimo).withColumn("pct", pct)
            .agg(F.count(F.lit(1)).alias("tipos"), F.min("pct").alias("pct_min"),
                 F.max("pct").alias("pct_max")))


def partial_recovery(rows: DataFrame) -> DataFrame:
    part = rows.filter(status.payment_status() == F.lit("PARCIAL"))
    g = part.agg(F.count(F.lit(1)).alias("n_cxc"), F.sum("vlr_original").alias("vlr_original"),
                 F.sum("vlr_pagado").alias("vlr_pagado"),
                 F.sum("vlr_pendiente_pago").alias("vlr_pendiente"))
    return g.withColumn("pct_recuperado", _pct(F.col("vlr_pagado"), F.col("vlr_original")))


def status_by_snapshot(rows: DataFrame) -> DataFrame:
    """Count and amounts per (cut-off, status), with the share within the cut-off.

    The per-cut-off total is a window over the grouped rows (at most three per
    cut-off), not over the ledger.
    """
    g = (rows.withColumns({"fecha_corte": dates.snapshot_date(), "estado_pago": status.payment_status()})
         .groupBy("fecha_corte", "estado_pago")
         .agg(F.count(F.lit(1)).alias("n_cxc"), F.sum("vlr_original").alias("vlr_original"),
              F.sum("vlr_pendiente_pago").alias("vlr_pendiente")))
    total = F.sum("n_cxc").over(Window.partitionBy("fecha_corte"))
    return (g.withColumn("_total", total)
            .select("fecha_corte", "estado_pago", "n_cxc", "vlr_original", "vlr_pendiente",
                    _pct(F.col("n_cxc"), F.col("_total")).alias("pct_cxc"))
            .orderBy(F.asc_nulls_last("fecha_corte"), "estado_pago"))


# Reference SQL of the summaries.
_M = sqltext.measures()
_BAND = sqltext.amount_band()
_DAYS = "CASE WHEN vlr_pagado > 0 THEN dpay END"

RECOVERY_BY_TRANSACTION_SQL = sqltext.query(f"""
SELECT cod_trn, descri_cod_trn AS tipo_transaccion, {_M},
       {sqltext.ratio('sum(vlr_original)', 'count(vlr_original)', 2)} AS ticket_promedio,
       {sqltext.ratio(f'sum({_DAYS})', f'count({_DAYS})', 1)} AS dias_promedio_pago
FROM e GROUP BY cod_trn, descri_cod_trn
ORDER BY vlr_original DESC NULLS LAST, cod_trn NULLS LAST, tipo_transaccion NULLS LAST""")

RECOVERY_BY_PRODUCT_SQL = sqltext.query(f"""
SELECT cod_apli_prod, descri_cod_apli_prod AS producto, {_M},
       {sqltext.ratio('sum(vlr_original)', 'count(vlr_original)', 2)} AS ticket_promedio
FROM e GROUP BY cod_apli_prod, descri_cod_apli_prod
ORDER BY vlr_original DESC NULLS LAST, cod_apli_prod NULLS LAST, producto NULLS LAST""")

RECOVERY_BY_AMOUNT_BAND_SQL = sqltext.query(f"""
SELECT {_BAND} AS rango_monto, {_M} FROM e GROUP BY 1 ORDER BY 1""")

RECOVERY_BY_PERIOD_SQL = sqltext.query(f"""
SELECT strftime(fc, '%Y-%m') AS periodo_creacion, {_M} FROM e GROUP BY 1 ORDER BY 1 NULLS LAST""")

STATUS_DISTRIBUTION_SQL = sqltext.query(f"""
SELECT st AS estado_pago, count(*) AS n_cxc,
       {sqltext.ratio('count(*)', '(SELECT count(*) FROM e)', 2, 100)} AS pct_cxc,
       sum(vlr_original) AS vlr_original, sum(vlr_pagado) AS vlr_pagado,
       sum(vlr_pendiente_pago) AS vlr_pendiente
FROM e GROUP BY st ORDER BY n_cxc DESC, estado_pago""")

STATUS_TOTALS_SQL = sqltext.query("""
dom AS (SELECT * FROM (VALUES (1, 'PAGADO'), (2, 'PARCIAL'), (3, 'PENDIENTE')) t(orden, estado_pago)),
g AS (SELECT st, count(*) AS n, sum(vlr_original) AS v FROM e GROUP BY st)
SELECT CAST(orden AS INTEGER) AS orden, estado_pago, n AS n_cxc, v AS vlr_original
FROM dom LEFT JOIN g ON g.st = dom.estado_pago ORDER BY orden""")

AMOUNT_BAND_RATES_SQL = sqltext.query(f"""
SELECT {_BAND} AS rango_monto, avg(lbl) * 100 AS pct_pagadas,
       {sqltext.pct('sum(vlr_pagado)', 'sum(vlr_original)')} AS pct_valor
FROM e GROUP BY 1 ORDER BY 1""")

COHORT_RECOVERY_SQL = sqltext.query(f"""
SELECT strftime(fc, '%Y-%m') AS periodo_creacion, count(*) AS n_cxc, sum(vlr_original) AS vlr,
       sum(vlr_pagado) AS pagado, {sqltext.pct('sum(vlr_pagado)', 'sum(vlr_original)')} AS pct_recuperado
FROM e WHERE fc IS NOT NULL GROUP BY 1 ORDER BY 1""")

PAID_RATE_BY_AGE_SQL = sqltext.query(f"""
SELECT {sqltext.age_band('age')} AS rango_antiguedad, avg(lbl) * 100 AS pct_pagadas
FROM e GROUP BY 1 ORDER BY 1""")

LABEL_BASE_RATE_SQL = sqltext.query("SELECT count(*) AS n, avg(lbl) AS tasa_pagadas FROM e")

TOP_OUTSTANDING_TYPES_SQL = sqltext.query("""
g AS (SELECT descri_cod_trn AS t, coalesce(sum(vlr_pendiente_pago), 0) AS p, avg(lbl) AS pp
      FROM e WHERE descri_cod_trn IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM g ORDER BY p DESC, t ASC LIMIT 10)
SELECT t AS tipo_transaccion, p AS pendiente, pp AS pct_pagadas FROM top ORDER BY p ASC, t DESC""")

PORTFOLIO_KPIS_SQL = sqltext.query(f"""
SELECT count(*) AS n_cxc, sum(vlr_original) AS vlr_original, sum(vlr_pagado) AS vlr_pagado,
       sum(vlr_pendiente_pago) AS vlr_pendiente,
       {sqltext.pct('sum(vlr_pagado)', 'sum(vlr_original)')} AS pct_recuperado,
       avg(lbl) * 100 AS pct_pagadas, avg(CAST(vlr_original AS DOUBLE)) AS ticket_promedio,
       avg(CAST({_DAYS} AS DOUBLE)) AS dias_promedio_pago
FROM e""")

_KEYS = sqltext.amount_band(labels=["bajo", "medio", "alto", "muy_alto"])
PRODUCT_AMOUNT_MATRIX_SQL = sqltext.query(f"""
k AS (SELECT descri_cod_apli_prod AS producto, {_KEYS} AS b, lbl FROM e)
SELECT producto,
       avg(CASE WHEN b = 'bajo' THEN lbl END) * 100 AS bajo,
       avg(CASE WHEN b = 'medio' THEN lbl END) * 100 AS medio,
       avg(CASE WHEN b = 'alto' THEN lbl END) * 100 AS alto,
       avg(CASE WHEN b = 'muy_alto' THEN lbl END) * 100 AS muy_alto
FROM k GROUP BY producto ORDER BY producto NULLS LAST""")

ACCOUNT_SEGMENTS_SQL = sqltext.query("""
a AS (SELECT num_cta, sum(lbl) AS p, count(*) AS n FROM e WHERE num_cta IS NOT NULL GROUP BY num_cta),
g AS (SELECT CASE WHEN p = n THEN 'todo' WHEN p / n <= 0.1 THEN 'casi_nada' ELSE 'mixto' END AS segmento,
             count(*) AS c FROM a GROUP BY 1),
dom AS (SELECT * FROM (VALUES (0, 'todo'), (1, 'casi_nada'), (2, 'mixto')) t(o, segmento))
SELECT dom.segmento, coalesce(c, 0) AS cuentas,
       CAST(coalesce(c, 0) AS DOUBLE) * 100.0 / CAST((SELECT count(*) FROM a) AS DOUBLE) AS pct_cuentas
FROM dom LEFT JOIN g USING (segmento) ORDER BY o""")

TRANSACTION_SPREAD_SQL = sqltext.query(f"""
g AS (SELECT count(*) AS n, {sqltext.ratio('sum(lbl)', 'count(*)', 2, 100)} AS pct
      FROM e GROUP BY cod_trn, descri_cod_trn)
SELECT count(*) AS tipos, min(pct) AS pct_min, max(pct) AS pct_max FROM g WHERE n > 100""")

PARTIAL_RECOVERY_SQL = sqltext.query(f"""
SELECT count(*) AS n_cxc, sum(vlr_original) AS vlr_original, sum(vlr_pagado) AS vlr_pagado,
       sum(vlr_pendiente_pago) AS vlr_pendiente,
       {sqltext.pct('sum(vlr_pagado)', 'sum(vlr_original)')} AS pct_recuperado
FROM e WHERE st = 'PARCIAL'""")

STATUS_BY_SNAPSHOT_SQL = sqltext.query("""
SELECT fk AS fecha_corte, st AS estado_pago, count(*) AS n_cxc, sum(vlr_original) AS vlr_original,
       sum(vlr_pendiente_pago) AS vlr_pendiente,
       CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER (PARTITION BY fk) AS DOUBLE) AS pct_cxc
FROM e GROUP BY fk, st ORDER BY fecha_corte NULLS LAST, estado_pago""")
