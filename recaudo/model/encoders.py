"""Preprocessing stages fitted on training rows and saved with the model.

* ``fit_scaler``: NULL takes the training mean, then ``(x - mean) / std`` with
  the population std (0 when the std is 0).
* ``fit_one_hot``: one indicator per category seen in training, NULL included
  as its own category, none dropped; unseen values encode as all zeros.
* ``fit_target_encoder``: smoothed paid rate per transaction name,
  ``lambda * m + (1 - lambda) * mu`` with ``lambda = n s2 / (n s2 + v)``.

Fitting is one aggregation per encoder over the fitting rows.  The scaler
is a ``SQLTransformer`` statement with the fitted literals (a few numbers per
column); categories become sparse vectors; the target encoder keeps its per-name
table as a DataFrame that is saved with the model and joined at transform time.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable,
                             MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recaudo.functions import sqltext
from recaudo.session import checkpoint_root


def scale_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """(variable, n, media, desviacion) over the fitting rows."""
    aggs = [F.struct(F.lit(c).alias("variable"), F.count(c).alias("n"),
                     F.avg(F.col(c).cast("double")).alias("media"),
                     F.stddev_pop(F.col(c).cast("double")).alias("desviacion")).alias(c) for c in cols]
    return df.agg(*aggs).select(F.explode(F.array(*cols)).alias("s")).select("s.*")


def fit_scaler(df: DataFrame, cols: list[str], suffix: str = "__z") -> SQLTransformer:
    stats = {r["variable"]: r for r in scale_stats(df, cols).collect()}
    exprs = []
    for c in cols:
        mean = stats[c]["media"] if stats[c]["media"] is not None else 0.0
        std = stats[c]["desviacion"] or 0.0
        filled = f"coalesce(CAST(`{c}` AS DOUBLE), CAST({mean!r} AS DOUBLE))"
        if std > 0:
            exprs.append(f"({filled} - CAST({mean!r} AS DOUBLE)) / CAST({std!r} AS DOUBLE) AS `{c}{suffix}`")
        else:
            exprs.append(f"CAST(0.0 AS DOUBLE) AS `{c}{suffix}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def one_hot_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """(variable, categoria, indice, n): seen categories in code-point order, NULL last.

    One pass: every row becomes one (variable, value) pair per column, and a
    single aggregation counts them.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("categoria"))
                                for c in cols])).alias("p")
    out = df.select(pairs).select("p.*").groupBy("variable", "categoria").agg(F.count(F.lit(1)).alias("n"))
    # One window per variable over its (few) categories.
    w = Window.partitionBy("variable").orderBy(F.col("categoria").asc_nulls_last())
    return out.select("variable", "categoria", (F.row_number().over(w) - 1).cast("int").alias("indice"), "n")


def fit_one_hot(df: DataFrame, cols: list[str]) -> tuple[PipelineModel, list[str]]:
    """One sparse indicator vector per column; its size grows with the categories seen.

    NULL is a category of its own, so values carry a mark in front that tells them apart.
    """
    marked = ", ".join(f"coalesce(concat('=', CAST(`{c}` AS STRING)), 'null') AS `{c}__text`" for c in cols)
    texts, places, outputs = ([f"{c}__{x}" for c in cols] for x in ("text", "place", "onehot"))
    stages = [
        SQLTransformer(statement=f"SELECT *, {marked} FROM __THIS__"),
        StringIndexer(inputCols=texts, outputCols=places, stringOrderType="alphabetAsc", handleInvalid="keep"),
        # The last place is that of values not seen; dropping it leaves them all zeros.
        OneHotEncoder(inputCols=places, outputCols=outputs, dropLast=True),
    ]
    return Pipeline(stages=stages).fit(df), outputs


def target_stats(df: DataFrame, col: str, label: str) -> DataFrame:
    """(tipo, n, media, codificacion) with the smoothing of the module docstring."""
    glob = df.agg(F.avg(label).alias("_mu"), F.var_pop(label).alias("_s2"))
    per = df.groupBy(F.col(col)).agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("media"),
                                     F.var_pop(label).alias("_v"))
    return per.crossJoin(F.broadcast(glob)).select(col, "n", "media", _smoothed("n", "media", "_v", "_mu", "_s2")
                                                   .alias("codificacion"))


def _smoothed(n, m, v, mu, s2):
    num = F.col(n) * F.col(s2)
    den = num + F.col(v)
    lam = num / den
    return F.when(den > 0, lam * F.col(m) + (1 - lam) * F.col(mu)).otherwise(F.col(mu))


def out_of_fold_encoding(df: DataFrame, col: str, label: str, fold: str) -> DataFrame:
    """(_cat, _fold, _te): for each fold, the encoding fitted on the other folds.

    Built from per-(category, fold) counts and sums, so it is one aggregation
    of the fitting rows followed by arithmetic on a table of
    categories x folds; "other folds" = totals minus the fold's own.
    """
    counts = [F.count(F.lit(1)).alias("_nk"), F.sum(label).alias("_sk")]
    cf = df.groupBy(F.col(col).alias("_cat"), F.col(fold).alias("_fold")).agg(*counts)
    by_cat = Window.partitionBy("_cat")
    cf = cf.withColumns({"_n": F.sum("_nk").over(by_cat), "_s": F.sum("_sk").over(by_cat)})
    # One row per fold, and one row for all of them.
    folds = cf.groupBy("_fold").agg(F.sum("_nk").alias("_fn"), F.sum("_sk").alias("_fs"))
    whole = cf.agg(F.sum("_nk").alias("_gn"), F.sum("_sk").alias("_gs"))
    cf = cf.join(F.broadcast(folds), "_fold").crossJoin(F.broadcast(whole))
    n_o = F.col("_n") - F.col("_nk")
    s_o = F.col("_s") - F.col("_sk")
    gn_o = F.col("_gn") - F.col("_fn")
    mu = (F.col("_gs") - F.col("_fs")) / gn_o
    s2 = mu * (1 - mu)
    m = s_o / n_o
    num = n_o * s2
    den = num + m * (1 - m)
    enc = F.when(n_o <= 0, mu).when(den > 0, (num / den) * m + (1 - num / den) * mu).otherwise(mu)
    return cf.select("_cat", "_fold", enc.cast("double").alias("_te"))


class TargetEncoderModel(Transformer, MLReadable, MLWritable):
    """Replaces a category with its fitted encoding; unseen categories get the
    global mean.

    The encoding table stays a DataFrame (one row per category seen in
    fitting, NULL included): it is checkpointed when fitted, saved as
    Parquet inside the stage's folder, and joined at transform time, by
    whichever join suits its size in bytes.  It never passes through the driver, however many
    distinct names the data carries.
    """

    inputCol = Param(Params._dummy(), "inputCol", "category column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "encoded column", TypeConverters.toString)
    default = Param(Params._dummy(), "default", "encoding of unseen categories", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, default=None):
        super().__init__()
        self._set(**self._input_kwargs)
        self.table: DataFrame | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col, out = self.getOrDefault(self.inputCol), self.getOrDefault(self.outputCol)
        tab = self.table.select(F.col("_cat"), F.col("_enc"))
        joined = dataset.join(tab, F.col(col).eqNullSafe(F.col("_cat")), "left")
        default = float(self.getOrDefault(self.default))
        return joined.withColumn(out, F.coalesce(F.col("_enc"), F.lit(default))).drop("_cat", "_enc")

    def write(self) -> MLWriter:
        return _TargetEncoderWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TargetEncoderReader(cls)


class _TargetEncoderWriter(MLWriter):
    def __init__(self, instance: TargetEncoderModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.table.write.mode("overwrite").parquet(f"{path}/data")


class _TargetEncoderReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> TargetEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self.cls()
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance.table = self.sparkSession.read.parquet(f"{path}/data")
        return instance


def fit_target_encoder(df: DataFrame, col: str, label: str, output: str) -> TargetEncoderModel:
    checkpoint_root(df.sparkSession)
    table = target_stats(df, col, label).select(F.col(col).alias("_cat"), F.col("codificacion").alias("_enc"))
    mu = df.agg(F.avg(label)).first()[0]
    model = TargetEncoderModel(inputCol=col, outputCol=output, default=float(mu if mu is not None else 0.0))
    model.table = table.checkpoint(eager=True)
    return model


def _standardize_sql() -> str:
    from recaudo.model.features import FEATURES_CTE, NUMERIC
    parts = [f"SELECT '{v}' AS variable, count({v}) AS n, avg(CAST({v} AS DOUBLE)) AS media, "
             f"stddev_pop(CAST({v} AS DOUBLE)) AS desviacion FROM f" for v in NUMERIC]
    return sqltext.query(FEATURES_CTE + "\n" + "\nUNION ALL\n".join(parts))


def _one_hot_sql() -> str:
    from recaudo.model.features import CATEGORICAL, FEATURES_CTE
    parts = [f"SELECT '{v}' AS variable, {v} AS categoria, count(*) AS n FROM f GROUP BY {v}" for v in CATEGORICAL]
    return sqltext.query(FEATURES_CTE + ",\nu AS (" + "\nUNION ALL\n".join(parts) + ")\n"
                         "SELECT variable, categoria, CAST(row_number() OVER (PARTITION BY variable "
                         "ORDER BY categoria NULLS LAST) - 1 AS INTEGER) AS indice, n FROM u")


def _target_encode_sql() -> str:
    from recaudo.model.features import FEATURES_CTE
    return sqltext.query(FEATURES_CTE + """,
g AS (SELECT avg(pagado_total) AS mu, var_pop(pagado_total) AS s2 FROM f),
c AS (SELECT tipo_transaccion, count(*) AS n, avg(pagado_total) AS media, var_pop(pagado_total) AS v
      FROM f GROUP BY tipo_transaccion)
SELECT tipo_transaccion, n, media,
       CASE WHEN n * s2 + v > 0 THEN ((n * s2) / ((n * s2) + v)) * media + (1 - (n * s2) / ((n * s2) + v)) * mu
            ELSE mu END AS codificacion
FROM c, g""")


# Reference SQL of the fitted encoders over every receivable.
STANDARDIZE_SQL = _standardize_sql()
ONE_HOT_SQL = _one_hot_sql()
TARGET_ENCODE_SQL = _target_encode_sql()
