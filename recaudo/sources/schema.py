"""Declared schemas of the inputs and a check that a frame matches one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

LEDGER_SCHEMA = T.StructType([
    T.StructField("source_row_id", T.LongType()),
    T.StructField("cod_apli_prod", T.StringType()),
    T.StructField("descri_cod_apli_prod", T.StringType()),
    T.StructField("num_cta", T.LongType()),
    T.StructField("cod_trn", T.IntegerType()),
    T.StructField("descri_cod_trn", T.StringType()),
    T.StructField("vlr_original", MONEY),
    T.StructField("vlr_pagado", MONEY),
    T.StructField("vlr_pendiente_pago", MONEY),
    T.StructField("f_creacion", T.IntegerType()),
    T.StructField("f_ultimo_pago", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("ts_carga", T.TimestampType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("id_cxc", T.LongType()),
    T.StructField("prob_pago", T.DoubleType()),
    T.StructField("modelo", T.StringType()),
    T.StructField("ts_score", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("cod_trn", T.IntegerType()),
    T.StructField("descri_cod_trn", T.StringType()),
    T.StructField("grupo", T.StringType()),
    T.StructField("vigente", T.BooleanType()),
    T.StructField("f_alta", T.IntegerType()),
])


class SchemaMismatch(ValueError):
    """A stored input lacks a declared column or has the wrong type."""


def check_schema(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select the declared columns in order; raise if one is missing or mistyped."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])
