"""Record-level building blocks: constant fields, configured projections, typed binding
for database sinks, bare lines wrapped as messages, and processing-time stamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators.parsing import convert

# java.sql.Types codes of the column types a database sink binds.
JDBC_TYPES = {
    0: "null",
    16: "boolean", -7: "boolean",
    1: "string", -15: "string", 12: "string", -1: "string", -16: "string",
    -6: "tinyint", 5: "smallint", 4: "int", -5: "bigint",
    7: "float", 6: "double", 8: "double",
    3: "decimal", 2: "decimal",
    91: "date", 92: "time", 93: "timestamp",
    -2: "binary", -3: "binary", -4: "binary",
}
TIME_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def add_values(df: DataFrame, values: dict) -> DataFrame:
    """Add constant fields, e.g. the device address a rule attaches to every record."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def project_columns(df: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None
                    ) -> DataFrame:
    """Select the configured columns in order; a column the record lacks becomes a null
    of its declared type (string by default). An empty column list is a configuration error."""
    if not columns:
        raise ValueError("no columns configured")
    types = types or {}
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
                       for c in columns])


def _bind(col: Column, source: T.DataType, kind: str, decimal: tuple[int, int]) -> Column:
    is_text = isinstance(source, T.StringType)
    if kind == "null":
        return F.lit(None)
    if kind in ("date", "timestamp"):
        if is_text:
            return convert(col, kind)
        return col.try_cast(kind)
    if kind == "time":
        text = col.cast("string")
        return F.when(text.rlike(TIME_SHAPE), text)
    if kind == "decimal":
        p, s = decimal
        return col.try_cast(f"decimal({p},{s})")
    if is_text and kind != "string":
        # only temporal columns accept text; anything else bound from text is rejected
        return F.lit(None).cast(kind if kind != "binary" else "binary")
    return col.try_cast(kind)


def coerce_sql_types(df: DataFrame, type_codes: dict[str, int],
                     decimals: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Bind each column to the Spark type of its JDBC type code before a database write.

    Date, time and timestamp columns also accept text in the usual formats; a value that
    does not fit its type becomes null. Columns without a code pass through unchanged, and
    nested values are written as JSON text.
    """
    decimals = decimals or {}
    out = []
    for f in df.schema.fields:
        col = F.col(f.name)
        code = type_codes.get(f.name)
        if code is None:
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
                col = F.to_json(col)
            out.append(col.alias(f.name))
            continue
        kind = JDBC_TYPES.get(code)
        if kind is None:
            raise ValueError(f"unsupported JDBC type code {code} for {f.name}")
        out.append(_bind(col, f.dataType, kind, decimals.get(f.name, (38, 18))).alias(f.name))
    return df.select(*out)


def wrap_lines(lines: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """Bare text lines as messages of a constant topic (for feeds that carry no envelope)."""
    return lines.select(F.lit(None).cast("binary").alias("key"),
                        F.col(value_col).cast("binary").alias("value"),
                        F.lit(topic).alias("topic"))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, read in parallel splits (one row per line)."""
    return spark.read.text(path)


def with_processing_time(df: DataFrame, name: str = "proc_time") -> DataFrame:
    """Stamp rows with the processing time (constant within one micro-batch)."""
    return df.withColumn(name, F.current_timestamp())

