"""CSV extracts: writing them for the dashboard and reading them back under a schema.

Written extracts have a header row and no index column; booleans are written
as 't' / 'f', dates as ISO text, arrays as JSON text, and NULL as an empty
field. Text keeps its leading and trailing blanks. Reading parses every field
from text under the declared schema: a field that does not parse becomes
NULL in that field and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "escapeQuotes": "true",
}


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Render columns CSV cannot hold: booleans as 't'/'f', arrays, maps and structs as JSON."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(c, F.lit("t")).when(~c, F.lit("f")).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write an extract as CSV with a header row, replacing earlier output at ``path``."""
    to_csv_columns(df).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def _parse(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.StringType):
        return c
    if isinstance(t, T.BooleanType):
        return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))
    if isinstance(t, T.DateType):
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(c, t)
    return c.try_cast(t)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV extract under ``schema``; unparseable fields become NULL, rows are kept."""
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text)
        .options(header="true", multiLine="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(*[_parse(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV extract with every column as text, as the header names them."""
    return spark.read.options(
        header="true", multiLine="true", inferSchema="false", ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(path)
