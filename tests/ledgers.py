"""Small hand-built ledgers for the tests."""

import datetime as dt
from decimal import Decimal


def write_ledger(spark, folder, tables: dict[str, list[dict]]):
    """Write small hand-built tables as a ledger folder; omitted columns get schema defaults."""
    from centsible import schemas
    from centsible.sources.tables import apply_defaults, read_ledger, table_path

    now = dt.datetime(2025, 10, 1, 12, 0, 0)
    for name in schemas.TABLES:
        rows = tables.get(name, [])
        schema = schemas.TABLES[name]
        present = sorted({k for r in rows for k in r}) if rows else [schema.fields[0].name]
        fields = [f for f in schema.fields if f.name in present]
        from pyspark.sql import types as T

        df = spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], T.StructType(fields))
        apply_defaults(df, name, now).write.mode("overwrite").parquet(table_path(folder, name))
    return read_ledger(spark, folder)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))
