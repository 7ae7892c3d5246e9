"""Read the raw input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ledgerline.schemas import RAW_TABLES
from ledgerline.session import fresh_dir


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table written by an earlier run, or None if there is none yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that several uses compute it once."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_ticks(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Raw ticks from Parquet, CSV (with header) or JSON lines, always with the tick schema.

    For ``fmt="jdbc"`` pass the connection in ``options`` (url, dbtable, driver
    and credentials); the driver jar must be on the cluster's classpath.
    """
    from ledgerline.schemas import PRICE_TICKS
    opts = dict(options or {})
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(**opts).load()
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in PRICE_TICKS.fields])
    if fmt == "csv":
        opts.setdefault("header", "true")
    if fmt not in ("parquet", "csv", "json"):
        raise ValueError(f"unsupported tick format {fmt!r}")
    return spark.read.schema(PRICE_TICKS).options(**opts).format(fmt).load(path)
