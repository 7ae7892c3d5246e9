"""Tables that are replaced whole, each refresh as a version of its own.

A version is a folder of data.  It counts once its name stands in the list of
published versions, which is written last.  A refresh that breaks off leaves
readers on the version before it, and earlier versions stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_if_exists

#: The list's folder.  Readers of the data skip names that begin with an underscore.
_LIST, _SCHEMA = "_published", "version string, refreshed_at timestamp, published_at timestamp"


def publish(spark: SparkSession, root: str, write: Callable[[str], object], refreshed_at: dt.datetime | None = None) -> str:
    """Let ``write`` store a new version in the folder that it is given, then make it the current one.

    ``refreshed_at`` is the time whose data the version holds, now by default.  Returns the folder.
    """
    version = uuid.uuid4().hex
    write(f"{root}/{version}")
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(version, refreshed_at or now, now)], _SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{_LIST}")
    return f"{root}/{version}"


def current(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> str:
    """The folder of the newest version, or of the newest that holds no data from after ``as_of``."""
    versions = read_if_exists(spark, f"{root}/{_LIST}", _SCHEMA)
    if versions is not None and as_of is not None:
        versions = versions.where(F.col("refreshed_at") <= F.lit(as_of))
    newest = None if versions is None else versions.agg(F.max_by("version", F.struct("refreshed_at", "published_at"))).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no published version in {root}")
    return f"{root}/{newest}"
