"""Staged (cleaned) records as JSON files, and loading them back with the declared schema.

Staged files hold one JSON object per line, every key present (nulls written as
`null`) and times as ISO-8601 UTC text with six fractional digits and a `Z`. Each
source file's rows go to one staged file, in a folder named after the source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def write_staged_json(df: DataFrame, path: str, by: str = "source_file",
                      replace: bool = False) -> None:
    """Write `df` as JSON Lines, one file per value of `by`.

    An existing folder at `path` is an error unless `replace` is set.
    """
    mode = "overwrite" if replace else "errorifexists"
    (df.repartition(by).write.mode(mode).partitionBy(by)
     .option("ignoreNullFields", "false").option("timestampFormat", ISO_MICROS)
     .option("timeZone", "UTC").json(path))


def read_staged_json(spark: SparkSession, path: str, schema: T.StructType,
                     arrays: bool = False) -> DataFrame:
    """Load staged files with the declared schema; empty files add no rows.

    `arrays=True` reads files that each hold one JSON array of records.
    """
    return (spark.read.schema(schema).option("timestampFormat", ISO_MICROS)
            .option("timeZone", "UTC").option("mode", "FAILFAST")
            .option("multiLine", str(arrays).lower()).json(path))
