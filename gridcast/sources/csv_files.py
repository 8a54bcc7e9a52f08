"""CSV exports of daily series: `times,values` with a header and no index column.

One folder per feeder (`feeder_id=<id>`), written by Spark in parallel with
partitioned output, so the export never gathers a series on the driver.  Reads
use an explicit schema; the feeder comes back from the folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of an exported daily series file.
SERIES_CSV_SCHEMA = T.StructType([
    T.StructField("times", T.DateType()),
    T.StructField("values", T.DoubleType()),
])


def export_series_csv(series: DataFrame, path: str) -> None:
    """Write (feeder_id, times, values) as CSV per feeder, replacing an earlier export.

    Doubles are written in their shortest round-trip form, so reading them back
    gives the same value.
    """
    (series.select("feeder_id", "times", "values")
     .repartition("feeder_id")
     .sortWithinPartitions("feeder_id", "times")
     .write.mode("overwrite")
     .partitionBy("feeder_id")
     .option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported series under the explicit `times date, values double` schema."""
    schema = T.StructType([*SERIES_CSV_SCHEMA.fields, T.StructField("feeder_id", T.LongType())])
    return (spark.read.schema(schema)
            .option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .csv(path)
            .select("feeder_id", "times", "values"))
