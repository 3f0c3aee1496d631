"""Landing and export formats: JSON arrays, CSV with a header, Parquet, dated snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

# CSV dialect used for landing and exports: RFC 4180 quoting (a quote inside a
# value is doubled), padding kept as data, and NULL written as a mark that no text
# holds, so that empty text stays apart from it.
NULL_TEXT = "\u0001NULL\u0001"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_TEXT,
    "multiLine": "true",
}


def read_json_array(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read files that each hold one JSON array of records spread over many lines.

    With ``schema`` the declared types are applied instead of inferred ones.
    Each file is parsed whole by one task, so feeds should arrive as many files.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _as_json_arrays(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    # One text per array: '[' ... ']' with one record per line, closed once it has ``size`` characters.
    lines, length = [], 0
    for pdf in batches:
        for line in pdf["_json"]:
            lines.append(line)
            length += len(line)
            if length >= size:
                yield pd.DataFrame({"value": ["[" + "\n,".join(lines) + "\n]"]})
                lines, length = [], 0
    if lines:
        yield pd.DataFrame({"value": ["[" + "\n,".join(lines) + "\n]"]})


def write_json_array(df: DataFrame, path: str, size: int = 32_000_000) -> None:
    """Write ``df`` as JSON arrays: one array per output file, one record per line.

    NULL fields are left out of the records, which a reader with the declared
    schema turns back into NULL; empty arrays and empty text are kept. A file ends
    after about ``size`` characters, as a reader parses each file in one task.
    """
    records = df.select(F.to_json(F.struct(*df.columns)).alias("_json"))
    arrays = records.mapInPandas(lambda batches: _as_json_arrays(batches, size), "value string")
    arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header; with ``schema`` the declared types are applied."""
    reader = spark.read.options(**CSV_OPTIONS, emptyValue="")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its own schema."""
    return spark.read.parquet(path)


def export_dated_csv(df: DataFrame, base: str, run_date: dt.date, column: str = "run_date") -> None:
    """Publish ``df`` as CSV under ``<base>/<column>=yyyy-MM-dd``.

    Only that date's folder is replaced (dynamic partition overwrite); snapshots
    of other dates stay.
    """
    dated = df.withColumn(column, F.lit(run_date).cast("date"))
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(column)
        .csv(base)
    )


def read_dated_csv(
    spark: SparkSession, base: str, schema: StructType, run_date: dt.date | None = None, column: str = "run_date"
) -> DataFrame:
    """Read dated CSV snapshots with the declared schema (plus the date column).

    With ``run_date`` only that date's folder is scanned (partition pruning).
    """
    full = StructType([*schema.fields, StructField(column, DateType())])
    df = spark.read.options(**CSV_OPTIONS, emptyValue="").schema(full).csv(base)
    if run_date is not None:
        df = df.where(F.col(column) == F.lit(run_date).cast("date"))
    return df
