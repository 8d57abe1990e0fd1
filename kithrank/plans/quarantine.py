"""Validate raw input lines and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kithrank.operators.cleaning import validate_lines
from kithrank.schemas import LONG, STRING, struct
from kithrank.sources.files import staged_folder

ACCEPTED, QUARANTINED = "accepted", "quarantined"

_CLASSIFIED_LINE_SCHEMA = struct(
    line_id=LONG, file_name=STRING, reason=STRING, line=STRING, verdict=STRING
)


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write each line to ``verdict=accepted`` or ``verdict=quarantined`` under ``path``; return the latter.

    Both partitions are written in one pass and published together, so every line is in exactly one of them.
    """
    verdict = when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    classified = (
        validate_lines(lines)
        .withColumn("verdict", verdict)
        .select(_CLASSIFIED_LINE_SCHEMA.names)
    )
    with staged_folder(lines.sparkSession, path) as staging_path:
        classified.write.parquet(staging_path, partitionBy="verdict")
    return read_classified_lines(lines.sparkSession, path, QUARANTINED)


def read_classified_lines(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    """Read the lines with the given verdict. A quarantined line's ``reason`` is the first rule it failed."""
    return (
        spark.read.schema(_CLASSIFIED_LINE_SCHEMA)
        .parquet(path)
        .filter(col("verdict") == verdict)
        .drop("verdict")
    )
