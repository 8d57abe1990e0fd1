"""Text file I/O for JSON Lines tweets, the hashtag stop list and TSV exports."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from kithrank.operators.exports import (
    PART_FILE_PREFIX,
    parse_lines,
    enforce_keys,
    to_lines,
)
from kithrank.operators.hashtags import parse_stop_list
from kithrank.operators.parsing import IdMode, parse_tweet_lines
from kithrank.schemas import SERVING_LAYOUTS, Layout, ServingTables
from kithrank.session import run_concurrently
from kithrank.sources import files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of text files, into a single ``line`` column."""
    return spark.read.text(path).toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one string column as a folder of UTF-8 part files, visible only after the write completes."""
    with files.staged_folder(lines.sparkSession, path) as staging_path:
        lines.write.text(staging_path)


def read_tweets(spark: SparkSession, path: str, id_mode: IdMode = "exact") -> DataFrame:
    """Read and flatten tweets from JSON Lines files. Lines that are not JSON objects are dropped."""
    return parse_tweet_lines(read_lines(spark, path), id_mode)


def read_stop_hashtags(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct hashtags from a stop list with one hashtag per line."""
    return parse_stop_list(read_lines(spark, path)).distinct()


def write_stop_hashtags(ranked_hashtags: DataFrame, path: str) -> None:
    """Write a short, ranked list of hashtags as a single part file that ``read_stop_hashtags`` can read."""
    write_tsv(
        ranked_hashtags.coalesce(1).sortWithinPartitions("rank").select("hashtag"), path
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a folder of tab-separated part files."""
    write_lines(to_lines(df), path)


def read_tsv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Parse a folder's ``part-*`` files into typed rows, with a ``line_id`` that sorts them in file order."""
    line_id = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path, pathGlobFilter=f"{PART_FILE_PREFIX}*")
    return parse_lines(
        lines.select(line_id.alias("line_id"), col("value").alias("line")), layout
    )


def write_export(tables: ServingTables, path: str) -> None:
    """Export each serving table to ``<path>/<name>``. No folder is published until all four are written."""
    spark = tables.users.sparkSession
    with ExitStack() as stack:
        staging_paths = {
            name: stack.enter_context(files.staged_folder(spark, f"{path}/{name}"))
            for name in tables._fields
        }

        def write_table(layout: Layout) -> None:
            to_lines(tables.rows(layout)).write.text(staging_paths[layout.name])

        run_concurrently(spark, write_table, SERVING_LAYOUTS)


def read_export(spark: SparkSession, path: str) -> ServingTables:
    """Read the export at ``path``, keeping the first row per key. Each table folder must exist but may be empty."""
    missing = sorted(set(ServingTables._fields) - set(files.list_names(spark, path)))
    if missing:
        raise FileNotFoundError(f"the export at {path} lacks {', '.join(missing)}")
    return ServingTables(
        *(
            enforce_keys(read_tsv(spark, f"{path}/{layout.name}", layout), layout)
            for layout in SERVING_LAYOUTS
        )
    )
