"""End-to-end pipeline that builds and loads the serving tables, then generates recommendations."""

from pyspark.sql import DataFrame

from kithrank.functions.times import TimeOrder
from kithrank.operators.parsing import IdMode
from kithrank.plans.build import build_serving_files
from kithrank.plans.load import load_serving_tables
from kithrank.plans.recommendations import recommend
from kithrank.sources.catalog import read_tables
from kithrank.sources.reports import publish_report


def raw_tweets_to_recommendations(
    requests: DataFrame,
    input_path: str,
    stop_list_path: str,
    export_path: str,
    database: str,
    id_mode: IdMode = "exact",
    time_order: TimeOrder = "raw",
) -> DataFrame:
    """Export the serving tables, load them into ``database``, report row counts and return recommendations."""
    spark = requests.sparkSession
    build_serving_files(
        spark, input_path, export_path, stop_list_path, id_mode, time_order
    )
    publish_report(
        spark,
        "row_counts",
        dict(load_serving_tables(spark, export_path, database).collect()),
    )
    return recommend(requests, read_tables(spark, database))
