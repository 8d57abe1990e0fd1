"""Small metrics tables published alongside a job's output, such as model quality reports."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp, lit

from kithrank.functions.rows import named_struct, explode_structs
from kithrank.sources.scratch import scratch_path

log = logging.getLogger(__name__)

REPORT_SETTING = "spark.kithrank.reportDir"


def publish_report(
    spark: SparkSession, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics, write them as rows of ``figure``, ``value`` and ``reported_at``, and register a temp view.

    The view is named ``<name>_report``. If a report folder is configured, each run appends to the ``<name>`` table
    in that folder; otherwise the rows are written to a scratch table.
    """
    log.info("%s: %s", name, dict(metrics))
    folder = spark.conf.get(REPORT_SETTING, None)
    path = f"{folder}/{name}" if folder else scratch_path(spark, name)
    metric_rows = explode_structs(
        *(
            named_struct(figure=lit(key), value=lit(value).cast("double"))
            for key, value in metrics.items()
        )
    )
    report = spark.range(0, 1, numPartitions=1).select(
        metric_rows, current_timestamp().alias("reported_at")
    )
    report.write.parquet(path, "append")
    spark.read.schema(report.schema).parquet(path).createOrReplaceTempView(
        f"{name}_report"
    )
