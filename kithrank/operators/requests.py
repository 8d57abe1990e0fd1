"""Validation of recommendation requests. Invalid requests are flagged and never fail a job."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from kithrank.functions.numbers import strict_long
from kithrank.functions.rows import first_matching_rule, alias_columns
from kithrank.functions.text import is_filled, url_decoded
from kithrank.operators.skew import lookup_join
from kithrank.schemas import CONTACT_TYPES

PARAMETERS = ("user_id", "contact_type", "phrase", "hashtag", "client_time")
# The parameters that determine the response.
QUERY_KEY = ["user_id", "contact_type", "phrase", "hashtag"]

OK, INVALID = "OK", "INVALID"
NO_CONTACTS = "no_contacts"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``reason``: the first parameter validation error, or null for a valid request."""
    rejection_rules = {
        "missing_parameter": ~reduce(and_, map(is_filled, PARAMETERS)),
        "bad_type": ~col("contact_type").isin(*CONTACT_TYPES),
        "bad_number": strict_long(col("user_id")).isNull()
        | strict_long(col("client_time")).isNull(),
    }
    return requests.withColumn("reason", first_matching_rule(rejection_rules))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, URL-decode the phrase and cast ``user_id`` to long, or to null for invalid requests."""
    user_id = when(col("reason").isNull(), col("user_id"))
    return _decode_parameters(validate_requests(requests)).withColumn(
        "user_id", user_id
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that pass validation. Supports streaming DataFrames."""
    return _decode_parameters(
        validate_requests(requests).filter(col("reason").isNull())
    ).drop("reason", "client_time")


def dedupe_requests(valid_requests: DataFrame) -> DataFrame:
    """Deduplicate by ``QUERY_KEY``, keeping the lowest ``request_id`` and the request count as ``calls``."""
    return valid_requests.groupBy(QUERY_KEY).agg(
        *alias_columns(request_id=F.min("request_id"), calls=count("*"))
    )


def request_status(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Parse requests and add ``status`` and ``reason``. Requests for users with no inbound contacts are also invalid."""
    known_users = contacts.select("user_id").distinct().withColumn("_known", lit(True))
    joined = lookup_join(parse_requests(requests), known_users, ["user_id"], "left")
    reason = coalesce("reason", when(col("_known").isNull(), NO_CONTACTS))
    status = when(reason.isNull(), OK).otherwise(INVALID)
    return joined.withColumns({"status": status, "reason": reason}).drop("_known")


def _decode_parameters(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "user_id": col("user_id").try_cast("long"),
            "phrase": url_decoded(col("phrase")),
        }
    )
