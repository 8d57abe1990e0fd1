"""Column expressions for scoring recommendations."""

from pyspark.sql import Column
from pyspark.sql.functions import log

from kithrank.functions.numbers import or_zero

REPLY_WEIGHT = 2
SCORE_DECIMALS = 5


def interaction_weight(data_type: str = "long") -> Column:
    """Return ``2 * reply_count + retweet_count`` for a contact, treating null counts as 0."""
    replies, retweets = (
        or_zero(name).cast(data_type) for name in ("reply_count", "retweet_count")
    )
    return REPLY_WEIGHT * replies + retweets


def interaction_score() -> Column:
    """Return ``ln(1 + weight)``, using doubles to avoid overflow on extreme counts in a loaded table."""
    return log(1 + interaction_weight("double"))


def match_boost(match_count: Column) -> Column:
    """Return the score multiplier ``1 + ln(1 + match_count)``, which is 1 when nothing matches."""
    return 1 + log(1 + match_count)
