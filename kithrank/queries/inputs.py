"""Shared query inputs derived from a dataset."""

from pyspark.sql import DataFrame, SparkSession

from kithrank.operators.cleaning import clean_tweets
from kithrank.operators.contacts import busy_pairs, contact_edges
from kithrank.operators.exports import is_table_part_file
from kithrank.operators.hashtags import parse_stop_list
from kithrank.operators.skew import HotKeys
from kithrank.schemas import Layout
from kithrank.sources.catalog import create_database
from kithrank.sources.dataset import Dataset
from kithrank.sources.files import unique_token
from kithrank.sources.scratch import scratch_path


class Inputs(Dataset):
    """A dataset with helpers for cleaning tweets and staging raw lines as text files."""

    def clean(self, through: str = "rt_description") -> DataFrame:
        """Return cleaned tweets with columns up to and including ``through``."""
        return clean_tweets(self.tweets, through)

    @property
    def edges(self) -> DataFrame:
        """Reply and retweet edges derived from the cleaned tweets."""
        return contact_edges(self.clean(through="rt_user_id"))

    @property
    def stop(self) -> DataFrame:
        """The parsed hashtag stop list."""
        return parse_stop_list(self.stop_lines)

    def busy_pairs(self) -> HotKeys:
        """Find account pairs that are hot keys. Counting raw tweets is accurate enough and reads only ID columns."""
        return busy_pairs(contact_edges(self.tweets))

    def tweet_files(self) -> str:
        """Write the tweet lines to text files and return the directory path."""
        return self._as_files(self.tweet_lines, "tweets")

    def stop_list_file(self) -> str:
        """Write the stop list to a text file and return the directory path."""
        return self._as_files(self.stop_lines, "stop-list")

    def export_files(self, layout: Layout) -> str:
        """Write one table's export lines to part files and return the directory path."""
        return self._as_files(
            self.export_lines.filter(is_table_part_file(layout)), layout.name
        )

    def _as_files(self, lines: DataFrame, label: str) -> str:
        path = scratch_path(self.spark, label)
        lines.select("line").write.text(path)
        return path


def scratch_database(spark: SparkSession) -> str:
    """Create a catalog database in a scratch directory and return its name."""
    name = f"kithrank_{unique_token()}"
    create_database(spark, name, scratch_path(spark, "database"))
    return name
