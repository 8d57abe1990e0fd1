"""Read Parquet input tables from a dataset folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kithrank import schemas
from kithrank.session import use_all_cores


@dataclass(frozen=True)
class Dataset:
    """Input tables at ``<folder>/<name>.parquet``, read with explicit schemas.

    Timestamps stored without a time zone are read as UTC, and 32-bit counts are widened to 64 bits.
    """

    spark: SparkSession
    folder: str

    @property
    def tweets(self) -> DataFrame:
        """One row per tweet delivery, before validation and deduplication."""
        return self._read("tweets", schemas.DELIVERY_SCHEMA)

    @property
    def tweet_lines(self) -> DataFrame:
        """Raw JSON Lines records of tweets."""
        return use_all_cores(self._read("tweet_lines", schemas.TWEET_LINE_SCHEMA))

    @property
    def notice_lines(self) -> DataFrame:
        """Raw JSON Lines records of tweet deletion and account closure notices."""
        return self._read("notice_lines", schemas.TWEET_LINE_SCHEMA)

    @property
    def stop_lines(self) -> DataFrame:
        """Raw lines of the stop list, which excludes overly common hashtags."""
        return self._read("stop_hashtags", schemas.STOP_LINE_SCHEMA)

    @property
    def export_lines(self) -> DataFrame:
        """Raw lines of a TSV export of the serving tables."""
        return self._read("export_lines", schemas.EXPORT_LINE_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """One row per request to the recommendation service."""
        return self._read("requests", schemas.REQUEST_SCHEMA)

    @property
    def users(self) -> DataFrame:
        return self.stored(schemas.USERS)

    @property
    def contacts(self) -> DataFrame:
        return self.stored(schemas.CONTACTS)

    @property
    def contact_tweets(self) -> DataFrame:
        return self.stored(schemas.CONTACT_TWEETS)

    @property
    def user_hashtags(self) -> DataFrame:
        return self.stored(schemas.USER_HASHTAGS)

    @property
    def serving_tables(self) -> schemas.ServingTables:
        return schemas.ServingTables(*map(self.stored, schemas.SERVING_LAYOUTS))

    def stored(self, layout: schemas.Layout) -> DataFrame:
        """Read a serving table's snapshot from before this dataset's tweets were ingested."""
        return self._read(f"stored_{layout.name}", layout.schema)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
