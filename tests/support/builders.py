"""Builders for small test inputs. All accounts and texts are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithrank import schemas

BASE_TIMESTAMP = datetime(2024, 3, 6, tzinfo=timezone.utc)


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` plus ``seconds`` as a naive UTC datetime, matching collected results."""
    return BASE_TIMESTAMP.replace(tzinfo=None) + timedelta(seconds=seconds)


def tweet(
    tweet_id: int, user_id: int = 1, at: int = 0, delay: float = 0, **columns
) -> dict:
    """Build a valid tweet record, posted ``at`` seconds after ``BASE_TIMESTAMP`` and received ``delay`` seconds later."""
    return {
        "tweet_id": tweet_id,
        "user_id": user_id,
        "created_at": timestamp_at(at).strftime("%a %b %d %H:%M:%S +0000 %Y"),
        "received_at": BASE_TIMESTAMP + timedelta(seconds=at + delay),
        "lang": "en",
        "text": "hello",
        "hashtags": ["tag"],
    } | columns


def tweet_line(**members) -> str:
    """Build a valid tweet JSON line, with ``members`` overriding the default fields."""
    defaults = {
        "id": 1,
        "created_at": "Wed Mar 06 00:00:00 +0000 2024",
        "lang": "en",
        "text": "hello",
        "user": {"id": 2},
        "entities": {"hashtags": [{"text": "tag"}]},
    }
    return json.dumps(defaults | members)


def request(
    request_id: int,
    user_id,
    contact_type="both",
    phrase="zz",
    hashtag="zz",
    at: float = 0,
    **columns,
) -> dict:
    """Build a request record received ``at`` seconds after ``BASE_TIMESTAMP``."""
    return {
        "request_id": request_id,
        "received_at": BASE_TIMESTAMP + timedelta(seconds=at),
        "user_id": None if user_id is None else str(user_id),
        "contact_type": contact_type,
        "phrase": phrase,
        "hashtag": hashtag,
        "client_time": "1",
    } | columns


def serving_tables(spark: SparkSession, **rows_by_table) -> schemas.ServingTables:
    """Build the four serving tables. Tables that are not specified are empty."""
    return schemas.ServingTables(
        *(
            create_df(spark, layout.schema, rows_by_table.get(layout.name, []))
            for layout in schemas.SERVING_LAYOUTS
        )
    )


def create_contacts_df(
    spark: SparkSession, weights: dict[tuple[int, int], int]
) -> DataFrame:
    """Create a contacts DataFrame from weights keyed by (recipient, sender)."""
    return create_df(
        spark,
        schemas.CONTACTS.schema,
        [(*pair, None, weight) for pair, weight in weights.items()],
    )


def write_text(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_part_files(directory: Path) -> list[str]:
    """Return the sorted lines of all part files in a directory."""
    return sorted(
        line
        for part in directory.glob("part-*")
        for line in part.read_text("utf-8").split("\n")[:-1]
    )
