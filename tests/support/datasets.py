"""Test dataset generators. All accounts and texts are synthetic, and many records are deliberately malformed."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kithrank import schemas

SCHEMAS = {
    "tweets": schemas.DELIVERY_SCHEMA,
    "tweet_lines": schemas.TWEET_LINE_SCHEMA,
    "notice_lines": schemas.TWEET_LINE_SCHEMA,
    "stop_hashtags": schemas.STOP_LINE_SCHEMA,
    "export_lines": schemas.EXPORT_LINE_SCHEMA,
    "requests": schemas.REQUEST_SCHEMA,
    **{f"stored_{layout.name}": layout.schema for layout in schemas.SERVING_LAYOUTS},
}

CELEBRITY, FAN = 2**53 + 1, 7
ACCOUNTS = [
    CELEBRITY,
    2**53,
    2**53 + 2,
    2**63 - 1,
    2**63 - 2,
    -(2**63),
    -5,
    0,
    *range(1, 70),
]
TAGS = [
    "ab",
    "AB",
    "ab2",
    "ab_c",
    "café",
    "cafe",
    "CAFÉ",
    "a.b",
    "#ab",
    "日本",
    "news",
    " x",
    *"pqrstuvw",
]
WORDS = [
    "aa",
    "aaaa",
    "a b",
    "a+b",
    "100%",
    "\\E",
    "C:\\new",
    '"q"',
    "(",
    "😀",
    "é",
    "\t",
    "\r\n",
    "\x01",
]
WORDS += ["#ab𠀀", "x#AB_c", *(f"#{tag}" for tag in TAGS[:10])]
PHRASES = [
    "aa",
    "a+b",
    "a%2Bb",
    "a%20b",
    "100%",
    "%zz+a",
    "%+5",
    "\\E",
    "\\",
    "(",
    "%F0%9F%98%80",
    "%09",
    "%01",
    " ",
]
INVALID_TIMESTAMPS = [
    " ",
    "2024-03-04T16:56:25Z",
    "Fri Feb 30 10:00:00 +0000 2024",
    "Mon Mar 04 24:00:00 +0000 2024",
    "Mon Mar 04 10:00:00 +1801 2024",
    "Mon mar 04 10:00:00 +0000 2024",
    "Mon Mar 04 10:00:00 +0000 2024\n",
]
START_TIMESTAMP = datetime(2024, 3, 8, 23, 0)


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write the tables as Parquet files with timezone-naive timestamps."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema, timestamp_utc=False)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def awkward_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables so that ties, duplicates and boundary values are common."""
    generator = _RandomDataGenerator(seed)
    tweets = [generator.tweet() for _ in range(900)]
    tweets += [
        generator.variant(tweet)
        for tweet in generator.choices(tweets, k=200) + tweets[:1] * 80
    ]
    rows_by_layout = {
        layout: generator.stored_rows(layout) for layout in schemas.SERVING_LAYOUTS
    }
    export_lines = [
        generator.export_line(layout, row)
        for layout, rows in rows_by_layout.items()
        for row in generator.choices(rows, k=150)
    ]
    return {
        "tweets": tweets,
        "tweet_lines": _add_row_ids(
            [generator.tweet_line(tweet) for tweet in generator.choices(tweets, k=700)],
            "line_id",
        ),
        "stop_hashtags": [
            {"line": line}
            for line in ["", " ", "NEWS\N{IDEOGRAPHIC SPACE}", "news", "#ab", "unused"]
        ],
        "export_lines": _add_row_ids(export_lines, "line_id"),
        "requests": _add_row_ids(
            [generator.request() for _ in range(250)], "request_id"
        ),
        **{f"stored_{layout.name}": rows for layout, rows in rows_by_layout.items()},
        "notice_lines": _add_row_ids(
            [
                generator.notice_line(tweet)
                for tweet in generator.choices(tweets, k=300)
            ],
            "line_id",
        ),
    }


DATASET_BUILDERS = {"awkward": awkward_tables, "empty": lambda seed: {}}


def _add_row_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=-3)]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, share: float = 0.06):
        return self.choice(edge_cases) if self.random() < share else default

    def account(self, hot_key: int) -> int:
        return (
            hot_key
            if self.random() < 0.4
            else self.choice(ACCOUNTS[: self.choice([12, len(ACCOUNTS)])])
        )

    def moment(self) -> datetime:
        days = self.choice([0, 0, 1, 1, 2, 7, 8, 9])
        half_hours = self.randrange(5)
        return START_TIMESTAMP + timedelta(
            days=days, seconds=1800 * half_hours + self.choice([-1, 0, 0, 1])
        )

    def text(self) -> str:
        return " ".join(self.choices(WORDS, k=self.randint(1, 7)))

    def name(self) -> str | None:
        return self.mostly("ann", None, "", "a\tb", "Ann ", share=0.3)

    def tweet(self) -> dict:
        posted_at = self.moment()
        tz = timezone(timedelta(minutes=self.mostly(0, -300, 345, 1080, share=0.2)))
        created_at = (
            posted_at.replace(tzinfo=timezone.utc)
            .astimezone(tz)
            .strftime("%a %b %d %H:%M:%S %z %Y")
        )
        delay = self.mostly(
            0, 0.5, -0.5, -3600, -3600.5, 3600, 3600.5, 86400, 86401, 500_000, share=0.5
        )
        return {
            "tweet_id": self.mostly(
                self.choice([-400, 2**60]) + self.randrange(3000), None, share=0.02
            ),
            "created_at": self.mostly(created_at, None, "", *INVALID_TIMESTAMPS),
            "lang": self.mostly(self.choice(["en", "ja", "fr"]), None, "EN", "de"),
            "text": self.mostly(
                self.text(),
                None,
                "",
                "\x1c\N{NO-BREAK SPACE}\x85",
                "\N{ZERO WIDTH SPACE}",
            ),
            "hashtags": self.mostly(
                self.choices([*TAGS, None, ""], k=self.randint(1, 4)), None, [], TAGS
            ),
            "user_id": self.mostly(self.account(FAN), None, share=0.02),
            "reply_to_user_id": self.mostly(
                self.account(self.choice([CELEBRITY, FAN])), None, share=0.3
            ),
            "rt_user_id": self.mostly(self.account(CELEBRITY), None, share=0.5),
            **{
                name: self.name()
                for name in (
                    "screen_name",
                    "description",
                    "rt_screen_name",
                    "rt_description",
                )
            },
            "received_at": posted_at + timedelta(seconds=delay),
        }

    def variant(self, tweet: dict) -> dict:
        other_tweet = self.tweet()
        return tweet | {
            name: other_tweet[name]
            for name in self.sample(list(tweet)[1:], self.randrange(3))
        }

    def spelled_id(self, id_value: int | None, field: str = "id") -> dict:
        if id_value is None:
            return self.choice([{}, {field: None}])
        edge_cases = (
            None,
            "n/a",
            True,
            str(id_value),
            f"{id_value}.7",
            f"{id_value}0e-1",
            2**64,
            [id_value],
        )
        return {
            field: self.mostly(id_value, *edge_cases, share=0.3),
            f"{field}_str": self.mostly(str(id_value), None, " "),
        }

    def tweet_line(self, tweet: dict) -> dict:
        def build_profile(prefix: str) -> dict:
            text_fields = {
                name: tweet[prefix + name] for name in ("screen_name", "description")
            }
            return self.mostly(
                self.spelled_id(tweet[prefix + "user_id"]) | text_fields,
                None,
                "hidden",
                [],
                '{"id":1}',
            )

        malformed_tags = (
            None,
            3,
            "loose",
            {},
            {"text": 5},
            [{"text": "ab"}],
            '{"text":"ab"}',
        )
        tags = [
            self.mostly({"text": tag}, *malformed_tags, share=0.15)
            for tag in tweet["hashtags"] or []
        ]
        payload = {
            **self.spelled_id(tweet["tweet_id"]),
            **self.spelled_id(tweet["reply_to_user_id"], "in_reply_to_user_id"),
            "user": build_profile(""),
            "entities": self.mostly(
                {"hashtags": self.mostly(tags, None, {"text": "ab"})}, None, [], "x"
            ),
            "retweeted_status": self.mostly(
                {"user": build_profile("rt_")}, "gone", {}, 0
            ),
            **{
                name: self.mostly(tweet[name], 0, False, share=0.02)
                for name in ("created_at", "text", "lang")
            },
            self.choice(["geo", "Geo", 'é"', ""]): self.choice(
                [None, "1", 1, -1.5, "true", True, "{}", {}, []]
            ),
        }
        valid_json = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        malformed_lines = (
            "",
            "42",
            "null",
            f"[{valid_json}]",
            valid_json[:-9],
            f"{valid_json} x",
            f"{valid_json}]",
            f"{valid_json},{valid_json}",
            "{'id': 1}",
        )
        line = self.mostly(
            valid_json, f" {valid_json}\t", "{}", *malformed_lines, share=0.15
        )
        return {
            "file_name": f"feed-{self.randrange(4)}.jsonl",
            "received_at": tweet["received_at"],
            "line": line,
        }

    def notice_line(self, tweet: dict) -> dict:
        status = self.mostly(
            self.spelled_id(tweet["tweet_id"]), None, "gone", '{"id":1}'
        )
        user_delete = {"user_delete": self.spelled_id(self.account(CELEBRITY))}
        valid_json = json.dumps(
            self.mostly(
                {"delete": {"status": status}},
                user_delete,
                user_delete,
                {"limit": status},
                share=0.15,
            )
        )
        edge_cases = (
            f" {valid_json}\t",
            valid_json.replace("delete", "d\\u0065lete"),
            "",
            valid_json[:-1],
            f"[{valid_json}]",
            f"{valid_json} x",
        )
        return {
            "file_name": "notices",
            "received_at": tweet["received_at"],
            "line": self.mostly(valid_json, *edge_cases, share=0.3),
        }

    def stored_rows(self, layout: schemas.Layout) -> list[dict]:
        candidate_rows = (
            self.stored_values()
            for _ in range(150 if layout is schemas.USERS else 1100)
        )
        return list(
            {
                tuple(row[n] for n in layout.key): {n: row[n] for n in layout.columns}
                for row in candidate_rows
            }.values()
        )

    def stored_values(self) -> dict:
        count_columns = ("reply_count", "retweet_count", "tag_count")
        return {
            "user_id": self.account(CELEBRITY),
            "contacted_user_id": self.choice(
                ACCOUNTS[: self.choice([12, len(ACCOUNTS)])]
            ),
            "screen_name": self.name(),
            "description": self.name(),
            "tweet_type": self.choice(schemas.TWEET_TYPES),
            "tweet_text": self.mostly(self.text(), None, "", share=0.2),
            "all_tweet_texts": self.mostly(
                f"{self.text()}\x01{self.text()}", None, "", share=0.2
            ),
            "hashtag": self.choice(TAGS),
            **{
                name: self.mostly(self.randrange(4), None, -1, 2**31 - 1)
                for name in count_columns
            },
        }

    def export_line(self, layout: schemas.Layout, row: dict) -> dict:
        edge_cases = ("", "x", "+07", " 7", "1.0", "\\N", '"7"', str(2**63), "Reply")
        fields = [
            self.mostly(" ".join(str(value).split()), *edge_cases)
            for value in row.values()
        ] + ["extra"]
        return {
            "folder": self.mostly(layout.name, "other", "Users"),
            "file_name": self.mostly("part-00001", "_attempt-00001"),
            "line": "\t".join(fields[: self.mostly(len(row), *range(7), share=0.2)]),
        }

    def request(self) -> dict:
        user_id = self.account(self.choice([CELEBRITY, FAN]))
        return {
            "received_at": self.moment()
            + timedelta(seconds=self.mostly(0, -0.5, 0.5, share=0.3)),
            "user_id": self.mostly(
                str(user_id),
                None,
                "",
                "+007",
                "7.0",
                " 7",
                "7\n",
                "404",
                str(2**63),
                share=0.15,
            ),
            "contact_type": self.mostly(
                self.choice(schemas.CONTACT_TYPES), None, "", "Both"
            ),
            "phrase": self.mostly("aa", None, "", *PHRASES, share=0.7),
            "hashtag": self.mostly("ab", None, "", *TAGS[:10], share=0.6),
            "client_time": self.mostly("1", None, "", "-1", "x", "1e3"),
        }
