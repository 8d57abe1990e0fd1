"""End-to-end tests from input files to responses, using nine synthetic tweets with hand-computed results."""

import pytest

from kithrank import cli
from kithrank.plans import merge
from kithrank.plans.build import build_serving_files
from kithrank.plans.recommendations import answer_requests, recommend
from kithrank.schemas import REQUEST_SCHEMA
from kithrank.sources.text_files import read_export
from tests.support.builders import (
    create_df,
    read_part_files,
    request,
    tweet_line,
    write_text,
)
from tests.support.compare import assert_rows_equal


def build_tweet_line(
    tweet_id, day, text, author, reply_to=None, retweeted=None, lang="en"
) -> str:
    def build_profile(values):
        return dict(zip(("id", "screen_name", "description"), values))

    return tweet_line(
        id=tweet_id,
        created_at=f"{day} 10:00:00 +0000 2024",
        lang=lang,
        text=text,
        user=build_profile(author),
        in_reply_to_user_id=reply_to,
        retweeted_status=retweeted and {"user": build_profile(retweeted)},
        entities={
            "hashtags": [
                {"text": word[1:]} for word in text.split() if word.startswith("#")
            ]
        },
    )


INPUT_LINES = [
    build_tweet_line(101, "Wed Jan 03", "aaaa\t#Spark", (2, "b_old", "d2"), reply_to=1),
    build_tweet_line(101, "Wed Jan 03", "aaaa\t#Spark", (2, "b_old", "d2"), reply_to=1),
    build_tweet_line(
        "102", "Thu Jan 04", "later #data", ("2", "b_new", "d2"), reply_to="1"
    ),
    build_tweet_line(
        103,
        "Fri Jan 05",
        "RT aa #sparkle",
        (2, "b_new", "d2"),
        retweeted=(1, "a", "d1"),
    ),
    build_tweet_line(
        104,
        "Mon Jan 01",
        "RT hi #news",
        (3, "c", "old"),
        retweeted=(1, "a", "d1"),
        lang="es",
    ),
    build_tweet_line(
        105,
        "Mon Jan 01",
        "RT hi #news",
        (10, "j", None),
        retweeted=(1, "a", "d1"),
        lang="ja",
    ),
    build_tweet_line(106, "Tue Jan 02", "out #Data #data", (1, "a", "d1"), reply_to=4),
    build_tweet_line(
        107,
        "Tue Jan 02",
        "self #ÉCOLE",
        (5, "e", "d5"),
        reply_to=5,
        retweeted=(3, "c_rt", "d3"),
        lang="fr",
    ),
    build_tweet_line(
        108, "Tue Jan 02", "nein #x", (6, "f", "d6"), reply_to=1, lang="de"
    ),
]
EXPECTED_FILES = {
    "users": ["1\ta\td1", "10\tj\t", "2\tb_old\td2", "3\tc_rt\td3", "5\te\td5"],
    "contacts": [
        "1\t10\t0\t1",
        "1\t2\t2\t1",
        "1\t3\t0\t1",
        "3\t5\t0\t1",
        "4\t1\t1\t0",
        "5\t5\t1\t0",
    ],
    "contact_tweets": [
        "1\t10\tretweet\tRT hi #news\tRT hi #news",
        "1\t2\treply\taaaa #Spark\taaaa #Spark\x01later #data",
        "1\t2\tretweet\tRT aa #sparkle\tRT aa #sparkle",
        "1\t3\tretweet\tRT hi #news\tRT hi #news",
        "3\t5\tretweet\tself #ÉCOLE\tself #ÉCOLE",
        "4\t1\treply\tout #Data #data\tout #Data #data",
        "5\t5\treply\tself #ÉCOLE\tself #ÉCOLE",
    ],
    "user_hashtags": [
        "1\tdata\t2",
        "2\tdata\t1",
        "2\tspark\t1",
        "2\tsparkle\t1",
        "5\tÉcole\t1",
    ],
}
REQUESTS = [
    request(1, 1, "both", "aa", "spark"),
    request(2, 1, "retweet", "aa", "spark"),
    request(3, 1, "reply", "%61a", "SPARK"),
    request(4, 5, "reply", "zz", "école"),
    request(5, 4, "retweet"),
    request(6, 2, "both"),
    request(7, 1, "Both"),
]
# Request ID, rank, sender ID and score. The first score is ln 6 * (1 + ln 5): weight 5, three phrase hits and one tag.
EXPECTED_RANKINGS = [
    (1, 1, 2, 4.67549),
    (1, 2, 10, 0.69315),
    (1, 3, 3, 0.69315),
    (2, 1, 2, 3.03371),
    (2, 2, 10, 0.69315),
    (2, 3, 3, 0.69315),
    (3, 1, 2, 4.67549),
    (4, 1, 5, 1.86011),
]
RANKING_COLUMNS = ["request_id", "rank", "contacted_user_id", "score"]
EXPECTED_ROW_COUNTS = [(name, len(lines)) for name, lines in EXPECTED_FILES.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    write_text(folder / "tweets" / "a.jsonl", INPUT_LINES[:1:-1])
    write_text(
        folder / "tweets" / "b.jsonl", [*INPUT_LINES[:3], "", INPUT_LINES[5][:40]]
    )
    write_text(folder / "stop-list", [" NEWS ", ""])
    create_df(spark, REQUEST_SCHEMA, REQUESTS).write.parquet(str(folder / "requests"))
    build_serving_files(
        spark, str(folder / "tweets"), str(folder / "export"), str(folder / "stop-list")
    )
    return folder


@pytest.fixture
def command(spark, folder, tmp_path):
    """Return a CLI runner that expands IN/ to the example directory and OUT/ to a new temporary directory."""

    def run_cli(line: str) -> None:
        cli.main(
            [
                arg.replace("IN/", f"{folder}/").replace("OUT/", f"{tmp_path}/")
                for arg in line.split()
            ],
            spark,
        )

    return run_cli


def test_serving_files(folder):
    assert {
        name: read_part_files(folder / "export" / name) for name in EXPECTED_FILES
    } == EXPECTED_FILES


def test_rankings(spark, folder):
    ranked_df = recommend(
        create_df(spark, REQUEST_SCHEMA, REQUESTS),
        read_export(spark, str(folder / "export")),
    )
    assert_rows_equal(ranked_df.select(RANKING_COLUMNS), EXPECTED_RANKINGS)


def test_responses(spark, folder):
    common_suffix = "\n10\tj\t\tRT hi #news\n3\tc_rt\td3\tRT hi #news"
    expected = [
        (1, 3, "2\tb_old\td2\taaaa #Spark" + common_suffix),
        (2, 3, "2\tb_old\td2\tRT aa #sparkle" + common_suffix),
        (3, 1, "2\tb_old\td2\taaaa #Spark"),
        (4, 1, "5\te\td5\tself #ÉCOLE"),
        (5, 0, ""),
        (6, 0, "INVALID"),
        (7, 0, "INVALID"),
    ]
    assert_rows_equal(
        answer_requests(
            create_df(spark, REQUEST_SCHEMA, REQUESTS),
            read_export(spark, str(folder / "export")),
        ),
        expected,
    )


def test_parsed_time_order_sorts_tweets_chronologically(command, tmp_path):
    command(
        "build --tweets IN/tweets --stop-list IN/stop-list --export OUT/export --time-order parsed"
    )
    assert "2\tb_new\td2" in read_part_files(tmp_path / "export" / "users")
    assert read_part_files(tmp_path / "export" / "contact_tweets")[1].startswith(
        "1\t2\treply\tlater #data\t"
    )


def test_run_command_is_idempotent(spark, command, tmp_path):
    input_args = "--tweets IN/tweets --stop-list IN/stop-list --requests IN/requests"
    for attempt in ("first", "second"):
        command(
            f"run {input_args} --export OUT/export --database whole_run --output OUT/{attempt}"
        )
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / attempt)).select(RANKING_COLUMNS),
            EXPECTED_RANKINGS,
        )
    assert {
        name: read_part_files(tmp_path / "export" / name) for name in EXPECTED_FILES
    } == EXPECTED_FILES


def test_load_refresh_and_recommend_commands(spark, command, tmp_path):
    command("load --export IN/export --database steps --output OUT/counts")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "counts")), EXPECTED_ROW_COUNTS)
    command(
        "refresh --tweets IN/tweets --stop-list IN/stop-list --database steps --batch-id a --output OUT/changes"
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "changes")),
        [(name, n, n, 0, 0) for name, n in EXPECTED_ROW_COUNTS],
    )
    command("recommend --requests IN/requests --database steps --output OUT/ranked")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ranked")).select(RANKING_COLUMNS),
        EXPECTED_RANKINGS,
    )


def test_run_command_accepts_id_mode_and_time_order_and_reports_row_counts(
    spark, command
):
    input_args = "--tweets IN/tweets --stop-list IN/stop-list --requests IN/requests"
    command(
        f"run {input_args} --export OUT/export --database modes --id-mode float --time-order parsed"
    )
    assert (
        spark.table("modes.users").filter("user_id = 2").first().screen_name == "b_new"
    )
    assert_rows_equal(
        spark.table("row_counts_report").select("figure"),
        [(name,) for name, _ in EXPECTED_ROW_COUNTS],
    )


def test_merge_command_counts_each_batch_once(spark, command, tmp_path):
    input_args = "--tweets IN/tweets --stop-list IN/stop-list --export IN/export"
    for batch_id in ("monday", "tuesday", "monday"):
        command(f"merge {input_args} --store OUT/store --batch-id {batch_id}")
    contacts_df = merge.read_tables(spark, str(tmp_path / "store")).contacts
    assert_rows_equal(contacts_df.filter("contacted_user_id = 2"), [(1, 2, 6, 3)])
    command(
        "recommend --requests IN/requests --store OUT/store --responses --output OUT/responses"
    )
    results_df = spark.read.parquet(str(tmp_path / "responses")).select(
        "request_id", "results"
    )
    assert_rows_equal(results_df, enumerate([3, 3, 1, 1, 0, 0, 0], start=1))


def test_list_and_query_commands(command, folder_of, capsys):
    command("list")
    assert "recommend_contacts" in capsys.readouterr().out
    command(f"query --name table_row_counts --data {folder_of('sf0.001')}")
    assert "user_hashtags" in capsys.readouterr().out
