import pytest

from footfall.cli import main
from footfall.sources.schemas import (
    CLIENTS_SCHEMA,
    DOMAIN_CATEGORIES_SCHEMA,
    SHOP_VISITS_SCHEMA,
)
from footfall.sources.topics import FileMessageSink
from footfall.streaming.hourly import demographic_sales_table
from footfall.streaming.items import cells_table
from footfall.streaming.relevance import ranking_table
from footfall.streaming.scoring import read_scores
from tests.helpers import (
    AppendableTopic,
    assert_same_rows,
    make_event,
    write_table,
    write_web_logs,
)


@pytest.fixture
def footfall(spark, tmp_path):
    """Write small inputs and return a CLI runner that expands '@name' to tmp_path/name."""
    (tmp_path / "ratings").write_text("7\t1\t5\t0\n")
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "0.tsv").write_text("u\t1\thttp://a.test\nv\t1\tabout:blank\n")
    (tmp_path / "segment").write_text('{"autousers": ["u"]}')
    write_web_logs(tmp_path / "web", [("u", [(0, "http://a.test")])])
    write_table(tmp_path / "client_profiles.parquet", [("u", "F", 30)], CLIENTS_SCHEMA)
    write_table(
        tmp_path / "shop", [("u", "buy", "Toys", "x", 1, 0)], SHOP_VISITS_SCHEMA
    )
    write_table(tmp_path / "cats", [("a.test", "news")], DOMAIN_CATEGORIES_SCHEMA)
    AppendableTopic(tmp_path / "topic").add(
        make_event("view", "2024-03-01"), make_event("cart", None)
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_commands_print_expected_output(footfall, capsys):
    footfall("ratings --ratings @ratings --film 1")
    footfall("relevance --logs @logs --segment @segment --dry-run")
    footfall("quarantine-logs --logs @logs --output @bad-lines")
    footfall("quarantine-events --topic @topic --output @bad-records")
    footfall("report client_age_bands --data @")
    stdout = capsys.readouterr().out.replace(" ", "")
    for line in (
        "|5|5|1|",
        "|a.test|1.000",
        "|not_http|1|1|",
        "|other_type|1|",
        "|u|F|25-34|",
    ):
        assert line in stdout


def test_mart_and_erase_commands(spark, footfall, tmp_path):
    footfall(
        "mart --clients @client_profiles.parquet --shop-visits @shop --categories @cats "
        "--web-logs @web --target @mart"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/mart"), [("u", "F", "25-34", 1, 1)]
    )
    (tmp_path / "requests").write_text("u\n")
    footfall("erase --users @requests --mart @mart")
    assert spark.read.parquet(f"{tmp_path}/mart").isEmpty()


def test_cycle_matches_running_stages_separately(spark, footfall, tmp_path):
    footfall("land --topic @topic --output @lake --start 0 --mode merge")
    footfall("matrix --mode full --input @lake --output @matrix")
    footfall("features --web-logs @web --snapshot @matrix/20240301 --output @staged")
    footfall(
        "cycle --mode full --topic @topic --web-logs @web "
        "--events @lake2 --matrix @matrix2 --features @cycled"
    )
    stages_df, cycle_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("staged", "cycled")
    )
    assert stages_df.count() == 1
    assert_same_rows(stages_df, cycle_df)


def test_streaming_commands(spark, footfall, tmp_path):
    footfall("metrics --topic @topic --target @messages --state @state --once")
    footfall(
        "stream matrix-cells --topic @topic --output @cells --state @state2 --once"
    )
    assert FileMessageSink(f"{tmp_path}/messages").read(spark).count() == 1
    assert cells_table(f"{tmp_path}/cells").read(spark).first()[:3] == (
        "u",
        "view_x",
        1,
    )


def test_streaming_commands_with_two_sources(spark, footfall, tmp_path):
    clients_option = "--clients @client_profiles.parquet"
    footfall(
        f"stream-sales --topic @topic {clients_option} --output @sales --state @state --once"
    )
    footfall(
        "stream-relevance --logs @logs --segment @segment --output @ranks --state @s2 --once"
    )
    assert (
        demographic_sales_table(f"{tmp_path}/sales").read(spark).first()["age_cat"]
        == "25-34"
    )
    assert ranking_table(f"{tmp_path}/ranks").read(spark).first()[1:] == (
        1,
        "a.test",
        1,
        1.0,
    )


def test_vectors_use_saved_vocabulary(spark, footfall, tmp_path):
    footfall("vocabulary --web-logs @web --output @vocabulary")
    footfall("vectors --web-logs @web --vocabulary @vocabulary --output @vectors")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/vectors"), [("u", [1], 0)])


def test_saved_model_scores_stream(spark, footfall, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_web_logs(tmp_path / "inbox" / "0.json", [("new", [(0, "http://a.test")])])
    footfall(
        "gender-model --web-logs @web --clients @client_profiles.parquet --output @model"
    )
    footfall(
        "stream-scores --web-logs @inbox --model @model --output @scores --state @s --once"
    )
    assert read_scores(spark, f"{tmp_path}/scores").first()["score"] > 0.5
