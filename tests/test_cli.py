import json

import pytest

from newsloom.cli import main
from newsloom.session import RECOMMENDED_SETTINGS
from tests.awkward_data import item
from tests.support import settings, collect_sorted_tuples


@pytest.fixture(autouse=True)
def restore_session_settings(spark):
    with settings(spark, {key: spark.conf.get(key) for key in RECOMMENDED_SETTINGS}):
        yield


def run(*args):
    main([str(arg) for arg in args])


def land(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(content, indent=4))


@pytest.mark.parametrize("progress", ["--run-id=first", "--new-files-only"])
def test_json_to_sql_end_to_end_with_default_settings(spark, tmp_path, progress):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    land(landing_dir / "info/info_20240401_000001.json", {"news_sites": ["Sky Post"]})
    page = [item(1), item(2, summary="The merger of Orbix Labs.", news_site="New Site")]
    land(landing_dir / "articles/articles_20240401_000002.json", page)
    run("load", landing_dir, warehouse_dir, progress)
    land(landing_dir / "info/info_20240402_000001.json", {"news_sites": ["New Site"]})
    run("load", landing_dir, warehouse_dir, progress.replace("first", "second"))
    run("release", warehouse_dir)

    statement = """
        SELECT article_id, s.name AS site, t.name AS topic, entities
        FROM fact_article JOIN dim_news_source s USING (source_id) JOIN dim_topic t USING (topic_id)
    """
    run("sql", warehouse_dir, statement, "--save", tmp_path / "answer")
    expected_entities = "Ada Quill (PERSON), Vondel (GPE), Ada Quill (PERSON)"
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        (1, "Sky Post", "Space Launches and Missions", expected_entities),
        (2, "New Site", "Space Industry and Economy", "Orbix Labs (ORGANIZATION)"),
    ]


def test_queries_are_listed_and_accept_options(spark, awkward_dir, tmp_path, capsys):
    run("list")
    assert "feed_page " in capsys.readouterr().out
    run(
        "run",
        "feed_page",
        awkward_dir,
        "offset=2",
        "limit=3",
        "--save",
        tmp_path / "page",
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/page"), "pos") == [
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize(
    "arguments",
    ["run nothing .", "run feed_page . size=3", "load nowhere x", "release nowhere"],
)
def test_invalid_arguments_exit_with_error_message(arguments):
    with pytest.raises(SystemExit, match=" no "):
        run(*arguments.split())
