"""End-to-end CLI tests, from file ingestion to reports on stored tables."""

import pytest

from filmlake import cli
from filmlake.plans import main
from filmlake.sources.datasets import RATING_FEED
from filmlake.warehouse import Warehouse
from tests import awkward_rows
from tests.support import assert_same_rows, collect_sorted, write_files, write_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), tmp_path.name)


@pytest.fixture
def run(warehouse, capsys):
    def run_cli(*args) -> str:
        cli.main(
            [
                "--warehouse",
                warehouse.folder,
                "--prefix",
                warehouse.prefix,
                *map(str, args),
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_files_are_converted_loaded_and_merged(run, warehouse, tmp_path):
    dumps = write_files(
        tmp_path / "dumps",
        {("title_basics", "t.tsv"): ["tconst\ttype", "tt30\tmovie\tLate, Again"]},
    )
    delivery = write_files(
        tmp_path / "delivery",
        {**awkward_rows.CSV_FILES, ("title_crew", "c.csv"): ["header"]},
    )
    assert "title_basics" in run("convert", dumps, tmp_path / "later")
    assert "Height_in_cm_" in run("infer", delivery)
    assert "n_bad_quoting" in run("ingest", "main", delivery)
    assert "inserted" in run("merge", "titles", tmp_path / "later")
    assert "Late, Again" in run("show", "staging", "title_basics")
    assert "Late, Again" in run("build", "main", "model_titles")
    assert "title_basics_rejects" in run("show", "staging")
    assert "tt30" in run(
        "sql",
        f"SELECT tconst FROM {warehouse.prefix}_staging.title_basics WHERE outcome != 'kept'",
    )


def test_warehouse_is_built_published_updated_and_queried(
    spark, run, warehouse, awkward, tmp_path
):
    assert "title_characters" in run("refresh", "main", "--source", awkward)
    assert "regional_cast" in run("refresh", "regional", "--source", awkward)
    assert "v_gross_vs_rating" in run("publish")

    catalogue = warehouse.catalogue()
    assert all(catalogue.stores(table) for table in main.TABLES)
    for name in (
        "genre_ratings",
        "known_for_summary",
        "actor_creator_pairs",
        "compare_directors",
        "gross_vs_rating",
    ):
        assert_same_rows(
            cli.REPORTS[name](spark, catalogue), cli.REPORTS[name](spark, awkward)
        )

    run("--output", tmp_path / "result", "report", "titles_of_people", 'ids=["nm2"]')
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        ("tt2", "Salt Road", " Drama", 2001)
    ]
    assert "nm13" in run("report", "find_people", "name=Cy Moor")

    write_rows(tmp_path / "feed" / "1.parquet", RATING_FEED, awkward_rows.RATING_FEED)
    run("stream", "genre-ratings", tmp_path / "feed")
    run("merge", "ratings", tmp_path / "feed")
    streamed_df = warehouse.live.read("current_genre_ratings").select(
        "genre", "average_rating"
    )
    assert_same_rows(warehouse.main.read("v_rated_genres"), streamed_df)


@pytest.mark.parametrize(
    "options",
    [["best_movies", "colour=red"], ["best_movies", "k=ten"], ["find_people"]],
)
def test_invalid_report_options_are_rejected(run, capsys, options):
    with pytest.raises(SystemExit):
        run("report", *options)
    assert f"error: {options[0]}" in capsys.readouterr().err
