"""Test ingestion and conversion of files on disk. All malformed lines are synthetic."""

import csv
import gzip
import logging
import re

import pytest

from filmlake.jobs import ingest
from filmlake.jobs.convert import convert_dumps_to_csv
from filmlake.jobs.detection import ingest_detected_schemas
from filmlake.jobs.publishing import files_to_genre_report
from filmlake.jobs.updating import dumps_to_catalogue
from filmlake.sources.csv_lines import parse_lines
from filmlake.sources.datasets import MAIN_DATASETS, TITLE_BASICS, TITLE_CREW
from filmlake.sources.delivery import Delivery, get_latest_version, new_edition
from filmlake.storage.files import Folder
from tests.awkward_rows import CSV_FILES
from tests.support import (
    assert_same_rows,
    local_path,
    get_physical_plan,
    collect_sorted,
    write_files,
)


@pytest.fixture
def delivery(tmp_path):
    extra_files = {
        ("title_crew", "empty.csv"): [],
        ("dataset=regional_actresses", "w.csv"): [
            "Name,Height(in cm),Debut aslead role",
            "Mina Rao,160,",
            "X,tall,",
        ],
    }
    return write_files(tmp_path / "delivery", {**CSV_FILES, **extra_files}, "\r\n")


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, setting, any_size
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = [str(line_no) * (line_no % 4) for line_no in range(1, 3001)]
    (tmp_path / "plain.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\r\nb"))
    original_conf = spark.conf.getAll
    source = Delivery(spark, str(tmp_path))
    numbered_df = source.numbered(source.lines(), source.lines())
    assert numbered_df.sparkSession is spark and spark.conf.getAll == original_conf
    # The DataFrame must keep its file splits even if the session config changes later.
    setting("spark.sql.files.maxPartitionBytes", "3000")
    actual = [
        (row.file_name.rpartition("/")[2], row.line_no, row.line_text)
        for row in numbered_df.collect()
    ]
    expected = [("plain.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    assert sorted(actual) == [
        ("packed.csv.gz", 1, "a"),
        ("packed.csv.gz", 2, "b"),
        *expected,
    ]


def test_reads_dataset_from_single_file_numbered_files_or_directory(spark, tmp_path):
    write_files(tmp_path, {("title_crew", "any name"): ["in a folder"]})
    expected_files = ["title_crew.csv", "title_crew_001.CSV", "title.crew-2.csv"]
    expected_files += ["title_crew_2024-03-01.csv", "title_crew_part2.csv"]
    for name in [*expected_files, "_SUCCESS"]:
        (tmp_path / name).write_text(name)
    source = Delivery(spark, str(tmp_path))
    assert source.datasets() == [TITLE_CREW]
    assert {row.line_text for row in source.lines(TITLE_CREW).collect()} == {
        "in a folder",
        *expected_files,
    }


@pytest.mark.parametrize(
    "name",
    [
        "title_crew.tsv",
        "title_crew.csv.bak",
        "title_crew_old.csv",
        "_more.csv",
        "notes",
    ],
)
def test_unrecognised_file_is_reported_by_name(spark, tmp_path, name):
    write_files(tmp_path, {("", "title_crew.csv"): ["header"], ("", name): ["header"]})
    with pytest.raises(ValueError, match=name):
        Delivery(spark, str(tmp_path)).lines(TITLE_CREW)
    lenient_source = Delivery(spark, str(tmp_path), skip_unrecognised=True)
    assert lenient_source.left_out(lenient_source.datasets()) == {
        f"file:{tmp_path}/{name}": "unrecognised"
    }


def test_parse_lines_scans_text_once_without_shuffle(spark, delivery, as_if_large):
    plan = get_physical_plan(
        parse_lines(Delivery(spark, delivery).lines(TITLE_BASICS), TITLE_BASICS)
    )
    assert len(re.findall(r"\) Scan text", plan)) == 1 and "Exchange" not in plan


def test_main_ingest_accounts_for_every_line_and_is_idempotent(
    spark, delivery, namespace, caplog
):
    caplog.set_level(logging.INFO, "filmlake")
    for _ in range(2):
        assert collect_sorted(
            ingest.ingest_main_catalogue(spark, delivery, namespace)
        ) == [
            ("name_basics", 1, 1, 1, 0),
            ("title_basics", 8, 2, 1, 2),
            ("title_crew", 0, 0, 0, 0),
            ("title_principals", 3, 1, 1, 2),
            ("title_ratings", 5, 0, 0, 3),
        ]
    for dataset in MAIN_DATASETS:
        assert dict(namespace.read(dataset.name).dtypes) == dataset.columns
    assert collect_sorted(namespace.read("title_principals")) == [
        ("tt1", None, "nm1", "actor", None, '["A, B","C"]'),
        *[("tt1", 1, "nm1", "actor", "\\N", '["Narrator"]')] * 2,
    ]
    assert collect_sorted(namespace.read("name_basics_rejects").drop("file_name")) == [
        (3, "bad_field_count", "nm21,Short"),
        (4, "bad_quoting", '"'),
    ]
    quoted_title_row = (
        "tt20",
        "movie",
        'Up, "Down"',
        'say "hi"',
        0,
        2020,
        None,
        None,
        "Drama,Crime",
    )
    assert quoted_title_row in collect_sorted(namespace.read("title_basics"))
    assert "`title_basics` holds 8 rows" in caplog.text


def test_regional_ingest_produces_valid_column_names_and_types(
    spark, delivery, namespace
):
    status_df = ingest.ingest_regional_catalogue(spark, delivery, namespace).select(
        "line_no", "status"
    )
    assert collect_sorted(status_df) == [
        (2, "loaded"),
        (3, "bad_number"),
        (4, "bad_number"),
        (5, "bad_field_count"),
    ]
    assert collect_sorted(namespace.read("regional_films")) == [
        (2012, " Padded ", "unknown", "a,b", "None", None, 15, 334.39)
    ]
    actress = {"performer_name": "Mina Rao", "height_cm": 160, "debut_role": None}
    assert [row.asDict() for row in namespace.read("regional_actresses").collect()] == [
        actress
    ]
    assert namespace.read("regional_actors").count() == 0


def test_missing_dataset_raises_and_preserves_existing_table(
    spark, delivery, namespace, tmp_path
):
    ingest.load_title_file(spark, delivery, namespace)
    with pytest.raises(FileNotFoundError, match="title_basics"):
        ingest.load_title_file(spark, tmp_path / "mistyped", namespace)
    assert namespace.read("title_basics").count() == 8


def test_undeclared_datasets_are_loaded_with_inferred_schemas(
    spark, tmp_path, namespace
):
    files = {
        ("awards", "a.csv"): [
            "Prize (name),Year,Share",
            "Gold,1999,0.5",
            "\\N,\\N,1",
            "too,short",
        ]
    }
    files |= {
        ("", "clash.csv"): ["status,Status,", "a,1,"],
        ("", "blank.csv"): [],
        ("", "notes.txt"): ["unread"],
    }
    assert collect_sorted(
        ingest_detected_schemas(spark, write_files(tmp_path, files), namespace)
    ) == [
        ("awards", 1, "Prize__name_", "string", 2, 1, 0, 6.0),
        ("awards", 2, "Year", "bigint", 2, 1, 1, 1999.0),
        ("awards", 3, "Share", "double", 2, 1, 0, 1.5),
        ("clash", 1, "status", "string", 1, 0, 0, 1.0),
        ("clash", 2, "Status", "bigint", 1, 0, 0, 1.0),
        ("clash", 3, "", "string", 1, 0, 1, 0.0),
    ]
    assert namespace.read("awards").dtypes == [
        ("Prize__name_", "string"),
        ("Year", "bigint"),
        ("Share", "double"),
    ]
    assert collect_sorted(namespace.read("awards")) == [
        ("Gold", 1999, 0.5),
        ("\\N", None, 1.0),
    ]
    assert collect_sorted(namespace.read("awards_rejects").drop("file_name")) == [
        (4, "bad_field_count", "too,short")
    ]
    assert namespace.read("clash").columns == ["status", "Status_2", "_3"]
    assert collect_sorted(namespace.read("skipped_files")) == [
        (f"file:{tmp_path}/notes.txt", "unrecognised")
    ]


def test_dumps_to_catalogue_writes_catalogue_tables(spark, tmp_path, namespace):
    dumps = {
        "name.basics": [
            "nm1\tAda\t\t\tactor,writer\ttt1,tt9",
            "nm1\tAda Vale\t\t\t\t\\N",
            "nm2\tshort",
        ],
        "title.basics": ['tt1\tmovie\t"Lone, quote', "\\N\tmovie"],
        "title.crew": ["tt1\tnm1,nm9\t\\N", "tt1\tnm1,nm9\tnm1"],
        "title.principals": [
            'tt1\t1\tnm1\tactor\t\t["A"]',
            'tt9\t1\tnm1\tactor\t\t["B"]',
            "tt1\t2\tnm9\tself\t\t",
        ],
        "title.ratings": ["tt1\t7.5\t10", "tt1\t7.5\t10", "tt9\t1\t1", "tt1\t\\N\t1"],
        "title.akas": ["tt1\tOther, name"],
    }
    dumps_dir = tmp_path / "dumps"
    output_dir = str(tmp_path / "csv")
    dumps_dir.mkdir()
    for name, lines in dumps.items():
        (dumps_dir / f"{name}.tsv.gz").write_bytes(
            gzip.compress("\n".join(["header", *lines]).encode())
        )
    assert collect_sorted(
        dumps_to_catalogue(
            spark, dumps_dir, namespace, staging=namespace, csv_folder=output_dir
        )
    ) == [
        ("directs", 1, None, 1, 0),
        ("known_for", 2, None, 2, 1),
        ("name_basics", 2, 1, None, None),
        ("people", 2, None, 1, 0),
        ("professions", 2, None, 2, 0),
        ("ratings", 1, None, 1, 0),
        ("roles", 2, None, 2, 1),
        ("title_basics", 2, 0, None, None),
        ("title_characters", 2, None, 2, 1),
        ("title_crew", 2, 0, None, None),
        ("title_principals", 3, 0, None, None),
        ("title_ratings", 3, 1, None, None),
        ("titles", 2, None, 2, 0),
        ("writes", 1, None, 1, 0),
    ]
    assert collect_sorted(namespace.read("skipped_files")) == [
        (f"file:{dumps_dir}/title.akas.tsv.gz", "other_dataset")
    ]

    with pytest.raises(ValueError, match="ratings.txt"):
        convert_dumps_to_csv(
            spark,
            write_files(tmp_path / "wrong", {("", "ratings.txt"): ["header"]}),
            output_dir,
        )
    converted_df = Delivery(spark, output_dir).lines().filter("dataset = 'title_akas'")
    assert collect_sorted(converted_df.select("line_text")) == [
        ("header",),
        ('tt1,"Other, name"',),
    ]


def test_files_to_genre_report_publishes_report(spark, delivery, namespace):
    report_df = files_to_genre_report(spark, delivery, namespace, staging=namespace)
    assert_same_rows(
        report_df, [("Comedy", 2, 6.75), ("Drama", 3, (7.5 + 6 - 2.25) / 3)]
    )
    assert_same_rows(namespace.read("v_genre_ratings"), report_df)
    assert ("bad_number", "tt21,,3") in collect_sorted(
        namespace.read("title_ratings_rejects").select("status", "line_text")
    )


def test_converted_dumps_preserve_all_fields_and_can_be_loaded(
    spark, tmp_path, namespace, setting
):
    setting("spark.sql.files.maxPartitionBytes", "4000")
    header = list(TITLE_BASICS.columns)
    records = [
        [f"tt{i}", "movie", f'"Up, {i}', " #x ", "0", "2000", "\\N", "", "A,B"]
        for i in range(300)
    ]
    lines = ["\t".join(fields) for fields in [header, *records, ["short", ""]]]
    dumps_dir = write_files(
        tmp_path / "dumps", {("title_basics", "t.tsv"): [*lines, ""]}
    )
    output_dir = str(tmp_path / "csv")

    for _ in range(2):
        assert convert_dumps_to_csv(spark, dumps_dir, output_dir).count() == len(lines)
    part_paths = (
        local_path(get_latest_version(Folder(spark, output_dir))) / "title_basics"
    ).glob("part-*")
    files = [list(csv.reader(path.read_text().splitlines())) for path in part_paths]
    assert len(files) > 1 and all(file[0] == header for file in files)
    assert sorted(fields for file in files for fields in file[1:]) == sorted(
        [*records, ["short", ""]]
    )

    loaded_df = ingest.load_title_file(spark, output_dir, namespace)
    assert collect_sorted(loaded_df.groupBy("status").count()) == [("loaded", 301)]


def test_interrupted_write_does_not_replace_latest_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with new_edition(folder) as committed_version:
        committed_version.create()
    with pytest.raises(KeyboardInterrupt), new_edition(folder) as uncommitted_version:
        uncommitted_version.create()
        raise KeyboardInterrupt
    assert get_latest_version(folder).path == committed_version.path
