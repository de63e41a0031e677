import csv
import io
import random

import pytest

from hazecast.jobs.archive import Archive
from hazecast.jobs.ingest import REJECTED_OUTPUT, SERIES_OUTPUT, ingest_uploads
from hazecast.session import CSV_BLOCK_BYTES, configured
from hazecast.sources import csv_tree, storage
from hazecast.sources.hourly_csv import (
    read_hourly_csv,
    read_weather_csv,
    write_hourly_csv,
)
from hazecast.sources.listing import list_files
from hazecast.sources.objects import restore_objects
from hazecast.sources.reading_files import audit_uploads, open_uploads, parse_readings
from hazecast.streaming.uploads import UploadStream
from tests.helpers import (
    make_df,
    max_generated_method_size,
    get_query_plan,
    stopped_at_commit,
    collect_tuples,
    make_upload_csv,
    write_files,
)

HEADER = "sensors_id,datetime,parameter,value"
ROW = "1,2024-01-01T00:00,pm25,5"

# Synthetic uploads, most of them intentionally corrupted.
UPLOADS = {
    "01/plain.csv": (
        f"{HEADER}\n{ROW}\n{ROW}\n1,clock not set,no2,3\n",
        "accepted",
        3,
        2,
    ),
    "01/odd name [1] 50%+é.csv": (f"{HEADER}\r\n\r\n   \r\n{ROW}", "accepted", 1, 1),
    "02/a=b/deep/marked.csv": (
        '\ufeff"parameter",extra,value\npm25,x,NA\n',
        "accepted",
        1,
        1,
    ),
    "02/blank_first.csv": (
        f"\n \n{HEADER}\n1,2024-01-01T00:00,pm25\n",
        "accepted",
        1,
        1,
    ),
    "02/header_only.csv": (f"{HEADER}\n", "accepted", 0, 0),
    "02/joined.csv": (
        f"{HEADER}\n{ROW}\n{HEADER}\n{ROW}\n{HEADER}\n",
        "accepted",
        4,
        2,
    ),
    "02/wrapped.csv": (
        'parameter,location\npm25,"a,b,c\n\nd,e,f"\nno2,x\n',
        "accepted",
        2,
        1,
    ),
    "02/inches.csv": ('parameter,location\npm25,5" mast\n', "accepted", 1, 1),
    "03/long.csv": (f"{HEADER}\n{ROW}\n{ROW},\n", "malformed", None, None),
    "03/cut.csv": (f'{HEADER}\n{ROW}\n1,"2024-0', "malformed", None, None),
    "03/wrapped_long.csv": (
        'parameter,location\npm25,"a\nb",c\n',
        "malformed",
        None,
        None,
    ),
    "03/page.csv": ("<html>\nsorry, the parameter is wrong\n", "malformed", None, None),
    "03/capitals.csv": (f"{HEADER.upper()}\n{ROW}\n", "no_parameter", None, None),
    "03/semicolons.csv": (
        f"{HEADER}\n{ROW}\n".replace(",", ";"),
        "no_parameter",
        None,
        None,
    ),
    "03/late_header.csv": (f"a,b,c,d\n{HEADER}\n{ROW}\n", "no_parameter", None, None),
    "03/mark_only.csv": ("\ufeff\r\n", "empty", None, None),
    "03/zero.csv": ("", "empty", None, None),
    "03/blank.csv": ("\n  \r\n", "empty", None, None),
    "notes.txt": ("anything", "ignored", None, None),
    "upper.CSV": (f"{HEADER}\n{ROW}\n", "ignored", None, None),
    "unfinished.csv.tmp": ("", "ignored", None, None),
}


@pytest.fixture
def tree(tmp_path):
    return write_files(
        tmp_path / "up [loads]", {path: entry[0] for path, entry in UPLOADS.items()}
    )


def test_audit_reports_status_of_every_file(spark, any_limits, tree):
    expected = sorted((path, *entry[1:]) for path, entry in UPLOADS.items())
    assert collect_tuples(audit_uploads(spark, f"file://{tree}")) == expected


def test_parsed_rows_are_independent_of_block_size(spark, tree):
    results = []
    for block_bytes in ("1", "60", "1000"):
        with configured(spark, {CSV_BLOCK_BYTES: block_bytes}):
            results.append(collect_tuples(parse_readings(open_uploads(spark, tree))))
    assert len(results[0]) == 13
    assert results[0] == results[1] == results[2]


def test_fuzzed_csv_parses_identically_whole_split_or_streamed(spark, tmp_path):
    # Random files with stray quotes, multiline fields and truncation; many are malformed by design.
    rng = random.Random(3)
    fragments = [
        '5" mast',
        ',"a\n\nb"',
        '\n"x,""y"""',
        ',"',
        ",",
        "\n",
        "\r\n",
        " ",
        "é",
        "pm25",
    ]
    prefixes = ["", "\ufeff", "\n \n", '\ufeff"two\nlines",']
    files = {
        f"{i}.csv": f"{rng.choice(prefixes)}location,parameter,datetime,a,b\n"
        + "".join(rng.choices(fragments, k=25))
        for i in range(150)
    }
    files["mixed.csv"] = 'parameter,location\npm25,5" mast\npm25,"a\nb"\n'
    input_dir = write_files(tmp_path / "in", files)
    unsplit = open_uploads(spark, input_dir)
    expected = collect_tuples(unsplit.verdicts()), collect_tuples(
        parse_readings(unsplit)
    )
    assert ("mixed.csv", "accepted", 2) in expected[0]
    assert 20 < unsplit.n_accepted < 140

    with configured(spark, {CSV_BLOCK_BYTES: "5"}):
        split = open_uploads(spark, input_dir)
    assert (
        collect_tuples(split.verdicts()),
        collect_tuples(parse_readings(split)),
    ) == expected
    assert split.n_accepted == unsplit.n_accepted

    stream = UploadStream(spark, str(tmp_path / "job"), input_dir)
    with configured(spark, {CSV_BLOCK_BYTES: "37"}):
        stream.catch_up()
    assert (
        collect_tuples(stream.ledger.read()),
        collect_tuples(stream.readings.read()),
    ) == expected


def test_lists_hidden_and_special_filenames_and_tolerates_unreadable_files(
    spark, tmp_path
):
    names = [
        "_b.csv",
        ".c.csv",
        "_late/x/y/d.csv",
        "2024-01-01T10:00.csv",
        "z/e.csv._COPYING_",
    ]
    input_dir = write_files(
        tmp_path, dict.fromkeys([*names, "gone.csv"], f"{HEADER}\n{ROW}\n")
    )
    listing = list_files(spark, input_dir, folders_per_task=1)
    (tmp_path / "gone.csv").unlink()
    statuses = dict(
        collect_tuples(
            open_uploads(spark, input_dir, listing).verdicts(), "path", "status"
        )
    )
    expected = dict.fromkeys(names, "accepted") | {
        names[-1]: "ignored",
        "gone.csv": "unreadable",
    }
    assert statuses == expected


def test_small_files_are_parsed_without_a_join_or_shuffle(spark, tree, capsys):
    plan = get_query_plan(parse_readings(open_uploads(spark, tree)), capsys)
    assert "Exchange" not in plan


def test_each_file_is_parsed_with_its_own_header(spark, any_limits, tmp_path):
    files = {
        "a.csv": 'value,location,parameter,sensors_id\n1.5,"Kéta ""B"", gate",pm25 ,7\nN/A,"",,x\n',
        "b.csv": "datetime,location_id,parameter\n2024-01-01T02:00+01:00,3,no2\n2024-02-30T00:00\n",
    }
    assert collect_tuples(
        parse_readings(open_uploads(spark, write_files(tmp_path, files)))
    ) == [
        ("a.csv", None, None, None, None, None, None, None),
        ("a.csv", 7, None, 'Kéta "B", gate', None, None, "pm25 ", 1.5),
        ("b.csv", None, None, None, "2024-02-30T00:00", None, None, None),
        ("b.csv", None, 3, None, "2024-01-01T02:00+01:00", 1, "no2", None),
    ]


@pytest.mark.parametrize("alphabet", ['ab ,"é', 'ab ,"é\n'])
def test_multi_block_file_round_trips(spark, any_limits, tmp_path, alphabet):
    rng = random.Random(8)
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randint(1, 30)))) for i in range(600)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("sensors_id", "location", "parameter"), *rows])
    input_dir = write_files(tmp_path, {"long.csv": buffer.getvalue()})
    with configured(spark, {CSV_BLOCK_BYTES: "1500"}):
        readings_df = parse_readings(open_uploads(spark, input_dir))
        assert collect_tuples(readings_df, "sensors_id", "location") == rows


def test_ingestion_reports_rejected_files_and_overwrites_output(
    spark, tree, tmp_path, caplog
):
    output_dir = tmp_path / "out"
    result = ingest_uploads(spark, tree, save=True, output_dir=str(output_dir))
    assert (result.n_rows, result.n_files, collect_tuples(result.series)) == (
        9,
        8,
        [(0, 5)],
    )
    rejected = sorted(
        (path, entry[1]) for path, entry in UPLOADS.items() if path.startswith("03")
    )
    report_df = spark.read.csv(str(output_dir / REJECTED_OUTPUT), header=True)
    assert collect_tuples(result.rejected) == collect_tuples(report_df) == rejected
    assert "Skipped 4 file(s) as malformed" in caplog.text

    other_dir = write_files(tmp_path / "other", {"a.csv": make_upload_csv((1, 7, 2))})
    ingest_uploads(spark, other_dir, save=True, output_dir=str(output_dir))
    assert collect_tuples(read_hourly_csv(spark, str(output_dir / SERIES_OUTPUT))) == [
        (7, 2)
    ]


def test_parameter_column_is_optional_without_pollutant_filter(spark, tmp_path):
    files = {
        "a.csv": make_upload_csv((1, 0, 2)),
        "b.csv": "sensors_id,datetime,value\n2,2024-01-01T00:00,4\n",
    }
    result = ingest_uploads(spark, write_files(tmp_path, files), parameter="")
    assert collect_tuples(result.series) == [(0, 3)]


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({}, "no usable CSV file"),
        ({"a.csv": "", "b.csv": "x\n1,2\n"}, "no usable CSV file"),
        ({"a.csv": "parameter,value\npm25,1\n"}, "column.* datetime, sensors_id"),
        (
            {"a.csv": f"{HEADER}\n,yesterday,pm25,\n"},
            "unreadable datetime 'yesterday' in a.csv",
        ),
    ],
)
def test_ingestion_raises_descriptive_error_on_invalid_input(
    spark, tmp_path, files, message
):
    with pytest.raises(Exception, match=message):
        ingest_uploads(spark, write_files(tmp_path, files))


def test_save_requires_output_dir_before_reading_input(spark, tmp_path):
    with pytest.raises(ValueError, match="output folder is missing"):
        ingest_uploads(spark, str(tmp_path / "absent"), save=True)
    with pytest.raises(FileNotFoundError):
        ingest_uploads(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize(
    "location", [None, "", " ", "://x", "s3a:/bucket", "hdfs://", "nofs://a/b"]
)
def test_malformed_locations_are_rejected(spark, location):
    with pytest.raises(ValueError, match="the input"):
        storage.qualify(spark, location, "input")


def test_rows_are_archived_exactly_once_after_interrupted_commit(spark, tree, tmp_path):
    archive_dir = str(tmp_path / "archive")
    with stopped_at_commit(1):
        Archive.build(spark, tree, archive_dir)
    assert collect_tuples(Archive.build(spark, tree, archive_dir).summary()) == [
        ("2024-01", "loaded", 5, 3, 25),
        ("2024-01", "no_value", 1, 1, None),
        ("unknown", "bad_time", 3, 2, 3),
        ("unknown", "no_time", 4, 3, None),
    ]


def test_weather_is_read_by_column_name_without_cleaning(spark, tmp_path):
    lines = [
        "winddir,datetime,temperature",
        "NA,2024-01-01T01:30+01:00,2",
        "",
        "10,,NaN",
    ]
    lines += ["5,2024-01-01T01:00"] * 2
    files = {"hourly.csv": "\r\n".join(lines), "old/hourly.csv": "datetime\nx"}
    input_dir = write_files(tmp_path, files)
    expected = [(None, None, None, 10), (0.5, 2, None, None), *[(1, None, None, 5)] * 2]
    for location in (input_dir, f"file://{input_dir}/hourly.csv"):
        weather_df = read_weather_csv(spark, location)
        assert (
            collect_tuples(weather_df, "datetime", "temperature", "humidity", "winddir")
            == expected
        )


def test_weather_column_names_are_case_sensitive(spark, tmp_path):
    text = "\ufeffdatetime,Temperature,temperature,PRECIP\n2024-01-01T00:00,1,2,3\n"
    weather_df = read_weather_csv(spark, write_files(tmp_path, {"hourly.csv": text}))
    assert collect_tuples(weather_df, "datetime", "temperature", "precip") == [
        (0, 2, None)
    ]


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({}, "doesn't exist"),
        ({"hourly.csv": "Datetime,precip\n"}, "lacks the column.* datetime"),
        ({"hourly.csv": "datetime\nnoon\n"}, "unreadable datetime 'noon'"),
    ],
)
def test_invalid_weather_file_raises_descriptive_error(spark, tmp_path, files, message):
    with pytest.raises(Exception, match=message):
        read_weather_csv(spark, write_files(tmp_path, files)).collect()


@pytest.mark.parametrize(
    "rows", [[(3, 0.1 + 0.2, 3), (1, None, 1), (2, -1.5e-11, None)], []]
)
def test_export_round_trips_rows_and_schema(spark, tmp_path, rows):
    df = make_df(spark, "datetime timestamp, precip double, hour int", rows)
    write_hourly_csv(df, str(tmp_path))
    restored_df = read_hourly_csv(spark, str(tmp_path))
    assert restored_df.dtypes == df.dtypes
    assert sorted(restored_df.collect()) == sorted(df.collect())


def test_export_writes_to_target_dir_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch
):
    def export(value):
        write_hourly_csv(
            make_df(spark, "datetime timestamp, v int", [(0, value)]), str(tmp_path)
        )

    def raise_interrupted(*_):
        raise InterruptedError

    write_files(tmp_path, {"notes/readme.txt": "mine"})
    export(1)
    export(2)
    assert collect_tuples(spark.read.csv(str(tmp_path), header=True), "v") == [("2",)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", raise_interrupted)
        export(3)
    assert collect_tuples(read_hourly_csv(spark, str(tmp_path))) == [(0, 3)]
    recursive_reader = spark.read.options(
        header=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    assert collect_tuples(recursive_reader.csv(str(tmp_path)), "v") == [("3",)]
    assert (tmp_path / "notes/readme.txt").read_text() == "mine"


def test_restore_objects_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    schema = "path string, content string"
    objects_df = make_df(spark, schema, [("a b/c.gz", "é\r\n"), ("d/", "")])
    restore_objects(objects_df, str(tmp_path / "x y"))
    assert (tmp_path / "x y/a b/c.gz").read_bytes() == "é\r\n".encode()
    assert (tmp_path / "x y/d").is_dir()
    with pytest.raises(Exception, match="leaves its folder"):
        restore_objects(make_df(spark, schema, [("../out", "")]), str(tmp_path / "x y"))


def test_upload_parsing_codegen_stays_under_jit_limit(
    spark, tmp_path, monkeypatch, capsys
):
    original_stage_with = csv_tree.stage_with
    method_sizes = []

    def stage_with_spy(df, **aggregates):
        method_sizes.append(max_generated_method_size(df, capsys))
        return original_stage_with(df, **aggregates)

    monkeypatch.setattr(csv_tree, "stage_with", stage_with_spy)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        uploads = open_uploads(
            spark, write_files(tmp_path, {"a.csv": make_upload_csv((1, 0, 5))})
        )
    assert collect_tuples(parse_readings(uploads), "sensors_id", "value") == [(1, 5)]
    assert 0 < max(method_sizes) < 8000
