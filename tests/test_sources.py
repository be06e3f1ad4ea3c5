"""Tests for CSV tables, incremental batch tables and scratch storage."""

import random
from types import SimpleNamespace
from urllib.parse import urlparse
from zipfile import ZipFile

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import make_df, collect_rows
from tillworks.schemas import INT, LONG, REPORT_PRODUCTS, TEXT, schema_of
from tillworks.sources import batch_tables
from tillworks.sources.batch_tables import BatchTable, KeyedTable
from tillworks.sources.csv_tables import (
    VERBATIM_FORMAT,
    CsvFormat,
    read_csv,
    read_first_existing,
    scan_csv,
    write_csv,
    write_tables,
)
from tillworks.sources.scratch import scratch_folder, checkpoint_to_parquet
from tillworks.sources.shipping import ship_library

COUNTS_SCHEMA = schema_of(key=TEXT, n=LONG)


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(1)
    tokens = ["a", " ", '"', "\\", ",", "\n", "\r", "\r\n", "\t", "#", "é", "😀", "NA"]

    def make_random_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    df = make_df(
        spark,
        "a string, n int, b string",
        [(make_random_text(), i, make_random_text()) for i in range(3000)]
        + [(None,) * 3],
    )
    path = write_csv(df, str(tmp_path), "texts")
    assert collect_rows(
        read_csv(spark, path, df.schema, VERBATIM_FORMAT)
    ) == collect_rows(df)
    single_line_df = df.filter("NOT concat_ws('', a, b) RLIKE '[\\r\\n]'")
    path = write_csv(single_line_df, str(tmp_path), "lines")
    assert collect_rows(
        read_csv(spark, path, df.schema, CsvFormat(verbatim=True))
    ) == collect_rows(single_line_df)


def test_read_csv_applies_schema_by_name_and_parses_null_tokens(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_bytes(
        b"price_aed,extra.note,barcode\r\nNA,null,0012345678905\r\n4.5,na,N/A\r\nfour,,1\r\n"
    )
    assert collect_rows(
        read_csv(spark, str(path), REPORT_PRODUCTS).toDF("price", "note", "barcode")
    ) == [
        (4.5, "na", None),
        (None, None, "0012345678905"),
        (None, None, "1"),
    ]


def test_schema_inference_uses_all_rows(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("a,b,c,d\n" + "1,1,1,\n" * 500 + "NA,2.5,x,NaN\n")
    assert [dtype for _, dtype in read_csv(spark, str(path)).dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]


def test_integer_columns_accept_whole_numbers_with_decimal_point(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("n\n3.0\n3.5\n30\n")
    assert collect_rows(read_csv(spark, str(path), schema_of(n=INT))) == [
        (3,),
        (30,),
        (None,),
    ]


@pytest.mark.parametrize(("split_bytes", "is_split"), [("100m", False), ("1000", True)])
def test_scan_csv_returns_same_rows_regardless_of_input_splits(
    spark, tmp_path, settings, split_bytes, is_split
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    path = tmp_path / "table.csv"
    # Two of the test lines are deliberately malformed.
    path.write_text(
        '\ufeff"key",n\n'
        + '"a ""b""",1\n12" pan,2\n   \n"unclosed,3\n"x"y,4\nkey,n\nshort\n' * 100
    )
    df = scan_csv(spark, str(path), COUNTS_SCHEMA)
    parsed_rows = [
        ('12" pan', 2, None),
        ('a "b"', 1, None),
        ("key", None, None),
        ("short", None, None),
    ]
    malformed_rows = [(None, None, '"unclosed,3'), (None, None, '"x"y,4')]
    assert collect_rows(df) == [
        row for row in parsed_rows + malformed_rows for _ in range(100)
    ]
    assert (df.rdd.getNumPartitions() > 1) == is_split


def test_multiline_values_require_multiline_option(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text('key,n\n"two\nlines",2\n')
    assert collect_rows(
        read_csv(spark, str(path), COUNTS_SCHEMA, CsvFormat(multiline=True))
    ) == [("two\nlines", 2)]
    with pytest.raises(SparkRuntimeException, match="Unclosed quote"):
        read_csv(spark, str(path), COUNTS_SCHEMA).filter("n > 0").count()


def test_reads_only_first_existing_path(spark, tmp_path):
    paths = [str(tmp_path / f"{name}.csv") for name in "abc"]
    with pytest.raises(FileNotFoundError, match="a.csv.*b.csv.*c.csv"):
        read_first_existing(spark, paths)
    (tmp_path / "b.csv").write_text("x\n2\n")
    (tmp_path / "c.csv").write_text("x\n3\n")
    assert collect_rows(read_first_existing(spark, paths)) == [(2,)]


def test_write_tables_overwrites_table_and_preserves_sibling_files(spark, tmp_path):
    output_dir = tmp_path / "new" / "folder"
    write_tables(spark, {"numbers": spark.range(50)}, str(output_dir))
    (output_dir / "notes.txt").write_text("keep")
    paths = write_tables(spark, {"numbers": spark.range(2)}, str(output_dir))
    assert collect_rows(read_csv(spark, paths["numbers"])) == [(0,), (1,)]
    assert (output_dir / "notes.txt").exists()


@pytest.mark.parametrize("someone_elses", ["numbers.csv", "numbers.csv/prices.txt"])
def test_write_csv_refuses_to_overwrite_files_not_written_by_a_job(
    spark, tmp_path, someone_elses
):
    (tmp_path / someone_elses).parent.mkdir(exist_ok=True)
    (tmp_path / someone_elses).write_text("keep")
    with pytest.raises(FileExistsError, match="numbers.csv"):
        write_csv(spark.range(2), str(tmp_path), "numbers")
    assert (tmp_path / someone_elses).read_text() == "keep"


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.write("2025/12-01", make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    table.write("2025/12-01", make_df(spark, COUNTS_SCHEMA, [("again", 1)]))
    make_df(spark, COUNTS_SCHEMA, [("left by a stopped job", 1)]).write.parquet(
        str(tmp_path / "batches" / "version=1")
    )
    assert collect_rows(table.read()) == [("a", 1)]
    table.write("next", make_df(spark, COUNTS_SCHEMA, [("b", 2)]))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]
    assert [
        table.version_of(batch_id) for batch_id in ("2025/12-01", "next", "01", "*")
    ] == [0, 1, None, None]


def test_merge_writes_only_upserted_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.add(
        "1", make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1), ("b", 1), ("c", 1)])
    )
    table.add("2", make_df(spark, COUNTS_SCHEMA, [("a", 10), ("c", 10), ("d", 10)]))
    assert collect_rows(table.read_batch("2")) == [("a", 11), ("c", 11), ("d", 10)]
    assert collect_rows(table.read()) == [("a", 11), ("b", 2), ("c", 11), ("d", 10)]


def test_compaction_preserves_rows_and_commit_history(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], fan_in=2)
    for batch_id in "123142":
        table.add(batch_id, make_df(spark, COUNTS_SCHEMA, [("all", 1), (batch_id, 1)]))
    assert collect_rows(table.read()) == [
        ("1", 1),
        ("2", 1),
        ("3", 1),
        ("4", 1),
        ("all", 4),
    ]
    assert all("merged/version=3" in path for path in table.read().inputFiles())


def test_batch_failing_before_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, fan_in=2)
    original_touch = batch_tables.touch

    def fail_on_commit_marker(spark, path):
        if "_applied" in path:
            raise RuntimeError("made-up stop")
        original_touch(spark, path)

    table.write("first", make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(batch_tables, "touch", fail_on_commit_marker)
        table.write("stopped", make_df(spark, COUNTS_SCHEMA, [("b", 1)]))
    table.write("other", make_df(spark, COUNTS_SCHEMA, [("c", 1)]))
    assert table.version_of("stopped") is None and collect_rows(table.read()) == [
        ("a", 1),
        ("c", 1),
    ]
    table.write("stopped", make_df(spark, COUNTS_SCHEMA, [("b", 1)]))
    assert table.version_of("stopped") == 2 and collect_rows(table.read()) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]


def test_checkpoint_with_shuffle_cleanup_preserves_rows_and_restores_session_conf(
    spark,
):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    checkpointed = checkpoint_to_parquet(
        spark.range(3).repartition(2), release_shuffles=True
    )
    assert (
        collect_rows(checkpointed) == [(0,), (1,), (2,)]
        and spark.conf.get(conf_key) == original_value
    )


def test_ship_library_adds_archive_once_from_checkpoint_dir(spark):
    ship_library(spark)
    ship_library(spark)
    (archive,) = (
        urlparse(path).path
        for path in spark.sparkContext.listFiles
        if "library-" in path
    )
    assert archive.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert "tillworks/sources/shipping.py" in ZipFile(archive).namelist()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second and spark.conf.get("spark.checkpoint.dir") in first


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_spark, "x")
