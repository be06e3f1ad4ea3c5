"""Tests for reading branch export files from the landing zone and restoring them from the archive."""

from tests.support import assert_matches_sql, collect_rows
from tillworks.exports import files, queries, sales
from tillworks.schemas import schema_of
from tillworks.sources.csv_tables import VERBATIM_FORMAT, read_csv
from tillworks.sql_statements import load_statement


def test_landing_zone_files_are_read_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    root = tmp_path / "drop zone"
    contents = {
        "east+1/data/clean/sales_clean.csv": "quantity,sale_id\r\n"
        + "".join(f"2,{i}\r\n" for i in range(300)),
        "west/sales.csv/part-00000.csv": "sale_id,price,quantity\n1,2.5,4\n",
        "west/sales.csv/part-00001.csv": "sale_id,price,quantity\n2,1.5,2",
    }
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    exports = files.read_files(spark, str(root))
    assert collect_rows(sales.branch_kpis(exports)) == [
        ("east+1", "data/clean/sales_clean.csv", "none", 300, 300, 0, 0),
        ("west", "sales.csv", "price", 2, 2, 13, 0),
    ]
    assert exports.malformed().isEmpty()


def test_large_exports_are_restored_verbatim_as_part_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "LINES_PER_PART", 3)
    result = queries.read_sales_exports(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result, load_statement("read_sales_exports"), awkward_dir)
    assert (
        sum(
            "folder=north" in path and "sales_clean" in path
            for path in result.inputFiles()
        )
        == 5
    )
    quarantine = read_csv(
        spark, str(tmp_path / "malformed_lines.csv"), schema_of(), VERBATIM_FORMAT
    )
    assert [text for (text,) in collect_rows(quarantine, "line_text")] == [
        " ",
        '2,"closed"early,1,1,1,x,y',
        '2,"unclosed,1,1,1,x,y',
        "2,few",
        "2,many,1,1,1,x,y,z",
    ]


def test_branch_without_sales_file_is_reported_with_all_candidate_paths(
    spark, awkward_dir, tmp_path
):
    queries.revenue_from_first_export(spark, awkward_dir, str(tmp_path))
    assert collect_rows(read_csv(spark, str(tmp_path / "missing_exports.csv"))) == [
        (
            "stray",
            "data/clean/sales_clean.csv, sales_clean.csv, clean_sales.csv, sales.csv",
        )
    ]
