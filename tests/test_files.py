"""Reading uploaded CSV files."""

import pytest

from ritma.plans.common import series_from_lines
from ritma.sources.files import has_one_record_per_line, read_csv_upload


def test_csv_file_becomes_sales_lines(spark, tmp_path):
    # A sales file made up for the test.
    (tmp_path / "a.csv").write_text(
        'Tanggal,ID_Produk,Kategori,Qty,Harga,Total\n'
        '1/2/2024,PRD-1,"Mie,\nAyam",3,7,21\n'
        'TOTAL,,,,,\n'
        '1/4/2024,PRD-2,"say ""hi""", 12 ,5,60\n'
    )
    lines = read_csv_upload(spark, str(tmp_path / "a.csv"), 7)
    rows = {r["line_no"]: r for r in lines.collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2]["kategori"] == "Mie,\nAyam" and rows[4]["kategori"] == 'say "hi"'
    assert rows[3]["tanggal"] == "TOTAL" and rows[3]["diskon"] is None
    values = {(r["column_name"], r["line_no"]): r["value"] for r in series_from_lines(lines).collect()}
    assert values == {
        ("qty", 2): 3.0, ("harga", 2): 7.0, ("total", 2): 21.0,
        ("qty", 4): 12.0, ("harga", 4): 5.0, ("total", 4): 60.0,
    }


def test_columns_far_to_the_right_are_read(spark, tmp_path):
    # 69 other columns before the one that counts, made up for the test.
    names = [f"Catatan {i}" for i in range(69)] + ["Penjualan Bersih"]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(70))) + "\n")
    row = read_csv_upload(spark, str(tmp_path / "wide.csv"), 1).first()
    assert row["penjualan_bersih"] == "69" and row["tanggal"] is None


def test_long_plain_file_is_read_by_many_tasks(spark, tmp_path):
    # Sales lines made up for the test, with empty lines that no record number counts.
    path, n = str(tmp_path / "long.csv"), 20_000
    with open(path, "w") as file:
        file.write("Tanggal,Kategori,Qty\n")
        file.writelines(f'1/2/2024,"Mie, ""{i}""",{i}\n' + "\n" * (i % 7 == 0) for i in range(n))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = read_csv_upload(spark, path, 1)
        assert lines.selectExpr("spark_partition_id()").distinct().count() > 5
        rows = lines.select("line_no", "qty", "kategori").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r["line_no"], int(r["qty"])) for r in rows} == {(i + 2, i) for i in range(n)} and len(rows) == n
    assert all(r["kategori"] == f'Mie, "{r["qty"]}"' for r in rows)


@pytest.mark.parametrize(
    "text,plain",
    [
        ('a,b\n1,2\n\n3,"4"\n', True),
        ('a,b\n"x, ""y""","",\n"",""\n', True),
        ('a,b\n1,"two\nlines"\n', False),
        ('a,b\n5" pipe,"two\nlines"\n', False),  # an even number of quotes on the line
        ('a,b\n1,"ends in a quote""\n"\n', False),
        ("a,b\n   \n1,2\n", False),
        ("", True),
    ],
)
def test_files_with_records_over_several_lines_are_found(spark, tmp_path, text, plain):
    (tmp_path / "a.csv").write_text(text)
    assert bool(has_one_record_per_line(spark, str(tmp_path / "a.csv"))) == plain
