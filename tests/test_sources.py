"""Reading delivered CSV files and moving tables between layers."""

import pytest

from lendlake.session import scratch_dir
from lendlake.sources import csv_files, lake


def _write(spark, text):
    root = scratch_dir(spark, "test-csv")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/part.csv")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(jvm_path)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return root


# A made-up delivery: quoted commas, doubled quotes, missing-value tokens and an
# integer column with a gap.
DELIVERY = 'ID,AMT,NAME,CNT,NOTE\n1,1.5,"a ""b"", c",3,NA\n2,,x,,hello\n3,2,nan,4,N/A\n'


def test_csv_scan_tokens_quotes_and_types(spark):
    root = _write(spark, DELIVERY)
    df = csv_files.csv_scan(spark, root)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"ID": "bigint", "AMT": "double", "NAME": "string", "CNT": "double", "NOTE": "string"}
    rows = {r.ID: r for r in df.collect()}
    assert rows[1].NAME == 'a "b", c' and rows[1].NOTE is None
    assert rows[2].AMT is None and rows[3].NAME is None


def test_csv_scan_columns_and_first_rows(spark):
    root = _write(spark, DELIVERY)
    assert csv_files.csv_scan_columns(spark, root, ["NAME", "ID"]).columns == ["ID", "NAME"]
    with pytest.raises(ValueError):
        csv_files.csv_scan_columns(spark, root, ["ID", "MISSING"])
    first = csv_files.csv_scan_first_n(spark, root, 1, ["ID"])
    assert first.count() == 1 and dict(first.dtypes)["CNT"] == "bigint"


def test_lowercase_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "ID int, id2 int").toDF("ID", "id")
    with pytest.raises(ValueError):
        csv_files.lowercase_columns(df)


def test_promote_moves_external_tables_only(spark):
    lake.ensure_layers(spark)
    lake.replace_table(spark.range(7).toDF("k"), "clean", "promote_me")
    moved = lake.promote(spark, "promote_me", "clean", "features")
    assert moved.count() == 7 and not spark.catalog.tableExists("clean.promote_me")
    spark.range(3).write.mode("overwrite").saveAsTable("default.managed_rows")
    with pytest.raises(ValueError):
        lake.promote(spark, "managed_rows", "default", "staging")
    assert spark.table("default.managed_rows").count() == 3
