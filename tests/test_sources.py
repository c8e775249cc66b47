"""Binding a purge target by catalog name or by folder."""

import uuid
from datetime import date

import pytest
from datecull.sources.tables import scan_table
from datecull.workspace import new_work_dir


def test_bind_by_name_and_by_folder(spark):
    df = spark.createDataFrame([(1, date(2016, 7, 11)), (2, None)], "id int, date_time date")
    name = f"bound_{uuid.uuid4().hex[:8]}"
    df.write.saveAsTable(name)
    folder = new_work_dir(spark, "bound")
    df.write.parquet(folder)
    assert sorted(scan_table(spark, table=name).collect()) == sorted(df.collect())
    assert sorted(scan_table(spark, path=folder).collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        scan_table(spark, table=name, path=folder)
    with pytest.raises(ValueError):
        scan_table(spark)


def test_bad_date_columns_fail_from_the_schema(spark):
    name = f"bound_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, 20160711)], "id int, date_time int").write.saveAsTable(name)
    with pytest.raises(TypeError):
        scan_table(spark, table=name)
    with pytest.raises(ValueError):
        scan_table(spark, table=name, date_col="missing")
