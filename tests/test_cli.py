import uuid
from datetime import date

from datecull.cli import main
from datecull.workspace import new_work_dir


def test_requests_and_audited_copy(spark, capsys):
    rows = [(1, date(2016, 7, 11)), (2, date(2016, 7, 12)), (3, None)]
    df = spark.createDataFrame(rows, "id int, date_time date")
    table = f"cli_{uuid.uuid4().hex[:8]}"
    df.write.saveAsTable(table)
    # Made-up purge requests for the test.
    requests = spark.createDataFrame(
        [(1, "album_play_day", "date_time", "2016-07-11", "2016-07-12", None),
         (2, "album_play_day", "date_time", "junk", "2016-07-12", None)],
        "request_id bigint, table_name string, date_col string, start_day string, end_day string, match_mode string")
    req_table = f"req_{uuid.uuid4().hex[:8]}"
    requests.write.saveAsTable(req_table)
    audit = new_work_dir(spark, "cli-audit")
    main(["requests", "--requests", req_table, "--map", f"album_play_day={table}", "--audit", audit], spark)
    assert capsys.readouterr().out.splitlines() == ["1\tTrue\t\t1", "2\tFalse\tbad_start\tNone"]
    assert sorted(r["id"] for r in spark.table(table).collect()) == [2, 3]

    folder, dest = new_work_dir(spark, "cli-src"), new_work_dir(spark, "cli-dest")
    df.write.parquet(folder)
    main(["copy", "--path", folder, "--dest", dest, "--start", "2016-07-11", "--end", "2017-05-01",
          "--audit", audit], spark)
    assert capsys.readouterr().out.strip().endswith("\t1")


def test_purge_before_and_argument_checks(spark, capsys):
    import pytest
    rows = [(1, date(2016, 7, 11)), (2, date(2016, 9, 1)), (3, None)]
    table = f"cli_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(rows, "id int, date_time date").write.saveAsTable(table)
    audit = new_work_dir(spark, "cli-audit")
    with pytest.raises(SystemExit):
        main(["purge", "--table", table, "--audit", audit], spark)
    with pytest.raises(SystemExit):
        main(["purge", "--table", table, "--audit", audit, "--before", "2016-08-01", "--start", "2016-01-01",
              "--end", "2016-02-01"], spark)
    capsys.readouterr()
    main(["purge", "--table", table, "--audit", audit, "--before", "2016-08-01"], spark)
    assert sorted(r["id"] for r in spark.table(table).collect()) == [2, 3]
