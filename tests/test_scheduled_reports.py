"""The run of all standing reports writes what each report returns."""

from tallyframe.plans.scheduled import REPORTS, run_all_reports
from tallyframe.plans.sql import reference_sql
from tallyframe.sources import read_written
from tallyframe.sources.sinks import table_location

from .conftest import data_dir
from .oracle import assert_same, duck


def written(spark, name):
    return read_written(spark, table_location(spark, f"reports/{name}"))


def test_every_report_is_written_and_replaced(spark):
    folder = data_dir("sf0.001")
    first = sorted(map(tuple, run_all_reports(spark, folder, as_of="2025-07-01").collect()))
    assert [r[0] for r in first] == sorted(REPORTS)
    for name, rows, columns in first:
        subject, report = name.split("_", 1)
        sql = reference_sql({"edu": "education"}.get(subject, subject), report)
        found = duck(folder).execute(sql)
        assert columns == len(found.description) and rows == len(found.fetchall()), name
        assert_same(written(spark, name), sql, folder)
    assert sorted(map(tuple, run_all_reports(spark, folder, as_of="2024-01-01").collect())) == first
