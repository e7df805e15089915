import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tallyframe.plans import quality
from tallyframe.plans.sql import reference_sql
from tallyframe.sources import SchemaMismatch, Tables

from .conftest import data_dir
from .oracle import assert_same, TABLES


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reference_integrity_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(quality.reference_integrity_report_job(spark, folder),
                reference_sql("quality", "reference_integrity_report"), folder)


def test_missing_declared_column_fails(spark):
    source = data_dir("sf0.001")
    folder = tempfile.mkdtemp()
    for t in TABLES:
        table = pq.read_table(os.path.join(source, f"{t}.parquet"))
        if t == "races":
            table = table.drop(["race"])
        pq.write_table(table, os.path.join(folder, f"{t}.parquet"))
    with pytest.raises(SchemaMismatch):
        quality.reference_integrity_report(Tables(spark, folder))
