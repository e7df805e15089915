import pytest

from tallyframe.plans import game
from tallyframe.sources import SCHEMAS, SchemaMismatch, Tables, catalogue

from .conftest import data_dir
from .oracle import duck


def test_published_tables_are_counted_and_feed_the_reports(spark):
    for scale in ("sf0.001", "odd", "odd"):  # other files replace the tables, the same ones change nothing
        folder = data_dir(scale)
        listed = {r.table_name: tuple(r)[1:] for r in catalogue.publish_job(spark, folder).collect()}
        con = duck(folder)
        for name in SCHEMAS:
            rows, = con.execute(f"SELECT count(*) FROM {name}").fetchone()
            different, = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()
            full = next(x for x in listed if x.endswith(f".{name}"))
            assert listed[full] == (rows, different, len(SCHEMAS[name]))
        assert game.item_popularity_job(spark, None).collect() == game.item_popularity_job(spark, folder).collect()


def test_a_catalogue_table_without_a_declared_column_is_refused(spark, tmp_path):
    catalogue.publish(spark, data_dir("odd"))
    spark.createDataFrame([(1,)], "race_id int").write.mode("overwrite").option("path", f"{tmp_path}/races") \
        .saveAsTable("fantasy.races")
    with pytest.raises(SchemaMismatch):
        Tables(spark, None).races
