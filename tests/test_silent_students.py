import datetime as dt
import os
import tempfile

from tallyframe.sources.schemas import SCHEMAS
from tallyframe.streaming import silent

START = dt.datetime(2024, 1, 1, 9)


def test_notices_don_t_depend_on_the_order_of_reading(spark):
    links = spark.createDataFrame([(7, 1, 70), (7, 2, 70), (7, 3, 71), (8, 1, None)], SCHEMAS["homework_links"])
    events = [("e", 1, 70, 0), ("e", 1, 70, 9), ("h", 1, 7, 14), ("e", 2, 70, 1), ("h", 2, 7, 15.5), ("h", 2, 7, 0.5), ("e", 3, 71, 2), ("e", 4, 99, 0),
              ("e", 5, 70, 30), ("h", 6, 8, 40), ("e", 6, 71, 26), ("e", 7, 70, 5), ("e", 7, 70, 3), ("h", 7, 7, 4)]
    for order in (events, events[::-1], events[7:] + events[:7]):
        work = tempfile.mkdtemp(prefix="run-")
        for k in (0, 1):
            for kind, table in (("e", "enrolments"), ("h", "homework_done")):
                part = [x for x in order[k::2] if x[0] == kind] + [x for x in order[:1] if x[0] == kind]
                rows = [(s, c, 1, START + dt.timedelta(days=d)) if kind == "e" else (i + 100 * k, s, c, START + dt.timedelta(days=d))
                        for i, (_, s, c, d) in enumerate(part)]
                spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(work, table, f"part{k}"))
            silent.run_silent_students(spark, f"{work}/enrolments/*", f"{work}/homework_done/*", links, f"{work}/notices", f"{work}/ckpt")
        found = silent.read_silent_students(spark, f"{work}/notices")
        assert dict(found.dtypes)["silent_at"] == "timestamp_ntz"
        # Student 1 handed in on the last day, 2 too early and too late, 7 after an enrolment read later.
        got = {(r.student_id, r.course_id, (r.enrolled_at - START).days, (r.silent_at - r.enrolled_at).days) for r in found.collect()}
        assert got == {(2, 70, 1, 14), (3, 71, 2, 14), (6, 71, 26, 14)}


def test_pairs_are_not_handed_to_python_one_by_one(spark, capsys):
    work = tempfile.mkdtemp(prefix="run-")
    links = spark.createDataFrame([(7, 1, 70)], SCHEMAS["homework_links"])
    spark.createDataFrame([(s, 70, 1, START) for s in range(3)], SCHEMAS["enrolments"]).write.parquet(f"{work}/enrolments/a")
    spark.createDataFrame([(1, 1, 7, START + dt.timedelta(days=20)), (2, 2, 7, START)], SCHEMAS["homework_done"]).write.parquet(f"{work}/homework_done/a")
    query = silent.run_silent_students(spark, f"{work}/enrolments/*", f"{work}/homework_done/*", links, f"{work}/notices", f"{work}/ckpt")
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "InPandas" not in plan
    assert {r.student_id for r in silent.read_silent_students(spark, f"{work}/notices").collect()} == {0, 1}
