import pytest

from tallyframe.plans import constructs
from tallyframe.plans.sql import available, reference_sql

from .conftest import data_dir
from .oracle import assert_same

ORDERED = {"items_by_sales_descending": "sales"}


@pytest.mark.parametrize("name", available("constructs"))
def test_construct_matches_sql(spark, name):
    folder = data_dir("odd")
    df = getattr(constructs, name)(spark, folder)
    assert_same(df, reference_sql("constructs", name), folder, ordered_by=ORDERED.get(name))


def test_ascending_sort_puts_null_names_last(spark):
    rows = constructs.towns_by_name_ascending(spark, data_dir("odd")).collect()
    names = [r.city for r in rows]
    named = [n for n in names if n is not None]
    assert named == sorted(named) and names[len(named):] == [None] * (len(names) - len(named))
