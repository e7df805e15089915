"""Declared schemas of the raw tables.

Ids are opaque 64-bit integers (town ids are 4-character text), money is decimal(18,2)
and event times are timestamps without a time zone.
"""

from pyspark.sql import types as T

_ID = T.LongType()
_MONEY = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # game
    "races": _schema(("race_id", T.IntegerType()), ("race", T.StringType())),
    "game_items": _schema(("item_code", _ID), ("item_name", T.StringType())),
    "players": _schema(("player_id", _ID), ("payer", T.IntegerType()),
                       ("race_id", T.IntegerType()), ("registered_at", _TS)),
    "purchases": _schema(("transaction_id", _ID), ("player_id", _ID), ("item_code", _ID),
                         ("amount", _MONEY), ("purchased_at", _TS), ("received_at", _TS)),
    # school
    "courses": _schema(("course_id", _ID), ("name", T.StringType()), ("subject_id", T.IntegerType()),
                       ("subject", T.StringType()), ("subject_type", T.StringType()),
                       ("course_type", T.StringType()), ("starts_at", T.StringType())),
    "students": _schema(("student_id", _ID), ("last_name", T.StringType()), ("city", T.StringType())),
    "enrolments": _schema(("student_id", _ID), ("course_id", _ID), ("active", T.IntegerType()),
                          ("created_at", _TS)),
    "homework_links": _schema(("homework_id", _ID), ("lesson_id", _ID), ("course_id", _ID)),
    "homework_done": _schema(("submission_id", _ID), ("student_id", _ID), ("homework_id", _ID),
                             ("submitted_at", _TS)),
    # listings
    "towns": _schema(("city_id", T.StringType()), ("city", T.StringType())),
    "flats": _schema(("flat_id", _ID), ("city_id", T.StringType()), ("settlement_type", T.StringType()),
                     ("total_area", T.DoubleType()), ("rooms", T.IntegerType()), ("balcony", T.IntegerType()),
                     ("ceiling_height", T.DoubleType())),
    "listings": _schema(("flat_id", _ID), ("first_day_exposition", T.DateType()),
                        ("days_exposition", T.DoubleType()), ("last_price", _MONEY)),
}

# Columns whose equal values mark exact copies of a row, so deduplicating on them alone
# is the same as a whole-row DISTINCT but compares one column instead of all of them.
COPY_KEYS: dict[str, list[str]] = {
    "purchases": ["transaction_id"],
    "homework_done": ["submission_id"],
    "listings": ["flat_id"],
}

# The catalogue schema that holds each table.
CATALOGUE: dict[str, str] = {
    "races": "fantasy", "game_items": "fantasy", "players": "fantasy", "purchases": "fantasy",
    "courses": "default", "students": "default", "enrolments": "default", "homework_links": "default",
    "homework_done": "default",
    "towns": "real_estate", "flats": "real_estate", "listings": "real_estate",
}
