"""Month, money and text cells are cleaned in few passes, with every shape still read."""

import datetime as dt
from decimal import Decimal

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.numbers import clean_amount
from pensionlake.functions.text import strip_ws


def test_cells_are_cleaned_in_few_passes(spark):
    assert str(standardize_date("cell")).count("regexp_replace") == 1
    assert "regexp_replace" not in str(clean_amount("cell"))


def test_a_date_is_parsed_once():
    assert str(standardize_date("cell")).lower().count("cast(") == 1


def test_amounts_are_rounded_only_where_they_do_not_fit(spark):
    amounts = {"99999999999999.9999": "99999999999999.9999", "99999999999999.99999": None, "100000000000000": None, "+1.": "1", ".5": "0.5",
               "1.00005": "1.0001", "-0012.50": "-12.5", "12\n": "12"}
    cells = spark.createDataFrame([(cell,) for cell in amounts], "cell string")
    assert dict(cells.select("cell", clean_amount("cell")).collect()) == {cell: value and Decimal(value) for cell, value in amounts.items()}


def test_every_shape_is_still_read(spark):
    blanks = "\t\n \x85\xa0  　"
    months = {"202401": 1, "20240131": 31, "2024-01": 1, "2024-01-05": 5, "2024年1月": 1, "2024年1月6": 6, "２０２４年01月7日": 7,
              "24年1月": 1, "24年1月8日": 8, "24年1月8": None, "2024-02-30": None, "2024-1": None, "1999-01": None}
    amounts = {"12.5": "12.5", "¥1,234.5": "1234.5", "1.5万": "15000", "-2亿元": "-200000000", "1e5": None, "N/A": None}
    rows = [(blanks + cell + blanks,) for cell in (*months, *amounts)]
    cells = spark.createDataFrame(rows, "cell string")
    got = {r[0]: r[1:] for r in cells.select(strip_ws("cell"), standardize_date("cell"), clean_amount("cell")).collect()}
    assert {cell: got[cell][0] for cell in months} == {cell: day and dt.date(2024, 1, day) for cell, day in months.items()}
    assert {cell: got[cell][1] for cell in amounts} == {cell: value and Decimal(value) for cell, value in amounts.items()}
