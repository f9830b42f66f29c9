from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from platbook.functions import geo, text, values
from platbook.operators.frames import create_literal_df

PARSING_CASES = {
    values.valid_number: {"12": 12.0, "-0.50": -0.5, "007": 7.0}
    | dict.fromkeys(
        [
            "1,250.00",
            "1e3",
            "+1",
            " 1",
            "1\n",
            ".5",
            "5.",
            "١٢",
            "1" * 13,
            "0.123456789",
            "NaN",
            "",
            None,
        ]
    ),
    values.valid_amount: {
        "999999999999.99999999": Decimal("999999999999.99999999"),
        "UNK": None,
    },
    values.valid_id: {"007": 7, "9" * 18: int("9" * 18), "9" * 19: None, "-1": None},
    values.valid_year: {"1700": 1700, "2099": 2099}
    | dict.fromkeys(["1699", "2100", "19XX", "0", "1990.0"]),
    values.valid_date: {"2012-02-29": date(2012, 2, 29), "1900-01-01": date(1900, 1, 1)}
    | dict.fromkeys(
        [
            "2011-02-29",
            "2011-2-3",
            "03/15/2009",
            "1899-12-31",
            "2100-01-01",
            "2011-02-03T00",
        ]
    ),
    text.padded_zip: {
        "1234": "01234",
        "32003": "32003",
        "32003-0037": "32003-0037",
        None: None,
    },
    text.is_good_zip: {"01234": True}
    | dict.fromkeys(["00000", "1234", "32003 ", None], False),
    text.comparison_key: {"12-a/b ñ": "12AB", "--": None},
    text.tidy_address: {"  12  peña\tst ": "12 PEñA\tST"},
    text.house_number: {"012B MAIN": "012", "PO BOX 1": None},
}


@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_string_parsing(spark, function):
    df = create_literal_df(
        spark, [(value,) for value in PARSING_CASES[function]], "text string"
    )
    assert (
        dict(df.select("text", function("text")).collect()) == PARSING_CASES[function]
    )


def test_match_flag_compares_strings_and_is_never_null(spark):
    rows = [("27.5", "27.5"), ("27.5", "27.50"), ("27.5", None), (None, None)]
    pairs = create_literal_df(spark, rows, "a string, b string")
    assert [row[0] for row in pairs.select(values.match_flag("a", "b")).collect()] == [
        1,
        0,
        0,
        0,
    ]


def test_distances_between_valid_points(spark):
    expected = {
        ("0", "1", "1", "1"): 111_195,
        ("0", "179.9995", "0", "-179.9995"): 111,
        ("90", "5", "90", "-120"): 0,
        ("10", "20", "-10", "-160"): 20_015_087,
        ("0", "0.0", "1", "1"): None,
        ("90.1", "0", "1", "1"): None,
        ("1", "1", "1", None): None,
    }
    pairs = create_literal_df(spark, expected, "a string, b string, c string, d string")
    distance_m = geo.rounded_distance_m(
        geo.parse_point("a", "b"), geo.parse_point("c", "d")
    )
    assert {
        tuple(pair): actual
        for pair, actual in pairs.select(F.struct("*"), distance_m).collect()
    } == expected
