"""All emails, phones and names here are made up for the tests."""

import pytest

from slot_planner.functions.identity import (
    city_key,
    person_key,
    phone_key,
    plain_text,
    zip_key,
)
from tests.helpers import table

CASES = {
    person_key: {
        " Ann@Mail.Example ": "ann@mail.example",
        "": None,
        "  ": None,
        "\t": "\t",
    },
    phone_key: {
        "010-555-0100": 105550100,
        "(010) 555.0100": 105550100,
        "999-999-9999": 9999999999,
        **dict.fromkeys(
            ["000-000-0000", "none", "10-555-0100", "0010-555-0100", "9" * 40]
        ),
    },
    city_key: {"  North   TOWN ": "north town", "ÖRE": "öre", " ": None},
    zip_key: {"01234": 1234, "1234": 1234, "01234-5678": 1234, "n/a": None},
    plain_text: {"O'Kél, Jr": "okeljr", "KÉL": "kel", "Иван": "иван", "--": ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_key_normalization(spark, function):
    expected = {**CASES[function], None: None}
    df = table(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", function("text")).collect()) == expected
