"""Edge-case tests for column expressions. All names and malformed strings are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from ordermill.functions import documents, spelling
from ordermill.functions.numbers import ceil_div, floor_div
from ordermill.functions.times import add_interval, utc_day
from ordermill.products.documents import filter_by_json_pattern, flatten
from tests.support import make_dataframe, order, collect_tuples


def evaluate(spark, expression, values, value_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [
        result
        for (result,) in collect_tuples(
            df.select(expression(col("value")).alias("result"))
        )
    ]


def assert_expression_results(
    spark, expression, cases: dict, value_type="string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, value_type))) == cases


def test_floor_and_ceil_division_are_exact(spark):
    values = [-11, -10, -1, 0, 1, 10, 11, 2**62 + 9]
    assert evaluate(spark, lambda value: floor_div(value, 10), values, "long") == [
        v // 10 for v in values
    ]
    assert evaluate(spark, lambda value: ceil_div(value, 10), values, "long") == [
        -(-v // 10) for v in values
    ]


def test_utc_day_ignores_session_timezone(spark):
    cases = {
        datetime(2026, 1, 1, 23, 59, 59, 999_999, tzinfo=UTC): date(2026, 1, 1),
        datetime(2026, 1, 2, tzinfo=UTC): date(2026, 1, 2),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_expression_results(spark, utc_day, cases, "timestamp")


def test_add_interval_applies_months_first(spark):
    cases = {
        "1 mon": datetime(2024, 2, 29, 23, 30, tzinfo=UTC),
        "1 year 1 mon": datetime(2025, 2, 28, 23, 30, tzinfo=UTC),
        "1 mon 1 day 00:30:01": datetime(2024, 3, 2, 0, 0, 1, tzinfo=UTC),
        "-1 days": datetime(2024, 1, 30, 23, 30, tzinfo=UTC),
        "90 days": datetime(2024, 4, 30, 23, 30, tzinfo=UTC),
        "36:00:00": datetime(2024, 2, 2, 11, 30, tzinfo=UTC),
        **dict.fromkeys(
            [
                None,
                "",
                "soon",
                "1 day ",
                "1 day\n",
                "1 day 1 mon",
                "1234 days",
                "٣ days",
            ]
        ),
    }
    assert_expression_results(
        spark,
        lambda text: add_interval(lit(datetime(2024, 1, 31, 23, 30, tzinfo=UTC)), text),
        cases,
    )


def test_flatten_parses_numbers_from_raw_json_text(spark):
    cases = {
        "3": (3, 3.0),
        "2.5": (2, 2.5),
        "-2.9": (-2, -2.9),
        '" +4. "': (4, 4.0),
        "12345678.5": (12345678, 12345678.5),
        "0.0001": (0, 0.0001),
        "2.99999999999999999999": (2, 3.0),
        "2147483647.9": (2147483647, 2147483647.9),
        "2147483648": (None, 2147483648.0),
        **dict.fromkeys(
            ["1e2", '"1.5E3"', '".5"', '"2 kg"', '""', '"٣"', "true", "null", "[1]"],
            (None, None),
        ),
    }
    texts = (
        f'{{"quantity": {value}, "inner": {{"quantity": 7.5}}, "weight_kg":{value}}}'
        for value in cases
    )
    flattened_df = flatten(
        make_dataframe(
            spark, (order(key, product_metadata=text) for key, text in enumerate(texts))
        )
    )
    assert (
        dict(
            zip(
                cases,
                collect_tuples(
                    flattened_df.orderBy("order_id"), "quantity", "weight_kg"
                ),
            )
        )
        == cases
    )


def test_json_types(spark):
    cases = {
        **{
            "{}": "object",
            " [1] ": "array",
            '"1"': "string",
            "-1.5": "number",
            "1e999": "number",
        },
        **{'"Infinity"': "string", "false": "boolean", "null": "null"},
        **dict.fromkeys(
            [
                None,
                "",
                "{",
                "{'a': 1}",
                "{} junk",
                "{}}",
                "1, 2",
                '1, "x": 2',
                "1]",
                "NaN",
            ]
        ),
    }
    assert_expression_results(
        spark, lambda text: documents.json_type(documents.parse_document(text)), cases
    )


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        ("{}", ["{}", '{"a": 1}'], ["[]", "null", "1", "broken", None]),
        ("[]", ["[]", "[1]"], ["{}", '"[]"']),
        ('{"a": null}', ['{"a": null}'], ["{}", '{"a": "null"}', '{"a": 0}']),
        (
            '{"a": true}',
            ['{"b": 0, "a": true}'],
            ['{"a": "true"}', '{"a": 1}', '{"b": {"a": true}}'],
        ),
        (
            '{"a": "1"}',
            ['{"a": "\\u0031"}'],
            ['{"a": 1}', '{"a": ["1"]}', '{"A": "1"}'],
        ),
        (
            '{"a": 1.50}',
            ['{"a": 1.5}', '{"a": 15e-1}'],
            ['{"a": "1.5"}', '{"a": 1.51}'],
        ),
        (
            '{"a": 9007199254740993}',
            ['{"a": 9007199254740993.0}'],
            ['{"a": 9007199254740992}'],
        ),
        (
            '{"a.b": {"c\\"": [2, 1]}}',
            ['{"a.b": {"c\\"": [1, 3, 2], "d": 0}}'],
            ['{"a.b": {"c\\"": [1]}}'],
        ),
        (
            '[{"a": 1, "b": 2}, [3]]',
            ['[[4, 3], {"b": 2, "a": 1}]'],
            ['[{"a": 1}, {"b": 2}, [3]]', "[3]"],
        ),
    ],
)
def test_json_containment(spark, pattern, matching, others):
    orders = make_dataframe(
        spark,
        [
            order(key, product_metadata=text)
            for key, text in enumerate(matching + others)
        ],
    )
    assert collect_tuples(
        filter_by_json_pattern(orders, pattern), "product_metadata"
    ) == [(text,) for text in matching]


def test_name_keys_normalize_spelling_variants(spark):
    spellings = [
        "Søren D'Été",
        " SOREN  DETE ",
        "soren dété 🌿",
        "Dete, Soren",
        "Сорен Дете",
    ]
    assert set(evaluate(spark, spelling.name_key, spellings)) == {"sorendete"}


def test_address_keys_ignore_notes_and_region(spark):
    variants = [
        "3/14 Elm Row Oakby, QE 2701",
        "3/14 ELM  ROW OAKBY",
        'c/o "Pat",\n3/14 Elm Row Oakby, QE 2701\nknock',
    ]
    cases = {
        **dict.fromkeys(variants, "3/14 elm row oakby"),
        "The Old Mill ": "the old mill",
        " ": None,
        None: None,
    }
    assert_expression_results(spark, spelling.address_key, cases)


def test_typo_variants_drop_letters_but_not_digits(spark):
    assert_expression_results(
        spark, spelling.typo_variants, {"ab1b": ["b1b", "a1b", "ab1", "ab1b"], "": [""]}
    )
