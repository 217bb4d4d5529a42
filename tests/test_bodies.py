"""Check parse outcomes against Python's JSON parser. The malformed bodies are synthetic."""

import json
import random
from decimal import Decimal

from orderlake.sources.bodies import ANY_PAYLOAD, decode_bodies, outcome
from orderlake.sources.entities import ENTRIES

VALID_BODY = '{"d": {"results": [{"quantity": 12, "link": {"uri": "a\\"]}\\u00e9"}}, {"giveAway": true, "x": [null]}]}}'


def expected_outcome(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "corrupt"
    if not isinstance(document, dict) or not isinstance(document.get("d"), dict):
        return "error"
    return "empty" if document["d"].get("results") == [] else "ok"


def decode(spark, bodies, schema, **output_columns):
    bodies_df = spark.createDataFrame(
        [(body, body) for body in bodies], "text string, body string"
    )
    return decode_bodies(bodies_df, {"body": schema}, **output_columns).collect()


def assert_outcomes(spark, bodies):
    for schema in (ANY_PAYLOAD, ENTRIES.shape):
        decoded_rows = decode(spark, bodies, schema, outcome=outcome())
        assert len(decoded_rows) == len(bodies)
        assert [
            row for row in decoded_rows if row.outcome != expected_outcome(row.text)
        ] == []


def test_edge_case_bodies(spark):
    assert_outcomes(
        spark,
        [
            *(
                None,
                "",
                " ",
                "<html>",
                "502 Bad Gateway",
                "12",
                "null",
                '"text"',
                "[]",
                f"[{VALID_BODY}]",
            ),
            *(
                VALID_BODY + suffix
                for suffix in (
                    " \n",
                    "}",
                    "]",
                    ",",
                    " x",
                    VALID_BODY,
                    f",{VALID_BODY}",
                    ',"x":1',
                    '],"x":[1',
                )
            ),
            *(
                f'{{"d":{d}}}'
                for d in (
                    "null",
                    "[]",
                    '""',
                    "3",
                    "{}",
                    '{"results":[ ]}',
                    '{"results":5}',
                )
            ),
            *(
                f'{{"d":{{"x":{x}}}}}'
                for x in ("NaN", "007", "'a'", '"a\nb"', '"\\x"', "1,", '1,"x":2')
            ),
            '{"D":{}}',
            '{"d":{"results":[1,null,{}]}}',
        ],
    )


def test_all_substrings_of_valid_body(spark):
    assert_outcomes(
        spark,
        [
            VALID_BODY[start:end]
            for start in range(len(VALID_BODY))
            for end in range(start, len(VALID_BODY) + 1)
        ],
    )


def test_randomly_corrupted_bodies(spark):
    rng = random.Random(7)
    positions = [rng.randrange(len(VALID_BODY)) for _ in range(3000)]
    bodies = [
        VALID_BODY[:pos]
        + rng.choice('{}[]",: 1x\\')
        + VALID_BODY[pos + rng.randrange(3) :]
        for pos in positions
    ]
    assert_outcomes(spark, bodies)


def test_type_mismatch_does_not_affect_other_values(spark):
    body = '{"d":{"results":[{"quantity":1},"stray",{"quantity":{"nested":2},"totalPrice":2.50}]}}'
    (row,) = decode(spark, [body], ENTRIES.shape, entries=ENTRIES.typed())
    assert [(item.pos, item.quantity, item.line_total) for item in row.entries] == [
        (0, 1, None),
        (1, None, None),
        (2, None, 2.5),
    ]


def test_amounts_parse_consistently_across_magnitudes(spark):
    valid_amounts = [
        "12345678901234.56",
        "9999999999999999.99",
        '"12345678.9"',
        "100.00",
        "-0.05",
        "0.00",
        "7",
    ]
    invalid_amounts = [
        "12345678.999",
        "12.345",
        '"1.5E7"',
        '"1e3"',
        "1.5E7",
        "1e3",
        "1" * 17,
        "1" * 50,
    ]
    invalid_amounts += ["true", "null", "[1]"]
    entries_json = ", ".join(
        f'{{"totalPrice":{amount}}}' for amount in valid_amounts + invalid_amounts
    )
    # An element of the wrong type sends the body through the fallback parser.
    for invalid_element in ("", ',"stray"'):
        body = f'{{"d":{{"results":[{entries_json}{invalid_element}]}}}}'
        (row,) = decode(spark, [body], ENTRIES.shape, entries=ENTRIES.typed())
        expected = [Decimal(amount.strip('"')) for amount in valid_amounts] + [None] * (
            len(invalid_amounts) + bool(invalid_element)
        )
        assert [item.line_total for item in row.entries] == expected
