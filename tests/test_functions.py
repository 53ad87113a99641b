"""Tests for the column functions. All malformed text is synthetic test data."""

import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyhouse.functions import hashing, numbers, periods, queries, text
from tallyhouse.functions.columns import text_literal
from tests.awkward import write_archive
from tests.compare import assert_matches_sql
from tests.samples import make_df, full_year_rows, shuffled_rows, silver_row

latin1 = st.text(st.characters(max_codepoint=0xFF), max_size=12)
few_examples = settings(max_examples=5)


def evaluate_column(column, values, data_type="string"):
    """Evaluate the column expression for each input value of ``x`` and return the results."""
    return [
        row[0]
        for row in make_df([(x,) for x in values], f"x {data_type}")
        .select(column)
        .collect()
    ]


def test_clean_text_only_normalizes_unicode_whitespace():
    dirty = [" León\t de\xa0los\x85\r\nAldama ", " \n", None, "ÁB"]
    assert evaluate_column(text.clean_text("x"), dirty) == [
        "León de los Aldama",
        "",
        None,
        "ÁB",
    ]


@few_examples
@given(st.lists(latin1, min_size=20, max_size=100))
def test_clean_text_is_idempotent(texts):
    assert evaluate_column(
        text.clean_text(text.clean_text("x")), texts
    ) == evaluate_column(text.clean_text("x"), texts)


def test_pad_code_keeps_leading_sign_and_does_not_truncate():
    padded = evaluate_column(text.pad_code("x", 5), [1, 123456, -1, None], "bigint")
    assert padded == ["00001", "123456", "-0001", None]


@pytest.mark.parametrize(
    "header, name",
    [
        ("Año", "ano"),
        ("Cve. Municipio", "cve_municipio"),
        (" Clave - Ent.", "clave_ent"),
        ("Observación (2ª)", "observacion_2a"),
        ("%", ""),
    ],
)
def test_snake_name(header, name):
    assert text.snake_name(header) == name


@given(st.text())
def test_snake_name_returns_ascii_snake_case_and_is_idempotent(header):
    name = text.snake_name(header)
    assert re.fullmatch("([a-z0-9]+(_[a-z0-9]+)*)?", name)
    assert text.snake_name(name) == name


def test_snake_case_matches_snake_name_for_all_latin1_characters():
    headers = [
        template.format(chr(code))
        for code in range(256)
        for template in ("a{0}b", "{0}a{0}")
    ]
    assert evaluate_column(text.snake_case("x"), headers) == list(
        map(text.snake_name, headers)
    )


def test_try_parse_long_accepts_only_integers_in_range():
    valid_cases = {
        " 7 ": 7,
        "03": 3,
        "+4": 4,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        "x",
        "2.5",
        "1,204",
        "1e3",
        "",
        "-",
        "7\n",
        "\t7",
        "1 2",
        str(2**63),
        None,
    ]
    assert evaluate_column(numbers.try_parse_long("x"), valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate_column(numbers.try_parse_long("x"), invalid_inputs)) == {None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_raises_on_overflow(setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert evaluate_column(numbers.strict_cast("x", "int"), [1, None], "bigint") == [
        1,
        None,
    ]
    with pytest.raises(PySparkException, match="x does not fit int: 4294967296"):
        evaluate_column(numbers.strict_cast("x", "int"), [2**32], "bigint")


def test_bytes_to_mib_rounds_half_to_even():
    assert evaluate_column(numbers.bytes_to_mib("x"), [0, 32768, 98304], "bigint") == [
        0,
        0.0312,
        0.0938,
    ]


def test_month_names_and_labels():
    assert evaluate_column(
        periods.month_number("x"), ["enero", "Diciembre", "ene"]
    ) == [1, 12, None]
    labels = evaluate_column(periods.month_label("x"), [1, 12, 0, -1, 2**40], "bigint")
    assert labels == ["Ene", "Dic", None, None, None]


def test_periods_require_four_digit_year():
    years = [2025, 999, 10000, None]
    march = lit(3)
    assert evaluate_column(periods.period_key("x", march), years, "int") == [
        "2025-03",
        None,
        None,
        None,
    ]
    assert evaluate_column(periods.period_date("x", march), years, "int")[:2] == [
        date(2025, 3, 1),
        None,
    ]


def test_timestamp_conversions_use_utc_during_session_timezone_dst_gap():
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, micros, UTC) for micros in (0, 1, 120_000)
    ]
    formatted = evaluate_column(periods.iso_utc("x"), timestamps, "timestamp")
    assert formatted == [timestamp.isoformat() for timestamp in timestamps]
    assert set(evaluate_column(periods.utc_day("x"), timestamps, "timestamp")) == {
        "2026-03-08"
    }

    naive_timestamp = timestamps[0].replace(tzinfo=None)
    seconds = evaluate_column(
        periods.epoch_seconds("x"), [naive_timestamp], "timestamp_ntz"
    )
    assert seconds == [timestamps[0].timestamp()]


def test_case_insensitive_keys_uppercase_per_character_and_propagate_nulls():
    keys = evaluate_column(hashing.case_blind_key("x", "x"), [" daño ", "straße", None])
    assert keys == ["DAÑO|DAÑO", "STRAẞE|STRAẞE", None]


def test_fingerprint_distinguishes_null_positions():
    df = make_df([("a", None), (None, "a"), (None, None)], "x string, y string")
    assert df.select(hashing.fingerprint("x", "y")).distinct().count() == 3


def test_text_literal_round_trips_through_sql_parser(spark):
    unescaped = "it's \\ a\n`name`"
    assert spark.sql(f"SELECT {text_literal(unescaped)}").first()[0] == unescaped


def test_hash_link_key_avoids_shuffling_monthly_rows(spark, tmp_path):
    edge_case_rows = [
        silver_row(anio_mes=period)
        for period in ("1900-01", "2025-13", "07", "", None, None)
    ]
    archive = write_archive(
        tmp_path, {"silver_counts": full_year_rows(50) + edge_case_rows}
    )
    with shuffled_rows() as shuffle_row_counts:
        assert_matches_sql(
            queries.hash_link_key(spark, archive), "hash_link_key", archive
        )
    assert max(shuffle_row_counts) < 200
