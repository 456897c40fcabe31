"""Boundary cases for column expressions, checked against hand-computed results."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sunsieve.functions import fields, numbers, text, times
from tests.support import at, create_df, settings


def evaluate(spark, column_fn, cases, data_type="string"):
    input_df = create_df(spark, f"given {data_type}", [(value,) for value in cases])
    return dict(input_df.select("given", column_fn(F.col("given"))).collect())


def test_sanitize_name(spark):
    cases = {
        "5 Temperatura de módulo [°C]": "col_5_temperatura_de_modulo",
        "An\u0303o Nº 2": "ano_ndeg_2",
        "Área m² [a] y [b] m³": "area_m2_y_m3",
        "[k W] [1234567]": "col_raw_[kW][123",
        "___": "col_raw____",
        "": "col_raw_",
        "a" * 62 + " b": "a" * 62,
        "1" * 70: "col_" + "1" * 59,
        None: None,
    }
    assert evaluate(spark, text.sanitize_name, cases) == cases


def test_sensor_key_is_stable_across_renames_and_distinct_per_number(spark):
    cases = {
        " COL_1_x\t": "col_1",
        "col_10_x": "col_10",
        "x_col_1": "x_col_1",
        "col_": "col_",
    }
    assert evaluate(spark, text.sensor_key, cases) == cases


def test_invalid_pattern_matches_nothing(spark):
    cases = {".*aire$": True, "^aire": False, "*aire*": False, "(": False, None: False}
    assert (
        evaluate(
            spark, lambda pattern: text.matches(lit("temp_del_aire"), pattern), cases
        )
        == cases
    )


def test_sensor_value(spark):
    limit = numbers.SENSOR_LIMIT
    cases = {
        "1,5": Decimal("1.5"),
        " +.5\t": Decimal("0.5"),
        "5.": 5,
        "-0.00000000000005": Decimal("-1e-13"),
        "0e50": 0,
        "1e-999999999": 0,
        "1e999999999999": limit,
        "-9999999999999.4": -limit,
        "9999999999999.99999999999995": limit,
        **dict.fromkeys(
            ["1.234,5", "NaN", "Infinity", "1d", "0x10", ".", "", "1 2", None]
        ),
    }
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert evaluate(spark, numbers.sensor_value, cases) == cases


def test_decimals_are_formatted_without_scientific_notation(spark):
    cases = {
        Decimal(0): "0,0000000000000",
        Decimal("-1e-13"): "-0,0000000000001",
        None: None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert evaluate(spark, numbers.comma_text, cases, numbers.SENSOR_TYPE) == cases


def test_ratio_rounds_half_up_and_handles_zero_denominator(spark):
    cases = {8: Decimal("0.13"), 3: Decimal("0.33"), 0: 0}
    assert (
        evaluate(
            spark,
            lambda denominator: numbers.ratio(lit(1), denominator, "decimal(5,2)"),
            cases,
            "int",
        )
        == cases
    )


def test_parses_iso_timestamps(spark):
    cases = {
        " 2024-03-10T2:30:01.5\t": at("2024-03-10 02:30:01.500"),
        "2024-02-29 00:00": at("2024-02-29 00:00"),
        **dict.fromkeys(
            ["2023-02-29 00:00", "2024-3-1 00:00", "2024-03-01 24:00", "2024-03-01"]
        ),
        **dict.fromkeys(
            ["2024-03-01 00:00Z", "2024-03-01 0:00:00.1234567", "0000-01-01 00:00"]
        ),
    }
    assert (
        evaluate(spark, lambda col: times.parse_logger_timestamp(col, "iso"), cases)
        == cases
    )


def test_parses_form_timestamps_as_day_first(spark):
    cases = {
        "5/3/2024 7:05": at("2024-03-05 07:05"),
        "3/13/2024 7:05": None,
        "5/3/2024": None,
    }
    assert evaluate(spark, times.form_time, cases) == cases


def test_cadence_label(spark):
    cases = {0: "0s", 59: "59s", 60: "1m", 89: "1m", 90: "2m", 150: "3m", None: "N/A"}
    assert evaluate(spark, times.cadence_label, cases, "bigint") == cases


def test_split_fields(spark):
    cases = {
        "a;;b,c;": ["a", "", "b,c", ""],
        '"a;b";"say ""x"";y";"";z': ["a;b", 'say "x";y', "", "z"],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
    }
    assert (
        evaluate(spark, lambda line: fields.split_fields(line, lit(";")), cases)
        == cases
    )
