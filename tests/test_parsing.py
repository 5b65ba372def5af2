"""Column expressions on small, hand-made values (including malformed ones)."""

import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from aeromov.functions import formatting as X
from aeromov.functions import parsing as P


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_fields_plain_quoted_and_empty(spark):
    lines = [
        "a;b;c",
        "a;;c;",
        "",
        'x;"Vuelos; Sur ""Uno""";z',
        '"";b',
        'ab"c;d',
    ]
    got = one_column(spark, lines, P.split_fields)
    assert got == [
        ["a", "b", "c"],
        ["a", "", "c", ""],
        [""],
        ["x", 'Vuelos; Sur "Uno"', "z"],
        ["", "b"],
        ['ab"c', "d"],
    ]
    counts = one_column(spark, lines, P.field_count)
    assert counts == [3, 4, 1, 3, 2, 2]


def test_missing_tokens_become_null_and_other_text_stays(spark):
    values = ["NA", "nan", "#N/A N/A", "", " NA", "na", "Despegue ", "-1.#QNAN"]
    assert one_column(spark, values, P.null_if_missing) == [None, None, None, None, " NA", "na", "Despegue ", None]


def test_header_names_normalize_padding_and_spaces(spark):
    got = one_column(spark, [" Fecha UTC ;Hora UTC;PAX ;Aerolínea Nombre"], P.header_names)
    assert got == [["Fecha_UTC", "Hora_UTC", "PAX", "Aerolínea_Nombre"]]


def test_day_first_dates(spark):
    values = ["01/12/2018", "1/2/2019", "29/02/2024", "29/02/2023", "31/02/2023", "00/01/2022",
              "15/13/2019", "2021-03-14", "s/f", "01/12/20189", "1/1/0000", None]
    got = one_column(spark, values, P.parse_day_first)
    assert got == [dt.date(2018, 12, 1), dt.date(2019, 2, 1), dt.date(2024, 2, 29), None, None, None,
                   None, None, None, None, None, None]


def test_a_dates_text_is_evaluated_once(spark):
    for parse in (P.parse_day_first, P.parse_month_first):
        assert str(parse(F.col("date_text"))).count("date_text") == 1


def test_decimal_and_integer_coercion(spark):
    pax = one_column(spark, [" 12", "1e2", "12,5", "inf", "12d", "37.5", "-3", ".5", "1.", "NaN", "x"],
                     P.coerce_decimal)
    assert pax == [12.0, 100.0, None, None, None, 37.5, -3.0, 0.5, 1.0, None, None]
    passengers = one_column(spark, ["12", "s/d", "+3", " 12", "99999999999999999999", "1.0"], P.coerce_integer)
    assert passengers == [12, None, 3, None, None, None]


def test_rounding_and_texts(spark):
    values = [1.015, 20.125, 2.675, 0.125, -0.125]
    expected = [float(np.rint(v * 100) / 100) for v in values]
    assert one_column(spark, values + [None], X.round2, "double") == expected + [None]
    assert expected[:2] == [1.01, 20.12]
    assert one_column(spark, [1.015, 20.125, 2.675], X.format_two_decimals, "double") == ["1.01", "20.12", "2.67"]
    assert one_column(spark, [1234.0, 1234.5, 0.1 + 0.2, 1234567.25], X.format_total, "double") == [
        "1,234.0", "1,234.5", "0.30000000000000004", "1,234,567.25"]
    assert one_column(spark, [490.0, -5.0, 12.5], X.shortest_decimal, "double") == ["490.0", "-5.0", "12.5"]


def test_quotes_and_line_ends_in_fields(spark):
    split = lambda line: spark.range(1).select(P.split_fields(F.lit(line)).alias("f")).first()["f"]
    assert split('x;"Aero" Sur;z') == ["x", "Aero Sur", "z"]
    assert split('x;ab"c;d"e;z') == ["x", 'ab"c;d"e', "z"]
    assert split('"a;""b""";;"') == ['a;"b"', "", '"']
    value = lambda column: spark.range(1).select(column.alias("v")).first()["v"]
    assert value(P.parse_day_first(F.lit("1/2/2024\r"))) is None
    assert value(P.coerce_integer(F.lit("12\r"))) is None
    assert value(P.coerce_decimal(F.lit("1e999"))) is None
