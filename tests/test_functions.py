import csv
import io
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, transform

from linkloom.functions.csv_text import split_csv_line, unquote
from linkloom.functions.hashing import hash_fraction, md5_bucket
from linkloom.functions.numbers import format_fixed_point, parse_number, utc_floor
from linkloom.functions.paths import folder_group, run_group
from linkloom.functions.ranks import base_rank
from linkloom.functions.triples import local_name, subject_of
from tests.brute_force import EDGE_CASE_NAMES, md5_mod
from tests.support import collect_by_key, rows_of, settings, table


def assert_function_output(spark, function, expected: dict, input_type: str = "string"):
    input_df = table(spark, [(value,) for value in expected], f"x {input_type}")
    assert collect_by_key(input_df.select("x", function(col("x")))) == expected


@pytest.mark.parametrize("buckets", [1, 7, 10, 100, 2**31 - 1])
def test_md5_bucket_uses_all_128_bits(spark, buckets):
    keys = ["", *EDGE_CASE_NAMES, *(f"http://example.org/r/P{i}" for i in range(200))]
    assert_function_output(
        spark,
        lambda key: md5_bucket(key, buckets),
        {key: md5_mod(key, buckets) for key in keys},
    )


def test_md5_bucket_rejects_invalid_bucket_count(spark):
    with pytest.raises(ValueError):
        md5_bucket("key", 0)


def test_hash_fraction_covers_unit_interval(spark):
    fraction = hash_fraction("id")
    low, mean, high = (
        spark.range(20_000).agg(F.min(fraction), avg(fraction), F.max(fraction)).first()
    )
    assert 0 <= low < 0.001 and 0.49 < mean < 0.51 and 0.999 < high < 1


def test_local_name(spark):
    assert_function_output(
        spark,
        local_name,
        {"x/AC/DC": "DC", "x/B/": "", "plain": "plain", "x/%20é": "%20é"},
    )


def test_subject_of(spark):
    cases = {"<a> <p>": "a", "<<a>>\t<p>": "a", "<> <p>": "", " <a>": None}
    assert_function_output(spark, subject_of, cases | {"<a>\xa0<p>": "a>\xa0<p"})


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1": 1.0, "-1.": -1.0, "+.5": 0.5, "3.0E+01": 30.0, "0047": 47.0}
    padded_inputs = [" 1", "1 ", "1\N{LINE SEPARATOR}"]
    invalid_inputs = [
        *padded_inputs,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "n/a",
        "٣",
    ]
    assert_function_output(
        spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_fixed_point_rounds_half_up_ignoring_float_error(spark):
    cases = {
        0.125: "0.13",
        2.6749999999999: "2.68",
        -0.001: "0.00",
        1e12: "1000000000000.00",
    }
    assert_function_output(
        spark,
        lambda value: format_fixed_point(value, 2),
        cases | {None: None},
        "double",
    )


def test_run_group_strips_one_digit(spark):
    cases = {
        "a.b/m_df1.json": "m_df",
        "run10.json": "run1",
        "top.csv": "top",
        "7.csv": "",
    }
    assert_function_output(spark, run_group, cases | {"v1.2.json": "v1."})


def test_folder_group_matches_only_metadata_and_full_rankings(spark):
    cases = {
        "out/fast/run_1/metadata.json/part-0.json": "fast",
        "out/fast/run_1/ranks/part-0.csv": "fast",
        "out/fast/run_1/top100/part-0.csv": None,
    }
    assert_function_output(spark, folder_group, cases)


def test_csv_parsing_round_trips_csv_writer_output(spark):
    records = [(name, "", "1") for name in EDGE_CASE_NAMES] + [
        ('"', '","', "\\"),
        ('",' * 30_000, ""),
    ]
    expected = {}
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for record in records:
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
            expected[buffer.getvalue()] = record
    assert_function_output(
        spark, lambda line: transform(split_csv_line(line), unquote), expected
    )


def test_utc_floor_ignores_session_time_zone(spark):
    timestamps_df = table(
        spark, [(datetime(2025, 3, 3, 10, 59, 59, 999999, UTC),)], "at timestamp"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        hours = rows_of(timestamps_df.select(utc_floor("at", timedelta(hours=1))))
    assert hours == [(datetime(2025, 3, 3, 10),)]


def test_base_rank_is_exact_and_validates_damping():
    assert base_rank(0.85) == 0.15
    with pytest.raises(ValueError):
        base_rank(1.0)
