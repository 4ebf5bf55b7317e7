"""Tests comparing column expressions against plain Python. IDs and malformed text are synthetic."""

import csv
import io
import random
import unicodedata
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import transform

from firmscope.functions.fields import (
    split_csv_line,
    parse_date,
    parse_money,
    unquoted,
    to_utc_date,
)
from firmscope.functions.identifiers import valid_id
from firmscope.functions.text import fold, normalize_string, has_text
from tests.support import collect_by_key, make_timestamp


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, texts):
        df = spark.createDataFrame(
            pa.table({"text": pa.array(set(texts), pa.string())})
        )
        return collect_by_key(
            df.withColumn("result", column_fn("text")), "text", "result"
        )

    return evaluate_expression


def test_valid_id_requires_exactly_fourteen_ascii_digits(evaluate):
    rng = random.Random(1)
    alphabet = "0123456789" * 3 + "./- '\nx５٣"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(12, 21))) for _ in range(3000)
    ]
    texts += ["00.000.001/0001-01", "00000001000101", "00000001000101\n", ""]
    cleaned = {
        text: "".join(char for char in text if char in "0123456789") for text in texts
    }
    expected = {
        text: digits if len(digits) == 14 else None for text, digits in cleaned.items()
    }
    assert evaluate(valid_id, [*texts, None]) == {**expected, None: None}


def test_normalization_only_lowercases_strips_accents_and_trims(evaluate):
    expected = {
        None: "",
        "\t AÇÃO  Ltda.\N{NO-BREAK SPACE}": "acao  ltda.",
        "Ac\N{COMBINING CEDILLA}o": "aco",
        "1ª O\N{LATIN SMALL LIGATURE FI}cina Nº 2": "1a oficina no 2",
        "ＡＢＣ™": "abctm",
        "Øl ß": "øl ß",
    }
    assert evaluate(fold, expected) == expected


def test_normalization_matches_python_implementation_and_is_idempotent(evaluate):
    # Use characters that have been in Unicode long enough for Java and Python to agree on them.
    old = unicodedata.ucd_3_2_0.category
    new = unicodedata.category
    stable_chars = (
        c for c in map(chr, range(0x10000)) if old(c) == new(c) and old(c)[0] != "C"
    )
    texts = [f"{char}x{char}" for char in stable_chars]
    normalized = evaluate(fold, texts)
    assert normalized == {text: normalize_string(text) for text in texts}
    assert all(
        text == result for text, result in evaluate(fold, normalized.values()).items()
    )


def test_has_text_treats_unicode_whitespace_as_blank(evaluate):
    expected = {None: False, "": False, " \t\n\N{EM SPACE}": False, " - ": True}
    assert evaluate(has_text, expected) == expected


def test_parse_money_requires_unsigned_amount_with_decimal_comma_and_cents(evaluate):
    valid = {"1500,00": Decimal(1500), "9" * 16 + ",99": Decimal("9" * 16 + ".99")}
    invalid = [
        None,
        "",
        "n/d",
        "-1,00",
        "R$ 1,00",
        "1.00",
        "1,0",
        ",00",
        "1,00\n",
        "1" * 17 + ",00",
    ]
    assert evaluate(parse_money, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_parse_date_returns_null_for_invalid_dates(evaluate):
    valid = {"20240229": date(2024, 2, 29), "15821010": date(1582, 10, 10)}
    invalid = [
        None,
        "00000000",
        "00000101",
        "20230229",
        "20261301",
        "202604",
        "2026-04-01",
    ]
    assert evaluate(parse_date, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_to_utc_date_ignores_session_time_zone(table, configure):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    filings = table("filings", {"filed_at": make_timestamp(hours=1)})
    assert filings.select(to_utc_date("filed_at")).first()[0] == date(2026, 4, 1)


@pytest.mark.parametrize("delimiter", ";,")
def test_csv_parsing_round_trips_csv_writer_output(evaluate, delimiter):
    rng = random.Random(2)
    records = [['a"b' * 20_000, "end"]]
    for _ in range(500):
        sizes = rng.choices(range(5), k=rng.randrange(1, 5))
        records.append(["".join(rng.choices('a ;,"\\é', k=size)) for size in sizes])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records))
    parsed = evaluate(
        lambda line: transform(split_csv_line(line, delimiter), unquoted), expected
    )
    assert parsed == expected
