"""Tests comparing tax regime periods against a sequential scan of each ID's filings."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from firmscope.domain import MEI, NORMAL
from firmscope.operators.history import tax_regime_history
from tests.support import make_timestamp, make_id


def compute_expected_history(filings):
    regimes = {
        (f["cnpj"], f["filed_at"]): MEI if f["opcao_mei"] else NORMAL for f in filings
    }
    for cnpj, history in groupby(sorted(regimes), key=lambda event: event[0]):
        runs = [
            (regime, [ts for _, ts in run])
            for regime, run in groupby(history, regimes.get)
        ]
        end_times = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        for (regime, timestamps), end_time in zip(runs, end_times):
            yield cnpj, timestamps[0], end_time, regime, len(timestamps)


@pytest.mark.parametrize("minutes", [1, 20, 100_000])
def test_periods_are_independent_of_time_bucket_size(table, minutes):
    rng = random.Random(4)
    filings = [
        {
            "filing_id": filing_id,
            "cnpj": make_id(rng.choice([0, rng.randrange(30)])),
            "filed_at": make_timestamp(minutes=rng.randrange(600)),
            "opcao_mei": rng.choice([True, False, False, None]),
        }
        for filing_id in range(600)
    ]
    periods = tax_regime_history(
        table("filings", *filings, *filings), timedelta(minutes=minutes)
    )
    actual = [tuple(row.values()) for row in periods.toArrow().to_pylist()]
    assert sorted(actual) == list(compute_expected_history(filings))
