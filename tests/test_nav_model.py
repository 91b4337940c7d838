"""The NAV cleaner and reject quarantine against a plain-Python model.

Inputs are generated: small sets of made-up price rows mixing valid rows
with padded, impossible and malformed dates, missing, NaN, zero and
negative prices, exact repeats and ties on load time.
"""

import datetime as dt
import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundlake.operators import cleaning

DATE_TEXTS = [
    "2024-01-01", "2024-01-02", "2024-01-04", "2024-01-09", " 2024-01-03 ", "2024-01-05\t",
    "2024-02-30", "2024-1-5", "05/01/2024", "bad", "", None,
]
PRICES = [None, float("nan"), 0.0, -1.0, 1.5, 2.0, 3.25]
LOADS = [dt.datetime(2024, 3, 1, h) for h in (0, 1, 2)]
ROW = st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from(DATE_TEXTS), st.sampled_from(PRICES), st.sampled_from(LOADS))


def _day(text):
    if text is None:
        return None
    s = text.strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _valid(row):
    _, text, nav, _ = row
    return _day(text) is not None and nav is not None and not math.isnan(nav) and nav > 0


def model(rows):
    winners = {}
    for row in filter(_valid, rows):
        code, text, nav, loaded = row
        key = (code, _day(text))
        if key not in winners or (loaded, nav) > winners[key]:
            winners[key] = (loaded, nav)
    filled = {}
    for code in {c for c, _ in winners}:
        days = sorted(d for c, d in winners if c == code)
        day, price = days[0], None
        while day <= days[-1]:
            if (code, day) in winners:
                price = winners[(code, day)][1]
            filled[(code, day)] = price
            day += dt.timedelta(days=1)
    return winners, filled


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25))
def test_cleaner_and_rejects_match_model(spark, rows):
    raw = spark.createDataFrame(rows, "amfi_code bigint, nav_date string, nav double, ingested_at timestamp")
    winners, filled = model(rows)
    got = {(r.amfi_code, r.nav_date): r.nav for r in cleaning.clean_nav_history(raw).collect()}
    assert got == filled
    rejects = cleaning.nav_rejects(raw).collect()
    assert len(rejects) + len(winners) == len(rows)
    expected = Counter()
    for row in rows:
        if _day(row[1]) is None:
            expected["bad_date"] += 1
        elif not _valid(row):
            expected["bad_nav"] += 1
    expected["superseded"] = len(rows) - sum(expected.values()) - len(winners)
    assert Counter(r.reason for r in rejects) == +expected
