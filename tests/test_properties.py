"""Random inputs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.text import CLEANING_PATTERN, clean_text, stop_words_with_fragments
from quarry.plans import weather

STOP = set(stop_words_with_fragments())
# Java's \s and \S are ASCII-only, as Python's are under re.ASCII.
PATTERN = re.compile(CLEANING_PATTERN, re.ASCII)


def clean_by_hand(text):
    blanked = PATTERN.sub(" ", ("" if text is None else text).lower()).strip(" ")
    return " ".join(w for w in blanked.split(" ") if w and w not in STOP)


pieces = st.sampled_from(["@ann", "@ann_b!", "http://x.example/a?b=1", "https:x", "http:", "Café",
                          "naïve", "DON'T", "didn't", "the", "Good", "day", "!!", "...", " ", "  ",
                          "\t", "é", "日本", "😀", "a1", "_", "&amp;", "I'm", "x@y"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=12).map("".join),
                  st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)),
                           max_size=40))


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=25))
def test_cleaning_matches_a_direct_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got == [clean_by_hand(v) for v in values]


FACTORS = {"A": 4.0, "B": 2.0, "C": 4.0 / 3.0, "E": 2.0}


def number(s):
    try:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", s):
            return None
        return float(s)
    except ValueError:
        return None


def parse_by_hand(value):
    if value.startswith("STN--"):
        return None
    toks = re.sub(" +", " ", value).split(" ")
    def get(i):
        return toks[i] if i < len(toks) else None
    mm = (get(2) or "")[4:6]
    month = int(mm) if re.fullmatch(r"[0-9]{2}", mm) else None
    temp = number(get(3) or "")
    p = get(19)
    if p is None or p == "":
        prcp = None
    elif p[-1].isdigit() and p[-1] in "0123456789":
        prcp = number(p)
    else:
        base = number(p[:-1])
        prcp = None if base is None else base * FACTORS.get(p[-1], 1.0)
    if temp is not None and abs(round(temp, 1)) >= 10**5:  # more digits than a temperature has
        temp = None
    if temp is None or month is None or prcp is None or prcp == 99.99:
        return None
    return (get(0), get(1), month, round(temp, 1), prcp)


tokens = st.sampled_from(["000123", "724017", "99999", "20230105", "2023XX05", "20231231", "50.0",
                          "-3.5", "abc", "0.30A", "0.30C", "99.99", "99.99G", "99.99A", "0.00",
                          "1.5Z", "", "999.9", "12"])


@st.composite
def lines(draw):
    if draw(st.integers(0, 9)) == 0:
        return "STN--- WBAN"
    n = draw(st.integers(1, 23))
    sep = draw(st.sampled_from([" ", "  ", "   "]))
    return sep.join(draw(tokens) for _ in range(n))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=1, max_size=30))
def test_reading_parser_matches_a_direct_statement(spark, values):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)],
                               "source string, line_no bigint, value string")
    got = {r.line_no: (r.usaf, r.wban, r.month, float(r.temp), r.prcp)
           for r in weather.parse_readings(df).collect()}
    want = {i: parse_by_hand(v) for i, v in enumerate(values) if parse_by_hand(v) is not None}
    assert got.keys() == want.keys()
    for i, row in want.items():
        assert got[i][:4] == row[:4] and abs(got[i][4] - row[4]) < 1e-12
