"""Column rules against plain-Python versions of the same rules on random inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import parse_int_date, repaired_measures, sentence_case, strip_prefix
from tests.rules import python_int_date, python_measures

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


int_dates = st.one_of(
    st.none(),
    st.integers(-99999999, 99999999),
    st.builds(lambda y, m, d: y * 10000 + m * 100 + d, st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)),
)
small = st.one_of(st.none(), st.integers(-500, 500))


@SETTINGS
@given(st.lists(int_dates, min_size=1, max_size=200))
def test_int_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    assert [r[0] for r in df.select(parse_int_date("v")).collect()] == [python_int_date(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(small, small, small), min_size=1, max_size=200))
def test_measures_match_python(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p int")
    m = repaired_measures("a", "q", "p")
    assert [tuple(r) for r in df.select(m["a"], m["q"], m["p"]).collect()] == [python_measures(*r) for r in rows]


text = st.one_of(st.none(), st.text(alphabet=" aBcNnAaSs\t é-", max_size=12))


@SETTINGS
@given(st.lists(text, min_size=1, max_size=100))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(sentence_case("v"), strip_prefix("v", "NAS")).collect()

    def sentence(v):
        if v is None:
            return None
        t = v.strip(" ")
        return t[:1].upper() + t[1:].lower()

    def strip(v):
        if v is None:
            return None
        return v[3:] if v.upper().startswith("NAS") else v

    assert [tuple(r) for r in got] == [(sentence(v), strip(v)) for v in values]
