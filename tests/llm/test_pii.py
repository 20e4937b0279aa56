"""Pseudonyms: validity, links between documents and the way back.  All personal data is made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import pii
from strata.llm.queries import private_data

KEY = b"test key"
PRIVATE = {
    "mail": "jane.Doe42@mail.example.com",
    "card": "4111 1111 1111 1111",
    "phone": "+1 (415) 555-0134",
    "social": "123-45-6789",
    "address": "192.168.10.7",
    "account": "DE89 3704 0044 0532 0130 00",
    "date": "1984-02-29",
}
CLEAN = "Version 4.0. costs 1234 or 4111111111111112, see 1.2.3 and 999.1.1.1, 2023-02-30, a@b, 000-12-3456!"


def test_each_form_changes_and_stays_valid():
    for name, value in PRIVATE.items():
        new, counts = pii.with_pseudonyms(f"é {value}, x", KEY)
        inner = new[2:-3]
        assert counts == {name: 1} and inner != value, name
        assert re.sub("[0-9]+", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", inner))) == re.sub("[0-9]+", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))
        assert pii.FORMS[name][1](inner) is not None
        assert pii.with_pseudonyms(new, KEY, back=True)[0] == f"é {value}, x"


def test_values_between_other_numbers():
    for text in ("12 4111111111111111 30 x", "1 22 333 4111 1111 1111 1111 5", "DE89 3704 0044 0532 0130 00 1984", "4111111111111111 4012888888881881"):
        new, counts = pii.with_pseudonyms(text, KEY)
        assert sum(counts.values()) == 1 + text.startswith("4")
        assert new.split()[0] == text.split()[0] or text[0] in "D4"
        assert pii.with_pseudonyms(new, KEY, back=True)[0] == text


def test_text_without_valid_values_stays():
    assert pii.with_pseudonyms(CLEAN, KEY) == (CLEAN, {})


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 10**20), st.data())
def test_permutation_goes_back(size, data):
    value = data.draw(st.integers(0, size - 1))
    new = pii.permuted(value, size, KEY, "x")
    assert 0 <= new < size and pii.permuted(new, size, KEY, "x", back=True) == value


def test_small_ranges_are_permuted():
    assert sorted(pii.permuted(i, 100, KEY, "x") for i in range(100)) == list(range(100))


@settings(max_examples=100, deadline=None)
@given(st.dates(min_value=pii.dt.date(1900, 1, 1), max_value=pii.dt.date(2099, 12, 31)), st.sampled_from(["%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%Y/%m/%d"]))
def test_dates_go_back(day, shape):
    text = day.strftime(shape)
    assert pii.with_pseudonyms(pii.with_pseudonyms(text, KEY)[0], KEY, back=True)[0] == text


def test_written_forms_of_dates_and_national_phones():
    dates = ["3/14/1985", "1.2.1990", "1.12.1990", "11.2.1990", "2024-3-5"]
    french, german = ["06 12 34 56 78", "0612345678", "06.12.34.56.78"], ["030 12345678", "(030) 123456", "0171/1234567", "0171 123 45 67"]
    british, spanish = ["020 7946 0958", "07700 900123", "0121 496 0123"], ["612 345 678", "912 34 56 78", "91 234 56 78"]
    for value in dates + french + german + british + spanish:
        new, counts = pii.with_pseudonyms(f"on {value}, x", KEY)
        assert sum(counts.values()) == 1 and value not in new, value
        assert re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", f"on {value}, x")
        assert pii.with_pseudonyms(new, KEY, back=True)[0] == f"on {value}, x"
    for clean in ("1 612 345 678", "0.0612345678", "cf0411590525cf", "13/32/1985", "007 2012"):
        assert pii.with_pseudonyms(clean, KEY) == (clean, {})


def test_one_pseudonym_however_a_value_is_written():
    phones = ["+33612345678", "+33 612345678", "+33 6 12 34 56 78", "+33 6.12.34.56.78"]
    us = ["+1 415 555 0134", "+14155550134", "+1 (415) 555-0134", "(415) 555-0134"]
    portuguese = ["+351 912 345 678", "+351912345678"]
    for group, code in ((phones, "33"), (us, "1"), (portuguese, "351")):
        new = [pii.with_pseudonyms(value, KEY)[0] for value in group]
        assert len({pii.digits_of(text)[-9:] for text in new}) == 1 and not set(new) & set(group)
        assert all(text[0] != "+" or text[1:].startswith(code) for text in new)
        assert [pii.with_pseudonyms(text, KEY, back=True)[0] for text in new] == group
    for group in (["5.3.2024", "05.03.2024", "2024-03-05", "05/3/2024"], ["3/14/1985", "14.03.1985", "1985-3-14"], ["11.12.2001", "2001/12/11"]):
        new = [pii.with_pseudonyms(value, KEY)[0] for value in group]
        assert len({frozenset(map(int, re.split("[-./]", text))) for text in new}) == 1 and not set(new) & set(group)
        assert [pii.with_pseudonyms(text, KEY, back=True)[0] for text in new] == group


def test_documents(spark):
    rows = [(1, " ".join(PRIVATE.values()), "t"), (2, f"again {PRIVATE['card']}", "t"), (3, None, "t"), (4, "", "t"), (None, CLEAN, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    new = pii.pseudonymised(docs, KEY)
    assert new.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in new.collect()}
    assert not any(value in found[1] for value in PRIVATE.values())
    assert found[2].removeprefix("again ") in found[1]
    assert (found[3], found[4], found[None]) == (None, "", CLEAN)
    assert sorted(map(str, pii.pseudonymised(new, KEY, back=True).collect())) == sorted(map(str, docs.collect()))
    assert pii.pseudonymised(docs.limit(0), KEY).count() == 0


def test_unset_key_is_drawn_anew_for_each_call(spark, tmp_path):
    # made-up card number with a valid check digit
    rows = [(1, "pay 4111 1111 1111 1111"), (2, "pay 4111 1111 1111 1111"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    first, second = ({r["doc_id"]: r["text"] for r in private_data(spark, str(tmp_path)).collect()} for _ in range(2))
    assert first[1] == first[2] != rows[0][1] and first[3] is None
    assert first[1] != second[1]
