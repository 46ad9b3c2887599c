"""Property checks of text functions against plain-Python definitions on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tunestar.functions import blank_to_null, int_text, truncate_utf8

_INT = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*$")

text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0x1FFFF), max_size=120
)


def _prefix(value: str, width: int) -> str:
    return value.encode()[:width].decode("utf-8", "ignore")


@settings(max_examples=25, deadline=None)
@given(st.lists(text, min_size=1, max_size=30), st.integers(min_value=4, max_value=40))
def test_truncate_matches_byte_prefix(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(truncate_utf8("v", width)).collect()]
    assert got == [_prefix(v, width) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(text, st.from_regex(r"\A ?[+-]?[0-9]{1,12} ?\Z")), min_size=1, max_size=30))
def test_int_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(int_text("v")).collect()]

    def expected(v):
        if not _INT.match(v):
            return None
        n = int(v.strip())
        return n if -(2**31) <= n < 2**31 else None

    assert got == [expected(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(text, st.sampled_from(["", " ", "\t", " a "])), min_size=1, max_size=30))
def test_blank_to_null_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(blank_to_null("v")).collect()]
    assert got == [v if re.search(r"[^ \t\n\x0b\f\r]", v) else None for v in values]
