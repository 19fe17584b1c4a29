from hypothesis import given
from hypothesis import strategies as st

from rooftree.functions.text import (
    fix_inner_quotes,
    placeholder_to_null,
    strip_non_ascii,
    trim_whitespace,
)
from tests.builders import evaluate_expression


@given(
    st.lists(
        st.text(" \t\n\r\x0b\x1c\x1f\x85\u00a0\u2003\u3000\u200bab😀"), min_size=20
    )
)
def test_trim_whitespace_matches_python_strip(spark, texts):
    assert evaluate_expression(spark, "string", texts, trim_whitespace("value")) == [
        text.strip() for text in texts
    ]


def test_trim_whitespace_preserves_long_internal_whitespace(spark):
    text = "a" + " " * 500_000 + "b"
    assert evaluate_expression(
        spark, "string", [f" {text} ", None], trim_whitespace("value")
    ) == [text, None]


def test_only_quotes_between_word_characters_become_apostrophes(spark):
    texts = ['it"s', 'a"b"c', 'say "hi"', 'ā"5', 'a""b', None]
    expected = ["it's", "a'b'c", 'say "hi"', "ā'5", 'a""b', None]
    assert (
        evaluate_expression(spark, "string", texts, fix_inner_quotes("value"))
        == expected
    )


def test_placeholder_to_null_only_replaces_single_dash(spark):
    assert evaluate_expression(
        spark, "string", ["-", " -", "a-b", ""], placeholder_to_null("value")
    ) == [None, " -", "a-b", ""]


def test_strips_non_ascii_characters(spark):
    assert evaluate_expression(
        spark, "string", ["4.55▲", "Crédit 😀", None], strip_non_ascii("value")
    ) == ["4.55", "Crdit ", None]
