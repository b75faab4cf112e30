"""Property tests: each example is a batch of generated values checked in one Spark job."""

import collections
import math
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from millrace.operators import records
from millrace.operators import text as text_ops

# Characters that stress the tokenizer and case rules: letters in several scripts,
# capital sigma and dotted I, modifier letters, digits and separators.
ALPHABET = "aZéÉΣσςΑİıʰǅ'_-9²½ \t,.́ß"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60))
def test_tokens_match_python(spark, lines):
    expected = collections.Counter(t.lower() for line in lines for t in regex.findall(r"[\p{L}\p{N}_']+", line))
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    got = {r.word: r.n for r in text_ops.all_word_counts(df).collect()}
    assert got == dict(expected)


_FIELD = re.compile(r"[ \t\r\n]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\r\n]*")


def _python_rule(line, dim):
    """The keyed-line rule written out in plain Python."""
    if line.strip(" \t\r\n") == "":
        return "empty"
    if line.count(":") != 1:
        return "colon"
    key, payload = line.split(":")
    key = key.strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?[0-9]+", key) or not -(2**63) <= int(key) < 2**63:
        return "key"
    fields = payload.split(",")
    if len(fields) != dim:
        return "width"
    if not all(_FIELD.fullmatch(f) and math.isfinite(float(f)) and abs(float(f)) < 3.4028235677973366e38 for f in fields):
        return "number"
    return None


field = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,3}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    st.sampled_from(["", " ", "x", "NaN", "inf", "1..0", ".5", "5.", " 0.5 ", "1e999", "0x1f", "1_0", "١"]),
)
line = st.one_of(
    st.builds(lambda k, fs: f"{k}:{','.join(fs)}", st.sampled_from(["7", " 12 ", "-3", "+0", "k", "", "1.0", "99999999999999999999"]),
              st.lists(field, min_size=2, max_size=4)),
    st.text(alphabet="0123:, .x\t", max_size=12),
)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=80))
def test_keyed_lines_follow_the_rule(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    got = {r.line_no: r.reason for r in records.check_keyed_lines(df, 3).collect()}
    assert got == {i: _python_rule(v, 3) for i, v in enumerate(lines)}


text_or_null = st.one_of(st.none(), st.text(max_size=30))
staff_row = st.tuples(st.integers(-(2**63), 2**63 - 1), text_or_null, text_or_null, text_or_null,
                      st.integers(-(10**12), 4 * 10**12))
