"""Text expressions against hand-derived cases and a plain-Python statement of the rules."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightlog.functions import text as T

COMMAND_CASES = [
    ("Send command 'SETUP' to ISS", "SETUP"),
    ("Received command: PRESET, buffer 3", "PRESET"),
    ("SETUP command done.", None),
    ("Forward command to DL", None),
    ("Waiting for command ...", None),
    ("command done", "done"),
    ("3 commands queued", None),
    ("Command START", None),
    ("command to DL, command STOP", None),
    ("command START.", "START."),
    ('command "STOP"', '"STOP"'),
    ("command WAIT", "WAIT"),
    ("last command", None),
    ("bad command:", None),
    (None, None),
]


def test_extract_command_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in COMMAND_CASES], "logtext string")
    got = [r[0] for r in df.select(T.extract_command(T.command_tokens("logtext"))).collect()]
    assert got == [c for _, c in COMMAND_CASES]


def test_command_tokens_example(spark):
    df = spark.createDataFrame([("Received command: SETUP",), ("  lead 'x':y,z\x1dw",)], "logtext string")
    got = [r[0] for r in df.select(T.command_tokens("logtext")).collect()]
    assert got == [["Received", "command", "SETUP"], ["lead", "x", "y", "z", "w"]]


EVENT_CASES = [
    (["LOG", "AT1", "", "", "Offset -3.25"], " LOG AT1   Offset -3.25", " LOG AT   Offset -."),
    (["KEY", "DL", "DET2.DIT", "10", ""], " KEY DL DET2.DIT 10 ", " KEY DL DET.DIT  "),
    (["LOG", "ISS", None, None, "x٣"], " LOG ISS   x٣", " LOG ISS   x٣"),
]


def test_event_text_cases(spark):
    rows = [tuple(f) for f, _, _ in EVENT_CASES]
    df = spark.createDataFrame(rows, "logtype string, system string, keywname string, keywvalue string, logtext string")
    got = df.select(T.event_text().alias("e")).select("e", T.strip_digits("e")).collect()
    assert [(r[0], r[1]) for r in got] == [(e, t) for _, e, t in EVENT_CASES]


def reference_words(text: str) -> list[str]:
    """The token rule written directly from its statement."""
    no_digits = re.sub(r"[0-9]", "", text)
    split = re.sub(r"([a-z])([A-Z])", r"\1 \2", no_digits)
    return re.findall(r"[a-z]+", split.lower())


def test_word_tokens_sample_line(spark):
    df = spark.createDataFrame([("issalignERR_EVT_TIMEOUT : timeout on axis 2",)], "t string")
    assert df.select(T.word_tokens(F.col("t"))).first()[0] == ["issalign", "err", "evt", "timeout", "timeout", "on", "axis"]


ALPHABET = st.sampled_from(list("aBzZ09 _-.é İKÉxY") + ["ſ", "ß", "٣"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=30))
def test_word_tokens_match_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(T.word_tokens(F.col("t"))).collect()]
    assert got == [reference_words(t) for t in texts]


def test_mentions_timeout(spark):
    df = spark.createDataFrame([("TimeOut",), ("ERR_EVT_TIMEOUT",), (None,), ("time out",)], "logtext string")
    assert [r[0] for r in df.select(T.mentions_timeout()).collect()] == [True, True, False, False]


@pytest.mark.parametrize("text", ["AT1 -3.25", "x٣ 9", ""])
def test_strip_digits_idempotent(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    once, twice = df.select(T.strip_digits("t").alias("a")).select("a", T.strip_digits("a")).first()
    assert once == twice
