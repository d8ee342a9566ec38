"""Message types against plain Python; the logs are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from nightlog.operators import message_types as mt

SCHEMA = "instrument string, period string, trace_id bigint, logtext string"


def merged(words):
    return tuple(w for i, w in enumerate(words) if w != mt.ANY or i == 0 or words[i - 1] != mt.ANY)


def plain_types(rows, least=5):
    form = lambda text: merged([mt.ANY if re.search("[0-9]", w) else w for w in re.split(r"[\s\x1c-\x1f]+", text) if w])
    texts = {(r[0], r[3]) for r in rows if r[3] is not None}
    others = defaultdict(set)
    for instrument, f in {(i, form(t)) for i, t in texts}:
        for k, w in enumerate(f):
            others[instrument, k, f[:k], f[k + 1:]].add(w)
    name = lambda i, f: " ".join(merged([mt.ANY if len(others[i, k, f[:k], f[k + 1:]]) >= least else w for k, w in enumerate(f)]))
    out = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            out[r[0], name(r[0], form(r[3]))].append(r)
    return {k: (len(v), len({r[3] for r in v}), len({r[1:3] for r in v})) for k, v in out.items()}


def found(spark, rows):
    uses = mt.traces_of_texts(spark.createDataFrame(rows, SCHEMA))
    types = mt.text_types(uses.select("instrument", "logtext").distinct())
    return {(r.instrument, r.message_type): (r.n, r.n_texts, r.n_traces) for r in mt.message_types(uses, types).collect()}


def test_known_templates_are_found(spark):
    modes = ["LOW", "HIGH", "fast", "slow", "off", "on"]
    rows = [("M", "1d", k, f"Mode {m} set on camera {k}") for k, m in enumerate(modes)]
    rows += [("M", "1d", 1, "Shutter open"), ("M", "1w", 1, "Shutter closed"), ("M", "1w", 1, "Shutter closed"), ("M", "1w", 1, " \t"), ("M", "1w", 1, None)]
    assert found(spark, rows) == {
        ("M", "Mode <*> set on camera <*>"): (6, 6, 6), ("M", "Shutter open"): (1, 1, 1), ("M", "Shutter closed"): (2, 1, 1), ("M", ""): (1, 1, 1)}


def test_equals_plain_search_whatever_the_partitions(spark):
    rng = random.Random(5)
    words = ["a", "b", "c", "d", "e", "f", "G", "x1", "22", "<*>", " ", "é,"]
    rows = [(rng.choice("MG"), rng.choice(["1d", "1w"]), rng.randint(0, 9), " ".join(rng.choice(words) for _ in range(rng.randint(0, 4)))) for _ in range(1500)]
    rows = [(i, p, t, x.replace(" ", "\t")) for i, p, t, x in rows] + [("M", "1d", 1, "long " * 3000 + str(k)) for k in range(3)]
    want = plain_types(rows)
    assert found(spark, rows) == want and any(mt.ANY in k[1].split(" ")[1:] for k in want)
    rng.shuffle(rows)
    assert found(spark, rows) == want


def test_texts_are_not_shuffled_to_find_their_types(spark):
    uses = spark.createDataFrame([("M", "1d", 1, "idle", 2)], "instrument string, period string, trace_id bigint, logtext string, n bigint")
    types = spark.createDataFrame([("M", "idle", "idle")], "instrument string, logtext string, message_type string")
    counts = mt.message_types(uses.hint("merge"), types.hint("merge"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*logtext", plan)
    assert [tuple(r) for r in counts.collect()] == [("M", "idle", 2, 1, 1)]


def test_texts_of_a_frequent_form_are_dealt_out(spark):
    """Else one task would read nearly all texts."""
    texts = spark.createDataFrame([("M", "x" * 300 + f" {k}") for k in range(4000)] + [("M", "idle")], "instrument string, logtext string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        types = mt.text_types(texts).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert Counter(r.message_type for r in types) == {"x" * 300 + " <*>": 4000, "idle": 1}
    assert max(Counter(r.task for r in types).values()) < 2000
