"""Finding secrets in text: known forms, and tokens that look random.

Known forms are found by patterns. Other secrets are recognised by a battery of
randomness tests on every long token: how evenly it uses the alphabet of its encoding
(chi-squared), how often it changes between letters, digits and cases (runs), and how
neighbouring characters depend on each other (serial correlation). Each test gives the
number of standard deviations from a random string; their squares add up to a distance.

Ordinary text makes some tokens look random, short ones more often than long ones. To
control that, every token is paired with a decoy of the same length, cut from the plain
words of the same document. In each encoding and band of lengths, the share of decoys
under a distance estimates the share of false findings, and tokens are reported up to
the largest distance where that share stays under a bound. Bands with few likely secrets are
judged together with their neighbours.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlog.llm.tables import stored
from nightlog.operators.partitioning import spread

#: Known forms, in the order in which equal starts are listed: name, pattern, capture
#: group whose length counts, least length.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
)
RANDOM = "random"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

BIN = 0.25
BINS = 200


SPANS = "array<struct<start:int,end:int,value:string>>"

#: Alphabet size and the shares of digits, lower case, upper case and signs in it.
ENCODINGS = {"hex": (16, (10 / 16, 6 / 16, 0, 0)), "base32": (32, (6 / 32, 0, 26 / 32, 0)),
             "alphanumeric": (62, (10 / 62, 26 / 62, 26 / 62, 0)), "base64": (64, (10 / 64, 26 / 64, 26 / 64, 2 / 64))}


#: Items that a running value is carried over at once.
STRIDE = 64


def running(items: Column, add) -> Column:
    """For each of ``items`` what ``add(value, item)`` has made of 0 over the items before it.

    Growing an array copies it each time, so this is done by strides: first over what whole
    strides add up to, then inside each. A text with very many matches takes time in
    proportion to them.
    """
    def grown(values: Column, start: Column, step) -> Column:
        return F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x))))

    zero = F.lit(0).cast("int")
    first = F.sequence(zero, F.greatest(F.size(items) - 1, zero), F.lit(STRIDE))
    stride = lambda at: F.slice(items, at + 1, F.lit(STRIDE))
    starts = grown(first, zero, lambda value, at: F.aggregate(stride(at), value, add))
    parts = F.zip_with(first, F.slice(starts, 1, F.size(first)), lambda at, start: F.slice(grown(stride(at), start, add), 1, F.size(stride(at))))
    return F.flatten(parts)


def with_matches(df: DataFrame, name: str, pattern: str, group: int = 0) -> DataFrame:
    """``df`` plus column ``name``: all matches of ``pattern`` in ``text`` as structs of
    ``start``, ``end`` (code points, from 0) and ``value``, the text of ``group``.

    The pieces between matches and the matches themselves have known lengths; their running
    sum gives the positions. Each step is a column of its own, so that no expression is
    evaluated twice.
    """
    text = F.col("text")
    df = df.withColumn("_whole", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn("_value", F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.col("_whole"))
    df = df.withColumn("_gap", F.when(F.size("_whole") > 0, F.transform(F.split(text, pattern, -1), F.length)))

    df = df.withColumn("_items", F.slice(F.arrays_zip("_whole", "_value", "_gap"), 1, F.size("_whole")))
    df = df.withColumn("_before", F.when(F.size("_whole") > 0, running(
        F.col("_items"), lambda at, item: at + item["_gap"] + F.length(item["_whole"]))))

    def span(item: Column, before: Column) -> Column:
        start = before + item["_gap"]
        return F.struct(start.alias("start"), (start + F.length(item["_whole"])).alias("end"), item["_value"].alias("value"))

    found = F.when(F.size("_whole") > 0, F.zip_with("_items", "_before", span)).otherwise(F.array().cast(SPANS))
    return df.withColumn(name, found).drop("_whole", "_value", "_gap", "_items", "_before")


def with_separate(df: DataFrame, name: str, known: str) -> DataFrame:
    """``df`` whose spans ``name``, which do not overlap each other, keep only those apart from all
    spans of ``known``. In order of their starts, a span need only be compared with the furthest
    end before it and with the start that follows."""
    mixed = F.array_sort(F.concat(
        F.transform(known, lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), F.lit(-1).alias("place"))),
        F.transform(name, lambda m, i: F.struct(m["start"].alias("start"), m["end"].alias("end"), i.alias("place")))))
    df = df.withColumn("_mixed", F.when((F.size(name) > 0) & (F.size(known) > 0), mixed))
    df = df.withColumn("_reached", running(F.col("_mixed"), lambda end, s: F.greatest(end, F.when(s["place"] < 0, s["end"]))))
    following = F.slice("_mixed", 2, F.size("_mixed"))
    df = df.withColumn("_apart", F.transform(F.filter(F.arrays_zip(
        F.col("_mixed").alias("s"), F.col("_reached").alias("reached"), following.alias("next")), lambda z: (z["s"]["place"] >= 0) & (
        z["reached"] <= z["s"]["start"]) & F.coalesce((z["next"]["place"] >= 0) | (z["next"]["start"] >= z["s"]["end"]), F.lit(True))),
        lambda z: F.get(name, z["s"]["place"])))
    return df.withColumn(name, F.coalesce("_apart", name)).drop("_mixed", "_reached", "_apart")


def encoding(token: Column) -> Column:
    return (F.when(token.rlike("^[0-9a-fA-F]+$"), "hex").when(token.rlike("^[A-Z2-7]+=*$"), "base32")
            .when(token.rlike("^[A-Za-z0-9]+$"), "alphanumeric").otherwise("base64"))


def by_encoding(kind: Column, value) -> Column:
    """``value(size, shares)`` of the encoding that ``kind`` names."""
    chosen = F.lit(None)
    for name, (size, shares) in ENCODINGS.items():
        chosen = F.when(kind == name, value(size, shares)).otherwise(chosen)
    return chosen


def distance(token: Column, kind: Column) -> Column:
    """Squared standard deviations of ``token`` from a random string of its encoding, summed
    over the tests of uniformity, runs and serial correlation."""
    n = F.length(token).cast("double")
    letters = F.split(token, "(?!^)")
    total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, b: a + b)

    squares = total(F.transform(F.array_distinct(letters), lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))))
    size = by_encoding(kind, lambda size, _: F.lit(float(size)))
    uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))

    classes = token
    for pattern, sign in (("[0-9]", "0"), ("[a-z]", "a"), ("[A-Z]", "A"), ("[^0aA]", "-")):
        classes = F.regexp_replace(classes, pattern, sign)
    changes = F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) - 1
    change = by_encoding(kind, lambda _, shares: F.lit(1 - sum(p * p for p in shares)))
    runs = (changes - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))

    codes = F.transform(letters, lambda c: F.ascii(c).cast("double"))
    mean = total(codes) / n
    # The sums around the mean follow from plain ones: a mean inside a function over the
    # letters would be computed again for each of them.
    spread_ = total(F.transform(codes, lambda c: c * c)) - n * mean * mean
    products = total(F.zip_with(F.slice(codes, 1, F.length(token) - 1), F.slice(codes, 2, F.length(token) - 1), lambda a, b: a * b))
    ends = F.ascii(token) + F.ascii(F.right(token, F.lit(1)))
    products = products - mean * (2 * n * mean - ends) + (n - 1) * mean * mean
    serial = F.when(spread_ > 0.5, products / spread_ * F.sqrt(n)).otherwise(F.sqrt(n))
    return uniform * uniform + runs * runs + serial * serial


def tested(tokens: Column, words: Column) -> Column:
    """Each long token with its encoding, band of lengths, distance and its decoy's distance."""

    def test(token: Column, k: Column) -> Column:
        value = F.rtrim(token["value"], F.lit("="))
        kind = encoding(token["value"])
        room = F.length(words) - F.length(value)
        plain = F.substring(words, F.pmod(k * 31, F.greatest(room, F.lit(1))) + 1, F.length(value))
        decoy = F.when(kind == "hex", F.translate(F.lower(plain), "ghijklmnopqrstuvwxyz", "0123456789abcdef0123")).when(
            kind == "base32", F.upper(plain)).otherwise(plain)
        return F.struct(token["start"].alias("start"), token["end"].alias("end"), kind.alias("encoding"),
                        F.floor(F.log2(F.length(value).cast("double"))).cast("int").alias("band"),
                        distance(value, kind).alias("distance"),
                        F.when(room >= 0, distance(decoy, kind)).alias("decoy"))

    return F.transform(tokens, test)


def limits(scanned: DataFrame, false_share: float, most: float) -> dict[tuple[str, int], float]:
    """For each encoding and band of lengths the largest distance, ``most`` at most, up to
    which decoys are no more than ``false_share`` of the tokens. Distances are counted in
    bins, so that the counts and the result have a fixed size."""
    last = int(most / BIN)
    token = scanned.select(F.explode("tokens").alias("t")).select("t.*")
    sides = token.select("encoding", "band", F.explode(F.array(
        F.struct("distance", F.lit(1).alias("real"), F.lit(0).alias("fake")),
        F.struct(F.col("decoy").alias("distance"), F.lit(0).alias("real"), F.lit(1).alias("fake")))).alias("s"))
    bins = sides.where("s.distance is not null").groupBy(
        "encoding", "band", F.least(F.floor(F.col("s.distance") / BIN), F.lit(BINS)).alias("bin")).agg(
        F.sum("s.real").alias("real"), F.sum("s.fake").alias("fake"))
    counts: dict[tuple[str, int], np.ndarray] = {}
    for r in bins.where(F.col("bin") < last).collect():
        counts.setdefault((r.encoding, r.band), np.zeros((2, last), np.int64))[:, int(r.bin)] += r.real, r.fake
    found = {}
    for kind, band in counts:
        bands = {b: table for (k, b), table in counts.items() if k == kind}
        for reach in range(max(abs(b - band) for b in bands) + 1):
            real, fake = sum(table for b, table in bands.items() if abs(b - band) <= reach).cumsum(axis=1)
            if false_share * real[-1] >= 1:
                break
        good = np.flatnonzero(fake <= false_share * real)
        if len(good):
            found[kind, band] = (int(good[-1]) + 1) * BIN
    return found


def _at_least(length: int):
    return lambda match: F.length(match["value"]) >= length


def _spans(found: Column, order: int, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def find_secrets(docs: DataFrame, false_share: float = 0.05, most: float = 16.25) -> DataFrame:
    """``doc_id``, ``found`` (spans of the known forms) and ``spans`` (those and the random
    tokens outside them) of every row of ``docs``, both sorted by start, then kind.

    A span has ``kind``, ``start`` and ``end`` in code points. ``false_share`` bounds the
    estimated share of false findings among the random tokens; ``most`` is the distance that
    one random string in a thousand exceeds. A missing or empty text has no spans.
    """
    df = spread(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    for name, pattern, group, _ in FORMS:
        df = with_matches(df, name, pattern, group)
    df = with_matches(df, "long", TOKEN)
    known = [_spans(F.filter(F.col(name), _at_least(least)), k, name) for k, (name, _, _, least) in enumerate(FORMS)]
    df = df.withColumn("found", F.array_sort(F.concat(*known)))
    df = with_separate(df.withColumn("long", F.filter("long", lambda m: F.length(F.rtrim(m["value"], F.lit("="))) > 1)), "long", "found")
    df = df.withColumn("words", F.when(F.size("long") > 0, F.regexp_replace(
        F.regexp_replace("text", TOKEN, ""), "[^A-Za-z]+", "")))
    scanned = stored(df.select("doc_id", "found", tested(F.col("long"), F.col("words")).alias("tokens")), "secrets")
    bounds = limits(scanned, false_share, most)

    def looks_random(token: Column) -> Column:
        bound = F.lit(-1.0)
        for (kind, band), limit in bounds.items():
            bound = F.when((token["encoding"] == kind) & (token["band"] == band), limit).otherwise(bound)
        return token["distance"] <= bound

    random = _spans(F.filter("tokens", looks_random), len(FORMS), RANDOM)
    return scanned.select("doc_id", "found", F.array_sort(F.concat("found", random)).alias("spans"))
