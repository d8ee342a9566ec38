"""Information-theoretic sanitisation of personal data.

Patterns find protected entities: mail addresses, network addresses, payment cards and
phone numbers. Removing them alone may not protect anybody, as other terms can give them
away, such as a nickname that only ever stands beside one address. How strongly a term
reveals an entity is estimated from the whole corpus: their pointwise mutual information,
as a share of the information in the entity itself. Terms above a threshold are disclosed
too, wherever they stand.

Counts cover every word of every text. Words are counted only if a filter of fixed size
says that they may be candidates; their exact counts then decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.tables import filter_of, may_hold, stored, texts
from nightlog.operators.partitioning import spread

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: Words on either side of an entity that may reveal it.
REACH = 6

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]\w+[^\W_]")
_ANY = re.compile(r"[@0-9]")
_OUTSIDE = re.compile(r"[^A-Za-z0-9._%+-]")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for match in _DOMAIN.finditer(text):
        start = at = match.start()
        while start > end and not _OUTSIDE.match(text, start - 1):
            start -= 1
        if start < at:
            end = match.end()
            yield start, end


def entities(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all protected entities, sorted; kinds index ``KINDS``."""
    if not _ANY.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(re.sub(r"[^0-9]", "", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def _around(text: str, start: int, end: int) -> list[str]:
    """Lower-case words within ``REACH`` words of a span, on its line. The text before the span is
    read in growing pieces, of which a first word that may be cut is left out."""
    line, stop = text.rfind("\n", 0, start) + 1, text.find("\n", end)
    right = islice(_WORD.finditer(text, end, len(text) if stop < 0 else stop), REACH)
    left, begin, size = [], start, 10 * REACH
    while begin > line and len(left) < REACH:
        begin, size = max(line, start - size), 4 * size
        left = [m for m in _WORD.finditer(text, begin, start) if m.start() > begin or begin == line]
    return [m[0].lower() for m in (*left[-REACH:], *right)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_NEAR = pa.list_(pa.struct([("entity", pa.int64()), ("digest", pa.int64()), ("term", pa.string())]))


def _key(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode("utf-8", "surrogatepass")) - (1 << 63)


def _find(batches):
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            spans, near = [], []
            for text in batch.column(1).to_pylist():
                found = entities(text)
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found])
                rows, digest = [], _key(text) if found else 0
                for k, a, b in found:
                    ids = {"entity": _key(f"{k}:{text[a:b].lower()}"), "digest": digest}
                    rows.extend(ids | {"term": word} for word in set(_around(text, a, b)))
                near.append(rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS), pa.array(near, _NEAR)],
                                             names=["doc_id", "entities", "near"])


def _filter(terms: DataFrame) -> np.ndarray:
    return filter_of(terms, F.crc32(F.encode("term", "utf-8")))


def _may_be(flags: np.ndarray, words: list[str]) -> list[str]:
    if not words:
        return []
    kept = may_hold(flags, np.fromiter((crc32(w.encode()) for w in words), np.int64, len(words)))
    return [words[i] for i in np.flatnonzero(kept)]


def _count(flags: np.ndarray):
    def run(batches):
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch.column(1).to_pylist():
                words = _WORD.findall(text.lower())
                total += len(words)
                seen = Counter(words)
                counts.update({w: seen[w] for w in _may_be(flags, list(seen))})
                if len(counts) > 200_000:
                    yield pa.RecordBatch.from_pydict({"term": list(counts), "n": list(counts.values())})
                    counts = Counter()
        yield pa.RecordBatch.from_pydict({"term": pa.array([*counts, None], pa.string()), "n": [*counts.values(), total]})

    return run


def revealing_terms(docs: DataFrame, near: DataFrame, threshold: float, least: int) -> DataFrame:
    """``term`` and ``disclosure``: the largest share of an entity's information that the term
    gives, for terms of at least ``threshold``. ``near(entity, digest, term)`` lists the words
    around entities and the digest of their text; a term needs ``least`` different texts with the
    same entity, so that copies of one document prove nothing."""
    pairs = stored(near.distinct().groupBy("entity", "term").agg(F.count("*").alias("together")).where(
        F.col("together") >= least), "pairs")
    flags = _filter(pairs.select("term").distinct())
    counts = stored(docs.mapInArrow(_count(flags), "term string, n bigint").groupBy("term").agg(
        F.sum("n").alias("n")), "counts")
    total = counts.where("term is null").agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    seen = near.select("entity", "digest").distinct().groupBy("entity").agg(F.count("*").alias("texts"))
    information = F.log2(F.lit(float(total)) / (F.col("texts") * 2 * REACH))
    shared = F.log2(F.lit(float(total)) * F.col("together") / (F.col("n") * F.col("texts") * 2 * REACH))
    return pairs.join(counts, "term").join(seen, "entity").where(information > 0).groupBy("term").agg(
        F.max(shared / information).alias("disclosure")).where(F.col("disclosure") >= threshold)


def _occurrences(flags: np.ndarray):
    """Where possible terms stand, one row per document and term."""
    def run(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(_may_be(flags, list(set(_WORD.findall(text.lower())))))
                places = {w: [] for w in words}
                for match in _WORD.finditer(text) if words else ():
                    if (word := match[0].lower()) in places:
                        places[word].append({"kind": TERM, "start": match.start(), "end": match.end()})
                rows.extend((doc, w, p) for w, p in places.items() if p)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), _SPANS))],
                names=["doc_id", "term", "places"])

    return run


def sanitise(docs: DataFrame, threshold: float = 0.9, least: int = 3) -> DataFrame:
    """``doc_id``, ``entities`` and ``spans`` of every row of ``docs``.

    ``entities`` are the protected entities, sorted by kind (in the order of ``KINDS``), then
    start; ``spans`` has them followed by the revealing terms outside them. Offsets count code
    points. A missing or empty text has no spans. Rows that share a ``doc_id`` are searched one
    by one, but their revealing terms are found together only if their texts agree; rows without
    a ``doc_id`` get entities only.
    """
    source = spread(texts(docs))
    found = stored(source.mapInArrow(
        _find, "doc_id bigint, entities array<struct<kind:string,start:int,end:int>>, "
               "near array<struct<entity:bigint,digest:bigint,term:string>>"), "entities")
    near = found.select(F.explode("near").alias("n")).select("n.*")
    terms = stored(revealing_terms(source, near, threshold, least), "terms")
    places = source.mapInArrow(_occurrences(_filter(terms)),
                               "doc_id bigint, term string, places array<struct<kind:string,start:int,end:int>>")
    places = places.join(terms, "term", "left_semi").groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"))
    outside = F.filter(F.coalesce("places", F.array().cast("array<struct<kind:string,start:int,end:int>>")),
                       lambda p: ~F.exists("entities", lambda e: (e["start"] < p["end"]) & (e["end"] > p["start"])))
    return found.join(places, "doc_id", "left").select("doc_id", "entities", F.concat("entities", outside).alias("spans"))


def redacted(text, spans):
    """``text`` with each span replaced by its kind in brackets, as a column."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done, s):
        fresh = s["start"] >= done["at"]
        return F.when(fresh, F.struct(F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                                               F.lit("["), s["kind"], F.lit("]")).alias("text"), s["end"].alias("at"))
                      ).otherwise(F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at")))

    return F.aggregate(ordered, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
