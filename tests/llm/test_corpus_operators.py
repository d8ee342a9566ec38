"""Corpus operators against brute force, exact round trips and held-out rows."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightlog.llm import mixing, ngram_join, privacy, secrets, spotsigs, toxicity
from nightlog.llm.bytes_of_text import pieces
from nightlog.llm.digest_index import DigestIndex, new_index
from nightlog.llm.packing import pack
from nightlog.llm.passages import remove_repeated
from nightlog.llm.token_counts import apply_edits, with_token_trees

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "vi", "ne") for b in ("ran", "dol", "mek", "sit", "pon", "gul")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def test_packing_round_trip(documents, odd, tokenizer_folder):
    rng = random.Random(1)
    rows = odd + [(100 + i, prose(rng, rng.randint(1, 900))) for i in range(120)] + [(99, "a <|endoftext|> b")]
    encode = Tokenizer.from_file(os.path.join(tokenizer_folder, "byte_bpe_50k.json")).encode
    want = Counter((i, tuple(encode(t or "", add_special_tokens=False).ids + [0])) for i, t in rows)
    pieces = pack(documents(rows), tokenizer_folder).collect()
    fills, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        fills[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append((p.start, p.doc_tokens, tuple(ids.tolist())))
    for places in fills.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert sum(1024 - sum(n for _, n in places) for places in fills.values()) < 1024
    for doc, found in parts.items():
        if doc != 4:  # the repeated row gives its pieces twice
            assert want[(doc, sum((ids for _, _, ids in sorted(found)), ()))] == 1
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in want.items())
    assert pack(documents([]), tokenizer_folder).count() == 0


def plain_entities(text):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(x) < 256 for x in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and luhn or kind == 3 and 9 <= len(digits) <= 15):
                yield (kind, *m.span())


def test_entities_equal_plain_patterns():
    rng = random.Random(2)  # made-up fragments of addresses and numbers
    parts = ["a", "b.c", "@", "1", "12", "+49", " ", "-", ".", "4111111111111111", "é", "x@y.zz", "(", "255", "%"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert privacy.entities(text) == list(plain_entities(text)), text


def test_revealing_terms(documents, odd):
    rng = random.Random(3)  # the phone number and nickname are made up
    rows = [(100 + i, f"{prose(rng, 60)}\n{prose(rng, 4)} falconbird +1 555 010 4477 {prose(rng, 4)}\n") for i in range(8)]
    rows += [(200 + i, prose(rng, 300)) for i in range(40)] + [(300, "it was falconbird again")]
    found = {r.doc_id: r for r in privacy.sanitise(documents(odd + rows)).collect()}
    texts = dict(rows)
    terms = lambda i: [texts[i][s.start:s.end] for s in found[i].spans if s.kind == privacy.TERM]
    assert all(terms(100 + i) == ["falconbird"] for i in range(8)) and terms(300) == ["falconbird"]
    assert not any(terms(200 + i) for i in range(40)) and found[1].spans == []
    assert privacy.sanitise(documents([])).count() == 0


def test_terms_of_an_unchanged_signature(documents):
    rng = random.Random(13)  # the address, user name and customer number are made up
    signature = "Regards falconbird jay_77 90417722 hawk@nest.example"
    rows = [(i, f"{prose(rng, 60)}\n{signature}\n{prose(rng, 20)}") for i in range(8)]
    rows += [(100 + i, prose(rng, 300)) for i in range(40)] + [(200, "so 90417722 is jay_77")]
    rows += [(300 + i, "A copied notice by ospreyfan owl@nest.example") for i in range(5)]
    found = {r.doc_id: r for r in privacy.sanitise(documents(rows)).collect()}
    terms = {i: [t[s.start:s.end] for s in found[i].spans if s.kind == privacy.TERM] for i, t in rows}
    assert all({"falconbird", "jay_77", "90417722"} <= set(terms[i]) for i in range(8))
    assert terms[200] == ["90417722", "jay_77"]
    assert not any(terms[i] for i in terms if 100 <= i < 200 or i >= 300)


def test_repeated_passages(documents, odd):
    rng = random.Random(4)
    passage = ". ".join(prose(rng, 9).replace(".", "") for _ in range(7)) + "."
    rows = [(20 + i, f"{prose(rng, 30)}.\n{passage}\n{prose(rng, 30)}.") for i in range(6)]
    rows += [(50, f"Short one. {prose(rng, 50)}"), (51, f"Short one. {prose(rng, 50)}")]
    got = {r.doc_id: r for r in remove_repeated(documents(odd + rows)).collect()}
    assert [passage in got[20 + i].text for i in range(6)] == [True] + [False] * 5
    for i, text in rows:
        kept = "".join(c for k, c in enumerate(text) if not any(r.start <= k < r.end for r in got[i].removed))
        assert got[i].text == kept
        assert set(text.split()) - set(passage.split()) <= set(got[i].text.split())
    assert got[1].text == "" and remove_repeated(documents([])).count() == 0


def test_repeated_passages_in_mid_sentence(documents):
    rng = random.Random(14)
    plain = lambda n: prose(rng, n).replace(".", "")
    passages = [plain(n) for n in (50, 51, 70, 200)] + [f"{plain(30)}. {plain(30)}"]
    rows = [(10 * k + i, f"{plain(20 + 7 * i)} {p} {plain(33 - 5 * i)}") for k, p in enumerate(passages) for i in range(4)]
    got = {r.doc_id: r.text for r in remove_repeated(documents(rows)).collect()}
    runs = lambda text: {tuple(text.split()[k: k + 50]) for k in range(len(text.split()) - 49)}
    for i, text in rows:
        if i % 10 == 0:
            assert got[i] == text
        else:
            assert not runs(got[i]) & runs(passages[i // 10])
            assert len(text.split()) - len(got[i].split()) >= len(passages[i // 10].split()) - 48
            assert got[i].split()[:20] == text.split()[:20]


def test_different_texts_under_one_id(documents):
    rng = random.Random(21)
    passage, own = (prose(rng, 90).replace(".", "") for _ in range(2))
    short, long = f"{prose(rng, 20)} {passage}", f"{own} {prose(rng, 60)} {passage} {prose(rng, 300)}"
    rows = [(1, f"{passage} {prose(rng, 10)}"), (5, short), (5, long), (5, long), (None, passage)]
    got = remove_repeated(documents(rows)).collect()
    by_start = {(r.doc_id, r.text[:20]): r.text for r in got}
    assert len(got) == len(rows) and by_start[None, passage[:20]] == passage and by_start[1, passage[:20]] == rows[0][1]
    for text in (short, long):  # each loses the passage, in its own place, and nothing else
        left = by_start[5, text[:20]].split()
        assert 90 - 48 <= len(text.split()) - len(left) <= 90 and left[:20] == text.split()[:20]
    assert by_start[5, long[:20]].split()[-290:] == long.split()[-290:]


def test_words_around_an_entity_are_whole():
    rng = random.Random(22)
    for _ in range(300):
        before, after = ([rng.choice(["ab", "word", "x" * rng.choice([30, 100, 700])]) + "é" for _ in range(rng.randint(0, 12))] for _ in range(2))
        text = "other line\n" + " ".join([*before, "@@", *after]) + "\nnext line"
        at = text.index("@@")
        assert privacy._around(text, at, at + 2) == before[-privacy.REACH:] + after[: privacy.REACH]


def test_toxicity_on_held_out_rows(documents, odd, spark):
    rng = random.Random(5)  # made-up prose with mild insults
    insults = ["moron", "idiot", "loser", "clown"]
    def text(toxic):
        words = prose(rng, 60).split()
        for _ in range(2 * toxic):
            words.insert(rng.randrange(60), rng.choice(insults))
        return " ".join(words)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.train(spark.createDataFrame(rows[:500], "doc_id bigint, text string, toxic int"))
    score = {r.doc_id: r.score for r in toxicity.score(documents([r[:2] for r in rows[500:]]), model).collect()}
    right = [(score[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[500:]]
    assert sum(right) >= 0.95 * len(right)
    hidden = {i: f"{prose(rng, 10)} {w} {prose(rng, 10)}" for i, w in enumerate(["i d i o t", "mo-ron", "l0ser"])}
    assert min(r.score for r in toxicity.score(documents(hidden.items()), model).collect()) >= 0.7
    assert all(0 <= r.score <= 1 for r in toxicity.score(documents(odd), model).collect())
    none = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score(documents(odd), none).count() == len(odd)


def test_toxicity_kernel_equals_brute_force():
    def counted(word):
        word, found = f" {word} ", Counter()
        for at in itertools.combinations(range(len(word)), 4):
            if at[3] - at[0] < toxicity.SPAN:
                found["".join(word[i] for i in at)] += toxicity.DECAY ** (at[3] - at[0] - 3)
        return found
    def scale(word):
        return max(1, sum(toxicity.DECAY ** (2 * (at[3] - at[0] - 3)) for at in itertools.combinations(range(len(word) + 2), 4)
                          if at[3] - at[0] < toxicity.SPAN)) ** 0.5
    words = ["moron", "mo-r0n", "morxon", "marble", "oh"]
    plain = [w.replace("-", "").replace("0", "o") for w in words]
    column = pa.array(words)
    _, offsets, data = next(pieces(column))
    text = toxicity.read_letters(offsets, data)
    letters = [text.letters[a:b].tobytes().strip(b"\0") for a, b in itertools.pairwise([*text.words, len(text.letters)])]
    features = toxicity.kernel_features(letters)
    for (i, a), (j, b) in itertools.product(enumerate(plain), repeat=2):
        shared = sum(n * counted(b)[key] for key, n in counted(a).items())
        assert features[i] @ features[j] == pytest.approx(shared / scale(a) / scale(b), abs=1e-4)


def test_threats_of_ordinary_words(documents, spark):
    rng = random.Random(8)  # made-up threats: each of their words is common in clean texts too
    ordinary = ["tonight", "window", "watching", "family", "burning", "garden"]
    def text(toxic):
        said = prose(rng, 60).split()
        if toxic:
            at = rng.randrange(50)
            said[at:at] = rng.sample(ordinary, 4)
        else:
            for word in rng.sample(ordinary, 3):
                said.insert(rng.randrange(10) + 20 * rng.randrange(3), word)
        return " ".join(said)
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(1200)]
    model = toxicity.train(spark.createDataFrame(rows[:900], "doc_id bigint, text string, toxic int"))
    score = {r.doc_id: r.score for r in toxicity.score(documents([r[:2] for r in rows[900:]]), model).collect()}
    toxic, clean = ([score[i] for i, _, label in rows[900:] if label == wanted] for wanted in (1, 0))
    assert sum(s >= 0.7 for s in toxic) >= 0.8 * len(toxic)
    assert sum(s < 0.7 for s in clean) >= 0.9 * len(clean)


def test_spot_signatures(documents, odd):
    rng = random.Random(6)
    base = [" ".join(rng.choice(["the", "of", *WORDS]) for _ in range(120)) for _ in range(12)]
    rows = odd + [(100 + 10 * i + k, t + f" the {WORDS[k]} end" * (k > 0)) for i, t in enumerate(base) for k in range(3)]
    found = documents(rows).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", spotsigs.signatures(F.col("text")).alias("signatures")).collect()
    sets = {r.doc_id: frozenset(r.signatures) for r in found}
    assert sets[1] == sets[2] == frozenset() and sets[4] and sets[3]
    near = {r.doc_id: r for r in spotsigs.near_duplicates(
        documents(rows).select("doc_id", spotsigs.signatures(F.col("text")).alias("signatures"))).collect()}
    for a in (i for i in near if i is not None and i >= 100):
        want = {near[b].class_id for b in near if b is not None and sets[a] != sets[b]
                and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
        assert set(near[a].similar) == want, a


def test_digest_index_across_batches(spark, documents, odd, scratch):
    index = DigestIndex(spark, scratch + "/index", 4)
    first = index.add(documents(odd)).collect()
    groups = defaultdict(list)
    for i, t in odd:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).digest()].append(i)
    assert len(first) == len(odd)
    for r in first:
        ids = groups[bytes(r.digest)]
        known = [i for i in ids if i is not None]
        assert (r.keep_id, r.group_size, r.kept) == (min(known, default=None), len(ids), r.doc_id == min(known, default=None))
    again = DigestIndex(spark, scratch + "/index", 4)  # as a later session opens it
    assert sorted(map(str, again.add(documents(odd)).collect())) == sorted(map(str, first))
    assert again.rows().count() == len(groups)
    late = again.add(documents([(0, "same text here"), (9, "new")])).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in late} == {(0, 4, False), (9, 9, True)}
    assert new_index(spark, 2).add(documents([])).count() == 0


def plain_secrets(text):
    for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[1]) >= 6:
            yield (m.start(), 0, "assign", m.end())
    for order, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        for m in re.finditer(pattern, text):
            if len(m[0]) >= least:
                yield (m.start(), order, kind, m.end())


def test_secrets(documents, odd):
    rng = random.Random(7)  # made-up credentials
    parts = ["token", "=", ": ", '"', "AKIA", "ABCDEFGH12345678XYZ0", "0123456789abcdef", "deadbeef", "é", "🙂", " ", "passWord", "abc"]
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(100 + i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))) for i in range(400)]
    keys = {1000 + i: "".join(rng.choices(signs, k=32)) for i in range(100)}
    rows += [(i, f"{prose(rng, 40)} {key} /usr/local/lib/python3/site/packages {prose(rng, 40)}") for i, key in keys.items()]
    got = {r.doc_id: r for r in secrets.find_secrets(documents(odd + rows)).collect()}
    for i, text in rows:
        assert [tuple(s) for s in got[i].found] == sorted(plain_secrets(text))
    random_ones = {i: [t[s.start:s.end] for s in got[i].spans if s.kind == "random"] for i, t in rows if i >= 1000}
    assert sum(found == [keys[i]] for i, found in random_ones.items()) >= 90
    assert not any("usr" in x for found in random_ones.values() for x in found)
    assert secrets.find_secrets(documents([])).count() == 0


def test_secrets_in_a_text_with_very_many(documents):
    rng = random.Random(31)  # made-up keys
    make = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    parts = [make("0123456789abcdef", 30) if i % 3 else make("ABCDEFghijkl0123456789xyz", 28) for i in range(700)]
    text = "é ".join(parts)
    row = secrets.find_secrets(documents([(1, text)])).first()
    spans = [(m.start(), m.end()) for m in re.finditer(r"(?<![0-9a-f])[0-9a-f]{24,}", text)]
    assert [(s.start, s.end) for s in row.found] == spans
    known = set(parts)
    assert all(text[s.start: s.end] in known for s in row.spans) and len(row.spans) > len(spans) + 100


def test_few_keys_and_keys_without_digits(documents):
    rng = random.Random(17)  # made-up keys
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    key = "".join(rng.choices(letters, k=28))
    ruler = "=" * 30 + " " + "-" * 30 + " x" + "=" * 30
    text = lambda k: f"{prose(rng, 40)} {k} {ruler} /usr/local/lib/python/site/packages {prose(rng, 40)}"
    def spans(rows):
        return {r.doc_id: [dict(rows)[r.doc_id][s.start:s.end] for s in r.spans]
                for r in secrets.find_secrets(documents(rows)).collect()}
    assert spans([(1, text(key)), (2, text("plain"))]) == {1: [key], 2: []}
    many = {i: "".join(rng.choices(letters, k=28)) for i in range(100)}
    found = spans([(i, text(k)) for i, k in many.items()])
    assert sum(found[i] == [k] for i, k in many.items()) >= 90


@pytest.mark.parametrize("block", [4096, 8])
def test_ngram_join_equals_brute_force(documents, odd, block):
    rng = random.Random(8)
    rows = list(odd)
    for g in range(12):
        words = prose(rng, rng.choice([3, 30, 120])).split()
        for k in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((100 + 10 * g + k, " ".join(copy)))
    sets = {}
    for i, t in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    label = {i: i for i in sets if i is not None}
    for a in label:
        for b in label:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    got = ngram_join.similar_documents(documents(rows), 4, 85, block).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label.get(r.doc_id))


def test_mixing_reaches_targets(spark, documents, odd, tokenizer_folder):
    rng = random.Random(9)
    numbers = lambda n: " ".join(str(rng.randint(100, 99999)) for _ in range(n))
    rows = [(i, prose(rng, 80) if i % 5 else numbers(80)) for i in range(10, 410)]
    labelled = spark.createDataFrame([(t, "words" if i % 5 else "numbers") for i, t in rows[:200]], "text string, domain string")
    domains = mixing.learn_domains(labelled)
    drawn = mixing.mix(documents(rows), domains, {"words": 0.5, "numbers": 0.5}, tokenizer_folder).collect()
    encode = Tokenizer.from_file(os.path.join(tokenizer_folder, "byte_bpe_50k.json")).encode
    tokens = {i: len(encode(t, add_special_tokens=False).ids) for i, t in rows}
    size = lambda kind: sum(tokens[r.doc_id] * r.rate for r in drawn if (r.doc_id % 5 == 0) == (kind == "numbers"))
    assert abs(size("numbers") / (size("words") + size("numbers")) - 0.5) < 0.02
    assert all(r["size"] == tokens[r.doc_id] for r in drawn)
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in drawn)
    assert mixing.mix(documents(odd), domains, {"words": 1}, tokenizer_folder).count() == len(odd)
    assert mixing.mix(documents([]), domains, {"words": 1}, tokenizer_folder).count() == 0


def test_mixing_keeps_what_targets_allow(spark, documents, tokenizer_folder):
    rng = random.Random(15)
    numbers = lambda n: " ".join(str(rng.randint(100, 99999)) for _ in range(n))
    rows = [(i, prose(rng, 80) if i % 5 else numbers(80)) for i in range(400)]
    domains = mixing.learn_domains(spark.createDataFrame(
        [(t, "words" if i % 5 else "numbers") for i, t in rows[:200]], "text string, domain string"))
    drawn = lambda targets: mixing.mix(documents(rows), domains, targets, tokenizer_folder, most=1.0).collect()
    sizes = lambda found: np.array([sum(r["size"] * r.rate for r in found if (r.doc_id % 5 == 0) == kind) for kind in (True, False)])
    own = drawn({})
    whole = np.array([sum(r["size"] for r in own if (r.doc_id % 5 == 0) == kind) for kind in (True, False)])
    same = sizes(drawn({"numbers": whole[0], "words": whole[1]}))
    assert np.abs(same / whole - 1).max() < 0.02
    even = sizes(drawn({"numbers": 1, "words": 1}))
    assert np.abs(even / whole[0] - 1).max() < 0.02


def test_token_counts_follow_edits(documents, odd, tokenizer_folder):
    encode = Tokenizer.from_file(os.path.join(tokenizer_folder, "byte_bpe_50k.json")).encode
    rng = random.Random(10)
    rows = odd + [(100 + i, prose(rng, rng.randint(0, 900)) + rng.choice(["", "  \n x", "'s"])) for i in range(60)]
    edits = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end"), F.lit(n).alias("new"))
                      for a, b, n in ((700, 705, " it's  "), (0, 3, None), (1500, 99999, "\n\nend"))])
    edited = apply_edits(with_token_trees(documents(rows).withColumn("edits", edits), tokenizer_folder), tokenizer_folder)
    got = edited.collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.tokens == len(encode(r.text, add_special_tokens=False).ids)
    same = with_token_trees(documents(odd), tokenizer_folder).collect()
    assert all(r.tokens == len(encode(r.text, add_special_tokens=False).ids) for r in same)


def test_token_counts_with_the_end_of_text_sign(documents, tokenizer_folder):
    encode = Tokenizer.from_file(os.path.join(tokenizer_folder, "byte_bpe_50k.json")).encode
    texts = ["a <|endoftext|> b", "a  <|endoftext|>  b", "word " * 150 + "<|endoftext|>" + " word" * 150, "x <|endof text|> y", "<|endoftext|>"]
    edits = F.expr("""case doc_id when 0 then array(struct(4 as start, 5 as end, 'E' as new)) when 3 then array(struct(9 as start, 10 as end, '' as new))
                      else array(struct(0 as start, 0 as end, 'new <|endoftext|>' as new)) end""")
    trees = with_token_trees(documents(list(enumerate(texts))).withColumn("edits", edits), tokenizer_folder)
    assert {r.doc_id: r.tokens for r in trees.collect()} == {i: len(encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for r in apply_edits(trees, tokenizer_folder).collect():
        assert r.tokens == len(encode(r.text, add_special_tokens=False).ids), r.text


def test_mixing_goes_as_near_as_documents_allow(spark, documents, tokenizer_folder):
    domains = mixing.Domains(["a", "b"], np.zeros((2, mixing.FEATURES)), np.zeros(2))  # every text is half a, half b
    drawn = mixing.mix(documents([(i, "some words here") for i in range(50)]), domains, {"a": 0.8, "b": 0.2}, tokenizer_folder).collect()
    # with equal halves the nearest mix keeps the total
    assert all(abs(r.rate - 1) < 0.01 for r in drawn)
