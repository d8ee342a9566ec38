"""Token alignment against a plain walk over the bytes of each text."""

import os
import random
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from nightlog.llm import alignment

TEXTS = ["", None, "plain words, and more words", "plain words", "  two  spaces\n\tand a tab ", "é🙂 naïve 中文字", "<|endoftext|> <s> </s> <0x41>",
         "▁ is written as a space", "x" * 3000, "1234567890 3.14159", "word " * 900, "\x00 zero", "Ümläute ÄÖÜ ß",
         "plain words"]


def plain_groups(text, a, b):
    """Groups as lists of ids, from the bytes of each token."""
    whole = " " + (text or "")
    encoded = a.encode(whole, add_special_tokens=False)
    to_bytes = lambda tokens: [bytes(BYTES[c] for c in t) for t in tokens]
    ids_b = b.encode(text or "")
    spelt_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
    if not text or b"".join(spelt_b) != whole.encode():
        return []
    ends = lambda spelt: list(accumulate(map(len, spelt)))
    return cut(encoded.ids, ends(to_bytes(encoded.tokens)), ids_b, ends(spelt_b))


def cut(ids_a, ends_a, ids_b, ends_b):
    a, b = list(zip(ids_a, ends_a)), list(zip(ids_b, ends_b))
    out = []
    for end in sorted(set(ends_a) & set(ends_b)):
        group = []
        for queue in (a, b):
            taken = [i for i, e in queue if e <= end]
            del queue[: len(taken)]
            group.append(taken)
        out.append(group)
    return out


def byte_letters():
    """The letters that byte-level tokenizers write for bytes: printable ones stand for themselves."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + k): b for k, b in enumerate(others)}


BYTES = byte_letters()


def test_equals_plain_walk(documents, tokenizer_folder, monkeypatch):
    monkeypatch.setattr(alignment, "TOKENS", 700)
    rng = random.Random(8)
    parts = ["der", " Hund", "ing", "  ", "\n", "é", "🙂", "12", "x", " the", "ization", "▁", "\t", "'s", "."]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts = TEXTS + made
    a = Tokenizer.from_file(os.path.join(tokenizer_folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_folder, "piece_bpe_32k.model"))
    groups = [plain_groups(t, a, b) for t in texts]
    counts = Counter((g[0][-1], g[1][-1]) for found in groups for g in found)
    most = Counter()
    for (_, i), n in counts.items():
        most[i] = max(most[i], n)
    rows = {r.doc_id: r for r in alignment.align(documents(list(enumerate(texts))), tokenizer_folder).collect()}
    assert len(rows) == len(texts)
    for i, found in enumerate(groups):
        links = [(g[0][-1], g[1][-1]) for g in found]
        want = (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(links),
                sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                ";".join("|".join(",".join(map(str, side)) for side in g) for g in found))
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) == want, texts[i]


def test_without_rows(documents, tokenizer_folder):
    assert alignment.align(documents([]), tokenizer_folder).count() == 0
    assert alignment.align(documents([(1, None), (None, "")]), tokenizer_folder).count() == 2
