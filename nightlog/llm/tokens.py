"""The tokenizers, loaded once in each Python worker."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable

import sentencepiece
import tiktoken

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = ("<|endoftext|>", 50256)


def default_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@functools.lru_cache(maxsize=2)
def byte_bpe(folder: str) -> tiktoken.Encoding:
    """``byte_bpe_50k`` from ``folder``. Its ids equal those of ``byte_bpe_50k.json`` in the
    tokenizers library, which needs three times as long for them."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=dict([END_OF_TEXT]))


def counted(folder: str) -> Callable[[str], list[int]]:
    """Ids as training data has them: the end-of-text sign in a text is one id, as the tokenizers
    library encodes it unless told otherwise."""
    return functools.partial(byte_bpe(folder).encode, allowed_special={END_OF_TEXT[0]})


@functools.lru_cache(maxsize=2)
def piece_bpe(folder: str) -> sentencepiece.SentencePieceProcessor:
    """``piece_bpe_32k`` from ``folder``; it puts a space before each text."""
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


@functools.lru_cache(maxsize=2)
def byte_tokens(folder: str) -> list[bytes]:
    """The bytes of each id of :func:`byte_bpe`."""
    encoding = byte_bpe(folder)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


@functools.lru_cache(maxsize=2)
def piece_tokens(folder: str) -> list[bytes]:
    """The bytes of each id of :func:`piece_bpe`. Ids that stand for no text get a byte that no
    text holds."""
    model = piece_bpe(folder)

    def spelt(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"\xff" if model.is_control(i) or model.is_unknown(i) else piece.replace("\u2581", " ").encode()

    return [spelt(i) for i in range(model.get_piece_size())]
