from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketlens.llm.subwords import ByteEncoder, PieceEncoder, WordEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [
    " ", " ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "\0", "'s", "'", "'LL", "a", "Be", "é", "É", "÷", "ß", "日", "12", "...", "$",
    "\U0001f600", "<|endoftext|>", "<|startoftext|>", "<s>", "e\u0301", "\u0301", "ΟΔΟΣ", "İ", "\u2003", "tion", "THE", "ﬁ", "\u212b", "\u1100\u1161", "re", "ll",
]


def of_library(name: str, plain: bool = False):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = plain
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


def cases() -> dict:
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    return {
        "bytes": (ByteEncoder(FOLDER), of_library("byte_bpe_50k.json")),
        "bytes, special tokens as text": (ByteEncoder(FOLDER, False), of_library("byte_bpe_50k.json", plain=True)),
        "words": (WordEncoder(FOLDER), of_library("word_bpe_49k.json")),
        "pieces": (PieceEncoder(FOLDER), pieces.encode),
    }


@pytest.mark.parametrize("name", ["bytes", "bytes, special tokens as text", "words", "pieces"])
def test_ids_equal_those_of_the_library(name):
    encoder, library = cases()[name]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25)))
        assert ids(encoder.encode(text)) == library(text), repr(text)


@pytest.mark.parametrize("blank", [" ", "\n", "\t"])
def test_endless_white_space_is_encoded(blank):
    text = "a" + blank * 2_000_000 + "b"
    assert ids(ByteEncoder(FOLDER).encode(text)) == of_library("byte_bpe_50k.json")(text)


def test_token_bytes_join_to_the_text():
    text = " Déjà vu,\n\tnaïve  日本 \U0001f600 <|endoftext|>"
    for encoder, given in ((ByteEncoder(FOLDER, False), text), (PieceEncoder(FOLDER), text[1:])):
        table = encoder.token_bytes()
        assert b"".join(table[i] for i in ids(encoder.encode(given))).decode() == text
