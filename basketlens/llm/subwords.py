"""Token ids of whole texts from public subword vocabularies, with repeated words looked up.

Each encoder gives the ids that the vocabulary's own library gives for the whole
text. It cuts the text where no token can cross, encodes each distinct word once
and remembers the result, up to ``REMEMBERED`` words.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# Words whose token ids an encoder keeps.
REMEMBERED = 500_000


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def narrow(ids: bytes) -> bytes:
    """The same ids as 16-bit numbers, for vocabularies of at most 65,536."""
    return np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def cut_up(ids: list[int], starts: np.ndarray) -> list[bytes]:
    """The ids of each word; ``starts`` says which tokens begin one."""
    found = np.array(ids, dtype="<u4")
    whole = found.tobytes()
    at = [*(4 * np.flatnonzero(starts[found])).tolist(), len(whole)]
    return [whole[a:b] for a, b in zip(at, at[1:])]


@lru_cache(maxsize=None)
def loaded(kind: type, folder: str, *options):
    """The encoder of a class and folder; one Python worker loads it once for all of its tasks."""
    return kind(folder, *options)


def byte_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others are numbered from U+0100.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordMemory:
    """Joins the ids of words; subclasses say how new words are encoded."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def encode_new(self, words: list[str]) -> Iterable[bytes]:
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> bytes:
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                found = [None] * len(words)
            unknown = [at for at, ids in enumerate(found) if ids is None]
            new = list({words[at]: None for at in unknown})
            self.known.update(zip(new, self.encode_new(new)))
            for at in unknown:
                found[at] = self.known[words[at]]
        return b"".join(found)


class ByteEncoder(WordMemory):
    """Byte-level BPE, from ``byte_bpe_50k.tiktoken`` and ``byte_bpe_50k.json``.

    The pattern always splits before a single blank between two words. With
    ``special``, the string of a special token in a text becomes that token;
    without, it is ordinary text.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    SPECIAL = {"<|endoftext|>": 50256}
    # A blank beside other white space is not simply the start of the next word.
    WIDE_SPACE = re.compile(r"\s | \s")
    # The pattern's look-ahead runs out of stack on white space of about a million characters.
    ENDLESS = 50_000
    ENDLESS_SPACE = re.compile(rf"\s{{{ENDLESS}}}")

    def __init__(self, folder: str, special: bool = True):
        super().__init__()
        self.folder, self.special = folder, special
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=self.PATTERN, mergeable_ranks=self.ranks, special_tokens=self.SPECIAL if special else {}
        )
        self.starts = np.array([token.startswith(b" ") for token in self.token_bytes()])

    def encode_new(self, words: list[str]) -> Iterable[bytes]:
        joined = "".join(" " + word for word in words)
        if len(joined) >= self.ENDLESS or any(not word or word[-1].isspace() for word in words):
            return [self.encode_whole(" " + word) for word in words]
        # In one call for all words: only a word's first token starts with a blank.
        return cut_up(self.encoding.encode_ordinary(joined), self.starts)

    def encode_whole(self, text: str) -> bytes:
        if self.ENDLESS_SPACE.search(text):
            slow = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            slow.encode_special_tokens = not self.special
            return packed(slow.encode(text, add_special_tokens=False).ids)
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.WIDE_SPACE.search(text) or (self.special and any(token in text for token in self.SPECIAL)):
            return self.encode_whole(text)
        first, *words = text.split(" ")
        return self.encode_whole(first) + self.encode_words(words)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every ordinary token, by id."""
        return [token for token, _ in sorted(self.ranks.items(), key=lambda entry: entry[1])]


class PieceEncoder(WordMemory):
    """BPE pieces with byte fallback, from ``piece_bpe_32k.model``.

    The model writes a blank as U+2581 and puts one before the text. No piece has
    one after another character, so a text can be cut before each run of blanks.
    """

    RUN = re.compile(r" *[^ ]+| +")
    BLANK = "▁"

    def __init__(self, folder: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.blank = self.model.piece_to_id(self.BLANK)
        self.starts = np.array([piece.startswith(b" ") for piece in self.token_bytes()])

    def encode_new(self, words: list[str]) -> Iterable[bytes]:
        joined = " ".join(words)
        if all(words) and joined.count(" ") == len(words) - 1 and self.BLANK not in joined:
            # In one call for all words: only a word's first piece starts with a blank.
            return cut_up(self.model.encode(joined), self.starts)
        # The model gives an empty text no piece, but here a blank stands before it.
        return (packed(ids or [self.blank]) for ids in self.model.encode(words, num_threads=1))

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if "  " in text or text[0] == " ":
            return self.encode_words([run[1:] for run in self.RUN.findall(" " + text)])
        return self.encode_words(text.split(" "))

    def token_bytes(self) -> list[bytes]:
        """The bytes of every piece, by id; control pieces stand for none."""
        found = []
        for at in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(at)
            if self.model.is_byte(at):
                found.append(bytes([int(piece[3:-1], 16)]))
            elif self.model.is_control(at) or self.model.is_unknown(at):
                found.append(b"")
            else:
                found.append(piece.replace(self.BLANK, " ").encode())
        return found


class WordEncoder(WordMemory):
    """Lower-case BPE with word ends, from ``word_bpe_49k.json``; white space gives no token.

    Words of Latin letters and ASCII signs, nearly all of a Western corpus, are
    merged by ``tiktoken``, with a zero byte for the mark of a word's end. All others
    go to ``tokenizers``, which is several times slower on single words.
    """

    PLAIN = re.compile(r"[\t\n\r !-~À-ÿ]*")
    PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\s\x01a-z0-9ß-öø-ÿ]+")
    END = "</w>"
    # Plain words hold no such character.
    MARK = "\x01"

    def __init__(self, folder: str):
        super().__init__()
        path = os.path.join(folder, "word_bpe_49k.json")
        self.slow = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.special = [token.content for token in self.slow.get_added_tokens_decoder().values()]
        byte = byte_table()
        ranks = {}
        for token, at in vocabulary.items():
            if token not in self.special:
                ends = token.endswith(self.END)
                ranks[bytes(byte[c] for c in token.removesuffix(self.END)) + b"\0" * ends] = at
        self.encoding = tiktoken.Encoding("word-bpe", pat_str=r"\x01|[^\s\x00\x01]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.starts = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.starts[ranks[self.MARK.encode()]] = True

    def encode_new(self, words: list[str]) -> Iterable[bytes]:
        if not all(map(self.PLAIN.fullmatch, words)) or any(token in word for token in self.special for word in words):
            return [self.encode_other(word) for word in words]
        # In one call for all words, each of them opened by a mark of its own.
        marked = self.PART.sub("\\g<0>\0", "".join(self.MARK + word for word in words).lower())
        return [own[4:] for own in cut_up(self.encoding.encode_ordinary(marked), self.starts)]

    def encode_other(self, word: str) -> bytes:
        if self.PLAIN.fullmatch(word) and not any(token in word for token in self.special):
            return packed(self.encoding.encode_ordinary(self.PART.sub("\\g<0>\0", word.lower())))
        return packed(self.slow.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        return self.encode_words(text.split(" "))
