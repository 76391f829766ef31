from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketlens.llm.alignment import align_tokenizers, groups_of, links_of
from basketlens.llm.subwords import byte_table

from .helpers import SCHEMA, odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]


def both_sides(text: str | None) -> tuple[list, list]:
    """(id, first byte, end) of both tokenizers' tokens, straight from their libraries."""
    if not text:
        return [], []
    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    byte = byte_table()
    a_ids, b_ids = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    a_bytes = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a_ids]
    b_bytes = []
    for i in b_ids:
        piece = b_model.id_to_piece(i)
        b_bytes.append(bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode())
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    sides = []
    for ids, parts in ((a_ids, a_bytes), (b_ids, b_bytes)):
        ends = np.cumsum([len(p) for p in parts]).tolist()
        sides.append([(i, end - len(p), end) for i, p, end in zip(ids, parts, ends)])
    return sides[0], sides[1]


def grouped(a: list, b: list) -> str:
    """The groups as text, cut at every byte where tokens of both sides end."""
    found, start = [], 0
    for end in sorted({t[2] for t in a} & {t[2] for t in b}):
        found.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)))
        start = end
    return ";".join(found)


@pytest.mark.parametrize("known", [0, 40, 2_000_000])
def test_figures_equal_a_plain_comparison_of_all_tokens(spark, known):
    rows = [r for r in odd_rows() if r[1] is None or len(r[1]) < 3000]
    rows += [(1000, "a▁b", *rows[0][2:]), rows[-3]]
    sides = [both_sides(r[1]) for r in rows]
    links = [Counter((x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]) for a, b in sides]
    docs = Counter(pair for own in links for pair in own)
    best: dict[int, int] = defaultdict(int)
    for (left, _), n in docs.items():
        best[left] = max(best[left], n)
    want = Counter()
    for r, (a, b), own in zip(rows, sides, links):
        text = grouped(a, b)
        n_best = sum(n for pair, n in own.items() if docs[pair] == best[pair[0]])
        count_sum = sum(n * docs[pair] for pair, n in own.items())
        want[r[0], len(a), len(b), len(text.split(";")) if text else 0, sum(own.values()), n_best, count_sum, text] += 1
    found = align_tokenizers(spark.createDataFrame(rows, SCHEMA), FOLDER, known=known).drop("row").collect()
    assert Counter(map(tuple, found)) == want


def test_groups_and_links_of_one_text():
    a, b = np.array([2, 3, 1, 4]), np.array([1, 1, 5, 1, 2])
    a_group, b_group = groups_of(a, b)
    assert (a_group.tolist(), b_group.tolist()) == ([0, 1, 1, 1], [0, 0, 1, 1, 1])
    assert list(zip(*(side.tolist() for side in links_of(a, b)))) == [(0, 0), (0, 1), (1, 2), (2, 2), (3, 2), (3, 3), (3, 4)]


def test_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), FOLDER).count() == 0
