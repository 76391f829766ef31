"""Documents with odd rows that the tests build, and lookups by id."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, N_WORDS int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcde") for _ in range(rng.randint(1, 7))) for _ in range(n))


def odd_rows(seed: int = 1) -> list[tuple]:
    """Made-up documents: NULLs, empty and long texts, copies, repeated rows, shared passages."""
    rng = random.Random(seed)
    shared = words(rng, 60)
    long = words(rng, 20_000)
    texts = [
        None, "", " ", "\n\t", "...", "a", "A", "a b", "Été ÉTÉ été", "ЯБЛОКО яблоко", "日本語 の テキスト", "x" * 5000, "ab" * 700, "a  b\t c\n\nd",
        long, long.upper(), long + " end", shared, shared.upper(), "lead " + shared, shared + " trail", f"x {shared} y {shared} z",
        "<|endoftext|> is text", "tab nbsp em  two", "naïve café — “quoted”", "\U0001f600 smile \U0001f600",
    ]
    texts += [words(rng, rng.randint(1, 400)) for _ in range(30)]
    texts += [texts[-1]] * 5
    rows = [(i * 3, t, "xx", "src", None if t is None else len(t), 7, 8) for i, t in enumerate(texts)]
    rows += [(None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return rows


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)
