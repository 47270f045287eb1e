"""Small made-up documents with odd rows, and plain Python versions of the word rules."""

import random
import re

from tests.conftest import spark

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, line string, _copy int"


def sentence(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def changed(words: list[str], *at: int) -> list[str]:
    return [f"new{i}" if i in at else w for i, w in enumerate(words)]


def odd_documents(spark):
    """Copies, chains of near copies, shared passages, nulls, blanks, repeated rows and one long text."""
    a, b, shared = sentence(1, 200), sentence(2, 120), sentence(3, 60)
    texts = [" ".join(a), " ".join(a).upper(), " ".join(changed(a, 50)), " ".join(changed(a, 50, 100)), " ".join(changed(a, 50, 100, 150)),
             " ".join(b) + "\n" + " ".join(shared), " ".join(shared) + " \t\r\n" + " ".join(sentence(4, 80)), " ".join(b[:3]), " ".join(b[:3]), "", " \n ", None,
             "x y " * 60, "été 日本 😀 " + " ".join(sentence(5, 40)), " ".join(sentence(6, 60_000))]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "clash", "clash", 1) for i, t in enumerate(texts)]
    rows += [rows[0], (None, " ".join(a), None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
