"""Synthetic test documents and reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hearthmap.llm.tokenizer import read_tokenizer
from tests.support import make_df

STOP_WORDS = "the of and to in a is that for with".split()
SYLLABLES = "ba ke lo mi nu ra se ti vo wa pen dor".split()
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(words: int, seed: int) -> str:
    """Generate sentence-like text with a realistic stop word ratio."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        return word + "." * (rng.random() < 0.08)

    return " ".join(generate_word() for _ in range(words))


def junk(words: int, seed: int) -> str:
    """Generate low-quality text using one of three noise patterns, selected by ``seed``."""
    tokens = prose(words, seed).split()
    return (" | ".join(tokens), "### ".join(tokens), "!! ".join(tokens).upper())[
        seed % 3
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"x{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One\ttwo  THREE\n",
    "﻿naïve café Ünïcode 日本語 😀   \x00 \x85 it's <|endoftext|> 3.14,5",
    "line\n\nline\nline \n \n \nline",
    "a " * 40,
    "x" * 5_000,
    prose(60_000, seed=1),
]

# Covers negative, very large and null ids, plus duplicate ids with identical and with different text.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    (2**62, prose(30, seed=2)),
    (None, prose(30, seed=3)),
    (None, None),
    (50, prose(40, seed=4)),
    (50, prose(40, seed=4)),
    (50, prose(40, seed=5)),
]


def documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame, adding dummy ``extra_columns`` to test name collisions."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.select("*", *(lit("extra").alias(name) for name in extra_columns))


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def token_ids(text: str | None, end_id: int) -> list[int]:
    """Tokenize ``text`` without chunking and append ``end_id``."""
    return [*_load_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def unpacked(ids: bytes) -> list[int]:
    """Unpack a binary ``token_ids`` value into a list of ids."""
    return np.frombuffer(ids, "<u4").tolist()


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    """Return the distinct five-word shingles of ``text``."""
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    """Return (id, shingle count, component id, keep flag) for each row, using all-pairs Jaccard similarity."""
    shingle_sets = [shingle_set(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    eligible_indices = [
        index
        for index, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[index]
    ]
    for a, b in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] is not groups[b]
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [min(rows[member][0] for member in group) for group in groups]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]
