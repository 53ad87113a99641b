"""Helpers for building small test corpora. All words, sites and defects are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.samples import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "block",
        "bucket",
        "centre",
        "component",
        "count",
        "draw",
        "file",
        "host",
        "id",
        "key",
    ),
    *(
        "label",
        "line",
        "line_hash",
        "n",
        "node",
        "part",
        "payload",
        "position",
        "rank",
        "row",
    ),
    *("shard", "size", "tag", "tile", "vector", "votes", "weight", "a.b"),
)

SYLLABLES = {
    "xa": ["ka", "ki", "ku", "ta", "to", "pa", "pi", "ak", "ot"],
    "yo": ["le", "lü", "re", "ri", "mö", "ne", "el", "ür", "im"],
}


def generate_text(num_words: int, seed: int, language: str = "xa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=4)) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in ``text`` with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def documents(
    texts: list[str | None], ids: list | None = None, sources: list | None = None
):
    ids, sources = ids or range(len(texts)), sources or ["site"] * len(texts)
    rows = [
        (i, text, "xa", s, text and len(text) or 0)
        for i, text, s in zip(ids, texts, sources)
    ]
    return make_df(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}
