"""Small test corpora. All texts, names and addresses are synthetic."""

import math
import os
import random
import re
from collections.abc import Iterable
from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = [
    *(
        "text_hash",
        "_key0",
        "_KEY1",
        "_found0",
        "_use0",
        "key",
        "count",
        "start",
        "end",
        "spans",
        "offset",
        "size",
    ),
    *(
        "lines",
        "words",
        "language",
        "name",
        "label",
        "score",
        "kept",
        "fingerprint",
        "origin",
        "others",
        "row",
        "a.b",
    ),
    *(
        "id",
        "rank",
        "weight",
        "vector",
        "cluster",
        "distance",
        "component",
        "n_shingles",
        "n_words",
    ),
]

# Function words and syllables for each synthetic language.
LANGUAGES = {
    "en": ("the of and to in is that it", "th er on an re ing ly sh wh ble"),
    "de": ("der die und in den von zu das", "sch ung ein keit ü ver ge ch tz pf"),
    "fr": ("de la le et les des en un", "é eau oi ment que è ier aux ai ç"),
}


def make_prose(
    rng: random.Random, n_words: int, lang: str = "en", line_words: int = 15
) -> str:
    function_words, syllables = (part.split() for part in LANGUAGES[lang])
    words = [
        (
            rng.choice(function_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) + "." for i in range(0, n_words, line_words)
    )


def make_multilingual_rows(n_languages: int, docs_per_language: int = 6) -> list[tuple]:
    """Generate (id, text, language tag) rows with a separate random vocabulary for each synthetic language."""
    rng, rows = random.Random(9), []
    for tag in (
        "q" + "".join(pair)
        for pair in islice(product(ascii_lowercase, repeat=2), n_languages)
    ):
        vocabulary = [
            "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 7)))
            for _ in range(60)
        ]
        rows += [
            (len(rows) + n, " ".join(rng.choices(vocabulary, k=120)), tag)
            for n in range(docs_per_language)
        ]
    return rows


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngram_hash(ngram: str) -> int:
    value = 0
    for char in ngram:
        value = (value ^ value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
    return value


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows with optional language and source fields."""
    padded_rows = (
        (*row, "en", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    )
    return make_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def make_edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Generate normal rows plus nulls in each column, empty, unusual and long texts, and duplicate rows and ids."""
    rng = random.Random(7)
    normal_rows = [
        (n, make_prose(rng, 120, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*LANGUAGES] * 8)
    ]
    duplicate_text = make_prose(rng, 150)
    duplicate_row = (40, make_prose(rng, 110, "de"), "de", "s1")
    return [
        *normal_rows,
        *[
            (30, None, "en", "s0"),
            (31, "", "en", "s0"),
            (32, " \t\n\r\x0b\x0c", None, None),
            (33, "one", "en", ""),
        ],
        *[
            (
                34,
                "Ünï\xa0cödé İ ẞ \x00 \x1c \x85 😀 é <|endoftext|> #*$%&|<>",
                "fr",
                "ü",
            ),
            (35, "\n\n\n", "", "s2"),
        ],
        *[
            (36, duplicate_text, "en", "s0"),
            (37, duplicate_text, "en", "s3"),
            (None, duplicate_text, "en", "s3"),
        ],
        *[
            (38, make_prose(rng, 100), None, "s2"),
            (39, make_prose(rng, 100), "en", None),
            duplicate_row,
            duplicate_row,
        ],
        *[
            (41, make_prose(rng, 90), "en", "s1"),
            (41, make_prose(rng, 90), "en", "s1"),
            (None, make_prose(rng, 90), "en", "s0"),
        ],
        *[
            (None, None, None, None),
            (-(2**63), make_prose(rng, 90), "en", "s0"),
            (2**63 - 1, "x" * 3000, "en", "s1"),
        ],
        (50, make_prose(rng, long_words), "en", "s2"),
    ]


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "vec_id long, embedding array<float>")


def make_edge_case_vectors(n_dimensions: int) -> list[tuple]:
    """Generate vectors on a coarse grid to force distance ties, plus invalid vectors, null ids and duplicate rows."""
    rng = random.Random(11)
    rows = [
        (vec_id, [rng.randint(-2, 2) / 256 for _ in range(n_dimensions)])
        for vec_id in range(150)
    ]
    prefix = [0.5] * (n_dimensions - 1)
    invalid = [
        None,
        [],
        prefix,
        [*prefix, 0, 0],
        *([*prefix, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    return [
        *rows,
        *enumerate(invalid, 200),
        rows[3],
        (3, rows[4][1]),
        (None, rows[5][1]),
        (-7, [*prefix, -900.25]),
    ]


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
