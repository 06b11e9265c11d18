"""Text and table builders for the corpus tests. All text is synthetic."""

import random
import re
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_dataframe
from tickloom.schemas import INT, LONG, TEXT, build_schema

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
LABEL_SCHEMA = build_schema(doc_id=LONG, toxic=INT, quality=INT)
BENCHMARK_ITEM_SCHEMA = build_schema(item_id=LONG, text=TEXT)
PAGE_SCHEMA = build_schema(page_id=LONG, url=TEXT, html=TEXT)
TURN_SCHEMA = build_schema(conv_id=LONG, turn=INT, role=TEXT, text=TEXT)

# Output and internal column names used by the operators.
CLASHING_NAMES = (
    "anchor base_failed check component_id count doc draw end host id ids item_id kept key leads "
    "length margin matches n_hit n_shingles n_tokens n_words node noisy offset path piece place "
    "predicted rank row rows rule score sequence_id set spans start toxic verdict window word words"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()
_WORDS = ["the", "of", "and", "to", "in", "a", "is"] + [
    "".join(parts) for length in (2, 3) for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(_WORDS))))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, split into sentences and lines."""
    words = rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1], k=n_words)
    text = "".join(word + separator for word, separator in zip(words, separators))
    return re.sub(r"(^|\.\s)\w", lambda match: match[0].upper(), text).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def table(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    """Build a DataFrame from tuples, which may omit trailing columns."""
    return make_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(3)


def make_documents(spark: SparkSession, texts, lang: str = "en") -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_edge_case_rows() -> list[tuple]:
    """Build documents with nulls in each column, blank and huge texts, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_text = random_prose(rng, 120)
    return [
        (-1, None, None, None, None),
        (-2, "", "en", "web", 0),
        (-3, " \t\r\n\x0b\x0c", "", "web", 6),
        (-4, random_prose(rng, 150_000), "en", "web", None),
        (-5, "x" * 100_000, "en", "web", 100_000),
        (-6, duplicate_text, "en", "web", 1),
        (-6, duplicate_text, "en", "web", 1),
        (-7, random_prose(rng, 90), None, "web", 1),
        (-7, random_prose(rng, 80), "en", None, 1),
        (None, random_prose(rng, 70), "en", "web", 1),
        (None, None, "en", "web", 1),
        (-(2**63), "\x00 İß😀 六 é <|endoftext|>", "zh", "web", 1),
    ]
