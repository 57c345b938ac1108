"""Small synthetic corpora, and reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th he in er an re on ing ed tion ly sh",
    "de": "sch ei en ung ich keit ä ü ß ge ver tz",
    "es": "ción os ar ñ do que ll ue ad ía rr mente",
    "ru": "ст но ов ен ть ра ко ый ще ия жи пр",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "😀 é 中文 \x00\x85",
    "<|endoftext|>",
    "12 345 !?",
]
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "rank",
    "size",
    "score",
    "count",
    "owner",
    "node",
    "_salt",
    "a.b",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[dict | str | None]
) -> DataFrame:
    """Create a documents DataFrame from dicts or texts. IDs default to the 0-based row index."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    rows = [{"doc_id": index} | row for index, row in enumerate(rows)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
