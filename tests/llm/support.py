"""Small corpora that are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunelake.llm.queries import TABLES
from tunelake.session import create_small_df

SYLLABLES = {
    "aa": "ka lo mi ra tu ne sha vo".split(),
    "bb": "ung ein sch ber zü keit ach ver".split(),
    "cc": "eau qué oir ment ça ré ier ou".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "?! 12 ...", "x", "İ K É é 𝔘 😀   \x00 z"]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "spans score leaks n_words item_ids lang_pred size copies copy key count label words at group tokens start "
    "component_id rank vector shard bytes _level _stratum _place"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace randomly chosen words with tokens that are unique to the seed and position."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_replacements):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, TABLES[name]).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential ids from 0 and all other columns null."""
    return table(
        spark,
        "documents",
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_rows(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir, "documents")
    }


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def span_digest(spans: list[tuple[str, int, int]], kinds: list[str]) -> dict:
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in kinds}
    return counts | {
        "base_sha256": sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
        )
    }


def extract_span_values(text: str, spans: list[dict]) -> list[tuple[str, str]]:
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
