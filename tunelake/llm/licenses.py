"""License text detection by diagonal voting, using only DataFrame operations.

Each word n-gram shared by a text and a template votes for a diagonal: its text position minus its template
position. An exact copy puts all its votes on one diagonal, while an edited copy spreads them over a few nearby ones.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tunelake.llm.frames import select_deduplicated
from tunelake.llm.license_templates import TEMPLATES, Template
from tunelake.session import create_small_df

# Digits, lowercase letters and all non-ASCII characters.
WORD = "[0-9a-z\u0080-\U0010ffff]+"
# Broadcast up to this many template n-grams (tens of megabytes). Larger tables use a shuffle join.
BROADCAST_GRAMS = 300_000

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_COLUMNS = ("template", "label", "exact", "length", "k")


def _build_template_ngrams(
    templates: Sequence[Template], ngram_size: int
) -> list[tuple]:
    """Return every template n-gram with its position. A template shorter than `ngram_size` yields a single n-gram."""
    ngrams = []
    for template_idx, template in enumerate(templates):
        words = re.findall(WORD, template.text.translate(_ASCII_LOWERCASE_TABLE))
        if k := min(ngram_size, len(words)):
            metadata = template_idx, template.label, template.exact, len(words), k
            ngrams += [
                (*metadata, pos, words[pos : pos + k])
                for pos in range(len(words) - k + 1)
            ]
    return ngrams


def _match_template_ngrams(
    docs: DataFrame, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return a row per n-gram shared with a template, plus null-template placeholders so every document is retained."""
    rows = _build_template_ngrams(templates, ngram_size)
    schema = "template int, label string, exact boolean, length int, k int, place int, gram array<string>"
    template_ngrams = create_small_df(docs.sparkSession, rows, schema).withColumn(
        "hash", xxhash64("gram")
    )
    lowercase_text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    hashes = [
        xxhash64(*(get("words", col("at") + offset) for offset in range(k)))
        for k in sorted({len(row[-1]) for row in rows} | {ngram_size})
    ]
    doc_ngrams = (
        docs.select(
            "doc_id", regexp_extract_all(lowercase_text, lit(WORD), 0).alias("words")
        )
        .select("doc_id", "words", posexplode_outer("words").alias("at", "word"))
        .select("doc_id", "words", "at", explode(array(*hashes)).alias("rolled"))
    )
    join_cond = (col("rolled") == col("hash")) & (
        F.slice("words", col("at") + 1, col("k")) == col("gram")
    )
    return (
        doc_ngrams.join(
            (
                broadcast(template_ngrams)
                if len(rows) <= BROADCAST_GRAMS
                else template_ngrams
            ),
            join_cond,
            "left",
        )
        .filter(isnotnull("template") | (coalesce("at", lit(0)) == 0))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            *_TEMPLATE_COLUMNS,
            "at",
            "place",
        )
    )


def _aligned_words(votes: Column, k: Column) -> Column:
    """Count the words aligned in order between text and template. `votes` must be sorted by text position."""

    def make_state(
        word_count: Column, text_pos: Column, template_pos: Column
    ) -> Column:
        return struct(
            word_count.alias("words"), text_pos.alias("at"), template_pos.alias("place")
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        added = least(k, vote["at"] + k - acc["at"], vote["place"] + k - acc["place"])
        return when(
            added > 0,
            make_state(acc["words"] + added, vote["at"] + k, vote["place"] + k),
        ).otherwise(acc)

    return aggregate(
        votes,
        make_state(lit(0), lit(0), lit(0)),
        extend_alignment,
        lambda acc: acc["words"],
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 4,
    min_score: float = 0.6,
) -> DataFrame:
    """Return `n_words` and `matches` (struct<start, end, label, template, score>, in word order) for each doc_id.

    Diagonals at most `max_shift` words apart are merged into one span. Its score is the number of words aligned in
    order divided by the template or span length, whichever is greater. Spans scoring at least `min_score` are kept;
    exact templates must match on a single diagonal with score 1. `template` is an index into `templates`, word
    positions are zero-based, and ends are exclusive. Only votes and one row per document are shuffled, never texts.

    Null or empty texts have no words and no matches. Overlapping and tied matches are all reported. Rows with a
    null doc_id are dropped, and the rest are deduplicated by doc_id. Other columns are ignored, and empty input
    produces empty output.
    """
    keys = ["doc_id", "n_words", *_TEMPLATE_COLUMNS]
    diagonals = (
        _match_template_ngrams(
            select_deduplicated(docs, "doc_id", "text"), templates, ngram_size
        )
        .groupBy(*keys, (col("at") - col("place")).alias("diagonal"))
        .agg(collect_set(struct("at", "place")).alias("votes"))
    )
    window = Window.partitionBy("doc_id").orderBy("template", "diagonal")
    is_band_start = col("exact") | (
        col("diagonal") - lag("diagonal").over(window) > max_shift
    )
    bands = (
        diagonals.withColumn("opens", is_band_start)
        .withColumn("band", count_if("opens").over(window))
        .groupBy(*keys, "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )
    start = col("votes")[0]["at"]
    end = element_at("votes", -1)["at"] + col("k")
    score = _aligned_words(col("votes"), col("k")) / greatest("length", end - start)
    spans = bands.withColumns(
        {"start": start.cast("long"), "end": end.cast("long"), "score": score}
    )
    meets_threshold = col("score") >= when(col("exact"), 1.0).otherwise(min_score)
    match = when(meets_threshold, struct("start", "end", "label", "template", "score"))
    return spans.groupBy("doc_id", "n_words").agg(
        sort_array(collect_list(match)).alias("matches")
    )
