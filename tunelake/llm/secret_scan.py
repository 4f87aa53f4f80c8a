"""Finding credentials by their formats and by the entropy of sliding windows, with built-in functions only."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tunelake.llm.frames import with_text
from tunelake.llm.spans import (
    SPANS_TYPE,
    as_spans,
    let,
    find_regex_matches,
    running_max_ends,
    redact,
)


@dataclass(frozen=True)
class SecretFormat:
    """A known shape of secret. A match counts if its `group` has at least `shortest` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet that secrets are written in, and the bits a character from which a window of it looks random."""

    kind: str
    alphabet: str
    threshold: float


FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", "[0-9a-f]{24,}"),
)

ENTROPY_WINDOW = 20
# Each threshold is reached by about 19 in 20 random strings of WINDOW characters. The last alphabet holds the others.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.digits + string.ascii_uppercase, 3.5),
    CharacterClass(
        "entropy_base64", string.digits + string.ascii_letters + "+/_-", 3.75
    ),
)

# Strings that are varied enough to look random but are no secrets.
ALLOW_LIST = (
    # Words, names and paths without any digit; numbers without any letter.
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    # UUIDs, and integrity hashes of packages.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    # Slugs and paths made of words and numbers.
    r"^/?(?:(?:[A-Z]?[a-z]++[0-9]{0,2}+|[0-9]++)(?:[/_-]++|$)){3,}+$",
    # Placeholders and spelled-out alphabets.
    r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",
)


def peak_entropy(value: Column, alphabet: str, window: int = ENTROPY_WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any `window` characters in a row; 0 if there are fewer.

    The entropy is log2(window) - sum(c log2 c) / window over the counts c. Sliding on changes two counts, so
    only their two terms of the sum are replaced.
    """

    def term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def state(counts: Column, total: Column, peak: Column) -> Column:
        return struct(counts.alias("counts"), total.alias("total"), peak.alias("peak"))

    def slide(before: Column, step: Column) -> Column:
        counts = before["counts"]
        enters = step["enters"]
        leaves = step["leaves"]
        entering = counts[enters]
        leaving = coalesce(get(counts, leaves), lit(0))
        change = term(entering + 1) - term(entering) + term(leaving - 1) - term(leaving)
        moved = transform(
            counts,
            lambda count, code: count
            + (code == enters).cast("int")
            - (code == leaves).cast("int"),
        )
        return let(
            before["total"] + when(enters == leaves, 0.0).otherwise(change),
            lambda total: state(
                moved,
                total,
                greatest(
                    before["peak"],
                    when(step["full"], math.log2(window) - total / window),
                ),
            ),
        )

    def steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, at: struct(
                code.alias("enters"),
                coalesce(get(codes, at - window), lit(-1)).alias("leaves"),
                (at >= window - 1).alias("full"),
            ),
        )

    codes = transform(
        split(value, ""), lambda letter: position(letter, lit(alphabet)) - 1
    )
    empty = state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(0.0))
    return aggregate(let(codes, steps), empty, slide, lambda last: last["peak"])


def _format_spans(text: Column, rank: int, shape: SecretFormat) -> Column:
    def long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], shape.pattern, shape.group))
            >= shape.shortest
        )

    return as_spans(
        F.filter(find_regex_matches(text, shape.pattern), long_enough), rank, shape.kind
    )


def _candidate_pattern(letters: CharacterClass) -> str:
    return f"[{letters.alphabet}]{{{ENTROPY_WINDOW},}}"


def _entropy_spans(text: Column, allow_list: Sequence[str]) -> Column:
    def suspect(value: Column) -> Column:
        return (
            ~value.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else lit(True)
        )

    def of_class(rank: int, letters: CharacterClass) -> Column:
        def looks_random(match: Column) -> Column:
            return suspect(match["value"]) & (
                peak_entropy(match["value"], letters.alphabet) >= letters.threshold
            )

        return as_spans(
            F.filter(
                find_regex_matches(text, _candidate_pattern(letters)), looks_random
            ),
            rank,
            letters.kind,
        )

    # An allowed string also excuses the narrower candidates inside it: it covers them and is dropped afterwards.
    widest = _candidate_pattern(CHARACTER_CLASSES[-1])
    allowed = as_spans(
        F.filter(
            find_regex_matches(text, widest), lambda match: ~suspect(match["value"])
        ),
        -1,
        "allowed",
    )
    found = concat(
        allowed,
        *(
            of_class(rank, letters)
            for rank, letters in enumerate(CHARACTER_CLASSES, len(FORMATS))
        ),
    )
    any_suspect = exists(regexp_extract_all(text, lit(widest), 0), suspect)
    return when(any_suspect, found).otherwise(array().cast(SPANS_TYPE))


def _drop_contained_spans(spans: Column) -> Column:
    """Keep every span of a known format, and the entropy spans that no other span contains."""

    def uncovered(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, at: (span["rank"] < len(FORMATS)) | (span["end"] > reach[at]),
        )

    keyed = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    widest_first = sort_array(keyed)["span"]
    kept = let(
        widest_first,
        lambda ordered: let(
            running_max_ends(ordered), lambda reach: uncovered(ordered, reach)
        ),
    )
    return sort_array(F.filter(kept, lambda span: span["rank"] >= 0))


def secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """The sorted spans of the secrets in a text.

    Matches of the known formats are always reported. So is a run of one character class in which some window
    reaches the class's entropy threshold, unless a pattern of `allow_list` matches it or another span holds it.
    """
    whole = coalesce(text, lit(""))
    known = [_format_spans(whole, rank, shape) for rank, shape in enumerate(FORMATS)]
    return _drop_contained_spans(concat(*known, _entropy_spans(whole, allow_list)))


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add `spans`, the secrets in each whole `text`, without a shuffle.

    Every row is scanned on its own, so repeated rows stay repeated and an empty table stays empty. A null or
    empty text has no spans. Other columns pass through, null or not; one named `spans` is replaced.
    """
    return docs.withColumn("spans", secret_spans(col("text"), allow_list))


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """The same rows and columns with each secret replaced by its kind in brackets. A null text stays null."""
    text = col("text")
    return with_text(
        docs, let(secret_spans(text, allow_list), lambda spans: redact(text, spans))
    )
