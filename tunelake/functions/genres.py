"""Map free-text genre tags to broad categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

# Broad categories in order of precedence, each with the keywords to match as substrings of a tag.
GENRE_CATEGORIES = {
    "hip-hop": ("hip-hop", "hip hop", "rap", "drill", "grime"),
    "electronic": ("electro", "edm", "house", "techno", "dubstep", "trance", "synth"),
    "jazz": ("jazz", "bebop", "swing", "blues"),
    "r-n-b": ("r&b", "rnb", "soul", "funk"),
    "country": ("country", "bluegrass", "americana"),
    "classical": ("classical", "orchestra", "symphony", "chamber", "opera", "baroque"),
    "latin": ("latin", "reggaeton", "salsa", "cumbia", "bossa nova"),
    "folk": ("folk", "singer-songwriter"),
    "rock": ("rock", "metal", "punk", "grunge", "alternative"),
    "pop": ("pop",),
}


def categorize_genres(joined_tags: Column) -> Column:
    """Return the first category that matches any of the comma-separated tags, or `other` if none does.

    Keywords contain no commas, so a match cannot span two tags.
    """
    lowercase_tags = lower(joined_tags)
    matches = [
        when(lowercase_tags.rlike("|".join(keywords)), category)
        for category, keywords in GENRE_CATEGORIES.items()
    ]
    return coalesce(*matches, lit("other"))
