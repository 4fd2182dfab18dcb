"""Keyword and substring joins, implemented as equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    broadcast,
    call_function,
    col,
    concat,
    contains,
    explode,
    get,
    greatest,
    length,
    like,
    lit,
    lower,
    octet_length,
    replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from snaplake.functions.arrays import matching_names
from snaplake.operators.skew import (
    BROADCAST_BYTES,
    fits_broadcast,
    replicated_join,
    salted_join,
    splittable_join,
)

_ANCHOR_BYTES = 3


def match_keywords(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return a `keywords` array of the case-insensitive matches in `text`, in the given order."""
    conditions = {
        keyword: lower(text).contains(keyword) for keyword in map(str.lower, keywords)
    }
    return matching_names(conditions).alias("keywords")


def keyword_join(
    df: DataFrame, lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Join rows whose `keywords` arrays overlap, returning each pair once.

    The join matches on every shared keyword, then deduplicates by keeping only the first match.
    """
    left = df.withColumn("_keyword", explode("keywords")).withColumnRenamed(
        "keywords", "_left"
    )
    right = lookup.withColumn("_keyword", explode("keywords"))
    first_shared = get(array_intersect("_left", "keywords"), 0)
    pairs = replicated_join(left, right, ["_keyword"], max_bytes)
    return pairs.filter(col("_keyword") == first_shared).drop(
        "_keyword", "_left", "keywords"
    )


def containment_join(
    texts: DataFrame,
    text: str,
    patterns: DataFrame,
    pattern_col: str,
    wildcards: bool = False,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join rows where the `text` column contains the value of `pattern_col`.

    With `wildcards`, '_' in a pattern matches any single character and '%' matches any sequence.

    Each pattern is indexed by an *anchor*, the first three bytes of its longest literal segment,
    and each text probes the index with all of its byte trigrams. A text that contains a pattern
    also contains its anchor, so no match is missed, and the cost scales with text length rather
    than the number of patterns. The few patterns that are too short share the empty anchor.
    """
    literal = col(pattern_col)
    is_match = lit(True)
    if wildcards:
        literal = _longest_string(split(pattern_col, "[%_]"))
        escaped = replace(pattern_col, lit("\\"), lit("\\\\"))
        like_pattern = concat(lit("%"), escaped, lit("%"))
        is_match = (col("_literal") == col(pattern_col)) | like(text, like_pattern)
    anchor_pos = (octet_length("_literal") >= _ANCHOR_BYTES).cast("int")
    indexed = patterns.withColumn("_literal", literal)
    indexed = indexed.withColumn(
        "_anchor", _anchor_at(col("_literal").cast("binary"), anchor_pos)
    )
    search = (
        _search_by_broadcast
        if fits_broadcast(indexed, max_bytes)
        else _search_by_shuffle
    )
    return (
        search(texts, text, indexed)
        .filter(is_match)
        .select(*texts.columns, *patterns.columns)
    )


def _search_by_broadcast(texts: DataFrame, text: str, filed: DataFrame) -> DataFrame:
    """Broadcast the indexed patterns and keep only the first occurrence of each in a text."""
    pos, literal = col("_at"), col("_literal")
    matches_at_pos = substr("_bytes", pos, octet_length(literal)) == literal.cast(
        "binary"
    )
    prefix = call_function("substring_index", col(text), literal, lit(1))
    is_first = octet_length(prefix) == pos - 1
    candidates = _explode_anchors(texts, text).join(broadcast(filed), "_anchor")
    return candidates.filter(
        when(pos == 0, contains(text, literal)).when(matches_at_pos, is_first)
    )


def _search_by_shuffle(texts: DataFrame, text: str, filed: DataFrame) -> DataFrame:
    """Shuffle anchors with a hash of their text, joining the full text back only for candidates."""
    digest = xxhash64(text).alias("_digest")
    probes = (
        _explode_anchors(texts.select(text, digest), text)
        .select("_digest", "_anchor")
        .distinct()
    )
    candidates = salted_join(probes, filed, ["_anchor"])
    pairs = splittable_join(candidates, texts.select("*", digest), ["_digest"])
    return pairs.filter(contains(text, "_literal"))


def _longest_string(texts: Column) -> Column:
    with_lengths = transform(
        texts, lambda text: struct(length(text), text.alias("text"))
    )
    return array_max(with_lengths)["text"]


def _anchor_at(utf8: Column, pos: Column) -> Column:
    """Hash the anchor at `pos`, or the empty anchor at 0. Byte offsets allow O(1) access."""
    return xxhash64(substr(utf8, pos, when(pos > 0, _ANCHOR_BYTES).otherwise(0)))


def _explode_anchors(texts: DataFrame, text: str) -> DataFrame:
    last_pos = greatest(octet_length(text) - _ANCHOR_BYTES + 1, lit(0))
    return (
        texts.withColumn("_bytes", col(text).cast("binary"))
        .withColumn("_at", explode(sequence(lit(0), last_pos)))
        .withColumn("_anchor", _anchor_at(col("_bytes"), col("_at")))
    )
