"""Detect words that are likely typos of much more frequent words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    bit_xor,
    coalesce,
    col,
    desc,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from snaplake.operators.skew import splittable_join
from snaplake.workspace import materialize

# A typo may occur once, plus once per this many occurrences of the correct word.
MIN_FREQUENCY_RATIO = 20
# Distinct names often differ by one letter ('Cython' and 'Jython'), especially short ones. Such a
# word counts as a typo only if the other word is at least this many times as frequent.
MIN_AMBIGUOUS_FREQUENCY_RATIO = 100
MIN_WORD_LENGTH = 3


def find_typos(words: DataFrame) -> DataFrame:
    """Return each misspelled `word` with its correction in `meant`.

    `words` has one row per `word`, with its frequency (`uses`) and a `trusted` flag. A typo is an
    untrusted word that is rare relative to its correction and differs from it by one deleted,
    inserted, substituted or moved letter.

    Two such words become equal after deleting at most one letter from each (symmetric delete).
    Words are joined to the most frequent word of each deletion variant, which avoids generating
    all pairs.
    """
    uses, candidate = col("uses"), col("leader")
    # Variants carry these features instead of the word, so their total size is linear in its length.
    features = words.select(
        "word",
        xxhash64("word").alias("id"),
        # Count a trusted word at least once, even if it never appears spelled correctly.
        greatest(uses, lit(1)).alias("uses"),
        "trusted",
        length("word").alias("length"),
        xxhash64(sort_array(split("word", ""))).alias("letters"),
        xxhash64(regexp_replace("word", r"[\p{L} ./-]", "")).alias("signs"),
    )
    features = materialize(features, "words")
    variants = _hash_deletion_variants(features)
    candidates = variants.filter(col("length") >= MIN_WORD_LENGTH).groupBy("variant")
    sort_key = struct("uses", "trusted", "length", "id", "letters")
    candidates = candidates.agg(F.max(sort_key).alias("leader"))

    is_outranked = (candidate["uses"] > uses) | candidate["trusted"]
    is_substitution = (candidate["length"] == col("length")) & (
        candidate["letters"] != col("letters")
    )
    is_ambiguous = is_substitution | (col("length") < MIN_WORD_LENGTH)
    max_typo_uses = when(
        is_ambiguous, candidate["uses"] / MIN_AMBIGUOUS_FREQUENCY_RATIO
    ).otherwise(1 + candidate["uses"] / MIN_FREQUENCY_RATIO)
    matches = splittable_join(variants.filter(~col("trusted")), candidates, ["variant"])
    typos = matches.filter(is_outranked & (uses <= max_typo_uses)).groupBy("id")
    typos = typos.agg(F.max(candidate)["id"].alias("meant_id"))
    # Skip words whose best correction is itself a typo.
    corrections = (
        features.join(typos, "id", "left_anti")
        .select("id", "word")
        .toDF("meant_id", "meant")
    )
    return splittable_join(
        typos.join(features, "id"), corrections, ["meant_id"]
    ).select("word", "meant")


def _hash_deletion_variants(words: DataFrame) -> DataFrame:
    """Return a `variant` hash for each word and each of its single-letter deletions.

    The hash is the XOR of all (letter, position) hashes, so a prefix XOR and a suffix XOR yield all
    variants. Digits and symbols distinguish products ('C#', 'C++'), so every hash includes them.
    """
    feature_cols = words.drop("word").columns
    # Append a null sentinel; deleting it yields the original word.
    chars = array_append(split("word", ""), lit(None).cast("string"))
    letters = words.select(*feature_cols, posexplode(chars).alias("at", "letter"))

    def running_xor(order: Column, shift: int) -> Column:
        letter_hash = when(
            col("letter").isNotNull(), xxhash64("letter", col("at") - shift)
        )
        window = (
            Window.partitionBy("id")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(bit_xor(letter_hash).over(window), lit(0))

    deletion_hash = running_xor(asc("at"), 0).bitwiseXOR(running_xor(desc("at"), 1))
    return letters.select(
        *feature_cols, xxhash64(deletion_hash, "signs").alias("variant")
    ).distinct()
