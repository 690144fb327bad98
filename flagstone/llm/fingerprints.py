"""Bottom-k sketches of word shingles as column expressions.

A sketch is the ascending list of the k smallest distinct hashes of a text's
five-word shingles; hashes have 63 bits and are kept as negative numbers. Sketches of parts merge into the sketch of the whole, and
two sketches estimate resemblance (Jaccard), containment and the number of
distinct shingles. A text of one to four words has itself as its only shingle;
null or blank texts have an empty sketch, and two empty sketches are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm.text_columns import let, windows, words

WORDS = 5
SIZE = 256


def lowest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SIZE) -> Column:
    return lowest(let(words(text), lambda tokens: windows(tokens, WORDS, lambda x: x.bitwiseOR(F.lit(-(2**63))))), size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together; shingles across their border are not in either."""
    return lowest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1."""
    shared = let(merge(a, b, size), lambda both: F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(shared)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch size."""
    share = (F.get(a, F.size(a) - 1).cast("double") + 2.0**63) / 2.0**63
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; 1 for an empty first sketch."""
    likeness = resemblance(a, b, size)
    shared = likeness * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a base64 string of its 8-byte hashes."""
    return F.translate(F.base64(F.unhex(F.array_join(F.transform(a, F.hex), ""))), "\r\n", "")


def _bucket(key: Column, splits: list[int]) -> Column:
    """Number of the last split at or below the key, looked up in a coarse and a fine list."""
    step = max(1, round(len(splits) ** 0.5))
    listed = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    below = lambda values: F.size(F.filter(values, lambda x: x <= key))
    coarse = F.greatest(below(listed(splits[::step])) - 1, F.lit(0)) * step
    return let(coarse, lambda c: c + below(F.slice(listed(splits), c + 1, step)) - 1)


def with_next(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add to each document, as `next`, the given values of the next one by doc_id; the last one gets the first's.

    Documents go to ranges of ids; the first of each range is also sent to the range before it, so no
    task sees more than its range. Null ids come first; equal ids are ordered by their text.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))))
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.min("_key").alias("low"), F.percentile_approx("_key", shares, 50 * ranges).alias("splits")).first()
    splits = sorted({found["low"], *(found["splits"] or [])} - {None}) or [0]
    bucket = _bucket(F.col("_key"), splits)
    lower = F.get(F.split(F.lit(",".join(map(str, splits))), ",").cast("array<bigint>"), F.col("_bucket"))
    place = lambda b, guest: F.struct(b.cast("int").alias("b"), F.lit(guest).alias("guest"))
    own, guest = place(F.col("_bucket"), False), place(F.pmod(F.col("_bucket") - 1, F.lit(len(splits))), True)
    placed = docs.withColumn("_bucket", bucket).withColumn("_place", F.explode(F.when(F.col("_key") == lower, F.array(own, guest)).otherwise(F.array(own))))
    placed = placed.withColumn("_b", F.col("_place.b")).repartition("_b").withColumns(columns)
    order = Window.partitionBy("_b").orderBy("_place.guest", "_key", "text")
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_place.guest")).drop("_key", "_bucket", "_place", "_b")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Compare each text with itself after its second half was replaced by the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs, {"body": F.col("text"), "marks": sketch(F.col("text"))})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.body", F.lit(1), half))
    docs = docs.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "marks", F.col("next.marks").alias("next_marks"), edited.alias("edited"))
    docs = docs.withColumn("edited_marks", sketch(F.col("edited"))).withColumn("edited_sha256", F.sha2("edited", 256))
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("marks")).alias("fingerprint"), as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        resemblance(F.col("marks"), F.col("edited_marks")).alias("near_edited"), resemblance(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
