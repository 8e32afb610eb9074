"""Document fingerprints that can be merged and compared across very unequal lengths.

A fingerprint keeps every hash of a word n-gram below a fixed fraction of the
hash range. Fingerprints of parts therefore add up to that of the whole, and a
short text's fingerprint lies inside that of a long text that contains it. Of
texts with few such hashes at least the smallest ones are kept, which merge alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read
from tillroll.operators.storage import stored
from tillroll.operators.ranking import sequential_rank

SIZE = 5
FRACTION = 1 / 8
LEAST = 32
LOWEST = -(1 << 63)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _bound(fraction: float) -> int:
    return LOWEST + int(fraction * 2**64)


def fingerprint(text: Column, size: int = SIZE, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """Sorted hashes of the word n-grams of ``text``: all below ``fraction`` of the range, and the ``least`` smallest.

    A text with fewer than ``size`` words has one n-gram of all of them; a
    null, empty or blank text has an empty fingerprint.
    """
    words = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""), lambda word: F.xxhash64(word))

    def ngrams(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - size, F.lit(0))
        runs = F.transform(hashes, lambda x, i: F.when(i <= last, F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, size)])))
        return F.filter(runs, lambda x: x.isNotNull())

    def keep(hashes: Column) -> Column:
        low = F.array_distinct(F.filter(hashes, lambda x: x < _bound(fraction)))
        return _let(low, lambda kept: F.when(F.size(kept) >= least, F.array_sort(kept)).otherwise(F.slice(F.array_sort(F.array_distinct(hashes)), 1, least)))

    return _let(words, lambda hashes: _let(ngrams(hashes), keep))


def merged(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """The fingerprint of two texts' n-grams together."""
    return _let(F.array_sort(F.array_union(a, b)), lambda both: F.filter(both, lambda x, i: (x < _bound(fraction)) | (i < least)))


def _reach(hashes: Column, fraction: float, least: int) -> Column:
    """The hash up to which a fingerprint is complete."""
    last = F.element_at(hashes, -1)
    return F.when(F.size(hashes) < least, F.lit((1 << 63) - 1)).otherwise(F.greatest(last, F.lit(_bound(fraction) - 1)))


def _shared(a: Column, b: Column, whole: Callable[[Column, Column], Column], fraction: float, least: int) -> Column:
    reach = F.least(_reach(a, fraction, least), _reach(b, fraction, least))

    def ratio(end: Column) -> Column:
        below = F.filter(a, lambda x: x <= end), F.filter(b, lambda x: x <= end)
        total = F.size(whole(*below))
        return F.when(a == b, F.lit(1.0)).when(total == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(*below)) / total)

    return _let(reach, ratio)


def likeness(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints; 1 for two empty ones."""
    return _shared(a, b, F.array_union, fraction, least)


def containment(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """Estimated share, 0 to 1, of the first text's n-grams that the second has, however long that is."""
    return _shared(a, b, lambda x, _: x, fraction, least)


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of the rows of ``docs`` (doc_id, text) and of edited versions, with their likeness.

    In the edited version the last half of a text's code points gives way to
    as many from the start of the next document (or all that it has), by falling doc_id; the
    first document follows the last. A null text counts as empty, rows with
    a null doc_id are dropped, other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = stored(sequential_rank(docs.select("doc_id", F.length("text").alias("n_chars")), [F.col("doc_id").desc()], "rank"), "order")
    following = order.select(F.col("doc_id").alias("next_id"), (F.col("rank") - 1).alias("rank"))
    last = order.agg(F.max("rank")).first()[0] or 0
    following = following.withColumn("rank", F.when(F.col("rank") == 0, F.lit(last)).otherwise(F.col("rank")))
    pairs = order.join(following, "rank").select("doc_id", "next_id", F.floor(F.col("n_chars") / 2).cast("int").alias("half"))

    # Both joins take the documents by doc_id, so their texts are shuffled once.
    starts = docs.join(pairs.withColumnRenamed("doc_id", "owner"), F.col("doc_id") == F.col("next_id"))
    starts = starts.select("owner", "half", F.substring("text", F.lit(1), F.col("half")).alias("start"), fingerprint(F.col("text")).alias("next"))
    both = docs.join(starts, F.col("doc_id") == F.col("owner")).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("half")).cast("int")), "start")
    both = both.select("doc_id", "n_chars", "next", "text", edited.alias("edited"))
    both = both.select("doc_id", "n_chars", "next", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("other"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how far they tell an edited version from another text."""
    return compare_with_edits(read(spark, data_dir, "documents"))
