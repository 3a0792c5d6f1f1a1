"""Detect license notices anywhere in a text, using only DataFrame functions.

Each text is split into overlapping windows of word shingles. MinHash LSH retrieves candidate templates for each
window, and candidates are verified by exact containment: the fraction of the template's shingles in the window.
Three choices make it very unlikely that LSH misses a template that would pass verification:

- Templates are grouped by size. A group's windows are twice its ``stride`` long and start every ``stride``
  shingles, so a notice fits entirely in some window even if it is 25% longer than its template.
- Shingles that appear in none of the group's templates are filtered out of each window. This preserves
  containment, can only raise the Jaccard similarity, and eliminates most windows before the shuffle.
- The number of bands is derived from the minimum Jaccard similarity that a matching window can have.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    lower,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ledgerwind.llm.corpus import drop_null_doc_ids, select_clean_text
from ledgerwind.llm.frames import TempTables, let, salted_join, materialize_table
from ledgerwind.llm.license_notices import COMMON_NOTICES

# Tables derived from the templates are broadcast, so cap the template count and total length.
MAX_TEMPLATES = 5000
MAX_TEMPLATE_CHARACTERS = 8 << 20
_HASHES_PER_BAND = 2
_WINDOW_SIZE_FACTOR = 1.25
_GROUP_KEYS = ["width", "stride"]


def scan_licenses(documents: DataFrame, **options: object) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licenses`` and, in ``notices``, the best match for each.

    ``options`` are passed to ``find_notices``. Both arrays are empty if the text is null, empty or has no notice.
    Rows with the same id are treated as one document.
    """
    best_notice = F.max(
        struct("containment", (-col("first_word")).alias("earliness"), "template")
    ).alias("best")
    per_license = (
        find_notices(documents, **options).groupBy("doc_id", "license").agg(best_notice)
    )
    notice = struct(
        "license",
        "best.template",
        "best.containment",
        (-col("best.earliness")).alias("first_word"),
    )
    per_document = per_license.groupBy("doc_id").agg(
        sort_array(collect_list(notice)).alias("notices")
    )
    all_doc_ids = (
        drop_null_doc_ids(documents).select(col("doc_id").cast("long")).distinct()
    )
    scanned = all_doc_ids.join(per_document, "doc_id", "left").withColumn(
        "notices", coalesce("notices", array())
    )
    return scanned.select("doc_id", col("notices.license").alias("licenses"), "notices")


def find_notices(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_NOTICES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Find text windows that contain at least ``min_containment`` of the shingles of a (license, notice) template.

    Each row has ``doc_id``, ``license``, the ``template`` index, the ``containment``, and the zero-based
    ``first_word`` and ``last_word`` of the match. Words are case-insensitive runs of letters and digits. A template
    shorter than ``shingle_words`` words must match in full. ``miss_probability`` bounds the chance that LSH misses
    a matching window.

    Licenses can differ by a single word, so a match is dropped if a better one covers at least half of it.
    """
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(notice) for _, notice in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"At most {MAX_TEMPLATES} templates of {MAX_TEMPLATE_CHARACTERS} characters in all will fit."
        )
    if (
        shingle_words < 1
        or not 0.5 <= min_containment <= 1
        or not 1e-12 <= miss_probability < 1
    ):
        raise ValueError(
            "shingle_words must be positive, min_containment from 0.5 to 1, miss_chance from 1e-12 to 1"
        )
    with TempTables() as temp_tables:
        template_index = _build_template_index(
            documents.sparkSession,
            templates,
            shingle_words,
            min_containment,
            miss_probability,
        )
        template_index = temp_tables.store(template_index)
        windows = temp_tables.store(_windows(documents, template_index))
        shingle_sets = windows.select(*_GROUP_KEYS, "bands", "content").distinct()
        matches = temp_tables.store(
            _verify_candidates(
                _retrieve_candidates(shingle_sets, template_index), template_index
            )
        )
        matched_windows = salted_join(
            windows, matches, [*_GROUP_KEYS, "content"], "doc_id"
        )
        return materialize_table(
            _drop_overlapping_notices(_locate_notices(matched_windows, template_index)),
            "license-notices",
        )


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def _hash_shingles(words: Column, width: int) -> Column:
    """Hash the ``width``-word shingle starting at each word. Shingles that run past the end are truncated."""
    return transform(
        words,
        lambda word, i: xxhash64(
            word, *(get(words, i + offset) for offset in range(1, width))
        ),
    )


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    width: int,
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    """Return each template's ``shingles``, the number ``needed`` to match, its group keys and its group's ``bands``."""
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    df = spark.range(0, 1, 1, 1).select(
        posexplode(template_array).alias("template", "pair")
    )
    df = df.select(
        "template",
        col("pair")[0].alias("license"),
        _words(col("pair")[1]).alias("words"),
    )
    full_shingles = F.slice(
        _hash_shingles(col("words"), width),
        1,
        greatest(size("words") - width + 1, lit(1)),
    )
    num_shingles = size("shingles")
    min_jaccard = col("needed") / (2 * col("stride") + num_shingles - col("needed"))
    num_bands = ceil(
        math.log(miss_probability) / log1p(-(min_jaccard**_HASHES_PER_BAND))
    )
    return (
        df.filter(size("words") > 0)
        .withColumns(
            {
                "width": least(size("words"), lit(width)),
                "shingles": array_distinct(full_shingles),
            }
        )
        .withColumn("needed", ceil(num_shingles * min_containment - 1e-9))
        .withColumn(
            "stride",
            F.pow(2, ceil(log2(size(full_shingles) * _WINDOW_SIZE_FACTOR))).cast("int"),
        )
        .withColumn(
            "bands", F.max(num_bands).over(Window.partitionBy(*_GROUP_KEYS)).cast("int")
        )
        .drop("words")
    )


def _windows(documents: DataFrame, template_index: DataFrame) -> DataFrame:
    """Return each group's windows that could match a template, with their ``hits`` and shingle set (``content``)."""
    widths = sorted(
        row["width"] for row in template_index.select("width").distinct().collect()
    ) or [1]
    min_needed = F.min("needed").over(Window.partitionBy(*_GROUP_KEYS))
    vocabulary = template_index.withColumn("fewest", min_needed)
    vocabulary = vocabulary.select(
        *_GROUP_KEYS, "bands", "fewest", explode("shingles").alias("shingle")
    ).distinct()

    def shingle_by_width(words: Column) -> Column:
        return array(
            *(
                struct(
                    lit(n).alias("width"), _hash_shingles(words, n).alias("shingles")
                )
                for n in widths
            )
        )

    # ``variant`` distinguishes different texts that share a ``doc_id``.
    shingled = select_clean_text(documents).select(
        "doc_id", F.hash("text").alias("variant"), "text"
    )
    shingled = shingled.select(
        "doc_id", "variant", inline(let(_words(col("text")), shingle_by_width))
    )
    doc_shingles = shingled.select(
        "doc_id", "variant", "width", posexplode("shingles").alias("word", "shingle")
    )
    last_window = floor(col("word") / col("stride"))
    return (
        doc_shingles.join(broadcast(vocabulary), ["width", "shingle"])
        .withColumn(
            "window", explode(sequence(greatest(last_window - 1, lit(0)), last_window))
        )
        .groupBy("doc_id", "variant", *_GROUP_KEYS, "bands", "fewest", "window")
        .agg(collect_set(struct("word", "shingle")).alias("hits"))
        .withColumn("content", sort_array(array_distinct("hits.shingle")))
        .filter(size("content") >= col("fewest"))
    )


def _with_band_keys(df: DataFrame, shingles_col: str) -> DataFrame:
    """Explode each shingle set into one row per LSH ``band``, with a ``key`` hashed from the band's MinHash values."""

    def min_hash(hash_index: int) -> Column:
        return array_min(
            transform(
                shingles_col, lambda shingle: xxhash64(shingle, "band", lit(hash_index))
            )
        )

    banded = df.withColumn("band", explode(sequence(lit(1), "bands")))
    return banded.withColumn(
        "key", xxhash64("band", *map(min_hash, range(_HASHES_PER_BAND)))
    )


def _retrieve_candidates(
    shingle_sets: DataFrame, template_index: DataFrame
) -> DataFrame:
    """Pair each window's ``content`` with the templates that share an LSH band key with it."""
    band_index = _with_band_keys(template_index, "shingles").select(
        *_GROUP_KEYS, "key", "template"
    )
    collisions = _with_band_keys(shingle_sets, "content").join(
        broadcast(band_index), [*_GROUP_KEYS, "key"]
    )
    return collisions.select(*_GROUP_KEYS, "content", "template").distinct()


def _verify_candidates(candidates: DataFrame, template_index: DataFrame) -> DataFrame:
    overlap = size(array_intersect("content", "shingles"))
    verified = candidates.join(
        broadcast(template_index.drop(*_GROUP_KEYS)), "template"
    ).filter(overlap >= col("needed"))
    return verified.select(
        *_GROUP_KEYS,
        "content",
        "template",
        (overlap / size("shingles")).alias("containment"),
    )


def _locate_notices(matched_windows: DataFrame, template_index: DataFrame) -> DataFrame:
    positions = F.filter(
        "hits", lambda hit: array_contains("shingles", hit["shingle"])
    )["word"]
    span = array_min(positions).alias("first_word"), (
        array_max(positions) + col("width") - 1
    ).alias("last_word")
    enriched = matched_windows.join(
        broadcast(template_index.select("template", "license", "shingles")), "template"
    )
    return enriched.select(
        "doc_id", "variant", "license", "template", "containment", *span
    ).distinct()


def _drop_overlapping_notices(notices: DataFrame) -> DataFrame:
    """Drop notices whose middle word falls inside another notice with higher containment."""
    covered_words = notices.select(
        "doc_id", "variant", "containment", explode(sequence("first_word", "last_word"))
    )
    by_word = covered_words.toDF("doc_id", "variant", "best", "middle").groupBy(
        "doc_id", "variant", "middle"
    )
    midpoints = notices.withColumn(
        "middle", shiftright(col("first_word") + col("last_word"), 1)
    )
    joined = midpoints.join(
        by_word.agg(F.max("best").alias("best")), ["doc_id", "variant", "middle"]
    )
    return joined.filter(col("containment") == col("best")).drop(
        "variant", "middle", "best"
    )
