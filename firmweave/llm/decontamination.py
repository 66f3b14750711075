"""Find benchmark items inside documents, by MinHash containment search over partitions of documents by size.

An item that a long document contains is still hardly similar to it, so signatures of one fixed length would miss
it. As in LSH Ensemble (Zhu and others, 2016), documents are therefore partitioned by size, and each partition's
upper bound sets how long a signature it needs. A signature is a bottom-k MinHash: a document's k smallest shingle
hashes. Of u shingles, it misses all s that are shared with an item with a chance of at most (1 - k / u) ** s.

Items are short, so they are indexed under all their hashes. Only the documents that the search proposes are read
again, and their containment is counted on the shingles themselves. Everything runs in built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from firmweave.llm.columns import (
    FLOAT_TOLERANCE,
    extract_normalised_words,
    restore_columns,
    set_aside,
)
from firmweave.operators.frames import evaluate_once
from firmweave.operators.membership import (
    rows_with_keys,
    rows_without_keys,
    split_by_bloom_filter,
)
from firmweave.operators.skew import skew_aware_join, look_up
from firmweave.sizing import fits_broadcast, disable_broadcast
from firmweave.workspace import stage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-4

# Each size partition reaches this many times as far as the one before.
_PARTITION_GROWTH = 1.25
_MAX_HASH = 2**63 - 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_chance: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """The pairs of a document and a benchmark item of whose distinct shingles it has ``min_containment`` or more.

    Case, punctuation and spacing are ignored. A text that is null or shorter than one shingle matches nothing, on
    either side. Repeated rows count once; different texts under one id are each searched, and the best pair is
    reported. Null ids are passed on and other columns are ignored. If either table is empty, so is the result.

    Args:
        documents: ``doc_id`` and ``text``.
        benchmark: ``item_id`` and ``text``.
        miss_chance: The bound on missing a pair of the shortest item at the threshold. Others are missed less often.

    Returns:
        ``doc_id``, ``item_id``, ``containment``, and the ``shared_shingles`` and ``item_shingles`` that give it.
    """
    matches = _find_matches(
        documents, benchmark, min_containment, shingle_words, miss_chance
    )
    evidence = expr(
        "max(struct(shared_shingles / item_shingles AS containment, shared_shingles, item_shingles))"
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(evidence.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_chance: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """The rows, with all their columns and repeats, in whose text ``find_contamination`` finds no item."""
    matches = _find_matches(
        documents, benchmark, min_containment, shingle_words, miss_chance
    )
    contaminated = stage(matches.select("document").distinct(), "contaminated")
    return restore_columns(
        rows_without_keys(
            set_aside(documents, document=_row_key("doc_id")), contaminated
        )
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    width: int,
    miss_chance: float,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 <= miss_chance < 1 and width >= 1):
        raise ValueError(
            "The containment must lie in (0, 1], the miss chance in [0, 1), and a shingle needs a word."
        )
    items = stage(_items(benchmark, threshold, width), "items")
    fewest_needed = items.agg(F.min("needed")).first()[0] or 1
    texts = documents.select(_row_key("doc_id").alias("document"), "text")
    signatures = _compute_signatures(
        texts, width, depth=1 - miss_chance ** (1 / fewest_needed)
    )
    return _verify_candidate_pairs(
        stage(_find_candidate_pairs(signatures, items), "suspects"), texts, items, width
    )


def _row_key(identifier: str) -> Column:
    """Tells rows apart even if their id is null or repeated."""
    return struct(col(identifier).alias("id"), xxhash64("text").alias("text_hash"))


def _with_words(texts: DataFrame, width: int) -> DataFrame:
    worded = texts.withColumn(
        "words", evaluate_once(extract_normalised_words("text"))
    ).drop("text")
    return worded.where(size("words") >= width)


def _build_shingles(width: int) -> Column:
    starts = sequence(lit(1), size("words") - (width - 1))
    return array_distinct(
        transform(starts, lambda start: array_join(F.slice("words", start, width), " "))
    )


def _with_shingle_hashes(worded: DataFrame, width: int) -> DataFrame:
    """Add the distinct ``hashes`` of the shingles, in ascending order."""
    codes = col("codes")
    starts = sequence(lit(0), size(codes) - width)
    hashes = transform(
        starts,
        lambda start: xxhash64(*(codes[start + place] for place in range(width))),
    )
    coded = worded.withColumn("codes", transform("words", lambda word: xxhash64(word)))
    # Apart from the lambdas, which are interpreted, the sort is compiled and works on bare numbers.
    hashed = (
        coded.withColumn("hashes", hashes)
        .withColumn("hashes", evaluate_once(col("hashes")))
        .drop("codes")
    )
    return hashed.withColumn("hashes", sort_array(array_distinct("hashes")))


def _items(benchmark: DataFrame, threshold: float, width: int) -> DataFrame:
    """Each ``item`` with its ``shingles``, their ``hashes`` and how many of them are ``needed`` for a match."""
    worded = _with_words(
        benchmark.select(_row_key("item_id").alias("item"), "text").distinct(), width
    )
    items = _with_shingle_hashes(worded, width).select(
        "item", "hashes", _build_shingles(width).alias("shingles")
    )
    return items.withColumn(
        "needed", greatest(lit(1), ceil(size("shingles") * threshold - FLOAT_TOLERANCE))
    )


def _compute_signatures(texts: DataFrame, width: int, depth: float) -> DataFrame:
    """Each ``hash`` of each document's signature, and the ``ceiling`` up to which the signature lacks none."""
    partition = ceil(log(_PARTITION_GROWTH, size("hashes")))
    length = ceil(depth * F.pow(lit(_PARTITION_GROWTH), partition)).cast("int")
    sized = _with_shingle_hashes(_with_words(texts, width), width).withColumn(
        "length", length
    )
    return sized.selectExpr(
        "document",
        f"IF(length < size(hashes), hashes[length - 1], {_MAX_HASH}) AS ceiling",
        "explode(slice(hashes, 1, length)) AS hash",
    )


def _find_candidate_pairs(signatures: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs that share a hash, unless the signature already shows that too much of the item is missing."""
    index = stage(items.select("item", explode("hashes").alias("hash")), "item-index")
    if fits_broadcast(index):
        hits = signatures.join(broadcast(index), "hash")
    else:
        plausible, _ = split_by_bloom_filter(signatures, index.select("hash"))
        hits = skew_aware_join(
            stage(plausible, "plausible-hashes"), disable_broadcast(index), ["hash"]
        )
    pairs = stage(
        hits.groupBy("document", "ceiling", "item").agg(count("*").alias("hits")),
        "hits",
    )
    sized = look_up(pairs, items.select("item", "hashes", "needed"), ["item"], "inner")
    return sized.where(
        "hits + size(filter(hashes, h -> h > ceiling)) >= needed"
    ).select("document", "item")


def _verify_candidate_pairs(
    suspects: DataFrame, texts: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """The suspected pairs that really share enough shingles."""
    worded = _with_words(
        rows_with_keys(texts, suspects.select("document").distinct()), width
    )
    shingled = worded.select(
        "document", _build_shingles(width).alias("document_shingles")
    )
    wanted = look_up(suspects, items.drop("hashes"), ["item"], "inner")
    shared = size(array_intersect("document_shingles", "shingles"))
    counted = shingled.join(wanted, "document").withColumn(
        "shared_shingles", evaluate_once(shared)
    )
    return counted.where("shared_shingles >= needed").selectExpr(
        "document",
        "document.id AS doc_id",
        "item.id AS item_id",
        "shared_shingles",
        "size(shingles) AS item_shingles",
    )
