"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A spaced seed hashes the words at the positions where a mask is 1 and ignores the others (Ma, Tromp
and Li, "PatternHunter", Bioinformatics 2002). Document seeds are joined to benchmark seeds, and each
candidate match is verified by comparing the surrounding words. The masks are lossless: wherever the
allowed substitutions fall in a window, at least one mask placement avoids them all. Only built-in
Spark functions are used, and the documents are neither shuffled nor materialized: their seeds are
the probe side of the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.llm.corpus import MAX_BROADCAST_BYTES, text_or_empty
from kinwatch.operators.joins import lookup_join
from kinwatch.sources.scratch import Snapshot

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_CHUNK_WORDS = 128
_BLOOM_CELL_BYTES = 24


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapCriteria:
    """Criteria for a leak: ``n_words`` aligned words with up to ``max_substitutions`` mismatches."""

    n_words: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self) -> None:
        for mask in self.masks:
            if not mask[:1] == mask[-1:] == "1" or len(mask) > self.n_words:
                raise ValueError(
                    "A mask must begin and end with 1 and fit into a window."
                )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.n_words - len(mask) + 1)
        ]
        for substituted in combinations(range(self.n_words), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}."
                )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find benchmark overlaps, returning one row per ``doc_id``, ``item_id`` and alignment.

    ``first_word`` and ``last_word`` are the zero-based bounds of the verified seeds in the document.
    Words are lowercased runs of letters and digits. An item shorter than the window must appear in
    full, with at most the same substitution rate: by default one substitution for 7 to 12 words and
    none below that. As a result, even a single-word item flags every document that contains it.

    Benchmark seeds are broadcast if they fit in ``max_broadcast_bytes``. Otherwise a Bloom filter
    of that size is broadcast, and only the document seeds that pass it are shuffled.
    """
    # Items shorter than the window use contiguous seeds, whose mask id is their negated length.
    lengths = benchmark.select(F.size(_tokenize()).alias("n_words"))
    is_short = F.col("n_words").between(1, criteria.n_words - 1)
    run_length = _min_exact_run_length(criteria)
    run_lengths = sorted(
        length
        for (length,) in lengths.filter(is_short)
        .select(run_length)
        .distinct()
        .collect()
    )
    masks = dict(enumerate(criteria.masks)) | {
        -length: "1" * length for length in run_lengths
    }
    mask_applies = F.when(is_short, F.col("mask") == -run_length).otherwise(
        F.col("mask") >= 0
    )
    item_seeds = _generate_seeds(benchmark, "item_id", criteria, masks).filter(
        mask_applies
    )
    seeds = Snapshot(
        item_seeds.select(
            "item_id",
            "seed",
            F.col("position").alias("item_position"),
            F.col("n_words").alias("item_length"),
            _context_words(criteria).alias("expected"),
        )
    )
    doc_seeds = _generate_seeds(docs, "doc_id", criteria, masks)
    context = _context_words(criteria).alias("around")
    if seeds.n_rows * 8 * (2 * criteria.n_words + 8) <= max_broadcast_bytes:
        hits = doc_seeds.join(F.broadcast(seeds.rows), "seed").select("*", context)
    else:
        filtered_seeds = _apply_bloom_filter(
            doc_seeds, seeds.rows, max(max_broadcast_bytes // _BLOOM_CELL_BYTES, 1)
        )
        candidates = Snapshot(
            filtered_seeds.select("doc_id", "seed", "position", "last", context)
        )
        hits = lookup_join(
            candidates.rows, seeds.rows, "seed", max_table_rows=seeds.n_rows
        )

    word_matches = F.zip_with(
        "around", "expected", lambda doc_word, item_word: doc_word == item_word
    )
    is_verified = F.exists(
        F.array(word_matches), lambda matches: _overlaps(matches, criteria)
    )
    # A filter would be pushed into the join condition and disable codegen for the join.
    verified_span = F.when(is_verified, F.array("position", "last"))
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    return (
        hits.select("doc_id", "item_id", shift, F.explode(verified_span).alias("word"))
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.min("word").alias("first_word"), F.max("word").alias("last_word"))
        .drop("shift")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and leak statistics.

    ``n_items`` counts the distinct matching item ids, and ``n_leaked_words`` is the length of the
    longest leak. Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows
    with the same id, including a null id, count as one document or item.
    """
    leak_length = F.col("last_word") - F.col("first_word") + 1
    leaks_by_item = find_leaks(docs, benchmark, criteria).groupBy("doc_id", "item_id")
    longest_leaks = leaks_by_item.agg(F.max(leak_length).alias("extent"))
    all_docs = longest_leaks.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    return all_docs.groupBy("doc_id").agg(
        (F.count("extent") > 0).alias("contaminated"),
        F.count("extent").alias("n_items"),
        F.zeroifnull(F.max("extent")).cast("bigint").alias("n_leaked_words"),
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _allowed_substitutions(width: Column, criteria: OverlapCriteria) -> Column:
    """Return the number of mismatches allowed in ``width`` aligned words (at most one window)."""
    return F.floor(width * criteria.max_substitutions / criteria.n_words)


def _min_exact_run_length(criteria: OverlapCriteria) -> Column:
    """Return the run length guaranteed to match exactly in a leaked short item of ``n_words``."""
    return F.floor(
        F.col("n_words") / (_allowed_substitutions(F.col("n_words"), criteria) + 1)
    )


def _generate_seeds(
    texts: DataFrame, id_col: str, criteria: OverlapCriteria, masks: dict[int, str]
) -> DataFrame:
    """Generate one ``seed`` per mask and word ``position``.

    ``last`` is the position of the seed's last word, and ``n_words`` is the text's word count.
    Each row also holds the seed's chunk of words (``stretch``) and its ``offset`` in that chunk.
    Chunks are short, to bound row size for any text length, and overlap by a window on both sides.
    """
    margin = criteria.n_words - 1
    padding = F.array_repeat(F.lit(None).cast("bigint"), margin)
    padded = F.concat(
        padding, F.transform(_tokenize(), lambda word: F.xxhash64(word)), padding
    )

    def split_into_chunks(words: Column) -> Column:
        n_words = F.size(words) - 2 * margin
        return F.transform(
            F.sequence(F.lit(0), n_words, F.lit(_CHUNK_WORDS)),
            lambda start: F.struct(
                n_words.alias("n_words"),
                start.alias("first"),
                F.slice(words, start + 1, _CHUNK_WORDS + 2 * margin).alias("stretch"),
            ),
        )

    # Wrap the words in a single-element array so they are evaluated once, not once per chunk.
    chunks = texts.select(
        id_col, F.inline(F.flatten(F.transform(F.array(padded), split_into_chunks)))
    )
    offsets = F.sequence(F.lit(0), F.size("stretch") - 2 * margin - 1)
    exploded = chunks.filter("first < n_words").withColumn("offset", F.explode(offsets))

    position = F.col("first") + F.col("offset")
    stack_args = []
    for mask_id, mask in masks.items():
        seed_words = [
            F.col("stretch")[F.col("offset") + (margin + i)]
            for i in _mask_offsets(mask)
        ]
        seed = F.when(
            F.isnotnull(seed_words[-1]), F.xxhash64(F.lit(mask_id), *seed_words)
        )
        stack_args += [F.lit(mask_id), seed, position + (len(mask) - 1)]
    seeds = F.stack(F.lit(len(masks)), *stack_args).alias("mask", "seed", "last")
    return exploded.select("*", position.alias("position"), seeds).filter(
        "seed IS NOT NULL"
    )


def _apply_bloom_filter(probes: DataFrame, seeds: DataFrame, n_cells: int) -> DataFrame:
    """Keep the ``probes`` that pass a Bloom filter in which each seed sets three bits of a cell."""
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    cell = F.pmod(F.shiftright("seed", 18), F.lit(n_cells)).alias("cell")
    bloom_filter = seeds.groupBy(cell).agg(F.bit_or(bits).alias("held"))
    joined = probes.select("*", cell).join(F.broadcast(bloom_filter), "cell")
    return joined.filter(bits.bitwiseAND(F.col("held")) == bits)


def _context_words(criteria: OverlapCriteria) -> Column:
    """Return the words of all windows containing a seed's first word, null-padded past the text."""
    return F.slice("stretch", F.col("offset") + 1, 2 * criteria.n_words - 1)


def _overlaps(matches: Column, criteria: OverlapCriteria) -> Column:
    """Check whether any window of ``matches`` is a leak. Entries outside either text are null."""
    width = F.least("item_length", F.lit(criteria.n_words))
    max_mismatches = _allowed_substitutions(width, criteria)

    def is_leak(start: Column) -> Column:
        window = F.slice(matches, start, width)
        n_mismatches = F.aggregate(
            window, F.lit(0), lambda acc, is_match: acc + (~is_match).cast("int")
        )
        return n_mismatches <= max_mismatches

    return F.exists(F.sequence(F.lit(1), F.lit(criteria.n_words)), is_leak)
