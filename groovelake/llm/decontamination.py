"""Detect benchmark contamination in documents, even when an item's numbers, names and units have been changed."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.llm.batches import (
    Columns,
    add_columns,
    build_list_array,
    map_batches,
    sliced,
    slices,
    sanitize_text_column,
)
from groovelake.llm.templates import NAME, WORD_WEIGHT, TemplateTokenizer, Windows
from groovelake.operators.joins import join_dimension
from groovelake.runtime import materialize

log = logging.getLogger(__name__)

WINDOW_SCHEMA = """
    id bigint, key bigint, position bigint, role tinyint, width int, start bigint, end bigint,
    slots array<struct<kind: tinyint, value: bigint, place: int>>
"""
# Window roles. The key hashes a template (at most half slots, over half slots, or all slots) or the exact values.
OPEN, DENSE, WORDLESS, EXACT = range(4)
# The Bloom filter uses one 64-bit word per benchmark window, clamped to these bounds (32 MB at most).
MIN_FILTER_WORDS = 1 << 17
MAX_FILTER_WORDS = 1 << 22
BLOOM_FILTER_PROBES = 4
# Benchmark windows more frequent than this may be boilerplate. Affects only the query plan, never the result.
COMMON_WINDOW_THRESHOLD = 8


@dataclass(frozen=True)
class MatchConfig:
    """Leak thresholds: matching windows of `window` tokens must cover `min_tokens` or `min_share` of an item's tokens.

    Items shorter than a window must match in full. Items shorter than `shortest_item` are indistinguishable from
    ordinary text and are skipped: `find_leaks` logs their count, and `find_skipped_items` lists them.
    For `min_tokens` and `shortest_item`, a character in a script without spaces counts as a fraction of a word.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    shortest_item: int = 5

    def is_leak(
        self, matched_tokens: Column, matched_words: Column, item_tokens: Column
    ) -> Column:
        """Return whether the weighted word count or the matched share of the item's tokens meets its threshold."""
        return (matched_words >= self.min_tokens) | (
            matched_tokens / item_tokens >= self.min_share
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document id and leaked `benchmark` item (`item_id`, `text`).

    Both sides are converted to templates and hash-joined on their token windows. Windows that align an item at the same
    document offset are checked together for slot consistency: each item value must have the same replacement
    throughout, and distinct names must stay distinct. Windows with a conflicting slot are discarded.

    A window that is mostly slots would match unrelated text. It counts only if its exact values match, or if its
    template matches and the windows at that offset together contain at least half a window of literal words. Its slots
    must be consistent with all the other windows, but cannot invalidate one that has enough literal words of its own.

    `matched_tokens` and `item_share` measure item coverage, `reparameterised` flags a changed slot, and `start` and
    `end` bound the matches in code points. Items with identical text are deduplicated, keeping the smallest id. Null
    texts are treated as empty, rows with the same id form one document, and other columns are ignored.

    A size-bounded Bloom filter of benchmark keys drops nearly all non-matching windows map-side, so shuffle size
    scales with the amount of contamination rather than the corpus. Boilerplate shared by many items, but too short
    to be a leak by itself, does not fan out into a join of all those items with every document that contains it.
    """
    if skipped_count := find_skipped_items(benchmark, matching).count():
        log.warning(
            "%d benchmark items have under %d words and are not searched",
            skipped_count,
            matching.shortest_item,
        )
    items = materialize(_build_item_windows(benchmark, matching))
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        sanitize_text_column(text_col).alias("text"),
    )
    matches = _join_windows(_build_candidate_windows(texts, items), items, matching)

    bindings = F.zip_with("were", "slots", _make_binding)
    word_offsets = F.array_except(
        F.sequence(F.lit(0), F.col("width") - 1), "were.place"
    )
    word_indices = F.transform(word_offsets, lambda offset: F.col("at") + offset)
    window = F.struct(
        "at", "role", "width", "weights", "start", "end", bindings.alias("bindings")
    )
    open_windows = F.filter("windows", lambda w: w["role"] == OPEN)
    alignments = (
        matches.groupBy(
            "id",
            "item_id",
            "item_tokens",
            (F.col("position") - F.col("at")).alias("offset"),
        )
        .agg(
            F.collect_set(window).alias("windows"),
            F.size(
                F.array_distinct(
                    F.flatten(
                        F.collect_set(F.when(F.col("role") != EXACT, word_indices))
                    )
                )
            ).alias("words"),
        )
        .withColumn("bindings", F.array_distinct(F.flatten("windows.bindings")))
        .withColumn(
            "open_bindings", F.array_distinct(F.flatten(open_windows["bindings"]))
        )
        .withColumn("broken", _conflicting_bindings(F.col("bindings")))
        .withColumn("open_broken", _conflicting_bindings(F.col("open_bindings")))
    )
    conflicts = F.when(F.col("role") == OPEN, F.col("open_broken")).otherwise(
        F.col("broken")
    )
    coverage = (
        alignments.select(
            "id",
            "item_id",
            "item_tokens",
            "words",
            "broken",
            "open_broken",
            F.inline("windows"),
        )
        .filter((F.col("role") == EXACT) | (2 * F.col("words") >= F.col("width")))
        .filter(~F.arrays_overlap("bindings", conflicts))
        .withColumn(
            "changed",
            F.exists("bindings", lambda binding: binding["was"] != binding["now"]),
        )
        .groupBy("id", "item_id", "item_tokens")
        .agg(
            F.collect_set(F.struct("at", "width", "weights")).alias("windows"),
            F.bool_or("changed").alias("reparameterised"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    return (
        coverage.withColumn("matched_tokens", _count_covered_tokens(F.col("windows")))
        .withColumn("item_share", F.col("matched_tokens") / F.col("item_tokens"))
        .filter(
            matching.is_leak(
                F.col("matched_tokens"),
                _count_covered_words(F.col("windows")),
                F.col("item_tokens"),
            )
        )
        .select(
            F.col("id").alias(id_col),
            "item_id",
            "matched_tokens",
            "item_share",
            "reparameterised",
            "start",
            "end",
        )
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per input row with its id, a `contaminated` flag and a summary of its `find_leaks` results."""
    leak_summary = (
        find_leaks(docs, benchmark, id_col, text_col, matching)
        .groupBy(F.col(id_col).alias("leaked_into"))
        .agg(
            F.count("*").alias("n_items"),
            F.sum("matched_tokens").alias("matched_tokens"),
            F.count_if("reparameterised").alias("n_reparameterised"),
            F.min("item_id").alias("first_item"),
        )
    )
    ids = docs.select(F.col(id_col).cast("bigint").alias("id"))
    return ids.join(
        leak_summary, F.col("id").eqNullSafe(F.col("leaked_into")), "left"
    ).select(
        F.col("id").alias(id_col),
        F.col("n_items").isNotNull().alias("contaminated"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_items", "matched_tokens", "n_reparameterised")
        ),
        "first_item",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop rows whose id has a leak, preserving all columns. Ids are compared with null-safe equality."""
    leaks = find_leaks(docs, benchmark, id_col, text_col, matching)
    contaminated_ids = materialize(leaks.select(F.col(id_col).alias("id")).distinct())
    return docs.join(
        contaminated_ids, docs[id_col].eqNullSafe(contaminated_ids["id"]), "left_anti"
    )


def find_skipped_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the `item_id` and word count (`words`) of each item that is too short to search for."""

    def count_words(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        tokenizer = TemplateTokenizer()
        return ([tokenizer.count_words(texts.to_pylist())] for texts in sliced(batches))

    word_counts = add_columns(
        benchmark, sanitize_text_column("text"), "words bigint", count_words
    )
    return word_counts.filter(F.col("words") < max(matching.shortest_item, 1)).select(
        "item_id", "words"
    )


def _build_item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return all windows of each distinct item, with `position`, token `weights` and item length (`item_tokens`)."""
    items = benchmark.groupBy(sanitize_text_column("text").alias("text")).agg(
        F.min("item_id").cast("bigint").alias("id")
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = TemplateTokenizer()
        for batch_slice in (
            batch[rows] for batch in batches for rows in slices(batch["text"])
        ):
            texts = batch_slice["text"].to_pylist()
            token_counts = tokenizer.count_tokens(texts)
            widths = np.minimum(token_counts, matching.window)
            item_starts = np.cumsum(token_counts) - token_counts
            widths[tokenizer.count_words(texts) < max(matching.shortest_item, 1)] = 0
            for windows in tokenizer.windows(
                texts, sorted({*widths.tolist(), matching.window} - {0})
            ):
                indices, roles = _select_windows(
                    windows, lambda keys: np.arange(len(keys))
                )
                width_mask = widths[windows.tokens.owners[indices]] == windows.width
                item_indices = windows.tokens.owners[indices[width_mask]]
                ids, keys, positions, *rest = _rows(
                    batch_slice["id"], windows, indices[width_mask], roles[width_mask]
                )
                weights = windows.tokens.weights[
                    indices[width_mask, None] + np.arange(windows.width)
                ]
                weights = build_list_array(widths[item_indices], weights.ravel())
                yield ids, keys, positions - item_starts[
                    item_indices
                ], *rest, weights, token_counts[item_indices]

    return map_batches(
        items,
        f"{WINDOW_SCHEMA}, weights array<tinyint>, item_tokens bigint",
        extract_windows,
    ).distinct()


def _build_candidate_windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the document windows that pass a Bloom filter of item keys: all usable matches and a few false positives.

    Any numeric table has wordless templates, so they are kept only within one item length of a template with words.
    """
    max_length = F.max(
        F.when(F.col("role") == WORDLESS, F.col("item_tokens")).otherwise(0)
    )
    width_stats = (
        items.groupBy("width")
        .agg(F.count("*").alias("keys"), max_length.alias("reach"))
        .collect()
    )
    widths = sorted(row.width for row in width_stats)
    radius = max((row.reach for row in width_stats), default=0)
    filter_size = min(
        max(
            1 << sum(row["keys"] for row in width_stats).bit_length(), MIN_FILTER_WORDS
        ),
        MAX_FILTER_WORDS,
    )

    def compute_filter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys in (batch["key"].to_numpy() for batch in batches):
            yield keys & filter_size - 1, _bloom_filter_masks(keys)

    filter_entries = map_batches(
        items.select("key"), "word int, bits bigint", compute_filter_entries
    )
    filter_words = (
        filter_entries.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(filter_size, np.int64)
    bloom_filter[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_filter(keys: np.ndarray) -> np.ndarray:
        stored_bits = broadcast_filter.value.take(keys & filter_size - 1)
        indices = np.flatnonzero(stored_bits)
        masks = _bloom_filter_masks(keys[indices])
        return indices[stored_bits[indices] & masks == masks]

    def generate_candidates(
        ids: pa.Array, window_chunks: Iterator[Windows]
    ) -> Iterator[Columns]:
        pending, anchors = [], np.zeros(0, np.int64)

        def select_near_anchors(windows: Windows, indices: np.ndarray) -> Columns:
            positions = windows.first + indices
            indices = indices[
                anchors.searchsorted(positions - radius)
                < anchors.searchsorted(positions + radius)
            ]
            return _rows(ids, windows, indices, np.full(len(indices), WORDLESS))

        for windows in window_chunks:
            while (
                pending
                and pending[0][0].first + pending[0][1][-1] + radius < windows.first
            ):
                yield select_near_anchors(*pending.pop(0))
            indices, roles = _select_windows(windows, probe_filter)
            is_wordless = roles == WORDLESS
            yield _rows(ids, windows, indices[~is_wordless], roles[~is_wordless])
            if radius:
                if is_wordless.any():
                    pending.append((windows, indices[is_wordless]))
                min_position = (pending[0][0] if pending else windows).first - radius
                anchors = np.union1d(
                    anchors[anchors >= min_position],
                    windows.first + indices[roles < WORDLESS],
                )
        yield from (select_near_anchors(*entry) for entry in pending)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = TemplateTokenizer()
        for batch_slice in (
            batch[rows] for batch in batches for rows in slices(batch["text"]) if widths
        ):
            candidates = generate_candidates(
                batch_slice["id"],
                tokenizer.windows(batch_slice["text"].to_pylist(), widths),
            )
            yield [
                pa.concat_arrays([pa.array(values) for values in column])
                for column in zip(*candidates)
            ]

    return map_batches(texts, WINDOW_SCHEMA, scan_batches)


def _join_windows(
    windows: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join document windows to item windows on `key`, for all document-item pairs that could be a leak.

    Wordless templates are joined only at offsets where a template with words has already aligned the item. Ids are
    wrapped in structs to make the joins null-safe.
    """
    item = F.struct(F.col("id").alias("item_id"), "item_tokens").alias("item")
    item_position = F.col("position").alias("at")
    item_slots = F.col("slots").alias("were")
    item_windows = items.select(
        "key", item, item_position, "role", "width", "weights", item_slots
    )
    boilerplate = materialize(_find_boilerplate_keys(item_windows, matching))
    is_wordless = F.col("role") == WORDLESS
    wordless, item_windows = (
        item_windows.filter(cond).drop("role", "width")
        for cond in (is_wordless, ~is_wordless)
    )
    has_boilerplate = not boilerplate.isEmpty()
    has_wordless = not wordless.isEmpty()
    if has_boilerplate or has_wordless:
        windows = materialize(windows)

    if has_boilerplate:
        matches = _join_boilerplate_last(
            windows.filter(~is_wordless), item_windows, boilerplate
        )
    else:
        matches = join_dimension(
            windows.filter(~is_wordless),
            item_windows,
            ["key"],
            "id",
            "inner",
            costly=not has_wordless,
        )
    if has_wordless:
        matches = materialize(matches)
        matches = matches.unionByName(
            _join_aligned_windows(windows.filter(is_wordless), wordless, matches)
        )
    return matches.select("*", "item.*")


def _join_boilerplate_last(
    windows: DataFrame, item_windows: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Join non-boilerplate windows first, since every leak has one, then join `boilerplate` for matched pairs only."""
    selective, deferred = (
        materialize(item_windows.join(boilerplate, ["item", "key"], how))
        for how in ("anti", "semi")
    )
    document = F.struct("id").alias("document")
    matches = materialize(join_dimension(windows, selective, ["key"], "id", "inner"))
    lookup = join_dimension(
        matches.select(document, "item").distinct(),
        deferred,
        ["item"],
        "document",
        "inner",
        costly=True,
    )
    boilerplate_matches = (
        windows.select("*", document).join(lookup, ["document", "key"]).drop("document")
    )
    return matches.unionByName(boilerplate_matches)


def _join_aligned_windows(
    windows: DataFrame, item_windows: DataFrame, matches: DataFrame
) -> DataFrame:
    """Join document windows to item windows only at the offsets established by the template matches in `matches`."""
    document = F.struct("id").alias("document")
    offset = (F.col("position") - F.col("at")).alias("offset")
    alignments = (
        matches.filter(F.col("role") != EXACT)
        .select(document, "item", offset)
        .distinct()
    )
    lookup = join_dimension(
        alignments, item_windows, ["item"], "document", "inner", costly=True
    )
    lookup = lookup.withColumn("position", F.col("offset") + F.col("at"))
    return (
        windows.select("*", document)
        .join(lookup, ["document", "position", "key"])
        .drop("document", "offset")
    )


def _find_boilerplate_keys(item_windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the common window keys of each `item` whose common and wordless windows together fall short of a leak."""
    is_wordless = F.col("role") == WORDLESS
    windows = F.col("windows")
    common_keys = (
        item_windows.filter(~is_wordless)
        .groupBy("key")
        .count()
        .filter(F.col("count") > COMMON_WINDOW_THRESHOLD)
    )
    return (
        item_windows.join(common_keys, "key", "semi")
        .unionByName(
            item_windows.filter(is_wordless).drop("key"), allowMissingColumns=True
        )
        .groupBy("item")
        .agg(
            F.collect_set(F.struct("at", "width", "weights")).alias("windows"),
            F.collect_set("key").alias("keys"),
        )
        .filter(
            ~matching.is_leak(
                _count_covered_tokens(windows),
                _count_covered_words(windows),
                F.col("item.item_tokens"),
            )
        )
        .select("item", F.explode("keys").alias("key"))
    )


def _count_covered_tokens(windows: Column) -> Column:
    positions = F.transform(
        windows,
        lambda window: F.sequence(window["at"], window["at"] + window["width"] - 1),
    )
    return F.size(F.array_distinct(F.flatten(positions))).cast("bigint")


def _count_covered_words(windows: Column) -> Column:
    # Pack each token's position and weight into one integer, because Spark deduplicates structs by comparing all pairs.
    base = WORD_WEIGHT + 1

    def pack_tokens(window: Column) -> Column:
        return F.transform(
            window["weights"],
            lambda weight, offset: (window["at"] + offset) * base + weight,
        )

    tokens = F.array_distinct(F.flatten(F.transform(windows, pack_tokens)))
    return (
        F.aggregate(
            tokens, F.lit(0).cast("bigint"), lambda acc, token: acc + token % base
        )
        / WORD_WEIGHT
    )


def _bloom_filter_masks(keys: np.ndarray) -> np.ndarray:
    """Return the bit mask for each key within its Bloom filter word."""
    return np.bitwise_or.reduce(
        [1 << (keys >> 58 - 6 * probe & 63) for probe in range(BLOOM_FILTER_PROBES)]
    )


def _select_windows(
    windows: Windows, key_filter: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and roles of windows passing `key_filter`. Dense windows try both template and exact keys."""
    by_template = windows.within_texts(key_filter(windows.keys.view(np.int64)))
    dense = np.flatnonzero(windows.dense)
    by_values = windows.within_texts(
        dense[key_filter(windows.exact[dense].view(np.int64))]
    )
    roles = np.where(
        windows.words[by_template] == 0,
        WORDLESS,
        np.where(windows.dense[by_template], DENSE, OPEN),
    )
    return np.concatenate([by_template, by_values]), np.concatenate(
        [roles, np.full(len(by_values), EXACT)]
    )


def _rows(
    ids: pa.Array, windows: Windows, indices: np.ndarray, roles: np.ndarray
) -> Columns:
    tokens, (slot_counts, kinds, values, offsets) = windows.tokens, windows.slots(
        indices, roles == EXACT
    )
    slots = pa.StructArray.from_arrays(
        [kinds, values.view(np.int64), offsets], ["kind", "value", "place"]
    )
    return (
        ids.take(tokens.owners[indices]),
        np.where(roles == EXACT, windows.exact[indices], windows.keys[indices]).view(
            np.int64
        ),
        windows.first + indices,
        roles,
        np.full(len(indices), windows.width),
        tokens.starts[indices],
        tokens.ends[indices + windows.width - 1],
        build_list_array(slot_counts, slots),
    )


def _make_binding(was: Column, now: Column) -> Column:
    return F.struct(
        was["kind"].alias("kind"), was["value"].alias("was"), now["value"].alias("now")
    )


def _conflicting_bindings(bindings: Column) -> Column:
    """Return bindings where one original value has multiple replacements, or distinct names share a replacement."""

    def is_conflict(left: Column, right: Column) -> Column:
        one_to_many = (left["was"] == right["was"]) & (left["now"] != right["now"])
        many_to_one = (
            (left["kind"] == NAME)
            & (left["was"] != right["was"])
            & (left["now"] == right["now"])
        )
        return (left["kind"] == right["kind"]) & (one_to_many | many_to_one)

    return F.filter(
        bindings,
        lambda left: F.exists(bindings, lambda right: is_conflict(left, right)),
    )
