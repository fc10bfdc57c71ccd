"""Exact phrase counts from a weighted, word-level de Bruijn graph.

For phrases of up to ``order`` words, an *edge* is an n-gram of that length, weighted by its frequency. It
connects the *node* for its prefix to the overlapping node for its suffix. Only edges and segment endings are
counted directly in the text. A shorter phrase is either followed by a word or ends a segment, so its count is its
outgoing flow plus the number of segments ending with it. This gives the node counts, then each shorter length.

1. Each block of text is converted to a graph with compacted unary paths and materialized. A word is then stored
   once rather than once per edge, and repeats within a block take no extra space. Very long texts are split into
   overlapping chunks. The overlaps get negative weights, which also cancel the artificial segment endings.
2. The edges of all blocks are sorted so that those with a common prefix are adjacent. This is the only large
   shuffle. Edges are tiny, so those going to the same range partition are bundled into one row.
3. Each batch sums its flows. Partial counts at batch boundaries are merged by a small final aggregation,
   so the edges of a very frequent word can be spread over any number of tasks.

Phrases are compared by their bytes, not by hashes. Within this module every word has a trailing space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    left,
    lit,
    octet_length,
    rand,
    rtrim,
    size,
    split,
)

from hearthmap.llm.arrays import (
    to_arrow_binary,
    rebatch_by_bytes,
    lengths_to_offsets,
    make_byte_table,
    byte_mask,
    parent_indices,
    concat_ranges,
    release_memory,
    to_utf8_buffer,
)
from hearthmap.scratch import materialize
from hearthmap.session import task_count

PATHS_SCHEMA = "lang string, words string, weight bigint, ends bigint"
FLOWS_SCHEMA = "lang string, words string, weight bigint"

UNKNOWN_LANGUAGE = "und"

# Characters that end a segment, and characters that only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
ENDS_PIECE = make_byte_table(SEGMENT_DELIMITERS)
ENDS_WORD = make_byte_table(SEGMENT_DELIMITERS + WORD_DELIMITERS)
SPACE = ord(" ")

# Bytes of text that a task converts into one graph. Affects performance only, never the counts.
BLOCK_BYTES = 2**20

# Range partition boundaries are prefixes of sampled edges. These set the prefix length, sample size and sample cap.
RANGE_BOUNDARY_CHARS = 48
SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 500_000


def build_graph(
    docs: DataFrame,
    order: int,
    block_bytes: int = BLOCK_BYTES,
    stretch_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build and materialize the graph for each ``lang``, with one row per unary path.

    Every edge in a path's ``words`` has the path's ``weight``, and ``ends`` counts the segments ending at its last
    word. A segment too short for an edge becomes a path with no edges. Paths from different blocks may share edges,
    whose weights are additive. Texts are batched into blocks of ``block_bytes``; any over ``stretch_bytes`` is chunked.
    """
    if order < 2:
        raise ValueError("an edge needs at least two words")
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    text = concat(coalesce(col("text").cast("string"), lit("")), lit("\n"))

    def build_partition_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, "text", block_bytes):
            is_long = pc.binary_length(block["text"]).to_numpy() > stretch_bytes
            if len(regular_docs := block.filter(~is_long)):
                yield build_compact_paths(
                    regular_docs["lang"], regular_docs["text"], order
                )
            for row in np.flatnonzero(is_long):
                long_doc = block.slice(row, 1)
                yield from build_long_text_paths(
                    long_doc["lang"],
                    long_doc["text"][0].as_buffer(),
                    order,
                    stretch_bytes,
                )
        release_memory()

    return materialize(
        docs.select(lang.alias("lang"), text.alias("text")).mapInArrow(
            build_partition_paths, PATHS_SCHEMA
        )
    )


def count_phrases(graph: DataFrame, order: int, min_count: int) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of up to ``order`` words whose ``count`` is at least ``min_count``.

    The count of the empty phrase is the total number of words.
    """
    cuts = _compute_range_boundaries(graph, order)
    bundles = graph.mapInArrow(
        partial(_bundle_edges, order, cuts), f"{FLOWS_SCHEMA}, range int"
    )
    edges = bundles.repartitionById(len(cuts) + 1, "range").withColumn(
        "words", explode(split("words", "\n"))
    )
    sorted_edges = edges.drop("range").sortWithinPartitions("words")
    partial_counts = sorted_edges.mapInArrow(
        partial(_sum_flows, order, min_count), FLOWS_SCHEMA
    )
    counts = partial_counts.groupBy("lang", rtrim("words").alias("phrase")).agg(
        F.sum("weight").alias("count")
    )
    return counts.filter(col("count") >= min_count)


def build_compact_paths(langs: pa.Array, texts: pa.Array, order: int) -> pa.RecordBatch:
    """Build the compacted graph for a batch of texts. Each text must end with a segment delimiter."""
    words, text_indices, is_last = _split_words(texts)
    segment_ends = np.flatnonzero(is_last)
    remaining = (
        np.repeat(segment_ends, np.diff(segment_ends, prepend=-1))
        - np.arange(len(is_last))
        + 1
    )
    is_first = np.roll(is_last, 1)
    lang_ids = pc.dictionary_encode(langs).indices.to_numpy()[text_indices]

    def encode_ngrams(positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _numbers(
            _numbers(_join_words(words, positions, lengths)) * len(texts)
            + lang_ids[positions]
        )

    edge_positions = np.flatnonzero(remaining >= order)
    node_positions = np.flatnonzero(remaining >= order - 1)
    nodes, edges, node_weights = np.zeros((3, len(words)), np.int64)
    nodes[node_positions] = encode_ngrams(node_positions, order - 1)
    node_weights[node_positions] = _count_occurrences(nodes[node_positions])[0]
    edges[edge_positions] = _numbers(
        nodes[edge_positions] * len(words) + nodes[edge_positions + 1]
    )
    edge_weights, is_new = _count_occurrences(edges[edge_positions])
    # A node is unary if one incoming and one outgoing edge each carry its full weight. Those edges always
    # co-occur, so every path can be read from the text at the first occurrence of its first edge.
    positions = edge_positions[is_new]
    weights = edge_weights[is_new]
    extends_path = np.zeros(len(positions), bool)
    extends_path[1:] = (
        (np.diff(positions) == 1)
        & (weights[:-1] == weights[1:])
        & (node_weights[positions] == weights)[1:]
    )
    starts = positions[~extends_path]
    stops = positions[~np.roll(extends_path, -1)]
    end_counts = np.bincount(edges[remaining == order], minlength=len(positions))[
        edges[stops]
    ]

    short_starts = np.flatnonzero(is_first & (remaining < order))
    short_counts, is_new = _count_occurrences(
        encode_ngrams(short_starts, remaining[short_starts])
    )
    short_starts = short_starts[is_new]
    short_counts = short_counts[is_new]
    path_starts = np.concatenate([starts, short_starts])
    return pa.record_batch(
        {
            "lang": langs.take(text_indices[path_starts]),
            "words": _join_words(
                words,
                path_starts,
                np.concatenate([stops - starts + order, remaining[short_starts]]),
            ),
            "weight": np.concatenate([weights[~extends_path], short_counts]),
            "ends": np.concatenate([end_counts, short_counts]),
        }
    )


def build_long_text_paths(
    lang: pa.Array, text: pa.Buffer, order: int, stretch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build the graph for one text from chunks of about ``stretch_bytes``, subtracting their overlaps.

    Adjacent chunks overlap by one node, so each phrase lies entirely in one chunk, or in both and in their overlap.
    """
    delimiters = re.escape(SEGMENT_DELIMITERS + WORD_DELIMITERS)
    next_node_pattern = re.compile(
        b"[^%b]*[%b]+((?:[^%b]+[%b]+){%d})"
        % (delimiters, delimiters, delimiters, delimiters, order - 1)
    )

    def build_signed_paths(start: int, end: int, sign: int) -> pa.RecordBatch:
        graph = build_compact_paths(
            lang, pa.array([text[start:end].to_pybytes() + b"\n"]), order
        )
        signed_columns = {
            name: pc.multiply(graph[name], sign) for name in ("weight", "ends")
        }
        return pa.record_batch(
            {"lang": graph["lang"], "words": graph["words"], **signed_columns}
        )

    start = 0
    while overlap := next_node_pattern.match(text, start + stretch_bytes):
        yield build_signed_paths(start, overlap.end(), 1)
        yield build_signed_paths(*overlap.span(1), -1)
        start = overlap.start(1)
    yield build_signed_paths(start, len(text), 1)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased words, each word's text index, and a mask of the words that end a segment."""
    data, text_offsets = to_utf8_buffer(texts)
    in_word = ~byte_mask(data, ENDS_WORD)
    after_word = np.roll(in_word, 1)
    starts = np.flatnonzero(in_word & ~after_word)
    word_bytes = np.where(in_word, np.frombuffer(data.lower(), np.uint8), SPACE)[
        in_word | after_word
    ]
    is_last = np.zeros(len(starts) + 1, bool)
    is_last[np.searchsorted(starts, np.flatnonzero(byte_mask(data, ENDS_PIECE)))] = True
    return (
        to_arrow_binary(word_bytes, _word_offsets(word_bytes)),
        parent_indices(np.searchsorted(starts, text_offsets)),
        is_last[1:],
    )


def _word_offsets(word_bytes: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(word_bytes == SPACE) + 1)


def _phrases_to_words(phrases: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split phrases into a flat array of words and return it with each phrase's offsets into it."""
    data, byte_offsets = to_utf8_buffer(phrases)
    word_bytes = np.frombuffer(data, np.uint8)
    word_offsets = _word_offsets(word_bytes)
    return to_arrow_binary(word_bytes, word_offsets), np.searchsorted(
        word_offsets, byte_offsets
    )


def _join_words(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    """Concatenate each span of words into a string. Spans may overlap."""
    lengths = np.broadcast_to(lengths, len(starts))
    data, word_offsets = to_utf8_buffer(words.take(concat_ranges(starts, lengths)))
    return to_arrow_binary(
        np.frombuffer(data, np.uint8), word_offsets[lengths_to_offsets(lengths)]
    ).view(pa.string())


def _numbers(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as integer ids, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _count_occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's frequency and a first-occurrence mask. Ids must be assigned in order of first occurrence."""
    return np.bincount(ids)[ids], np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _compute_range_boundaries(graph: DataFrame, order: int) -> list[str]:
    """Sample boundaries that split the sorted edges into roughly equal range partitions, one per task."""
    num_tasks = task_count(graph.sparkSession)
    sample_size = min(SAMPLES_PER_RANGE * num_tasks, MAX_SAMPLES)
    path_bytes = octet_length("words")
    num_draws = floor(
        path_bytes * (sample_size / (graph.agg(F.sum(path_bytes)).first()[0] or 1))
        + rand(0)
    ).cast("int")
    paths = graph.select(
        explode(array_repeat("words", num_draws)).alias("words")
    ).select(split("words", " "))
    words = paths[0]
    edge = array_join(
        F.slice(words, (rand(1) * (size(words) - 1)).cast("int") + 1, order), " "
    )
    sample = sorted(
        text
        for (text,) in paths.select(left(edge, lit(RANGE_BOUNDARY_CHARS))).take(
            2 * sample_size
        )
    )
    return sorted(
        {sample[len(sample) * i // num_tasks] for i in range(1, num_tasks) if sample}
    )


def _bundle_edges(
    order: int, cuts: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bundle a block's edges and segment endings into one row of sorted lines per range, language and weight."""
    for edges in _expand_paths(order, batches):
        sort_indices = pc.sort_indices(
            pa.concat_arrays([pa.array(cuts, pa.string()), edges["words"]])
        ).to_numpy()
        is_boundary = sort_indices < len(cuts)
        sorted_edges = pa.table(edges.take(sort_indices[~is_boundary] - len(cuts)))
        with_range = sorted_edges.append_column(
            "range", pa.array(np.cumsum(is_boundary, dtype=np.int32)[~is_boundary])
        )
        grouped = with_range.group_by(
            ["lang", "weight", "range"], use_threads=False
        ).aggregate([("words", "list")])
        bundles = grouped.append_column(
            "words", pc.binary_join(grouped["words_list"], "\n")
        )
        yield from bundles.select(with_range.column_names).to_batches()


def _expand_paths(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand paths into their edges and the shorter suffixes that end a segment."""
    for paths in rebatch_by_bytes(batches, "words", BLOCK_BYTES):
        words, path_offsets = _phrases_to_words(paths["words"])
        path_indices = parent_indices(path_offsets)
        lengths = np.minimum(
            path_offsets[path_indices + 1] - np.arange(len(path_indices)), order
        )
        weights = np.where(
            lengths == order,
            paths["weight"].to_numpy()[path_indices],
            paths["ends"].to_numpy()[path_indices],
        )
        edges, suffixes = (
            pa.table(
                {
                    "lang": paths["lang"].take(path_indices[positions]),
                    "words": _join_words(words, positions, lengths[positions]),
                    "weight": weights[positions],
                }
            )
            for positions in map(
                np.flatnonzero, (lengths == order, (lengths < order) & (weights != 0))
            )
        )
        yield from pa.concat_tables(
            [edges, _sum_weights(suffixes)]
        ).combine_chunks().to_batches()
    release_memory()


def _sum_flows(
    order: int, min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum sorted edges and segment endings into phrase counts; emit those that reach ``min_count`` or may span batches."""
    for batch in filter(len, batches):
        batch = batch.take(np.argsort(_numbers(batch["lang"]), kind="stable"))
        words, offsets = _phrases_to_words(batch["words"])
        prefix_lengths = _common_prefix_lengths(words, offsets, _numbers(batch["lang"]))
        rows = np.arange(len(batch))
        flow = batch["weight"].to_numpy()
        results = []
        for length in range(order, -1, -1):
            # In sort order, a phrase's segment endings are directly followed by the longer phrases that extend it.
            group_starts = np.flatnonzero(prefix_lengths[rows] < length)
            rows = rows[group_starts]
            flow = np.add.reduceat(flow, group_starts)
            at_boundary = (prefix_lengths[rows] < 0) | np.roll(
                prefix_lengths[rows] < 0, -1
            )
            should_emit = (np.diff(offsets)[rows] >= length) & (
                (flow >= min_count) | at_boundary
            )
            results.append(
                [
                    rows[should_emit],
                    np.full(should_emit.sum(), length),
                    flow[should_emit],
                ]
            )
        rows, lengths, counts = np.concatenate(results, axis=1)
        phrases = _join_words(words, offsets[rows], lengths)
        yield pa.record_batch(
            {"lang": batch["lang"].take(rows), "words": phrases, "weight": counts}
        )


def _common_prefix_lengths(
    words: pa.Array, offsets: np.ndarray, lang_ids: np.ndarray
) -> np.ndarray:
    """Count the leading words each phrase shares with the previous one; -1 for the first phrase of a language."""
    lengths = np.diff(offsets)
    prefix_lengths = np.full(len(lang_ids), -1)
    matching = np.flatnonzero(lang_ids[1:] == lang_ids[:-1]) + 1
    while len(matching):
        prefix_lengths[matching] += 1
        matching = matching[
            prefix_lengths[matching]
            < np.minimum(lengths[matching], lengths[matching - 1])
        ]
        current, previous = (
            words.take(offsets[rows] + prefix_lengths[matching])
            for rows in (matching, matching - 1)
        )
        matching = matching[pc.equal(current, previous).to_numpy(zero_copy_only=False)]
    return prefix_lengths


def _sum_weights(flows: pa.Table) -> pa.Table:
    totals = flows.group_by(["lang", "words"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    return totals.select(["lang", "words", "weight_sum"]).rename_columns(
        flows.column_names
    )
