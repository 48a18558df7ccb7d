"""Subword segmentation using only relational operators.

The substrings of each word are joined with the piece table. The matches are the edges of the word's lattice; they
are grouped by word, and a higher-order `aggregate` runs the Viterbi algorithm over them.

For a unigram model the best path is the one with the highest total score. A BPE model's scores are merge
priorities, so their sum is meaningless. However, a sequence of pieces is the BPE encoding if and only if no merge would
apply across any of its boundaries (Berglund and van der Merwe, 2023). Such a merge is itself a lattice edge, so the
same recurrence finds the encoding by rejecting those transitions. In both cases the ids match SentencePiece's output.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fraudloom.llm.piece_model import PieceModel
from fraudloom.llm.tables import let
from fraudloom.session import create_small_df

SORT_AGG_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}
_PIECES_SCHEMA = "piece string, ids array<int>, score double, priority float, cut int, heads array<float>, tails array<float>"


def segment(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token `ids` of each `word`, preserving other columns. Words must be distinct, normalised and non-empty.

    If the input is partitioned by `word`, edges are not shuffled. With `SORT_AGG_CONF` they are not serialised either.
    """
    by_word = (
        build_lattice(words, model)
        .sortWithinPartitions(*words.columns)
        .groupBy(*words.columns)
    )
    lattices = by_word.agg(collect_list("edge").alias("edges"))
    ids = let(sort_array("edges"), _bpe_path if model.by_merges else _viterbi_path)
    return lattices.select(*words.columns, ids.alias("ids"))


def build_lattice(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return one `edge` per occurrence of a piece in a word, plus one per out-of-vocabulary character."""
    pieces = create_small_df(
        words.sparkSession, model.pieces, StructType.fromDDL(_PIECES_SCHEMA)
    )
    max_piece_length = max(len(piece.piece) for piece in model.pieces)
    start, end = col("start"), col("end")
    spans = words.withColumn("end", explode(sequence(lit(1), length("word"))))
    spans = spans.withColumn(
        "start", explode(sequence(greatest(end - max_piece_length, lit(0)), end - 1))
    )
    substrings = spans.withColumn("piece", substr("word", start + 1, end - start))
    matches = substrings.join(broadcast(pieces), "piece", "left")
    default_priorities = array(lit(-math.inf).cast("float"))
    bpe_fields = [
        when(col("cut") > 0, start + col("cut")).otherwise(-1).alias("joint"),
        col("priority"),
        coalesce("heads", default_priorities).alias("heads"),
        coalesce("tails", default_priorities).alias("tails"),
    ]
    unigram_fields = [coalesce("score", lit(model.unknown_score)).alias("score")]
    ids = coalesce("ids", _fallback_ids(col("piece"), model)).alias("ids")
    edge = struct(end, start, ids, *(bpe_fields if model.by_merges else unigram_fields))
    return matches.filter(col("ids").isNotNull() | (end - start == 1)).select(
        *words.columns, edge.alias("edge")
    )


def _fallback_ids(character: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return array(lit(model.unknown_id))
    byte_ids = expr(f"array({', '.join(map(str, model.byte_ids))})")
    hex_bytes = (substr(F.hex(character), lit(pos), lit(2)) for pos in (1, 3, 5, 7))
    ids = array(
        *(get(byte_ids, conv(hex_byte, 16, 10).cast("int")) for hex_byte in hex_bytes)
    )
    return F.slice(ids, 1, octet_length(character))


def _viterbi_path(edges: Column) -> Column:
    """Return the best path's ids, given edges sorted by end. `best[n]` is the best path over the first `n` characters."""

    def make_path(score: Column, ids: Column) -> Column:
        return array(struct(score.alias("score"), ids.alias("ids")))

    def relax_edge(best: Column, edge: Column) -> Column:
        prefix = best[edge["start"]]
        score = prefix["score"] + edge["score"]
        is_better = when(size(best) == edge["end"], True).otherwise(
            score > best[edge["end"]]["score"]
        )
        extended = make_path(score, concat(prefix["ids"], edge["ids"]))
        return when(
            is_better, concat(F.slice(best, 1, edge["end"]), extended)
        ).otherwise(best)

    initial = make_path(lit(0.0), array().cast("array<int>"))
    return aggregate(
        edges, initial, relax_edge, lambda best: element_at(best, -1)["ids"]
    )


def _bpe_path(edges: Column) -> Column:
    """Return the BPE ids by following valid transitions. `backpointers[n]` indexes the edge that reaches position `n`.

    Exactly one valid path reaches each position, so the first valid edge is accepted. The shortest edge sorts last
    and needs no check.
    """

    def visit_edge(backpointers: Column, index: Column) -> Column:
        edge = edges[index]
        start, end = edge["start"], edge["end"]
        # A merge across the boundary ends inside this piece, so it sorts between the two pieces.
        merge_indices = sequence(backpointers[start] + 1, index, lit(1))
        prev_edge = edges[backpointers[start]]
        crosses_boundary = exists(
            merge_indices,
            lambda i: (edges[i]["joint"] == start)
            & _merge_applies(edges[i], prev_edge, edge),
        )
        is_accepted = (size(backpointers) == end) & (
            (start == 0) | (edge["joint"] < 0) | ~crosses_boundary
        )
        return call_function(
            "if", is_accepted, array_append(backpointers, index), backpointers
        )

    def backtrack(backpointers: Column) -> Column:
        def prepend_edge(path: Column, _: Column) -> Column:
            start = edges[path[0]]["start"]
            return call_function(
                "if", start > 0, array_prepend(path, backpointers[start]), path
            )

        path = aggregate(
            backpointers, array(element_at(backpointers, -1)), prepend_edge
        )
        return flatten(transform(path, lambda index: edges[index]["ids"]))

    return aggregate(
        sequence(lit(0), size(edges) - 1), array(lit(-1)), visit_edge, backtrack
    )


def _merge_applies(merge: Column, prev_edge: Column, edge: Column) -> Column:
    """Check whether `merge` joins a suffix of `prev_edge` to a prefix of `edge` before another merge consumes either.

    Ties in priority go to the leftmost merge.
    """
    left_priority = get(prev_edge["tails"], merge["joint"] - merge["start"] - 1)
    right_priority = get(edge["heads"], merge["end"] - merge["joint"] - 1)
    return (
        (merge["start"] >= prev_edge["start"])
        & (merge["priority"] >= right_priority)
        & (merge["priority"] > left_priority)
    )
