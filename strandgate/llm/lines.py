"""Remove exact and near-duplicate lines by edit distance, using only DataFrame operations.

Lines are shuffled as hashes. An initial join on segment hashes finds the few lines that share a
segment with a different line; only those are fetched, sketched, paired and verified. Matching pairs
are aggregated on the fly and never stored, so the data written grows only with the number of lines.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, ltrim, xxhash64

from strandgate.functions.sql import exprs, eval_once
from strandgate.llm import edit_distance
from strandgate.llm.crowded_segments import BUCKET_KEYS, split_skewed_buckets
from strandgate.llm.identity import KEY, NULL_ID_SENTINEL, wrap_with_key, unwrap_rows
from strandgate.runtime import materialize, materialize_with_metrics, scratch_table
from strandgate.scaling.graph import connected_components
from strandgate.scaling.joins import Lookup, salted_join

_LINES_EXPR = r"split(text, '\n')"
_NEWLINE_COUNT_EXPR = r"octet_length(text) - octet_length(replace(text, '\n'))"
_CHECKSUM_EXPR = "unhex(md5(line)) AS checksum"
_POSITION_EXPR = "struct(id, digest, line_no)"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_chars: int = 32
) -> DataFrame:
    """Deduplicate the lines of ``text`` across the corpus, keeping the first line of each cluster.

    Lines are split on LF. Two lines are linked if they are equal, or if both have at least
    ``min_chars`` characters and are at most ``max_edits`` edits apart; a cluster is a connected
    component of these links. Lines are ordered by ``doc_id``, nulls last, then by line number.
    Whitespace-only lines are always kept.

    Adds ``n_lines``, ``n_removed`` and ``shared_lines``, which has an entry for each line in a
    cluster of two or more: its zero-based ``line_no``, the cluster's first line as ``class_doc_id``
    and ``class_line_no``, its ``n_links`` to non-identical lines, and whether it was ``removed``.

    Null text stays null and, like empty text, has no lines. Rows with the same id and text count
    as one document and get the same result. Existing columns with the output names are overwritten.
    Texts are never truncated, and empty input gives empty output.
    """
    keyed_docs = wrap_with_key(docs)
    lines = keyed_docs.selectExpr(*KEY, f"posexplode({_LINES_EXPR}) AS (line_no, line)")
    lines = lines.where(ltrim("line", lit(string.whitespace)) != "")
    components = _Candidates(lines, max_edits, min_chars).classes()
    occurrences = materialize(lines.selectExpr(*KEY, "line_no", _CHECKSUM_EXPR))
    clusters = _build_line_clusters(occurrences, components)
    entry_expr = f"""struct(line_no, nullif(first.id, {NULL_ID_SENTINEL}) AS class_doc_id,
        first.line_no AS class_line_no, n_links, {_POSITION_EXPR} > first AS removed)"""
    shared_lines_by_doc = (
        clusters.join(occurrences, "id, digest, line_no")
        .groupBy(*KEY)
        .agg(*exprs(f"sort_array(collect_set({entry_expr})) AS shared_lines"))
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), gone), line_no -> lines[line_no])"
    deduplicated = (
        Lookup.computed(shared_lines_by_doc, *KEY)
        .join(keyed_docs.drop("text"), "id", "left")
        .selectExpr("row", "nvl(shared_lines, array()) AS shared_lines", "row.text")
        .withColumn("gone", expr("filter(shared_lines, each -> each.removed).line_no"))
        .withColumn(
            "lines", expr(eval_once(f"IF(size(gone) > 0, {_LINES_EXPR}, NULL)"))
        )
        .selectExpr(
            "row",
            f"IF(size(gone) = 0, text, array_join({retained_lines_expr}, '\\n')) AS text",
            f"IF(text <> '', {_NEWLINE_COUNT_EXPR} + 1, 0) AS n_lines",
            "size(gone) AS n_removed",
            "shared_lines",
        )
    )
    return unwrap_rows(deduplicated, "text", "n_lines", "n_removed", "shared_lines")


def find_similar_lines(
    lines: DataFrame, max_edits: int = 3, min_chars: int = 32
) -> DataFrame:
    """Return each pair (node, other) of distinct ``line`` values at most ``max_edits`` apart.

    Both columns hold the MD5 of the line. Lines shorter than ``min_chars`` are ignored.
    """
    return _Candidates(lines, max_edits, min_chars).links().select("node", "other")


class _Candidates:
    """The index and probe sides of the segment join, filtered to lines that may have a match.

    Lines with a shared segment and compatible lengths are compared in the join condition, starting
    with their sketches. Skewed segments are first split into finer ones. If no segment separates
    the lines in a bucket, salting distributes them across tasks.
    """

    def __init__(self, lines: DataFrame, max_edits: int, min_chars: int):
        eligible_lines = lines.selectExpr("line", "length(line) AS length").where(
            f"length >= {min_chars}"
        )
        eligible_lines = eligible_lines.withColumn("tag", xxhash64("line"))
        candidate_tags = Lookup.computed(
            _find_candidate_tags(eligible_lines, max_edits, min_chars), "tag"
        )
        candidate_lines = scratch_table(
            candidate_tags.join(eligible_lines, "line")
            .select("line", "length")
            .distinct()
            .selectExpr(
                _CHECKSUM_EXPR,
                "line",
                "length",
                f"{edit_distance.sketch('line')} AS sketch",
            )
        )
        index, probes = split_skewed_buckets(
            *build_index_and_probes(candidate_lines, max_edits, min_chars), max_edits
        )
        index = index.selectExpr(
            *BUCKET_KEYS, "checksum AS other", "sketch AS other_sketch"
        )
        probes = probes.selectExpr(*BUCKET_KEYS, "gap", "checksum AS node", "sketch")
        is_candidate = edit_distance.may_be_within(
            "sketch", "other_sketch", "gap", max_edits
        )
        is_candidate += " AND (gap > 0 OR node > other)"
        # Attach line text only to probes that have a candidate match, and to their buckets.
        probes = materialize(
            salted_join(probes, index, BUCKET_KEYS, "node", "semi", is_candidate)
        )
        index = index.join(probes.select(BUCKET_KEYS).distinct(), BUCKET_KEYS)
        self._probes = materialize(_attach_lines(probes, candidate_lines, "node"))
        self._index = materialize(_attach_lines(index, candidate_lines, "other"))
        is_first_shared_segment = (
            "segment = array_min(array_intersect(node_segments, other_segments))"
        )
        distance = edit_distance.banded_distance("node_line", "other_line", max_edits)
        self._is_link = (
            f"{is_candidate} AND {is_first_shared_segment} AND {distance} IS NOT NULL"
        )

    def links(self) -> DataFrame:
        """Return each verified pair (node, other) exactly once."""
        return salted_join(
            self._probes, self._index, BUCKET_KEYS, "node", also=self._is_link
        )

    def classes(self) -> DataFrame:
        """Return each linked line as a ``node`` with its degree (``count``) and ``component``.

        The first join finds each line's degree and smallest neighbour, which groups near-duplicates
        around a few hubs. The second join verifies only pairs assigned to different hubs.
        """
        edges = self.links().selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        node_stats, metrics = materialize_with_metrics(
            edges.groupBy("node").agg(
                *exprs("count(*) AS count", "min(other) AS other")
            ),
            has_forks="any(count > 1)",
        )
        forest = node_stats.select("node", "other")
        if metrics["has_forks"]:
            hubs = node_stats.where("count > 1").selectExpr(
                "node", "least(node, other)"
            )
            probes = self._probes.join(hubs.toDF("node", "hub"), "node")
            index = self._index.join(hubs.toDF("other", "other_hub"), "other")
            is_cross_hub = f"hub <> other_hub AND {self._is_link}"
            cross_hub_edges = salted_join(
                materialize(probes), index, BUCKET_KEYS, "node", also=is_cross_hub
            )
            forest = forest.union(cross_hub_edges.select("hub", "other_hub").distinct())
        return connected_components(forest).join(node_stats.drop("other"), "node")


def _attach_lines(df: DataFrame, lines: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate rows and attach each one's line and full segment set, to verify pairs only once."""
    return (
        df.groupBy(df.drop("segment").columns)
        .agg(collect_set("segment").alias(f"{key_col}_segments"))
        .join(
            lines.selectExpr(f"checksum AS {key_col}", f"line AS {key_col}_line"),
            key_col,
        )
        .withColumn("segment", explode(f"{key_col}_segments"))
    )


def build_index_and_probes(
    lines: DataFrame, max_edits: int, min_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Explode rows with ``line`` and ``length`` into index and probe rows, one per ``segment``.

    A probe's ``length`` is that of its target lines, which are ``gap`` characters shorter.
    """
    target_lengths_expr = f"explode(sequence(greatest(length - {max_edits}, {min_chars}), length)) AS sought"
    probes = _segments(
        lines.selectExpr("*", target_lengths_expr), max_edits, probing_for="sought"
    )
    probe_columns = {"gap": expr("length - sought"), "length": col("sought")}
    return _segments(lines, max_edits), probes.withColumns(probe_columns)


def _segments(
    lines: DataFrame, max_edits: int, probing_for: str | None = None
) -> DataFrame:
    """Return one row per ``segment`` of each line, or per probe for the length in ``probing_for``."""
    length_class = edit_distance.length_class(probing_for or "length", max_edits)
    # When every character is one byte, slicing the binary value avoids scanning the line.
    byte_keys, char_keys = (
        edit_distance.segment_keys(
            line_expr, "length", "size", max_edits, bool(probing_for)
        )
        for line_expr in ("binary(line)", "line")
    )
    keys = f"IF(length = octet_length(line), {byte_keys}, {char_keys})"
    lines_with_size = lines.selectExpr("*", f"{length_class} AS size")
    return lines_with_size.selectExpr("*", f"explode({keys}) AS segment")


def _find_candidate_tags(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the ``tag`` of each line on either side of a segment match with a different line.

    The index has one row per segment, so the join never produces more rows than there are probes.
    If several lines share a segment, each detects the match through its own probes.
    """
    index = _segments(lines, max_edits).groupBy("segment")
    index = index.agg(F.min("tag").alias("lowest"), F.max("tag").alias("highest"))
    min_length = f"greatest(length - {max_edits}, {min_chars})"
    max_class, min_class = (
        edit_distance.length_class(length, max_edits)
        for length in ("length", min_length)
    )
    target_lengths = (
        f"IF({max_class} = {min_class}, array(length), array(length, {min_length}))"
    )
    probes = _segments(
        lines.selectExpr("*", f"explode({target_lengths}) AS sought"),
        max_edits,
        "sought",
    )
    return (
        probes.select("segment", "tag")
        .join(index, "segment")
        .where("tag <> lowest OR tag <> highest")
        .selectExpr("explode(array(tag, lowest)) AS tag")
        .distinct()
    )


def _build_line_clusters(occurrences: DataFrame, components: DataFrame) -> Lookup:
    """Map the ``checksum`` of each duplicated line to its cluster's first position and ``n_links``."""
    duplicates = materialize(
        occurrences.groupBy("checksum")
        .agg(
            *exprs(
                f"min({_POSITION_EXPR}) AS own_first",
                f"max({_POSITION_EXPR}) AS own_last",
            )
        )
        .join(components.withColumnRenamed("node", "checksum"), "checksum", "left")
        .where("own_first < own_last OR component IS NOT NULL")
    )
    exact_duplicates = duplicates.where("component IS NULL")
    near_duplicates = duplicates.where("component IS NOT NULL")
    first_positions = near_duplicates.groupBy("component").agg(
        F.min("own_first").alias("first")
    )
    clustered = Lookup.computed(first_positions, "component").join(
        near_duplicates, "checksum"
    )
    return Lookup.computed(
        exact_duplicates.selectExpr(
            "checksum", "own_first AS first", "0L AS n_links"
        ).union(clustered.select("checksum", "first", "count")),
        "checksum",
    )
