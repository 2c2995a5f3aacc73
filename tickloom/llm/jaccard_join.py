"""Near-duplicate detection using an exact Jaccard self-join on word shingles, with prefix filtering.

1. Compute each shingle's document frequency and sort each set by ascending frequency. Similar sets
   share a prefix shingle, so a document whose prefix shingles occur nowhere else can be pruned.
2. Deduplicate identical sets, keeping one representative.
3. Partition the remaining sets into size-bounded *cells*, grouped by MinHash label (``family``). Cells are
   joined on prefix shingles, so a large group of near duplicates yields cell pairs, not document pairs.
4. Filter and verify the candidates of each cell pair within one task. Each document pair belongs to one
   cell pair, so it is verified once. The task outputs only link counts and a spanning forest.

When link counts are not needed, each family that spans several cells is first joined with its most
representative set. The sets linked to it form a cluster (``crowd``). They are already connected, so
their cells are compared with all other cells but not with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import (
    broadcast_if_small,
    with_columns,
    salted_left_join,
    aggregate_by,
    union_all,
    with_group_totals,
)
from tickloom.llm.arrays import (
    group_sums,
    splitmix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
    sort_groups,
)
from tickloom.llm.blocks import (
    DocumentBlocks,
    count_keys,
    dense_key_indices,
    total_counts,
)
from tickloom.llm.components import connected_components
from tickloom.llm.frames import Arrays, settle
from tickloom.llm.set_similarity import (
    TokenSetGroup,
    min_overlap,
    connected_component_labels,
    similar_pairs,
)
from tickloom.llm.texts import TextBatch, list_column

_SETS = "doc_id long, size long, tokens array<long>, signature binary, family long"
_HASH_BITS = 57
_TOKENS_PER_PLACE = 512
_CELLS_PER_TILE = 1024
_TILES_PER_TASK = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    cell_places: int = 128,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased, and shingles are compared by hash. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. ``cell_places`` is the cell capacity in slots,
    where a large set occupies several slots; it does not affect the result. Disabling ``count_links``
    only omits ``n_links``, and makes the cost of a near-duplicate cluster linear rather than quadratic.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of linked documents). Null texts and texts without words are never
    linked, and long texts are not truncated. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text. Other columns are ignored. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word at least, and the similarity must be from 1 to 100 percent."
        )
    blocks = DocumentBlocks(docs)
    shingler = _Shingler(shingle_words, percent, blocks.key_space)
    sets = settle(
        blocks.visit(
            shingler.order_sets, _SETS, blocks.ask(shingler.count, _frequency_buckets)
        )
    )

    candidate_sets = sets.filter("signature IS NOT NULL").selectExpr(
        "doc_id", "signature", "family", "size(tokens) AS listed"
    )
    members = with_group_totals(
        candidate_sets,
        "signature",
        "doc_id",
        leader=("min", "doc_id"),
        copies=("sum", "1"),
    )
    members = settle(members.drop("signature"))
    forest = _link_similar_sets(
        members.filter("doc_id = leader"), sets, percent, cell_places, count_links
    )

    components = connected_components(
        forest.selectExpr("doc_id AS a", "root AS b")
    ).toDF("leader", "component")
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, leader, doc_id) AS component_id",
    ]
    if count_links:
        components = (
            aggregate_by(forest, ["doc_id"], links="sum(links)")
            .toDF("leader", "links")
            .join(components, "leader")
        )
        columns.append("coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links")
    members = salted_left_join(members, components, ["leader"], "doc_id")
    return (
        sets.select("doc_id", "size")
        .join(members, "doc_id", "left")
        .selectExpr(*columns)
    )


@dataclass(frozen=True)
class _Shingler:
    """Per-block steps that run before and after the global shingle frequency aggregation."""

    words: int
    percent: int
    key_space: int

    def count(self, documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return count_keys(self._sets(documents)[0] % np.uint64(self.key_space))

    def order_sets(self, documents: pa.Table, freq_buckets: np.ndarray) -> Arrays:
        """Return each set's potentially shared shingles as sorted tokens, if they meet the minimum overlap.

        A token is a shingle's frequency bucket followed by its hash, so tokens sort rarest first.
        """
        hashes, sizes = self._sets(documents)
        freq_buckets = freq_buckets[
            dense_key_indices(hashes % np.uint64(self.key_space))
        ]
        n_shared = group_sums(freq_buckets > 0, sizes_to_offsets(sizes))
        n_tokens = np.where(n_shared >= min_overlap(sizes, self.percent), n_shared, 0)
        keep_mask = (freq_buckets > 0) & np.repeat(n_tokens > 0, sizes)
        tokens = (
            freq_buckets[keep_mask].astype(np.uint64) << _HASH_BITS
            | hashes[keep_mask] >> 64 - _HASH_BITS
        )
        offsets = sizes_to_offsets(n_tokens)
        sort_groups(tokens, offsets)

        doc_ids = documents["doc_id"].to_numpy()
        signatures = [None] * len(sizes)
        minhash_labels = [None] * len(sizes)
        for row in np.flatnonzero(n_tokens):
            doc_tokens = tokens[offsets[row] : offsets[row + 1]]
            signatures[row] = (
                xxhash.xxh3_128_digest(doc_tokens)
                if n_tokens[row] == sizes[row]
                else doc_ids[row].tobytes()
            )
            minhash_labels[row] = _minhash_label(doc_tokens)
        tokens = list_column(tokens.view(np.int64), n_tokens)
        return {
            "doc_id": doc_ids,
            "size": sizes,
            "tokens": tokens,
            "signature": signatures,
            "family": minhash_labels,
        }

    def _sets(self, documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the number of hashes per text."""
        texts = TextBatch(pc.ascii_lower(documents["text"]))
        words = texts.words()
        n_words = np.diff(words.offsets)
        padded_offsets = sizes_to_offsets(np.maximum(n_words, self.words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = texts.hashes(
            words.starts, words.lengths
        )
        n_shingles = np.maximum(n_words - self.words + 1, n_words > 0)
        hashes = rolling_hashes(padded, self.words)[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ]
        sort_groups(hashes, sizes_to_offsets(n_shingles))
        distinct_mask = run_start_mask(hashes, sizes_to_group_ids(n_shingles))
        return hashes[distinct_mask], group_sums(
            distinct_mask, sizes_to_offsets(n_shingles)
        )


def _frequency_buckets(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to a 6-bit log scale, where 0 means a single document."""
    return np.minimum(np.ceil(2 * np.log2(total_counts(keys, counts))), 63).astype(
        np.uint8
    )


def _minhash_label(tokens: np.ndarray) -> int:
    """Combine two MinHashes of a set's more frequent half into a label that near duplicates tend to share."""
    median_bucket = (
        tokens[len(tokens) // 2] >> np.uint64(_HASH_BITS) << np.uint64(_HASH_BITS)
    )
    frequent_tokens = tokens[np.searchsorted(tokens, median_bucket) :]
    return (
        int(splitmix64(frequent_tokens, 1).min() ^ splitmix64(frequent_tokens, 2).min())
        >> 1
    )


def _link_similar_sets(
    distinct_sets: DataFrame,
    sets: DataFrame,
    percent: int,
    cell_places: int,
    count_links: bool,
) -> DataFrame:
    """Return a spanning forest of the linked sets; see :func:`_verify`."""
    cells = settle(_cells(distinct_sets, sets, cell_places))
    forests = []
    has_clusters = not count_links and not cells.filter("has_siblings").isEmpty()
    if has_clusters:
        sibling_cells = cells.filter("has_siblings")
        forests.append(
            settle(_verify(_with_representative_sets(sibling_cells), percent))
        )
        member_sets = sibling_cells.selectExpr("family", "inline(members)").withColumn(
            "listed", F.size("tokens")
        )
        regrouped = settle(
            _split_linked_groups(member_sets.drop("size", "tokens"), forests[0])
        )
        cells = cells.filter("NOT has_siblings").union(
            settle(_cells(regrouped, sets, cell_places))
        )
    forests.append(
        settle(
            _verify(
                _with_member_sets(
                    _candidate_cell_pairs(cells, percent, has_clusters), cells
                ),
                percent,
            )
        )
    )
    return union_all(forests)


def _with_representative_sets(cells: DataFrame) -> DataFrame:
    """Pair each cell with the set in its family that has the highest mean shingle frequency bucket."""
    mean_bucket = f"aggregate(own.tokens, 0L, (total, token) -> total + shiftright(token, {_HASH_BITS})) / own.size"
    candidates = cells.selectExpr("family", "explode(members) AS own")
    representatives = aggregate_by(
        candidates,
        ["family"],
        right=f"array(max_by(own, struct({mean_bucket}, own.doc_id)))",
    )
    return salted_left_join(cells, representatives, ["family"], "cell").selectExpr(
        "members AS left", "right"
    )


def _split_linked_groups(distinct_sets: DataFrame, linked: DataFrame) -> DataFrame:
    """Move each family's ``linked`` sets into a separate family with a negative label."""
    clustered_docs = aggregate_by(linked, ["doc_id"], n_cells="count(*)")
    return with_columns(
        distinct_sets.join(clustered_docs, "doc_id", "left"),
        family="if(n_cells > 0, ~family, family)",
    )


def _cells(distinct_sets: DataFrame, sets: DataFrame, cell_places: int) -> DataFrame:
    """Hash-partition each family into as many cells as it needs. A cell's id is its minimum ``doc_id``."""
    sized = with_group_totals(
        distinct_sets,
        "family",
        "doc_id",
        places=("sum", f"greatest(listed / {_TOKENS_PER_PLACE}, 1)"),
    )
    assignments = sized.selectExpr(
        "doc_id", "copies", "family", f"ceil(places / {cell_places}) AS n_parts"
    )
    assignments = broadcast_if_small(
        with_columns(assignments, part="pmod(xxhash64(doc_id), n_parts)")
    )
    return aggregate_by(
        assignments.join(
            sets.filter("signature IS NOT NULL").select("doc_id", "size", "tokens"),
            "doc_id",
        ),
        ["family", "part"],
        cell="min(doc_id)",
        crowd="least(family, 0)",
        has_siblings="max(n_parts) > 1",
        weight="sum(size(tokens))",
        members="collect_list(struct(doc_id, size, copies, tokens))",
    ).drop("part")


def _candidate_cell_pairs(
    cells: DataFrame, percent: int, has_clusters: bool
) -> DataFrame:
    """Return pairs of distinct cells that share a prefix token and pass the length and positional filters."""
    prefix = (
        f"slice(tokens, 1, int(size(tokens) - (size * {percent} + 99) DIV 100 + 1))"
    )
    entries = cells.selectExpr("crowd", "cell", "weight", "inline(members)").selectExpr(
        "crowd",
        "cell",
        "weight",
        "size",
        "size(tokens) AS listed",
        f"posexplode({prefix}) AS (position, token)",
    )
    keys = ["token", "crowd", "cell", "weight"]
    probes = postings = aggregate_by(
        entries,
        keys,
        least="min(size)",
        most="max(size)",
        rest="max(listed - position)",
    )
    if has_clusters:
        # Probe only the other clusters containing the token, so the join never generates intra-cluster pairs.
        token_clusters = postings.selectExpr("token", "crowd AS holder").distinct()
        probes = with_columns(
            postings.join(token_clusters, "token").filter(
                "crowd = 0 OR holder != crowd"
            ),
            crowd="holder",
        )
    probes, postings = _salt_hot_tokens(probes, postings)
    join_condition = f"""
        a.token = b.token AND a.crowd = b.crowd AND a.tile = b.tile AND (a.weight, a.cell) < (b.weight, b.cell)
        AND 100 * a.most >= {percent} * b.least AND 100 * b.most >= {percent} * a.least
        AND {100 + percent} * least(a.rest, b.rest) >= {percent} * (a.least + b.least)"""
    joined = probes.alias("a").join(postings.alias("b"), F.expr(join_condition))
    return joined.selectExpr("a.cell AS lighter", "b.cell AS heavier").distinct()


def _salt_hot_tokens(
    probes: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt hot tokens over a square grid of tiles, so that no single task gets all of a token's cells.

    Each probe is replicated across one row and each posting across one column, so any pair joins in exactly one tile.
    """
    max_side = math.isqrt(
        _TILES_PER_TASK
        * int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    grid_sizes = aggregate_by(
        postings,
        ["token"],
        side=f"least(ceil(count(*) / {_CELLS_PER_TILE}), {max_side})",
    )
    hot_tokens = broadcast_if_small(settle(grid_sizes.filter("side > 1")))

    def add_salt(cells: DataFrame, tile_expr: str) -> DataFrame:
        sized = with_columns(
            cells.join(hot_tokens, "token", "left"), side="coalesce(side, 1)"
        )
        replicated = with_columns(
            sized,
            own="pmod(xxhash64(cell), side)",
            other="explode(sequence(0, side - 1))",
        )
        return with_columns(replicated, tile=tile_expr).drop("side", "own", "other")

    return add_salt(probes, "own * side + other"), add_salt(
        postings, "other * side + own"
    )


def _with_member_sets(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each cell pair's sets as ``left`` and ``right``, plus ``left``-only rows to self-join unclustered cells."""
    # Join the larger cell last, so only the smaller one is shuffled once per pair.
    pairs = broadcast_if_small(settle(pairs))
    smaller = pairs.join(
        cells.selectExpr("cell AS lighter", "members AS left"), "lighter"
    )
    larger = cells.selectExpr("cell AS heavier", "members AS right").join(
        pairs, "heavier", "left_semi"
    )
    cross_cell_pairs = smaller.join(larger, "heavier").select("left", "right")
    return union_all(
        [
            cross_cell_pairs,
            cells.filter("size(members) > 1 AND crowd = 0").selectExpr(
                "members AS left"
            ),
        ]
    )


def _verify(pairs: DataFrame, percent: int) -> DataFrame:
    """Verify each cell pair, returning every linked set's minimum reachable id and link count within that pair."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _spanning_forest(left.values, right.values, percent)
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*forests)],
                ["doc_id", "root", "links"],
            )

    return pairs.mapInArrow(verify_batches, "doc_id long, root long, links long")


def _spanning_forest(
    members: pa.StructArray, other_members: pa.StructArray | None, percent: int
) -> tuple[np.ndarray, ...]:
    left = TokenSetGroup(members, percent)
    right = left if other_members is None else TokenSetGroup(other_members, percent)
    a, b = similar_pairs(left, right, percent)
    doc_ids, endpoints = np.unique(
        np.concatenate((left.ids[a], right.ids[b])), return_inverse=True
    )
    link_counts = np.bincount(
        endpoints, np.concatenate((right.copies[b], left.copies[a]))
    ).astype(np.int64)
    return (
        doc_ids,
        doc_ids[
            connected_component_labels(
                endpoints[: len(a)], endpoints[len(a) :], len(doc_ids)
            )
        ],
        link_counts,
    )
