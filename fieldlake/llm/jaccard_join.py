"""Exact partition-based Jaccard self-join on word shingles (Deng, Li, Wen and Feng, 2015).

Similar sets differ in fewer than ``need`` shingles. All sets in a size band hash their shingles
into the same segments, and an inverted index stores a signature for each segment's full subset and
for each of its single-shingle deletions. Probing the full subset finds all sets that match in that
segment; any other set has at least one difference there. Also probing the deletions raises that
bound to two. Each set allocates ``need`` such probe units to the shortest posting lists, which by
the pigeonhole principle finds every similar set.

Three optimizations make this scale to a corpus:

- Identical texts are deduplicated, and a text with ``need`` unique signatures cannot have a match.
  This prunes most texts before any deletions are indexed.
- Candidates are shuffled as arrays, and texts are shuffled once per tile (a pair of bounded
  blocks). No step has a row per candidate pair, and no task holds an entire posting list or group.
- For connected components, each text is first compared with its most central candidate, its leader.
  Texts that match the same leader are connected and never compared, so a cluster of near-duplicates
  takes linear time. Near misses must still be compared with every candidate, tile by tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.expressions import alias_columns
from fieldlake.llm.batches import Batches, to_list_array, iter_rows, slices
from fieldlake.llm.components import connected_components
from fieldlake.llm.frames import digest, row_key, stage, stage_and_clean_up, utf8_bytes
from fieldlake.llm.shingles import (
    ShingleBitsetIndex,
    ShingleSimilarity,
    segment_signatures,
)

BLOCK_SHINGLES = 1 << 16
# Added to each text's size so that blocks of very short texts also have a bounded row count.
_TEXT_OVERHEAD = 64
_SLICE_BYTES = 2 << 20


def _compute_segment_signatures(
    similarity: ShingleSimilarity, batches: Batches
) -> Batches:
    for batch in slices(batches, "text", _SLICE_BYTES):
        metadata, signatures = [], []
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            hashes = similarity.hashed_shingles(text)
            for band_offset, band in enumerate(similarity.bands(len(hashes))):
                metadata.append((row_idx, len(hashes), band_offset, band.need))
                signatures.append(segment_signatures(hashes, band)[0].view(np.int64))
        indices, *columns = np.array(metadata, np.int64).T
        yield pa.record_batch(
            [
                *batch.select(["doc_id", "text_key"]).take(indices),
                *columns,
                to_list_array(signatures),
            ],
            ["doc_id", "text_key", "size", "below", "need", "signatures"],
        )


def _build_signature_profiles(
    docs: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return segment signatures per document and size band.

    Each document has a row for its own band, plus one with ``below`` = 1 if it also probes the
    adjacent band.
    """
    texts = docs.select(
        "doc_id",
        *alias_columns(text_key=digest(utf8_bytes("text")), text=utf8_bytes("text")),
    )
    profiles = texts.mapInArrow(
        partial(_compute_segment_signatures, similarity),
        f"doc_id {texts.dtypes[0][1]}, text_key binary, size long, below long, need long, "
        "signatures array<long>",
    )
    return stage(profiles.withColumn("visit", F.monotonically_increasing_id()))


def _filter_candidate_texts(profiles: DataFrame) -> DataFrame:
    """Return the distinct texts that have too few unique signatures to rule out a match."""
    by_text_and_band = profiles.filter("size > 0").groupBy(
        "text_key", "size", "below", "need"
    )
    min_profile_id = F.min("visit").alias("visit")
    unique_signature_counts = (
        by_text_and_band.agg(min_profile_id, F.first("signatures").alias("signatures"))
        .select("visit", F.explode_outer("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.count("*").alias("holders"), min_profile_id)
        .filter("holders = 1")
        .groupBy("visit")
        .agg(F.count("*").alias("own"))
    )
    return (
        by_text_and_band.agg(min_profile_id)
        .join(unique_signature_counts, "visit", "left")
        .filter(F.coalesce("own", F.lit(0)) < F.col("need"))
        .select("text_key", "size")
        .distinct()
    )


def _nodes(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the candidate texts, each with a unique ``node`` id."""
    texts = docs.groupBy(digest("text").alias("text_key")).agg(
        F.first(utf8_bytes("text")).alias("text")
    )
    candidates = stage(_filter_candidate_texts(profiles)).join(texts, "text_key")
    return stage(candidates.withColumn("node", F.monotonically_increasing_id()))


def _compute_deletion_signatures(
    similarity: ShingleSimilarity, batches: Batches
) -> Batches:
    for batch in slices(batches, "text", _SLICE_BYTES):
        metadata = []
        counts = []
        segments = []
        signatures = []
        full_flags = []
        for node, text in iter_rows([batch]):
            hashes = similarity.hashed_shingles(text)
            for band_offset, band in enumerate(similarity.bands(len(hashes))):
                full_signatures, segment_ids = segment_signatures(hashes, band)
                metadata.append((node, band_offset, 2 * band.segments - band.need))
                counts.append(band.segments + len(hashes))
                segments += [np.arange(band.segments), segment_ids.view(np.int64)]
                signatures += [full_signatures, full_signatures[segment_ids] - hashes]
                full_flags.append(np.arange(counts[-1]) < band.segments)
        yield pa.record_batch(
            [
                *np.repeat(np.array(metadata, np.int64).T, counts, axis=1),
                np.concatenate(segments),
                np.concatenate(signatures).view(np.int64),
                np.concatenate(full_flags),
            ],
            ["node", "below", "spare", "segment", "signature", "whole"],
        )


def _index(nodes: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Build the inverted index of entries that can yield candidates, with their probe costs.

    Each signature has two posting lists, keyed by ``signature`` for full subsets and by its bitwise
    complement for deletions. A segment's first probe unit reads the list containing its full
    subset; the second reads the complementary lists of all its entries. ``spare`` is the number of
    units that can be skipped.
    """
    entries = nodes.select("node", "text").mapInArrow(
        partial(_compute_deletion_signatures, similarity),
        "node long, below long, spare long, segment long, signature long, whole boolean",
    )
    is_full = F.col("whole")
    full_count = F.col("wholes")
    list_lengths = entries.groupBy("signature").agg(
        *alias_columns(wholes=F.count_if(is_full), deletions=F.count_if(~is_full))
    )
    shared_signatures = stage(
        list_lengths.filter("wholes > 0 AND wholes + deletions > 1")
    )
    return stage(
        entries.join(shared_signatures, "signature").select(
            "node",
            "below",
            "spare",
            "segment",
            *alias_columns(
                list=F.when(is_full, F.col("signature")).otherwise(
                    F.bitwise_not("signature")
                ),
                first_cost=F.when(is_full, full_count - 1).otherwise(0),
                second_cost=F.when(is_full, F.col("deletions")).otherwise(full_count),
            ),
        )
    )


def _probes(index: DataFrame) -> DataFrame:
    """Return ``(node, list, rank)`` for the lists each text probes, skipping its costliest units.

    ``rank`` orders texts by total probe cost, which is highest at the centre of a cluster of
    near-duplicates.
    """
    first_cost = F.col("first_cost")
    second_cost = F.col("second_cost")
    segments = (
        index.repartition("node")
        .groupBy("node", "below", "spare", "segment")
        .agg(
            *alias_columns(
                first_cost=F.sum(first_cost),
                second_cost=F.sum(second_cost),
                first_lists=F.collect_list(F.when(first_cost > 0, F.col("list"))),
                second_lists=F.collect_list(
                    F.when(second_cost > 0, F.bitwise_not("list"))
                ),
            )
        )
    )
    # The second unit requires the first, so if it is cheaper, assign both their mean cost.
    mean_cost = (first_cost + second_cost) / 2
    units = F.array(
        F.struct(
            *alias_columns(
                unit=F.lit(1), price=F.least(first_cost, mean_cost), lists="first_lists"
            )
        ),
        F.struct(
            *alias_columns(
                unit=F.lit(2),
                price=F.greatest(second_cost, mean_cost),
                lists="second_lists",
            )
        ),
    )
    cost_desc_window = Window.partitionBy("node", "below").orderBy(
        F.desc("price"), "segment", F.desc("unit")
    )
    selected_units = (
        segments.select("node", "below", "spare", "segment", F.inline(units))
        .withColumn("place", F.row_number().over(cost_desc_window))
        .filter("place > spare")
    )
    total_cost = F.sum("price").over(Window.partitionBy("node"))
    ranked = selected_units.select(
        "node", "lists", F.struct(total_cost.alias("cost"), "node").alias("rank")
    )
    return stage(ranked.select("node", F.explode("lists").alias("list"), "rank"))


def _find_tile_links(
    similarity: ShingleSimilarity, spanning: bool, rows
) -> Iterator[tuple[int, int]]:
    """Index the candidate rows, which must come first, and yield the matches of each query row."""
    bitset_index = ShingleBitsetIndex(similarity)
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for _, node, candidates, text in rows:
        if candidates is None:
            bitset_index.add(node, text)
            continue
        for other in bitset_index.similar_to(text, candidates):
            if not spanning or find_root(node) != find_root(other):
                parents[find_root(node)] = find_root(other)
                yield node, other


def _verify_tiles(
    similarity: ShingleSimilarity, spanning: bool, batches: Batches
) -> Batches:
    def flush_links() -> pa.RecordBatch:
        columns = np.array(links, np.int64).reshape(-1, 2).T
        links.clear()
        return pa.record_batch(list(columns), ["node", "other"])

    links = []
    for _, rows in groupby(
        iter_rows(slices(batches, "text", _SLICE_BYTES)), itemgetter(0)
    ):
        links += _find_tile_links(similarity, spanning, rows)
        if len(links) >= 10_000:
            yield flush_links()
    yield flush_links()


def _collect_array_union(column_name: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(column_name))).alias(column_name)


def _verified(
    requests: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity, spanning: bool
) -> DataFrame:
    """Verify ``(tile, node, candidates)`` requests and return the matching ``(node, other)`` links.

    With ``spanning``, links between texts already connected within the tile are omitted.
    """
    requests = stage(requests)
    tile_candidates = requests.groupBy("tile").agg(_collect_array_union("candidates"))
    candidate_rows = tile_candidates.select(
        "tile", F.explode("candidates").alias("node")
    )
    return stage(
        requests.unionByName(candidate_rows, allowMissingColumns=True)
        .join(nodes, "node")
        .select("tile", "node", "candidates", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", F.col("candidates").isNotNull())
        .mapInArrow(
            partial(_verify_tiles, similarity, spanning), "node long, other long"
        )
    )


def _assign_ranks_and_blocks(
    probes: DataFrame, nodes: DataFrame, block_shingles: int
) -> DataFrame:
    """Return ``(node, rank, block, leaders)`` for each text that probes a posting list.

    A text's leaders are the highest-ranked text that probes any of the same lists, and that text's
    own leader (``chief``). Most texts in a cluster share a ``chief``, so assigning blocks per
    ``chief`` splits the cluster's posting lists into a few full chunks.
    """
    list_max_ranks = stage(probes.groupBy("list").agg(F.max("rank").alias("foremost")))
    leader = F.max("foremost")["node"].alias("leader")
    leaders = stage(
        probes.join(list_max_ranks, "list").groupBy("node", "rank").agg(leader)
    )
    second_hop_leaders = leaders.selectExpr("node AS leader", "leader AS chief")
    with_leaders = stage(
        leaders.join(second_hop_leaders, "leader").join(
            nodes.select("node", "size"), "node"
        )
    )
    n_blocks = F.ceil(F.sum(F.col("size") + _TEXT_OVERHEAD) / block_shingles).alias(
        "blocks"
    )
    large_clusters = stage(
        with_leaders.groupBy("chief").agg(n_blocks).filter("blocks > 1")
    )
    return with_leaders.join(large_clusters, "chief", "left").select(
        "node",
        "rank",
        *alias_columns(
            block=F.xxhash64("chief", F.pmod(F.xxhash64("node"), F.col("blocks"))),
            leaders=F.array_except(F.array("leader", "chief"), F.array("node")),
        ),
    )


def _propagate_ranks(node_ranks: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each text the highest rank reachable within two hops along leader links."""
    neighbor_ranks = node_ranks.selectExpr("node AS other", "rank")
    first_hop = stage(
        links.join(neighbor_ranks, "other")
        .groupBy("node")
        .agg(F.max("rank").alias("near"))
    )
    second_hop = first_hop.toDF("via", "far")
    reachable = first_hop.withColumn("via", F.col("near.node")).join(
        second_hop, "via", "left"
    )
    return node_ranks.join(reachable, "node", "left").select(
        "node", "block", F.coalesce("far", "near", "rank").alias("rank")
    )


def _candidate_requests(
    index: DataFrame, probes: DataFrame, node_ranks: DataFrame
) -> DataFrame:
    """Collect, per text and block, the higher-ranked candidates in the posting lists it probes.

    A text's probes cover all its matches, so only the lower-ranked text of a pair needs to request
    the comparison. Texts of equal rank are not compared.
    """
    chunks = stage(
        index.join(node_ranks, "node")
        .groupBy("list", F.col("block").alias("their_block"))
        .agg(
            *alias_columns(
                top=F.max("rank"), members=F.collect_list(F.struct("rank", "node"))
            )
        )
    )
    list_max_ranks = stage(chunks.groupBy("list").agg(F.max("top").alias("list_top")))
    # Stage separately so that texts sharing a list's top rank are dropped before the join with
    # its many chunks.
    lower_ranked_probes = stage(
        probes.drop("rank")
        .join(node_ranks, "node")
        .join(list_max_ranks, "list")
        .filter("rank < list_top")
        .drop("list_top")
    )
    higher_ranked = F.filter("members", lambda member: member["rank"] > F.col("rank"))[
        "node"
    ]
    return (
        lower_ranked_probes.join(chunks, "list")
        .filter("rank < top")
        .select(
            "node",
            *alias_columns(
                tile=F.xxhash64("block", "their_block"), candidates=higher_ranked
            ),
        )
        .groupBy("tile", "node")
        .agg(_collect_array_union("candidates"))
    )


class JaccardJoin:
    """Jaccard similarity self-join of ``(doc_id, text)`` rows. The constructor builds the index.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
    size forms a single shingle. Null, empty and blank texts have no shingles and never match. Texts
    are never truncated. Each row is treated as a document, even if its id is null or duplicated;
    matching uses only the text. Other columns are ignored, and empty input produces empty output.

    ``block_shingles`` is the expected number of shingles per block. It bounds memory usage and does
    not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: ShingleSimilarity = ShingleSimilarity(),
        block_shingles: int = BLOCK_SHINGLES,
    ):
        self._similarity = similarity
        self._block_shingles = block_shingles
        profiles = _build_signature_profiles(docs, similarity)
        self._nodes = _nodes(docs, profiles)
        self._index = _index(self._nodes, similarity)
        self._probes = _probes(self._index)
        self._members = profiles.filter("below = 0")

    def members(self) -> DataFrame:
        """Return ``(doc_id, text_key, n_shingles)`` for every row. Identical texts share a key."""
        return self._members.select(
            "doc_id", "text_key", F.col("size").alias("n_shingles")
        )

    def _links(self, spanning: bool) -> DataFrame:
        verify = partial(
            _verified, nodes=self._nodes, similarity=self._similarity, spanning=spanning
        )
        assignments = _assign_ranks_and_blocks(
            self._probes, self._nodes, self._block_shingles
        )
        node_ranks = assignments.drop("leaders")
        if spanning:
            requests = assignments.selectExpr(
                "block AS tile", "node", "leaders AS candidates"
            )
            leader_links = verify(
                requests.filter("size(candidates) > 0"), spanning=False
            )
            node_ranks = _propagate_ranks(node_ranks, leader_links)
        links = verify(
            _candidate_requests(self._index, self._probes, stage(node_ranks))
        )
        return leader_links.union(links) if spanning else links

    def pairs(self) -> DataFrame:
        """Return one ``(text_key, other_key)`` row per pair of distinct, similar texts.

        The pair count is quadratic in the size of a near-duplicate cluster; ``components`` avoids
        enumerating every pair.
        """
        keys = self._nodes.select("node", "text_key")
        return (
            self._links(spanning=False)
            .join(keys, "node")
            .join(keys.toDF("other", "other_key"), "other")
            .select("text_key", "other_key")
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id`` and ``is_first`` columns added.

        ``component_id`` is the smallest id in the connected component, or null if all its ids are
        null. ``is_first`` flags the rows with that id, breaking ties by the smallest ``text_key``.
        """
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"
        )
        non_empty_docs = self.members().filter("n_shingles > 0")
        texts = non_empty_docs.groupBy("text_key").agg(F.min(sort_key).alias("first"))
        roots = connected_components(self._links(spanning=True)).join(
            self._nodes, "node"
        )
        texts = stage(texts.join(roots.select("text_key", "root"), "text_key", "left"))
        linked_texts = texts.filter("root IS NOT NULL")
        representatives = stage(
            linked_texts.groupBy("root").agg(F.min("first").alias("first"))
        )
        resolved = texts.filter("root IS NULL").unionByName(
            linked_texts.drop("first").join(representatives, "root")
        )
        min_sort_key = F.coalesce("first", sort_key)
        return (
            self.members()
            .join(resolved, "text_key", "left")
            .select(
                *self.members().columns,
                *alias_columns(
                    component_id=min_sort_key["doc_id"],
                    is_first=min_sort_key == sort_key,
                ),
            )
        )


def deduplicate(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the row with the smallest id from each connected component, unchanged.

    Rows without words never match and are retained. Rows with the same id and text are reduced to
    one.
    """

    def get_representative_keys() -> DataFrame:
        representatives = JaccardJoin(docs, similarity).components().filter("is_first")
        return representatives.select(row_key("doc_id", F.hex("text_key")).alias("key"))

    keys = stage_and_clean_up(docs.sparkSession, get_representative_keys)
    key = row_key("doc_id", F.hex(digest(utf8_bytes("text"))))
    rows = docs.select(*alias_columns(key=key, row=F.struct("*")))
    unique_rows = rows.groupBy("key").agg(F.first("row").alias("row"))
    return unique_rows.join(keys, "key", "left_semi").select("row.*")
