"""Near-duplicate document clustering using LSH banding over SetSketch registers.

1. Documents with identical shingle sets are linked up front, and only the smallest id is searched.
2. Documents that match in a band of registers share a bucket. Overlapping buckets are merged into
   *candidate groups*, so that a pair is compared about once rather than once per band.
3. A candidate group is compared in *tiles* of at most two blocks of documents. Each tile filters
   its pairs by register likelihood, and full sets are fetched only for the remaining candidates.
4. The verified pairs form the edges of a graph whose connected components are the clusters.

A candidate group larger than one block is *oversized*. If a shared passage is the cause, prefix
filtering on the other shingles splits the group without losing any edges. If near duplicates are
the cause, a linear pass connects most of them, and only the rest are compared with the whole
group. Candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from stopcast.cluster import get_task_slots
from stopcast.llm.bloom import BlockedBloomFilter, bloom_lookup_join
from stopcast.llm.components import connected_components
from stopcast.llm.frames import (
    DOC_ID,
    TEXT,
    map_groups,
    make_text_udf,
    temp_column_name,
    expand_struct,
)
from stopcast.llm.similarity import TILE_KEYS, SimilarityConfig, common_shingles
from stopcast.sources.storage import Scratch, materialize

# Keep slices small: each short text needs thousands of random draws to fill its registers.
_ROWS_PER_SLICE = 256
_DOCUMENTS_PER_FILE = 100_000


def _assign_candidate_groups(keyed: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign documents that share a ``key`` to one candidate group (the ``hood`` column).

    Singleton buckets are dropped. A bucket's group id is the smallest id that its first document
    shares any bucket with.
    """
    id_ranges = keyed.groupBy("key").agg(
        F.min(DOC_ID).alias("first"), F.max(DOC_ID).alias("last")
    )
    buckets = scratch.keep(id_ranges.filter("first < last").drop("last"))
    members = scratch.keep(keyed.join(buckets, "key").drop("key").distinct())
    group_ids = scratch.keep(
        members.groupBy(DOC_ID).agg(F.min("first")).toDF("first", "hood")
    )
    return members.join(group_ids, "first").select("hood", DOC_ID, "n_shingles")


def _block(n_blocks: Column | str, salt: Column | int = 0) -> Column:
    return pmod(xxhash64(lit(salt), DOC_ID), n_blocks)


@dataclass(frozen=True)
class _SimilarPairSearch:
    """Finds similar pairs among candidate documents, using their materialized shingle ``sets``."""

    similarity: SimilarityConfig
    block_documents: int
    block_shingles: int
    sets: DataFrame
    scratch: Scratch

    def _load(self) -> Column:
        """Sum a group's shingles, rounding short documents up to a block's per-document budget."""
        return F.sum(
            greatest("n_shingles", lit(self.block_shingles // self.block_documents))
        )

    def _crowded(self, candidates: DataFrame) -> DataFrame:
        n_blocks = ceil(self._load() / self.block_shingles).alias("n_blocks")
        return self.scratch.keep(
            candidates.groupBy("hood").agg(n_blocks).filter("n_blocks > 1")
        )

    def _examine(self, tiles: DataFrame) -> DataFrame:
        """Screen and verify each tile's pairs. Rows need a ``side`` and a component ``label``."""
        tiles = tiles.select(*TILE_KEYS, DOC_ID, "n_shingles", "side", "label")
        screened = map_groups(
            tiles.join(self.sets.drop("shingles"), DOC_ID).groupBy(*TILE_KEYS),
            self.similarity.screen,
            "hood long, tile_row long, tile_column long, doc_id long, label long, "
            "partners array<long>",
        )
        with_sets = screened.join(self.sets.drop("registers"), DOC_ID)
        return map_groups(
            with_sets.groupBy(*TILE_KEYS), self.similarity.verify, "a long, b long"
        )

    def _take_apart(self, oversized_docs: DataFrame) -> DataFrame:
        """Split oversized groups by regrouping on shingles that are rare in their first block."""
        oversized_docs = oversized_docs.join(self.sets.drop("registers"), DOC_ID)
        first_blocks = oversized_docs.filter(_block("n_blocks") == 0).groupBy("hood")
        common = map_groups(first_blocks, common_shingles, "hood long, common binary")
        prefix_keys_udf = make_text_udf(self.similarity.telling_shingles, "array<long>")
        keys = oversized_docs.join(self.scratch.keep(common), "hood", "left").select(
            "hood",
            DOC_ID,
            "n_shingles",
            prefix_keys_udf(col("shingles"), "common").alias("keys"),
        )
        keyed = self.scratch.keep(keys).withColumn("key", explode("keys"))
        keyed = keyed.select(DOC_ID, "n_shingles", xxhash64("hood", "key").alias("key"))
        return _assign_candidate_groups(keyed, self.scratch)

    def _connect_bulk(self, oversized_docs: DataFrame) -> DataFrame:
        """Hash each group into blocks with two salts, so components merge where blocks overlap."""
        salted = oversized_docs.withColumn(
            "tile_row", explode(lit([0, 1]).cast("array<long>"))
        )
        doc_id = col(DOC_ID)
        block = _block("n_blocks", col("tile_row"))
        edges = self._examine(
            salted.withColumns({"tile_column": block, "side": doc_id, "label": doc_id})
        )
        return self.scratch.keep(connected_components(edges, self.scratch))

    def _remaining_tiles(
        self, oversized_docs: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build tiles pairing documents outside a group's largest component with the whole group."""
        labelled = oversized_docs.join(components.toDF(DOC_ID, "label"), DOC_ID, "left")
        labelled = labelled.withColumn("label", coalesce("label", DOC_ID))
        component_sizes = labelled.groupBy("hood", "label").agg(
            self._load().alias("load")
        )
        layout = component_sizes.groupBy("hood").agg(
            max_by("label", "load").alias("largest"),
            ceil(F.max("load") / self.block_shingles).alias("n_inner"),
            ceil((F.sum("load") - F.max("load")) / self.block_shingles).alias(
                "n_outer"
            ),
        )
        with_layout = labelled.join(
            self.scratch.keep(layout.filter("n_outer > 0")), "hood"
        )

        in_largest = col("label") == col("largest")
        n_outer = col("n_outer")
        own_block = when(in_largest, n_outer + _block("n_inner")).otherwise(
            _block(n_outer)
        )
        n_paired_blocks = when(in_largest, n_outer).otherwise(n_outer + col("n_inner"))
        paired_block = explode(sequence(lit(0), n_paired_blocks - 1))
        paired = with_layout.repartition(DOC_ID).select(
            "*", own_block.alias("own"), paired_block.alias("facing")
        )
        side = when(col("own") == col("facing"), col(DOC_ID)).otherwise(col("own"))
        tile_coords = {
            "tile_row": least("own", "facing"),
            "tile_column": greatest("own", "facing"),
        }
        return paired.withColumns({**tile_coords, "side": side})

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return edges that connect all near duplicates sharing a candidate group."""
        oversized_groups = self._crowded(candidates)
        if not oversized_groups.isEmpty():
            regrouped = self._take_apart(candidates.join(oversized_groups, "hood"))
            candidates = candidates.join(oversized_groups, "hood", "anti").unionByName(
                regrouped
            )
            candidates = self.scratch.keep(candidates.distinct())
            oversized_groups = self._crowded(candidates)

        doc_id = col(DOC_ID)
        zero = lit(0).cast("long")
        tiles = candidates.join(oversized_groups, "hood", "anti").withColumns(
            {"tile_row": zero, "tile_column": zero, "side": doc_id, "label": doc_id}
        )
        if oversized_groups.isEmpty():
            return self._examine(tiles)
        oversized_docs = self.scratch.keep(candidates.join(oversized_groups, "hood"))
        components = self._connect_bulk(oversized_docs)
        remaining = self._remaining_tiles(oversized_docs, components).select(
            tiles.columns
        )
        return self._examine(tiles.union(remaining)).union(components)


def _compute_lsh_band_keys(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    band_bytes = 2 * similarity.band_registers
    bands = sketches.withColumn("band", explode(lit(list(range(similarity.n_bands)))))
    band_values = substring("registers", col("band") * band_bytes + 1, lit(band_bytes))
    return bands.select(
        DOC_ID, "n_shingles", xxhash64("band", band_values).alias("key")
    )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = 128,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    A block holds at most about ``block_documents`` documents or ``block_shingles`` shingles. These
    limits bound task memory and do not change the result.

    Null texts and texts without words are never matched. Neither are rows with a null id, whose
    component is null. Rows that share an id are one document, matched through any of its texts.
    """
    texts = documents.select(col(DOC_ID).cast("long").alias(DOC_ID), TEXT)
    summary_udf = make_text_udf(
        similarity.summaries,
        "n_shingles long, registers binary, digest binary",
        max_rows=_ROWS_PER_SLICE,
    )
    full_set_udf = make_text_udf(
        similarity.full_sets,
        "registers binary, shingles binary",
        max_rows=_ROWS_PER_SLICE,
    )
    spark = documents.sparkSession
    with ExitStack() as stack:
        sketches = expand_struct(texts, summary_udf(col(TEXT))).drop(TEXT)
        sketches = stack.enter_context(Scratch(spark)).keep(sketches)
        n_files = max(get_task_slots(spark), sketches.count() // _DOCUMENTS_PER_FILE)
        scratch = stack.enter_context(Scratch(spark, n_files))

        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = scratch.keep(
            valid_sketches.groupBy("digest", "n_shingles", "registers").agg(
                F.min(DOC_ID).alias(DOC_ID), count("*").alias("copies")
            )
        )
        duplicate_digests = representatives.filter("copies > 1").select(
            "digest", col(DOC_ID).alias("a")
        )
        exact_edges = valid_sketches.join(duplicate_digests, "digest").select(
            "a", col(DOC_ID).alias("b")
        )

        candidates = scratch.keep(
            _assign_candidate_groups(
                _compute_lsh_band_keys(representatives, similarity), scratch
            ).distinct()
        )
        candidate_texts = texts.filter(
            BlockedBloomFilter.of(candidates, DOC_ID).may_hold(col(DOC_ID))
        )
        candidate_texts = candidate_texts.filter(col(TEXT).rlike(r"\S")).distinct()
        sets = scratch.keep(
            expand_struct(candidate_texts, full_set_udf(col(TEXT))).drop(TEXT)
        )
        near_edges = _SimilarPairSearch(
            similarity, block_documents, block_shingles, sets, scratch
        ).links(candidates)

        components = connected_components(exact_edges.union(near_edges), scratch).toDF(
            DOC_ID, "group"
        )
        component_id = coalesce("group", DOC_ID).alias("component_id")
        labelled = sketches.join(components, DOC_ID, "left")
        return materialize(labelled.select(DOC_ID, "n_shingles", component_id))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows have that id, the one with the smallest text hash is kept. Rows without an id
    or without words match nothing and are kept. Only rows that might be dropped are shuffled.
    """
    keep_flags = find_near_duplicates(documents, similarity).groupBy(
        col(DOC_ID).alias("key")
    )
    keep_flags = keep_flags.agg(
        bool_and(expr("doc_id = component_id")).alias("value"), count("*")
    )
    keep_flags = keep_flags.toDF("key", "value", "n_rows").filter("key IS NOT NULL")
    duplicate_lookup = materialize(keep_flags.filter("n_rows > 1 OR NOT value"))

    keep_one_col = temp_column_name()
    row_col = temp_column_name()
    flagged = bloom_lookup_join(
        documents, col(DOC_ID).cast("long"), duplicate_lookup, keep_one_col
    )
    unique_docs = flagged.filter(col(keep_one_col).isNull()).drop(keep_one_col)
    if duplicate_lookup.filter("value").isEmpty():
        return unique_docs
    duplicates_by_id = (
        flagged.filter(col(keep_one_col)).drop(keep_one_col).groupBy(DOC_ID)
    )
    deduplicated = duplicates_by_id.agg(
        min_by(struct("*"), xxhash64(TEXT)).alias(row_col)
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))
