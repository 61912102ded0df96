"""Group near-duplicate documents using an inverted-index join on their MinHash signature coordinates.

1. Documents with identical shingle sets collapse into one *node*, indexed under each of its (coordinate, value) pairs.
2. Prefix filtering (Chaudhuri et al. 2006): two signatures with enough collisions must collide within their *prefixes*,
   the rarest few postings of each. Only those posting lists are merged; long ones are skipped (Li, Lu and Lu 2008).
3. Each node is first compared with one *hub*, the most representative node of its posting lists. This connects a
   near-duplicate cluster of any size with one comparison per member.
4. A posting list that still spans several components is split into tiles of bounded size, in which collisions are
   counted for every cross-component pair. Its largest component is never paired with itself.
5. Pages that share a template create hot posting lists without matching each other. For those lists, shingles unique to
   one page are counted first. They cannot be in any intersection, which prunes most such pages without comparing pairs.

Every edge is verified on the full shingle sets. Nothing is capped, and candidate pairs are never materialized. Joins on
posting list, component and set hash are salted, because one duplicate cluster may be a large share of the corpus.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    mode,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from strandloom.distributed.components import connected_components
from strandloom.distributed.skew import join_key_summary, salted_join
from strandloom.llm.columns import (
    nest_extra_columns,
    content_hash,
    unnest_extra_columns,
    join_results,
)
from strandloom.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    confirmed_links,
    rows_with_candidates,
)
from strandloom.llm.ragged import apply_arrow_kernel
from strandloom.session import get_shuffle_partitions
from strandloom.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

# Target size of the texts and signatures on each side of a tile.
BLOCK_BYTES = 2 << 20

# A small side is cheap to replicate, so the other side is split into blocks as small as this to balance tasks.
SMALL_BLOCK_BYTES = 64 << 10

# A posting list is hot (`crowded`) if it has more nodes than this outside its largest component. Does not affect results.
HOT_BUCKET_NODES = 256

# The `party` (comparison group) of nodes that are known not to match each other.
_ISOLATED_GROUP = -1

_SET_HASH_COLUMNS = ["set_0", "set_1"]

# Spark can split skewed keys when joining materialized tables, but not when one side of the join is being aggregated.
_materialize_stage = partial(materialize, free_shuffles=True)


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + 4 * similarity.coordinates
    )
    sketch = apply_arrow_kernel(similarity.sketch, SKETCH_SCHEMA, "text")
    rows = documents.select(
        "doc_id",
        content_hash("text").alias("edition"),
        row_bytes.alias("weight"),
        sketch.alias("sketch"),
    )
    return _materialize_stage(
        rows.select("doc_id", "edition", "weight", "sketch.*"), "sketches"
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct non-empty shingle set, keeping the sketch of its first document."""
    first_doc = F.min(
        struct(
            isnull("doc_id").alias("no_id"),
            "doc_id",
            "edition",
            "weight",
            "n_shingles",
            "signature",
        )
    )
    nodes = (
        sketches.where(col("n_shingles") > 0)
        .groupBy(*_SET_HASH_COLUMNS)
        .agg(first_doc.alias("first"))
    )
    return _materialize_stage(
        nodes.select(
            monotonically_increasing_id().alias("node"), *_SET_HASH_COLUMNS, "first.*"
        ),
        "nodes",
    )


def _compute_prefixes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share enough postings to have a match, with the shared part of their `prefix`, rarest first."""
    postings = nodes.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    coordinate = col("coordinate").cast("short")
    list_id = xxhash64("coordinate", "value").alias("list")
    postings = postings.select("node", coordinate, list_id)
    list_sizes = _materialize_stage(
        postings.groupBy("list").count().where(col("count") > 1), "lists"
    )
    sorted_postings = sort_array(
        collect_list(struct("count", "list", "coordinate"))
    ).alias("shared")
    shared_postings = (
        join_key_summary(postings, list_sizes, ["list"])
        .repartition("node")
        .groupBy("node")
        .agg(sorted_postings)
    )
    # Postings unique to a node are the rarest, so they occupy the start of the prefix and shorten its shared part.
    prefix_length = F.size("shared") - similarity.min_collisions() + 1
    typicality = aggregate(
        "shared.count", lit(0.0), lambda acc, count: acc + log(count)
    )
    prefix = transform(
        F.slice("shared", 1, prefix_length), lambda posting: posting.dropFields("count")
    )
    prefixes = shared_postings.where(prefix_length > 0).select(
        "node", typicality.alias("typicality"), prefix.alias("prefix")
    )
    return _materialize_stage(prefixes, "prefixes")


def _build_candidates(
    documents: DataFrame, nodes: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Join `prefixes` to their texts and signatures, rehashed to 32 bits, which is enough within one posting list."""
    signature_32 = transform("signature", lambda value: F.hash(value)).alias(
        "signature"
    )
    candidate_nodes = (
        prefixes.join(nodes, "node")
        .withColumn("signature", signature_32)
        .withColumnRenamed("doc_id", "first_id")
    )
    texts = documents.select(
        "doc_id", content_hash("text").alias("own_edition"), "text"
    )
    join_condition = col("doc_id").eqNullSafe(col("first_id")) & (
        col("own_edition") == col("edition")
    )
    candidates = candidate_nodes.join(texts, join_condition).select(
        *prefixes.columns, "weight", "n_shingles", "signature", "text"
    )
    return _materialize_stage(candidates.dropDuplicates(["node"]), "suspects")


def _plan_blocks(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the block plan for each `list` with more than one group (`party`), and the number of hot lists.

    The plan holds the largest group by bytes (`core`) and the block counts for that group and for the remaining nodes.
    """

    def count_blocks(
        total_bytes: Column, count: Column, block_bytes: Column | int
    ) -> Column:
        return least(ceil(total_bytes / block_bytes), count).cast("int")

    group_stats = members.groupBy("list", "party").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    core = F.max(struct("weight", "count", "party"))
    outer_bytes = F.sum("weight") - core["weight"]
    outer_count = F.sum("count") - core["count"]
    core_block_bytes = least(
        greatest(outer_bytes, lit(SMALL_BLOCK_BYTES)), lit(BLOCK_BYTES)
    )
    block_plan = group_stats.groupBy("list").agg(
        core["party"].alias("core"),
        core["weight"].alias("core_weight"),
        count_blocks(core["weight"], core["count"], core_block_bytes).alias("n_core"),
        count_blocks(outer_bytes, outer_count, BLOCK_BYTES).alias("n_outer"),
        (outer_count > HOT_BUCKET_NODES).alias("crowded"),
        F.sum("count").alias("count"),
    )
    return materialize_with_count(
        block_plan.where(col("n_outer") > 0), "blocks", col("crowded")
    )


def _compute_max_partner_sizes(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `node` with its `n_shingles` and an upper bound on the set size of any match among these nodes.

    A match needs an intersection of a minimum fraction of the two set sizes combined, and no intersection can exceed
    the number of shingles a node shares with other nodes.
    """
    shingle_sets = texts.select(
        "node",
        apply_arrow_kernel(similarity.shingles, "array<long>", "text").alias("set"),
    )
    by_shingle = shingle_sets.select("node", explode("set").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).where(col("n") == 1)
    sizes = texts.select("node", "n_shingles").join(
        unique_shingles.groupBy("node").count(), "node", "left"
    )
    (numerator, denominator), n_shared = similarity.fraction(), col(
        "n_shingles"
    ) - coalesce("count", lit(0))
    max_partner_size = floor(n_shared * (numerator + denominator) / numerator) - col(
        "n_shingles"
    )
    return _materialize_stage(
        sizes.select("node", "n_shingles", max_partner_size.alias("largest_partner")),
        "partner-bounds",
    )


def _prune_members(
    members: DataFrame,
    block_plan: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop members of hot posting lists whose size bounds rule out any match in that list.

    An *isolated* node can only match a set smaller than its own, so two isolated nodes never match. If they total more
    bytes than the list's largest component, they replace it as the group that is not paired with itself.
    """
    hot_lists = block_plan.where("crowded").select("list", "core_weight")
    hot_members = members.join(hot_lists, "list")
    texts = candidates.join(hot_members.select("node").distinct(), "node")
    hot_members = hot_members.join(
        _compute_max_partner_sizes(texts, similarity), "node"
    )
    size = col("n_shingles")
    max_partner_size = col("largest_partner")
    is_isolated = max_partner_size < size
    list_bounds = (
        hot_members.where(~is_isolated)
        .groupBy("list")
        .agg(F.min(size).alias("smallest"), F.max(max_partner_size).alias("roomiest"))
    )
    eligible = hot_members.join(_materialize_stage(list_bounds, "list-bounds"), "list")
    eligible = eligible.where(
        (col("smallest") <= max_partner_size) & (size <= col("roomiest"))
    )
    isolated_bytes = _materialize_stage(
        eligible.where(is_isolated)
        .groupBy("list")
        .agg(F.sum("weight").alias("loner_weight")),
        "loners",
    )
    group_id = when(
        is_isolated & (col("loner_weight") > col("core_weight")), _ISOLATED_GROUP
    ).otherwise(col("party"))
    eligible = eligible.join(isolated_bytes, "list", "left").withColumn(
        "party", group_id
    )
    return members.join(hot_lists, "list", "left_anti").unionByName(
        eligible.select(*members.columns)
    )


def _assign_tiles(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Replicate the members of each `list` across tiles so that any two with a different `party` share a tile."""
    in_core = col("party") == col("core")
    n_core = col("n_core")
    n_outer = col("n_outer")
    block = when(in_core, n_outer + pmod(F.hash("node"), n_core)).otherwise(
        pmod(F.hash("node"), n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    members = members.select("list", "node", "party", "component", "earlier")
    replicated = join_key_summary(members, block_plan, ["list"]).withColumn(
        "other", explode(paired_blocks)
    )
    tile = xxhash64("list", least(block, "other"), greatest(block, "other")).alias(
        "tile"
    )
    side_flags = [
        (block <= col("other")).alias("probes"),
        (block >= col("other")).alias("probed"),
    ]
    return replicated.select(tile, *side_flags, "node", "component", "earlier")


def _map_tiles(
    rows: DataFrame,
    func: Callable,
    similarity: SimilarityConfig,
    schema: StructType | str,
) -> DataFrame:
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    tiles = partitioned.sortWithinPartitions("tile", "probed", "node")
    return tiles.mapInArrow(partial(func, similarity=similarity), schema)


def _find_hub_edges(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    postings = candidates.select(
        "node", "typicality", "weight", explode("prefix.list").alias("list")
    )
    hub = F.max(struct("typicality", "node"))["node"].alias("hub")
    hubs = _materialize_stage(
        postings.groupBy("list").agg(hub, F.count("*").alias("count")), "hubs"
    )
    node_hub_pairs = join_key_summary(
        postings.drop("typicality"), hubs, ["list"]
    ).where(col("hub") != col("node"))
    spokes = _materialize_stage(
        node_hub_pairs.groupBy("node", "weight").agg(mode("hub", True).alias("list")),
        "spokes",
    )
    hub_nodes = spokes.select(
        col("list").alias("node"), lit(1).alias("weight"), "list"
    ).distinct()
    members = spokes.unionByName(hub_nodes).withColumns(
        {
            "party": col("node") == col("list"),
            "component": col("node"),
            "earlier": array().cast("array<short>"),
        }
    )
    block_plan, _ = _plan_blocks(members)
    rows = _assign_tiles(members, block_plan).join(
        candidates.select("node", "n_shingles", "signature", "text"), "node"
    )
    return _materialize_stage(
        _map_tiles(rows, confirmed_links, similarity, "a long, b long"), "links"
    )


def _build_cross_component_tiles(
    components: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles so that every potentially matching pair of nodes from different `components` shares a tile."""
    labelled = candidates.select("node", "weight", "prefix").join(
        components, "node", "left"
    )
    labelled = _materialize_stage(
        labelled.withColumn("component", coalesce("component", "node")), "labelled"
    )
    postings = labelled.select("*", posexplode("prefix.list").alias("place", "list"))
    earlier_coordinates = F.slice("prefix.coordinate", 1, col("place"))
    members = postings.withColumns(
        {"party": col("component"), "earlier": earlier_coordinates}
    )
    block_plan, n_hot_lists = _plan_blocks(members)
    if n_hot_lists:
        members = _prune_members(members, block_plan, candidates, similarity)
        block_plan, _ = _plan_blocks(members)
    return _assign_tiles(members, block_plan)


def _find_cross_component_edges(
    components: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges that connect all `components` with matching nodes."""
    tiles = _build_cross_component_tiles(components, candidates, similarity)
    rows = tiles.join(candidates.select("node", "n_shingles", "signature"), "node")
    # Texts are expensive to shuffle, so join them only to the tile rows that pass the signature filter.
    rows = _map_tiles(rows, rows_with_candidates, similarity, rows.schema).join(
        candidates.select("node", "text"), "node"
    )
    return _materialize_stage(
        _map_tiles(rows, confirmed_links, similarity, "a long, b long"), "links"
    )


def _compute_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the output columns of `group_near_duplicates`, keyed by `doc_id` and content hash (`edition`)."""
    if similarity.shingle_words < 1 or not 0 < similarity.threshold <= 1:
        raise ValueError(
            f"shingles need a word, and the threshold must be above 0 and at most 1; got {similarity}"
        )
    sketches = _compute_sketches(documents, similarity)
    nodes = _build_nodes(sketches)
    candidates = _build_candidates(
        documents, nodes, _compute_prefixes(nodes, similarity)
    )
    hub_edges = _find_hub_edges(candidates, similarity)
    components = connected_components(
        hub_edges.union(
            _find_cross_component_edges(
                connected_components(hub_edges), candidates, similarity
            )
        )
    )

    labelled = nodes.select(
        "node", *_SET_HASH_COLUMNS, col("doc_id").alias("first_id")
    ).join(components, "node", "left")
    labelled = _materialize_stage(
        labelled.withColumn("component", coalesce("component", "node")), "labelled"
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("count")
    )
    set_components = join_key_summary(
        labelled.select("component", *_SET_HASH_COLUMNS),
        _materialize_stage(component_ids, "names"),
        ["component"],
    )
    rows = sketches.select(
        "doc_id", "edition", "n_shingles", *_SET_HASH_COLUMNS
    ).distinct()
    rows = salted_join(
        rows,
        set_components.select(*_SET_HASH_COLUMNS, "component_id"),
        _SET_HASH_COLUMNS,
        "left",
    )
    results = rows.select(
        "doc_id",
        "edition",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
    )
    results = _materialize_stage(
        results.withColumn("kept", col("doc_id").eqNullSafe(col("component_id"))),
        "groups",
    )
    drop_materialized(sketches, nodes, candidates)
    return results


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest `doc_id` in the component) and `kept` (whether the row has that id).

    A text shorter than one shingle is treated as a single shingle. A null text, or one without words, has no shingles
    and matches nothing. Duplicate rows all get the same result. Rows with a null id are matched like any other, and
    `component_id` is null if every id in the group is null.
    """
    return join_results(
        documents,
        _compute_duplicate_groups(documents, similarity or SimilarityConfig()),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep the first document of each `group_near_duplicates` group, unchanged and only once if its row is duplicated."""
    grouped = join_results(
        nest_extra_columns(documents),
        _compute_duplicate_groups(documents, similarity or SimilarityConfig()),
        once=True,
    )
    return unnest_extra_columns(grouped.where("kept"), documents)
