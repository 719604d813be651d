"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated until the source's target is reached,
and split into blocks with a fixed word count. Van der Corput points, mapped through the cumulative
source proportions, assign a source to each slot, and a source's n-th slot gets its n-th block. The
target proportions therefore hold in every contiguous range of the mixture as well as overall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from crawlsieve.llm.common.rows import row_hash, deduplicate_by_hash
from crawlsieve.llm.common.shuffling import with_shuffled_offset
from crawlsieve.scaling import limits
from crawlsieve.scaling.hot_keys import find_hot_keys
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from crawlsieve.scaling.windows import Measure, OrderedGroups

_DOCUMENT_COLUMNS = ("doc_id", "source", "text")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Minimum number of bins in the range join of points to sources, so that no bin is a hot key.
_MIN_BINS = 4_096


@dataclass(frozen=True)
class Mixture:
    """A mixture plan with ``slots`` blocks. It does not store document text.

    ``documents`` has a unique ``row`` id per input row. Each record in ``pieces`` places a span of
    ``words`` words from a ``row``, starting at ``first_word``, at a ``position`` within a ``slot``.
    """

    documents: DataFrame
    pieces: DataFrame
    slots: int

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and words ``taken``."""
        row_usage = self.pieces.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            self.documents.join(row_usage, "row", "left")
            .fillna({"taken": 0})
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "first_slot",
            )
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the planned ``docs`` in mixture order, once for each time they are sampled.

        Texts are never split: a document is positioned by its middle word, so one that crosses its
        source's target is included if most of it fits. All columns are preserved. Rows with the
        same id, source and text are interchangeable, and one is used to represent them all.
        """
        midpoint = expr("size div 2 - first_word")
        placements = self.pieces.filter((midpoint >= 0) & (midpoint < col("words")))
        joined = salted_join(
            materialize(placements.select("identity", "slot", "position")),
            deduplicate_by_hash(docs, *_DOCUMENT_COLUMNS),
            ["identity"],
        )
        # Slots are equally sized, so range partitioning needs no sampling pass over the texts.
        num_partitions = limits.get_shuffle_partitions(docs.sparkSession)
        partition_id = expr(f"int(slot * {num_partitions} div {max(self.slots, 1)})")
        ordered = joined.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("slot", "position")
        return ordered.select("row.*")


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2_048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``scale`` times the word count of ``docs``, by ``weight`` per ``source``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the other sources by weight. Each source then contributes its target, rounded to the nearest
    word. The plan depends on the rows and the seed, not on partitioning.

    Only ``doc_id``, ``source`` and ``text`` are read. Null is a valid id or source, and a source
    without a positive weight contributes nothing. Null and empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Duplicate rows count as separate documents, and empty
    input produces an empty mixture.
    """
    if scale < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "scale must not be negative; max_epochs and block_words must be positive"
        )
    with scratch_scope(docs.sparkSession) as retain:
        doc_sizes = materialize(
            docs.select(
                monotonically_increasing_id().alias("row"),
                row_hash(*_DOCUMENT_COLUMNS).alias("identity"),
                _source_key(),
                "doc_id",
                "source",
                zeroifnull(regexp_count("text", lit(_WORD_PATTERN)))
                .cast("long")
                .alias("size"),
            )
        )
        quotas, metrics = materialize_with_metrics(
            _compute_quotas(doc_sizes, weights, scale, max_epochs, block_words),
            sources=count("*"),
            slots=F.sum("blocks"),
            largest=F.max("rows"),
        )
        hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "identity"))
        doc_offsets = with_shuffled_offset(
            hashed, "source_key", col("size"), ["identity", "row"]
        )
        hot_keys = find_hot_keys(doc_sizes, ["source_key"], metrics["largest"])
        documents = materialize(
            salted_join(doc_offsets, quotas, ["source_key"], hot=hot_keys)
        )
        quotas, documents = retain(quotas), retain(documents)
    schedule = _schedule_slots(quotas, metrics["sources"], metrics["slots"])
    spans = _split_into_blocks(documents, block_words).join(
        schedule, ["first_point", "rank"]
    )
    return Mixture(documents, spans.drop("first_point"), metrics["slots"])


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    sources, num_sources = materialize_with_count(docs.select("source").distinct())
    ranked = _running(
        sources, num_sources, [asc_nulls_last("source")], earlier=(F.sum, lit(1))
    )
    index = (col("earlier") % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, weights))), index).alias("weight")
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").alias("name")).alias("source_key")


def _running(
    sources: DataFrame, num_sources: int, order_by: list, **measures: Measure
) -> DataFrame:
    """Add running aggregates over the preceding sources, with 0 for the first source."""
    groups = OrderedGroups(["all"], order_by)
    aggregated = groups.apply(
        sources.withColumn("all", lit(True)),
        lambda df: groups.before(df, **measures),
        count=num_sources,
    )
    return aggregated.fillna(0, list(measures)).drop("all")


def _compute_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    scale: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target`` and allocate it one point per block from ``first_point``."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources, totals = materialize_with_metrics(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("rows"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", zeroifnull(col("weight").cast("double"))),
        count=count("*"),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    # Water-filling: sources saturate in order of cap / weight. Assuming only the preceding sources
    # are saturated gives a lower bound on words per unit weight, which is exact for one source.
    cap = max_epochs * col("source_size")
    weight = col("weight")
    cumulative = _running(
        sources.filter(weight > 0),
        totals["count"],
        [cap / weight, "source_key"],
        dry_words=(F.sum, cap),
        dry_weight=(F.sum, weight),
    )
    remaining = scale * totals["size"] - col("dry_words")
    words_per_weight = F.max(
        remaining / greatest(totals["weight"] - col("dry_weight"), weight)
    )
    target = least(
        cap.cast("double"),
        weight * (cumulative.agg(words_per_weight).first()[0] or 0.0),
    )
    quotas = (
        sources.withColumn("target", target)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
    )
    return _running(
        quotas, totals["count"], ["source_key"], first_point=(F.sum, col("blocks"))
    )


def _schedule_slots(quotas: DataFrame, num_sources: int, num_slots: int) -> DataFrame:
    """Return each ``slot`` with its source's ``first_point`` and its ``rank`` within that source.

    The point for step i is the bit reversal of i. Every point below ``num_slots`` occurs exactly
    once and the rest are skipped, so each source gets exactly one slot per block.
    """
    bits = max(num_slots - 1, 1).bit_length()
    width = max(1, num_slots // max(num_sources, _MIN_BINS))
    point_sql = " + ".join(
        f"((id >> {bit} & 1) << {bits - 1 - bit})" for bit in range(bits)
    )
    points = quotas.sparkSession.range(2**bits).selectExpr(
        "id", f"{point_sql} AS point"
    )
    bins = quotas.filter("blocks > 0").selectExpr(
        "first_point",
        "first_point + blocks AS end_point",
        f"explode(sequence(first_point div {width}, (first_point + blocks - 1) div {width})) bin",
    )
    rank = _count_earlier_points_below("end_point", bits) - _count_earlier_points_below(
        "first_point", bits
    )
    return (
        points.filter(col("point") < num_slots)
        .join(bins, expr(f"point div {width} = bin"))
        .filter("first_point <= point AND point < end_point")
        .select(_count_earlier_points_below(f"{num_slots}L", bits), "first_point", rank)
        .toDF("slot", "first_point", "rank")
    )


def _count_earlier_points_below(bound: str, bits: int) -> Column:
    """Count the preceding steps whose point is below ``bound``, to compute ranks without a sort.

    Preceding steps that first differ from the current one at a given bit have evenly spaced points.
    """
    terms = []
    for bit in range(bits):
        spacing = 2 ** (bits - bit)
        count_sql = (
            f"({bound} - point % {spacing // 2}L + {spacing - 1}L) div {spacing}L"
        )
        terms.append(f"(id >> {bit} & 1) * ({count_sql})")
    return expr(" + ".join(terms))


def _split_into_blocks(documents: DataFrame, size: int) -> DataFrame:
    """Split each occurrence of a document into one span per block, keyed by block ``rank``."""
    return (
        documents.filter("size > 0 AND start < quota")
        .withColumn("begin", expr("explode(sequence(start, quota - 1, source_size))"))
        .withColumn("stop", expr("least(begin + size, quota)"))
        .withColumn(
            "rank", expr(f"explode(sequence(begin div {size}, (stop - 1) div {size}))")
        )
        .withColumn("piece_begin", expr(f"greatest(begin, rank * {size})"))
        .selectExpr(
            *("first_point", "rank", "row", "identity", "doc_id", "source", "size"),
            f"piece_begin - rank * {size} AS position",
            "piece_begin - begin AS first_word",
            f"least(stop, (rank + 1) * {size}) - piece_begin AS words",
        )
    )
