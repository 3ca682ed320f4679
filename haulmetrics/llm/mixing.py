"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-word blocks.

The mix is counted in words. Every source gets a target from its weight; a target stops at a
set number of passes over the source, and what it leaves is shared out again by weight. The
words of a source lie in cells of documents (a hash of the id picks the cell), and the whole
mix is a house of blocks of ``block_words`` words: the blocks go, one by one, to the cells with
the highest quotients ``votes / (2 * seats - 1)``, a cell's votes being its part of the
source's target. Within a cell the documents stand in a seeded order and the cell's blocks are
taken from the front, starting over when the words run out. So a document is taken whole, more
than once, not at all, or (where the last block ends) in part.

All of it is DataFrame expressions. The only windows without a partition key run over the
sources and over the cells, of which there are at most a few ten thousand besides two per
source whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.llm.common import WORD_PATTERN, free_names, written

CELL_WORDS = 65_536
MOST_CELLS = 20_000


def _targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_passes: int) -> DataFrame:
    """One row per source: its number by code point (null last), words, target and number of cells."""
    everything = Window.partitionBy()
    before = Window.orderBy("fill_level", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * float(max_passes))
        .withColumn("fill_level", F.col("most") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everything))
        .withColumn("wanted", F.col("all_words") * share)
    )
    # Sources fill up in the order of words per weight. One is full if the level reached by
    # sharing what the fuller ones leave among the rest would go beyond its own.
    left = F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = ranked.withColumn("full", F.col("fill_level") * open_weight <= left)
    level = ((F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    cell_words = F.greatest(F.lit(float(CELL_WORDS)), F.col("all_words") / MOST_CELLS)
    return filled.select(
        "source", "source_no", "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level).alias("target"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / cell_words)).cast("long").alias("n_cells"))


def apportion(cells: DataFrame, block_words: int) -> DataFrame:
    """``cells`` (key columns and ``votes``) with ``blocks``: seats by highest Sainte-Laguë quotients.

    The house has ``sum(votes) / block_words`` seats, rounded. Most seats follow from the
    divisor alone: the divisors for half a seat per cell more and less than the house bound
    every cell's seats from both sides. Only the seats between those bounds, about one per
    cell, are ranked by quotient.
    """
    keys = [c for c in cells.columns if c != "votes"]
    everything = Window.partitionBy()
    total, n = F.sum("votes").over(everything), F.count(F.lit(1)).over(everything)
    house = F.round(total / block_words)
    share = F.when(total > 0, F.col("votes") / total).otherwise(0.0)
    bounded = cells.withColumns({
        "house": house,
        "sure": F.floor(share * F.greatest(house - n / 2, F.lit(0.0)) + 0.5),
        "most_seats": F.floor(share * (house + n / 2) + 0.5),
    }).withColumn("sure", F.when(F.col("house") > n / 2, F.col("sure")).otherwise(F.lit(0)))
    open_seats = bounded.withColumn("open", F.col("house") - F.sum("sure").over(everything)).select(
        *keys, "votes", "sure", "open",
        F.explode_outer(F.when(F.col("most_seats") > F.col("sure"),
                               F.sequence(F.col("sure") + 1, F.col("most_seats")))).alias("seat"))
    by_quotient = Window.orderBy((F.col("votes") / (2 * F.col("seat") - 1)).desc_nulls_last(), *keys, "seat")
    won = (F.col("seat").isNotNull() & (F.row_number().over(by_quotient) <= F.col("open"))).cast("long")
    return (open_seats.withColumn("won", won).groupBy(*keys)
            .agg((F.first("sure") + F.sum("won")).alias("blocks")))


def with_mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_passes: int = 2,
             block_words: int = 16, seed: int = 17) -> tuple[DataFrame, list[str]]:
    """``docs`` with what the mix takes of every row, and the names of the five added columns.

    They are, in this order: ``size`` (words), ``source_size``, ``target`` (both of the row's
    source), ``taken`` (words taken, repeats counted) and ``passes`` (whole times the text is
    taken; the rest of ``taken`` are its first words). Names that ``docs`` has already get an
    underscore in front. ``share`` is the size of the mix relative to all words. The sources in
    code point order, null last, weigh ``weights``, repeating.

    A null or blank text has size 0 and nothing taken; a null source is a source of its own;
    repeated rows count one by one; an empty table stays empty. The same rows and seed give the
    same mix, however they are partitioned.
    """
    size, source_size, target, taken, passes = names = free_names(
        docs, "size", "source_size", "target", "taken", "passes")
    s_source, s_no, s_cells, cell, hashed, cell_size, blocks, start = free_names(
        docs, "mix_source", "mix_source_no", "mix_cells", "mix_cell", "mix_order", "mix_cell_size", "mix_blocks",
        "mix_start")
    measured = docs.withColumn(size, F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0))
                               .cast("long"))

    plain = written(measured.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    F.col(size).alias("size")), "mix-sizes")
    sources = written(_targets(plain.groupBy("source").agg(F.sum("size").alias("source_size")),
                               weights, share, max_passes), "mix-sources")

    def dealt(n_cells, ids):
        return F.pmod(F.xxhash64(F.lit(seed), ids), n_cells)

    cells = (plain.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .groupBy("source_no", dealt(F.col("n_cells"), F.col("id")).alias("cell"))
             .agg(F.sum("size").alias("cell_size"), F.first("target").alias("target"),
                  F.first("source_size").alias("source_size"))
             .where("cell_size > 0"))
    cells = written(cells, "mix-cells")
    quotas = apportion(cells.select("source_no", "cell",
                                    (F.col("target") * F.col("cell_size") / F.col("source_size")).alias("votes")),
                       block_words)
    quotas = written(cells.join(quotas, ["source_no", "cell"]).select(
        F.col("source_no").alias("q_no"), F.col("cell").alias("q_cell"), F.col("cell_size").alias(cell_size),
        F.least(F.col("blocks") * block_words, F.col("cell_size") * max_passes).alias(blocks)), "mix-quotas")

    found = sources.select(F.col("source").alias(s_source), F.col("source_no").alias(s_no),
                           F.col("source_size").alias(source_size), F.col("target").alias(target),
                           F.col("n_cells").alias(s_cells))
    placed = (measured.join(found, F.col(source_col).eqNullSafe(F.col(s_source)))
              .withColumn(cell, dealt(F.col(s_cells), F.col(id_col)))
              .withColumn(hashed, F.xxhash64(F.lit(seed + 1), F.col(id_col))))
    in_cell = Window.partitionBy(s_no, cell).orderBy(hashed, id_col, size).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn(start, F.coalesce(F.sum(size).over(in_cell), F.lit(0)))
    mixed = placed.join(quotas, (F.col(s_no) == F.col("q_no")) & (F.col(cell) == F.col("q_cell")), "left")
    whole = F.coalesce(F.floor(F.col(blocks) / F.col(cell_size)), F.lit(0))
    part = F.coalesce(F.col(blocks) % F.col(cell_size) - F.col(start), F.lit(0))
    mixed = mixed.withColumn(passes, whole.cast("int")).withColumn(
        taken, (whole * F.col(size) + F.greatest(F.lit(0), F.least(part, F.col(size)))).cast("long"))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns], *names), names


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, always with its whole text.

    A document that the mix takes a part of is taken whole once more if that part is at least half
    of it, and else left at its whole passes. There is one such document per cell at most, so
    sources stay within half a document per cell of what ``with_mix`` counts.

    The columns are those of ``docs``; rows of which nothing is taken are left out. Options are
    those of ``with_mix``.
    """
    mixed, (size, _, _, taken, passes) = with_mix(docs, **options)
    rest = F.col(taken) - F.col(passes) * F.col(size)
    copies = F.col(passes) + F.when((rest > 0) & (2 * rest >= F.col(size)), 1).otherwise(0)
    copied = mixed.where(F.col(taken) > 0).withColumn(passes, F.explode(F.array_repeat(F.lit(1), copies)))
    return copied.select(*[F.col(f"`{c}`") for c in docs.columns])
