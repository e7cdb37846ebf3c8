"""Mix documents to target weights by iterative proportional fitting.

Token masses of all combinations of source, language and topic are scaled in
turn until each source, language and topic has its target share of tokens.
Documents are then sampled with the probability that turns the present mass of
their combination into the fitted one. The sample is as large as the bulk of the
tokens allows: combinations too rare for their share are taken whole, and others
make up for them. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import written

MARGINS = ("source", "lang", "topic")
TEMPER = 0.85              # default target share of a value: its own share to this power
TOLERANCE = 1e-3
SWEEPS_PER_TABLE = 3
MOST_SWEEPS = 60
SHORTFALL = 0.01           # share of a sample that may be wanted from combinations with too few tokens


def count_blank_separated(text: Column) -> Column:
    """Words of a text as its token weight; at least 1, so that every row has some."""
    return F.greatest(F.size(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")), F.lit(1)).cast("long")


def content_topic(text: Column) -> Column:
    """A coarse topic from the form of a text: legal notices, tables, code-like signs, or prose by length."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text)

    def share(sign: str) -> Column:
        return (size - F.char_length(F.replace(text, F.lit(sign), F.lit("")))) / F.greatest(size, F.lit(1))

    return (F.when(F.contains(text, F.lit("License")) | F.contains(text, F.lit("Copyright")), "legal")
            .when(share("|") > 0.02, "tables").when(share("!") > 0.02, "slogans")
            .when(size < 1000, "short prose").when(size < 5000, "prose").otherwise("long prose"))


def target_shares(cells: DataFrame, margin: str, targets: dict[str, float] | None) -> Column:
    """Target share of tokens of each value of a margin that occurs in ``cells``."""
    if targets is None:
        wanted = F.pow(F.col(f"mass_{margin}"), TEMPER)
    else:
        wanted = F.coalesce(F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col(margin)], F.lit(0.0))
    values = cells.groupBy(margin).agg(F.sum("mass").alias(f"mass_{margin}"))
    total = values.agg(F.sum(wanted)).first()[0] or 1.0
    return wanted / total


def sweep(cells: DataFrame, most: Column | None = None) -> DataFrame:
    """Scale ``fitted`` to the targets of each margin in turn, some times over, and never above ``most``."""
    for _ in range(SWEEPS_PER_TABLE):
        for m in MARGINS:
            present = F.sum("fitted").over(Window.partitionBy(m))
            scaled = F.when(present > 0, F.col("fitted") * F.col(f"target_{m}") / present).otherwise(0.0)
            cells = cells.withColumn("fitted", scaled if most is None else F.least(scaled, most))
    return cells


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Fit ``cells`` (the margins and ``mass``) to target shares; adds these and ``fitted``, which sums to 1.

    ``targets`` maps a margin to shares by value; values left out get nothing,
    and a margin left out gets shares evened out by ``TEMPER``. Fitting ends when
    every share is within 0.1 % of its target; targets that the combinations
    cannot meet end it after 60 sweeps, with the last margin met exactly.
    """
    cells = cells.withColumns({f"mass_{m}": F.sum("mass").over(Window.partitionBy(m)) for m in MARGINS})
    wanted = {f"target_{m}": target_shares(cells, m, (targets or {}).get(m)) for m in MARGINS}
    cells = cells.withColumns(wanted).withColumn("fitted", F.col("mass").cast("double"))
    for _ in range(0, MOST_SWEEPS, SWEEPS_PER_TABLE):
        cells = written(sweep(cells), "mixing-cells")
        shares = [cells.groupBy(m).agg(F.abs(F.sum("fitted") / F.first(f"target_{m}") - 1).alias("off"))
                  for m in MARGINS[:-1]]
        if (shares[0].union(shares[1]).agg(F.max("off")).first()[0] or 0.0) < TOLERANCE:
            break
    return cells


def sample_size(fitted: DataFrame) -> float:
    """Tokens of the largest sample for which at most ``SHORTFALL`` of its tokens are wanted but not there.

    Combinations are taken from the scarcest on, those alike within 1 % together.
    As shares of tokens count, a few rare documents hardly change the size.
    """
    scarcity = F.floor(100 * F.log(F.col("mass") / F.col("fitted")))
    steps = fitted.where("fitted > 0").groupBy(scarcity.alias("step")).agg(
        F.sum("mass").alias("mass"), F.sum("fitted").alias("fitted")).collect()
    size = float(sum(s["mass"] for s in steps)) or 1.0
    there, wanted = 0, 0.0
    for s in sorted(steps, key=lambda s: s["step"]):
        there, wanted = there + s["mass"], wanted + s["fitted"]
        if wanted > SHORTFALL:
            size = min(size, there / (wanted - SHORTFALL))
    return size


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 0,
                  text: str = "text", topic: Column | None = None) -> DataFrame:
    """Sample the rows of ``docs`` so that tokens meet target shares of source, language and topic.

    Returns every row as ``row`` with ``source``, ``lang``, ``topic``,
    ``n_tokens``, ``weight`` (wanted tokens for each present one), ``probability``
    and ``sampled``. The sample is the largest without repeats that lacks at most
    1 % of the wanted tokens (see ``sample_size``). Combinations with a weight
    above 1 are taken whole, and the others are fitted again to make up for what
    these lack. A null source or language is the value ``""``; repeated rows are
    sampled together; an empty table gives no rows.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        *[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("source", "lang")],
        (content_topic(docs[text]) if topic is None else topic).alias("topic"),
        count_blank_separated(docs[text]).alias("n_tokens"), F.xxhash64(docs["doc_id"], docs[text], F.lit(seed)).alias("draw"))
    cells = written(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("mass")), "mixing-masses")
    fitted = rake(cells, targets)
    size = F.lit(sample_size(fitted))
    weight = (F.col("fitted") * size / F.col("mass")).alias("weight")
    filled = sweep(fitted.select("*", weight), F.col("mass") / size)
    probability = F.least(F.col("fitted") * size / F.col("mass"), F.lit(1.0)).alias("probability")
    wanted = written(filled.select(*MARGINS, "weight", probability), "mixing-weights")
    chance = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return rows.join(wanted, list(MARGINS)).select(
        "row", *MARGINS, "n_tokens", "weight", "probability", (chance < F.col("probability")).alias("sampled"))
