"""Key checks across the table hierarchy: orphans, child counts, samples.

All of them pre-aggregate child rows per key before any join, so a key that
holds a large share of a table is combined map-side and travels as one row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.operators.ordering import materialize, store
from relfeat.operators.profile import union_all
from relfeat.plans import credit as K

# (child table, key column, parent name) of every link that is checked.
LINKS = (
    (K.BUREAU, K.CURR, "application"),
    (K.PREVIOUS, K.CURR, "application"),
    (K.POS_CASH, K.CURR, "application"),
    (K.CREDIT_CARD, K.CURR, "application"),
    (K.INSTALLMENTS, K.CURR, "application"),
    (K.BUREAU_BALANCE, K.BUREAU_ID, K.BUREAU),
    (K.POS_CASH, K.PREV, K.PREVIOUS),
    (K.CREDIT_CARD, K.PREV, K.PREVIOUS),
    (K.INSTALLMENTS, K.PREV, K.PREVIOUS),
)


def parent_keys(tables: Mapping[str, DataFrame], parent: str, column: str) -> DataFrame:
    """Distinct non-null keys of a parent (both application tables for "application")."""
    if parent == "application":
        keys = (tables[K.APPLICATION_TRAIN].select(F.col(K.CURR).alias("_k"))
                .unionByName(tables[K.APPLICATION_TEST].select(F.col(K.CURR).alias("_k"))))
    else:
        keys = tables[parent].select(F.col(column).alias("_k"))
    return keys.where(F.col("_k").isNotNull()).distinct()


def key_integrity(tables: Mapping[str, DataFrame], quarantine_dir: str | None = None
                  ) -> DataFrame:
    """(link, child_rows, null_rows, orphan_rows, orphan_keys), one row per link.

    Each parent's keys are stored once. Each child table is counted once per
    combination of its keys, and all its links are checked on these counts.
    With ``quarantine_dir`` the orphan child rows of each link are written to
    ``quarantine_dir/<child>.<column>``; only links with orphans read the
    child table again.
    """
    parents = {parent: materialize(parent_keys(tables, parent, column).withColumn("_found", F.lit(True)))
               for parent, column in {parent: column for _, column, parent in LINKS}.items()}
    counted = {}
    for child in dict.fromkeys(child for child, _, _ in LINKS):
        keys = [column for name, column, _ in LINKS if name == child]
        counted[child] = materialize(tables[child].groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")))
    orphan = F.col("_k").isNotNull() & F.col("_found").isNull()
    flagged = {f"{child}.{column}->{parent}":
               counted[child].groupBy(F.col(column).alias("_k")).agg(F.sum("_rows").alias("_rows")).join(parents[parent], "_k", "left")
               for child, column, parent in LINKS}
    report = materialize(union_all([keys.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_keys")).select(F.lit(link).alias("link"), "*")
        for link, keys in flagged.items()]))
    if quarantine_dir is not None:
        with_orphans = {r["link"] for r in report.where("orphan_rows > 0").select("link").collect()}
        for (link, keys), (child, column, _) in zip(flagged.items(), LINKS, strict=True):
            rows = tables[child].limit(0) if link not in with_orphans else tables[child].join(
                store(keys.where(orphan).select("_k")), F.col(column) == F.col("_k"), "left_semi")
            rows.write.parquet(f"{quarantine_dir}/{child}.{column}")
    return report


def child_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per applicant found anywhere: rows in every history table and distinct loans.

    All per-table counts are tagged, unioned and summed in one aggregate
    instead of seven outer joins.
    """
    metrics = ["_app", "bureau_rows", "bureau_balance_rows", "previous_rows", "pos_rows",
               "card_rows", "instalment_rows", "distinct_loans"]

    def tagged(df: DataFrame, metric: str, value=None) -> DataFrame:
        v = F.lit(1).cast("bigint") if value is None else value
        return df.select(F.col(K.CURR).alias(K.CURR),
                         *[(v if m == metric else F.lit(0).cast("bigint")).alias(m)
                           for m in metrics])

    bureau_keys = tables[K.BUREAU].select(K.CURR, K.BUREAU_ID).distinct()
    bb_per_credit = tables[K.BUREAU_BALANCE].groupBy(K.BUREAU_ID).agg(
        F.count(F.lit(1)).alias("_n"))
    bb = bureau_keys.join(bb_per_credit, K.BUREAU_ID).select(K.CURR, "_n")
    loans = (tables[K.POS_CASH].select(K.CURR, K.PREV)
             .unionByName(tables[K.CREDIT_CARD].select(K.CURR, K.PREV))
             .unionByName(tables[K.INSTALLMENTS].select(K.CURR, K.PREV))
             .where(F.col(K.PREV).isNotNull()).distinct())
    parts = [
        tagged(tables[K.APPLICATION_TRAIN], "_app"),
        tagged(tables[K.APPLICATION_TEST], "_app"),
        tagged(tables[K.BUREAU], "bureau_rows"),
        tagged(bb, "bureau_balance_rows", F.col("_n")),
        tagged(tables[K.PREVIOUS], "previous_rows"),
        tagged(tables[K.POS_CASH], "pos_rows"),
        tagged(tables[K.CREDIT_CARD], "card_rows"),
        tagged(tables[K.INSTALLMENTS], "instalment_rows"),
        tagged(loans, "distinct_loans"),
    ]
    out = (union_all(parts).where(F.col(K.CURR).isNotNull()).groupBy(K.CURR)
           .agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics]))
    return out.select(K.CURR, (F.col("_app") > 0).alias("in_application"), *metrics[1:])


def sample_applicants(tables: Mapping[str, DataFrame], fraction: float, seed: int
                      ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(kept applicant ids, sampled tables): a Bernoulli sample of applicants.

    Each applicant is kept when a seeded 64-bit hash of its id, scaled to
    [0, 1), is below ``fraction``. Every table is filtered by the same predicate
    on its own SK_ID_CURR first. Histories may belong to applicants without an
    application, so theirs are then matched with the kept ids; bureau_balance
    follows the kept credits.
    """
    def kept(c):
        h = F.xxhash64(F.lit(seed).cast("bigint"), c)
        return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)) < fraction

    ids = (tables[K.APPLICATION_TRAIN].select(K.CURR)
           .unionByName(tables[K.APPLICATION_TEST].select(K.CURR))
           .where(F.col(K.CURR).isNotNull() & kept(F.col(K.CURR))).distinct())
    sampled = {}
    for name in (K.APPLICATION_TRAIN, K.APPLICATION_TEST, K.BUREAU, K.PREVIOUS, K.POS_CASH,
                 K.CREDIT_CARD, K.INSTALLMENTS):
        sampled[name] = tables[name].where(F.col(K.CURR).isNotNull() & kept(F.col(K.CURR)))
        if name not in (K.APPLICATION_TRAIN, K.APPLICATION_TEST):
            sampled[name] = sampled[name].join(ids, K.CURR, "left_semi").select(*tables[name].columns)
    credits = sampled[K.BUREAU].select(F.col(K.BUREAU_ID).alias("_k")).distinct()
    sampled[K.BUREAU_BALANCE] = tables[K.BUREAU_BALANCE].join(
        credits, F.col(K.BUREAU_ID) == F.col("_k"), "left_semi")
    return ids, sampled
