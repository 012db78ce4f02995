"""Market-basket analysis: baskets, frequent itemsets and association rules.

An item is a product description, so stock codes sharing a text merge into one
item. Frequent itemsets come from Spark MLlib's parallel FP-Growth. It is run
just below the requested support and re-filtered on exact integer counts, so
the threshold test does not depend on floating-point rounding. MLlib's own
rule generator emits single-item consequents only, so rules are built here:
consequents grow by one item at a time while the rule keeps its confidence,
with both sides' counts joined from the itemset table (whose size depends on
the threshold, not on the number of baskets).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import round_half_even
from tillroll.session import reliable_checkpoint


# item pairs that a task gathers before it counts them
PAIRS_AT_ONCE = 1_000_000
# groups of baskets mined at the same time
GROUPS_AT_ONCE = 8


def exact_fraction(value) -> Fraction:
    """The decimal a threshold was written as (0.01 → 1/100), for exact integer tests."""
    return Fraction(repr(value)) if isinstance(value, float) else Fraction(value)


def baskets(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Distinct descriptions bought on each invoice, sorted by code point.

    Lines with an unknown product, a null description or a null invoice are
    dropped; product codes match case-sensitively.
    """
    products = dim_product.where(F.col("description").isNotNull()).select("product_id", "description")
    lines = (fact.where(F.col("invoice_id").isNotNull()).select("invoice_id", "product_id")
             .join(products, "product_id"))
    return (lines.groupBy("invoice_id")
            .agg(F.array_sort(F.collect_set("description")).alias("items")))


def frequent_itemsets(basket_items: DataFrame, min_support=0.01, num_partitions: int | None = None,
                      basket_count: int | None = None) -> DataFrame:
    """Every itemset in at least ``min_support`` of the baskets, with exact counts.

    ``basket_items`` has an ``items`` array column with no repeats. The whole
    lattice is listed: where the support amounts to one basket, that is every
    subset of every basket.
    """
    n = basket_count if basket_count is not None else basket_items.count()
    threshold = exact_fraction(min_support)
    schema = "items array<string>, size int, basket_count bigint, support double"
    if n == 0:
        return basket_items.sparkSession.createDataFrame([], schema)
    fp = FPGrowth(itemsCol="items", minSupport=float(threshold) * (1 - 1e-9), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    found = fp.fit(basket_items.select("items")).freqItemsets
    keep = F.col("freq").cast("decimal(38,0)") * F.lit(threshold.denominator) >= F.lit(threshold.numerator * n)
    return (found.where(keep)
            .select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                    F.col("freq").cast("long").alias("basket_count"),
                    (F.col("freq") / F.lit(float(n))).alias("support")))


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence=0.1, most_consequents: int | None = None) -> DataFrame:
    """All rules A → C from frequent itemsets, with twelve measures; consequents of up to ``most_consequents`` items, or any number."""
    # tables of their own: read at every level, and no plan grows with the number of levels
    counts = reliable_checkpoint(itemsets.select("items", "basket_count"))
    conf = exact_fraction(min_confidence)
    antecedents = counts.select(F.col("items").alias("antecedents"), F.col("basket_count").alias("n_a"))
    grown = counts.where(F.size("items") >= 2).select(
        F.col("basket_count").alias("n_ac"), F.col("items").alias("antecedents"), F.array().cast("array<string>").alias("consequents"))
    levels = []
    while not levels or len(levels) != most_consequents and not levels[-1].isEmpty():
        # moving an item to the consequent can only lower the confidence, so only rules that hold grow on;
        # items move in ascending order, which makes every consequent once
        moved = (grown.where(F.size("antecedents") >= 2).select("n_ac", "antecedents", "consequents", F.explode("antecedents").alias("_item"))
                 .where((F.size("consequents") == 0) | (F.col("_item") > F.element_at(F.when(F.size("consequents") > 0, F.col("consequents")), -1)))
                 .select("n_ac", F.array_remove("antecedents", F.col("_item")).alias("antecedents"),
                         F.array_append("consequents", F.col("_item")).alias("consequents")))
        grown = reliable_checkpoint(moved.join(antecedents, "antecedents")
                                    .where(F.col("n_ac").cast("decimal(38,0)") * F.lit(conf.denominator)
                                           >= F.col("n_a").cast("decimal(38,0)") * F.lit(conf.numerator)))
        levels.append(grown)
        grown = grown.drop("n_a")
    with_a = reduce(DataFrame.unionByName, levels)
    rules = with_a.join(counts.select(F.col("items").alias("consequents"), F.col("basket_count").alias("n_c")),
                        "consequents")
    return rule_measures(rules, n_baskets)


def rule_measures(rules: DataFrame, n_baskets: int) -> DataFrame:
    """The twelve measures of each rule from its counts n_a, n_c, n_ac and the basket count."""
    n = F.lit(float(n_baskets))
    s_a = F.col("n_a") / n
    s_c = F.col("n_c") / n
    s = F.col("n_ac") / n
    confidence = F.col("n_ac") / F.col("n_a")
    leverage = s - s_a * s_c
    zhang_den = F.greatest(s * (1 - s_a), s_a * (s_c - s))
    return rules.select(
        "antecedents", "consequents",
        s_a.alias("antecedent_support"), s_c.alias("consequent_support"), s.alias("support"),
        confidence.alias("confidence"),
        (F.col("n_ac") * n / (F.col("n_a") * F.col("n_c"))).alias("lift"),
        F.lit(1.0).alias("representativity"),
        leverage.alias("leverage"),
        F.when(F.col("n_ac") == F.col("n_a"), F.lit(float("inf"))).otherwise((1 - s_c) / (1 - confidence))
        .alias("conviction"),
        F.when(zhang_den == 0, F.lit(0.0)).otherwise(leverage / zhang_den).alias("zhangs_metric"),
        (s / (s_a + s_c - s)).alias("jaccard"),
        F.when(F.col("n_c") == F.lit(n_baskets), F.lit(0.0)).otherwise((confidence - s_c) / (1 - s_c))
        .alias("certainty"),
        ((s / s_a + s / s_c) / 2).alias("kulczynski"),
        # exact counts, kept for threshold tests
        "n_a", "n_c", "n_ac")


def strong_rules(rules: DataFrame, n_baskets: int, min_confidence=0.5, min_lift=1.0) -> DataFrame:
    """Rules with confidence ≥ ``min_confidence`` and lift > ``min_lift``, tested on exact counts."""
    conf = exact_fraction(min_confidence)
    lift = exact_fraction(min_lift)
    big = lambda c: F.col(c).cast("decimal(38,0)")
    keep = ((big("n_ac") * F.lit(conf.denominator) >= big("n_a") * F.lit(conf.numerator)) &
            # lift > L  ⇔  n_ac · N · den > L_num · n_a · n_c
            (big("n_ac") * F.lit(n_baskets * lift.denominator) > big("n_a") * big("n_c") * F.lit(lift.numerator)))
    return rules.where(keep)


def format_rules(strong: DataFrame) -> DataFrame:
    """The five-column rules table: joined item texts cut to 250 characters, metrics to three decimals."""
    return strong.select(
        F.substring(F.array_join("antecedents", ", "), 1, 250).alias("Product_A"),
        F.substring(F.array_join("consequents", ", "), 1, 250).alias("Product_B"),
        round_half_even(F.col("support"), 3).alias("support"),
        round_half_even(F.col("confidence"), 3).alias("confidence"),
        round_half_even(F.col("lift"), 3).alias("lift"),
        # unrounded, for ordering
        F.col("lift").alias("_lift"), F.col("confidence").alias("_confidence"))


def top_rules(strong: DataFrame, k: int = 5) -> DataFrame:
    formatted = format_rules(strong)
    count = strong.count()
    order = [F.desc("_lift"), F.desc("_confidence"), F.asc("Product_A"), F.asc("Product_B")]
    top = formatted.orderBy(*order).limit(k)
    # at most k rows: numbering them needs no partitioning
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", "Product_A", "Product_B", "support", "confidence", "lift",
                           F.lit(count).cast("long").alias("rule_count"))


def bought_together(strong: DataFrame, k: int = 3) -> DataFrame:
    """For each item, its best companions from one-to-one rules, by lift then confidence then text."""
    pairs = (strong.where((F.size("antecedents") == 1) & (F.size("consequents") == 1))
             .select(F.col("antecedents")[0].alias("item"), F.col("consequents")[0].alias("companion"),
                     "lift", "confidence"))
    per_item = Window.partitionBy("item").orderBy(F.desc("lift"), F.desc("confidence"), F.asc("companion"))
    return (pairs.withColumn("rank", F.row_number().over(per_item).cast("int"))
            .where(F.col("rank") <= k)
            .select("item", "rank", "companion", "lift", "confidence"))


def recommendations(strong: DataFrame, owned: DataFrame) -> DataFrame:
    """What strong rules with one consequent suggest to each customer: ``customer_id, rank, item, lift, confidence``.

    ``owned`` has a row per customer and item bought. A rule applies to those
    who own all its antecedents and not its consequent. Each rule is filed
    under the antecedent that the fewest customers own; only they are compared
    with it. A customer's items are held as one set, cut to those that occur in
    rules, of which there are no more than frequent items.
    """
    rules = reliable_checkpoint(strong.where(F.size("consequents") == 1).select(
        F.monotonically_increasing_id().alias("rule"), "antecedents", F.col("consequents")[0].alias("item"), "lift", "confidence"))
    in_rules = rules.select(F.explode(F.array_append("antecedents", F.col("item"))).alias("owned")).distinct()
    held = (owned.where("customer_id is not null").select("customer_id", F.col("item").alias("owned")).distinct()
            .join(in_rules, "owned", "left_semi"))
    owners = held.groupBy("owned").agg(F.count("*").alias("owners"))
    rarest = (rules.select("rule", F.explode("antecedents").alias("owned")).join(owners, "owned")
              .groupBy("rule").agg(F.min_by("owned", F.struct("owners", "owned")).alias("filed_under")))
    sets = held.groupBy("customer_id").agg(F.collect_set("owned").alias("items"))
    applying = (sets.select("customer_id", "items", F.explode("items").alias("filed_under")).join(rules.join(rarest, "rule"), "filed_under")
                .where((F.size(F.array_except("antecedents", "items")) == 0) & ~F.array_contains("items", F.col("item"))))
    best = applying.groupBy("customer_id", "item").agg(F.max(F.struct("lift", "confidence")).alias("best"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("best.lift"), F.desc("best.confidence"), "item")
    return best.select("customer_id", F.row_number().over(order).alias("rank"), "item", "best.lift", "best.confidence")


def stock_groups(strong: DataFrame) -> DataFrame:
    """Items joined by one-to-one rules, directly or through others: ``item, stock_group, group_items``.

    Each item takes the smallest name among its own and its neighbours', then
    that name's own, until none changes, so long chains shrink fast.
    There are no more items than frequent ones.
    """
    pairs = strong.where((F.size("antecedents") == 1) & (F.size("consequents") == 1)).select(
        F.col("antecedents")[0].alias("item"), F.col("consequents")[0].alias("other"))
    links = reliable_checkpoint(pairs.union(pairs.select("other", "item")).distinct())
    groups = links.groupBy("item").agg(F.least("item", F.min("other")).alias("stock_group"))
    while True:
        groups = reliable_checkpoint(groups)
        named = groups.select(F.col("item").alias("other"), F.col("stock_group").alias("_near"))
        nearest = links.join(named, "other").groupBy("item").agg(F.min("_near").alias("_near"))
        onward = groups.select(F.col("item").alias("stock_group"), F.col("stock_group").alias("_on"))
        following = groups.join(nearest, "item").join(onward, "stock_group").select(
            "item", F.least("stock_group", "_near", "_on").alias("stock_group"))
        if following.exceptAll(groups).isEmpty():
            break
        groups = following
    sizes = groups.groupBy("stock_group").agg(F.count("*").alias("group_items"))
    return groups.join(sizes, "stock_group").select("item", "stock_group", "group_items")


def _pair_numbers(batches, items: pa.Array):
    """Pairs of ``items`` found in baskets, each as one number, in arrays of bounded length (but for a single huge basket)."""
    found, size = [], 0
    for batch in batches:
        baskets = batch.column("items")
        places = pc.index_in(baskets.flatten(), value_set=items)
        known = pc.is_valid(places).to_numpy(zero_copy_only=False)
        of_basket = pc.list_parent_indices(baskets).to_numpy()[known]
        places = places.drop_null().to_numpy().astype(np.int64)
        for basket in np.split(places, np.flatnonzero(np.diff(of_basket)) + 1):
            basket = np.sort(basket)
            first, second = np.triu_indices(len(basket), 1)
            found.append(basket[first] * len(items) + basket[second])
            size += len(first)
            if size > PAIRS_AT_ONCE:
                yield np.concatenate(found)
                found, size = [], 0
    if size:
        yield np.concatenate(found)


def heavy_pairs(keys: np.ndarray, counts: np.ndarray, more: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Add pairs to a summary of ``most`` counters (Misra and Gries).

    Where more are needed, all are lowered alike until enough are used up, so no
    pair is ever counted short by more than 1/most of all pairs seen.
    """
    keys, which = np.unique(np.concatenate([keys, more]), return_inverse=True)
    counts = np.bincount(which, np.concatenate([counts, np.ones(len(more))]), len(keys))
    if len(keys) > most:
        counts = counts - np.partition(counts, len(counts) - most - 1)[len(counts) - most - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def frequent_pairs(basket_items: DataFrame, n_baskets: int, min_support=0.01) -> DataFrame:
    """Item pairs in at least ``min_support`` of the baskets: ``item_a, item_b, basket_count, support``.

    Items below the support can't be in a frequent pair and are left out first.
    Each task then keeps a summary of its most frequent pairs. Summaries add
    up, and together they name every frequent pair; a second pass counts just
    those exactly. Memory follows the support and the length of baskets, not
    the number of different pairs. ``basket_items`` is read several times.
    """
    threshold = exact_fraction(min_support)
    least = max(1, -(-threshold.numerator * n_baskets // threshold.denominator))
    single = basket_items.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    # there are at most as many as items in a basket, divided by the support
    items = pa.array(sorted(row["item"] for row in single.collect()), pa.string())
    length = F.size("items").cast("long")
    pairs = basket_items.agg(F.sum(length * (length - 1) / 2)).first()[0] or 0
    # counted short by less than half of what a frequent pair needs
    most = int(2 * pairs / least) + 1

    def summarise(batches):
        keys, counts = np.zeros(0, np.int64), np.zeros(0)
        for found in _pair_numbers(batches, items):
            keys, counts = heavy_pairs(keys, counts, found, most)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])

    named = basket_items.select("items").mapInArrow(summarise, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n"))
    candidates = np.sort(named.where(F.col("n") >= least / 2).select("pair").toArrow().column(0).to_numpy())

    def count(batches):
        totals = np.zeros(len(candidates), np.int64)
        for found in _pair_numbers(batches, items) if len(candidates) else ():
            place = np.minimum(np.searchsorted(candidates, found), len(candidates) - 1)
            totals += np.bincount(place[candidates[place] == found], minlength=len(candidates))
        seen = totals > 0
        first, second = np.divmod(candidates[seen], max(1, len(items)))
        yield pa.RecordBatch.from_arrays([items.take(pa.array(first)), items.take(pa.array(second)), pa.array(totals[seen])], ["item_a", "item_b", "n"])

    return (basket_items.select("items").mapInArrow(count, "item_a string, item_b string, n long")
            .groupBy("item_a", "item_b").agg(F.sum("n").alias("basket_count")).where(F.col("basket_count") >= least)
            .withColumn("support", F.col("basket_count") / F.lit(float(n_baskets))))


def pair_rules(pairs: DataFrame, basket_items: DataFrame, n_baskets: int) -> DataFrame:
    """The one-to-one rules of frequent pairs, in both directions, with their measures."""
    counts = basket_items.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    directed = pairs.select("item_a", "item_b", "basket_count").union(pairs.select("item_b", "item_a", "basket_count"))
    rules = (directed.toDF("a", "c", "n_ac").join(counts.toDF("a", "n_a"), "a").join(counts.toDF("c", "n_c"), "c")
             .select(F.array("a").alias("antecedents"), F.array("c").alias("consequents"), "n_a", "n_c", "n_ac"))
    return rule_measures(rules, n_baskets)


def grouped_strong_rules(group_baskets: DataFrame, group_col: str, min_baskets: int = 200,
                         min_support=0.01, min_confidence=0.5, min_lift=1.0) -> DataFrame:
    """Strong rules mined separately within each group having at least ``min_baskets`` baskets.

    Each group's support, confidence and lift refer to that group's baskets.
    Groups are a small domain (customer countries, RFM segments), so each
    qualifying group is mined by its own distributed FP-Growth job; the list
    of groups is the only thing collected. Most of these jobs are short and
    leave cores idle, so several groups are mined at the same time.
    """
    spark = group_baskets.sparkSession
    sizes = group_baskets.groupBy(group_col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    groups = [(row[group_col], row["n"]) for row in sizes.orderBy(group_col).collect()]
    kind = group_baskets.schema[group_col].dataType.simpleString()
    schema = (f"{group_col} {kind}, antecedents array<string>, consequents array<string>, "
              "support double, confidence double, lift double")

    def mined(group: tuple) -> DataFrame:
        value, n = group
        part = group_baskets.where(F.col(group_col) == F.lit(value)).select("items")
        itemsets = frequent_itemsets(part, min_support, basket_count=n)
        rules = association_rules(itemsets, n, exact_fraction(min_confidence))
        strong = strong_rules(rules, n, min_confidence, min_lift)
        # the rules are small: keep them and release the grouped baskets they came from
        return reliable_checkpoint(strong.select(F.lit(value).alias(group_col), "antecedents", "consequents",
                                                 "support", "confidence", "lift"))

    with ThreadPoolExecutor(max_workers=GROUPS_AT_ONCE) as pool:
        frames = list(pool.map(mined, groups))
    group_baskets.unpersist()
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)
