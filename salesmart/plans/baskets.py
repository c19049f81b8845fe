"""What shop customers buy together, and what each card holder may want next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..operators import keys

#: A set must be on at least this share of the receipts, and on so many.
LEAST_SHARE, LEAST_RECEIPTS = 1000, 5


def frequent_product_sets(shop_sales: DataFrame) -> DataFrame:
    """Sets of three or more products that at least 0.1 % of all receipts hold, by frequent-pattern growth.

    ``lift`` is how much more often the set is bought than by chance, given how often its products are.
    """
    sold = shop_sales.select("receipt_id", "product_id").distinct()
    baskets = sold.groupBy("receipt_id").agg(F.collect_list("product_id").alias("items")).select("items").checkpoint()
    receipts = baskets.count()
    least = max(LEAST_RECEIPTS, -(-receipts // LEAST_SHARE))
    # The half keeps the threshold clear of rounding.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(receipts, 1))).fit(baskets).freqItemsets.where(F.col("freq") >= least)
    found = found.checkpoint()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), (F.col("freq") / receipts).alias("share"))
    sets = found.where(F.size("items") > 2).select(F.array_sort("items").alias("items"), "freq")
    by_chance = sets.select("items", "freq", F.explode("items").alias("product")).join(single, "product").groupBy("items", "freq").agg(
        F.product("share").alias("chance")
    )
    return by_chance.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"), F.size("items").alias("size"),
        F.col("freq").alias("receipts"), (F.col("freq") / receipts / F.col("chance")).alias("lift"),
    )


#: Settings of the factorisation; they were chosen on a held-out quarter.
FACTORS, TRUST, PENALTY = 32, 3.0, 0.1
#: Products whose factors are shipped to the tasks at a time.
SLICE = 100_000
RANKED = "card_id long, score float, product_id long"


def _wishes(cards: DataFrame, products: pa.Table, most: int) -> DataFrame:
    """The ``most`` best products per card among those in ``products`` that it has not bought."""
    ids, factors = products.column("product_id").to_numpy(), np.stack(products.column("features").to_numpy(zero_copy_only=False)).astype(np.float32)
    order = np.argsort(ids)
    shared = cards.sparkSession.sparkContext.broadcast((ids[order], factors[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors = shared.value
        for batch in batches:
            found = []
            for card, bought, taste in zip(*(batch.column(i).to_pylist() for i in range(3))):
                scores = factors @ np.array(taste, np.float32)
                at = np.searchsorted(ids, bought)
                at = at[(at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == bought)]
                scores[at] = -np.inf
                best = np.lexsort((ids, -scores))[:most]
                found += [(card, scores[i], ids[i]) for i in best if scores[i] > -np.inf]
            card, score, product = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(card, pa.int64()), pa.array(score, pa.float32()), pa.array(product, pa.int64())], ["card_id", "score", "product_id"])

    return cards.mapInArrow(run, RANKED)


def product_recommendations(shop_sales: DataFrame, as_of: dt.date | str = dt.date(2014, 9, 30), most: int = 10) -> DataFrame:
    """``most`` products for each loyalty card that it is likely to want next, ranked from 1, by matrix factorisation.

    Learns from which products each card had bought up to ``as_of``. Only products that some card had bought by then are
    recommended, and never one that the card itself had.
    """
    until = F.lit(dates.to_date_value(as_of))
    bought = shop_sales.where(F.col("card_id").isNotNull() & (F.to_date("sold_ts") <= until)).select("card_id", "product_id").distinct().checkpoint()
    numbered = []
    for key in ("card_id", "product_id"):  # the factorisation takes numbers of 32 bits
        numbered.append(keys.assign_keys(bought.select(key).distinct(), key, f"{key}_no").checkpoint())
    ratings = bought.join(numbered[0], "card_id").join(numbered[1], "product_id").withColumn("bought", F.lit(1.0))
    if ratings.isEmpty():
        return shop_sales.sparkSession.createDataFrame([], "card_id long, rank int, product_id long")
    model = ALS(
        userCol="card_id_no", itemCol="product_id_no", ratingCol="bought", implicitPrefs=True, rank=FACTORS, alpha=TRUST, regParam=PENALTY, seed=7
    ).fit(ratings)
    tastes = model.userFactors.select(F.col("id").cast("long").alias("card_id_no"), "features").join(numbered[0], "card_id_no")
    cards = bought.groupBy("card_id").agg(F.collect_list("product_id").alias("bought")).join(tastes, "card_id").select("card_id", "bought", "features")
    products = model.itemFactors.select(F.col("id").cast("long").alias("product_id_no"), "features").join(numbered[1], "product_id_no").checkpoint()
    slices = range(1, numbered[1].count() + 1, SLICE)
    ranked = reduce(
        DataFrame.unionByName,
        [_wishes(cards, products.where(F.col("product_id_no").between(low, low + SLICE - 1)).toArrow(), most) for low in slices],
    )
    rank = F.row_number().over(Window.partitionBy("card_id").orderBy(F.desc("score"), "product_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= most).select("card_id", "rank", "product_id")
