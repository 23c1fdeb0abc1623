"""Products to recommend to each customer, from what is bought together.

Products are numbered in the order of their ids, so that the many pairs of products and
customers are whole numbers until the result is known.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.operators.joins import join_lookup
from orderscope.session import scratch_path

SCORE = "decimal(38,9)"
BILLION = 1_000_000_000
#: A candidate is one number: its product, then this many bits for its likeness in billionths.
LIKENESS_BITS = 30
#: In place of a likeness, which is never so high: the customer has bought the product.
BOUGHT = (1 << LIKENESS_BITS) - 1
#: Bits of a product's number.
PRODUCT_BITS = 33
#: Products from which a customer's candidates are dealt over several tasks.
WIDE_CUSTOMER = 10_000
#: Lists of candidates that are summed at once.
BLOCK_ROWS = 50_000
#: So many product ids take some 400 MB in each executor.
BROADCAST_PRODUCTS = 4_000_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def product_neighbours(lines: DataFrame, neighbours: int = 20) -> DataFrame:
    """``(product_id, neighbour, likeness)``: the products most often bought with each product.

    Likeness is the number of orders that hold both products over those that hold at least
    one, rounded to 9 places half away from zero. Only products that meet in an order are ever
    compared. Ties go to the lower id.
    """
    held = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").groupBy("order_id")
    baskets = _stored(held.agg(F.collect_set("product_id").alias("products")).select("products"), "baskets")
    orders = _stored(baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders")), "product-orders")
    pairs = baskets.where(F.size("products") > 1).select("products", F.explode("products").alias("product_id"))
    pairs = pairs.select("product_id", F.explode("products").alias("neighbour")).where(F.col("product_id") < F.col("neighbour"))
    pairs = pairs.groupBy("product_id", "neighbour").agg(F.count("*").alias("both"))
    pairs = pairs.join(orders, "product_id").join(orders.toDF("neighbour", "_orders"), "neighbour")
    either = F.col("orders") + F.col("_orders") - F.col("both")
    billionths = F.call_function("div", F.col("both") * (2 * BILLION) + either, either * 2)
    both_ways = F.array(F.struct("product_id", "neighbour"), F.struct(F.col("neighbour").alias("product_id"), F.col("product_id").alias("neighbour")))
    alike = pairs.select(billionths.alias("billionths"), both_ways.alias("ways")).where("billionths > 0").select("billionths", F.inline("ways"))
    best = Window.partitionBy("product_id").orderBy(F.desc("billionths"), "neighbour")
    ranked = alike.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= neighbours)
    return ranked.select("product_id", "neighbour", _from_billionths("billionths").alias("likeness"))


def _from_billionths(name: str) -> Column:
    return (F.col(name).cast("decimal(19,0)") * F.lit("0.000000001").cast("decimal(9,9)")).cast(SCORE)


def _numbered(ids: DataFrame) -> DataFrame:
    """The distinct values of the column ``product_id`` with a ``number`` from 0, in their order."""
    placed = _stored(ids.distinct().orderBy("product_id").select("product_id", F.monotonically_increasing_id().alias("at")), "products")
    # The upper bits tell the task that wrote a row, the others its place there.
    task, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    starts = [0]
    for row in placed.groupBy(task.alias("task")).count().orderBy("task").collect():
        starts += [starts[-1]] * (row["task"] + 1 - len(starts)) + [starts[-1] + row["count"]]
    return placed.select("product_id", (F.get(F.lit(starts), task.cast("int")) + place).alias("number"))


def _best_candidates(n: int) -> Callable[[pa.Table], pa.Table]:
    """Sums the candidates of each customer in a table and keeps the ``n`` best not yet bought."""

    def best(rows: pa.Table) -> pa.Table:
        customers = rows["customer_id"].combine_chunks().dictionary_encode()
        lists = rows["candidates"].combine_chunks()
        packed = lists.flatten().to_numpy()
        owner = np.repeat(customers.indices.to_numpy().astype(np.int64), np.diff(lists.offsets.to_numpy()))
        keys = owner << PRODUCT_BITS | packed >> LIKENESS_BITS
        order = np.argsort(keys)
        keys, likeness = keys[order], (packed & BOUGHT)[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        new = np.maximum.reduceat(likeness, first) < BOUGHT
        keys, scores = keys[first][new], np.add.reduceat(likeness, first)[new]
        # The sort keeps equal scores in the order of their products.
        order = np.lexsort((-scores, keys >> PRODUCT_BITS))
        keys, scores = keys[order], scores[order]
        owner = keys >> PRODUCT_BITS
        kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < n
        names = customers.dictionary.take(pa.array(owner[kept]))
        return pa.table({"customer_id": names, "number": keys[kept] & ((1 << PRODUCT_BITS) - 1), "billionths": scores[kept]})

    return best


def product_recommendations(lines: DataFrame, n: int = 5, neighbours: int = 20) -> DataFrame:
    """The ``n`` products each customer has not bought that go best with what they bought.

    A candidate's score is the sum of its likeness to the bought products it is a neighbour
    of. Each bought product brings its neighbours along as one list, and the lists of a
    customer meet in one task. The candidates of a customer with very many products are dealt
    over tasks one by one, of which each passes on only its best ``n``.
    """
    sold = lines.where("product_id IS NOT NULL").select("order_id", "customer_id", "product_id")
    products = _stored(_numbered(sold.select("product_id")), "numbered-products")
    sold = join_lookup(sold, products, "product_id", broadcast_rows=BROADCAST_PRODUCTS).select("order_id", "customer_id", F.col("number").alias("product_id"))

    candidate = F.shiftleft("neighbour", LIKENESS_BITS) + (F.col("likeness") * BILLION).cast("long")
    near = product_neighbours(sold, neighbours).groupBy("product_id").agg(F.collect_list(candidate).alias("candidates"))
    near = near.select("product_id", F.array_append("candidates", F.shiftleft("product_id", LIKENESS_BITS) + BOUGHT).alias("candidates"))

    bought = _stored(sold.where("customer_id IS NOT NULL").select("customer_id", "product_id").distinct(), "bought-products")
    blocks = bought.count() // BLOCK_ROWS + 1
    wide = bought.groupBy("customer_id").count().where(F.col("count") > WIDE_CUSTOMER).select(F.col("customer_id").alias("_wide"))
    lists = join_lookup(join_lookup(bought, wide, F.col("customer_id") == F.col("_wide"), "left"), near, "product_id")
    one_by_one = F.col("_wide").isNotNull()
    dealt = F.when(one_by_one, F.transform("candidates", lambda c: F.array(c))).otherwise(F.array("candidates"))
    lists = lists.select("customer_id", "_wide", F.explode(dealt).alias("candidates"))
    place = F.xxhash64("customer_id", F.when(one_by_one, F.shiftright(F.col("candidates")[0], LIKENESS_BITS)))
    lists = lists.select("customer_id", "candidates", F.pmod(place, F.lit(blocks)).alias("block"))
    best = lists.groupBy("block").applyInArrow(_best_candidates(n), "customer_id string, number long, billionths long")

    by_score = Window.partitionBy("customer_id").orderBy(F.desc("billionths"), "number")
    ranked = best.withColumn("recommendation_rank", F.row_number().over(by_score)).where(F.col("recommendation_rank") <= n)
    named = join_lookup(_stored(ranked, "recommendations"), products, "number", broadcast_rows=BROADCAST_PRODUCTS)
    return named.select("customer_id", "product_id", _from_billionths("billionths").alias("score"), "recommendation_rank").orderBy("customer_id", "recommendation_rank")


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
o AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.product_id AS p, y.product_id AS q, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
l AS (SELECT p, q, CAST((t.n::HUGEINT * 2000000000 + (op.n + oq.n - t.n)) // (2 * (op.n + oq.n - t.n)) AS DECIMAL(38,9)) / 1000000000 AS s
      FROM t JOIN o op ON op.product_id = p JOIN o oq ON oq.product_id = q),
k AS (SELECT p, q, CAST(s AS DECIMAL(18,9)) AS s FROM l WHERE s > 0 QUALIFY row_number() OVER (PARTITION BY p ORDER BY s DESC, q) <= 20),
c AS (SELECT DISTINCT customer_id, product_id FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
r AS (SELECT customer_id, q AS product_id, CAST(sum(s) AS DECIMAL(38,9)) AS score FROM c JOIN k ON p = product_id GROUP BY 1, 2)
SELECT customer_id, product_id, score, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INT) AS recommendation_rank
FROM r ANTI JOIN c USING (customer_id, product_id)
QUALIFY recommendation_rank <= 5
"""
