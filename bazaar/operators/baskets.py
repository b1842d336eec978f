"""What is bought together, and what to offer next.

Orders hold few products as a rule, but a wholesale order may hold very many. Its products are cut into
parts, and each pair of parts is compared in a place of its own, so no task meets all pairs of an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import stored

PART = 256


def baskets(orders_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    """(order_id, product_id), each once, of all orders that weren't canceled."""
    bought = orders_raw.where("order_status <> 'canceled'").select("order_id").distinct()
    return items_raw.select("order_id", "product_id").distinct().join(bought, "order_id", "left_semi")


def product_pairs(held: DataFrame) -> DataFrame:
    """(product_a, product_b, orders_together) for products in one basket, ``product_a`` < ``product_b``."""
    sizes = held.groupBy("order_id").agg(F.count("*").alias("n")).where("n > 1")
    own = held.join(sizes, "order_id").select(
        "order_id", "product_id", F.ceil(F.col("n") / PART).cast("int").alias("parts")
    )
    own = own.withColumn("part", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))
    left = own.select("order_id", F.col("part").alias("i"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("j"), F.col("product_id").alias("a"))
    right = own.select("order_id", F.explode(F.sequence(F.lit(0), "part")).alias("i"), F.col("part").alias("j"), F.col("product_id").alias("b"))
    met = left.join(right, ["order_id", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
    pair = [F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")]
    return met.groupBy(*pair).agg(F.count("*").alias("orders_together"))


def bought_together(orders_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with support, confidence both ways and lift.

    Several units in one order count once, and so do repeated order rows. Canceled orders don't count.
    """
    held = baskets(orders_raw, items_raw)
    each = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = F.broadcast(held.agg(F.count_distinct("order_id").alias("n")))  # one row
    a = each.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = each.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    together = F.col("orders_together")
    return (
        product_pairs(held).join(a, "product_a").join(b, "product_b").crossJoin(total)
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (together / F.col("n")).alias("support"),
            (together / F.col("orders_a")).alias("confidence_a_to_b"),
            (together / F.col("orders_b")).alias("confidence_b_to_a"),
            (together * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def _numbered(held: DataFrame) -> DataFrame:
    """(product_id, product): each product with a number, the smaller the more orders hold it, then by id."""
    orders = held.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("orders"))
    ordered = orders.orderBy(F.desc("orders"), "product_id").select("product_id", F.monotonically_increasing_id().alias("product"))
    return stored(ordered, "products")


def _best_beside(owned: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """(model, other, score, rank): the ``k`` products that share most orders with those each model owns.

    ``owned`` holds (model, product), ``pairs`` (product_a, product_b, orders_together). Popular products
    stand beside very many others, mostly in a single order, and very many people own one. So not all products
    beside the owned ones are gathered:

    * A model of ``size`` products has ``k`` offers of score ``floor`` if one of its products shares that many
      orders with ``size + k - 1`` others, as it owns at most ``size - 1`` of these.
    * Each owned product gets an allowance, ``floor - 1`` in all. What shares no more orders than that with
      each of them scores less than ``floor``, so only products above one of the allowances are gathered.
    * Of these, the ones that may still be among the best are looked up in the pairs left out before.
    """
    a, b, n = F.col("product_a"), F.col("product_b"), F.col("orders_together").alias("n")
    beside = pairs.select(a.alias("product"), b.alias("other"), n).unionByName(pairs.select(b.alias("product"), a.alias("other"), n))
    levels = beside.groupBy("product", "n").agg(F.collect_list("other").alias("others"))
    down = Window.partitionBy("product").orderBy(F.desc("n"))
    levels = stored(levels.withColumn("upto", F.sum(F.size("others")).over(down)), "beside")

    sizes = owned.groupBy("model").agg(F.count("*").alias("size"))
    reached = owned.join(sizes, "model").join(levels.select("product", "n", "upto"), "product").where(F.col("upto") >= F.col("size") + k - 1)
    floors = reached.groupBy("model").agg((F.max("n") - 1).alias("slack"))
    places = owned.join(sizes, "model").join(floors, "model", "left").select(
        "model", "product", "size", F.coalesce("slack", F.lit(0)).alias("slack"),
        F.row_number().over(Window.partitionBy("model").orderBy("product")).alias("place"),
    )
    extra = F.when(F.col("place") <= F.col("slack") % F.col("size"), 1).otherwise(0)
    limits = stored(places.select("model", "product", "slack", (F.floor(F.col("slack") / F.col("size")) + extra).alias("allowed")), "allowances")

    above = limits.join(levels.drop("upto"), "product").where("n > allowed")
    above = above.select("model", F.explode("others").alias("other"), "n", "allowed", "slack", F.lit(False).alias("has"))
    own = limits.select("model", F.col("product").alias("other"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("allowed"), "slack", F.lit(True).alias("has"))
    # ``low`` is what is known of a score, ``open`` what may be missing.
    found = above.unionByName(own).repartition("model").groupBy("model", "other").agg(
        F.sum("n").alias("low"), (F.max("slack") - F.sum("allowed")).alias("open"), F.max("has").alias("has")
    )
    known = Window.partitionBy("model").orderBy(F.desc("low"))
    last = F.nth_value("low", k).over(known.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    likely = found.where("NOT has").withColumn("last", last).where("last IS NULL OR low + open >= last")
    likely = stored(likely.select("model", "other", "low", "open"), "candidates")

    left_out = likely.where("open > 0").join(limits.where("allowed > 0").select("model", "product", "allowed"), "model")
    rest = left_out.join(beside, ["product", "other"]).where("n <= allowed").select("model", "other", "n")
    scores = likely.select("model", "other", F.col("low").alias("n")).unionByName(rest).groupBy("model", "other").agg(F.sum("n").alias("score"))
    best = Window.partitionBy("model").orderBy(F.desc("score"), "other")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def cross_sell(orders_raw: DataFrame, customers_raw: DataFrame, items_raw: DataFrame, k: int = 5) -> DataFrame:
    """For each person the ``k`` products to offer next: what shares most orders with what they bought.

    A product's score is the number of orders in which it stands with each product that the person bought,
    added up; ties go to the product in more orders, then to the smaller id. Products already bought are
    left out. People who bought the same products get the same offers, which are worked out once. As most
    people bought one product, a popular product costs one search and not one for each of its buyers.
    """
    held = stored(baskets(orders_raw, items_raw), "baskets")
    products = _numbered(held)
    held = held.join(products, "product_id").select("order_id", F.col("product").alias("product_id"))
    people = customers_raw.select("customer_id", "customer_unique_id").where("customer_unique_id IS NOT NULL")
    buyer = orders_raw.select("order_id", "customer_id").distinct().join(people, "customer_id").drop("customer_id")
    bought = stored(held.join(buyer, "order_id").select("customer_unique_id", F.col("product_id").alias("product")).distinct(), "bought")

    # Equal sets of products have equal sums of hashes.
    set_id = F.struct(F.count("*").alias("n"), *[F.sum(F.xxhash64(F.lit(s), "product").cast("decimal(38,0)")).alias(f"s{s}") for s in (1, 2)])
    sets = stored(bought.groupBy("customer_unique_id").agg(set_id.alias("set")), "sets")
    models = sets.groupBy("set").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    models = stored(models.withColumn("model", F.monotonically_increasing_id()), "models")
    owned = stored(bought.join(models, "customer_unique_id").select("model", "product"), "model-products")

    offers = _best_beside(owned, stored(product_pairs(held), "pairs"), k)
    offers = offers.join(products, F.col("other") == F.col("product")).select("model", "rank", "product_id", "score")
    return (
        sets.join(models.select("set", "model"), "set").join(offers, "model")
        .select("customer_unique_id", F.col("rank").cast("int").alias("recommendation_rank"), "product_id", "score")
    )
