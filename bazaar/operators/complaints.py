"""Words that set bad reviews apart from good ones, to find what buyers complain about."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.running import with_running_sums
from bazaar.operators.staging import clean_products

WORD = r"[\p{L}\p{Nd}]+"


def without_accents(text: Column) -> Column:
    """Lower-case text without accents. Spark has no function that takes letters and their marks apart."""

    @F.arrow_udf("string")
    def plain(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(pc.utf8_lower(texts), "NFD"), r"\p{M}+", "")

    # Marked so that a filter on the words reads them and does not make them a second time.
    return plain.asNondeterministic()(text)


def review_words(reviews: DataFrame) -> DataFrame:
    """(order_id, bad, words) of every review with a word and a verdict.

    Scores of 1 and 2 are bad, 4 and 5 good, others give no verdict. ``words`` are the distinct runs of letters
    and digits in title and message.
    """
    score = F.col("review_score")
    judged = reviews.where(score.isin(1, 2, 4, 5)).dropDuplicates(["review_id", "order_id"])
    # A line break keeps the last word of the title apart from the first one of the message.
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.regexp_extract_all(without_accents(text), F.lit(WORD), F.lit(0)))
    return judged.select("order_id", (score <= 2).alias("bad"), words.alias("words")).where(F.size("words") > 0)


def complaint_words(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every word of a product category's reviews, those most typical of complaints first.

    A review counts once for each category among the products of its order. The rank follows the share
    of bad reviews with the word less that of good ones. A share is 0 if the category has no such reviews.
    """
    category = clean_products(products).select("product_id", F.col("product_category_name_en").alias("product_category"))
    bought = items.select("order_id", "product_id").join(category, "product_id").select("order_id", "product_category").distinct()
    reviews = review_words(reviews).join(bought, "order_id")
    counts = [F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews")]
    totals = reviews.groupBy("product_category").agg(F.count_if("bad").alias("all_bad"), F.count_if(~F.col("bad")).alias("all_good"))
    words = reviews.select("product_category", "bad", F.explode("words").alias("word")).groupBy("product_category", "word").agg(*counts)

    # The difference of both shares over a common denominator: whole numbers, so that ties are exact.
    number = {c: F.greatest(F.col(c), F.lit(1)).cast("decimal(18,0)") for c in ("all_bad", "all_good")}
    bad, good = (F.col(c).cast("decimal(18,0)") for c in ("bad_reviews", "good_reviews"))
    rows = words.join(totals, "product_category").select(
        "product_category",
        "word",
        "bad_reviews",
        "good_reviews",
        (F.col("bad_reviews") / number["all_bad"].cast("double")).alias("bad_share"),
        (F.col("good_reviews") / number["all_good"].cast("double")).alias("good_share"),
        (bad * number["all_good"] - good * number["all_bad"]).alias("typical"),
    )
    order = [F.col("typical").desc(), F.col("bad_reviews").desc(), F.col("word")]
    ranked = with_running_sums(rows, ["product_category"], order, {"complaint_rank": F.lit(1)})
    return ranked.drop("typical").withColumn("complaint_rank", F.col("complaint_rank").cast("int"))
