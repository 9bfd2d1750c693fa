"""Models that impute missing values in the catalog and listings: costs and product lines.

Rows whose name or SKU ends in 0 or 5 are held out from training, so every result includes a test set.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import leading_number, null_to_zero
from kitstock.functions.text import ColumnOrName, fold, is_named, null_to_empty
from kitstock.operators.joins import lookup
from kitstock.operators.lineage import materialize
from kitstock.schemas import SLOTS

HOLDOUT_SUFFIXES = ("0", "5")

# Costs below this are placeholders, not prices.
MIN_VALID_COST = 1.0

# Each token is hashed to two cost model coefficients to reduce the impact of hash collisions.
# The number of coefficients scales with the vocabulary and is capped to bound the model size.
COEFFICIENTS_PER_WORD = 2
MIN_COEFFICIENTS = 2**13
MAX_COEFFICIENTS = 2**22

# Regularization strength: a word that appears in this many products has its coefficient shrunk by half.
WORD_PRIOR = 0.3

# A row with this residual (in natural log units) in the first fit gets half weight in the second.
OUTLIER_SCALE = 0.3


def estimate_costs(products: DataFrame) -> DataFrame:
    """Return a cost ``estimate`` for each product name, along with its ``known_cost`` and ``row_use``.

    Fits a linear regression of log cost on the product's tokens and weight. The model is fitted twice, with
    the second fit down-weighting outliers such as ``1,249.00`` parsed as 1.
    """
    cost = F.max(leading_number("cost"))
    unique_products = (
        products.filter("name is not null")
        .groupBy("name")
        .agg(
            F.when(cost >= MIN_VALID_COST, cost).alias("known_cost"),
            *[
                F.max(column).alias(column)
                for column in ("category", "description", "weight_kg")
            ],
        )
    )
    log_weight = F.log("weight_kg")
    tokens = F.concat(
        _words("description"), _words("category"), F.array(_part_number_pattern("name"))
    )
    # When the product weight is missing, the tokens act as a proxy for it and get an extra coefficient.
    no_weight_tokens = F.when(
        log_weight.isNull(), _tag_tokens(F.lit("unweighed"), tokens)
    ).otherwise(F.array())
    dataset = materialize(
        unique_products.select(
            "name",
            "known_cost",
            _assign_split(F.isnotnull("known_cost"), "name"),
            F.array_union(tokens, no_weight_tokens).alias("tokens"),
            null_to_zero(log_weight).alias("log_weight"),
        )
    ).withColumn("label", F.log("known_cost"))
    is_training = (F.col("row_use") == "train") & (F.col("label") < float("inf"))
    min_label, max_label, n_train = (
        dataset.filter(is_training)
        .agg(F.min("label"), F.max("label"), F.count("*"))
        .first()
    )
    if min_label == max_label:
        return dataset.select(
            "name",
            "known_cost",
            "row_use",
            F.exp(F.lit(min_label or 0.0)).alias("estimate"),
        )

    vocab_size = (
        dataset.select(F.explode("tokens").alias("token"))
        .agg(F.approx_count_distinct("token"))
        .first()[0]
    )
    num_features = min(
        max(COEFFICIENTS_PER_WORD * vocab_size, MIN_COEFFICIENTS), MAX_COEFFICIENTS
    )
    augmented = dataset.withColumn(
        "tokens", F.concat("tokens", _tag_tokens(F.lit("again"), F.col("tokens")))
    )
    hashed = HashingTF(
        inputCol="tokens", outputCol="words", numFeatures=num_features
    ).transform(augmented)
    assembled = VectorAssembler(
        inputCols=["words", "log_weight"], outputCol="features"
    ).transform(hashed)
    # Clear the per-feature metadata added by VectorAssembler, which would otherwise be sent with every task.
    features_df = materialize(
        assembled.drop("tokens", "words").withMetadata("features", {})
    )
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=WORD_PRIOR / n_train,
        standardization=False,
        tol=1e-3,
        weightCol="trust",
    )
    train_df = features_df.filter(is_training).withColumn("trust", F.lit(1.0))
    sample_weight = F.expr(f"1 / (1 + pow((label - prediction) / {OUTLIER_SCALE}, 2))")
    reweighted = (
        regression.fit(train_df)
        .transform(train_df)
        .withColumn("trust", sample_weight)
        .drop("prediction")
    )
    estimate = F.exp(
        F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    )
    predictions = regression.fit(reweighted).transform(features_df)
    return predictions.select(
        "name", "known_cost", "row_use", estimate.alias("estimate")
    )


def classify_product_lines(listings: DataFrame) -> DataFrame:
    """Return a ``predicted_line`` for each listing, along with its ``row_use``.

    Features are the title words and the part number patterns. Each is prefixed with the listing code format,
    because "coilover" indicates one line in a bundle and another on its own. Each feature votes for its most
    frequent line, weighted by the odds of being correct, and the line with the highest total wins. Listings
    with no votes fall back to the most common line. The model is a DataFrame, so it scales to any number of
    words and lines.
    """
    code = null_to_empty("listing_code")
    code_format = F.concat_ws(
        "", *[F.trim(code).contains(separator).cast("int") for separator in (" ", "_")]
    )
    part_patterns = F.split(
        _part_number_pattern(F.concat_ws(" ", "listing_code", *SLOTS)), " +"
    )
    tokens = _tag_tokens(
        code_format, F.array_union(_words("title"), part_patterns)
    ).alias("tokens")
    output_columns = ("sku", "listing_code", "product_line")
    dataset = materialize(
        listings.select(
            *output_columns, _assign_split(is_named("product_line"), "sku"), tokens
        )
    )
    dataset = dataset.withColumn("profile", F.md5(F.array_join("tokens", " ")))

    train_df = dataset.filter("row_use = 'train'").withColumn(
        "line_key", fold("product_line")
    )
    line_aggs = F.count("*").alias("listings"), F.min("product_line").alias("line")
    token_counts = (
        train_df.withColumn("key", F.explode("tokens"))
        .groupBy("key", "line_key")
        .agg(*line_aggs)
    )
    # Use integers so that the vote totals do not depend on summation order.
    odds = F.expr(
        "1000 * max(listings) div (sum(listings) - max(listings) + 1) as odds"
    )
    votes = token_counts.groupBy("key").agg(
        F.max(F.struct("listings", "line_key", "line")).alias("favourite"), odds
    )
    predictions = (
        lookup(
            dataset.select("profile", "tokens")
            .distinct()
            .withColumn("key", F.explode("tokens")),
            votes,
        )
        .filter("odds is not null")
        .groupBy("profile", "favourite.line_key")
        .agg(F.sum("odds").alias("weight"), F.min("favourite.line").alias("line"))
        .groupBy(F.col("profile").alias("key"))
        .agg(F.max(F.struct("weight", "line"))["line"].alias("winner"))
    )
    fallback = (
        train_df.groupBy("line_key")
        .agg(*line_aggs)
        .agg(F.max(F.struct("listings", "line"))["line"])
        .scalar()
    )
    predicted_line = F.coalesce("winner", fallback, F.lit("")).alias("predicted_line")
    return lookup(dataset, predictions, "profile").select(
        *output_columns, "row_use", predicted_line
    )


def _assign_split(has_label: Column, id_column: str) -> Column:
    is_holdout = F.right(id_column, F.lit(1)).isin(*HOLDOUT_SUFFIXES)
    return (
        F.when(~has_label, "missing")
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("row_use")
    )


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(
        fold(null_to_empty(text_column)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _part_number_pattern(name: ColumnOrName) -> Column:
    """Mask the serial digits of a part number, keeping the manufacturer and family, e.g. ``bil46-#_cc1``."""
    return F.regexp_replace(fold(F.trim(name)), r"(?<=[-.])[0-9]{2,}|[0-9]{3,}", "#")


def _tag_tokens(tag: Column, tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.concat_ws(":", tag, token))
