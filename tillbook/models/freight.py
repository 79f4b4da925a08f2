"""Freight cost prediction from historical charges."""

from __future__ import annotations

import math
import sys
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from tillbook.functions.money import or_zero, ratio
from tillbook.functions.text import fill_unknown
from tillbook.functions.times import start_of_day
from tillbook.models.learning import CUT_OFF
from tillbook.operators.frames import filter_non_null
from tillbook.operators.joins import lookup
from tillbook.plans.entities import deduplicate_products, get_customer_orders
from tillbook.sources.marketplace import Marketplace
from tillbook.workspace import stage

# Volumetric weight divisor: carriers bill this many cubic centimetres as one kilogram.
CM3_PER_KG = 6000
# Pseudo-count that shrinks each country's factor towards the global tariff.
PRIOR_UNITS = 10


def fit_freight_rates(parcels: DataFrame) -> tuple[float, float, float]:
    """Fit Tukey's resistant line and return the base fee, rate per ``kg`` and median charge.

    The rate is the slope between the medians of the lightest and heaviest thirds of the parcels.
    """
    kg, charge = col("kg"), col("freight_value")
    lower_kg, upper_kg, median_charge = parcels.agg(
        percentile_approx(kg, 1 / 3), percentile_approx(kg, 2 / 3), _median(charge)
    ).first()

    def median_diff(value: Column) -> Column:
        return _median(when(kg >= upper_kg, value)) - _median(
            when(kg <= lower_kg, value)
        )

    (rate,) = parcels.agg(or_zero(ratio(median_diff(charge), median_diff(kg)))).first()
    (base_fee,) = parcels.agg(_median(charge - rate * kg)).first()
    return base_fee if rate else median_charge, rate, median_charge


def predict_freight(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Return ``predicted_freight`` for units due on or after ``cut_off``, trained on earlier ones.

    The model mirrors a carrier's rate card: a base fee plus a rate per chargeable kilogram, times a
    destination factor. All three are estimated from medians, so the fit uses every unit but is
    robust to outliers. Products with no weight or volume fall back to the median charge.
    """
    billable_kg = greatest("weight_kg", col("volume_cm3") / CM3_PER_KG)
    weights = deduplicate_products(products).select(
        "product_id",
        when((billable_kg > 0) & (billable_kg < math.inf), billable_kg).alias("kg"),
    )
    valid_items = filter_non_null(items, "shipping_limit_date").filter(
        col("freight_value") >= 0
    )
    with_weights = lookup(valid_items, weights, "product_id", source=items)
    enriched = lookup(
        with_weights, get_customer_orders(orders, customers), "order_id", source=items
    )
    id_columns = ["order_id", "order_item_id", "product_id"]
    parcels = stage(
        enriched.select(
            *id_columns,
            col("freight_value").cast("double"),
            "kg",
            fill_unknown("customer_country").alias("country"),
            (col("shipping_limit_date") < start_of_day(cut_off)).alias("is_training"),
        ),
        "parcels",
    )

    training = parcels.filter("is_training")
    base_fee, rate, median_charge = fit_freight_rates(training)
    tariff = greatest(
        coalesce(base_fee + rate * col("kg"), lit(median_charge)), lit(0.0)
    )
    surcharge = ratio("freight_value", tariff) - 1
    num_units = count("*")
    factors = training.groupBy("country").agg(
        (1 + _median(surcharge) * num_units / (num_units + PRIOR_UNITS)).alias("factor")
    )
    prediction = least(tariff * coalesce("factor", lit(1.0)), lit(sys.float_info.max))
    holdout = lookup(
        parcels.filter(~col("is_training")), stage(factors, "factors"), "country"
    )
    return holdout.select(
        *id_columns, "freight_value", prediction.alias("predicted_freight")
    )


def _median(value: Column) -> Column:
    return or_zero(percentile_approx(value, 0.5))


def freight_model(
    spark: SparkSession, data_dir: str, *, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict a unit's freight cost from product weight, size and destination.

    Trains on units due before ``cut_off`` and scores the later ones, alongside their actual charge.
    """
    shop = Marketplace.in_folder(spark, data_dir)
    return predict_freight(
        shop.items, shop.products, shop.orders, shop.customers, cut_off
    )
