"""Treatment effect analysis for the randomised discount trial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.constraints import all_not_null

# Measures per customer and week. Revenue is net of the discount.
_MEASURES = {
    "orders": "order_count",
    "revenue": "order_value - bigint(offer) * order_count",
}


def discount_trial_effects(
    trial: DataFrame, offers: Sequence[int] = (15, 19, 22)
) -> DataFrame:
    """Estimate each offer's effect on a customer's weekly orders and revenue versus no offer.

    Customers observed under both conditions serve as their own control and are weighted equally:
    `effect` is the mean paired difference, `std_error` its standard error, and `baseline` their
    mean without an offer. Rows containing a null are dropped. The result always has one row per
    offer and measure.
    """
    customer_means = (
        trial.filter(all_not_null(*trial.columns))
        .groupBy("customer_id")
        .agg(
            *(
                F.avg(F.when(F.col("offer") == offer, F.expr(expr))).alias(
                    f"{measure} {offer}"
                )
                for offer in sorted({0, *offers})
                for measure, expr in _MEASURES.items()
            )
        )
    )

    def summarise(offer: int, measure: str) -> Column:
        baseline = F.col(f"{measure} 0")
        difference = F.col(f"{measure} {offer}") - baseline
        return F.struct(
            F.lit(offer).alias("offer"),
            F.lit(measure).alias("measure"),
            F.count(difference).alias("customer_count"),
            F.avg(F.when(difference.isNotNull(), baseline)).alias("baseline"),
            F.avg(difference).alias("effect"),
            F.try_divide(F.stddev(difference), F.sqrt(F.count(difference))).alias(
                "std_error"
            ),
        )

    summaries = F.array(
        *(summarise(offer, measure) for offer in offers for measure in _MEASURES)
    )
    return customer_means.agg(summaries.alias("summaries")).select(
        F.inline("summaries")
    )
