"""Annual salary estimation for job postings, most of which do not state a salary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import words
from hireloom.operators.salaries import with_annual_pay
from hireloom.operators.splitting import TEST, TRAIN
from hireloom.operators.terms import explode_terms
from hireloom.support.scratch import materialize, stores_only_result
from hireloom.support.skew import Lookup

# Postings whose id ends in one of these digits form the test split (3/16 of ids).
TEST_SPLIT_DIGITS = ("0", "1", "2")

# Distance from the median log pay (natural log) at which a row's sample weight drops to 0.5.
_OUTLIER_DISTANCE = 1.25
# L2 penalty, equivalent to this many zero-effect pseudo-observations per feature.
_PRIOR_ROWS = 3
# The solver converges when the squared gradient falls to this fraction of its initial value.
_TOLERANCE = 1e-3
# Roughly the log of the largest finite double; used as a cap to prevent overflow.
_MAX_LOG_VALUE = 700.0


def _posting_features() -> Column:
    """Build an array of a posting's non-salary features, as strings such as ``skill:sql``."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat_ws(":", F.lit(prefix), value))

    location_terms = F.array_append(words("location", ()), F.lower("location"))
    rounded_rating = F.round("rating").cast("string")
    return F.array_distinct(
        F.concat(
            add_prefix("role", F.array("role_family")),
            add_prefix("title", words("title", ())),
            add_prefix("skill", F.col("skills")),
            add_prefix("place", location_terms),
            add_prefix("company", F.array("company")),
            add_prefix("stars", F.array(rounded_rating)),
        )
    )


def _fit_ridge_effects(entries: DataFrame) -> DataFrame:
    """Fit a weighted ridge regression and return the coefficient (``effect``) of each ``term``.

    ``entries`` has one row per posting and term, with the posting's centered target (``gap``) and
    ``weight``. The normal equations are solved by preconditioned conjugate gradient, with vectors
    stored as columns of a table with one row per term. Each iteration scans the entries once.
    """
    weight = F.col("weight")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("pushed")
    diagonal = F.col("diagonal")
    initial = entries.groupBy("term").agg(
        F.count("*").alias("count"),
        (F.sum(weight) + _PRIOR_ROWS).alias("diagonal"),
        F.lit(0.0).alias("effect"),
        F.sum(weight * F.col("gap")).alias("residual"),
    )
    state = Lookup(initial, "term", "count")
    updates = {"direction": residual / diagonal}
    tol = None
    while True:
        product = (
            state.join(entries)
            .withColumns(updates)
            .withColumn("change", F.sum(direction).over(Window.partitionBy("job_id")))
            .groupBy(*initial.columns, "direction")
            .agg(
                (F.sum(weight * F.col("change")) + _PRIOR_ROWS * direction).alias(
                    "pushed"
                )
            )
        )
        state = Lookup(product, "term", "count")
        dot_terms = (residual**2, residual * matvec, matvec**2)
        curvature, residual_sq, cross_term, matvec_sq = state.table.agg(
            F.sum(direction * matvec), *(F.sum(value / diagonal) for value in dot_terms)
        ).first()
        step = residual_sq / curvature if curvature else 0.0
        next_residual_sq = residual_sq - 2 * step * cross_term + step**2 * matvec_sq
        effect = F.col("effect") + step * direction
        next_residual = residual - step * matvec
        tol = tol or _TOLERANCE * residual_sq
        if next_residual_sq <= tol or not step:
            return state.table.select("term", effect.alias("effect"))
        next_direction = (
            next_residual / diagonal + next_residual_sq / residual_sq * direction
        )
        updates = {
            "effect": effect,
            "residual": next_residual,
            "direction": next_direction,
        }


@stores_only_result
def estimate_salaries(tagged: DataFrame) -> DataFrame:
    """Return each posting's split (``side``), stated ``annual_pay`` and ``estimated_pay``.

    Fits a ridge regression of log pay on the title words, skills, role, location, employer and
    rating of the training split. All training rows are used, but are down-weighted by distance
    from the median so that outliers such as "$1 a year" have almost no influence. Estimates are
    rounded to whole dollars and are null only when there are no training rows.
    """
    split = (
        F.when(F.col("annual_pay").isNull(), "unknown")
        .when(F.right("job_id", F.lit(1)).isin(*TEST_SPLIT_DIGITS), TEST)
        .otherwise(TRAIN)
    )
    dataset = materialize(
        with_annual_pay(tagged).select(
            "job_id",
            split.alias("side"),
            "annual_pay",
            _posting_features().alias("terms"),
        )
    )
    log_pay = F.least(F.log1p("annual_pay"), F.lit(_MAX_LOG_VALUE))
    train = dataset.filter(F.col("side") == TRAIN).withColumn("label", log_pay)
    # Rounding log pay to one decimal leaves few distinct values, so an exact median is cheap.
    median_expr = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY round(label, 1))")
    (median,) = train.agg(median_expr).first()
    if median is None:
        return dataset.drop("terms").withColumn(
            "estimated_pay", F.lit(None).cast("double")
        )

    weight = 1 / (1 + ((F.col("label") - median) / _OUTLIER_DISTANCE) ** 6)
    (intercept,) = train.agg(F.sum(weight * F.col("label")) / F.sum(weight)).first()
    train = train.withColumns({"weight": weight, "gap": F.col("label") - intercept})
    effects = _fit_ridge_effects(
        materialize(explode_terms(train, "job_id", "weight", "gap"))
    )

    features = explode_terms(dataset, "job_id", "side", "annual_pay")
    lookup = Lookup(
        features.groupBy("term").count().join(effects, "term", "left"), "term", "count"
    )
    estimate = F.greatest(intercept + F.zeroifnull(F.sum("effect")), F.lit(0.0))
    return (
        lookup.join(features)
        .groupBy("job_id", "side", "annual_pay")
        .agg(
            F.rint(F.expm1(F.least(estimate, F.lit(_MAX_LOG_VALUE)))).alias(
                "estimated_pay"
            )
        )
    )
