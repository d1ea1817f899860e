"""Predictive and prescriptive jobs: spend forecast, automated-traffic flags,
purchase propensity and deal-size regression of open leads, and a budget
proposal.  All features are Spark aggregates and the models are MLlib
estimators, so training and scoring run on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import calendar_day
from clickcredit.functions.ordering import epoch_micros
from clickcredit.functions.predicates import PAID_MEDIA, is_paid, is_purchase
from clickcredit.operators.attribution import visits_with_leads
from clickcredit.operators.sequences import running_sum
from clickcredit.operators.spend import daily_spend_by_feed
from clickcredit.plans.storage import materialized
from clickcredit.schemas import CAMPAIGN_TAGS

# --- spend forecast ------------------------------------------------------------------


def spend_forecast(
    feeds: dict[str, DataFrame], horizon_days: int = 14, min_days: int = 2, active_days: int = 30
) -> DataFrame:
    """Daily spend per running campaign for the ``horizon_days`` after the last
    day in the feeds, from a least-squares linear trend over its daily totals
    (both feeds summed), never below zero.  A campaign without spend in the
    feeds' last ``active_days`` days has ended and gets no forecast.

    The fit is four running sums per campaign (``regr_slope`` and
    ``regr_intercept``), combined map-side; campaigns with fewer than
    ``min_days`` days of history get their mean instead of a trend.
    """
    daily = (
        daily_spend_by_feed(feeds)
        .where(F.col("campaign_date").isNotNull())
        .groupBy("campaign_date", *CAMPAIGN_TAGS)
        .agg(F.sum("total_cost").alias("spend"))
        .where(F.col("spend").isNotNull())
        .withColumn("x", F.unix_date("campaign_date").cast("double"))
    )
    fit = daily.groupBy(*CAMPAIGN_TAGS).agg(
        F.count(F.lit(1)).alias("history_days"),
        F.max("campaign_date").alias("last_day"),
        F.avg("spend").alias("mean_spend"),
        F.expr("regr_slope(spend, x)").alias("slope"),
        F.expr("regr_intercept(spend, x)").alias("intercept"),
    )
    last = F.lit(daily.agg(F.max("campaign_date")).first()[0]).cast("date")
    fit = fit.where(F.col("last_day") > F.date_sub(last, active_days))
    trend = F.col("history_days") >= min_days
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_ahead"))
    day = F.date_add(last, F.col("_ahead"))
    value = F.when(
        trend & F.col("slope").isNotNull(),
        F.col("intercept") + F.col("slope") * F.unix_date(day).cast("double"),
    ).otherwise(F.col("mean_spend"))
    return ahead.select(
        *CAMPAIGN_TAGS,
        day.alias("forecast_date"),
        F.greatest(value, F.lit(0.0)).alias("forecast_spend"),
        "history_days",
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("daily_trend"),
    )


# --- automated traffic ---------------------------------------------------------------


def bot_visitor_detection(
    sessions: DataFrame,
    max_daily_visits: float = 50.0,
    max_same_second: int = 3,
    same_second_share: float = 0.5,
    min_visits: int = 20,
) -> DataFrame:
    """Per visitor, visit-pattern features and a flag for automated traffic.

    A visitor is flagged when it averages more than ``max_daily_visits``
    visits per active day, or records ``max_same_second`` or more visits in
    one second, or (with at least ``min_visits`` visits) has more than
    ``same_second_share`` of its visits in seconds shared with another of its
    visits.  Features come from two aggregations - per visitor-second, then
    per visitor - so a crawler never lands whole in one task.
    """
    timed = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    per_second = timed.groupBy("visitor_id", F.floor(epoch_micros(F.col("visit_date")) / 1_000_000).alias("_sec")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(is_paid("medium", PAID_MEDIA), 1)).alias("_paid")
    )
    per_visitor = per_second.groupBy("visitor_id").agg(
        F.sum("_n").alias("visits"),
        F.sum("_paid").alias("paid_visits"),
        F.countDistinct(F.floor(F.col("_sec") / 86_400)).alias("active_days"),
        F.max("_n").alias("max_visits_per_second"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("_shared"),
    )
    per_day = F.col("visits") / F.col("active_days")
    shared = F.col("_shared") / F.col("visits")
    reasons = F.concat_ws(
        ",",
        F.when(per_day > max_daily_visits, F.lit("daily_volume")),
        F.when(F.col("max_visits_per_second") >= max_same_second, F.lit("same_second_burst")),
        F.when((F.col("visits") >= min_visits) & (shared > same_second_share), F.lit("shared_seconds")),
    )
    return per_visitor.select(
        "visitor_id",
        "visits",
        "paid_visits",
        "active_days",
        per_day.alias("visits_per_day"),
        "max_visits_per_second",
        shared.alias("same_second_share"),
        (reasons != "").alias("is_bot"),
        F.when(reasons != "", reasons).alias("reasons"),
    )


# --- lead models ---------------------------------------------------------------------

CLOSED_WON = 142
CLOSED_LOST = 143


def lead_features(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per lead with its visitor's traffic up to the lead's creation and
    the channel of the latest paid click by then.

    Visits and leads are put in one order per visitor, in which running totals
    give each lead what came before it; the last paid click is the one whose
    number equals the lead's count of them.  No visit is paired with every
    lead of its visitor, and visitors without a lead are left out.  A lead
    without visitor or time has no traffic.
    """
    timed = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    timed = visits_with_leads(timed.select("visitor_id", "visit_date", "source", "medium", "campaign"), leads)
    tags = F.struct(*[x for c in ("source", "medium", "campaign") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    moments = timed.groupBy("visitor_id", F.col("visit_date").alias("at")).agg(
        F.count(F.lit(1)).alias("visit"),
        F.count(F.when(is_paid("medium"), 1)).alias("paid"),
        F.min(F.when(is_paid("medium"), tags)).alias("click"),
    )

    def firsts(*by: Column) -> DataFrame:
        return timed.groupBy("visitor_id", *by).agg(F.min("visit_date").alias("at")).select("visitor_id", "at")

    one = leads.dropDuplicates(["lead_id"])
    in_time = F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()
    lead = F.struct(*[F.col(c) for c in one.columns]).alias("lead")
    events = one.where(in_time).select("visitor_id", F.col("created_at").alias("at"), lead)
    for part in (
        moments,
        firsts(F.col("source")).withColumn("source", F.lit(1)),
        firsts(F.to_date("visit_date").alias("day")).withColumn("day", F.lit(1)),
        firsts().withColumn("first", epoch_micros(F.col("at"))),
    ):
        events = events.unionByName(part, allowMissingColumns=True)
    events = materialized(events.withColumn("is_lead", F.col("lead").isNotNull()))
    totals = {
        "visits": F.col("visit"),
        "paid_visits": F.col("paid"),
        "sources": F.col("source"),
        "active_days": F.col("day"),
        "first_visit": F.col("first"),
        "clicks": F.col("click").isNotNull().cast("long"),
    }
    counted = materialized(running_sum(events, "visitor_id", "at", ["is_lead"], totals))

    def label(c: str) -> Column:
        # Category names feed vector metadata, which rejects empty names.
        return F.when(F.col(c) == "", F.lit("(blank)")).otherwise(F.coalesce(F.col(c), F.lit("(none)")))

    channel = counted.where(F.col("click").isNotNull()).select(
        "visitor_id", "clicks", label("click.source").alias("channel"), label("click.medium").alias("channel_medium")
    )
    asked = counted.where("is_lead").select("visitor_id", "lead", *totals).join(channel, ["visitor_id", "clicks"], "left")
    asked = asked.unionByName(one.where(~in_time).select("visitor_id", lead), allowMissingColumns=True)
    days_since_first = (epoch_micros(F.col("lead.created_at")) - F.col("first_visit")) / 86_400_000_000.0
    return asked.select(
        *[F.col(f"lead.{c}") for c in ("lead_id", "visitor_id", "status_id", "closing_reason", "amount")],
        *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("visits", "paid_visits", "sources", "active_days")],
        F.when(F.col("visits") > 0, days_since_first).otherwise(-1.0).alias("days_since_first_visit"),
        F.coalesce(F.hour("lead.created_at"), F.lit(0)).cast("double").alias("created_hour"),
        F.coalesce(F.dayofweek("lead.created_at"), F.lit(0)).cast("double").alias("created_weekday"),
        F.coalesce("channel", F.lit("none")).alias("channel"),
        F.coalesce("channel_medium", F.lit("none")).alias("channel_medium"),
    )


def with_lead_forms(features: DataFrame, forms: DataFrame) -> DataFrame:
    """Adds what each lead asked for: ``form``, ``course``, ``payment_plan`` and the logarithm of the ``price`` shown.

    Spellings of a course that differ in case or outer white space are one.
    A lead without a form, and a form without a price, get a category of their own.
    """
    label = lambda c: F.coalesce(F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit("none")).alias(c)
    asked = forms.dropDuplicates(["lead_id"])
    joined = features.join(asked, "lead_id", "left")
    return joined.select(
        *features.columns,
        *(label(c) for c in ("form", "course", "payment_plan")),
        F.log1p(F.greatest(F.coalesce("price", F.lit(0)), F.lit(0)).cast("double")).alias("log_price"),
        F.col("price").isNotNull().cast("double").alias("priced"),
    )


NUMERIC_FEATURES = ["visits", "paid_visits", "sources", "active_days", "days_since_first_visit", "created_hour", "created_weekday", "log_price", "priced"]
CATEGORIES = ["channel", "channel_medium", "form", "course", "payment_plan"]


def _feature_pipeline(estimator):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    places, vectors = ([f"_{c}_{kind}" for c in CATEGORIES] for kind in ("i", "v"))
    index = StringIndexer(inputCols=CATEGORIES, outputCols=places, handleInvalid="keep")
    encode = OneHotEncoder(inputCols=places, outputCols=vectors, handleInvalid="keep")
    assemble = VectorAssembler(inputCols=NUMERIC_FEATURES + vectors, outputCol="_raw")
    scale = StandardScaler(inputCol="_raw", outputCol="features")
    return Pipeline(stages=[index, encode, assemble, scale, estimator])


def _is_open(status: Column) -> Column:
    return status.isNull() | ~status.isin(CLOSED_WON, CLOSED_LOST)


def purchase_propensity(sessions: DataFrame, leads: DataFrame, forms: DataFrame, seed: int = 42):
    """Scores open leads by their chance to end as a purchase.

    A logistic regression learns from closed leads (sold: status 142 or the
    sale reason; lost: status 143) and scores the leads still open.  Returns
    ``(scores, held_out_auc)``: the AUC of a model fitted on 80% of the
    closed leads and evaluated on the rest, so a caller can see how much the
    score can be trusted.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    feats = materialized(with_lead_forms(lead_features(sessions, leads), forms))
    closed = feats.where(~_is_open(F.col("status_id")) | is_purchase()).withColumn(
        "label", is_purchase().cast("double")
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    train, test = closed.randomSplit([0.8, 0.2], seed=seed)
    held_out = _feature_pipeline(lr).fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    model = _feature_pipeline(lr).fit(closed)
    open_leads = feats.where(_is_open(F.col("status_id")) & ~is_purchase())
    scored = model.transform(open_leads).select(
        "lead_id",
        "visitor_id",
        "status_id",
        "channel",
        vector_to_array(F.col("probability"))[1].alias("purchase_probability"),
    )
    return scored, auc


def lead_amount_regression(sessions: DataFrame, leads: DataFrame, forms: DataFrame, seed: int = 42):
    """Predicts the deal amount of open leads from the form, channel, timing and
    visit history, trained on purchases with a positive amount.

    The model is a ridge regression of ``log(1 + amount)`` (deal sizes are
    heavy-tailed); the penalty is chosen on a validation split of the
    training purchases.  Returns ``(predictions, held_out_mae,
    baseline_mae)``: the mean absolute error in roubles on 20% of the
    purchases held out, next to that of predicting the training median.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    feats = materialized(with_lead_forms(lead_features(sessions, leads), forms))
    sales = feats.where(is_purchase() & (F.col("amount") > 0)).withColumn(
        "label", F.log1p(F.col("amount").cast("double"))
    )
    reg = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0)
    grid = ParamGridBuilder().addGrid(reg.regParam, [0.01, 0.1, 1.0, 10.0]).build()
    tuned = TrainValidationSplit(
        estimator=_feature_pipeline(reg),
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="label", metricName="mae"),
        trainRatio=0.8,
        seed=seed,
    )
    train, test = sales.randomSplit([0.8, 0.2], seed=seed)
    held_out = tuned.fit(train).bestModel.transform(test)
    error = F.abs(F.expm1("prediction") - F.col("amount"))
    mae = held_out.agg(F.avg(error)).first()[0] or 0.0
    median = train.agg(F.percentile_approx("amount", 0.5)).first()[0] or 0
    baseline = test.agg(F.avg(F.abs(F.col("amount") - F.lit(median)))).first()[0] or 0.0
    model = tuned.fit(sales).bestModel
    open_leads = feats.where(_is_open(F.col("status_id")) & ~is_purchase())
    predicted = model.transform(open_leads).select(
        "lead_id",
        "visitor_id",
        "status_id",
        "channel",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_amount"),
    )
    return predicted, mae, baseline


# --- budget --------------------------------------------------------------------------


def budget_reallocation(funnel: DataFrame, spend: DataFrame) -> DataFrame:
    """Next period's spend per campaign that maximises attributed revenue
    under the current total budget.

    Revenue of campaign i is modelled with diminishing returns,
    ``r_i(x) = a_i * sqrt(x)``, fitted through the period's cost and revenue
    (``a_i = revenue_i / sqrt(cost_i)``).  Maximising the sum under a fixed
    total B gives ``x_i = B * a_i^2 / sum_j a_j^2``.  Campaigns without
    positive spend keep no budget.  ``funnel`` and ``spend`` are added up
    apart, so each rouble counts once, with or without attributed visitors.
    The table is one row per campaign, so the global totals are a window over
    a small relation.
    """
    sums = spend.select(*CAMPAIGN_TAGS, "total_cost").unionByName(
        funnel.select(*CAMPAIGN_TAGS, "revenue"), allowMissingColumns=True
    )
    campaigns = (
        sums.groupBy(*CAMPAIGN_TAGS)
        .agg(F.sum("total_cost").alias("current_cost"), F.sum("revenue").alias("revenue"))
        .where(F.col("current_cost") > 0)
        .withColumn("revenue", F.greatest(F.coalesce("revenue", F.lit(0)), F.lit(0)))
    )
    everything = Window.partitionBy()
    weight = F.col("revenue").cast("double") ** 2 / F.col("current_cost")
    budget = F.sum("current_cost").over(everything)
    total_weight = F.sum(weight).over(everything)
    proposed = F.when(total_weight > 0, budget * weight / total_weight).otherwise(F.col("current_cost").cast("double"))
    return campaigns.select(
        *CAMPAIGN_TAGS,
        "current_cost",
        "revenue",
        proposed.alias("proposed_cost"),
        (proposed - F.col("current_cost")).alias("change"),
    )
