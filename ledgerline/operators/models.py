"""Learned scores: late-payment risk and expense-type suggestions.

Both are trained and applied on the cluster. The training
rows come from the ledger's own history: paid invoices (was the payment more
than 30 days late?) and payments whose expense type is known. The late-payment
score is a logistic regression; the expense-type suggestion weighs how often the
supplier and the words of the notes went with each type. No row's own outcome
counts as evidence for its score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money, text
from ledgerline.operators.payables import expense_dimension
from ledgerline.operators.receivables import PAID, UNPAID, client_names
from ledgerline.settings import Settings

LATE_DAYS = 30
PRIOR_WEIGHT = 5.0


def _invoice_features(df: DataFrame) -> DataFrame:
    amount = money.invoice_amount().cast("double")
    return df.select(
        "*", F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.col("monthly").cast("double").alias("is_monthly"), F.col("yearly").cast("double").alias("is_yearly"),
        F.month("invoice_date").cast("double").alias("month"),
    )


def late_payment_training(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Paid invoices of known clients labelled 1.0 when paid more than 30 days after the invoice date."""
    known = client_names(clients).select("client_id")
    paid = invoices.where((F.col("status_id") == PAID) & F.col("date_paid").isNotNull()).join(known, "client_id", "left_semi")
    late = F.datediff(F.col("date_paid"), F.col("invoice_date")) > LATE_DAYS
    return paid.withColumn("label", late.cast("double"))


FEATURES = ["client_rate", "client_history", "log_amount", "is_monthly", "is_yearly", "month"]
FOLDS = 5


def _fold() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(FOLDS))


class LatePaymentModel:
    """A logistic regression on a client's late rate, and on the invoice's amount, recurrence and month.

    A client's rate is shrunk towards the overall rate by ``PRIOR_WEIGHT``
    pseudo-invoices. For a training invoice it leaves out the invoice's own fold,
    so that the label does not show in it.
    """

    def __init__(self, training: DataFrame):
        self.overall = training.agg(F.avg("label").alias("p")).first()["p"] or 0.0
        self.folds = training.groupBy("client_id", _fold().alias("_fold")).agg(
            F.sum("label").alias("_fold_late"), F.count(F.lit(1)).alias("_fold_n"))
        self.clients = self.folds.groupBy("client_id").agg(F.sum("_fold_late").alias("_late"), F.sum("_fold_n").alias("_n"))
        pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                    LogisticRegression(maxIter=50, regParam=0.01)])
        own = training.withColumn("_fold", _fold()).join(self.folds, ["client_id", "_fold"], "left")
        self.fitted = pipeline.fit(self.features(own))

    def features(self, rows: DataFrame) -> DataFrame:
        late, n = F.coalesce("_late", F.lit(0.0)), F.coalesce("_n", F.lit(0))
        if "_fold_n" in rows.columns:
            late, n = late - F.col("_fold_late"), n - F.col("_fold_n")
        rate = (late + F.lit(PRIOR_WEIGHT * self.overall)) / (n + F.lit(PRIOR_WEIGHT))
        joined = _invoice_features(rows).join(self.clients, "client_id", "left")
        return joined.withColumns({"client_rate": rate, "client_history": F.log1p(n.cast("double"))})

    def score(self, rows: DataFrame) -> DataFrame:
        return self.fitted.transform(self.features(rows))


def late_payment_risk(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Probability that each open invoice of a known client is paid more than 30 days late."""
    model = LatePaymentModel(late_payment_training(invoices, clients))
    known = client_names(clients).select("client_id")
    open_rows = invoices.where(F.col("status_id") == UNPAID).join(known, "client_id", "left_semi")
    risk = vector_to_array(F.col("probability"))[1]
    return model.score(open_rows).select(
        F.col("id").alias("invoice_id"), "client_id", money.invoice_amount().alias("amount"),
        F.datediff(F.lit(settings.as_of), F.col("invoice_date")).cast("int").alias("days_late"),
        risk.alias("late_risk"),
    )


def expense_type_training(payments: DataFrame, expense_types: DataFrame) -> DataFrame:
    """Payments whose expense type exists: the classified history."""
    types = expense_dimension(expense_types).select("expense_type_id")
    return payments.join(types, "expense_type_id", "left_semi")


def _evidence() -> Column:
    """What tells a payment's type: its supplier's normalised name and the words of its notes."""
    words = F.regexp_extract_all(F.lower(F.coalesce("notes", F.lit(""))), F.lit(r"[\p{L}\p{N}]{3,}"), F.lit(0))
    supplier = F.concat(F.lit("supplier "), text.normalized_name(F.coalesce("supplier", F.lit(""))))
    return F.array_sort(F.array_distinct(F.concat(F.array(supplier), words)))


def suggest_expense_types(payments: DataFrame, expense_types: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """For every payment: the expense type that its supplier and notes went with most in the classified history.

    Each piece of evidence gives every type a share, shrunk towards the type's
    overall share, and the shares are multiplied as in naive Bayes. ``confidence``
    is the resulting chance of the suggested type. Unless the history is given as
    ``training``, it is the payments themselves, and a payment's own type is taken
    out of the counts it is judged by. Payments of equal evidence and type are
    judged once, so a supplier with a large share of all payments is cheap. Without history there is no
    suggestion.
    """
    train = training if training is not None else expense_type_training(payments, expense_types)
    totals = {row["expense_type_id"]: row["n"] for row in  # one row per expense type
              train.groupBy("expense_type_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    everything = sum(totals.values())
    shares = F.array(*[F.struct(F.lit(kind).alias("type"), F.lit(n / everything).alias("share")) for kind, n in sorted(totals.items())])
    names = expense_dimension(expense_types).select(F.col("expense_type_id").alias("suggested_type_id"), F.col("expense_type").alias("suggested_type"))
    cases = payments.select("id", "supplier", "expense_type_id", _evidence().alias("_evidence"), F.coalesce("expense_type_id", F.lit(-1)).alias("_own"))
    if not totals:
        nothing = F.lit(None)
        return cases.select("id", "supplier", "expense_type_id", nothing.cast("int").alias("suggested_type_id"),
                            nothing.cast("string").alias("suggested_type"), nothing.cast("double").alias("confidence"))

    seen = train.select("expense_type_id", F.explode(_evidence()).alias("_key")).groupBy("_key", "expense_type_id").agg(F.count(F.lit(1)).alias("_n"))
    seen = seen.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("expense_type_id", "_n"))).alias("_counts"), F.sum("_n").alias("_all"))
    known = F.lit(training is None) & F.col("_own").isin(list(totals))
    judged = cases.select("_evidence", "_own").distinct().select("_evidence", "_own", F.explode("_evidence").alias("_key"))
    judged = judged.join(seen, "_key", "left").select("*", F.inline(shares))
    count = F.coalesce(F.try_element_at("_counts", F.col("type")), F.lit(0)) - F.when(known & (F.col("type") == F.col("_own")), 1).otherwise(0)
    total = F.coalesce("_all", F.lit(0)) - F.when(known, 1).otherwise(0)
    share = (count + F.lit(PRIOR_WEIGHT) * F.col("share")) / (total + F.lit(PRIOR_WEIGHT))
    scores = judged.groupBy("_evidence", "_own", "type", "share").agg(F.sum(F.log(share / F.col("share"))).alias("_gain"))
    scores = scores.select("_evidence", "_own", F.struct((F.log("share") + F.col("_gain")).alias("score"), (-F.col("type")).alias("neg")).alias("_s"))
    ranked = scores.groupBy("_evidence", "_own").agg(F.max("_s").alias("_best"), F.collect_list("_s.score").alias("_scores"))
    odds = F.aggregate("_scores", F.lit(0.0), lambda total, score: total + F.exp(score - F.col("_best.score")))
    best = ranked.select("_evidence", "_own", (-F.col("_best.neg")).cast("int").alias("suggested_type_id"), (1 / odds).alias("confidence"))
    return cases.join(best, ["_evidence", "_own"]).join(names, "suggested_type_id", "left").select(
        "id", "supplier", "expense_type_id", "suggested_type_id", "suggested_type", "confidence")


def late_payment_model_quality(invoices: DataFrame, clients: DataFrame, folds: int = 5) -> DataFrame:
    """Held-out quality of the late-payment model: one row with training and test sizes, late share and AUC.

    Paid invoices are split deterministically by id (one fold of ``folds`` is
    held out). Client late rates are learned from the training part only, so
    the held-out score sees no label it was fitted on. ``baseline_auc`` is the
    0.5 of a constant score.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled = late_payment_training(invoices, clients)
    held_out = F.pmod(F.xxhash64("id", F.lit("held out")), F.lit(folds)) == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    scored = LatePaymentModel(train).score(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    sizes = test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("late_share"))
    return sizes.select(
        F.lit(train.count()).cast("bigint").alias("train_rows"), F.col("test_rows"), F.col("late_share").cast("double"),
        F.lit(float(auc)).alias("auc"), F.lit(0.5).alias("baseline_auc"))
