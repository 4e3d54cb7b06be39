"""Transaction failure risk and wallet anomaly scores.

Failure risk is a logistic regression (Spark ML, trained distributed) over
features taken from the transaction itself.  By default the one feature is
its destination's failure rate on the training rows, shrunk toward the
overall rate with a prior weight of 50 transactions: failures concentrate
on a few contracts, and on the ledger exports the sender, called method,
payload type and amounts add noise rather than signal (they lowered
held-out AUC).  They remain available through ``features``.  All rows see
rates from all training rows.  Leaving a row's own label out of its rate would
give failed rows lower rates than their neighbours, which turns the fitted
sign where failures are few; the prior weight keeps rare groups in check.

Anomaly scores compare each wallet's behaviour with all wallets by robust
z-scores (median and median absolute deviation, from Spark's approximate
percentiles), so a few extreme wallets do not hide each other.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.scalar import is_wallet
from chainsift.operators.activity import FAILURE, SUCCESS
from chainsift.session import ensure_checkpoint_dir

# Prior weight, in transactions, of the overall failure rate in each
# smoothed group rate.
SMOOTHING = 50.0

DEFAULT_FEATURES = ("to_rate",)

_GROUPS = {
    "to_rate": ["to_address"],
    "from_rate": ["from_address"],
    "method_rate": ["to_address", "method"],
    "type_rate": ["data_type"],
}


def labelled_transactions(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Transactions with a success or failure receipt in the same block;
    label 1 when any receipt says failure."""
    st = F.col("status")
    outcome = (receipts.where(st.isin(*SUCCESS) | st.isin(*FAILURE))
               .groupBy(F.col("transaction_hash").alias("hash"), "block_number")
               .agg(F.max(F.when(st.isin(*FAILURE), 1).otherwise(0)).alias("label")))
    return txs.join(outcome, ["hash", "block_number"], "inner")


def is_holdout(hash_col="hash"):
    """Held-out rows: hashes ending in hex digit 0 to 3, case ignored."""
    return F.lower(F.substring(F.col(hash_col), -1, 1)).isin("0", "1", "2", "3")


def _features(df: DataFrame) -> DataFrame:
    method = F.expr("variant_get(try_parse_json(data), '$.method')")
    return df.select(
        "hash", "label", "to_address", "from_address",
        F.coalesce(F.col("data_type"), F.lit("")).alias("data_type"),
        F.when(F.expr("schema_of_variant(variant_get(try_parse_json(data), '$.method'))")
               == "STRING", method.cast("string")).alias("method"),
        F.log1p(F.coalesce(F.col("step_limit").cast("double"), F.lit(0.0))).alias("log_step"),
        F.log1p(F.col("value").cast("double")).alias("log_value"),
        F.log1p(F.coalesce(F.octet_length("data"), F.lit(0)).cast("double")).alias("log_data"))


def _logit(p):
    q = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(q / (1 - q))


def failure_risk(txs: DataFrame, receipts: DataFrame,
                 features=DEFAULT_FEATURES) -> DataFrame:
    """Train on non-holdout labelled transactions; score the holdout.

    ``features`` picks among the group rates (to_rate, from_rate,
    method_rate, type_rate) and log_step, log_value, log_data.  Returns one
    row per holdout transaction: hash, label, p_fail.
    """
    data = _features(labelled_transactions(txs, receipts)).withColumn("holdout", is_holdout())
    train = data.where(~F.col("holdout"))
    prior = train.agg(F.avg("label")).scalar()
    m = F.lit(SMOOTHING)
    for name, keys in _GROUPS.items():
        if name not in features:
            continue
        stats = train.groupBy(*keys).agg(
            _logit((F.sum("label") + m * prior) / (F.count(F.lit(1)) + m)).alias(name))
        data = data.join(stats, keys, "left").withColumn(
            name, F.coalesce(name, _logit(F.lit(prior))))
    cols = list(features)
    assembled = VectorAssembler(inputCols=cols, outputCol="features",
                                handleInvalid="keep").transform(data.fillna(0.0, cols))
    # The optimizer passes over its input many times: train on a checkpoint
    # (shared folder) so each pass reads features instead of recomputing them.
    ensure_checkpoint_dir(txs.sparkSession)
    training = assembled.where(~F.col("holdout")).select("label", "features").checkpoint()
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                               regParam=0.01).fit(training)
    scored = model.transform(assembled.where(F.col("holdout")))
    return scored.select("hash", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_fail"))


def baseline_scores(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each holdout transaction scored by its destination's training failure
    rate (overall training rate for unseen destinations)."""
    data = labelled_transactions(txs, receipts).withColumn("holdout", is_holdout())
    train = data.where(~F.col("holdout"))
    prior = train.agg(F.avg("label")).scalar()
    rates = train.groupBy("to_address").agg(F.avg("label").alias("rate"))
    return (data.where(F.col("holdout")).join(rates, "to_address", "left")
            .select("hash", "label", F.coalesce("rate", prior).alias("p_fail")))


def wallet_anomaly_scores(txs: DataFrame) -> DataFrame:
    """Per sending wallet: behaviour features and a robust anomaly score.

    Features: transactions, distinct destinations, active days, share of
    contract calls and mean log value.  Each is compared with all wallets
    as |x - median| / (1.4826 * MAD); the score is the root mean square of
    those z-scores (0 for a typical wallet).  Where most wallets share one
    value the MAD is zero, and 1.2533 times the mean deviation takes its place
    (both equal the standard deviation of normal data); a feature that never
    differs adds nothing.
    """
    per = (txs.where(is_wallet("from_address"))
           .groupBy(F.col("from_address").alias("address"))
           .agg(F.count(F.lit(1)).cast("double").alias("tx_count"),
                F.count_distinct("to_address").cast("double").alias("destinations"),
                F.count_distinct(F.to_date("timestamp")).cast("double").alias("active_days"),
                F.avg(F.when(F.col("data_type") == "call", 1.0).otherwise(0.0))
                .alias("call_share"),
                F.avg(F.log1p(F.col("value").cast("double"))).alias("mean_log_value")))
    feats = ["tx_count", "destinations", "active_days", "call_share", "mean_log_value"]
    med = per.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in feats]).first()
    off = {c: F.abs(F.col(c) - F.lit(med[c])) for c in feats}
    dev = per.agg(*[F.percentile_approx(d, 0.5, 10000).alias(c) for c, d in off.items()],
                  *[F.avg(d).alias(f"mean_{c}") for c, d in off.items()]).first()
    zs = []
    for c in feats:
        scale = 1.4826 * (dev[c] or 0.0) or 1.2533 * (dev[f"mean_{c}"] or 0.0) or 1.0
        zs.append(((F.col(c) - F.lit(med[c])) / F.lit(scale)).alias(f"z_{c}"))
    scored = per.select("*", *zs)
    score = F.sqrt(sum(F.col(f"z_{c}") * F.col(f"z_{c}") for c in feats) / len(feats))
    return scored.select("address", *[F.col(c) for c in feats], score.alias("score"))
