"""Classifier evaluation over stored class probabilities.

Every metric is computed from small aggregates: rows are first reduced to a
confusion table (or to counts per distinct score for ROC AUC), so the cost is
one pass over the scored rows whatever the number of thresholds or versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.constants import LABELS, THRESHOLD_SCORE_WEIGHTS
from revlens.functions.joins import broadcast_checked
from revlens.functions.probs import argmax, threshold_label, top_margin

AUC_BUCKETS = 4096
LOG_LOSS_EPS = 1e-15


def distinct_scores(model_scores: DataFrame) -> DataFrame:
    """Stored scores with probabilities, one row per (id, model_version)."""
    return model_scores.filter(F.col("probs").isNotNull()).dropDuplicates(["id", "model_version"])


def scored_labelled(model_scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Distinct scored rows joined to labelled rows: ``(model_version, id, label, probs, pred)``."""
    truth = labelled.filter(F.col("label").isNotNull()).select("id", "label")
    return distinct_scores(model_scores).join(truth, "id").select(
        "model_version", "id", "label", "probs", argmax("probs").alias("pred")
    )


def _class_grid(keys_df: DataFrame) -> DataFrame:
    classes = F.array(*[F.lit(k) for k in LABELS])
    return keys_df.withColumn("true_label", F.explode(classes)).withColumn("pred_label", F.explode(classes))


def confusion(rows: DataFrame, keys: list[str], label_col: str = "label", pred_col: str = "pred") -> DataFrame:
    """Counts per key and (true, predicted) label, all sixteen cells including zeros."""
    counts = rows.groupBy(*keys, F.col(label_col).alias("true_label"), F.col(pred_col).alias("pred_label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = _class_grid(counts.select(*keys).distinct())
    return grid.join(counts, [*keys, "true_label", "pred_label"], "left").select(
        *keys, F.col("true_label").cast("int"), F.col("pred_label").cast("int"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _wide_counts(conf: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with tp, support and predicted counts of every class."""
    aggs = []
    for k in LABELS:
        aggs += [
            F.sum(F.when((F.col("true_label") == k) & (F.col("pred_label") == k), F.col("count")).otherwise(0))
            .alias(f"tp{k}"),
            F.sum(F.when(F.col("true_label") == k, F.col("count")).otherwise(0)).alias(f"sup{k}"),
            F.sum(F.when(F.col("pred_label") == k, F.col("count")).otherwise(0)).alias(f"pred{k}"),
        ]
    return conf.groupBy(*keys).agg(*aggs)


def per_class_metrics(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and class: tp, support, precision, recall, f1 (zero denominators give 0), from one aggregation."""
    wide = _wide_counts(conf, keys)
    rows = []
    for k in LABELS:
        p = _safe_div(F.col(f"tp{k}"), F.col(f"pred{k}"))
        r = _safe_div(F.col(f"tp{k}"), F.col(f"sup{k}"))
        rows.append(F.struct(F.lit(k).alias("cls"), F.col(f"tp{k}").alias("tp"), F.col(f"sup{k}").alias("support"),
                             p.alias("precision"), r.alias("recall"),
                             _safe_div(2 * p * r, p + r).alias("f1")))
    return wide.select(*keys, F.explode(F.array(*rows)).alias("m")).select(*keys, "m.*")


def classification_report(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Rows '0'..'3', 'macro avg' and 'weighted avg' per key, with accuracy repeated on each."""
    wide = _wide_counts(conf, keys)
    p = {k: _safe_div(F.col(f"tp{k}"), F.col(f"pred{k}")) for k in LABELS}
    r = {k: _safe_div(F.col(f"tp{k}"), F.col(f"sup{k}")) for k in LABELS}
    f1 = {k: _safe_div(2 * p[k] * r[k], p[k] + r[k]) for k in LABELS}
    sup = {k: F.col(f"sup{k}") for k in LABELS}
    rows_total = sum(sup.values())
    correct = sum(F.col(f"tp{k}") for k in LABELS)
    n = float(len(LABELS))

    def entry(name, precision, recall, f, support):
        return F.struct(F.lit(name).alias("row_name"), precision.alias("precision"), recall.alias("recall"),
                        f.alias("f1"), support.cast("bigint").alias("support"))

    entries = [entry(str(k), p[k], r[k], f1[k], sup[k]) for k in LABELS]
    entries.append(entry("macro avg", sum(p.values()) / n, sum(r.values()) / n, sum(f1.values()) / n, rows_total))
    entries.append(entry("weighted avg", _safe_div(sum(p[k] * sup[k] for k in LABELS), rows_total),
                         _safe_div(sum(r[k] * sup[k] for k in LABELS), rows_total),
                         _safe_div(sum(f1[k] * sup[k] for k in LABELS), rows_total), rows_total))
    return wide.select(*keys, F.explode(F.array(*entries)).alias("m"),
                       _safe_div(correct, rows_total).alias("accuracy")).select(*keys, "m.*", "accuracy")


def roc_auc_ovr(rows: DataFrame, keys: list[str], n_buckets: int = AUC_BUCKETS) -> DataFrame:
    """One-vs-rest ROC AUC per key and class (ties count one half), plus their 'mean'.

    Rows are reduced to positive and negative counts per distinct score.  The
    number of negatives below each score comes from running offsets per score
    bucket plus a running sum inside the bucket, so no window ever holds a
    whole class.  A class without positives or negatives gives NULL.
    """
    per_class = rows.select(*keys, "label", F.posexplode("probs").alias("cls", "score"))
    counts = per_class.groupBy(*keys, "cls", "score").agg(
        F.count_if(F.col("label") == F.col("cls")).alias("pos"),
        F.count_if(F.col("label") != F.col("cls")).alias("neg"),
    )
    bucket = F.least(F.greatest(F.floor(F.col("score") * n_buckets), F.lit(0)), F.lit(n_buckets - 1)).cast("int")
    counts = counts.withColumn("_b", bucket)
    per_bucket = counts.groupBy(*keys, "cls", "_b").agg(F.sum("neg").alias("_bn"))
    before = Window.partitionBy(*keys, "cls").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0))).drop("_bn")
    inside = Window.partitionBy(*keys, "cls", "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    j = counts.join(broadcast_checked(offsets), [*keys, "cls", "_b"])
    below = F.col("_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0))
    contrib = j.withColumn("_c", F.col("pos") * (below + 0.5 * F.col("neg")))
    auc = contrib.groupBy(*keys, "cls").agg(
        F.sum("_c").alias("_num"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    ).select(
        *keys, F.col("cls").cast("string").alias("row_name"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )
    mean = auc.groupBy(*keys).agg(F.avg("auc").alias("auc")).select(*keys, F.lit("mean").alias("row_name"), "auc")
    return auc.unionByName(mean)


def log_loss(rows: DataFrame, keys: list[str], eps: float = LOG_LOSS_EPS) -> DataFrame:
    """Mean over rows of ``-ln(max(p_true, eps))``."""
    p_true = F.element_at("probs", F.col("label") + 1)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(-F.log(F.greatest(p_true, F.lit(eps)))).alias("loss")
    )


def setting_name(threshold: float) -> str:
    """A threshold with two decimals, or with all it has if there are more."""
    short = f"{threshold:.2f}"
    return short if float(short) == float(threshold) else repr(float(threshold))


def _thresholds_below(value: Column, thresholds: list[float], first: int = 0) -> Column:
    """How many of the sorted thresholds ``value`` exceeds, by a binary search written as nested conditions."""
    if not thresholds:
        return F.lit(first)
    half = len(thresholds) // 2
    return F.when(value > thresholds[half], _thresholds_below(value, thresholds[half + 1:], first + half + 1)).otherwise(
        _thresholds_below(value, thresholds[:half], first))


def _sweep_counts(rows: DataFrame, thresholds: list[float], keys: tuple[str, ...]) -> DataFrame:
    """``(keys, setting, true_label, pred_label, count)`` of every setting.

    Raising the threshold changes a row's prediction once, from 1 to its likeliest other class.  So rows are counted
    once per interval between thresholds, and running totals of these counts serve all settings.
    """
    passed = _thresholds_below(F.col("probs")[1], thresholds)
    cells = rows.groupBy(*keys, F.col("label").alias("true_label"), argmax("probs").alias("top"),
                         threshold_label("probs", float("inf")).alias("other"), passed.alias("passed")).agg(F.count("*").alias("n"))
    plain = cells.select(*keys, F.lit("argmax").alias("setting"), "true_label", F.col("top").alias("pred_label"), F.col("n").alias("count"))
    names = F.array(*[F.lit(setting_name(t)) for t in thresholds]) if thresholds else F.array().cast("array<string>")
    group = [*keys, "true_label", "other"]
    grid = cells.select(*group).distinct().select(*group, F.posexplode(names).alias("passed", "setting"))
    # A row that exceeds no more than the thresholds before this one is not positive here.
    sums = cells.groupBy(*group, "passed").agg(F.sum("n").alias("n"))
    both = sums.withColumn("setting", F.lit(None).cast("string")).unionByName(grid.withColumn("n", F.lit(0).cast("bigint")))
    below = F.sum("n").over(Window.partitionBy(*group).orderBy("passed"))
    total = F.sum("n").over(Window.partitionBy(*group))
    split = both.select(*group, "setting", below.alias("below"), total.alias("total")).where("setting is not null")
    sides = F.array(F.struct(F.col("other").alias("pred_label"), F.col("below").alias("count")),
                    F.struct(F.lit(1).alias("pred_label"), (F.col("total") - F.col("below")).alias("count")))
    return plain.unionByName(split.select(*keys, "setting", "true_label", F.inline(sides)))


def threshold_sweep(rows: DataFrame, thresholds: list[float], keys: tuple[str, ...] = ()) -> DataFrame:
    """Metrics per setting ('argmax' and each distinct threshold) from one count of the stored probabilities."""
    thresholds = sorted(set(map(float, thresholds)))
    k = [*keys, "setting"]
    conf = _sweep_counts(rows, thresholds, keys)
    report = per_class_metrics(conf, k)
    pos = report.filter(F.col("cls") == 1).select(*k, F.col("precision").alias("p_pos"),
                                                   F.col("recall").alias("r_pos"), F.col("f1").alias("f1_pos"))
    wsum = report.groupBy(*k).agg(
        F.sum("support").alias("_rows"), F.sum("tp").alias("_correct"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    ).select(*k, _safe_div(F.col("_wp"), F.col("_rows")).alias("p_weighted"),
             _safe_div(F.col("_wf"), F.col("_rows")).alias("f1_weighted"),
             _safe_div(F.col("_correct"), F.col("_rows")).alias("accuracy"))
    w_pp, w_pw, w_fp, w_fw = THRESHOLD_SCORE_WEIGHTS
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [("argmax", None)] + [(setting_name(t), t) for t in thresholds], "setting string, threshold double")
    out = pos.join(wsum, k).join(F.broadcast(table), "setting").withColumn(
        "score", w_pp * F.col("p_pos") + w_pw * F.col("p_weighted") + w_fp * F.col("f1_pos")
        + w_fw * F.col("f1_weighted"))
    best = Window.partitionBy(*keys, F.col("threshold").isNull()).orderBy(F.desc("score"), F.asc("threshold"))
    ranked = out.withColumn("_r", F.row_number().over(best))
    return ranked.withColumn(
        "is_best", F.col("threshold").isNotNull() & (F.col("_r") == 1) & (F.col("score") > 0)
    ).drop("_r")


def best_by(metrics: DataFrame, value_col: str, tie_col: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Flag the row with the highest ``value_col`` (earliest ``tie_col`` on ties)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(value_col), F.asc(tie_col))
    return metrics.withColumn("is_best", F.row_number().over(w) == 1)


def error_cases(rows: DataFrame, labelled: DataFrame, k: int = 5) -> DataFrame:
    """The k most confident misclassifications per version and (true, predicted) cell."""
    wrong = rows.filter(F.col("label") != F.col("pred")).withColumn(
        "confidence", F.element_at("probs", F.col("pred") + 1))
    w = Window.partitionBy("model_version", "label", "pred").orderBy(F.desc("confidence"), F.asc("id"))
    top = wrong.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    texts = labelled.select("id", "content")
    return top.join(texts, "id").select(
        "model_version", F.col("label").cast("int").alias("true_label"), F.col("pred").cast("int").alias("pred_label"),
        F.col("rank").cast("int").alias("rank"), "id", "confidence", "content",
    )


def uncertainty_sample(model_scores: DataFrame, labelled: DataFrame, version: str = "v4", k: int = 100) -> DataFrame:
    """The k unlabelled rows with the smallest top-two probability margin (ties by id)."""
    unlabelled = labelled.filter(F.col("label").isNull()).select("id").distinct()
    cands = distinct_scores(model_scores.filter(F.col("model_version") == version)).join(unlabelled, "id")
    top = cands.select("id", top_margin("probs").alias("margin"), argmax("probs").alias("pred")).orderBy(
        "margin", "id").limit(k)
    w = Window.orderBy("margin", "id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "margin", "pred")
