"""Evaluation of stored model scores: predictions, confusion, reports, AUC, loss, threshold search."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.constants import DEFAULT_THRESHOLD, SHIPPED_THRESHOLD, THRESHOLD_GRID
from revlens.functions.probs import threshold_label
from revlens.operators import aggregate as agg
from revlens.operators import metrics as mt
from revlens.plans.common import LABELLED_SET_SQL, labelled, run_dir
from revlens.sources.reports import write_json_report
from revlens.sources.tables import publish, read_published, read_table

VERSION = "model_version"


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def scored(spark: SparkSession, folder: str) -> DataFrame:
    return mt.scored_labelled(model_scores(spark, folder), labelled(spark, folder))


# --- entry point ------------------------------------------------------------


def run_threshold_search(spark: SparkSession, source: str, target: str, model_version: str = "v4",
                         grid: tuple[float, ...] = THRESHOLD_GRID) -> DataFrame:
    """Pick the positive-class threshold with the best weighted score and publish its config.

    Stored probabilities are read once; every threshold of ``grid`` is
    evaluated from the same rows.  Writes ``search_log`` (metrics per setting)
    and ``threshold_config.json`` (``best_threshold``, ``description``,
    ``model_version``, ``optimization_date``).
    """
    rows = scored(spark, source).filter(F.col(VERSION) == model_version)
    sweep = mt.threshold_sweep(rows, list(grid)).select(
        "setting", "threshold", "p_pos", "r_pos", "f1_pos", "p_weighted", "f1_weighted", "accuracy", "score",
        "is_best",
    )
    publish(sweep, f"{target}/search_log", fmt="json")
    result = read_published(spark, f"{target}/search_log", fmt="json").select(*sweep.columns)
    best = result.filter("is_best").select("threshold").limit(1).collect()
    chosen = best[0]["threshold"] if best else DEFAULT_THRESHOLD
    write_json_report(spark, {
        "best_threshold": chosen,
        "description": "positive-class threshold maximising 0.6 p_pos + 0.2 p_weighted + 0.1 f1_pos + 0.1 f1_weighted",
        "model_version": model_version,
        "optimization_date": datetime.now(timezone.utc).strftime("%Y-%m-%d"),
    }, f"{target}/threshold_config.json")
    return result


# --- queries over a folder of tables ----------------------------------------


def threshold_predictions(spark: SparkSession, folder: str, t: float = SHIPPED_THRESHOLD) -> DataFrame:
    return mt.distinct_scores(model_scores(spark, folder)).select(
        "id", VERSION, threshold_label("probs", t).alias("pred"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return mt.confusion(scored(spark, folder), [VERSION])


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return mt.classification_report(mt.confusion(scored(spark, folder), [VERSION]), [VERSION]).select(
        VERSION, "row_name", "precision", "recall", "f1", "support", "accuracy")


def roc_auc_ovr(spark: SparkSession, folder: str) -> DataFrame:
    return mt.roc_auc_ovr(scored(spark, folder), [VERSION])


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    return mt.log_loss(scored(spark, folder), [VERSION])


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    report = classification_report(spark, folder).filter(F.col("row_name") == "weighted avg")
    per_version = report.select(VERSION, F.col("f1").alias("f1_weighted"), "accuracy")
    return mt.best_by(per_version, "f1_weighted", VERSION)


def error_cases(spark: SparkSession, folder: str) -> DataFrame:
    return mt.error_cases(scored(spark, folder), labelled(spark, folder))


def uncertainty_sample(spark: SparkSession, folder: str) -> DataFrame:
    return mt.uncertainty_sample(model_scores(spark, folder), labelled(spark, folder))


def threshold_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_threshold_search(spark, folder, run_dir(spark, "threshold_search_job"))


def label_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.label_distribution(labelled(spark, folder))


def labelled_set_load(spark: SparkSession, folder: str) -> DataFrame:
    return labelled(spark, folder).select("id", "car_name", "content", "likes", "replies", "label")


# --- reference SQL (DuckDB) --------------------------------------------------

_JOINED = f"""lab AS ({LABELLED_SET_SQL}),
s AS (SELECT DISTINCT id, model_version, probs FROM model_scores WHERE probs IS NOT NULL),
j AS (SELECT s.model_version, s.id, l.label, s.probs, list_position(s.probs, list_max(s.probs)) - 1 AS pred
      FROM s JOIN lab l USING (id) WHERE l.label IS NOT NULL)"""

LABELLED_SET_LOAD_SQL = LABELLED_SET_SQL

THRESHOLD_PREDICTIONS_SQL = """
SELECT id, model_version,
       CASE WHEN probs[2] > 0.4 THEN 1
            WHEN probs[1] >= probs[3] AND probs[1] >= probs[4] THEN 0
            WHEN probs[3] >= probs[4] THEN 2 ELSE 3 END AS pred
FROM (SELECT DISTINCT id, model_version, probs FROM model_scores WHERE probs IS NOT NULL)
"""

_CONF = """grid AS (SELECT v.model_version, t.k AS true_label, p.k AS pred_label
         FROM (SELECT DISTINCT model_version FROM j) v,
              (SELECT unnest([0, 1, 2, 3]) AS k) t, (SELECT unnest([0, 1, 2, 3]) AS k) p),
conf AS (SELECT g.model_version, CAST(g.true_label AS INTEGER) AS true_label,
                CAST(g.pred_label AS INTEGER) AS pred_label, CAST(count(j.id) AS BIGINT) AS count
         FROM grid g LEFT JOIN j ON j.model_version = g.model_version AND j.label = g.true_label
                                AND j.pred = g.pred_label
         GROUP BY ALL)"""

CONFUSION_MATRIX_SQL = f"WITH {_JOINED}, {_CONF} SELECT * FROM conf"

_REPORT = """pc AS (
  SELECT model_version, true_label AS cls,
         sum(count) FILTER (WHERE pred_label = true_label) AS tp, sum(count) AS support
  FROM conf GROUP BY 1, 2),
pr AS (SELECT model_version, pred_label AS cls, sum(count) AS predicted FROM conf GROUP BY 1, 2),
m AS (
  SELECT pc.model_version, pc.cls, pc.tp, pc.support,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM pc JOIN pr USING (model_version, cls)),
m2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
       FROM m),
tot AS (SELECT model_version, sum(support) AS rows, sum(tp) AS correct FROM m2 GROUP BY 1),
report AS (
  SELECT model_version, CAST(cls AS VARCHAR) AS row_name, precision, recall, f1, CAST(support AS BIGINT) AS support
  FROM m2
  UNION ALL
  SELECT model_version, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM m2
  GROUP BY 1
  UNION ALL
  SELECT model_version, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
         sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM m2 GROUP BY 1)"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_JOINED}, {_CONF}, {_REPORT}
SELECT r.*, t.correct / t.rows AS accuracy FROM report r JOIN tot t USING (model_version)
"""

BEST_MODEL_SQL = f"""WITH {_JOINED}, {_CONF}, {_REPORT},
w AS (SELECT r.model_version, r.f1 AS f1_weighted, t.correct / t.rows AS accuracy
      FROM report r JOIN tot t USING (model_version) WHERE row_name = 'weighted avg')
SELECT *, row_number() OVER (ORDER BY f1_weighted DESC, model_version) = 1 AS is_best FROM w
"""

ROC_AUC_SQL = f"""WITH {_JOINED},
e AS (SELECT model_version, label, k.cls, probs[k.cls + 1] AS score
      FROM j, (SELECT unnest([0, 1, 2, 3]) AS cls) k),
c AS (SELECT model_version, cls, score, count(*) FILTER (WHERE label = cls) AS pos,
             count(*) FILTER (WHERE label <> cls) AS neg FROM e GROUP BY ALL),
r AS (SELECT *, COALESCE(sum(neg) OVER (PARTITION BY model_version, cls ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT model_version, CAST(cls AS VARCHAR) AS row_name,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END
               AS auc
      FROM r GROUP BY 1, 2)
SELECT * FROM a UNION ALL SELECT model_version, 'mean', avg(auc) FROM a GROUP BY 1
"""

LOG_LOSS_SQL = f"""WITH {_JOINED}
SELECT model_version, count(*) AS row_count, avg(-ln(greatest(probs[label + 1], 1e-15))) AS loss FROM j GROUP BY 1
"""

ERROR_CASES_SQL = f"""WITH {_JOINED},
w AS (SELECT j.*, probs[pred + 1] AS confidence,
             row_number() OVER (PARTITION BY model_version, label, pred ORDER BY probs[pred + 1] DESC, id) AS rank
      FROM j WHERE label <> pred)
SELECT model_version, CAST(w.label AS INTEGER) AS true_label, CAST(pred AS INTEGER) AS pred_label,
       CAST(rank AS INTEGER) AS rank, w.id, confidence, lab.content
FROM w JOIN lab USING (id) WHERE rank <= 5
"""

UNCERTAINTY_SAMPLE_SQL = f"""WITH lab AS ({LABELLED_SET_SQL}),
s AS (SELECT DISTINCT id, probs FROM model_scores WHERE model_version = 'v4' AND probs IS NOT NULL),
c AS (SELECT id, list_sort(probs, 'DESC')[1] - list_sort(probs, 'DESC')[2] AS margin,
             list_position(probs, list_max(probs)) - 1 AS pred
      FROM s WHERE id IN (SELECT id FROM lab WHERE label IS NULL)),
r AS (SELECT *, row_number() OVER (ORDER BY margin, id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, id, margin, CAST(pred AS INTEGER) AS pred FROM r WHERE rank <= 100
"""

LABEL_DISTRIBUTION_SQL = f"""WITH lab AS ({LABELLED_SET_SQL}),
c AS (SELECT label, count(*) AS count FROM lab WHERE label IS NOT NULL GROUP BY 1)
SELECT label, CASE label WHEN 0 THEN '负面' WHEN 1 THEN '正面' WHEN 2 THEN '中性' ELSE '无关' END AS name,
       count, 100.0 * count / sum(count) OVER () AS percentage FROM c
"""

THRESHOLD_SEARCH_SQL = f"""WITH {_JOINED},
v AS (SELECT * FROM j WHERE model_version = 'v4'),
st AS (SELECT * FROM (VALUES ('argmax', CAST(NULL AS DOUBLE)), ('0.36', 0.36), ('0.38', 0.38), ('0.40', 0.40),
                             ('0.42', 0.42), ('0.44', 0.44), ('0.46', 0.46)) AS g(setting, threshold)),
d AS (SELECT st.setting, st.threshold, v.label,
             CASE WHEN st.threshold IS NULL THEN v.pred
                  WHEN v.probs[2] > st.threshold THEN 1
                  WHEN v.probs[1] >= v.probs[3] AND v.probs[1] >= v.probs[4] THEN 0
                  WHEN v.probs[3] >= v.probs[4] THEN 2 ELSE 3 END AS p
      FROM v, st),
k AS (SELECT unnest([0, 1, 2, 3]) AS cls),
pc AS (SELECT st.setting, st.threshold, k.cls,
              count(d.label) FILTER (WHERE d.label = k.cls AND d.p = k.cls) AS tp,
              count(d.label) FILTER (WHERE d.label = k.cls) AS support,
              count(d.label) FILTER (WHERE d.p = k.cls) AS predicted
       FROM st CROSS JOIN k LEFT JOIN d ON d.setting = st.setting
       GROUP BY st.setting, st.threshold, k.cls),
m AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr,
                CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rc FROM pc),
m2 AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM m),
agg AS (SELECT setting, threshold,
               max(pr) FILTER (WHERE cls = 1) AS p_pos, max(rc) FILTER (WHERE cls = 1) AS r_pos,
               max(f1) FILTER (WHERE cls = 1) AS f1_pos,
               CASE WHEN sum(support) > 0 THEN sum(pr * support) / sum(support) ELSE 0 END AS p_weighted,
               CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0 END AS f1_weighted,
               CASE WHEN sum(support) > 0 THEN sum(tp) / sum(support) ELSE 0 END AS accuracy
        FROM m2 GROUP BY 1, 2),
sc AS (SELECT *, 0.6 * p_pos + 0.2 * p_weighted + 0.1 * f1_pos + 0.1 * f1_weighted AS score FROM agg)
SELECT *, threshold IS NOT NULL AND score > 0 AND
          row_number() OVER (PARTITION BY threshold IS NULL ORDER BY score DESC, threshold) = 1 AS is_best
FROM sc
"""
