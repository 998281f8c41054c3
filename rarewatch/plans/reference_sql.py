"""Reference SQL (DuckDB dialect) stating what the table queries return.

Each constant is a complete query over the tables registered as views under
their own names (``card_txn``, ``score_feed``, ``model_score``,
``fraud_model``, ``forest_node``).  Tests run them with DuckDB and compare
with the Spark plans; they restate the definitions independently of the
Spark code, and make no claim about how the work is distributed.
"""

from __future__ import annotations

_V = [f"V{i}" for i in range(1, 29)]
_RAW_FEATURES = ["Time", *_V]

# Text to number: trimmed plain or exponent form; NaN and infinities by name.
_NUM_RE = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_SPECIAL_RE = r"'^(?i)([+-]?(inf|infinity)|nan)$'"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    return (f"(CASE WHEN regexp_matches({t}, {_NUM_RE}) OR regexp_matches({t}, {_SPECIAL_RE}) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _label(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_matches({t}, {_NUM_RE}) THEN TRY_CAST(trunc(CAST({t} AS DOUBLE)) AS INTEGER) END)"


def _fill(x: str) -> str:
    # DuckDB's isnan misses NaNs with a non-default payload; their text is still 'nan'.
    return (f"(CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) OR lower(CAST({x} AS VARCHAR)) LIKE '%nan%' "
            f"THEN 0.0 ELSE {x} END)")


_RAW_LIST = ", ".join(_RAW_FEATURES)
_FILLED_LIST = ", ".join(f"{_fill(c)} AS {c}" for c in _RAW_FEATURES)
_ALL_COLS = ", ".join(["txn_id", "card_id", "merchant_id", *_RAW_FEATURES, "Amount", "Class"])

_SPLIT = ("CASE WHEN Class NOT IN (0, 1) OR Class IS NULL THEN NULL "
          "WHEN CAST(('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.70 "
          "THEN 'train' "
          "WHEN CAST(('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.85 "
          "THEN 'valid' ELSE 'test' END")

_CAST_CTE = f"""cast_rows AS (
  SELECT txn_id, card_id, merchant_id, {_RAW_LIST}, {_num('Amount')} AS Amount, {_label('Class')} AS Class
  FROM card_txn)"""

_PREPARED_CTE = f"""{_CAST_CTE},
prepared AS (
  SELECT DISTINCT txn_id, card_id, merchant_id, {_FILLED_LIST}, {_fill('Amount')} AS Amount, Class
  FROM cast_rows WHERE Class IS NOT NULL),
split_rows AS (SELECT *, {_SPLIT} AS split FROM prepared)"""

CAST_NUMERIC_SQL = f"WITH {_CAST_CTE} SELECT * FROM cast_rows"

DROP_UNLABELLED_SQL = f"WITH {_CAST_CTE} SELECT * FROM cast_rows WHERE Class IS NOT NULL"

FILL_FEATURES_SQL = f"""WITH {_CAST_CTE}
SELECT txn_id, card_id, merchant_id, {_FILLED_LIST}, {_fill('Amount')} AS Amount, Class FROM cast_rows"""

DEDUP_ROWS_SQL = f"WITH {_PREPARED_CTE} SELECT {_ALL_COLS} FROM prepared"

STRATIFIED_SPLIT_SQL = f"WITH {_PREPARED_CTE} SELECT * FROM split_rows"

CLASS_FILTER_SQL = f"WITH {_PREPARED_CTE} SELECT * FROM split_rows WHERE Class = 1"

UNION_CLASSES_SQL = f"WITH {_PREPARED_CTE} SELECT * FROM split_rows WHERE split IS NOT NULL"

CLASS_SUMMARY_SQL = f"""WITH {_PREPARED_CTE},
scopes AS (SELECT * FROM (VALUES ('all'), ('train'), ('valid'), ('test')) v(scope))
SELECT s.scope,
       CAST(count(r.txn_id) AS BIGINT) AS total,
       CAST(count(r.txn_id) FILTER (WHERE r.Class = 1) AS BIGINT) AS fraud,
       CAST(count(r.txn_id) FILTER (WHERE r.Class = 0) AS BIGINT) AS normal,
       CASE WHEN count(r.txn_id) > 0
            THEN count(r.txn_id) FILTER (WHERE r.Class = 1) / CAST(count(r.txn_id) AS DOUBLE) END AS fraud_ratio
FROM scopes s LEFT JOIN split_rows r ON s.scope = 'all' OR r.split = s.scope
GROUP BY s.scope"""

LABEL_INDEX_SQL = f"""WITH {_PREPARED_CTE},
classes AS (SELECT * FROM (VALUES (0), (1)) v(Class))
SELECT c.Class, c.Class AS label_index, CAST(count(p.txn_id) AS BIGINT) AS rows
FROM classes c LEFT JOIN prepared p ON p.Class = c.Class GROUP BY c.Class"""

_WEIGHTS_CTE = f"""{_PREPARED_CTE},
n AS (SELECT count(*) FILTER (WHERE Class = 0 AND split = 'train') AS n0,
             count(*) FILTER (WHERE Class = 1 AND split = 'train') AS n1 FROM split_rows),
w AS (SELECT n0, n1,
             CASE WHEN n0 > 0 THEN greatest(n0, n1) / CAST(n0 AS DOUBLE) END AS w0,
             CASE WHEN n1 > 0 THEN greatest(n0, n1) / CAST(n1 AS DOUBLE) END AS w1 FROM n),
scaled AS (SELECT n0, n1, w0, w1,
             CASE WHEN coalesce(w0 * n0, 0) + coalesce(w1 * n1, 0) > 10.0 * (n0 + n1)
                  THEN 10.0 * (n0 + n1) / (coalesce(w0 * n0, 0) + coalesce(w1 * n1, 0)) ELSE 1.0 END AS f FROM w),
weights AS (
  SELECT 0 AS Class, CAST(n0 AS BIGINT) AS rows, w0 * f AS weight FROM scaled
  UNION ALL SELECT 1, CAST(n1 AS BIGINT), w1 * f FROM scaled)"""

CLASS_WEIGHTS_SQL = f"WITH {_WEIGHTS_CTE} SELECT * FROM weights"

WEIGHTED_TRAIN_ROWS_SQL = f"""WITH {_WEIGHTS_CTE}
SELECT r.{_ALL_COLS.replace(', ', ', r.')}, w.weight
FROM split_rows r JOIN weights w ON r.Class = w.Class WHERE r.split = 'train'"""

# Latest non-null score per model and transaction, joined to the
# transaction's agreed 0/1 label, merchant and split.
_SCORED_CTE = f"""{_CAST_CTE},
labels AS (
  SELECT txn_id, min(Class) AS Class,
         CASE WHEN min(merchant_id) = max(merchant_id) THEN min(merchant_id) END AS merchant_id
  FROM cast_rows GROUP BY txn_id
  HAVING min(Class) = max(Class) AND min(Class) IN (0, 1)),
labels_split AS (SELECT *, {_SPLIT} AS split FROM labels),
scores AS (
  SELECT model_id, txn_id, p1 FROM (
    SELECT model_id, txn_id, p1,
           row_number() OVER (PARTITION BY model_id, txn_id ORDER BY scored_at DESC, p1 DESC) AS rn
    FROM model_score WHERE p1 IS NOT NULL) t WHERE rn = 1),
ev AS (SELECT s.model_id, s.txn_id, s.p1, l.Class, l.merchant_id, l.split
       FROM scores s JOIN labels_split l ON s.txn_id = l.txn_id),
thresholds AS (
  SELECT model_id, model_name,
         CASE WHEN threshold IS NULL OR isnan(threshold) THEN 0.5 ELSE threshold END AS threshold
  FROM fraud_model)"""


def _rates(tp: str = "tp", tn: str = "tn", fp: str = "fp", fn: str = "fn") -> str:
    def r(num: str, den: str) -> str:
        return f"CASE WHEN ({den}) > 0 THEN ({num}) / CAST(({den}) AS DOUBLE) ELSE 0.0 END"

    return ", ".join([
        f"{r(f'{tp} + {tn}', f'{tp} + {tn} + {fp} + {fn}')} AS accuracy",
        f"{r(tp, f'{tp} + {fp}')} AS precision",
        f"{r(tp, f'{tp} + {fn}')} AS recall",
        f"{r(tn, f'{tn} + {fp}')} AS specificity",
        f"{r(f'2 * {tp}', f'2 * {tp} + {fp} + {fn}')} AS f1",
        f"(({r(tp, f'{tp} + {fn}')}) + ({r(tn, f'{tn} + {fp}')})) / 2.0 AS balanced_accuracy",
    ])


APPLY_THRESHOLD_SQL = f"""WITH {_SCORED_CTE}
SELECT s.model_id, s.txn_id, s.p1,
       CASE WHEN s.p1 >= coalesce(t.threshold, 0.5) THEN 1 ELSE 0 END AS decision
FROM scores s LEFT JOIN thresholds t ON s.model_id = t.model_id"""

_COUNTS_CTE = f"""{_SCORED_CTE},
counts AS (
  SELECT t.model_id,
         CAST(count(e.txn_id) FILTER (WHERE e.Class = 1 AND e.p1 >= t.threshold) AS BIGINT) AS tp,
         CAST(count(e.txn_id) FILTER (WHERE e.Class = 0 AND e.p1 < t.threshold) AS BIGINT) AS tn,
         CAST(count(e.txn_id) FILTER (WHERE e.Class = 0 AND e.p1 >= t.threshold) AS BIGINT) AS fp,
         CAST(count(e.txn_id) FILTER (WHERE e.Class = 1 AND e.p1 < t.threshold) AS BIGINT) AS fn
  FROM thresholds t LEFT JOIN ev e ON e.model_id = t.model_id AND e.split = 'test'
  GROUP BY t.model_id)"""

CONFUSION_COUNTS_SQL = f"WITH {_COUNTS_CTE} SELECT model_id, tp, tn, fp, fn FROM counts"

BINARY_METRICS_SQL = f"WITH {_COUNTS_CTE} SELECT model_id, tp, tn, fp, fn, {_rates()} FROM counts"

_CURVE_CTE = f"""{_SCORED_CTE},
score_counts AS (
  SELECT model_id, split, p1 AS threshold,
         count(*) FILTER (WHERE Class = 1) AS a, count(*) FILTER (WHERE Class = 0) AS b
  FROM ev WHERE split IN ('valid', 'test') GROUP BY model_id, split, p1),
running AS (
  SELECT model_id, split, threshold, a, b,
         CAST(sum(a) OVER w AS BIGINT) AS tp, CAST(sum(b) OVER w AS BIGINT) AS fp,
         CAST(sum(a) OVER g AS BIGINT) AS P, CAST(sum(b) OVER g AS BIGINT) AS N
  FROM score_counts
  WINDOW w AS (PARTITION BY model_id, split ORDER BY threshold DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY model_id, split)),
curve AS (
  SELECT model_id, split, threshold, a, b, tp, N - fp AS tn, fp, P - tp AS fn, P, N FROM running),
rated AS (SELECT *, {_rates()} FROM curve),
areas AS (
  SELECT model_id, split,
         CASE WHEN min(P) > 0 AND min(N) > 0
              THEN sum(b * (2.0 * tp - a)) / (2.0 * min(P) * min(N)) END AS roc_auc,
         CASE WHEN min(P) > 0 AND min(N) > 0
              THEN sum(a * (precision + CASE WHEN tp + fp - a - b > 0
                                             THEN (tp - a) / CAST(tp + fp - a - b AS DOUBLE)
                                             ELSE precision END) / 2.0) / min(P) END AS pr_auc,
         CAST(min(P) + min(N) AS BIGINT) AS rows, CAST(min(P) AS BIGINT) AS positives
  FROM rated GROUP BY model_id, split),
stacked AS (
  SELECT model_id, split, 'accuracy' AS metric, threshold, accuracy AS value, P, N FROM rated
  UNION ALL SELECT model_id, split, 'f1', threshold, f1, P, N FROM rated
  UNION ALL SELECT model_id, split, 'precision', threshold, precision, P, N FROM rated
  UNION ALL SELECT model_id, split, 'recall', threshold, recall, P, N FROM rated),
best AS (
  SELECT model_id, split, metric, threshold, value, P, N FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, split, metric ORDER BY value DESC, threshold DESC) AS rn
    FROM stacked) t WHERE rn = 1),
tuned AS (
  SELECT m.model_id,
         coalesce(f.threshold, 0.5) AS f1_threshold, f.value AS f1_value,
         coalesce(a.threshold, 0.5) AS accuracy_threshold, a.value AS accuracy_value
  FROM (SELECT DISTINCT model_id FROM model_score) m
  LEFT JOIN best f ON f.model_id = m.model_id AND f.split = 'valid' AND f.metric = 'f1' AND f.P > 0 AND f.N > 0
  LEFT JOIN best a ON a.model_id = m.model_id AND a.split = 'valid' AND a.metric = 'accuracy'
                  AND a.P > 0 AND a.N > 0)"""

THRESHOLD_CURVE_SQL = f"""WITH {_CURVE_CTE}
SELECT model_id, split, threshold, tp, tn, fp, fn, accuracy, precision, recall, f1 FROM rated"""

ROC_AUC_SQL = f"WITH {_CURVE_CTE} SELECT model_id, split, roc_auc FROM areas"

PR_AUC_SQL = f"WITH {_CURVE_CTE} SELECT model_id, split, pr_auc FROM areas"

BEST_THRESHOLDS_SQL = f"WITH {_CURVE_CTE} SELECT model_id, metric, threshold, value FROM best WHERE split = 'test'"

TUNE_THRESHOLD_SQL = f"WITH {_CURVE_CTE} SELECT * FROM tuned"

_DECISION_CTE = f"""{_CURVE_CTE},
rules AS (
  SELECT t.model_id, 'predict' AS rule, t.threshold FROM thresholds t
  UNION ALL
  SELECT t.model_id, 'predict_tuned', coalesce(u.f1_threshold, 0.5)
  FROM thresholds t LEFT JOIN tuned u ON u.model_id = t.model_id),
decision_counts AS (
  SELECT r.model_id, r.rule, CAST(count(e.txn_id) AS BIGINT) AS rows, r.threshold,
         CAST(count(e.txn_id) FILTER (WHERE e.Class = 1 AND e.p1 >= r.threshold) AS BIGINT) AS tp,
         CAST(count(e.txn_id) FILTER (WHERE e.Class = 0 AND e.p1 < r.threshold) AS BIGINT) AS tn,
         CAST(count(e.txn_id) FILTER (WHERE e.Class = 0 AND e.p1 >= r.threshold) AS BIGINT) AS fp,
         CAST(count(e.txn_id) FILTER (WHERE e.Class = 1 AND e.p1 < r.threshold) AS BIGINT) AS fn
  FROM rules r LEFT JOIN ev e ON e.model_id = r.model_id AND e.split = 'test'
  GROUP BY r.model_id, r.rule, r.threshold),
decisions AS (SELECT *, {_rates()} FROM decision_counts)"""

DECISION_REPORT_SQL = f"WITH {_DECISION_CTE} SELECT * FROM decisions"

_COMPARISON_CTE = f"""{_DECISION_CTE},
metric_names AS (SELECT * FROM (VALUES ('accuracy'), ('precision'), ('recall'), ('f1'), ('balanced_accuracy')) v(metric)),
long_rates AS (
  SELECT model_id, rule, threshold, 'accuracy' AS metric, accuracy AS value FROM decisions
  UNION ALL SELECT model_id, rule, threshold, 'precision', precision FROM decisions
  UNION ALL SELECT model_id, rule, threshold, 'recall', recall FROM decisions
  UNION ALL SELECT model_id, rule, threshold, 'f1', f1 FROM decisions
  UNION ALL SELECT model_id, rule, threshold, 'balanced_accuracy', balanced_accuracy FROM decisions),
comparison AS (
  SELECT d.model_id, d.metric, d.value AS default_value, t.value AS tuned_value, t.threshold AS tuned_threshold,
         CASE WHEN d.metric IN ('f1', 'recall', 'balanced_accuracy')
              THEN CASE WHEN t.value >= d.value THEN 'predict_tuned' ELSE 'predict' END END AS better
  FROM long_rates d JOIN long_rates t ON d.model_id = t.model_id AND d.metric = t.metric
  WHERE d.rule = 'predict' AND t.rule = 'predict_tuned')"""

COMPARISON_REPORT_SQL = f"WITH {_COMPARISON_CTE} SELECT * FROM comparison"

COMPARE_RULES_SQL = f"""WITH {_COMPARISON_CTE}
SELECT model_id, metric, better AS winner FROM comparison WHERE metric IN ('f1', 'recall', 'balanced_accuracy')"""

FORMAT_METRICS_SQL = f"""WITH {_DECISION_CTE},
long_values AS (
  SELECT model_id, rule, 'threshold' AS metric, threshold AS value FROM decisions
  UNION ALL SELECT model_id, rule, 'accuracy', accuracy FROM decisions
  UNION ALL SELECT model_id, rule, 'precision', precision FROM decisions
  UNION ALL SELECT model_id, rule, 'recall', recall FROM decisions
  UNION ALL SELECT model_id, rule, 'specificity', specificity FROM decisions
  UNION ALL SELECT model_id, rule, 'f1', f1 FROM decisions
  UNION ALL SELECT model_id, rule, 'balanced_accuracy', balanced_accuracy FROM decisions)
SELECT model_id, rule, metric,
       CASE WHEN value IS NULL THEN 'NA' ELSE printf('%.6f', round_even(value, 6)) END AS text
FROM long_values"""

RANKING_REPORT_SQL = f"""WITH {_CURVE_CTE}
SELECT m.model_id, m.model_name, a.roc_auc, a.pr_auc,
       ba.threshold AS best_accuracy_threshold, ba.value AS best_accuracy_value,
       bf.threshold AS best_f1_threshold, bf.value AS best_f1_value,
       bp.threshold AS best_precision_threshold, bp.value AS best_precision_value,
       br.threshold AS best_recall_threshold, br.value AS best_recall_value,
       coalesce(vt.threshold, 0.5) AS valid_f1_threshold
FROM fraud_model m
LEFT JOIN areas a ON a.model_id = m.model_id AND a.split = 'test'
LEFT JOIN best ba ON ba.model_id = m.model_id AND ba.split = 'test' AND ba.metric = 'accuracy'
LEFT JOIN best bf ON bf.model_id = m.model_id AND bf.split = 'test' AND bf.metric = 'f1'
LEFT JOIN best bp ON bp.model_id = m.model_id AND bp.split = 'test' AND bp.metric = 'precision'
LEFT JOIN best br ON br.model_id = m.model_id AND br.split = 'test' AND br.metric = 'recall'
LEFT JOIN best vt ON vt.model_id = m.model_id AND vt.split = 'valid' AND vt.metric = 'f1'
                 AND vt.P > 0 AND vt.N > 0"""

MODEL_LEADERBOARD_SQL = f"""WITH {_CURVE_CTE},
board AS (
  SELECT m.model_id, m.model_name, coalesce(a.rows, 0) AS test_rows, coalesce(a.positives, 0) AS test_frauds,
         a.roc_auc, a.pr_auc, bf.value AS best_f1, bf.threshold AS best_f1_threshold
  FROM fraud_model m
  LEFT JOIN areas a ON a.model_id = m.model_id AND a.split = 'test'
  LEFT JOIN best bf ON bf.model_id = m.model_id AND bf.split = 'test' AND bf.metric = 'f1')
SELECT *, CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_id) AS INTEGER) AS rank FROM board"""

METRICS_BY_MERCHANT_SQL = f"""WITH {_SCORED_CTE},
m AS (
  SELECT e.merchant_id, e.Class, e.p1 >= t.threshold AS flag
  FROM ev e JOIN thresholds t ON t.model_id = e.model_id
  WHERE t.model_name = 'drf_full' AND e.merchant_id IS NOT NULL),
c AS (
  SELECT merchant_id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE Class = 1 AND flag) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE Class = 0 AND flag) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE Class = 1 AND NOT flag) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE Class = 0 AND NOT flag) AS BIGINT) AS tn
  FROM m GROUP BY merchant_id)
SELECT merchant_id, rows, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) ELSE 0.0 END AS recall
FROM c"""

FOREST_FEATURE_IMPORTANCE_SQL = """WITH nodes AS (SELECT DISTINCT * FROM forest_node),
contrib AS (
  SELECT model_id, tree_id, feature, sum(gain * (n_normal + n_fraud)) AS w
  FROM nodes WHERE left_child >= 0 GROUP BY model_id, tree_id, feature),
shares AS (
  SELECT model_id, feature, w / sum(w) OVER (PARTITION BY model_id, tree_id) AS share FROM contrib),
summed AS (SELECT model_id, feature, sum(share) AS s FROM shares WHERE share IS NOT NULL GROUP BY model_id, feature),
listed AS (SELECT DISTINCT model_id, unnest(features) AS feature FROM fraud_model),
imp AS (
  SELECT l.model_id, l.feature, coalesce(s.s, 0.0) / sum(coalesce(s.s, 0.0)) OVER (PARTITION BY l.model_id) AS importance
  FROM listed l LEFT JOIN summed s ON s.model_id = l.model_id AND s.feature = l.feature)
SELECT model_id, feature, importance, importance / max(importance) OVER (PARTITION BY model_id) AS scaled,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS INTEGER) AS rank
FROM imp"""

FOREST_SUMMARY_SQL = """WITH RECURSIVE nodes AS (SELECT DISTINCT model_id, tree_id, node_id, left_child, right_child FROM forest_node),
depth(model_id, tree_id, node_id, d) AS (
  SELECT model_id, tree_id, node_id, 0 FROM nodes WHERE node_id = 0
  UNION ALL
  SELECT n.model_id, n.tree_id, n.node_id, p.d + 1
  FROM depth p JOIN nodes c ON c.model_id = p.model_id AND c.tree_id = p.tree_id AND c.node_id = p.node_id
  JOIN nodes n ON n.model_id = c.model_id AND n.tree_id = c.tree_id
              AND c.left_child >= 0 AND (n.node_id = c.left_child OR n.node_id = c.right_child)),
per_tree AS (
  SELECT d.model_id, d.tree_id, max(d.d) AS depth, count(*) AS leaves
  FROM depth d JOIN nodes n ON n.model_id = d.model_id AND n.tree_id = d.tree_id AND n.node_id = d.node_id
  WHERE n.left_child < 0 GROUP BY d.model_id, d.tree_id)
SELECT model_id, CAST(count(*) AS BIGINT) AS trees, CAST(min(depth) AS INTEGER) AS min_depth,
       avg(depth) AS mean_depth, CAST(max(depth) AS INTEGER) AS max_depth,
       CAST(min(leaves) AS BIGINT) AS min_leaves, avg(leaves) AS mean_leaves, CAST(max(leaves) AS BIGINT) AS max_leaves
FROM per_tree GROUP BY model_id"""


# ---------------------------------------------------------------------------
# Forest walks: every (row, tree) pair descends from node 0, going to
# left_child when the row's cleaned feature value is at most split_value,
# until left_child is -1.  Rows are unpivoted to (row, feature, value) so
# the split feature is found by name.

_FEED_FEATURES = [*_RAW_FEATURES, "Amount"]
_UNPIVOT_LIST = ", ".join(_FEED_FEATURES)


def _walk(rows: str, nodes: str) -> str:
    """CTEs ``long_rows`` and ``leaves(rn, model_id, tree_id, node_id,
    prob_fraud)`` for rows ``rows`` (with a row number ``rn``) and a node
    CTE ``nodes`` (with ``model_id``)."""
    return f"""long_rows AS (
  UNPIVOT (SELECT rn, {_UNPIVOT_LIST} FROM {rows}) ON {_UNPIVOT_LIST} INTO NAME feature VALUE value),
walk(rn, model_id, tree_id, node_id) AS (
  SELECT r.rn, t.model_id, t.tree_id, 0
  FROM (SELECT rn FROM {rows}) r, (SELECT DISTINCT model_id, tree_id FROM {nodes}) t
  UNION ALL
  SELECT w.rn, w.model_id, w.tree_id,
         CASE WHEN v.value <= n.split_value THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN {nodes} n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
                AND n.left_child >= 0
  LEFT JOIN long_rows v ON v.rn = w.rn AND v.feature = n.feature),
leaves AS (
  SELECT w.rn, w.model_id, w.tree_id, w.node_id, n.prob_fraud
  FROM walk w JOIN {nodes} n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child < 0)"""


_NODES_CTE = """all_nodes AS (
  SELECT DISTINCT model_id, tree_id, node_id, feature, split_value, left_child, right_child, prob_fraud
  FROM forest_node),
flagship AS (
  SELECT model_id, positive_weight,
         CASE WHEN threshold IS NULL OR isnan(threshold) THEN 0.5 ELSE threshold END AS threshold
  FROM fraud_model WHERE model_name = 'drf_full'),
nodes AS (SELECT * FROM all_nodes WHERE model_id = (SELECT model_id FROM flagship))"""

_FEED_CTE = f"""feed_rows AS (
  SELECT row_number() OVER () AS rn, txn_id, card_id, merchant_id, {_FILLED_LIST},
         {_fill(_num('Amount'))} AS Amount, {_label('Class')} AS Class, received_at, device_info
  FROM score_feed)"""


def _prior(q: str, w: str) -> str:
    return f"(CASE WHEN {q} <= 0 THEN 0.0 ELSE {q} / ({q} + {w} * (1 - {q})) END)"


_FEED_SCORED_CTE = f"""{_NODES_CTE},
{_FEED_CTE},
{_walk('feed_rows', 'nodes')},
q AS (SELECT rn, sum(prob_fraud) / count(*) AS q FROM leaves GROUP BY rn),
feed_scored AS (
  SELECT f.*, q.q, {_prior('q.q', 'm.positive_weight')} AS p1, m.threshold
  FROM feed_rows f JOIN q ON q.rn = f.rn, flagship m)"""

CORRECT_PRIOR_SQL = f"WITH RECURSIVE {_FEED_SCORED_CTE} SELECT txn_id, q, p1 FROM feed_scored"

SCORE_STREAM_JOB_SQL = f"""WITH RECURSIVE {_FEED_SCORED_CTE}
SELECT txn_id, card_id, merchant_id, {_UNPIVOT_LIST}, Class, received_at, device_info,
       1 - p1 AS p0, p1, CASE WHEN p1 >= threshold THEN 1 ELSE 0 END AS predict
FROM feed_scored"""

ALERT_STREAM_HOURLY_SQL = f"""WITH RECURSIVE {_FEED_SCORED_CTE}
SELECT date_trunc('hour', received_at) AS hour, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE p1 >= threshold) AS BIGINT) AS flagged,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS distinct_txn
FROM feed_scored GROUP BY 1"""

FEED_LABEL_METRICS_SQL = f"""WITH RECURSIVE {_FEED_SCORED_CTE},
labelled AS (
  SELECT txn_id, min(Class) AS Class, max(p1) AS p1, max(CASE WHEN p1 >= threshold THEN 1 ELSE 0 END) AS predict
  FROM feed_scored WHERE Class IN (0, 1) GROUP BY txn_id HAVING min(Class) = max(Class)),
c AS (
  SELECT CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE Class = 1 AND predict = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE Class = 0 AND predict = 0) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE Class = 0 AND predict = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE Class = 1 AND predict = 0) AS BIGINT) AS fn FROM labelled),
sc AS (SELECT p1, count(*) FILTER (WHERE Class = 1) AS a, count(*) FILTER (WHERE Class = 0) AS b
       FROM labelled GROUP BY p1),
run AS (SELECT a, b, sum(a) OVER (ORDER BY p1 DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
               sum(a) OVER () AS P, sum(b) OVER () AS N FROM sc),
auc AS (SELECT CASE WHEN min(P) > 0 AND min(N) > 0 THEN sum(b * (2.0 * tp - a)) / (2.0 * min(P) * min(N)) END AS roc_auc
        FROM run)
SELECT c.*, {_rates()}, auc.roc_auc FROM c, auc"""

_PREPARED_SCORED_CTE = f"""{_PREPARED_CTE},
{_NODES_CTE},
prepared_rows AS (SELECT row_number() OVER () AS rn, * FROM split_rows)"""

LEAF_INDEX_SQL = f"""WITH RECURSIVE {_PREPARED_SCORED_CTE},
valid_rows AS (SELECT * FROM prepared_rows WHERE split = 'valid'),
{_walk('valid_rows', 'nodes')}
SELECT r.txn_id, r.Class, CAST(l.tree_id AS INTEGER) AS tree_id, CAST(l.node_id AS INTEGER) AS node_id, l.prob_fraud
FROM leaves l JOIN valid_rows r ON r.rn = l.rn"""

SCORE_ALL_MODELS_SQL = f"""WITH RECURSIVE {_PREPARED_SCORED_CTE},
{_walk('prepared_rows', 'all_nodes')},
q AS (SELECT rn, model_id, sum(prob_fraud) / count(*) AS q FROM leaves GROUP BY rn, model_id),
m AS (SELECT model_id, positive_weight,
             CASE WHEN threshold IS NULL OR isnan(threshold) THEN 0.5 ELSE threshold END AS threshold FROM fraud_model)
SELECT r.txn_id, r.Class, r.split, q.model_id, {_prior('q.q', 'm.positive_weight')} AS p1,
       CASE WHEN {_prior('q.q', 'm.positive_weight')} >= m.threshold THEN 1 ELSE 0 END AS predict
FROM q JOIN prepared_rows r ON r.rn = q.rn JOIN m ON m.model_id = q.model_id"""

_PREFIX_CTE = f"""{_PREPARED_SCORED_CTE},
valid_rows AS (SELECT * FROM prepared_rows WHERE split = 'valid'),
{_walk('valid_rows', 'nodes')},
prefix AS (
  SELECT l.rn, CAST(l.tree_id + 1 AS INTEGER) AS k,
         sum(l.prob_fraud) OVER (PARTITION BY l.rn ORDER BY l.tree_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / (l.tree_id + 1) AS score
  FROM leaves l),
pc AS (SELECT p.k, p.score, count(*) FILTER (WHERE r.Class = 1) AS a, count(*) FILTER (WHERE r.Class = 0) AS b
       FROM prefix p JOIN valid_rows r ON r.rn = p.rn GROUP BY p.k, p.score),
prun AS (SELECT k, a, b,
                sum(a) OVER (PARTITION BY k ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
                sum(a) OVER (PARTITION BY k) AS P, sum(b) OVER (PARTITION BY k) AS N FROM pc),
prefix_auc AS (
  SELECT t.k, coalesce(CAST(min(P) + min(N) AS BIGINT), 0) AS rows,
         CASE WHEN min(P) > 0 AND min(N) > 0 THEN sum(b * (2.0 * tp - a)) / (2.0 * min(P) * min(N)) END AS roc_auc
  FROM (SELECT DISTINCT CAST(tree_id + 1 AS INTEGER) AS k FROM nodes) t LEFT JOIN prun ON prun.k = t.k GROUP BY t.k),
m5 AS (SELECT k, roc_auc,
              CASE WHEN k >= 5 THEN avg(roc_auc) OVER (ORDER BY k ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS m
       FROM prefix_auc),
m6 AS (SELECT k, roc_auc, m, lag(m, 5) OVER (ORDER BY k) AS m_base,
              max(m) OVER (ORDER BY k ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m_recent FROM m5),
stop AS (SELECT coalesce(min(k) FILTER (WHERE k >= 10 AND m_base IS NOT NULL AND m_recent - m_base <= 0.001 * m_base),
                         (SELECT count(DISTINCT tree_id) FROM nodes)) AS trees_kept FROM m6)"""

TREE_PREFIX_AUC_SQL = f"WITH RECURSIVE {_PREFIX_CTE} SELECT k, rows, roc_auc FROM prefix_auc"

EARLY_STOP_TREES_SQL = f"""WITH RECURSIVE {_PREFIX_CTE}
SELECT (SELECT model_id FROM flagship) AS model_id, CAST(s.trees_kept AS INTEGER) AS trees_kept, p.roc_auc AS auc_kept
FROM stop s LEFT JOIN prefix_auc p ON p.k = s.trees_kept"""

PREFIX_FOREST_SCORES_SQL = f"""WITH RECURSIVE {_PREFIX_CTE},
test_rows AS (SELECT * FROM prepared_rows WHERE split = 'test'),
test_long AS (
  UNPIVOT (SELECT rn, {_UNPIVOT_LIST} FROM test_rows) ON {_UNPIVOT_LIST} INTO NAME feature VALUE value),
twalk(rn, tree_id, node_id) AS (
  SELECT r.rn, t.tree_id, 0 FROM (SELECT rn FROM test_rows) r,
       (SELECT DISTINCT tree_id FROM nodes WHERE tree_id < (SELECT trees_kept FROM stop)) t
  UNION ALL
  SELECT w.rn, w.tree_id, CASE WHEN v.value <= n.split_value THEN n.left_child ELSE n.right_child END
  FROM twalk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.left_child >= 0
  LEFT JOIN test_long v ON v.rn = w.rn AND v.feature = n.feature),
tq AS (SELECT w.rn, sum(n.prob_fraud) / count(*) AS q
       FROM twalk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id WHERE n.left_child < 0
       GROUP BY w.rn)
SELECT r.txn_id, r.Class, tq.q, {_prior('tq.q', '(SELECT positive_weight FROM flagship)')} AS p1
FROM tq JOIN test_rows r ON r.rn = tq.rn"""

EVALUATE_SAVED_MODEL_SQL = f"""WITH RECURSIVE {_PREPARED_SCORED_CTE},
{_walk('prepared_rows', 'nodes')},
q AS (SELECT rn, sum(prob_fraud) / count(*) AS q FROM leaves GROUP BY rn),
scored AS (SELECT r.txn_id, r.Class, r.split, {_prior('q.q', 'f.positive_weight')} AS p1, f.threshold
           FROM q JOIN prepared_rows r ON r.rn = q.rn, flagship f),
vc AS (SELECT p1, count(*) FILTER (WHERE Class = 1) AS a, count(*) FILTER (WHERE Class = 0) AS b
       FROM scored WHERE split = 'valid' GROUP BY p1),
vr AS (SELECT p1, sum(a) OVER w AS tp, sum(b) OVER w AS fp, sum(a) OVER () AS P, sum(b) OVER () AS N FROM vc
       WINDOW w AS (ORDER BY p1 DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tuned AS (SELECT coalesce((
  SELECT p1 FROM vr WHERE P > 0 AND N > 0
  ORDER BY CASE WHEN 2 * tp + fp + (P - tp) > 0 THEN 2.0 * tp / (2 * tp + fp + (P - tp)) ELSE 0.0 END DESC, p1 DESC
  LIMIT 1), 0.5) AS t)
SELECT txn_id, Class, 1 - p1 AS p0, p1, CASE WHEN p1 >= threshold THEN 1 ELSE 0 END AS predict,
       CASE WHEN p1 >= (SELECT t FROM tuned) THEN 1 ELSE 0 END AS predict_tuned
FROM scored WHERE split = 'test'"""

REQUIRE_LABEL_SQL = """SELECT table_name, bool_or(column_name = 'Class') AS has_label, CAST(count(*) AS INTEGER) AS n_columns
FROM information_schema.columns WHERE table_name IN ('card_txn', 'score_feed') GROUP BY table_name"""

SELECT_FEATURES_SQL = """SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name AS feature
FROM information_schema.columns
WHERE table_name = 'card_txn' AND column_name NOT IN ('Class', 'txn_id', 'card_id', 'merchant_id')"""

SCORE_FEED_MODEL_CHECK_SQL = """WITH cols AS (
  SELECT list(column_name) AS c FROM information_schema.columns WHERE table_name = 'score_feed')
SELECT model_id,
       list_sort(list_filter(features, lambda x: NOT list_contains(cols.c, x))) AS missing,
       list_sort(list_filter(cols.c, lambda x: NOT list_contains(features, x) AND x <> 'Class')) AS extra
FROM fraud_model, cols"""

SCORED_CSV_ROUNDTRIP_SQL = DEDUP_ROWS_SQL

# Every fraud is compared with every normal transaction that both models scored.
COMPARE_MODEL_AUC_SQL = f"""WITH {_SCORED_CTE},
pairs AS (SELECT a.model_id AS model_a, b.model_id AS model_b
          FROM fraud_model a JOIN fraud_model b ON a.model_id < b.model_id),
both_scored AS (
  SELECT p.model_a, p.model_b, x.txn_id, x.Class, x.p1 AS pa, y.p1 AS pb
  FROM pairs p JOIN ev x ON x.model_id = p.model_a AND x.split = 'test'
  JOIN ev y ON y.model_id = p.model_b AND y.txn_id = x.txn_id),
duels AS (
  SELECT f.model_a, f.model_b, f.txn_id AS fraud, n.txn_id AS normal,
         CASE WHEN f.pa > n.pa THEN 1.0 WHEN f.pa = n.pa THEN 0.5 ELSE 0.0 END AS won_a,
         CASE WHEN f.pb > n.pb THEN 1.0 WHEN f.pb = n.pb THEN 0.5 ELSE 0.0 END AS won_b
  FROM both_scored f JOIN both_scored n ON n.model_a = f.model_a AND n.model_b = f.model_b
  WHERE f.Class = 1 AND n.Class = 0),
of_fraud AS (SELECT model_a, model_b, avg(won_a) AS a, avg(won_b) AS b FROM duels GROUP BY model_a, model_b, fraud),
of_normal AS (SELECT model_a, model_b, avg(won_a) AS a, avg(won_b) AS b FROM duels GROUP BY model_a, model_b, normal),
fraud_side AS (SELECT model_a, model_b, avg(a) AS auc_a, avg(b) AS auc_b, var_samp(a - b) / count(*) AS v
               FROM of_fraud GROUP BY model_a, model_b),
normal_side AS (SELECT model_a, model_b, var_samp(a - b) / count(*) AS v FROM of_normal GROUP BY model_a, model_b),
totals AS (SELECT model_a, model_b, count(*) FILTER (WHERE Class = 1) AS frauds,
                  count(*) FILTER (WHERE Class = 0) AS normals FROM both_scored GROUP BY model_a, model_b)
SELECT p.model_a, p.model_b, CAST(coalesce(t.frauds, 0) AS BIGINT) AS frauds,
       CAST(coalesce(t.normals, 0) AS BIGINT) AS normals, f.auc_a, f.auc_b, sqrt(f.v + n.v) AS std_error
FROM pairs p LEFT JOIN totals t ON t.model_a = p.model_a AND t.model_b = p.model_b
LEFT JOIN fraud_side f ON f.model_a = p.model_a AND f.model_b = p.model_b
LEFT JOIN normal_side n ON n.model_a = p.model_a AND n.model_b = p.model_b"""

REVIEW_CAPACITY_SQL = f"""WITH {_CURVE_CTE},
asked AS (SELECT m.model_id, s.per_mille FROM fraud_model m, (VALUES (1), (5), (10), (50), (100)) s(per_mille)),
fitting AS (
  SELECT a.model_id, a.per_mille, min(r.threshold) AS threshold, max(r.tp + r.fp) AS reviewed, max(r.tp) AS caught
  FROM asked a JOIN running r ON r.model_id = a.model_id AND r.split = 'test'
  WHERE (r.tp + r.fp) * 1000 <= (r.P + r.N) * a.per_mille GROUP BY a.model_id, a.per_mille),
totals AS (SELECT model_id, max(P) AS P FROM running WHERE split = 'test' GROUP BY model_id)
SELECT a.model_id, CAST(a.per_mille AS INTEGER) AS per_mille, f.threshold,
       CAST(coalesce(f.reviewed, 0) AS BIGINT) AS reviewed, CAST(coalesce(f.caught, 0) AS BIGINT) AS caught,
       CASE WHEN f.reviewed > 0 THEN f.caught / CAST(f.reviewed AS DOUBLE) ELSE 0.0 END AS precision,
       CASE WHEN t.P > 0 THEN coalesce(f.caught, 0) / CAST(t.P AS DOUBLE) ELSE 0.0 END AS recall
FROM asked a LEFT JOIN fitting f ON f.model_id = a.model_id AND f.per_mille = a.per_mille
LEFT JOIN totals t ON t.model_id = a.model_id"""

FEATURE_DRIFT_SQL = f"""WITH {_PREPARED_CTE},
{_FEED_CTE},
sides AS (
  SELECT 'train' AS side, {_UNPIVOT_LIST} FROM split_rows WHERE split = 'train'
  UNION ALL SELECT 'feed', {_UNPIVOT_LIST} FROM feed_rows),
side_values AS (UNPIVOT sides ON {_UNPIVOT_LIST} INTO NAME feature VALUE value),
counts AS (SELECT feature, value, count(*) FILTER (WHERE side = 'train') AS t, count(*) FILTER (WHERE side = 'feed') AS f
           FROM side_values GROUP BY feature, value),
cumulative AS (
  SELECT feature, sum(t) OVER (PARTITION BY feature ORDER BY value) AS t, sum(f) OVER (PARTITION BY feature ORDER BY value) AS f,
         sum(t) OVER (PARTITION BY feature) AS ts, sum(f) OVER (PARTITION BY feature) AS fs FROM counts)
SELECT feature, CAST(max(ts) AS BIGINT) AS train_rows, CAST(max(fs) AS BIGINT) AS feed_rows,
       max(abs(t / CAST(ts AS DOUBLE) - f / CAST(fs AS DOUBLE))) AS distance
FROM cumulative GROUP BY feature"""


def _kinds(column: str, text: bool) -> str:
    number = _num(column) if text else column
    # DuckDB's isnan misses NaNs with a non-default payload; their text is still 'nan'.
    nan = f"lower(CAST({number} AS VARCHAR)) LIKE '%nan%'"
    return (f"SELECT '{column}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {column} IS NULL) AS missing, "
            f"count(*) FILTER (WHERE {nan}) AS not_a_number, count(*) FILTER (WHERE isinf({number})) AS infinite, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND {number} IS NULL) AS unreadable FROM card_txn")


CLEANING_REPORT_SQL = " UNION ALL ".join([*[_kinds(c, False) for c in _RAW_FEATURES], _kinds("Amount", True), _kinds("Class", True)])

ALERT_ONCE_STREAM_SQL = f"""WITH RECURSIVE {_FEED_SCORED_CTE}
SELECT txn_id, min(received_at) AS alerted_at, arg_min(p1, received_at) AS p1
FROM feed_scored WHERE p1 >= threshold GROUP BY txn_id"""

# The rising fit is, at each score, the highest of the least mean labels over all
# stretches of scores around it.
CALIBRATE_SCORES_SQL = f"""WITH {_SCORED_CTE},
points AS (SELECT model_id, p1, count(*) AS n, sum(Class) AS frauds FROM ev WHERE split = 'valid' GROUP BY model_id, p1),
summed AS (SELECT *, sum(n) OVER upto AS all_n, sum(frauds) OVER upto AS all_frauds FROM points
           WINDOW upto AS (PARTITION BY model_id ORDER BY p1)),
stretches AS (
  SELECT a.model_id, a.p1 AS low, b.p1 AS high,
         (b.all_frauds - a.all_frauds + a.frauds) / CAST(b.all_n - a.all_n + a.n AS DOUBLE) AS mean
  FROM summed a JOIN summed b ON b.model_id = a.model_id AND b.p1 >= a.p1),
least_means AS (SELECT model_id, high AS p1, min(mean) OVER (PARTITION BY model_id, low ORDER BY high DESC) AS mean FROM stretches),
fitted AS (SELECT model_id, p1, max(mean) AS c FROM least_means GROUP BY model_id, p1),
lowest AS (SELECT model_id, min(c) AS c FROM fitted GROUP BY model_id)
SELECT s.model_id, s.txn_id, s.p1, coalesce(f.c, l.c) AS probability
FROM scores s ASOF LEFT JOIN fitted f ON s.model_id = f.model_id AND s.p1 >= f.p1
LEFT JOIN lowest l ON l.model_id = s.model_id"""

COMPROMISED_MERCHANTS_SQL = f"""WITH {_PREPARED_CTE},
first_fraud AS (SELECT card_id, min(Time) AS first_at FROM prepared WHERE Class = 1 GROUP BY card_id),
counted AS (
  SELECT DISTINCT p.merchant_id, p.card_id, f.first_at IS NOT NULL AS hit
  FROM prepared p LEFT JOIN first_fraud f ON f.card_id = p.card_id
  WHERE p.Class = 0 AND (f.first_at IS NULL OR p.Time < f.first_at)),
overall AS (SELECT count(DISTINCT card_id) FILTER (WHERE hit) / CAST(count(DISTINCT card_id) AS DOUBLE) AS share FROM counted),
merchants AS (SELECT merchant_id, count(*) AS cards, count(*) FILTER (WHERE hit) AS defrauded FROM counted GROUP BY merchant_id)
SELECT merchant_id, cards, defrauded, defrauded / CAST(cards AS DOUBLE) AS share,
       CASE WHEN o.share > 0 THEN defrauded / CAST(cards AS DOUBLE) / o.share END AS lift
FROM merchants, overall o"""
