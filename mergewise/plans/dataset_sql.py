"""Reference SQL (DuckDB dialect) for the dataset, profile and report jobs.

Each constant is one SELECT over views named after the stored tables. They
share the crawl feature table as a common table expression, so every
statement states its result from the raw tables.
"""

from __future__ import annotations

from mergewise.plans.sql import load

ALL_FEATURES = [
    "title_length",
    "body_length",
    "merged",
    "merge_proportion",
    "last_pr_update",
    "additions",
    "deletions",
    "changed_files",
    "contributions",
    "last_comment_update",
    "log_last_pr_update",
    "log_last_comment_update",
]
OPEN_FEATURES = ["title_length", "body_length", "merge_proportion", "additions", "deletions", "changed_files", "contributions"]


def _features_cte() -> str:
    body = load("crawled_features").strip()
    body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    assert body.startswith("WITH ")
    return body[len("WITH "):]


def _log(x: str) -> str:
    return f"CASE WHEN isfinite(CAST({x} AS DOUBLE)) AND {x} > -1 THEN ln(1 + {x}) END"


def _fin(x: str) -> str:
    return f"CASE WHEN isfinite(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END"


# The crawl features with targets, and the split of rows with 0 <= ttc <= 1000.
_BASE = f"""WITH feat_cte AS (
WITH {_features_cte()}
), tgt AS (
  SELECT *, (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9 AS ttc_hours FROM feat_cte
), allrows AS (
  SELECT repo, number, title_length, body_length, created_at, updated_at, merged_at, closed_at,
         CAST(merged AS INTEGER) AS merged, merge_proportion, last_pr_update, additions, deletions,
         changed_files, contributions, last_comment_update, ttc_hours,
         {_log("ttc_hours")} AS log_ttc_hours,
         {_log("last_pr_update")} AS log_last_pr_update,
         {_log("last_comment_update")} AS log_last_comment_update
  FROM tgt
), reg AS (
  SELECT * FROM allrows WHERE created_at IS NOT NULL AND closed_at IS NOT NULL AND ttc_hours >= 0 AND ttc_hours <= 1000
), reg_split AS (
  SELECT *, CASE WHEN rk <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM (
    SELECT *, row_number() OVER (ORDER BY created_at ASC NULLS LAST, repo, number) AS rk, count(*) OVER () AS n FROM reg)
), all_split AS (
  SELECT *, CASE WHEN rk <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM (
    SELECT *, row_number() OVER (ORDER BY created_at ASC NULLS LAST, repo, number) AS rk, count(*) OVER () AS n FROM allrows)
)"""


def _medians_of(source: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS feature, {i} AS pos, count(v) AS present, quantile_cont(v, 0.5) AS median "
        f"FROM (SELECT {_fin(c)} AS v FROM {source})"
        for i, c in enumerate(cols)
    ]
    return "\nUNION ALL\n".join(parts)


def _imputed(source: str, med: str, cols: list[str]) -> str:
    sel = ", ".join(
        f"coalesce({_fin(c)}, (SELECT median FROM {med} WHERE feature = '{c}')) AS {c}" for c in cols
    )
    return f"SELECT *, {sel} FROM {source}"


LOG_DURATION_FEATURES = f"""{_BASE}
SELECT repo, number, ttc_hours, log_ttc_hours, log_last_pr_update, log_last_comment_update
FROM allrows WHERE created_at IS NOT NULL AND closed_at IS NOT NULL AND ttc_hours >= 0"""

CHRONOLOGICAL_SPLIT = f"""{_BASE}
SELECT repo, number, rk AS rank, split FROM reg_split"""

SPLIT_SUMMARY = f"""{_BASE}
SELECT split, count(*) AS rows, min(created_at) AS first_created, max(created_at) AS last_created
FROM reg_split GROUP BY split"""

STAGE_COUNTS = f"""{_BASE}
SELECT 'loaded' AS stage, (SELECT count(*) FROM allrows) AS rows, 12 AS columns
UNION ALL SELECT 'valid', (SELECT count(*) FROM reg), 12
UNION ALL SELECT split, count(*), 12 FROM reg_split GROUP BY split"""

FEATURE_MEDIANS = f"""{_BASE}
SELECT feature, present, median FROM (
{_medians_of("reg", ALL_FEATURES)}
) ORDER BY pos"""

MEDIAN_IMPUTATION = f"""{_BASE}, med AS (
{_medians_of("reg", ALL_FEATURES)}
)
SELECT repo, number, {", ".join(f"coalesce({_fin(c)}, (SELECT median FROM med WHERE feature = '{c}')) AS {c}" for c in ALL_FEATURES)}
FROM reg"""


def _scaled(split_source: str, cols: list[str], med_source: str) -> str:
    """CTE text: med, imp, stats over train, and the scaled select list."""
    imp_cols = ", ".join(f"coalesce({_fin(c)}, (SELECT median FROM med WHERE feature = '{c}')) AS {c}" for c in cols)
    stats = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in cols)
    return f""", med AS (
{_medians_of(med_source, cols)}
), imp AS (
  SELECT repo, number, split, ttc_hours, log_ttc_hours, merged AS label_raw, {imp_cols} FROM {split_source}
), st AS (
  SELECT {stats} FROM imp WHERE split = 'train'
)"""


def _scaled_select(cols: list[str]) -> str:
    return ", ".join(f"(imp.{c} - st.m_{c}) / st.s_{c} AS {c}" for c in cols)


ZSCORE_SCALING = f"""{_BASE}{_scaled("reg_split", ALL_FEATURES, "reg")}
SELECT repo, number, split, {_scaled_select(ALL_FEATURES)} FROM imp, st"""

REGRESSION_DATASET = f"""{_BASE}{_scaled("reg_split", ALL_FEATURES, "reg")}
SELECT repo, number, split, ttc_hours, log_ttc_hours, {_scaled_select(ALL_FEATURES)} FROM imp, st"""

CLASSIFICATION_DATASET = f"""{_BASE}{_scaled("all_split", OPEN_FEATURES, "allrows")}
SELECT repo, number, split, CAST(label_raw AS INTEGER) AS label, {_scaled_select(OPEN_FEATURES)} FROM imp, st"""

MULTITASK_DATASET = f"""{_BASE}{_scaled("reg_split", OPEN_FEATURES, "reg")}
SELECT repo, number, split, CAST(label_raw AS INTEGER) AS label_merged, log_ttc_hours, {_scaled_select(OPEN_FEATURES)} FROM imp, st"""

BALANCED_WEIGHTS = f"""{_BASE}, tr AS (
  SELECT repo, number, CAST(merged AS BOOLEAN) AS merged FROM all_split WHERE split = 'train'
), cls AS (
  SELECT merged, count(*) AS c FROM tr GROUP BY merged
)
SELECT tr.repo, tr.number, tr.merged,
       (SELECT sum(c) FROM cls) / ((SELECT count(*) FROM cls) * cls.c) AS weight
FROM tr JOIN cls ON cls.merged = tr.merged"""

CLASS_DISTRIBUTION = f"""{_BASE}, lab AS (
  SELECT split, merged AS label FROM all_split UNION ALL SELECT 'all', merged FROM all_split
)
SELECT split, CAST(label AS INTEGER) AS label, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM lab GROUP BY split, label"""

MAJORITY_BASELINE = f"""{_BASE}, t AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE merged = 1) AS ones, count(*) FILTER (WHERE merged = 0) AS zeros
  FROM all_split WHERE split = 'test'
)
SELECT rows, CASE WHEN ones >= zeros THEN 1 ELSE 0 END AS majority_label,
       CASE WHEN rows = 0 THEN NULL ELSE greatest(ones, zeros) / rows END AS baseline_accuracy FROM t"""

_SCORED_S = "SELECT repo, number, ttc_hours AS actual, CAST(last_pr_update AS DOUBLE) AS predicted FROM reg_split WHERE split = 'test'"
_SCORED_B = (
    "SELECT repo, number, merged AS label, CAST(merge_proportion AS DOUBLE) AS score, "
    "CASE WHEN merge_proportion > 0.5 THEN 1 ELSE 0 END AS predicted FROM all_split WHERE split = 'test'"
)

REGRESSION_METRICS = f"""{_BASE}, s AS ({_SCORED_S}), a AS (
  SELECT count(*) AS n, avg(abs(actual - predicted)) AS mae, avg((actual - predicted) ^ 2) AS mse,
         sum((actual - predicted) ^ 2) AS sse, var_pop(actual) * count(*) AS sst FROM s
)
SELECT n, mae, mse, sqrt(mse) AS rmse,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM a"""

METRICS_BY_TTC_RANGE = f"""{_BASE}, s AS ({_SCORED_S}), b AS (
  SELECT *, CASE WHEN actual >= 0 AND actual < 24 THEN '0-24h' WHEN actual >= 24 AND actual < 168 THEN '1-7d'
                 WHEN actual >= 168 AND actual < 720 THEN '7-30d' WHEN actual >= 720 THEN '30d+' END AS band FROM s
), a AS (
  SELECT band, count(*) AS n, avg(abs(actual - predicted)) AS mae,
         sum((actual - predicted) ^ 2) AS sse, var_pop(actual) * count(*) AS sst
  FROM b WHERE band IS NOT NULL GROUP BY band
)
SELECT band, n, mae,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM a"""

RESIDUALS = f"""{_BASE}, s AS ({_SCORED_S})
SELECT repo, number, actual, predicted, actual - predicted AS residual, abs(actual - predicted) AS abs_error FROM s"""

CONFUSION_MATRIX = f"""{_BASE}, s AS ({_SCORED_B}), cells AS (
  SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted)
)
SELECT c.actual, c.predicted, count(s.label) AS count
FROM cells c LEFT JOIN s ON s.label = c.actual AND s.predicted = c.predicted
GROUP BY c.actual, c.predicted"""

BINARY_METRICS = f"""{_BASE}, s AS ({_SCORED_B}), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn FROM s
), m AS (
  SELECT n, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT n, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m"""

_COUNTS = f"""{_BASE}, s AS ({_SCORED_B}), per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM s WHERE score IS NOT NULL GROUP BY score
), cum AS (
  SELECT score, pos, neg,
         sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM per
)"""

THRESHOLD_COUNTS = f"""{_COUNTS}
SELECT score, tp, fp FROM cum"""

ROC_AUC = f"""{_COUNTS}, prev AS (
  SELECT *, lag(tp, 1, 0) OVER (ORDER BY score DESC) AS tp0, lag(fp, 1, 0) OVER (ORDER BY score DESC) AS fp0 FROM cum
)
SELECT CASE WHEN max(P) = 0 OR max(N) = 0 OR max(P) IS NULL THEN NULL
            ELSE sum((fp - fp0) / N * (tp + tp0) / (2 * P)) END AS auc FROM prev"""

PR_CURVE = f"""{_COUNTS}
SELECT score AS threshold, tp / (tp + fp) AS precision, CASE WHEN P = 0 THEN 1.0 ELSE tp / P END AS recall FROM cum
UNION ALL SELECT NULL, 1.0, 0.0"""

PR_AUC = f"""{_COUNTS}, pts AS (
  SELECT score, tp / (tp + fp) AS precision, CASE WHEN P = 0 THEN 1.0 ELSE tp / P END AS recall FROM cum
  UNION ALL SELECT 'Infinity'::DOUBLE, 1.0, 0.0
), seg AS (
  SELECT recall, precision, lag(recall) OVER (ORDER BY score DESC) AS r0, lag(precision) OVER (ORDER BY score DESC) AS p0 FROM pts
)
SELECT coalesce(sum((recall - r0) * (precision + p0) / 2), 0.0) AS pr_auc FROM seg WHERE r0 IS NOT NULL"""

_SCORED_M = """SELECT repo, number, merged AS label_merged, log_ttc_hours,
       least(greatest(CAST(merge_proportion AS DOUBLE), 0.0), 1.0) AS p,
       ln(1 + greatest(CAST(last_pr_update AS DOUBLE), 0.0)) AS q
FROM reg_split WHERE split = 'test'"""

MEAN_LOSS = f"""{_BASE}, s AS ({_SCORED_M}), l AS (
  SELECT (log_ttc_hours - q) ^ 2 AS se,
         -(label_merged * (CASE WHEN p > 0 THEN greatest(ln(p), -100) ELSE -100 END)
           + (1 - label_merged) * (CASE WHEN p < 1 THEN greatest(ln(1 - p), -100) ELSE -100 END)) AS ce FROM s
)
SELECT avg(se) AS mse, avg(ce) AS bce, avg(se) + avg(ce) AS total FROM l"""

MULTITASK_REPORT = f"""{_BASE}, s AS ({_SCORED_M}), c AS (
  SELECT count(*) FILTER (WHERE label_merged = 0 AND p <= 0.5) AS tn,
         count(*) FILTER (WHERE label_merged = 0 AND p > 0.5) AS fp,
         count(*) FILTER (WHERE label_merged = 1 AND p <= 0.5) AS fn,
         count(*) FILTER (WHERE label_merged = 1 AND p > 0.5) AS tp,
         count(*) AS n,
         avg((exp(log_ttc_hours) - exp(q)) ^ 2) AS mse_hours,
         avg(abs(exp(log_ttc_hours) - exp(q))) AS mae_hours FROM s
), m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pr,
            CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS rc FROM c
)
SELECT metric, value FROM (
  SELECT 'tn' AS metric, CAST(tn AS DOUBLE) AS value FROM m UNION ALL SELECT 'fp', fp FROM m
  UNION ALL SELECT 'fn', fn FROM m UNION ALL SELECT 'tp', tp FROM m
  UNION ALL SELECT 'accuracy', CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END FROM m
  UNION ALL SELECT 'precision_1', pr FROM m UNION ALL SELECT 'recall_1', rc FROM m
  UNION ALL SELECT 'f1_1', CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END FROM m
  UNION ALL SELECT 'mse_hours', mse_hours FROM m UNION ALL SELECT 'mae_hours', mae_hours FROM m)"""


def _describe_part(c: str, i: int) -> str:
    return (
        f"SELECT '{c}' AS column_name, {i} AS pos, count(v) AS count, avg(v) AS mean, "
        f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, "
        f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
        f"FROM (SELECT {_fin(c)} AS v FROM reg)"
    )


DESCRIBE_FEATURES = f"""{_BASE}
SELECT column_name, count, mean, std, min, q25, q50, q75, max FROM (
{chr(10).join(("UNION ALL " if i else "") + _describe_part(c, i) for i, c in enumerate(["ttc_hours", *ALL_FEATURES]))}
) ORDER BY pos"""


def _histogram(series: list[tuple[str, str]], bins: int, label: str) -> str:
    vals = "\nUNION ALL\n".join(f"SELECT '{name}' AS {label}, {_fin(expr)} AS v FROM {src}" for name, expr, src in series)
    return f""", vals AS (
  SELECT * FROM ({vals}) WHERE v IS NOT NULL
), rng AS (
  SELECT {label}, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0 FROM vals GROUP BY {label}
), w AS (SELECT *, (hi0 - lo0) / {bins} AS width FROM rng
), cnt AS (
  -- The division may round across an edge; the edges as given out decide.
  SELECT {label}, least(greatest(near + (v >= lo0 + (near + 1) * width)::INT - (v < lo0 + near * width)::INT, 0), {bins - 1}) AS bin,
         count(*) AS c
  FROM (SELECT vals.{label}, v, lo0, width, CAST(floor((v - lo0) / width) AS INTEGER) AS near FROM vals JOIN w ON w.{label} = vals.{label})
  GROUP BY ALL
), grid AS (
  SELECT w.*, b.bin FROM w, (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})) b
)
SELECT grid.{label}, grid.bin, lo0 + grid.bin * width AS lo,
       CASE WHEN grid.bin = {bins - 1} THEN hi0 ELSE lo0 + (grid.bin + 1) * width END AS hi,
       coalesce(cnt.c, 0) AS count
FROM grid LEFT JOIN cnt ON cnt.{label} = grid.{label} AND cnt.bin = grid.bin"""


TTC_HISTOGRAM = f"""{_BASE}{_histogram([("hours", "ttc_hours", "reg"), ("log", "log_ttc_hours", "reg")], 50, "scale")}"""

ERROR_HISTOGRAMS = f"""{_BASE}, s AS ({_SCORED_S}), b AS ({_SCORED_B}){_histogram(
    [("residual", "actual - predicted", "s"), ("abs_error", "abs(actual - predicted)", "s"), ("score", "score", "b")],
    30,
    "series",
)}"""

PROBABILITY_DENSITY = f"""{_BASE}, v AS (
  SELECT merged = 1 AS merged, {_fin("merge_proportion")} AS v FROM allrows
), st AS (
  SELECT merged, count(v) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx FROM v WHERE v IS NOT NULL GROUP BY merged
), g AS (
  SELECT *, s * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND s > 0
), pts AS (
  SELECT g.merged, g.h, g.n, CAST(p.range AS INTEGER) AS point,
         (mn - 3 * h) + p.range * ((mx + 3 * h) - (mn - 3 * h)) / 199 AS x
  FROM g, range(200) p
)
SELECT pts.merged, pts.point, pts.x,
       sum(exp(-0.5 * ((pts.x - v.v) / pts.h) ^ 2) / sqrt(2 * pi()) / pts.h) / max(pts.n) AS density
FROM pts JOIN v ON v.merged = pts.merged AND v.v IS NOT NULL
GROUP BY pts.merged, pts.point, pts.x"""

FIRST_ROWS_PREVIEW = f"""{_BASE}
SELECT repo, number, title_length, body_length, merged = 1 AS merged, merge_proportion, additions, contributions,
       last_comment_update FROM allrows ORDER BY repo, number LIMIT 5"""

CLASSIFICATION_REPORT = f"""{_BASE}, s AS ({_SCORED_B}), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn FROM s
), k AS (
  SELECT *, CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
            CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k
)
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0 ELSE (p0 * (tn + fp) + p1 * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (r0 * (tn + fp) + r1 * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (f0 * (tn + fp) + f1 * (tp + fn)) / n END, n FROM f"""

ROC_CURVE = f"""{_COUNTS}, pts AS (
  SELECT score, tp, fp, P, N FROM cum
  UNION ALL SELECT (SELECT max(score) FROM cum) + 1, 0, 0, (SELECT max(P) FROM cum), (SELECT max(N) FROM cum)
  WHERE EXISTS (SELECT 1 FROM cum)
), nb AS (
  SELECT *, lag(tp) OVER w AS tp0, lag(fp) OVER w AS fp0, lead(tp) OVER w AS tp2, lead(fp) OVER w AS fp2
  FROM pts WINDOW w AS (ORDER BY score DESC)
), kept AS (
  SELECT * FROM nb WHERE tp0 IS NULL OR tp2 IS NULL OR NOT (tp - tp0 = tp2 - tp AND fp - fp0 = fp2 - fp)
)
SELECT CAST(row_number() OVER (ORDER BY score DESC) - 1 AS INTEGER) AS point, score AS threshold,
       CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM kept"""

REFERENCE_SQL = {
    "log_duration_features": LOG_DURATION_FEATURES,
    "chronological_split": CHRONOLOGICAL_SPLIT,
    "split_summary": SPLIT_SUMMARY,
    "stage_counts": STAGE_COUNTS,
    "feature_medians": FEATURE_MEDIANS,
    "median_imputation": MEDIAN_IMPUTATION,
    "zscore_scaling": ZSCORE_SCALING,
    "regression_dataset": REGRESSION_DATASET,
    "classification_dataset": CLASSIFICATION_DATASET,
    "multitask_dataset": MULTITASK_DATASET,
    "balanced_weights": BALANCED_WEIGHTS,
    "class_distribution": CLASS_DISTRIBUTION,
    "majority_baseline": MAJORITY_BASELINE,
    "regression_metrics": REGRESSION_METRICS,
    "metrics_by_ttc_range": METRICS_BY_TTC_RANGE,
    "residuals": RESIDUALS,
    "confusion_matrix": CONFUSION_MATRIX,
    "binary_metrics": BINARY_METRICS,
    "threshold_counts": THRESHOLD_COUNTS,
    "roc_auc": ROC_AUC,
    "pr_curve": PR_CURVE,
    "pr_auc": PR_AUC,
    "mean_loss": MEAN_LOSS,
    "multitask_report": MULTITASK_REPORT,
    "describe_features": DESCRIBE_FEATURES,
    "ttc_histogram": TTC_HISTOGRAM,
    "error_histograms": ERROR_HISTOGRAMS,
    "probability_density": PROBABILITY_DENSITY,
    "first_rows_preview": FIRST_ROWS_PREVIEW,
    "classification_report": CLASSIFICATION_REPORT,
    "roc_curve": ROC_CURVE,
}
