"""DuckDB reference queries for the model tracking plans."""

from tickloom.plans.common_sql import (
    CLASSES,
    to_decimal_sql,
    json_number_sql,
    max_json_number_sql,
)

REGISTRY_WITH_PENDING_RUNS = """
    SELECT *, false AS added FROM model_versions
    UNION ALL
    SELECT experiment,
           CAST((SELECT coalesce(max(version), 0) FROM model_versions WHERE name = experiment)
                + row_number() OVER (PARTITION BY experiment ORDER BY start_time, run_id) AS INTEGER),
           NULL, run_id, model_path, true
    FROM training_runs ANTI JOIN model_versions USING (run_id) WHERE status = 'FINISHED' AND model_path IS NOT NULL"""

RESOLVED_MODELS = """
    WITH candidates AS (
        (SELECT DISTINCT ON (name) name, 1 AS preference, 'production' AS tier, version, run_id, model_path
         FROM model_versions WHERE stage = 'Production' ORDER BY name, version DESC)
        UNION ALL
        (SELECT DISTINCT ON (name) name, 2, 'latest_version', version, run_id, model_path
         FROM model_versions ORDER BY name, version DESC)
        UNION ALL
        (SELECT DISTINCT ON (experiment) experiment, 3, 'latest_run', NULL, run_id, model_path
         FROM training_runs ORDER BY experiment, start_time DESC, run_id)),
    winners AS (SELECT DISTINCT ON (name) * FROM candidates WHERE model_path IS NOT NULL ORDER BY name, preference)
    SELECT name, coalesce(tier, 'none') AS tier, version, run_id, model_path
    FROM (SELECT DISTINCT name FROM candidates) LEFT JOIN winners USING (name)"""

RUN_ENTRIES = """
    WITH entries AS (
        SELECT run_id, experiment, 'param' AS kind, entry.key AS entry_key, entry.value AS text_value,
               CAST(NULL AS DOUBLE) AS number_value, position
        FROM training_runs, unnest(params) WITH ORDINALITY AS listed(entry, position)
        UNION ALL
        SELECT run_id, experiment, 'metric', entry.key, NULL,
               CASE WHEN NOT isnan(entry.value) THEN entry.value END, position
        FROM training_runs, unnest(metrics) WITH ORDINALITY AS listed(entry, position))
    SELECT run_id, experiment, kind, entry_key, last(text_value ORDER BY position) AS text_value,
           last(number_value ORDER BY position) AS number_value, CAST(count(*) AS INTEGER) AS times_logged
    FROM entries WHERE entry_key IS NOT NULL GROUP BY ALL"""

BEST_RUNS = """
    WITH runs AS (
        SELECT *, list_filter(metrics, lambda entry: entry.key = 'test_accuracy')[-1].value AS test_accuracy,
               list_filter(params, lambda entry: entry.key = 'n_estimators')[-1].value AS n_estimators,
               list_filter(params, lambda entry: entry.key = 'max_depth')[-1].value AS max_depth
        FROM training_runs WHERE status = 'FINISHED')
    SELECT experiment,
           CAST(row_number() OVER (PARTITION BY experiment ORDER BY test_accuracy DESC, start_time DESC, run_id)
                AS INTEGER) AS position,
           run_id, test_accuracy, n_estimators, max_depth,
           (SELECT max(version) FROM model_versions v WHERE v.run_id = runs.run_id) AS version
    FROM runs WHERE isfinite(test_accuracy) QUALIFY position <= 3"""

_PAIRS = f"""
    SELECT model_name, model_version, signal AS actual, prediction AS predicted,
           coalesce(signal IN {CLASSES} AND prediction IN {CLASSES}, false) AS kept
    FROM model_predictions p
    LEFT JOIN rsi_weekly w ON w.ticker = p.ticker AND week_start = CAST(prediction_date AS DATE)"""

_VALID_PAIRS = f"""
    pairs AS (SELECT * FROM ({_PAIRS}) WHERE kept),
    classes AS (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs)"""

PREDICTION_ACCURACY = f"""
    SELECT model_name, model_version, count(*) AS predictions, count(*) FILTER (kept) AS paired,
           count(*) FILTER (kept AND actual = predicted) AS correct, correct / nullif(paired, 0) AS accuracy
    FROM ({_PAIRS}) GROUP BY model_name, model_version"""

CONFUSION_MATRIX = f"""
    WITH {_VALID_PAIRS}
    SELECT model_name, model_version, truth.label AS actual, guess.label AS predicted,
           count(*) FILTER (pairs.actual = truth.label AND pairs.predicted = guess.label) AS pairs
    FROM pairs, classes truth, classes guess GROUP BY model_name, model_version, truth.label, guess.label"""

CLASSIFICATION_REPORT = f"""
    WITH {_VALID_PAIRS},
    counts AS (
        SELECT model_name, model_version, label, count(*) FILTER (actual = label AND predicted = label) AS correct,
               count(*) FILTER (predicted = label) AS guesses, count(*) FILTER (actual = label) AS support
        FROM pairs, classes GROUP BY ALL),
    scores AS (
        SELECT model_name, model_version, label, coalesce(correct / nullif(guesses, 0), 0) AS "precision",
               coalesce(correct / nullif(support, 0), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support
        FROM counts)
    SELECT * FROM scores
    UNION ALL
    SELECT model_name, model_version, 'macro avg', avg("precision"), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
    FROM scores GROUP BY model_name, model_version
    UNION ALL
    SELECT model_name, model_version, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
           weighted_avg(f1, support), CAST(sum(support) AS BIGINT)
    FROM scores GROUP BY model_name, model_version"""

UNPACKED_PREDICTIONS = f"""
    SELECT id, ticker, prediction_date, prediction,
           {json_number_sql("features", "'rsi'")} AS rsi,
           {json_number_sql("features", "'volume_ratio'")} AS volume_ratio,
           {json_number_sql("features", "'price_vs_ma10'")} AS price_vs_ma10,
           {json_number_sql("features", "'volatility'")} AS volatility,
           {json_number_sql("features", "'rsi_momentum'")} AS rsi_momentum,
           {json_number_sql("probabilities", "'BUY'")} AS prob_buy,
           {json_number_sql("probabilities", "'NEUTRAL'")} AS prob_neutral,
           {json_number_sql("probabilities", "'SELL'")} AS prob_sell,
           {max_json_number_sql("probabilities")} AS confidence
    FROM model_predictions"""

RECENT_PREDICTIONS = f"""
    SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position,
           id, ticker, prediction_date, prediction,
           CAST({to_decimal_sql(max_json_number_sql("probabilities"), "DECIMAL(18,4)")} AS DOUBLE) AS confidence
    FROM model_predictions QUALIFY position <= 10"""

SIGNALS_WITH_MODEL_CONFIDENCE = f"""
    WITH matched AS (
        SELECT s.id, s.ticker, signal_date, signal, p.id AS prediction_id, prediction,
               CAST(signal_date - CAST(prediction_date AS DATE) AS INTEGER) AS age_days, probabilities
        FROM trading_signals s
        LEFT JOIN model_predictions p ON p.ticker = s.ticker AND CAST(prediction_date AS DATE) <= signal_date
        QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY age_days, p.id DESC) = 1)
    SELECT * EXCLUDE (probabilities), {json_number_sql("probabilities", "signal")} AS model_confidence FROM matched"""

STALE_PREDICTIONS = f"""
    WITH newest AS (
        SELECT *, CAST(prediction_date AS DATE) AS week_start FROM model_predictions
        QUALIFY row_number() OVER (PARTITION BY ticker, week_start ORDER BY created_at DESC NULLS LAST, id DESC) = 1)
    SELECT ticker, week_start, newest.id AS prediction_id, prediction,
           {json_number_sql("features", "'rsi'")} AS logged_rsi, rsi, signal
    FROM newest JOIN rsi_weekly USING (ticker, week_start) WHERE updated_at > newest.created_at"""
