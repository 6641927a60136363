"""DuckDB reference queries for `queries.runs`."""

from cuvee.queries.common_sql import RUNS_WITH_AUC

LATEST_RUNS = f"""
SELECT DISTINCT ON (experiment_id, run_name) experiment_id, run_name, run_id, start_time, auc
FROM ({RUNS_WITH_AUC}) WHERE run_name IS NOT NULL ORDER BY start_time DESC, run_id
"""

BEST_RUNS = f"""
SELECT DISTINCT ON (experiment_id) experiment_id, run_id, parent_run_id, run_name, auc
FROM ({RUNS_WITH_AUC}) ORDER BY auc DESC NULLS LAST, start_time DESC, run_id
"""

SWEEP_SUMMARY = f"""
SELECT parent_run_id,
       (SELECT run_name FROM training_runs WHERE run_id = trials.parent_run_id) AS sweep_name,
       count(*) AS n_trials, count(*) FILTER (run_status = 'FINISHED') AS n_finished,
       count(auc) AS n_scored, min(auc) AS min_auc, quantile_cont(auc, 0.5) AS median_auc,
       max(auc) AS max_auc,
       first(run_id ORDER BY auc DESC, start_time DESC, run_id) FILTER (auc IS NOT NULL)
           AS best_run_id
FROM ({RUNS_WITH_AUC}) trials WHERE parent_run_id IS NOT NULL GROUP BY parent_run_id
"""

HYPERPARAMETER_EFFECTS = rf"""
WITH ranges (param, lo, hi) AS (
    VALUES ('max_depth', 4, 100), ('learning_rate', -3, 0), ('reg_alpha', -5, -1),
           ('reg_lambda', -6, -1), ('min_child_weight', -1, 3)),
settings AS (
    SELECT auc, param, try_cast(text AS DOUBLE) AS setting
    FROM (SELECT auc, unnest(map_keys(params)) AS param, unnest(map_values(params)) AS text
          FROM ({RUNS_WITH_AUC}) WHERE parent_run_id IS NOT NULL AND auc IS NOT NULL)
    WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
scaled AS (
    SELECT *, if(param = 'max_depth', setting, ln(setting)) AS x
    FROM settings JOIN ranges USING (param) WHERE setting > 0 AND isfinite(setting))
SELECT param, greatest(1, least(5, floor(5 * (x - lo) / (hi - lo)) + 1))::INT AS bin,
       count(*) AS n_trials, avg(auc) AS mean_auc, max(auc) AS max_auc
FROM scaled GROUP BY param, bin
"""

TUNING_GAIN = f"""
WITH runs AS (SELECT * FROM ({RUNS_WITH_AUC}) WHERE auc IS NOT NULL),
trials AS (
    SELECT *, row_number() OVER sweep AS trial_no, min(start_time) OVER sweep AS first_start
    FROM runs WHERE parent_run_id IS NOT NULL
    WINDOW sweep AS (PARTITION BY experiment_id, parent_run_id ORDER BY start_time, run_id)),
forests AS (
    SELECT DISTINCT ON (experiment_id, start_time) * FROM runs
    WHERE run_name = 'untuned_random_forest' ORDER BY run_id)
SELECT trials.experiment_id, trials.parent_run_id, max(trials.auc) AS best_auc,
       forests.run_id AS baseline_run_id, forests.auc AS baseline_auc,
       (min(trial_no) FILTER (trials.auc > forests.auc))::INT AS trials_to_beat
FROM trials ASOF LEFT JOIN forests
    ON trials.experiment_id = forests.experiment_id AND first_start >= forests.start_time
GROUP BY ALL
"""

EARLY_STOPPING_ROUNDS = """
WITH curve AS (
    SELECT run_id, round_no, min(val_loss) AS loss FROM round_losses WHERE isfinite(val_loss)
    GROUP BY run_id, round_no),
records AS (
    SELECT *, coalesce(loss < min(loss) OVER earlier, true) AS is_record FROM curve
    WINDOW earlier AS (PARTITION BY run_id ORDER BY round_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
waits AS (
    SELECT *, round_no::BIGINT - max(round_no) FILTER (is_record)
                                     OVER (PARTITION BY run_id ORDER BY round_no) AS waited
    FROM records),
stops AS (
    SELECT *, min(round_no) FILTER (waited >= 50) OVER (PARTITION BY run_id) AS stop_round,
           coalesce(round_no > stop_round, false) AS is_after
    FROM waits)
SELECT run_id, max(round_no) FILTER (is_record AND NOT is_after) AS best_round,
       min(loss) FILTER (NOT is_after) AS best_loss, stop_round,
       count(*) FILTER (is_after) AS n_after_stop
FROM stops GROUP BY run_id, stop_round
"""

REPAIRED_RUNS = """
WITH timed AS (
    SELECT *, max(start_time) OVER () AS clock, start_time >= clock - INTERVAL 24 HOUR AS is_recent
    FROM training_runs),
judged AS (
    SELECT *, run_status = 'RUNNING' AND NOT is_recent AND NOT EXISTS (
               FROM timed child WHERE child.is_recent AND child.parent_run_id = own.run_id
           ) AS abandoned
    FROM timed own)
SELECT run_id, parent_run_id, if(abandoned, 'KILLED', run_status) AS run_status,
       if(abandoned, coalesce(end_time, clock), end_time) AS end_time,
       coalesce(parent_run_id NOT IN (SELECT run_id FROM training_runs), false) AS orphaned
FROM judged
"""
