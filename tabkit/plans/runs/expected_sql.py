"""Expected results of the training-run jobs, as DuckDB SQL over views of the input tables."""

_BATCHES_CTE = """
batches AS (
    SELECT DISTINCT run_id, epoch, phase, batch_no, batch_rows, n_correct,
        CASE WHEN isfinite(loss) THEN loss::DOUBLE END AS loss
    FROM batch_log)"""

EPOCH_METRICS_CTE = f"""{_BATCHES_CTE},
rolled_up AS (
    SELECT run_id, epoch, count(*) AS n_batches, avg(loss) FILTER (phase = 'train') AS train_loss,
        sum(loss * batch_rows) FILTER (phase = 'val')
            / nullif(sum(batch_rows) FILTER (phase = 'val' AND loss IS NOT NULL), 0) AS val_loss,
        100 * sum(n_correct) FILTER (phase = 'val')
            / nullif(sum(batch_rows) FILTER (phase = 'val' AND n_correct IS NOT NULL), 0) AS val_acc
    FROM batches GROUP BY run_id, epoch)"""

_EPOCHS_CTE = """
epochs AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1)"""

_PROGRESS_CTE = f"""{_EPOCHS_CTE},
marked AS (
    SELECT run_id, epoch, val_loss,
        val_loss < least(min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'::DOUBLE) AS improved
    FROM epochs WHERE val_loss IS NOT NULL),
streaks AS (
    SELECT *, count(*) FILTER (improved) OVER so_far AS streak,
        min(val_loss) FILTER (improved) OVER so_far AS best_val_loss
    FROM marked WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)),
progress AS (
    SELECT *, (count(*) FILTER (NOT improved)
        OVER (PARTITION BY run_id, streak ORDER BY epoch))::INT AS bad_epochs
    FROM streaks)"""

EARLY_STOP_CTE = f"""{_PROGRESS_CTE},
stops AS (
    SELECT run_id, max(epoch) AS last_epoch, stop_epoch,
        max(epoch) FILTER (improved AND epoch <= coalesce(stop_epoch, epoch)) AS best_epoch,
        min(val_loss) FILTER (improved AND epoch <= coalesce(stop_epoch, epoch)) AS best_val_loss,
        count(*) FILTER (epoch > stop_epoch) AS epochs_saved
    FROM (SELECT *, min(epoch) FILTER (bad_epochs = 15) OVER (PARTITION BY run_id) AS stop_epoch
          FROM progress)
    GROUP BY run_id, stop_epoch)"""

_EVALUATED_LOGITS_CTE = """
scores AS (
    SELECT *, len(x) = 10 AND len(list_filter(x, lambda s: isfinite(s))) = 10 AS usable
    FROM (SELECT DISTINCT run_id, image_id, logits::DOUBLE[] AS x FROM image_logits)),
graded AS (
    SELECT run_id, image_id, (list_position(x, list_max(x)) - 1)::INT AS predicted_class, class_no,
        predicted_class = class_no AS is_correct, image_set,
        ln(list_sum(list_transform(x, lambda s: exp(s - list_max(x)))))
            + (list_max(x) - x[class_no + 1]) AS loss
    FROM scores
    LEFT JOIN (SELECT * FROM garment_images WHERE class_no BETWEEN 0 AND 9) USING (image_id)
    WHERE usable),
tested AS (SELECT * FROM graded WHERE image_set = 'test'),
run_metrics AS (
    SELECT run_id, count(loss) AS n_test, count(*) - count(loss) AS n_skipped,
        avg(loss) AS test_loss, 100 * avg(is_correct::INT) AS test_accuracy
    FROM scores LEFT JOIN tested USING (run_id, image_id) GROUP BY run_id)"""


def _format_number_sql(expr: str, decimals: int, unit: str = "") -> str:
    return f"""CASE WHEN {expr} IS NULL THEN 'n/a' WHEN isnan({expr}) THEN 'nan'
        WHEN isinf({expr}) THEN {expr}::VARCHAR
        ELSE {expr}::VARCHAR::DECIMAL(38, 20)::DECIMAL(38, {decimals}) || '{unit}' END"""


EPOCH_MEAN_BATCH_LOSS = f"""
WITH {_BATCHES_CTE}
SELECT run_id, epoch, count(loss) AS n_batches, count(*) - count(loss) AS n_bad,
    avg(loss) AS train_loss
FROM batches WHERE phase = 'train' GROUP BY run_id, epoch"""

EPOCH_WEIGHTED_METRICS = f"""
WITH {_BATCHES_CTE}
SELECT run_id, epoch, phase, sum(batch_rows)::BIGINT AS n_samples,
    sum(loss * batch_rows) / nullif(sum(batch_rows) FILTER (loss IS NOT NULL), 0) AS mean_loss,
    100 * sum(n_correct) / nullif(sum(batch_rows) FILTER (n_correct IS NOT NULL), 0) AS accuracy
FROM batches GROUP BY run_id, epoch, phase"""

RUN_BEST_EPOCH = f"""
WITH {_EPOCHS_CTE}
SELECT run_id, n_epochs, epoch AS best_epoch, val_loss AS best_val_loss, train_loss, val_acc
FROM (SELECT run_id, count(*) AS n_epochs FROM epochs GROUP BY run_id)
LEFT JOIN (SELECT * FROM epochs WHERE val_loss < 'inf'::DOUBLE
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch) = 1)
USING (run_id)"""

RUN_OVERVIEW = f"""
WITH {_EPOCHS_CTE}, {EPOCH_METRICS_CTE},
all_epochs AS (
    SELECT * FROM epochs
    UNION ALL BY NAME SELECT * FROM rolled_up ANTI JOIN epochs USING (run_id, epoch))
SELECT run_id, net_name,
    CASE WHEN reached < max_epochs THEN 'cut_short' WHEN n > 0 THEN 'finished' ELSE 'no_log' END
        AS status,
    coalesce(n, 0) AS n_epochs, epoch AS best_epoch, val_loss AS best_val_loss, train_loss, val_acc
FROM training_runs
LEFT JOIN (SELECT run_id, count(*) AS n, max(epoch) AS reached FROM all_epochs GROUP BY run_id)
USING (run_id)
LEFT JOIN (SELECT * FROM all_epochs WHERE val_loss < 'inf'::DOUBLE
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch) = 1)
USING (run_id)"""

RUN_BEST_SO_FAR = f"""
WITH {_PROGRESS_CTE} SELECT run_id, epoch, improved, best_val_loss, bad_epochs FROM progress"""

RUN_EARLY_STOP = f"WITH {EARLY_STOP_CTE} SELECT * EXCLUDE (last_epoch) FROM stops"

RUN_LOSS_CURVES = f"""
WITH {_EPOCHS_CTE}
SELECT run_id, epoch, curve, curve_value, (epoch - 1) % stride = 0 AS is_tick
FROM (SELECT *, unnest(['train_loss', 'val_loss', 'val_acc']) AS curve,
          unnest([train_loss, val_loss, val_acc]) AS curve_value
      FROM (SELECT *, greatest(1, count(*) OVER (PARTITION BY run_id) // 10) AS stride FROM epochs))
WHERE isfinite(curve_value)"""

RUN_PROGRESS_LINES = f"""
WITH {_EPOCHS_CTE}
SELECT run_id, epoch, printf('Epoch [%d/%d] - Train Loss: %s | Val Loss: %s',
    epoch, max_epochs, {_format_number_sql("train_loss", 6)}, {_format_number_sql("val_loss", 6)}) AS progress_line
FROM epochs JOIN training_runs USING (run_id) WHERE epoch = 1 OR epoch % 10 = 0"""

RUN_EPOCH_LINES = f"""
WITH {_EPOCHS_CTE}
SELECT run_id, epoch, printf('Epoch [%02d/%d] | Train Loss: %s | Val Loss: %s | Val Acc: %s',
    epoch, max_epochs, {_format_number_sql("train_loss", 4)}, {_format_number_sql("val_loss", 4)},
    {_format_number_sql("val_acc", 2, "%")}) AS epoch_line
FROM epochs JOIN training_runs USING (run_id)"""

RUN_CONFIG_COMPARISON = f"""
WITH {_EPOCHS_CTE}
SELECT net_name,
    row_number() OVER (PARTITION BY net_name ORDER BY lowest_loss, best_run_id)::INT AS place,
    * EXCLUDE (net_name)
FROM (SELECT net_name, hidden_sizes, learning_rate, dropout, count(*) AS n_runs,
          avg(best) AS mean_best_loss, min(best) AS lowest_loss,
          first(run_id ORDER BY best, run_id) AS best_run_id
      FROM (SELECT run_id, min(val_loss) AS best FROM epochs WHERE isfinite(val_loss) GROUP BY ALL)
      JOIN training_runs USING (run_id) GROUP BY ALL)"""

LOGIT_PREDICTIONS = f"""
WITH {_EVALUATED_LOGITS_CTE}
SELECT run_id, image_id, predicted_class, class_no, is_correct,
    CASE WHEN loss < 0.000001 THEN 0 ELSE loss END AS loss
FROM graded"""

LOGIT_RUN_METRICS = f"WITH {_EVALUATED_LOGITS_CTE} SELECT * FROM run_metrics"

LOGIT_CONFUSION = f"""
WITH {_EVALUATED_LOGITS_CTE}
SELECT run_id, t.class_name AS true_name, p.class_name AS predicted_name, count(*) AS n_images,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, t.class_name) AS share
FROM tested JOIN garment_classes t ON t.class_no = tested.class_no
JOIN garment_classes p ON p.class_no = predicted_class
GROUP BY run_id, t.class_name, p.class_name"""

RUN_CHECKPOINT_RECORD = f"""
WITH {_EPOCHS_CTE}, {_EVALUATED_LOGITS_CTE}
SELECT run_id, last_epoch, last_loss, train_losses, n_test, test_accuracy AS accuracy
FROM (SELECT run_id, max(epoch) AS last_epoch,
          last(CASE WHEN isfinite(train_loss) THEN train_loss END ORDER BY epoch) AS last_loss,
          list_filter(list(train_loss ORDER BY epoch), lambda v: isfinite(v)) AS train_losses
      FROM epochs GROUP BY run_id)
JOIN run_metrics USING (run_id)"""
