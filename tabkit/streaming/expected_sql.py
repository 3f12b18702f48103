"""DuckDB reference queries for each streaming job's expected output once all input is processed."""

from tabkit.plans.images.expected_sql import PREDICTED_CLASS, INPUTS_CTE, WIDE_SCORES
from tabkit.plans.loans.expected_sql import LINES_CTE
from tabkit.plans.prices.expected_sql import MATCHED_FORECASTS_CTE, SERIES_CTE
from tabkit.plans.runs.expected_sql import EPOCH_METRICS_CTE, EARLY_STOP_CTE

STREAM_LOAN_PROFILE = f"""
WITH {LINES_CTE}
SELECT file_name, column_name, count(*) AS n_rows, count(*) FILTER (field = '') AS n_empty,
    count(*) FILTER (field IN ('NA', 'null', 'NULL')) AS n_text_null,
    (n_empty + n_text_null) / n_rows AS missing_share
FROM line_fields GROUP BY file_name, column_name"""

STREAM_PRICE_LATEST_WINDOW = f"""
WITH {SERIES_CTE}
SELECT ticker, min(trade_date) AS history_from, max(trade_date) AS last_date,
    list(close_price ORDER BY trade_date) AS history, count(*) = 30 AS is_ready
FROM (SELECT * FROM series
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 30)
GROUP BY ticker"""

STREAM_FORECAST_ERROR = f"""
WITH {MATCHED_FORECASTS_CTE}
SELECT model_name, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_forecasts,
    sqrt(avg(pow(forecast_error, 2))) AS rmse
FROM matched_forecasts GROUP BY ALL"""

STREAM_IMAGE_SCORING = f"""
WITH {INPUTS_CTE}
SELECT image_id, fault IS NULL AS is_valid, predicted_class, class_name AS predicted_name,
    exp(list_max(x)) / list_sum(list_transform(x, lambda s: exp(s))) AS confidence
FROM checked
LEFT JOIN (SELECT *, {PREDICTED_CLASS} AS predicted_class FROM {WIDE_SCORES}) USING (image_id)
LEFT JOIN garment_classes named ON named.class_no = predicted_class"""

STREAM_EPOCH_METRICS = f"WITH {EPOCH_METRICS_CTE} SELECT * FROM rolled_up"

STREAM_EARLY_STOP = f"WITH {EARLY_STOP_CTE} SELECT run_id, last_epoch, stop_epoch, best_epoch FROM stops"
