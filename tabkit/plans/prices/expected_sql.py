"""Expected results of the price jobs, as DuckDB SQL queries over views of the input tables."""

SERIES_CTE = """
series AS (
    SELECT ticker, trade_date, close_price, fetched_at,
        CASE WHEN year(trade_date) <= 2021 THEN 'train'
             WHEN year(trade_date) <= 2023 THEN 'val' ELSE 'test' END AS segment
    FROM price_bars WHERE year(trade_date) >= 2015 AND isfinite(close_price)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1)"""

_SCALED_CTE = f"""{SERIES_CTE},
scaling AS (
    SELECT ticker, count(*) AS n_days, min(close_price) AS min_close, max(close_price) AS max_close,
        coalesce(nullif(max_close - min_close, 0), 1) AS close_range
    FROM series WHERE segment = 'train' GROUP BY ticker),
scaled AS (
    SELECT *, (close_price - min_close) / close_range AS scaled_close
    FROM series JOIN scaling USING (ticker))"""

MATCHED_FORECASTS_CTE = f"""{_SCALED_CTE},
matched_forecasts AS (
    SELECT ticker, trade_date, model_name, segment, close_price AS actual_close,
        scaled_forecast * close_range + min_close AS predicted_close,
        predicted_close - actual_close AS forecast_error, close_range
    FROM (SELECT DISTINCT * FROM price_forecasts WHERE isfinite(scaled_forecast))
    JOIN scaled USING (ticker, trade_date))"""

_TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY trade_date"
_LOOKBACK_FRAME = "ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING"

PRICE_HISTORY_LOAD = f"WITH {SERIES_CTE} SELECT * FROM series"

PRICE_MINMAX_FIT = f"WITH {_SCALED_CTE} SELECT * FROM scaling"

PRICE_SCALED_SERIES = f"""
WITH {_SCALED_CTE}
SELECT ticker, trade_date, segment, close_price, scaled_close,
    close_price < min_close OR close_price > max_close AS out_of_range
FROM scaled"""

PRICE_SPLIT_SUMMARY = f"""
WITH {SERIES_CTE}
SELECT ticker, segment, count(trade_date) AS n_days,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(*) FILTER (day_no > 30) AS n_samples, n_samples = n_days AS is_complete
FROM (SELECT DISTINCT ticker, unnest(['train', 'val', 'test']) AS segment FROM price_bars)
LEFT JOIN (SELECT *, row_number() OVER ({_TICKER_DATE_WINDOW}) AS day_no FROM series) USING (ticker, segment)
GROUP BY ticker, segment"""

PRICE_TRAIN_TAIL = f"""
WITH {SERIES_CTE}
SELECT ticker, trade_date, close_price, row_number() OVER ({_TICKER_DATE_WINDOW} DESC)::INT AS steps_back
FROM series WHERE segment = 'train' QUALIFY steps_back <= 30"""

PRICE_SLIDING_WINDOWS = f"""
WITH {SERIES_CTE}
SELECT ticker, trade_date, min(trade_date) OVER past AS history_from,
    list(close_price) OVER past AS history, close_price AS target
FROM series WINDOW past AS ({_TICKER_DATE_WINDOW} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY len(history) = 60"""

PRICE_TRAINING_SAMPLES = f"""
WITH {_SCALED_CTE}
SELECT ticker, trade_date, segment,
    list(scaled_close) OVER ({_TICKER_DATE_WINDOW} {_LOOKBACK_FRAME}) AS history, scaled_close AS target
FROM scaled QUALIFY len(history) = 30"""

PRICE_TRAIN_CONTEXT_SAMPLES = f"""
WITH {_SCALED_CTE},
context AS (
    SELECT * FROM scaled WHERE segment = 'train' QUALIFY row_number() OVER ({_TICKER_DATE_WINDOW} DESC) <= 30),
sequences AS (
    SELECT *, unnest(['val', 'test']) AS serves FROM context
    UNION ALL SELECT *, segment FROM scaled WHERE segment <> 'train')
SELECT ticker, trade_date, segment, list([scaled_close]) OVER past AS history,
    scaled_close AS target, (count(*) FILTER (segment = 'train') OVER past)::INT AS n_context
FROM sequences WINDOW past AS (PARTITION BY ticker, serves ORDER BY trade_date {_LOOKBACK_FRAME})
QUALIFY segment <> 'train' AND len(history) = 30"""

PRICE_SNAPSHOT_WINDOWS = f"""
SELECT ticker, trade_date, fetched_at,
    list(target) OVER ({_TICKER_DATE_WINDOW}, fetched_at {_LOOKBACK_FRAME}) AS history, target
FROM (SELECT ticker, trade_date, fetched_at, max(close_price) AS target
      FROM price_bars WHERE isfinite(close_price) GROUP BY ALL)
QUALIFY len(history) = 30"""

PRICE_STORE_UPSERT = """
WITH delivered AS (
    SELECT ticker, trade_date, year(fetched_at)::INT AS fetch_year,
        first(close_price ORDER BY fetched_at DESC, close_price DESC) AS new_close
    FROM price_bars WHERE year(trade_date) >= 2015 AND isfinite(close_price) GROUP BY ALL),
compared AS (
    SELECT *, lag(new_close) OVER (PARTITION BY ticker, trade_date ORDER BY fetch_year) AS old_close
    FROM delivered)
SELECT *, sum(n_inserted) OVER (PARTITION BY ticker ORDER BY fetch_year)::BIGINT AS n_stored
FROM (SELECT ticker, fetch_year, count(*) FILTER (old_close IS NULL) AS n_inserted,
          count(*) FILTER (old_close <> new_close) AS n_updated,
          count(*) FILTER (old_close = new_close) AS n_unchanged
      FROM compared GROUP BY ticker, fetch_year)"""

PRICE_NAIVE_RMSE = f"""
WITH {_SCALED_CTE}
SELECT ticker, segment, count(*) AS n_samples, sqrt(avg(miss * miss)) AS rmse,
    avg(scaled_miss * scaled_miss) AS scaled_mse
FROM (SELECT *, close_price - lag(close_price) OVER ({_TICKER_DATE_WINDOW}) AS miss,
          scaled_close - lag(scaled_close) OVER ({_TICKER_DATE_WINDOW}) AS scaled_miss
      FROM scaled QUALIFY row_number() OVER ({_TICKER_DATE_WINDOW}) > 30)
GROUP BY ticker, segment"""

FORECAST_VS_ACTUAL = f"WITH {MATCHED_FORECASTS_CTE} SELECT * EXCLUDE (close_range) FROM matched_forecasts"

FORECAST_RMSE = f"""
WITH {MATCHED_FORECASTS_CTE}
SELECT ticker, model_name, segment, count(*) AS n_forecasts,
    sqrt(avg(pow(forecast_error, 2))) AS rmse, pow(rmse / min(close_range), 2) AS scaled_mse
FROM matched_forecasts GROUP BY ticker, model_name, segment"""

FORECAST_VS_NAIVE = f"""
WITH {MATCHED_FORECASTS_CTE}
SELECT ticker, model_name, segment, count(*) AS n_forecasts,
    sqrt(avg(pow(forecast_error, 2))) AS rmse, sqrt(avg(pow(step, 2))) AS naive_rmse,
    1 - rmse / nullif(naive_rmse, 0) AS skill
FROM matched_forecasts
JOIN (SELECT ticker, trade_date, close_price - lag(close_price) OVER ({_TICKER_DATE_WINDOW}) AS step
      FROM series) USING (ticker, trade_date)
WHERE step IS NOT NULL GROUP BY ticker, model_name, segment"""

FORECAST_BEST_MODEL = f"""
WITH {MATCHED_FORECASTS_CTE}
SELECT ticker, model_name, count(*) OVER (PARTITION BY ticker) AS n_models,
    val_rmse, n_test, test_rmse
FROM (SELECT ticker, model_name, count(*) FILTER (segment = 'test') AS n_test,
          sqrt(avg(pow(forecast_error, 2) ORDER BY trade_date) FILTER (segment = 'val'))
              AS val_rmse,
          sqrt(avg(pow(forecast_error, 2)) FILTER (segment = 'test')) AS test_rmse
      FROM matched_forecasts GROUP BY ticker, model_name)
WHERE val_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY val_rmse, model_name) = 1"""
