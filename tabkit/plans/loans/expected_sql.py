"""Expected results of the loan jobs, as DuckDB reference queries over views of the input tables."""

from tabkit.sources.tables import TABLE_SCHEMAS

_COLUMNS = list(TABLE_SCHEMAS["loan_applications"])
_CATEGORICAL_COLUMNS = [
    "gender",
    "married",
    "dependents",
    "education",
    "self_employed",
    "property_area",
]
_AMOUNT_COLUMNS = [
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    "loan_amount_term",
]
_NUMERIC_COLUMNS = [*_AMOUNT_COLUMNS, "credit_history"]
_FEATURES = [*_CATEGORICAL_COLUMNS, "credit_history", *_AMOUNT_COLUMNS]
_MODE_IMPUTED_TEXT_COLUMNS = ["gender", "married", "dependents", "self_employed"]
_INNER_BIN_EDGES = [
    (3000, 6000, 10000),
    (3000, 6000, 10000),
    (100, 200, 350),
    (180, 300, 360),
]

_NULL_TOKENS = "('', 'NA', 'null', 'NULL')"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _render_per_column(template: str, columns: list[str], separator: str = ", ") -> str:
    return separator.join(template.replace("@", name) for name in columns)


def _unpivot_sql(source: str, columns: list[str], id_columns_sql: str = "") -> str:
    """Build a subquery that unpivots `columns` into one row per input row and column."""
    select_template = (
        f"SELECT {id_columns_sql} '@' AS column_name, @ AS v FROM {source}"
    )
    return f"({_render_per_column(select_template, columns, ' UNION ALL ')})"


_NUMBER_EXPR = f"""CASE WHEN regexp_full_match(CAST(@ AS VARCHAR), ' *{_DECIMAL_PATTERN} *')
    AND isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END"""

_CAST_CLAUSE = f"""REPLACE (
    {_render_per_column(f"CASE WHEN @ NOT IN {_NULL_TOKENS} THEN @ END AS @", [*_CATEGORICAL_COLUMNS, "loan_status"])},
    {_render_per_column(f"{_NUMBER_EXPR} AS @", _NUMERIC_COLUMNS)})"""

_BIN_EXPRS = [
    f"CASE WHEN {name} >= 0 THEN {' + '.join(f'({name} >= {edge})::INT' for edge in edges)} END"
    for name, edges in zip(_AMOUNT_COLUMNS, _INNER_BIN_EDGES)
]

_TYPED_CTE = f"typed AS (SELECT * {_CAST_CLAUSE} FROM loan_applications)"

LINES_CTE = f"""
parsed AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{12}}') THEN list_transform(
            regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields
    FROM loan_csv_lines WHERE line_no > 1),
raw_lines AS (
    SELECT file_name, line_no,
        CASE WHEN fields IS NULL THEN 'malformed'
             WHEN fields[1] IN {_NULL_TOKENS} THEN 'no_id' ELSE 'accepted' END AS outcome,
        {", ".join(f"fields[{i + 1}] AS {name}" for i, name in enumerate(_COLUMNS))}
    FROM parsed),
line_fields AS (
    SELECT file_name, unnest(range(1, 14))::INT AS column_no, unnest({_COLUMNS}) AS column_name,
        unnest(fields) AS field
    FROM parsed WHERE fields IS NOT NULL),
accepted AS (
    SELECT * {_CAST_CLAUSE},
        {_render_per_column(f"(@ NOT IN {_NULL_TOKENS} AND {_NUMBER_EXPR} IS NULL)::INT", _NUMERIC_COLUMNS, " + ")} AS n_bad_numbers
    FROM raw_lines WHERE outcome = 'accepted')"""

_MODE_EXPR = "(SELECT @ FROM typed WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
_MEDIAN_EXPR = (
    "(SELECT list(@ ORDER BY @)[(count(*) + 1) // 2] FROM typed WHERE @ IS NOT NULL)"
)

_IMPUTE_CLAUSE = f"""REPLACE (
    {_render_per_column(f"coalesce(@, {_MODE_EXPR}) AS @", [*_MODE_IMPUTED_TEXT_COLUMNS, "credit_history"])},
    {_render_per_column(f"coalesce(@, {_MEDIAN_EXPR}) AS @", _AMOUNT_COLUMNS)})"""

_FILLED_CTE = f"{_TYPED_CTE}, filled AS (SELECT * {_IMPUTE_CLAUSE} FROM typed)"

_CATEGORY_DICTIONARY_CTE = f"""{_FILLED_CTE},
text_cells AS {_unpivot_sql("filled", [*_CATEGORICAL_COLUMNS, "loan_status"])},
learned AS (
    SELECT column_name, v AS category, count(*) AS n_rows,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) - 1)::INT
            AS category_index
    FROM text_cells WHERE v IS NOT NULL GROUP BY column_name, v)"""

_KNOWN_INDEX_EXPR = (
    "(SELECT category_index FROM learned WHERE column_name = '@' AND category = @)"
)
_INDEX_EXPR = f"coalesce({_KNOWN_INDEX_EXPR}, (SELECT count(*) FROM learned WHERE column_name = '@'))"

_VECTOR_EXPR = f"""CASE WHEN {_render_per_column("@ >= 0", _NUMERIC_COLUMNS, " AND ")}
    THEN [{_render_per_column(_INDEX_EXPR, _CATEGORICAL_COLUMNS)}, credit_history, {", ".join(_BIN_EXPRS)}]::DOUBLE[] END"""

_VECTORS_CTE = f"""{_CATEGORY_DICTIONARY_CTE},
vectors AS (
    SELECT * FROM (
        SELECT loan_id, loan_status, {_render_per_column(_KNOWN_INDEX_EXPR, ["loan_status"])} AS label,
            {_VECTOR_EXPR} AS features
        FROM filled WHERE loan_status IN ('Y', 'N'))
    WHERE features IS NOT NULL)"""

_CONTINGENCY_CTE = f"""{_VECTORS_CTE},
crossed AS (
    SELECT feature_no, feature_value,
        count(*) FILTER (loan_status = 'Y') AS n_approved,
        count(*) FILTER (loan_status = 'N') AS n_refused,
        count(*) * (SELECT avg((loan_status = 'Y')::INT) FROM vectors) AS expected_approved,
        count(*) * (SELECT avg((loan_status = 'N')::INT) FROM vectors) AS expected_refused
    FROM (SELECT loan_status, unnest(range(11))::INT AS feature_no,
              unnest(features) AS feature_value FROM vectors)
    GROUP BY feature_no, feature_value)"""

# The chi-square p-value is 1 - P(a, x) for a = dof / 2 and x = statistic / 2, with P computed from
# the power series of the incomplete gamma function. Very large statistics short-circuit to 0.
_CHI_SQUARE_CTE = f"""{_CONTINGENCY_CTE},
freedom AS (
    SELECT feature_no, (greatest(count(feature_value) - 1, 0)
            * greatest((SELECT count(DISTINCT loan_status) FROM vectors) - 1, 0))::INT AS dof,
        sum(pow(n_approved - expected_approved, 2) / expected_approved
            + pow(n_refused - expected_refused, 2) / expected_refused) AS total
    FROM (SELECT unnest(range(11))::INT AS feature_no) LEFT JOIN crossed USING (feature_no)
    GROUP BY feature_no),
tails AS (
    SELECT feature_no, dof, CASE WHEN dof = 0 THEN 0 ELSE total END AS statistic,
        CASE WHEN statistic = 0 THEN 1 WHEN statistic > 2 * dof + 200 THEN 0
        ELSE 1 - list_sum(list_transform(range(2 * dof + 500), lambda k:
            exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))))
        END AS tail
    FROM freedom),
tested AS (
    SELECT *, row_number() OVER (ORDER BY p_value, statistic DESC, feature_no)::INT AS place
    FROM (SELECT feature_no, {_FEATURES}[feature_no + 1] AS feature_name, statistic, dof,
              CASE WHEN tail < 1e-9 THEN 0 ELSE tail END AS p_value FROM tails))"""

_FENCES_CTE = f"""{_FILLED_CTE},
amounts AS {_unpivot_sql("filled", _AMOUNT_COLUMNS, "loan_id,")},
fences AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
    FROM (SELECT column_name, list(v ORDER BY v)[(count(v) + 3) // 4] AS q1,
              list(v ORDER BY v)[(3 * count(v) + 3) // 4] AS q3
          FROM (SELECT unnest({_AMOUNT_COLUMNS}) AS column_name) LEFT JOIN amounts USING (column_name)
          GROUP BY column_name))"""

_DECISIONS_CTE = """decided AS (
    SELECT * FROM (SELECT DISTINCT * FROM loan_predictions)
    JOIN (SELECT DISTINCT loan_id, loan_status FROM loan_applications) USING (loan_id)
    WHERE loan_status IN ('Y', 'N'))"""

_PROFILE_TEMPLATE = f"""
    SELECT '@' AS column_name,
        replace(lower(typeof(any_value(@))), 'varchar', 'string') AS data_type,
        count(*) AS n_rows, count(*) - count(@) AS n_null,
        count(*) FILTER (@::VARCHAR IN {_NULL_TOKENS}) AS n_text_null,
        count(*) FILTER ('@' IN {tuple(_NUMERIC_COLUMNS)} AND @::VARCHAR NOT IN {_NULL_TOKENS}
            AND {_NUMBER_EXPR} IS NULL) AS n_bad_number
    FROM loan_applications"""

LOAN_NULL_PROFILE = f"""
SELECT *, n_null + n_text_null + n_bad_number AS n_missing
FROM ({_render_per_column(_PROFILE_TEMPLATE, _COLUMNS, " UNION ALL ")})"""

LOAN_VALUE_COUNTS = f"""
SELECT column_name, v AS cell_value, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) AS place
FROM {_unpivot_sql("loan_applications", [*_CATEGORICAL_COLUMNS, *_NUMERIC_COLUMNS[2:], "loan_status"])}
WHERE v NOT IN {_NULL_TOKENS} GROUP BY column_name, v"""

LOAN_FILL_VALUES = f"""
WITH {_TYPED_CTE},
fills(column_name, fill_method, fill_text, fill_number, n_missing) AS (
    {_render_per_column(f"SELECT '@', 'mode', {_MODE_EXPR}, NULL::DOUBLE, count(*) - count(@) FROM typed UNION ALL ",
           _MODE_IMPUTED_TEXT_COLUMNS, "")}
    {_render_per_column(f"SELECT '@', 'mode', NULL, {_MODE_EXPR}, count(*) - count(@) FROM typed", _NUMERIC_COLUMNS[4:])}
    {_render_per_column(f" UNION ALL SELECT '@', 'median', NULL, {_MEDIAN_EXPR}, count(*) - count(@) FROM typed",
           _AMOUNT_COLUMNS, "")})
SELECT * FROM fills"""

LOAN_IMPUTE = f"WITH {_FILLED_CTE} SELECT * FROM filled"

LOAN_OUTLIER_REPORT = f"""
WITH {_FENCES_CTE}
SELECT *, (SELECT count(*) FROM amounts WHERE amounts.column_name = fences.column_name
               AND v NOT BETWEEN lower_bound AND upper_bound) AS n_outliers
FROM fences"""

LOAN_OUTLIER_ROWS = f"""
WITH {_FENCES_CTE}
SELECT DISTINCT loan_id, column_name, v AS amount,
    CASE WHEN v > upper_bound THEN 'high' ELSE 'low' END AS side,
    CASE WHEN v > upper_bound THEN upper_bound ELSE lower_bound END AS fence
FROM amounts JOIN fences USING (column_name) WHERE v NOT BETWEEN lower_bound AND upper_bound"""

LOAN_BINS = f"""
WITH {_TYPED_CTE}
SELECT loan_id, {", ".join(f"{bin_expr} AS {name}_bin" for bin_expr, name in zip(_BIN_EXPRS, _AMOUNT_COLUMNS))},
    coalesce({_render_per_column("@ < 0", _AMOUNT_COLUMNS, " OR ")}, false) AS has_negative
FROM typed"""

LOAN_CATEGORY_INDEX = f"""
WITH {_CATEGORY_DICTIONARY_CTE}
SELECT column_name, category_index, category, n_rows FROM learned
{_render_per_column(" UNION ALL SELECT '@', count(DISTINCT @)::INT, NULL, count(*) - count(@) FROM filled",
       _CATEGORICAL_COLUMNS, "")}"""

LOAN_FEATURE_VECTORS = f"WITH {_VECTORS_CTE} SELECT * FROM vectors"

LOAN_APPROVAL_BY_FEATURE = f"""
WITH {_CONTINGENCY_CTE}
SELECT feature_no, {_FEATURES}[feature_no + 1] AS feature_name, feature_value, n_approved,
    n_refused, n_approved / (n_approved + n_refused) AS approval_rate, expected_approved
FROM crossed"""

LOAN_CHI_SQUARE = f"WITH {_CHI_SQUARE_CTE} SELECT *, place <= 8 AS selected FROM tested"

LOAN_SELECTED_VECTORS = f"""
WITH {_CHI_SQUARE_CTE}
SELECT loan_id, loan_status, label, feature_nos,
    list_transform(feature_nos, lambda n: features[n + 1]) AS features
FROM (SELECT *, (SELECT list(feature_no ORDER BY feature_no) FROM tested WHERE place <= 8)
          AS feature_nos FROM vectors)"""

LOAN_ENCODE_DELIVERIES = f"""
WITH {_CATEGORY_DICTIONARY_CTE}, {LINES_CTE}
SELECT file_name, line_no, loan_id, {_VECTOR_EXPR} AS features,
    {_render_per_column(f"({_KNOWN_INDEX_EXPR} IS NULL)::INT", _CATEGORICAL_COLUMNS, " + ")} AS n_unknown
FROM (SELECT * {_IMPUTE_CLAUSE} FROM accepted)"""

LOAN_CSV_INGEST = f"""
WITH {LINES_CTE}
SELECT * EXCLUDE (line_no) FROM accepted
UNION ALL BY NAME
SELECT file_name, outcome, 0 AS n_bad_numbers FROM raw_lines WHERE outcome <> 'accepted'"""

LOAN_CSV_INFER_SCHEMA = f"""
WITH {LINES_CTE}
SELECT file_name, column_no, column_name,
    CASE WHEN bool_and(regexp_full_match(nullif(field, ''), '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(nullif(field, ''), '{_DECIMAL_PATTERN}')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(*) AS n_rows, count(*) FILTER (field = '') AS n_empty
FROM line_fields GROUP BY file_name, column_no, column_name"""

LOAN_DELIVERY_UPSERT = f"""
WITH {_TYPED_CTE}, {LINES_CTE}
SELECT DISTINCT *, 'kept' AS change_kind, NULL::VARCHAR AS source_file
FROM typed WHERE loan_id NOT IN (SELECT loan_id FROM accepted)
UNION ALL
SELECT {", ".join(_COLUMNS)},
    CASE WHEN loan_id IN (SELECT loan_id FROM typed) THEN 'replaced' ELSE 'added' END, file_name
FROM accepted
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY file_name DESC, line_no DESC) = 1"""

LOAN_ACCURACY_REPORT = f"""
WITH {_DECISIONS_CTE},
counted AS (
    SELECT model_name, count(*) AS n_judged,
        count(*) FILTER (predicted_status = loan_status) AS n_correct,
        n_correct / n_judged AS accuracy,
        (n_correct * 10000000 // n_judged + 5) // 10 AS millionths
    FROM decided GROUP BY model_name),
placed AS (
    SELECT *, row_number() OVER (ORDER BY accuracy DESC, model_name)::INT AS place FROM counted)
SELECT * EXCLUDE (millionths),
    printf('%d. %s Accuracy : %d.%04d%%', place, model_name, millionths // 10000,
        millionths % 10000) AS report_line
FROM placed"""

LOAN_CONFUSION_COUNTS = f"""
WITH {_DECISIONS_CTE}
SELECT model_name,
    count(*) FILTER (predicted_status = 'Y' AND loan_status = 'Y') AS true_approved,
    count(*) FILTER (predicted_status = 'Y' AND loan_status = 'N') AS false_approved,
    count(*) FILTER (predicted_status = 'N' AND loan_status = 'N') AS true_refused,
    count(*) FILTER (predicted_status = 'N' AND loan_status = 'Y') AS false_refused,
    count(*) - true_approved - false_approved - true_refused - false_refused AS n_other,
    true_approved / nullif(true_approved + false_approved, 0) AS approval_precision,
    true_approved / nullif(true_approved + false_refused, 0) AS approval_recall
FROM decided GROUP BY model_name"""
