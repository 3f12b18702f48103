"""Expected results of the image jobs, as plain DuckDB SQL over views of the input tables."""

_CHECKED_CTE = """
checked AS (
    SELECT *, CASE
        WHEN pixels IS NULL THEN 'no_pixels'
        WHEN len(pixels) <> 28 OR len(list_filter(pixels, lambda r: len(r) = 28)) <> 28
            THEN 'bad_shape'
        WHEN len(list_filter(flatten(pixels), lambda p: p BETWEEN 0 AND 255)) <> 784
            THEN 'bad_pixel' END AS fault
    FROM garment_images)"""

INPUTS_CTE = f"""{_CHECKED_CTE},
inputs AS (
    SELECT image_id, list_transform(flatten(pixels), lambda p: (p::DOUBLE / 255 - 0.5) / 0.5) AS x
    FROM checked WHERE fault IS NULL)"""


def _tensor_entry_sql(net_name: str, tensor_name: str) -> str:
    """Build SQL that selects the entry of a 1-D tensor for unit `row_no`."""
    predicate = f"net_name = '{net_name}' AND tensor_name = '{tensor_name}'"
    return f"(SELECT weights::DOUBLE[] FROM net_weights WHERE {predicate})[row_no + 1]"


def _layer_sql(source: str, net_name: str, layer: str, activation: str = "a") -> str:
    """Build SQL for a dense layer's (image_id, x); `activation` transforms each weighted sum `a`."""
    return f"""(
    SELECT image_id, list({activation} ORDER BY row_no) AS x
    FROM (SELECT image_id, row_no, list_dot_product(x, w) + bias AS a
          FROM {source}, (
              SELECT row_no, weights::DOUBLE[] AS w, {_tensor_entry_sql(net_name, f"{layer}_b")} AS bias
              FROM net_weights WHERE net_name = '{net_name}' AND tensor_name = '{layer}_w'))
    GROUP BY image_id)"""


_RELU = "greatest(a, 0)"
_BATCHNORM_RELU = f"""greatest((a - {_tensor_entry_sql("mlp_norm", "bn_mean")})
    / sqrt({_tensor_entry_sql("mlp_norm", "bn_var")} + 0.00001)
    * {_tensor_entry_sql("mlp_norm", "bn_gain")} + {_tensor_entry_sql("mlp_norm", "bn_shift")}, 0)"""

WIDE_SCORES = _layer_sql(
    _layer_sql("inputs", "mlp_wide", "fc1", _RELU), "mlp_wide", "out"
)
_NORM_SCORES = _layer_sql(
    _layer_sql("inputs", "mlp_norm", "fc1", _BATCHNORM_RELU), "mlp_norm", "out"
)
_DEEP_SCORES = _layer_sql(
    _layer_sql(
        _layer_sql("inputs", "mlp_deep", "fc1", _RELU), "mlp_deep", "fc2", _RELU
    ),
    "mlp_deep",
    "out",
)

PREDICTED_CLASS = "(list_position(x, list_max(x)) - 1)::INT"

IMAGE_SET_LOAD = f"""
WITH {_CHECKED_CTE}
SELECT image_id, image_set, class_no, class_name,
    coalesce(fault, CASE WHEN class_name IS NULL THEN 'unlabelled' ELSE 'ok' END) AS outcome
FROM checked LEFT JOIN garment_classes USING (class_no)"""

IMAGE_CLASS_COUNTS = """
SELECT image_set, class_no, class_name, sum(n)::BIGINT AS n_images,
    sum(n) / sum(sum(n)) OVER (PARTITION BY image_set) AS share
FROM (SELECT image_set, c.class_no, class_name, 1 AS n
      FROM garment_images i LEFT JOIN garment_classes c ON i.class_no = c.class_no
      UNION ALL
      SELECT image_set, class_no, class_name, 0
      FROM (SELECT DISTINCT image_set FROM garment_images), garment_classes)
GROUP BY image_set, class_no, class_name"""

IMAGE_NORMALIZE = f"""
WITH {INPUTS_CTE}
SELECT image_id, image_set, class_no, x AS features FROM inputs JOIN checked USING (image_id)"""

IMAGE_ORDERED_BATCHES = """
SELECT image_set, batch_no, count(*) AS n_images,
    min(image_id) AS first_image_id, max(image_id) AS last_image_id
FROM (SELECT *, (row_number() OVER (PARTITION BY image_set ORDER BY image_id) - 1) // 64 AS batch_no
      FROM garment_images)
GROUP BY image_set, batch_no"""

IMAGE_DEEP_SCORE = f"""
WITH {INPUTS_CTE}
SELECT image_id, x AS logits, predicted_class, class_name AS predicted_name
FROM (SELECT *, {PREDICTED_CLASS} AS predicted_class FROM {_DEEP_SCORES})
LEFT JOIN garment_classes ON class_no = predicted_class"""

IMAGE_BATCHNORM_SCORE = f"""
WITH {INPUTS_CTE} SELECT image_id, x AS logits, {PREDICTED_CLASS} AS predicted_class FROM {_NORM_SCORES}"""

IMAGE_BATCHNORM_STATS = f"""
WITH {INPUTS_CTE}
SELECT unit_no, count(*) AS n_images, avg(a) AS unit_mean, var_pop(a) AS unit_var
FROM (SELECT unnest(range(256))::INT AS unit_no, unnest(x) AS a
      FROM {_layer_sql("inputs", "mlp_norm", "fc1")} JOIN checked USING (image_id)
      WHERE image_set = 'train')
GROUP BY unit_no"""

IMAGE_CHECKPOINT_EVAL = f"""
WITH {INPUTS_CTE},
scored AS (
    SELECT 'mlp_wide' AS net_name, * FROM {WIDE_SCORES}
    UNION ALL SELECT 'mlp_norm', * FROM {_NORM_SCORES}
    UNION ALL SELECT 'mlp_deep', * FROM {_DEEP_SCORES}),
tested AS (
    SELECT * FROM scored JOIN checked USING (image_id)
    WHERE image_set = 'test' AND class_no BETWEEN 0 AND 9)
SELECT *, 100 * n_correct / nullif(n_test, 0) AS test_accuracy,
    row_number() OVER (ORDER BY n_correct DESC, net_name)::INT AS place
FROM (SELECT net_name, count(image_id) AS n_test,
          avg(ln(list_sum(list_transform(x, lambda s: exp(s)))) - x[class_no + 1]) AS test_loss,
          count(*) FILTER ({PREDICTED_CLASS} = class_no) AS n_correct
      FROM (SELECT unnest(['mlp_wide', 'mlp_norm', 'mlp_deep']) AS net_name)
      LEFT JOIN tested USING (net_name) GROUP BY net_name)"""
