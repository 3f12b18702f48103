"""Minimal NumPy reference implementations of the networks, used to verify the library."""

from collections import defaultdict

import numpy as np

from tests.helpers import run_sql


def load_saved_tensors(data_dir: str, net_name: str) -> dict[str, np.ndarray]:
    sql = f"SELECT * FROM net_weights WHERE net_name = '{net_name}' ORDER BY row_no"
    rows = defaultdict(list)
    for row in run_sql(data_dir, sql).to_pylist():
        rows[row["tensor_name"]].append(row["weights"])
    return {
        name: np.array(r if name.endswith("_w") else r[0]) for name, r in rows.items()
    }


def load_valid_images(data_dir: str, image_set: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised pixels and labels of the valid, labelled images in `image_set`."""
    rows = [
        row
        for row in run_sql(data_dir, "SELECT * FROM garment_images").to_pylist()
        if row["image_set"] == image_set
        and row["class_no"] in range(10)
        and [len(pixel_row or ()) for pixel_row in row["pixels"] or ()] == [28] * 28
        and all(
            pixel in range(256) for pixel_row in row["pixels"] for pixel in pixel_row
        )
    ]
    x = np.array([row["pixels"] for row in rows]).reshape(-1, 784)
    return (x / 255 - 0.5) / 0.5, np.array([row["class_no"] for row in rows])


def wide_loss_and_gradient(
    params: dict, x: np.ndarray, labels: np.ndarray
) -> tuple[float, dict]:
    hidden = np.maximum(x @ params["fc1_w"].T + params["fc1_b"], 0)
    exp_logits = np.exp(hidden @ params["out_w"].T + params["out_b"])
    probs = exp_logits / exp_logits.sum(1, keepdims=True)
    one_hot = np.eye(10)[labels]
    grad_logits = (probs - one_hot) / len(x)
    grad_hidden = grad_logits @ params["out_w"] * (hidden > 0)
    return -np.log((probs * one_hot).sum(1)).mean(), {
        "fc1_w": grad_hidden.T @ x,
        "fc1_b": grad_hidden.sum(0),
        "out_w": grad_logits.T @ hidden,
        "out_b": grad_logits.sum(0),
    }


def lstm_forecast(params: dict, history) -> float:
    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    n_layers = sum(name.startswith("hh") for name in params) // 2
    h, c = np.zeros((2, n_layers, params["hh0_w"].shape[1]))
    for value in history:
        x = np.array([value])
        for k in range(n_layers):
            z = (
                params[f"ih{k}_w"] @ x
                + params[f"ih{k}_b"]
                + params[f"hh{k}_w"] @ h[k]
                + params[f"hh{k}_b"]
            )
            i, f, g, o = np.split(z, 4)
            c[k] = sigmoid(f) * c[k] + sigmoid(i) * np.tanh(g)
            x = h[k] = sigmoid(o) * np.tanh(c[k])
    return (params["out_w"] @ x + params["out_b"]).item()
